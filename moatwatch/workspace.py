"""Stage intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from moatwatch.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_active_temp_folders: ContextVar[list[Folder] | None] = ContextVar(
    "temporary_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only local sessions fall back to a temporary directory. The setting is required on a cluster,
    where a temporary path would resolve to a different local disk on each executor.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="moatwatch-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"
    if (temp_folders := _active_temp_folders.get()) is not None:
        temp_folders.append(Folder(spark, path))
    return path


def stage(df: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet and read it back to truncate its lineage.

    Unlike a checkpoint, the result has accurate size statistics, which Spark uses to plan
    broadcast joins, and supports column pruning.
    """
    spark = reader_session or df.sparkSession
    path = new_scratch_path(spark, "staged")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_folders() -> Iterator[None]:
    """On exit, delete only the scratch directories created in the block or decorated function.

    Results must be persisted elsewhere before exit. This lets jobs run indefinitely without
    filling up shared storage.
    """
    temp_folders: list[Folder] = []
    token = _active_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _active_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()

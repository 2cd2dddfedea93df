"""Spark session setup for the CLI and tests.

The library works in any session: no result depends on the session time zone or on ANSI mode.
"""

import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Allows row groups to be read in parallel even in files of only a few megabytes.
    "spark.sql.files.openCostInBytes": "262144",
    # Loads and micro-batches rerun plans that exceed the default cache of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Limits memory use per task, since each open Parquet file has its own buffers.
MAX_OPEN_FILES = 32


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("moatwatch")
    shuffle_conf = {"spark.sql.shuffle.partitions": str(cores)}
    spark = builder.config(
        map={**LOCAL_SETTINGS, **shuffle_conf, **(settings or {})}
    ).getOrCreate()
    # By default, Hadoop's local filesystem writes a hidden checksum file next to every file.
    fs = spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark._jsc.hadoopConfiguration()
    )
    fs.setWriteChecksum(False)
    return spark


def register_pickle_by_value(module: str) -> None:
    """Pickle a module's code by value so that executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to repartition small inputs to expensive stages."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def concurrent_partition_writes(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Let each task write several output partitions concurrently, avoiding the default sort."""
    # Spark falls back to sorting as soon as the limit is reached.
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    return session_settings(
        spark, {conf_key: str(min(num_partitions + 1, MAX_OPEN_FILES))}
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List multiple directories per task instead of Spark's default of one task per directory."""
    num_tasks = max(32, 2 * spark.sparkContext.defaultParallelism)
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session_settings(spark, {conf_key: str(num_tasks)})


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Choose broadcast joins from AQE runtime statistics only, not from static size estimates.

    Spark estimates all of a file's records as a single row, so it underestimates the table size.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    threshold = spark.conf.get(adaptive_key, None) or spark.conf.get(static_key)
    return session_settings(spark, {static_key: "-1", adaptive_key: threshold})

"""Scale partition counts with input size to keep task sizes bounded."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from math import ceil

from pyspark.sql import DataFrame

from moatwatch.session import session_settings, shuffle_partitions
from moatwatch.workspace import stage

ROWS_PER_TASK = 400_000

# Estimated lower bound on the size of a row in compressed shuffle data.
_SHUFFLED_ROW_BYTES = 16

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def required_task_count(df: DataFrame) -> int:
    """Return the number of tasks needed for at most ``ROWS_PER_TASK`` rows per task."""
    return ceil(df.count() / ROWS_PER_TASK)


def run_with_bounded_tasks(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, staging its result under ``bounded_tasks`` if ``df`` exceeds one task."""
    if required_task_count(df) <= 1:
        return transform(df)
    with bounded_tasks(df):
        return stage(transform(df))


def bounded_tasks(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily configure scans and shuffles to use one task per ``ROWS_PER_TASK`` input rows.

    Spark sizes tasks by compressed bytes and shuffles into a fixed number of partitions, but an
    event takes about 20 times its stored size in a sort or aggregation. This triggers a count, so
    ``df`` should already be materialised. Only actions run inside the context are affected.
    """
    spark = df.sparkSession
    num_tasks = required_task_count(df)
    if num_tasks <= 1:
        return nullcontext()
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITION_NUM_KEY, None) or shuffle_partitions(spark)
    )
    advisory_bytes = parse_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY))
    settings = {
        "spark.sql.files.minPartitionNum": max(
            num_tasks, spark.sparkContext.defaultParallelism
        ),
        _INITIAL_PARTITION_NUM_KEY: max(num_tasks, num_partitions),
        _ADVISORY_PARTITION_SIZE_KEY: min(
            ROWS_PER_TASK * _SHUFFLED_ROW_BYTES, advisory_bytes
        ),
    }
    return session_settings(spark, {key: str(value) for key, value in settings.items()})

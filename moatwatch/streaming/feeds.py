"""Streaming sources that read Parquet files as they arrive in a directory.

There are two kinds of feed: ``events`` (parsed events) and ``files`` (export file deliveries).
"""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size

from moatwatch.folders import Folder
from moatwatch.session import concurrent_partition_writes
from moatwatch.sources.layout import (
    DELIVERY_COLUMNS,
    to_ddl,
    raw_columns,
    require_columns,
)
from moatwatch.sources.records import to_raw_events, parse_events
from moatwatch.workspace import new_scratch_path

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

_FEED_COLUMNS = {"events": raw_columns("events"), "files": DELIVERY_COLUMNS}


def read_file_stream(
    spark: SparkSession, kind: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files under ``path``."""
    reader = spark.readStream.schema(to_ddl(_FEED_COLUMNS[kind]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream_df = reader.parquet(path)
    return parse_events(stream_df) if kind == "events" else stream_df


def replay(
    spark: SparkSession, kind: str, path: str, min_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a live table.

    Each batch consists of whole files, about ``BATCH_BYTES_PER_CORE`` per core, and there are at
    least ``min_batches`` batches. A table with enough files is streamed in place; otherwise it is
    first copied to a scratch directory as more, smaller files.
    """
    source_df = require_columns(spark.read.parquet(path), kind, _FEED_COLUMNS[kind])
    num_cores = spark.sparkContext.defaultParallelism
    num_files, size_bytes = Folder(spark, path).measure()
    if num_files <= min_batches:
        rows_per_file = ceil(source_df.count() / (min_batches * num_cores))
        path = new_scratch_path(spark, "replay")
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files, size_bytes = Folder(spark, path).measure()
    return read_file_stream(
        spark,
        kind,
        path,
        ceil(num_files / max(min_batches, _estimate_batch_count(spark, size_bytes))),
    )


def replay_in_order(
    spark: SparkSession, path: str, order_column: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Replay an events table in order, adding one batch to the stream on each yield.

    Batches are ranges of ``order_column`` in the parsed events, regardless of how the table is
    sorted. The file source does not guarantee order, so the job must finish each batch before
    requesting the next.
    """
    events = parse_events(spark.read.parquet(path))
    sort_key = col(order_column).cast("bigint")
    num_batches = max(
        num_batches, _estimate_batch_count(spark, Folder(spark, path).measure()[1])
    )
    quantiles = [(batch_id + 1) / num_batches for batch_id in range(num_batches)]
    upper_bounds = events.agg(percentile_approx(sort_key, quantiles)).first()[0] or []
    batch_id_col = size(
        F.filter(
            lit(upper_bounds[:-1]).cast("array<bigint>"), lambda bound: bound < sort_key
        )
    )
    scratch_path = new_scratch_path(spark, "replay")
    batched_events = to_raw_events(events.withColumn("batch", batch_id_col))
    with concurrent_partition_writes(spark, num_batches):
        batched_events.write.parquet(f"{scratch_path}/waiting", partitionBy="batch")

    pending_folder = Folder(spark, f"{scratch_path}/waiting")
    Folder(spark, f"{scratch_path}/inbox").create()
    for batch_id in range(num_batches):
        if pending_folder.has(f"batch={batch_id}"):
            pending_folder.hand_over(
                f"batch={batch_id}", f"{scratch_path}/inbox/{batch_id}"
            )
        yield read_file_stream(spark, "events", f"{scratch_path}/inbox/*")


def _estimate_batch_count(spark: SparkSession, size_bytes: int) -> int:
    return ceil(
        size_bytes / (spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE)
    )

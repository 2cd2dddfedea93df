"""Deduplicate and unpack the upload inbox, which may hold re-uploads and duplicate deliveries."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, format_string, when

from moatwatch.operators.ranking import top_n_per_group
from moatwatch.session import shuffle_partitions
from moatwatch.sources.export_folders import ExportFolders
from moatwatch.sources.layout import FILE_NAMES, KINDS
from moatwatch.sources.tables import read_deliveries
from moatwatch.sources.text_files import write_text_files
from moatwatch.workspace import new_scratch_path

FILES_PER_TASK = 2000


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per export and file name, keeping the latest upload."""
    return top_n_per_group(
        deliveries, ["export_id", "file_name"], [desc("file_id")], 1
    ).drop("rank")


def has_file_kind(*kinds: str) -> Column:
    """Match deliveries whose file name corresponds to one of ``kinds``."""
    return col("file_name").isin([FILE_NAMES[kind] for kind in kinds])


def unpack_deliveries(deliveries: DataFrame, path: str, compact: bool = False) -> None:
    """Write each file's latest upload to ``<path>/export_id=<id>/file_name=<name>`` for CSV jobs.

    Names other than the four known ones become ``stray-<file_id>``. A trailing newline is appended
    to every file, which does not affect its records.

    By default that path is a partition directory with one part file. With ``compact`` on a mounted
    filesystem, it is the file itself, so each export has one directory to create, list and delete.
    """
    fallback = format_string("stray-%d", "file_id")
    name = (
        when(has_file_kind(*KINDS), col("file_name"))
        .otherwise(fallback)
        .alias("file_name")
    )
    # Scale partitions with the file count, which dominates the cost. Each task also sorts its
    # files' contents.
    min_partitions = ceil(deliveries.count() / FILES_PER_TASK)
    num_partitions = max(min_partitions, shuffle_partitions(deliveries.sparkSession))
    repartitioned = deliveries.repartition(num_partitions, "export_id")
    files = get_latest_deliveries(repartitioned).select(
        "export_id", name, col("csv_text").alias("line")
    )
    write_text_files(files, path, ["export_id", "file_name"], compact=compact)


def unpack_to_export_folders(
    spark: SparkSession, data_dir: str, *kinds: str
) -> ExportFolders:
    """Unpack the latest files of the given kinds to export folders in shared scratch space."""
    path = new_scratch_path(spark, "exports")
    deliveries = read_deliveries(spark, data_dir).where(has_file_kind(*kinds))
    unpack_deliveries(deliveries, path, compact=True)
    return ExportFolders(spark, path, id_type="bigint", stage_texts=True)

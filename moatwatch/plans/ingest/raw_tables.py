"""Ingestion of CSV exports into a data directory's raw tables, which all analyses read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from moatwatch.folders import Folder
from moatwatch.functions.times import normalize_event_time
from moatwatch.operators.joins import lookup
from moatwatch.operators.sequences import OrderedGroups
from moatwatch.plans.ingest.files import read_valid_records
from moatwatch.sources.export_folders import ExportFolders
from moatwatch.sources.layout import KINDS, to_ddl, raw_columns
from moatwatch.sources.tables import table_path
from moatwatch.workspace import stage, temporary_folders


def import_exports(
    folders: ExportFolders, data_dir: str, time_format: str | None = None
) -> None:
    """Append records to each raw table, skipping exports that it already contains.

    Export IDs must be integers that increase over time. Invalid files are skipped and picked up
    by a later run once fixed. Event times in ``time_format`` are normalized to ISO-8601 so that
    every analysis can parse them.
    """
    for kind in KINDS:
        records = read_valid_records(folders, kind).select(*raw_columns(kind))
        if kind == "events" and time_format:
            normalized_time = normalize_event_time(col("event_time"), time_format)
            records = records.withColumn("event_time", normalized_time)
        with temporary_folders():
            _append_new(records, table_path(data_dir, kind), to_ddl(raw_columns(kind)))


def _append_new(records: DataFrame, path: str, schema: str) -> None:
    """Append new exports, offsetting each file's ``seq`` values to follow all preceding records."""
    spark = records.sparkSession
    Folder(spark, path).create()
    existing = spark.read.schema(schema).parquet(path)
    max_seqs = stage(existing.groupBy("export_id").agg(F.max("seq").alias("seq")))
    new_records = stage(lookup(records, max_seqs, ["export_id"], "left_anti"))
    row_counts = new_records.groupBy("export_id").agg(
        count("*").alias("size"), lit(0).alias("load")
    )
    ordered_counts = OrderedGroups(stage(row_counts), ["load"], ["export_id"])
    end_offsets = stage(ordered_counts.with_running_sum("end", col("size")))
    offset = zeroifnull(max_seqs.agg(F.max("seq")).scalar()) + col("end") - col("size")
    renumbered = lookup(new_records, end_offsets, ["export_id"]).withColumn(
        "seq", col("seq") + offset
    )
    renumbered.select(*records.columns).write.parquet(path, mode="append")

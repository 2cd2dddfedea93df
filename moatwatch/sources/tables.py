"""Read exports stored as Parquet tables in a single data folder."""

from pyspark.sql import DataFrame, SparkSession

from moatwatch.sources.layout import DELIVERY_COLUMNS, require_columns
from moatwatch.sources.records import Exports


def table_path(data_dir: str, kind: str) -> str:
    """Return the path to ``waf_<kind>.parquet``, which may be a file or a folder of files."""
    return f"{data_dir.rstrip('/')}/waf_{kind}.parquet"


def read_exports(
    spark: SparkSession, data_dir: str, time_format: str | None = None
) -> Exports:
    """Read exports from the four record tables."""
    return Exports(
        lambda kind: spark.read.parquet(table_path(data_dir, kind)), time_format
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the typed events."""
    return read_exports(spark, data_dir).events


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads table, which has one row per CSV file delivery with its full text."""
    deliveries = spark.read.parquet(table_path(data_dir, "files"))
    return require_columns(deliveries, "deliveries", DELIVERY_COLUMNS)

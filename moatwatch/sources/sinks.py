"""Writers for output datasets.

Each job writes datasets with fixed names under its output folder. Writing to an existing dataset
is an error unless the job is designed to be rerun in place. Even then, only datasets written by
this library are overwritten; they are identified by a marker file next to the dataset.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, concat_ws, lit, row_number, when

from moatwatch.folders import Folder
from moatwatch.functions.csv_text import join_cells
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import with_overall_rank
from moatwatch.session import batched_listing, shuffle_partitions
from moatwatch.sources.text_files import extract_partition_value, write_text_files
from moatwatch.task_sizes import required_task_count
from moatwatch.workspace import stage, temporary_folders

CSV_SEPARATOR = ";"
CSV_LINE_END = "\r\n"
ROWS_PER_FILE = 50_000


def write_dataset(
    rows: DataFrame,
    output_dir: str,
    name: str,
    split_by: str | None = None,
    file_format: str = "parquet",
    *,
    replace: bool = False,
) -> DataFrame:
    """Write a dataset, optionally partitioned by ``split_by``, and read it back."""
    path = f"{output_dir}/{name}"
    writer = replacing_writer(rows, output_dir, name) if replace else rows.write
    writer.save(path, format=file_format, partitionBy=split_by)
    with batched_listing(rows.sparkSession):
        written_df = rows.sparkSession.read.load(path, file_format, rows.schema)
    return written_df.select(*rows.columns)


def append_new_rows(rows: DataFrame, output_dir: str, name: str, key: str) -> DataFrame:
    """Append rows whose key is not yet in the Parquet dataset and return the full dataset."""
    spark = rows.sparkSession
    path = f"{output_dir}/{name}"
    Folder(spark, path).create()
    existing_df = spark.read.schema(rows.schema).parquet(path)
    rows.join(existing_df, key, "left_anti").select(*rows.columns).write.parquet(
        path, mode="append"
    )
    return spark.read.schema(rows.schema).parquet(path)


@temporary_folders()
def write_csv_per_export(
    rows: DataFrame,
    output_dir: str,
    name: str,
    headers: Mapping[str, str],
    order: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write each export's rows as sorted, semicolon-separated CSV and read them back.

    ``headers`` maps output columns to their CSV headers. Each export is split into files with a
    header and up to ``rows_per_file`` rows. The files are written by separate tasks, and the sort
    order continues across them in file name order. A rerun overwrites the dataset.
    """
    spark = rows.sparkSession
    path = f"{output_dir}/{name}"
    export_rows = rows.where(col("export_id").isNotNull())
    records = stage(export_rows.select("export_id", *dict.fromkeys([*headers, *order])))
    num_tasks = required_task_count(records)
    file_key = ["export_id", "_rows_before"]
    index_in_file = col("_within_file")
    file_window = Window.partitionBy(*file_key).orderBy(*order or file_key)
    position = col("_rows_before") + index_in_file
    header = join_cells([lit(text) for text in headers.values()], CSV_SEPARATOR)
    record = join_cells([col(column) for column in headers], CSV_SEPARATOR)
    text = concat_ws(CSV_LINE_END, when(index_in_file == 0, header), record)
    # Small partitions are not coalesced because much of the write cost is per file, not per byte.
    lines = (
        _with_file_offsets(records, order, rows_per_file)
        .repartition(max(shuffle_partitions(spark), num_tasks), *file_key)
        .withColumn("_within_file", row_number().over(file_window) - 1)
        .select("export_id", position.alias("position"), text.alias("line"))
    )
    writer_factory = partial(replacing_writer, output_dir=output_dir, name=name)
    write_text_files(
        lines, path, ["export_id"], writer_factory, CSV_LINE_END, rows_per_file
    )
    # Avoid Spark's partition discovery, which is quadratic in the number of partitions.
    with batched_listing(spark):
        written_df = spark.read.csv(
            path,
            schema=rows.select(*headers).schema,
            recursiveFileLookup=True,
            sep=CSV_SEPARATOR,
            lineSep=CSV_LINE_END,
            header=True,
            escape='"',
            multiLine=True,
        )
    export_id = extract_partition_value("export_id").cast(
        rows.schema["export_id"].dataType
    )
    written_df = written_df.select(export_id.alias("export_id"), *headers).fillna("")
    # Spark sorts input files by size, so with too few tasks the first would get most of the rows.
    num_read_tasks = max(
        4 * num_tasks, shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return written_df.coalesce(num_read_tasks)


def is_managed_dataset(spark: SparkSession, output_dir: str, name: str) -> bool:
    """Return whether an earlier run marked this dataset as safe to overwrite."""
    return Folder(spark, output_dir).has(_marker_file_name(name))


def replacing_writer(rows: DataFrame, output_dir: str, name: str) -> DataFrameWriter:
    """Return a writer that overwrites all partitions, even if the session uses dynamic overwrite."""
    folder = Folder(rows.sparkSession, output_dir)
    marker = _marker_file_name(name)
    if not folder.has(marker):
        if folder.has(name):
            raise FileExistsError(
                f"{output_dir}/{name} is not this job's output, so it is kept"
            )
        folder.publish_text(marker, "")
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def _with_file_offsets(
    records: DataFrame, order: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Add ``_rows_before``, the starting row offset of each row's output file within its export.

    Only exports that span multiple files need a distributed sort to compute it.
    """
    zero_offset = {"_rows_before": lit(0).cast("bigint")}
    row_counts = records.groupBy("export_id").count()
    large_exports = stage(
        row_counts.where(col("count") > rows_per_file).select("export_id")
    )
    if large_exports.isEmpty():
        return records.withColumns(zero_offset)
    single_file_rows, multi_file_rows = (
        lookup(records, large_exports, ["export_id"], how)
        for how in ("left_anti", "left_semi")
    )
    ranked = with_overall_rank(
        multi_file_rows, [asc(column) for column in ("export_id", *order)]
    )
    first_ranks = ranked.groupBy("export_id").agg(F.min("rank").alias("_first_rank"))
    position = col("rank") - col("_first_rank")
    file_offset = (position - position % rows_per_file).alias("_rows_before")
    rows_with_offsets = lookup(ranked, first_ranks, ["export_id"]).select(
        *records.columns, file_offset
    )
    return rows_with_offsets.unionByName(single_file_rows.withColumns(zero_offset))


def _marker_file_name(name: str) -> str:
    return f"_{name}.moatwatch"

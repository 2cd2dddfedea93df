"""Parse CSV files into records, resolving columns from each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from moatwatch.functions import csv_text
from moatwatch.sources.layout import HEADERS

# A record must fit in a single task. Longer ones are assumed to be caused by two stray quotes.
MAX_RECORD_BYTES = 64 * 1024 * 1024

QUOTE_ERRORS = ("open_quote", "overlong_record")
FILE_ERRORS = ("missing_headers", *QUOTE_ERRORS)


def with_header_layout(
    files: DataFrame, header_record: Column, expected_headers: Column
) -> DataFrame:
    """Add layout columns by matching each file's header against ``expected_headers``.

    ``width`` is the number of header cells and ``positions`` holds each expected header's index.
    ``missing_headers`` and ``extra_columns`` are sorted. Duplicate headers use the last occurrence.
    """
    cells = transform(csv_text.split_cells(header_record), csv_text.unquote)
    header = col("_header")

    def find_position(name: Column) -> Column:
        from_end = array_position(reverse(header), name)
        return when(from_end > 0, size(header) - from_end).cast("int")

    def build_extra_column(name: Column) -> Column:
        return struct(name.alias("header"), find_position(name).alias("position"))

    extra_headers = sort_array(array_except(header, expected_headers))
    layout = {
        "width": size(header),
        "positions": transform(expected_headers, find_position),
        "missing_headers": sort_array(array_except(expected_headers, header)),
        "extra_columns": transform(extra_headers, build_extra_column),
    }
    with_header = files.withColumn(
        "_header", coalesce(cells, array().cast("array<string>"))
    )
    return with_header.withColumns(layout).drop("_header")


def parse_text_files(files: DataFrame, expected_headers: Column) -> DataFrame:
    """Split the whole-file text in ``csv_text`` into ``records`` and add the header layout.

    ``open_quote`` flags a file that ends inside an unclosed quote. Its last record is set to null.
    """
    split = csv_text.split_records(csv_text.strip_bom(col("csv_text")))
    # The explode blocks predicate pushdown, so the text is split only once.
    files = files.withColumn("records", explode(array(split))).drop("csv_text")
    records = coalesce("records", array())
    last_record = coalesce(try_element_at(records, lit(-1)), lit(""))
    with_null_last = concat(F.slice(records, 1, size(records) - 1), array(lit(None)))
    files = files.withColumn(
        "open_quote", csv_text.has_unclosed_quote(last_record)
    ).withColumn("records", when(col("open_quote"), with_null_last).otherwise(records))
    files = files.withColumn("overlong_record", lit(False))
    return with_header_layout(files, get("records", 0), expected_headers)


def is_data_record() -> Column:
    """Match records after the header, and the null left by a header that consumes the file."""
    return (col("seq") > 0) | col("record").isNull()


def explode_records(files: DataFrame) -> DataFrame:
    """Explode files to one row per data ``record``, with a 1-based ``seq``. Requires no shuffle."""
    records = posexplode("records").alias("seq", "record")
    return files.select("*", records).drop("records").where(is_data_record())


def file_rejection_reason() -> Column:
    """Return the reason a file cannot be loaded, or null if it is valid."""
    missing_message = concat(lit("lacks "), array_join("missing_headers", ", "))
    return (
        when(col("open_quote"), "has a quote that is never closed")
        .when(
            col("overlong_record"),
            f"has a record of over {MAX_RECORD_BYTES} bytes in quotes",
        )
        .when(size("missing_headers") > 0, missing_message)
    )


def records_to_raw_table(records: DataFrame, kind: str) -> DataFrame:
    """Build the raw table for ``kind`` from records that include their file's layout columns.

    Empty cells become ``''`` and cells missing from a short record become null. Extra columns are
    kept in ``extras``, and the file-level ``FILE_ERRORS`` columns are repeated on every row.
    """

    def get_cell(position: Column) -> Column:
        return csv_text.unquote(get("cells", position))

    def get_extra(column: Column) -> Column:
        return struct(
            column["header"].alias("header"), get_cell(column["position"]).alias("cell")
        )

    indexed_columns = enumerate(HEADERS[kind].values())
    # The explode blocks predicate pushdown, so filtering on a cell does not split the record again.
    cells = explode(array(csv_text.split_cells(col("record"))))
    return records.withColumn("cells", cells).select(
        col("seq").cast("bigint"),
        "export_id",
        *(
            get_cell(get("positions", index)).alias(column)
            for index, column in indexed_columns
        ),
        transform("extra_columns", get_extra).alias("extras"),
        *FILE_ERRORS,
    )

"""Validation of CSV export files and ingestion into typed tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    greatest,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
    zeroifnull,
)

from moatwatch.functions import csv_text
from moatwatch.functions.variants import parse_extras
from moatwatch.operators.joins import lookup
from moatwatch.operators.rows import expand_dimensions
from moatwatch.plans.report.protection import PROTECTOR_KEY, deduplicate_protectors
from moatwatch.session import adaptive_broadcasts_only
from moatwatch.sources import records
from moatwatch.sources.csv_files import file_rejection_reason, parse_text_files
from moatwatch.sources.deliveries import get_latest_deliveries, has_file_kind
from moatwatch.sources.export_folders import ExportFolders
from moatwatch.sources.layout import FILE_NAMES, HEADERS, KINDS
from moatwatch.sources.sinks import write_dataset


def check_files(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``file_checks``, with a validation result for each export's four files.

    ``status`` is the first match among ``absent``, ``empty`` (no records), ``bad_header``,
    ``ragged`` (a record with more or fewer fields than the header) and ``ok``.
    """
    expected_headers = map_from_arrays(
        lit(list(FILE_NAMES.values())),
        lit([list(HEADERS[kind]) for kind in FILE_NAMES]),
    )
    # An unclosed quote produces a null record, which has zero fields and so counts as ragged.
    field_counts = transform(
        "records", lambda record: zeroifnull(array_size(csv_text.split_cells(record)))
    )
    latest_deliveries = get_latest_deliveries(deliveries.where(has_file_kind(*KINDS)))
    file_stats = (
        parse_text_files(latest_deliveries, expected_headers[col("file_name")])
        .withColumn("widths", field_counts)
        .select(
            "export_id",
            "file_name",
            "file_id",
            greatest(size("widths") - 1, lit(0)).cast("bigint").alias("num_records"),
            size(array_remove("widths", col("width")))
            .cast("bigint")
            .alias("ragged_records"),
            "missing_headers",
            col("extra_columns.header").alias("extra_headers"),
        )
    )
    expected_files = expand_dimensions(
        deliveries.select("export_id").distinct(), file_name=FILE_NAMES.values()
    )
    status = (
        when(col("file_id").isNull(), "absent")
        .when(col("num_records") == 0, "empty")
        .when(size("missing_headers") > 0, "bad_header")
        .when(col("ragged_records") > 0, "ragged")
        .otherwise("ok")
    )
    results = expected_files.join(file_stats, ["export_id", "file_name"], "left")
    return write_dataset(
        results.withColumn("status", status), output_dir, "file_checks"
    )


def read_valid_records(folders: ExportFolders, kind: str) -> DataFrame:
    """Read raw records from files that have all required headers and no unclosed quotes."""
    return (
        folders.records(kind)
        .where(file_rejection_reason().isNull())
        .drop("missing_headers", "open_quote")
    )


def ingest_events(
    folders: ExportFolders,
    output_dir: str,
    time_format: str | None = None,
    variant_extras: bool = False,
) -> DataFrame:
    """Write the typed ``events`` of all exports in file order and return the written dataset.

    Invalid files are skipped and listed in ``rejected_event_files``. Extra columns are kept in
    ``extras``, as a list of header-value pairs or, with ``variant_extras``, as one typed VARIANT.
    """
    write_dataset(
        find_rejected_files(folders, ["events"]), output_dir, "rejected_event_files"
    )
    events = records.parse_events(
        read_valid_records(folders, "events"), time_format
    ).select(
        "export_id",
        col("seq").alias("record_no"),
        "ts",
        *records.EVENT_VALUE_COLUMNS,
        "extras"
    )
    if variant_extras:
        events = events.withColumn("extras", parse_extras(col("extras")))
    return write_dataset(events, output_dir, "events")


def ingest_config(folders: ExportFolders, output_dir: str) -> DataFrame:
    """Write and return ``config``: each rule joined to its protector's name and enabled flag.

    Invalid files are listed in ``rejected_config_files`` and treated as missing.
    """
    rejected_files = find_rejected_files(folders, ["protectors", "rules"])
    rules = records.parse_rules(read_valid_records(folders, "rules"))
    protectors = deduplicate_protectors(
        records.parse_protectors(read_valid_records(folders, "protectors"))
    ).withColumnRenamed("enabled", "protector_enabled")
    config = lookup(rules, protectors, PROTECTOR_KEY, "left").select(
        "export_id",
        col("seq").alias("record_no"),
        "protector",
        "enabled",
        "rule_name",
        "rule_mode",
        "protector_name",
        "protector_enabled",
    )
    with adaptive_broadcasts_only(config.sparkSession):
        write_dataset(rejected_files, output_dir, "rejected_config_files")
        return write_dataset(config, output_dir, "config")


def find_rejected_files(folders: ExportFolders, kinds: Sequence[str]) -> DataFrame:
    """Return the files of the given kinds that cannot be loaded, with the rejection ``reason``."""
    files = reduce(DataFrame.unionByName, (folders.files(kind) for kind in kinds))
    reasons = files.select(
        "export_id", "file_name", "path", file_rejection_reason().alias("reason")
    )
    return reasons.where(col("reason").isNotNull())

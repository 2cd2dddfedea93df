"""Ingestion and data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from moatwatch.plans.ingest import events, extras, files, readings, recovery
from moatwatch.sources.csv_files import QUOTE_ERRORS
from moatwatch.sources.deliveries import unpack_to_export_folders
from moatwatch.sources.tables import read_deliveries, read_events, read_exports
from moatwatch.workspace import new_scratch_path, temporary_folders

DECLARED_TIME_FORMATS = ("dd.MM.yyyy HH:mm:ss",)


def export_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivered export for missing files, invalid headers and ragged records."""
    return files.check_files(
        read_deliveries(spark, data_dir), new_scratch_path(spark, "file-checks")
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered event files by header name, leaving all values as strings."""
    return (
        unpack_to_export_folders(spark, data_dir, "events")
        .records("events")
        .drop(*QUOTE_ERRORS)
    )


def events_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered event files into one typed table, regardless of column order."""
    return _run_event_ingestion(spark, data_dir)


def event_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the typed fields in the event files' extra columns and the exports they span."""
    return extras.list_fields(
        _run_event_ingestion(spark, data_dir, variant_extras=True)
    )


def attacked_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks per firewall node and request path, for event files with those fields."""
    return extras.count_attacked_paths(
        _run_event_ingestion(spark, data_dir, variant_extras=True)
    )


def config_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered rule and protector files into one typed configuration table."""
    output_dir = new_scratch_path(spark, "config")
    with temporary_folders():
        return files.ingest_config(
            unpack_to_export_folders(spark, data_dir, "protectors", "rules"), output_dir
        )


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed events by local day, setting aside those with unreadable times."""
    return events.store_events(
        read_events(spark, data_dir), new_scratch_path(spark, "events")
    )


def event_time_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date the events with unreadable times, by other spellings or by their neighbours."""
    typed_events = read_events(spark, data_dir)
    output_dir = new_scratch_path(spark, "recovered")
    return recovery.store_dated_events(typed_events, output_dir, DECLARED_TIME_FORMATS)


def severity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events partitioned by severity."""
    written = events.split_by_severity(
        read_events(spark, data_dir), new_scratch_path(spark, "split")
    )
    return written.select(
        "seq", "export_id", "severity", "event_time", "attack_type", "client_ip"
    )


def load_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's validated report parameters."""
    return read_exports(spark, data_dir).meta


def load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule with its protector key, parsed flag and mode label."""
    return read_exports(spark, data_dir).rules.select(
        "seq",
        "export_id",
        "protector",
        "enabled",
        "rule_name",
        "rule_mode",
        "mode_label",
    )


def load_protectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every protector record with its key and parsed flag."""
    return read_exports(spark, data_dir).protectors.select(
        "seq", "export_id", "protector", "enabled", "protector_name"
    )


def flag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw enabled flag and its parsed value."""
    exports = read_exports(spark, data_dir)
    return readings.profile_flags(exports.protectors, exports.rules)


def key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct protector nickname and its normalized key."""
    exports = read_exports(spark, data_dir)
    return readings.profile_protector_keys(exports.protectors, exports.rules)


def mode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule modes in use and their report labels."""
    return readings.profile_rule_modes(read_exports(spark, data_dir).rules)


def period_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed timestamp for each period bound."""
    return readings.profile_period_bounds(
        read_exports(spark, data_dir).raw("meta")
    ).drop("report_date")


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted report date for each period bound."""
    return readings.profile_period_bounds(
        read_exports(spark, data_dir).raw("meta")
    ).drop("ts")


def time_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time formats in use and the number of parseable values for each."""
    return readings.profile_time_formats(read_events(spark, data_dir))


def local_event_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local timestamps of each export's first and last event."""
    spans = readings.compute_event_spans(read_events(spark, data_dir))
    return spans.select("export_id", "first_local", "last_local")


def epoch_event_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's event time range in epoch microseconds and its duration in seconds."""
    spans = readings.compute_event_spans(read_events(spark, data_dir))
    return spans.select("export_id", "first_micros", "last_micros", "span_seconds")


def _run_event_ingestion(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    output_dir = new_scratch_path(spark, "events")
    with temporary_folders():
        return files.ingest_events(
            unpack_to_export_folders(spark, data_dir, "events"), output_dir, **options
        )

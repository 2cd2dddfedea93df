"""Event datasets: typed and partitioned by day, or raw and partitioned by severity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moatwatch.functions.cells import SEVERITY_COLUMNS, has_known_severity
from moatwatch.functions.times import LOCAL_ZONE, to_local_timestamp, local_day
from moatwatch.session import concurrent_partition_writes
from moatwatch.sources.records import (
    EVENT_VALUE_COLUMNS,
    to_raw_events,
    filter_valid_timestamps,
)
from moatwatch.sources.sinks import write_dataset


class TimestampParseError(ValueError):
    """Raised when an event time cannot be parsed in strict mode."""


def with_local_time(events: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return events with a valid timestamp, adding ``ts_local`` and ``local_day`` in ``zone``."""
    leading_cols = ["seq", "export_id", "ts"]
    extra_cols = [
        name
        for name in events.columns
        if name not in {*leading_cols, "event_time", *EVENT_VALUE_COLUMNS}
    ]
    return filter_valid_timestamps(events).select(
        *leading_cols,
        to_local_timestamp(col("ts"), zone).alias("ts_local"),
        local_day(col("ts"), zone).alias("local_day"),
        *EVENT_VALUE_COLUMNS,
        *extra_cols,
    )


def store_events(
    events: DataFrame, output_dir: str, *, strict: bool = False, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Write ``events`` partitioned by local day and return the written dataset.

    Rows with unparseable timestamps are written unchanged to ``quarantine``. With ``strict``, any
    such row fails the load instead, before existing output is modified.
    """
    invalid_events = to_raw_events(events.where(col("ts").isNull()))
    if strict and (
        bad_row := invalid_events.select("export_id", "seq", "event_time").first()
    ):
        raise TimestampParseError(
            f"export {bad_row.export_id}, row {bad_row.seq}: {bad_row.event_time!r} is not an ISO-8601 time"
        )
    write_dataset(invalid_events, output_dir, "quarantine", replace=True)
    by_day = with_local_time(events, zone).hint("rebalance", "local_day")
    return write_dataset(
        by_day, output_dir, "events", split_by="local_day", replace=True
    )


def split_by_severity(events: DataFrame, output_dir: str) -> DataFrame:
    """Write raw events of known severity to ``by_severity/severity=<level>`` and return them."""
    valid_events = events.drop("ts").where(has_known_severity())
    with concurrent_partition_writes(events.sparkSession, len(SEVERITY_COLUMNS)):
        return write_dataset(
            valid_events, output_dir, "by_severity", split_by="severity", replace=True
        )

"""Data profiling: counts of raw values and their parsed equivalents.

Values are matched exactly, so a firewall upgrade that writes ``true`` instead of ``True`` would
silently produce empty reports. These profiles show each distinct raw value and how it is parsed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    translate,
    unix_micros,
)

from moatwatch.functions import times
from moatwatch.functions.measures import count_events
from moatwatch.sources.records import filter_valid_timestamps


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("num_rows"))


def _count_config_values(
    protectors: DataFrame, rules: DataFrame, *columns: str
) -> DataFrame:
    combined = protectors.select(
        lit("protectors").alias("source"), *columns
    ).unionByName(rules.select(lit("rules").alias("source"), *columns))
    return _count_by(combined, "source", *columns)


def profile_flags(protectors: DataFrame, rules: DataFrame) -> DataFrame:
    """Count rows by raw ``flag`` and its parsed ``enabled`` value."""
    return _count_config_values(protectors, rules, "flag", "enabled")


def profile_protector_keys(protectors: DataFrame, rules: DataFrame) -> DataFrame:
    """Count rows by protector ``nickname`` and its ``protector`` join key."""
    return _count_config_values(protectors, rules, "nickname", "protector")


def profile_rule_modes(rules: DataFrame) -> DataFrame:
    """Count rows by ``rule_mode`` and the ``mode_label`` shown in reports."""
    return _count_by(rules, "rule_mode", "mode_label")


def profile_period_bounds(raw_meta: DataFrame) -> DataFrame:
    """Count each period ``bound``, adding its ``ts`` and ``report_date`` (null if malformed)."""
    bounds = raw_meta.select(explode(array("start_date", "end_date")).alias("bound"))
    return _count_by(bounds, "bound").select(
        "bound",
        times.parse_period_bound(col("bound")).alias("ts"),
        times.format_report_date(col("bound")).alias("report_date"),
        "num_rows",
    )


def profile_time_formats(events: DataFrame) -> DataFrame:
    """Count total and parseable event times per format (``spelling``, with digits masked as 9)."""
    format_mask = translate("event_time", "012345678", "999999999").alias("spelling")
    return events.groupBy(format_mask).agg(
        count_events(),
        count("ts").alias("num_readable"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def compute_event_spans(events: DataFrame, zone: str = times.LOCAL_ZONE) -> DataFrame:
    """Return each export's first and last event time, in local time and epoch microseconds."""
    first_ts, last_ts = F.min("ts"), F.max("ts")
    return (
        filter_valid_timestamps(events)
        .groupBy("export_id")
        .agg(
            times.to_local_timestamp(first_ts, zone).alias("first_local"),
            times.to_local_timestamp(last_ts, zone).alias("last_local"),
            unix_micros(first_ts).alias("first_micros"),
            unix_micros(last_ts).alias("last_micros"),
            times.seconds_between(first_ts, last_ts).alias("span_seconds"),
        )
    )

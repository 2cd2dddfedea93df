"""Parse raw records into the four typed tables that every job starts from."""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lit,
    to_json,
    when,
    xxhash64,
)

from moatwatch.functions import cells, times
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import first_row_per_group
from moatwatch.operators.rows import with_non_null_column
from moatwatch.sources.layout import HEADERS, raw_columns, require_columns

BINS_PER_DAY = 4
MIN_BINS = 24

# Maps raw event columns to their typed names. ``event_id`` is an attack type, not a row ID.
EVENT_COLUMN_MAPPING = {
    "event_id": "attack_type",
    "event_severity": "severity",
    "client_ip": "client_ip",
    "client_country_name": "country",
    "client_browser": "browser",
    "client_useragent": "user_agent",
}

EVENT_VALUE_COLUMNS = tuple(EVENT_COLUMN_MAPPING.values())


def parse_events(raw_df: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse events, adding the timestamp ``ts`` (null if invalid). Extra columns pass through."""
    require_columns(raw_df, "events", raw_columns("events"))
    ts = times.parse_event_time(col("event_time"), time_format)
    return raw_df.withColumnsRenamed(EVENT_COLUMN_MAPPING).withColumn("ts", ts)


def to_raw_events(events: DataFrame) -> DataFrame:
    """Convert typed events back to the raw schema so rows can be quarantined unchanged."""
    return events.drop("ts").withColumnsRenamed(
        {typed: raw for raw, typed in EVENT_COLUMN_MAPPING.items()}
    )


def num_bins(
    days: Column, bins_per_day: int = BINS_PER_DAY, min_bins: int = MIN_BINS
) -> Column:
    """Return the number of timeline bins for a period of ``days`` days."""
    return greatest(days * bins_per_day, lit(min_bins))


def parse_meta(
    raw_df: DataFrame, bins_per_day: int = BINS_PER_DAY, min_bins: int = MIN_BINS
) -> DataFrame:
    """Parse each export's first meta record into one row of report parameters.

    The row is ``usable`` if both period bounds and the length in days can be parsed. Otherwise all
    derived columns are null; there is no fallback to a later record if the first is invalid.
    """
    require_columns(raw_df, "meta", raw_columns("meta"))
    start = col("start_date")
    end = col("end_date")
    start_ts = times.parse_period_bound(start)
    end_ts = times.parse_period_bound(end)
    days = when(
        col("range_days").rlike(r"\A\d{1,4}\z"), col("range_days").try_cast("int")
    )
    derived_columns = {
        "start_ts": start_ts,
        "end_ts": end_ts,
        "start_date": times.format_report_date(start),
        "end_date": times.format_report_date(end),
        "range_days": days,
        "num_bins": num_bins(days, bins_per_day, min_bins),
    }
    return (
        first_row_per_group(
            raw_df, ["export_id"], "seq", list(HEADERS["meta"].values())
        )
        .withColumn(
            "usable", start_ts.isNotNull() & end_ts.isNotNull() & days.isNotNull()
        )
        .select(
            "export_id",
            "webapp_id",
            "webapp",
            "policy_name",
            "usable",
            *(
                when(col("usable"), value).alias(name)
                for name, value in derived_columns.items()
            ),
        )
    )


def parse_protectors(raw_df: DataFrame) -> DataFrame:
    """Parse protector records, adding the ``protector`` key and ``enabled`` flag."""
    require_columns(raw_df, "protectors", raw_columns("protectors"))
    return _with_key_and_flag(raw_df)


def parse_rules(
    raw_df: DataFrame, mode_labels: Mapping[str, str] = cells.MODE_LABELS
) -> DataFrame:
    """Parse rule records, adding the ``protector`` key, ``enabled`` flag and ``mode_label``."""
    require_columns(raw_df, "rules", raw_columns("rules"))
    rules = _with_key_and_flag(raw_df.withColumnRenamed("protector", "nickname"))
    return rules.withColumn(
        "mode_label", cells.label_mode(col("rule_mode"), mode_labels)
    )


def _with_key_and_flag(raw_df: DataFrame) -> DataFrame:
    """Add ``protector`` and ``enabled``, keeping the raw values in ``nickname`` and ``flag``."""
    return raw_df.withColumnRenamed("enabled", "flag").withColumns(
        {
            "protector": cells.normalize_key(col("nickname")),
            "enabled": cells.parse_flag(col("flag")),
        }
    )


class Exports:
    """The record tables for any number of complete exports, each loaded lazily on first use.

    ``time_format`` is an additional Spark datetime pattern for parsing event times.
    """

    def __init__(
        self, read_raw: Callable[[str], DataFrame], time_format: str | None = None
    ):
        self._open_raw = read_raw
        self._time_format = time_format
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **raw_tables: DataFrame) -> "Exports":
        """Build from raw DataFrames named ``events``, ``meta``, ``protectors`` and ``rules``."""
        return cls(lambda kind: raw_tables[kind])

    def raw(self, kind: str) -> DataFrame:
        """Return the raw records of the given kind, with all values as received."""
        if kind not in self._opened:
            self._opened[kind] = self._open_raw(kind)
        return self._opened[kind]

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Exports":
        """Return a new ``Exports`` with ``filter_fn`` applied to all four raw tables."""
        return Exports(lambda kind: filter_fn(self.raw(kind)), self._time_format)

    @cached_property
    def events(self) -> DataFrame:
        return parse_events(self.raw("events"), self._time_format)

    @cached_property
    def meta(self) -> DataFrame:
        return parse_meta(self.raw("meta"))

    @cached_property
    def protectors(self) -> DataFrame:
        return parse_protectors(self.raw("protectors"))

    @cached_property
    def rules(self) -> DataFrame:
        return parse_rules(self.raw("rules"))


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Keep events with a valid timestamp."""
    return with_non_null_column(events, "ts", col("ts"))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with both a non-blank client IP and a valid timestamp."""
    return filter_valid_timestamps(events.where(cells.is_not_blank("client_ip")))


def get_export_applications(meta: DataFrame) -> DataFrame:
    """Return ``export_id`` and ``webapp_id`` for exports with a non-blank application ID."""
    return meta.where(cells.is_not_blank("webapp_id")).select("export_id", "webapp_id")


def deduplicate_across_exports(events: DataFrame, meta: DataFrame) -> DataFrame:
    """Deduplicate valid events, recording the number of real occurrences in ``copies``.

    Identical rows within an export are real occurrences, while those across an application's
    exports are re-exported duplicates, so ``copies`` is the maximum count in any single export. An
    export with no application is deduplicated on its own. Of the value columns, only client IP and
    severity are kept.
    """
    digest = xxhash64(to_json(array(*EVENT_VALUE_COLUMNS))).alias("digest")
    event_key = ["ts", "client_ip", "severity"]
    counts_per_export = (
        filter_valid_events(events)
        .groupBy("export_id", *event_key, digest)
        .agg(F.min("seq").alias("seq"), count("*").alias("copies"))
    )
    fallback_key = when(col("webapp_id").isNull(), col("export_id")).alias("alone")
    return (
        with_webapp_id(counts_per_export, meta, "left")
        .groupBy("webapp_id", fallback_key, *event_key, "digest")
        .agg(F.min("seq").alias("seq"), F.max("copies").alias("copies"))
        .drop("alone", "digest")
    )


def with_webapp_id(df: DataFrame, meta: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``webapp_id`` by joining to the export metadata on ``export_id``."""
    return lookup(df, get_export_applications(meta), ["export_id"], how)

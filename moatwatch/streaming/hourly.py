"""Append-only hourly attack counts that are final once published."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_micros, when

from moatwatch.functions.cells import is_high
from moatwatch.functions.measures import sum_counts
from moatwatch.functions.times import HOUR, time_bucket_start
from moatwatch.operators.joins import lookup
from moatwatch.sources.layout import to_ddl, raw_columns
from moatwatch.sources.load_folders import Load, StoredTable
from moatwatch.sources.records import to_raw_events, parse_events
from moatwatch.streaming.jobs import LiveTable
from moatwatch.workspace import stage

LATE, UNREADABLE = "late", "unreadable time"

_HOUR_KEY = ["export_id", "hour_start"]
_ON_TIME_COLUMNS = ("on_time_events", "on_time_high")
_COUNTS_SCHEMA = (
    "export_id bigint, hour_start timestamp, on_time_events bigint, on_time_high bigint"
)

# Placeholder ``seq`` for events from earlier batches, so that they sort first.
_PRIOR_BATCH_SENTINEL = -(2**63)

OPEN_HOURS = StoredTable("open_hours", _COUNTS_SCHEMA, is_rewritten=True)
QUARANTINE = StoredTable(
    "quarantine", to_ddl({**raw_columns("events"), "reason": "string"})
)


class HourlyCounts(LiveTable):
    """Appends the final counts for each export and hour to ``closed_hours`` exactly once.

    Each export has its own watermark: an hour closes when an event from the same export arrives
    with a timestamp at least ``grace_hours`` after the hour ends. Arrival order is by micro-batch,
    then by ``seq``. Events for a closed hour and events with unparseable timestamps are written
    unchanged to ``quarantine``. Spark's built-in watermark is unsuitable because it is shared by
    all exports, advances only between batches and drops late rows.

    The only state kept between batches is ``open_hours``, with at most ``grace_hours + 1`` rows per
    export. It always includes the latest hour, so it also determines the watermark.
    """

    arrival_order = "seq"
    fixed_settings = ("grace_hours",)
    table = StoredTable("closed_hours", _COUNTS_SCHEMA)
    side_tables = (OPEN_HOURS, QUARANTINE)

    def __init__(self, spark: SparkSession, path: str, grace_hours: int = 2):
        if grace_hours < 0:
            raise ValueError("grace_hours must not be negative")
        super().__init__(spark, path)
        self.grace_hours = grace_hours

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return _with_hour(stream_df)

    def absorb(self, load: Load, batch_df: DataFrame) -> None:
        open_hours = self.folders.read(OPEN_HOURS)
        closing_seqs = stage(self._closings(batch_df, open_hours))
        reason = when(col("ts").isNull(), UNREADABLE).when(
            expr("seq >= closed_by"), LATE
        )
        classified_events = lookup(
            batch_df, closing_seqs, _HOUR_KEY, "left"
        ).withColumn("reason", reason)
        load.write(
            QUARANTINE,
            to_raw_events(classified_events.where(col("reason").isNotNull())),
        )

        on_time_events = classified_events.where(col("reason").isNull()).select(
            *_HOUR_KEY,
            lit(1).alias("on_time_events"),
            is_high().cast("int").alias("on_time_high")
        )
        counts = (
            open_hours.unionByName(on_time_events)
            .groupBy(*_HOUR_KEY)
            .agg(*sum_counts(*_ON_TIME_COLUMNS))
        )
        hours = stage(counts.join(closing_seqs, _HOUR_KEY))
        load.write(self.table, hours.where(col("closed_by").isNotNull()))
        load.write(OPEN_HOURS, hours.where(col("closed_by").isNull()))

    def read(self) -> DataFrame:
        """Return the on-time counts, ``late_events`` and ``closed`` flag for each hour with events."""
        closed_hours, open_hours, quarantine = self.folders.read_together(
            *self.tables()
        )
        late_events = _with_hour(parse_events(quarantine.where(col("reason") == LATE)))
        late_events = late_events.select(*_HOUR_KEY, lit(1).alias("late_events"))
        open_hours = open_hours.withColumn("is_open", lit(True))
        return (
            closed_hours.unionByName(open_hours, allowMissingColumns=True)
            .unionByName(late_events, allowMissingColumns=True)
            .groupBy(*_HOUR_KEY)
            .agg(
                *sum_counts(*_ON_TIME_COLUMNS, "late_events"),
                (count("is_open") == 0).alias("closed")
            )
        )

    def published(self) -> DataFrame:
        """Return the closed hours with at least one on-time event."""
        return self.folders.read(self.table)

    def quarantined(self) -> DataFrame:
        """Return the raw rows excluded from the on-time counts, with the ``reason``."""
        return self.folders.read(QUARANTINE)

    def _closings(self, events: DataFrame, open_hours: DataFrame) -> DataFrame:
        """Return the ``seq`` of the event that closes each hour as ``closed_by``, or null if open.

        Only the first event of an hour can close other hours, so the window runs over one row per
        export and hour. This avoids sorting the events themselves.
        """
        arrivals = events.dropna(subset="ts").select(*_HOUR_KEY, "seq")
        arrivals = arrivals.union(
            open_hours.select(*_HOUR_KEY, lit(_PRIOR_BATCH_SENTINEL))
        )
        latest_first = Window.partitionBy("export_id").orderBy(
            -unix_micros("hour_start")
        )
        open_duration = (self.grace_hours + 1) * HOUR
        closing_window = latest_first.rangeBetween(
            Window.unboundedPreceding, -open_duration
        )
        first_arrivals = arrivals.groupBy(*_HOUR_KEY).agg(F.min("seq").alias("seq"))
        return first_arrivals.select(
            *_HOUR_KEY, F.min("seq").over(closing_window).alias("closed_by")
        )


def _with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("hour_start", time_bucket_start(col("ts"), HOUR))

"""Sessionization and rolling counts over event time.

Most keys have few events and use a plain window. Hot keys are detected by sampling and use a
skew-resistant path that never sorts all of a key's rows in one task. Both give the same result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    stack,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from moatwatch.functions.times import micros_between, time_bucket_start
from moatwatch.operators.joins import lookup
from moatwatch.operators.rows import with_non_null_column
from moatwatch.operators.sequences import OrderedGroups
from moatwatch.workspace import stage

# A key is considered hot at roughly SAMPLE_ONE_IN * BUSY_SAMPLES events or more.
SAMPLE_ONE_IN = 1024
BUSY_SAMPLES = 100


def apply_by_key_skew(
    events: DataFrame,
    keys: Sequence[str],
    quiet: Callable[[DataFrame], DataFrame],
    busy: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``busy`` to the events of hot keys and ``quiet`` to the rest, and union the results.

    Events with a null timestamp are dropped.
    """

    def drop_null_timestamps(df: DataFrame) -> DataFrame:
        return with_non_null_column(df, "ts", col("ts"))

    sample = events.where(xxhash64(*keys, "seq") % SAMPLE_ONE_IN == 0)
    hot_keys = stage(sample.groupBy(*keys).count().where(col("count") >= BUSY_SAMPLES))
    if hot_keys.isEmpty():
        return quiet(drop_null_timestamps(events))
    return quiet(
        drop_null_timestamps(lookup(events, hot_keys, keys, "left_anti"))
    ).unionByName(
        busy(drop_null_timestamps(lookup(events, hot_keys, keys, "left_semi")))
    )


def aggregate_time_slots(
    events: DataFrame, keys: Sequence[str], gap: int, measures: Sequence[Column]
) -> DataFrame:
    """Aggregate events per key and ``slot`` of ``gap`` microseconds, with first and last timestamp.

    Events in the same slot are less than ``gap`` apart, so a slot never spans two sessions and
    these aggregates are sufficient for exact sessionization.
    """
    return events.groupBy(*keys, time_bucket_start(col("ts"), gap).alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *measures
    )


def with_session_start(slots: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Sessionize time slots by ``keys`` and add each slot's ``session_start``.

    Inactivity longer than ``gap`` starts a new session. All rows of a key are sorted in one task.
    """
    window = Window.partitionBy(*keys).orderBy("first_ts")
    active_until = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = micros_between(col("_active_until"), col("first_ts"))
    new_session_ts = when(idle_micros.isNull() | (idle_micros > gap), col("first_ts"))
    session_start = F.max(new_session_ts).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return slots.withColumn("_active_until", active_until).select(
        *slots.columns, session_start.alias("session_start")
    )


def with_shared_session_start(
    slots: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Like ``with_session_start``, for slots that are also grouped by a high-cardinality key.

    Sessions are computed without that key, from one row per time slot, and joined back. ``slots``
    is read twice.
    """
    slot_keys = [*keys, "slot"]
    bounds = slots.groupBy(*slot_keys).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    return lookup(
        slots,
        with_session_start(bounds, keys, gap).select(*slot_keys, "session_start"),
        slot_keys,
    )


def rolling_counts(
    events: DataFrame, keys: Sequence[str], span: int, weight: str | None = None
) -> DataFrame:
    """Return ``num_of_events`` and the ``trailing`` count in (ts - span, ts] per key and timestamp.

    Each row counts as one event, or as the value of its ``weight`` column if one is given.
    """
    event_count = F.sum(weight) if weight else count("*")

    def count_by_timestamp(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "ts").agg(event_count.alias("num_of_events"))

    return apply_by_key_skew(
        events,
        keys,
        # Repartition by key so the aggregation and the window share one shuffle.
        quiet=lambda df: _rolling_counts_windowed(
            count_by_timestamp(df.repartition(*keys)), keys, span
        ),
        busy=lambda df: _rolling_counts_bucketed(
            stage(count_by_timestamp(df)), keys, span
        ),
    )


def _rolling_counts_windowed(
    counts: DataFrame, keys: Sequence[str], span: int
) -> DataFrame:
    """Compute rolling counts as the difference of two running sums.

    This avoids a sliding frame, which Spark would re-aggregate for every row.
    """
    window = Window.partitionBy(*keys).orderBy(unix_micros("ts"))

    def cumulative_count(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return zeroifnull(F.sum("num_of_events").over(frame))

    return counts.withColumn("trailing", cumulative_count(0) - cumulative_count(-span))


def _rolling_counts_bucketed(
    counts: DataFrame, keys: Sequence[str], span: int
) -> DataFrame:
    """Compute rolling counts as a running sum of deltas.

    Each count is added at ``ts`` and subtracted at ``ts + span``. On ties, subtractions sort first.
    """
    micros = unix_micros("ts")
    event_count = col("num_of_events")
    deltas = stack(
        lit(2), 2 * micros + 1, event_count, 2 * (micros + span), -event_count
    )
    delta_rows = counts.select("*", deltas.alias("step", "change"))
    running_sums = OrderedGroups(delta_rows, keys, ["step"]).with_running_sum(
        "trailing", col("change")
    )
    return running_sums.where(col("change") > 0).drop("step", "change")

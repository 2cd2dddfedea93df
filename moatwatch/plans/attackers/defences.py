"""Simulate per-address rate limits and bans against historical events.

The simulations expect the output of ``deduplicate_across_exports``, since an event that was
exported twice is still only one request.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    unix_micros,
    when,
)

from moatwatch.functions.measures import sum_event_counts, sum_counts
from moatwatch.functions.times import MINUTE
from moatwatch.operators.rows import expand_dimensions
from moatwatch.operators.sequences import OrderedGroups
from moatwatch.operators.time_windows import rolling_counts
from moatwatch.task_sizes import bounded_tasks
from moatwatch.workspace import stage

RATE_LIMITS_PER_MINUTE = (5, 10, 20, 50, 100, 200)
BAN_MINUTES = (1, 10, 60, 24 * 60, 7 * 24 * 60)


def simulate_rate_limits(
    deduplicated: DataFrame, limits: Sequence[int] = RATE_LIMITS_PER_MINUTE
) -> DataFrame:
    """Count the events exceeding each ``rate_limit`` in a 60-second sliding window per address.

    Blocked events still count towards the rate, so an address stays blocked until it slows down.
    """
    excess = greatest(col("trailing") - col("rate_limit"), lit(0))
    events = stage(deduplicated.select("client_ip", "ts", "seq", "copies"))
    with bounded_tasks(events):
        rates = rolling_counts(events, ["client_ip"], MINUTE, weight="copies")
        scenarios = expand_dimensions(rates, rate_limit=limits)
        results = scenarios.withColumn("stopped_events", least(excess, "num_of_events"))
        return stage(_summarise_impact(results, "rate_limit", ["stopped_events"]))


def simulate_bans(
    deduplicated: DataFrame, ban_minutes: Sequence[int] = BAN_MINUTES
) -> DataFrame:
    """Count the events blocked by banning an address after a high-severity event, per ban duration.

    A ban covers all applications, starts just after the triggering event and lasts up to and
    including ``ban_minutes`` later. Every further high-severity attempt renews it.
    """
    counts = deduplicated.groupBy("client_ip", unix_micros("ts").alias("micros")).agg(
        *sum_event_counts()
    )
    # Emit each ban as a separate row that sorts after its trigger, so the trigger is not blocked.
    is_ban = explode(when(col("num_high") > 0, lit([0, 1])).otherwise(lit([0])))
    timeline = stage(counts).withColumn("is_ban", is_ban)
    timeline = timeline.withColumn("step", 2 * col("micros") + col("is_ban"))
    with_last_ban = OrderedGroups(timeline, ["client_ip"], ["step"]).with_running_max(
        "banned_at", when(col("is_ban") == 1, col("micros"))
    )
    ban_duration = col("ban_minutes").cast("bigint") * MINUTE
    is_blocked = col("micros") <= col("banned_at") + ban_duration
    results = expand_dimensions(
        with_last_ban.where(col("is_ban") == 0), ban_minutes=ban_minutes
    ).withColumns(
        {
            "stopped_events": when(is_blocked, col("num_of_events")),
            "stopped_high": when(is_blocked, col("num_high")),
        }
    )
    return _summarise_impact(results, "ban_minutes", ["stopped_events", "stopped_high"])


def _summarise_impact(
    results: DataFrame, setting_col: str, count_columns: Sequence[str]
) -> DataFrame:
    return (
        results.groupBy(setting_col, "client_ip")
        .agg(*sum_counts("num_of_events", *count_columns))
        .groupBy(setting_col)
        .agg(
            *sum_counts(*count_columns),
            count_if(col("stopped_events") > 0).alias("stopped_attackers"),
            (F.sum("stopped_events") / F.sum("num_of_events")).alias("share"),
        )
    )

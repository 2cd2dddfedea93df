"""Attack trends: weekly heatmap, hourly spike detection and period-over-period comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    nullif,
    sqrt,
    try_divide,
    unix_micros,
    weekday,
    when,
    zeroifnull,
)

from moatwatch.functions.cells import (
    SEVERITIES,
    blank_as_null,
    has_known_severity,
    is_not_blank,
)
from moatwatch.functions.measures import count_events, sum_counts
from moatwatch.functions.numbers import to_wide_decimal
from moatwatch.functions.times import (
    HOUR,
    LOCAL_ZONE,
    local_day,
    local_hour,
    time_bucket_start,
)
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import top_n_per_group, with_share
from moatwatch.operators.rows import expand_dimensions
from moatwatch.sources.records import filter_valid_timestamps, with_webapp_id
from moatwatch.workspace import stage


def build_heatmap(events: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count events by severity, local weekday (1 is Monday) and hour, zero-filling empty cells."""
    observed = filter_valid_timestamps(events.where(has_known_severity())).select(
        "severity",
        (weekday(local_day(col("ts"), zone)) + 1).alias("weekday"),
        local_hour(col("ts"), zone).alias("hour"),
        lit(1).alias("num_of_events"),
    )
    placeholder_row = events.sparkSession.range(1).select(lit(0).alias("num_of_events"))
    grid = expand_dimensions(
        placeholder_row, severity=SEVERITIES, weekday=range(1, 8), hour=range(24)
    )
    cells = observed.unionByName(grid).groupBy("severity", "weekday", "hour")
    return with_share(cells.agg(*sum_counts("num_of_events")), ["severity"])


def find_spikes(
    events: DataFrame,
    meta: DataFrame,
    min_events: int = 50,
    baseline_hours: int = 24,
    z_threshold: int = 3,
) -> DataFrame:
    """Find hours in which an application's event count spiked above its trailing baseline.

    Hours without events have no row and add nothing to the sums, so they implicitly count as 0.
    The test uses integer arithmetic, so rounding cannot flag an hour exactly at the threshold.
    """
    count = to_wide_decimal(col("num_of_events"))
    hourly_counts = (
        filter_valid_timestamps(events)
        .groupBy("export_id", time_bucket_start(col("ts"), HOUR).alias("hour_start"))
        .agg(count_events())
    )
    baseline_window = (
        Window.partitionBy("webapp_id")
        .orderBy(unix_micros("hour_start"))
        .rangeBetween(-baseline_hours * HOUR, -HOUR)
    )
    total = zeroifnull(F.sum(count).over(baseline_window))
    sum_of_squares = zeroifnull(F.sum(count * count).over(baseline_window))
    # Scale the excess by baseline_hours and the variance by its square to keep both integers.
    excess = count * baseline_hours - col("total")
    variance = col("squares") * baseline_hours - col("total") * col("total")
    return (
        with_webapp_id(hourly_counts, meta)
        .groupBy("webapp_id", "hour_start")
        .agg(*sum_counts("num_of_events"))
        .withColumns({"total": total, "squares": sum_of_squares})
        .where(
            (count >= min_events)
            & (excess > 0)
            & (excess * excess > variance * z_threshold**2)
        )
        .select(
            "webapp_id",
            "hour_start",
            "num_of_events",
            (col("total").cast("double") / baseline_hours).alias("baseline_mean"),
            (sqrt(variance) / baseline_hours).alias("baseline_sd"),
        )
    )


def find_previous_periods(meta: DataFrame) -> DataFrame:
    """Match each usable export to its application's latest other export that ends at its start."""
    periods = meta.where(col("usable") & is_not_blank("webapp_id"))
    # Two candidates are enough: only a zero-length export can be its own first candidate.
    candidates = top_n_per_group(
        periods, ["webapp_id", "end_ts"], [desc("export_id")], 2
    ).select(
        "webapp_id",
        col("end_ts").alias("start_ts"),
        col("export_id").alias("candidate"),
    )
    return (
        lookup(periods, candidates, ["webapp_id", "start_ts"], "left")
        .groupBy("export_id", "webapp_id")
        .agg(F.max(nullif("candidate", "export_id")).alias("prev_export_id"))
    )


def compare_periods(events: DataFrame, meta: DataFrame) -> DataFrame:
    """Compare each export's events and attackers with the application's previous period."""
    pairs = stage(find_previous_periods(meta))
    ip_counts = stage(
        events.groupBy(
            "export_id", blank_as_null("client_ip").alias("attacker")
        ).count()
    )
    export_totals = ip_counts.groupBy("export_id").agg(
        F.sum("count"), F.count("attacker")
    )
    attackers = ip_counts.where(col("attacker").isNotNull()).select(
        "export_id", "attacker"
    )
    exports_with_previous = pairs.where(col("prev_export_id").isNotNull())
    returning = lookup(
        lookup(attackers, exports_with_previous, ["export_id"]),
        attackers.toDF("prev_export_id", "attacker"),
        ["prev_export_id", "attacker"],
        "left_semi",
    )
    current = pairs.join(
        export_totals.toDF("export_id", "num_of_events", "attackers"),
        "export_id",
        "left",
    )
    current = current.join(
        returning.groupBy("export_id").agg(F.count("*").alias("both")),
        "export_id",
        "left",
    )
    previous = export_totals.toDF("prev_export_id", "prev_events", "prev_attackers")
    comparison = {
        "prev_events": col("prev_events"),
        "growth": try_divide(col("num_of_events") - col("prev_events"), "prev_events"),
        "new_attackers": col("attackers") - col("both"),
        "returning_attackers": col("both"),
        "departed_attackers": col("prev_attackers") - col("both"),
    }
    has_previous = col("prev_export_id").isNotNull()
    return (
        lookup(current, previous, ["prev_export_id"], "left")
        .fillna(
            0, ["num_of_events", "attackers", "both", "prev_events", "prev_attackers"]
        )
        .select(
            "export_id",
            "webapp_id",
            "num_of_events",
            "prev_export_id",
            *(
                when(has_previous, value).alias(name)
                for name, value in comparison.items()
            ),
        )
    )

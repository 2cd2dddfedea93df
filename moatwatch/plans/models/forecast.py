"""Forecast a week of hourly attack counts from historical daily and weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    least,
    lit,
    make_timestamp,
    percentile,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    weekday,
    when,
    zeroifnull,
)

from moatwatch.functions.cells import SEVERITIES, has_known_severity
from moatwatch.functions.measures import count_events
from moatwatch.functions.times import (
    HOUR,
    LOCAL_ZONE,
    WEEK_DAYS,
    local_day,
    local_hour,
    time_bucket_start,
)
from moatwatch.operators.rows import expand_dimensions
from moatwatch.plans.models.holdout import LastWeek
from moatwatch.sources.records import filter_valid_timestamps
from moatwatch.workspace import stage

# Age at which a day's weight decays to a quarter. The weight never reaches zero.
DECAY_DAYS = 28

# Weighted medians require integer frequencies, so weights are scaled by this factor.
_FIXED_POINT_SCALE = 10**9


def forecast_last_week(events: DataFrame) -> DataFrame:
    """Return actual and forecast event counts for every severity and hour of the last week.

    The forecast is the weekday baseline times the hour's share of a day times the severity's share
    of events. Using 35 parameters instead of one per severity and hour avoids repeating the prior
    week's spikes, as a seasonal naive forecast would. All earlier days contribute, weighted by
    volume and age. After the hourly aggregation, the data size depends only on the date range.
    """
    severity = when(has_known_severity(), col("severity")).alias("severity")
    hourly_counts = stage(
        _with_calendar_features(
            filter_valid_timestamps(events)
            .groupBy(severity, time_bucket_start(col("ts"), HOUR).alias("hour_start"))
            .agg(count_events())
        )
    )
    week = LastWeek.of(hourly_counts)
    history = _with_day_weights(
        week.before(hourly_counts.where(col("severity").isNotNull())), week
    )
    daily_counts = history.select(
        "local_day", "weekday", "day_events", "weight"
    ).distinct()
    actuals = hourly_counts.select("severity", "hour_start", "num_of_events")
    return (
        expand_dimensions(
            _with_calendar_features(_generate_week_hours(week, events)),
            severity=SEVERITIES,
        )
        .join(_weekday_baselines(daily_counts), "weekday", "left")
        .join(_hour_shares(history, daily_counts), "hour", "left")
        .join(_severity_shares(history), "severity", "left")
        .join(actuals, ["severity", "hour_start"], "left")
        .select(
            "severity",
            "hour_start",
            zeroifnull("num_of_events").alias("actual_events"),
            zeroifnull(col("level") * col("hour_share") * col("severity_share")).alias(
                "forecast_events"
            ),
        )
    )


def _with_calendar_features(df: DataFrame) -> DataFrame:
    day = local_day(col("hour_start"))
    return df.withColumns(
        {
            "local_day": day,
            "weekday": weekday(day),
            "hour": local_hour(col("hour_start")),
        }
    )


def _generate_week_hours(week: LastWeek, events: DataFrame) -> DataFrame:
    ts_parts = (
        week.first_day.year,
        week.first_day.month,
        week.first_day.day,
        0,
        0,
        0,
        LOCAL_ZONE,
    )
    start_micros = unix_micros(make_timestamp(*map(lit, ts_parts)))
    hours = events.sparkSession.range(0, WEEK_DAYS * 24, numPartitions=1)
    return hours.select(
        timestamp_micros(start_micros + col("id") * HOUR).alias("hour_start")
    )


def _with_day_weights(hourly_counts: DataFrame, week: LastWeek) -> DataFrame:
    """Add each day's ``day_events`` and ``weight``, and each row's ``share`` of its day.

    Days below the typical volume are down-weighted proportionally, since very low counts more often
    mean bad timestamps or missing exports than a quiet day. Spikes are capped at a typical weight.
    """
    daily_counts = hourly_counts.groupBy("local_day").agg(
        F.sum("num_of_events").alias("day_events")
    )
    typical_volume = daily_counts.agg(
        percentile("day_events", 0.5, ceil(sqrt("day_events")))
    ).scalar()
    completeness = least(col("day_events") / typical_volume, lit(1))
    weight = ceil(
        _FIXED_POINT_SCALE * completeness / (1 + week.days_before() / DECAY_DAYS) ** 2
    )
    share = col("num_of_events") / col("day_events")
    return stage(
        hourly_counts.join(daily_counts, "local_day").withColumns(
            {"weight": weight, "share": share}
        )
    )


def _weighted_median(value: Column | str) -> Column:
    return percentile(value, 0.5, col("weight"))


def _weekday_baselines(daily_counts: DataFrame) -> DataFrame:
    """Return each weekday's weighted median count, using the overall median where data is sparse."""
    overall = daily_counts.agg(
        _weighted_median("day_events").alias("day_events"),
        ceil(F.max("weight") / 4).alias("weight"),
    )
    priors = expand_dimensions(overall.dropna(), weekday=range(WEEK_DAYS))
    samples = daily_counts.drop("local_day").unionByName(priors)
    return samples.groupBy("weekday").agg(_weighted_median("day_events").alias("level"))


def _hour_shares(history: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Return each hour's normalised median share of a day, or its mean if all medians are zero."""
    shares = history.groupBy("local_day", "hour").agg(F.sum("share").alias("share"))
    share = zeroifnull("share")
    weighted_mean = F.sum(share * col("weight")) / F.sum("weight")
    normalised_median = try_divide(
        "typical", F.sum("typical").over(Window.partitionBy())
    )
    return (
        expand_dimensions(daily_counts, hour=range(24))
        .join(shares, ["local_day", "hour"], "left")
        .groupBy("hour")
        .agg(_weighted_median(share).alias("typical"), weighted_mean.alias("mean"))
        .select("hour", coalesce(normalised_median, "mean").alias("hour_share"))
    )


def _severity_shares(history: DataFrame) -> DataFrame:
    """Return each severity's weighted mean share of daily events."""
    totals = history.groupBy("severity").agg(
        F.sum(col("share") * col("weight")).alias("sum")
    )
    share = col("sum") / F.sum("sum").over(Window.partitionBy())
    return totals.select("severity", share.alias("severity_share"))

"""Anomaly detection for exports that deviate from their application's baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from moatwatch.functions.cells import blank_as_null
from moatwatch.functions.times import local_hour
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import with_overall_rank
from moatwatch.sources.records import with_webapp_id
from moatwatch.workspace import stage

DIMENSIONS = ("attack_type", "country", "hour")

# Event count at which an export has weight 0.5 in the baseline. The weight saturates towards 1,
# so a single high-volume export cannot make all the others look anomalous.
HALF_WEIGHT_EVENTS = 50

# Weight of the fleet-wide prior relative to an application's own exports.
FLEET_WEIGHT = 0.25

# Z-score (number of standard errors) for the Wilson lower bound on an observed share.
WILSON_Z_SCORE = 3


def rank_anomalous_exports(events: DataFrame, meta: DataFrame) -> DataFrame:
    """Rank exports across applications by descending anomaly score, with their top contributor.

    The baseline distribution is estimated from the application's *other* exports, smoothed towards
    the fleet-wide distribution when those are few. ``<dimension>_shift`` is the share of the
    export's events that significantly exceeds the baseline in that dimension, from 0 to 1, and
    ``score`` is the mean of the three shifts. ``dimension`` and ``value`` identify the largest
    single excess, with its observed ``share`` and baseline ``normal_share``.
    """
    excess = col("excess")
    shifts = {
        f"{name}_shift": zeroifnull(F.sum(when(col("dimension") == name, excess)))
        for name in DIMENSIONS
    }
    top_contributor = F.max(
        struct(excess, "dimension", "value", "share", "normal_share")
    )
    scored = (
        _compute_excess_shares(events, meta)
        .groupBy("export_id", "webapp_id")
        .agg(
            (sum(shifts.values()) / len(shifts)).alias("score"),
            *(shift.alias(name) for name, shift in shifts.items()),
            top_contributor.dropFields("excess").alias("reason"),
        )
        .select("export_id", "webapp_id", "score", *shifts, "reason.*")
    )
    ranked = with_overall_rank(scored, [desc("score"), asc("export_id")])
    return ranked.select("rank", *scored.columns)


def _compute_excess_shares(events: DataFrame, meta: DataFrame) -> DataFrame:
    """Compute the significant excess over the baseline share per export, dimension and value."""
    unpivoted = events.select(
        "export_id",
        "attack_type",
        blank_as_null("country").alias("country"),
        local_hour(col("ts")).cast("string").alias("hour"),
    ).unpivot("export_id", list(DIMENSIONS), "dimension", "value")
    counts = stage(unpivoted.dropna().groupBy(*unpivoted.columns).count())
    count, total = col("count"), col("total")
    export_totals = with_webapp_id(
        counts.groupBy("export_id", "dimension").agg(F.sum(count).alias("total")), meta
    ).withColumn("weight", total / (total + HALF_WEIGHT_EVENTS))
    shares = stage(
        lookup(counts, export_totals, ["export_id", "dimension"]).withColumns(
            {"share": count / total, "vote": col("weight") * count / total}
        )
    )
    keys_by_aggregate = {
        "own_votes": ["dimension", "webapp_id", "value"],
        "own_weight": ["dimension", "webapp_id"],
        "fleet_votes": ["dimension", "value"],
        "fleet_weight": ["dimension"],
    }
    joined = shares
    for name, keys in keys_by_aggregate.items():
        joined = lookup(
            joined, shares.groupBy(*keys).agg(F.sum("vote").alias(name)), keys
        )
    fleet_share = col("fleet_votes") / col("fleet_weight")
    baseline_share = (col("own_votes") - col("vote") + FLEET_WEIGHT * fleet_share) / (
        col("own_weight") - col("weight") + FLEET_WEIGHT
    )
    excess = greatest(_wilson_lower_bound(count, total) - baseline_share, lit(0.0))
    return joined.withColumns({"normal_share": baseline_share, "excess": excess})


def _wilson_lower_bound(count: Column, total: Column) -> Column:
    """Return the Wilson score lower bound, which keeps small samples from looking extreme."""
    margin = WILSON_Z_SCORE * sqrt(count * (1 - count / total) + WILSON_Z_SCORE**2 / 4)
    return (count + WILSON_Z_SCORE**2 / 2 - margin) / (total + WILSON_Z_SCORE**2)

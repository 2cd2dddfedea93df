"""Heavy-hitter user agents and inter-arrival time quantiles per attack type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from moatwatch.functions.times import SECOND
from moatwatch.plans.attackers.behaviour import get_attack_transitions

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

SKETCHES_PER_MERGE = 256


def find_heavy_hitter_agents(events: DataFrame, k: int = 500) -> DataFrame:
    """Find the (attack type, user agent) pairs that account for at least ``1 / k`` of events.

    Most user agents are rare, long strings, so counting them all would need a large shuffle.
    Instead, each scan task builds a top-k sketch of the pair hashes, and the sketches are merged in
    groups. Each group undercounts a pair by less than a quarter of the threshold share, so the top
    ``2 * k`` hashes by summed count include all heavy hitters. Only these candidates are counted.
    """
    key_columns = ["attack_type", "user_agent"]
    hashed_pairs = events.dropna(subset=key_columns).select(
        *key_columns, xxhash64(*key_columns).alias("hash")
    )
    candidates = (
        hashed_pairs.select(
            "hash", floor(spark_partition_id() / SKETCHES_PER_MERGE).alias("group")
        )
        .groupBy("group")
        .agg(expr(f"approx_top_k(hash, {4 * k}, {32 * k})").alias("frequent"))
        .select(inline("frequent"))
        .groupBy(col("item").alias("candidate"))
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"))
        .limit(2 * k)
        .select("candidate")
    )
    is_candidate = col("candidate").isNotNull()
    # Group all non-candidate pairs under null to compute the total in the same pass.
    return (
        hashed_pairs.join(
            broadcast(candidates), col("hash") == col("candidate"), "left"
        )
        .groupBy(*(when(is_candidate, col(name)).alias(name) for name in key_columns))
        .agg(count("*").alias("approx_events"))
        .withColumn("total_events", F.sum("approx_events").over(Window.partitionBy()))
        .dropna(subset=key_columns)
        .where(col("approx_events") * k >= col("total_events"))
    )


def estimate_gap_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of the seconds since the attacker's previous event, per attack type.

    The relative rank error is at most ``1 / accuracy``. Sketches are built per task and then
    merged, which avoids a full sort of the gaps of a frequent attack type.
    """
    quantiles = percentile_approx(
        col("gap") / SECOND, list(QUANTILES.values()), accuracy
    )
    return (
        get_attack_transitions(events)
        .where(col("attack_type").isNotNull())
        .groupBy("attack_type")
        .agg(
            count("*").alias("num_gaps"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )

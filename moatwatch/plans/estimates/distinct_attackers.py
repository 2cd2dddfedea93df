"""Distinct attacker estimates from stored HyperLogLog sketches, mergeable across days and types."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from moatwatch.functions.measures import count_events, sum_counts
from moatwatch.functions.times import LOCAL_ZONE, local_day
from moatwatch.sources.records import filter_valid_events
from moatwatch.sources.sinks import write_dataset

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def store_sketches(
    events: DataFrame, output_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Write ``attacker_sketches``, one per attack type and local day, and return them."""
    sketches = (
        filter_valid_events(events.where(col("attack_type").isNotNull()))
        .groupBy("attack_type", local_day(col("ts"), zone).alias("local_day"))
        .agg(
            count_events(),
            hll_sketch_agg("client_ip", SKETCH_PRECISION).alias("sketch"),
        )
    )
    return write_dataset(sketches, output_dir, "attacker_sketches")


def estimate_attackers(sketches: DataFrame) -> DataFrame:
    """Return exact event counts and estimated distinct attackers, cubed by attack type and day."""
    all_types = grouping("attack_type") == 1
    all_days = grouping("local_day") == 1
    level = (
        when(all_types & all_days, "total")
        .when(all_types, "day")
        .when(all_days, "type")
    )
    # A cube over empty input has no grand total, so always add a zero-count placeholder row.
    placeholder_row = sketches.sparkSession.range(1).select(
        lit(0).alias("num_of_events")
    )
    return (
        sketches.unionByName(placeholder_row, allowMissingColumns=True)
        .cube("attack_type", "local_day")
        .agg(
            level.otherwise("type_day").alias("level"),
            *sum_counts("num_of_events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_attackers"),
        )
        .where((col("num_of_events") > 0) | (col("level") == "total"))
        .select(
            "level", "attack_type", "local_day", "num_of_events", "approx_attackers"
        )
    )

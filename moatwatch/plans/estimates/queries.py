"""Approximate queries over all exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from moatwatch.plans.estimates import distinct_attackers, sampling, traffic, watchlist
from moatwatch.sources.tables import read_events
from moatwatch.workspace import new_scratch_path


def approx_distinct_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attackers, cubed by attack type and day, from stored HLL sketches."""
    events = read_events(spark, data_dir)
    sketches = distinct_attackers.store_sketches(
        events, new_scratch_path(spark, "sketches")
    )
    return distinct_attackers.estimate_attackers(sketches)


def approx_heavy_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among (attack type, user agent) pairs."""
    return traffic.find_heavy_hitter_agents(read_events(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate inter-arrival time quantiles per attack type, to identify automated attacks."""
    return traffic.estimate_gap_quantiles(read_events(spark, data_dir))


def approx_watchlist_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the last week's IPs against a Bloom filter of earlier high-severity attackers."""
    return watchlist.screen_last_week(
        read_events(spark, data_dir), new_scratch_path(spark, "watchlist")
    )


def event_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible event sample stratified by attack type, with sampling weights."""
    return sampling.sample_per_type(read_events(spark, data_dir))

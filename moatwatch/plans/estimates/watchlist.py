"""A Bloom filter watchlist of high-severity attackers that can be shared without the raw IPs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moatwatch.functions.measures import sum_counts
from moatwatch.operators.bloom import BloomFilter
from moatwatch.plans.attackers.population import count_daily_activity
from moatwatch.plans.models.holdout import LastWeek
from moatwatch.sources.sinks import write_dataset
from moatwatch.workspace import stage


def store_watchlist(activity: DataFrame, output_dir: str) -> BloomFilter:
    """Write the ``watchlist`` of IPs with a high-severity event and return the stored filter."""
    attackers = activity.where(col("num_high") > 0).select("client_ip").distinct()
    watchlist = BloomFilter.build(attackers, "client_ip")
    return BloomFilter.from_table(
        write_dataset(watchlist.to_table(), output_dir, "watchlist")
    )


def screen_last_week(events: DataFrame, output_dir: str) -> DataFrame:
    """Return the last week's IPs, ``flagged`` if they match a watchlist built from earlier events.

    There are no false negatives, and the false positive rate is about 1 in 3,000.
    """
    daily_counts = stage(count_daily_activity(events))
    last_week = LastWeek.of(daily_counts)
    activity = daily_counts.dropna(subset="client_ip")
    watchlist = store_watchlist(last_week.before(activity), output_dir)
    recent_ips = (
        last_week.within(activity)
        .groupBy("client_ip")
        .agg(*sum_counts("num_of_events"))
    )
    return watchlist.screen(recent_ips, "client_ip", "flagged")

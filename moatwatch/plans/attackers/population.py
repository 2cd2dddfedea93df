"""Attacker population metrics: daily turnover, concentration and shared targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
)

from moatwatch.functions.cells import blank_as_null, is_not_blank
from moatwatch.functions.measures import count_events, count_high_severity
from moatwatch.functions.times import LOCAL_ZONE, WEEK_DAYS, local_day
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import collect_small_groups, with_overall_rank
from moatwatch.sources.records import filter_valid_timestamps, with_webapp_id
from moatwatch.workspace import stage


def count_daily_activity(events: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count total and high-severity events per IP and local day, across all exports.

    Events without an IP are grouped under null, so that every day with events appears.
    """
    client_ip = blank_as_null("client_ip").alias("client_ip")
    day = local_day(col("ts"), zone).alias("local_day")
    return (
        filter_valid_timestamps(events)
        .groupBy(client_ip, day)
        .agg(count_events(), count_high_severity())
    )


def count_daily_turnover(events: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return exact daily counts of active, new, returning and rolling seven-day active IPs.

    Each active day of an IP is expanded forward until a week has passed or the IP is active again.
    This gives at most one row per IP and day, so the rolling total needs no distinct count.
    """
    ip_window = Window.partitionBy("client_ip").orderBy("active_day")
    last_counted_day = least(
        date_add("active_day", WEEK_DAYS - 1),
        date_sub(lead("active_day").over(ip_window), 1),
    )
    is_active = col("local_day") == col("active_day")
    return (
        count_daily_activity(events.where(is_not_blank("client_ip")), zone)
        .select("client_ip", col("local_day").alias("active_day"))
        .withColumns(
            {"is_new": row_number().over(ip_window) == 1, "until": last_counted_day}
        )
        .withColumn(
            "days_on", explode(sequence(lit(0), datediff("until", "active_day")))
        )
        .withColumn("local_day", date_add("active_day", "days_on"))
        .groupBy("local_day")
        .agg(
            count_if(is_active).alias("active_attackers"),
            count_if(is_active & col("is_new")).alias("new_attackers"),
            count_if(is_active & ~col("is_new")).alias("returning_attackers"),
            count("*").alias("active_7d"),
        )
        .where(col("active_attackers") > 0)
    )


def compute_attacker_concentration(events: DataFrame) -> DataFrame:
    """Rank all IPs by event count and compute the cumulative share of events at each rank."""
    counts = (
        events.where(is_not_blank("client_ip")).groupBy("client_ip").agg(count_events())
    )
    order_by = [desc("num_of_events"), asc("client_ip")]
    share = (col("running_total") / col("total")).alias("cumulative_share")
    ranked = with_overall_rank(counts, order_by, summed="num_of_events")
    return ranked.select("client_ip", "rank", "num_of_events", share)


def find_shared_targets(
    events: DataFrame, meta: DataFrame, max_targets: int = 20, min_shared: int = 3
) -> DataFrame:
    """Find pairs of applications attacked by the same IPs, with their Jaccard similarity.

    IPs that attack more than ``max_targets`` applications are excluded as mass scanners, which
    carry no signal about any one target. This also bounds the number of pairs generated per IP.
    """
    export_ips = (
        events.where(is_not_blank("client_ip"))
        .select("export_id", "client_ip")
        .distinct()
    )
    ip_apps = with_webapp_id(export_ips, meta).select("client_ip", "webapp_id")
    targets = stage(
        collect_small_groups(ip_apps, "client_ip", "webapp_id", max_targets).drop(
            "client_ip"
        )
    )
    exploded = targets.select(
        posexplode("members").alias("index", "webapp_id_a"), "members"
    )
    remaining_targets = F.slice("members", col("index") + 2, max_targets)
    pairs = (
        exploded.select("webapp_id_a", explode(remaining_targets).alias("webapp_id_b"))
        .groupBy("webapp_id_a", "webapp_id_b")
        .agg(count("*").alias("num_shared"))
        .where(col("num_shared") >= min_shared)
    )
    attacker_counts = exploded.groupBy("webapp_id_a").count()
    for side in "ab":
        join_key = f"webapp_id_{side}"
        pairs = lookup(
            pairs, attacker_counts.toDF(join_key, f"size_{side}"), [join_key]
        )
    union_size = col("size_a") + col("size_b") - col("num_shared")
    return pairs.select(
        "webapp_id_a",
        "webapp_id_b",
        "num_shared",
        (col("num_shared") / union_size).alias("jaccard"),
    )

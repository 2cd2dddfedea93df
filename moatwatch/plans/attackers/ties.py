"""Graph analyses linking IPs to each other by rare user agents, and to their target applications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, lit, size, struct

from moatwatch.functions.cells import is_not_blank, is_high
from moatwatch.functions.measures import count_events
from moatwatch.operators.graphs import (
    connected_components,
    find_nearest_sources,
    page_rank,
)
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import collect_small_groups
from moatwatch.sources.records import with_webapp_id

MAX_USERS_OF_RARE_AGENT = 10


def group_addresses_by_rare_agent(
    events: DataFrame, max_ips: int = MAX_USERS_OF_RARE_AGENT
) -> DataFrame:
    """Collect IPs into ``members`` for each user agent shared by two to ``max_ips`` IPs.

    A rare user agent is likely one operator's tool, while a common one is no evidence of a link.
    """
    agent_events = events.where(is_not_blank("client_ip") & is_not_blank("user_agent"))
    return collect_small_groups(agent_events, "user_agent", "client_ip", max_ips).where(
        size("members") > 1
    )


def find_campaigns(
    events: DataFrame, max_ips: int = MAX_USERS_OF_RARE_AGENT
) -> DataFrame:
    """Find connected components of IPs sharing rare user agents, identified by their minimum IP."""
    edges = group_addresses_by_rare_agent(events, max_ips).select(
        explode("members").alias("src"), get("members", 0).alias("dst")
    )
    members = connected_components(edges).toDF("client_ip", "campaign")
    campaigns = (
        members.join(events.groupBy("client_ip").agg(count_events()), "client_ip")
        .groupBy("campaign")
        .agg(
            count("*").alias("campaign_size"),
            F.sum("num_of_events").alias("campaign_events"),
        )
    )
    return lookup(members, campaigns, ["campaign"]).select(
        "client_ip", *campaigns.columns
    )


def trace_suspects(
    events: DataFrame, min_high_events: int = 20, max_ips: int = MAX_USERS_OF_RARE_AGENT
) -> DataFrame:
    """Compute each IP's hop distance to the nearest source IP via shared rare user agents.

    Source IPs are those with at least ``min_high_events`` high-severity events.
    """
    sources = (
        events.where(is_not_blank("client_ip") & is_high())
        .groupBy(col("client_ip").alias("node"))
        .count()
        .where(col("count") >= min_high_events)
    )
    distances = find_nearest_sources(
        group_addresses_by_rare_agent(events, max_ips), sources
    )
    return distances.toDF("client_ip", "hops", "nearest_source")


def rank_threats(
    events: DataFrame, meta: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of IPs and applications in the attacker-target graph."""

    def build_node(kind: str, column: str) -> Column:
        return struct(lit(kind).alias("kind"), col(column).alias("node"))

    export_ips = (
        events.where(is_not_blank("client_ip"))
        .select("export_id", "client_ip")
        .distinct()
    )
    edges = (
        with_webapp_id(export_ips, meta)
        .select("client_ip", "webapp_id")
        .distinct()
        .select(
            build_node("address", "client_ip"), build_node("application", "webapp_id")
        )
        .toDF("src", "dst")
    )
    return page_rank(edges, iterations, damping).select("node.*", "degree", "score")

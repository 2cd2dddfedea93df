"""Attack tool fingerprinting from co-occurring attack types and similar user agents."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, size, try_divide

from moatwatch.functions.agents import agent_tokens
from moatwatch.functions.cells import is_not_blank
from moatwatch.operators.itemsets import find_frequent_itemsets
from moatwatch.operators.similarity import find_nearest_sets
from moatwatch.plans.attackers.behaviour import ATTACKER_KEY
from moatwatch.workspace import stage


def find_attack_itemsets(
    events: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_baskets: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of attack types.

    A basket is the set of attack types that one IP used in one export.
    """
    valid_events = events.where(is_not_blank("client_ip") & is_not_blank("attack_type"))
    basket_items = stage(valid_events.select(*ATTACKER_KEY, "attack_type").distinct())
    total_baskets = basket_items.select(*ATTACKER_KEY).distinct().count()
    min_count = max(min_baskets, ceil(total_baskets * min_support))
    return find_frequent_itemsets(
        basket_items, ATTACKER_KEY, "attack_type", min_count, max_size
    ).select(
        col("items").alias("attack_types"),
        size("items").alias("set_size"),
        "num_baskets",
        try_divide("num_baskets", lit(total_baskets)).alias("support"),
    )


def match_unknown_agents(
    events: DataFrame, min_similarity: float = 0.6, tolerance: float = 0.1
) -> DataFrame:
    """Match user agents that the firewall never resolved to a browser to similar resolved ones."""
    agents = stage(
        events.where(is_not_blank("user_agent"))
        .groupBy(col("user_agent").alias("name"))
        .agg(bool_or(is_not_blank("browser")).alias("known"))
        .withColumn("tokens", agent_tokens(col("name")))
    )
    unknown = agents.where(~col("known"))
    known = agents.where("known")
    matches = find_nearest_sets(unknown, known, min_similarity, tolerance)
    return matches.toDF("user_agent", "known_agent", "similarity")

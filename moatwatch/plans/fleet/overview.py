"""Traffic breakdowns aggregated across all exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping, lit, when

from moatwatch.functions.agents import agent_family
from moatwatch.functions.cells import SEVERITY_COLUMNS, blank_as_null, is_not_blank
from moatwatch.functions.measures import count_by_severity, count_events, sum_counts
from moatwatch.operators.joins import lookup, with_group_total
from moatwatch.operators.ranking import DEFAULT_TOP_N, most_frequent_values, with_share


def build_fleet_top_lists(events: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Build the report's four top-N lists across all exports in a single pass over the events."""
    dimensions = events.select(
        "export_id",
        "attack_type",
        col("client_ip").alias("ip"),
        blank_as_null("country").alias("country"),
        blank_as_null("browser").alias("browser"),
    )
    counts = (
        dimensions.unpivot("export_id", None, "dimension", "value")
        .where(col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(count_events(), count_distinct("export_id").alias("num_exports"))
    )
    share_of_all = col("num_of_events") / events.agg(count("*")).scalar()
    return with_share(
        most_frequent_values(counts, ["dimension"], "value", top_n), ["dimension"]
    ).select(
        "dimension",
        "rank",
        "value",
        "num_of_events",
        "num_exports",
        "share",
        share_of_all.alias("share_of_all"),
    )


def roll_up_severities(events: DataFrame, meta: DataFrame) -> DataFrame:
    """Count attacks and exact distinct attackers per application, per policy and in total.

    An unknown policy or application is ``''``, because null marks a rolled-up level.
    """
    rollup_keys = ["policy_name", "webapp_id"]
    ip_counts = events.groupBy(
        "export_id", blank_as_null("client_ip").alias("attacker")
    ).agg(count_events(), *count_by_severity())
    # A rollup over empty input has no grand total, so always add a zero-count placeholder row.
    placeholder_row = events.sparkSession.range(1).select(lit(0).alias("num_of_events"))
    level = when(grouping("policy_name") == 1, "total")
    level = level.when(grouping("webapp_id") == 1, "policy").otherwise("application")
    count_columns = ["num_of_events", *SEVERITY_COLUMNS.values()]
    return (
        lookup(ip_counts, meta.select("export_id", *rollup_keys), ["export_id"], "left")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .fillna("", rollup_keys)
        .rollup(*rollup_keys)
        .agg(
            level.alias("level"),
            *sum_counts(*count_columns),
            count_distinct("attacker").alias("num_attackers"),
        )
        .where((col("num_of_events") > 0) | (col("level") == "total"))
        .select("level", *rollup_keys, *count_columns, "num_attackers")
    )


def attack_mix_by_country(events: DataFrame) -> DataFrame:
    """Compute each attack type's share per country, and its ``lift`` over its global share."""
    counts = (
        events.where(is_not_blank("country") & is_not_blank("attack_type"))
        .groupBy("country", "attack_type")
        .agg(count_events())
    )
    type_totals = counts.groupBy("attack_type").agg(
        F.sum("num_of_events").alias("type_events")
    )
    total_events = counts.agg(F.sum("num_of_events")).scalar()
    share_in_country = col("num_of_events") / col("country_events")
    by_country = with_group_total(
        counts, ["country"], "num_of_events", "country_events"
    )
    return lookup(by_country, type_totals, ["attack_type"]).select(
        *counts.columns,
        share_in_country.alias("share_in_country"),
        (share_in_country / (col("type_events") / total_events)).alias("lift"),
    )


def rank_agent_families(events: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank the top user agent families per attack type, parsing each distinct user agent once."""
    families = (
        events.where(col("attack_type").isNotNull() & col("user_agent").isNotNull())
        .groupBy("attack_type", "user_agent")
        .agg(count_events())
        .groupBy("attack_type", agent_family(col("user_agent")).alias("family"))
        .agg(*sum_counts("num_of_events"), count("*").alias("num_agents"))
    )
    return most_frequent_values(families, ["attack_type"], "family", top_n).select(
        "attack_type", "rank", "family", "num_of_events", "num_agents"
    )

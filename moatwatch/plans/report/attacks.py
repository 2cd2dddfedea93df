"""Attack counts by severity, type, IP address, country, browser and user agent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    upper,
    when,
)

from moatwatch.functions.cells import blank_as_null, is_not_blank
from moatwatch.functions.measures import count_by_severity, count_events, sum_counts
from moatwatch.operators.ranking import DEFAULT_TOP_N, most_frequent_values, with_share
from moatwatch.sources.sinks import write_csv_per_export
from moatwatch.task_sizes import bounded_tasks

OTHERS_TYPE = "Others"
OTHERS_SEVERITY = "INFO"

# Maps column names to their headers in the user-agent CSV.
USER_AGENT_HEADERS = {
    "attack_type": "EVENT_ID",
    "user_agent": "CLIENT_USERAGENT",
    "num_of_events": "count",
}


def filter_by_severity(events: DataFrame, *levels: str) -> DataFrame:
    """Return events whose severity exactly matches one of ``levels``."""
    return events.where(F.col("severity").isin(*levels))


def filter_non_blank(events: DataFrame, *columns: str) -> DataFrame:
    """Drop events with a null or empty value in any of ``columns``."""
    for column in columns:
        events = events.where(is_not_blank(column))
    return events


def count_severities(events: DataFrame, export_ids: DataFrame) -> DataFrame:
    """Count attacks by severity per export, with zeros for ``export_ids`` that have no events."""
    combined = events.select("export_id", "severity").unionByName(
        export_ids.select("export_id"), allowMissingColumns=True
    )
    return combined.groupBy("export_id").agg(*count_by_severity())


def count_type_severity_pairs(events: DataFrame) -> DataFrame:
    """Return the event count and ``first_seq`` per export, attack type and severity."""
    return (
        events.where(F.col("attack_type").isNotNull())
        .groupBy("export_id", "attack_type", "severity")
        .agg(count_events(), F.min("seq").alias("first_seq"))
    )


def _type_label() -> Column:
    """Label an attack type with the severity whose first occurrence is the latest.

    This may differ from the last event's severity: the sequence high, low, high yields ``LOW``.
    """
    first_seen = when(F.col("severity").isNotNull(), F.col("first_seq"))
    return upper(max_by("severity", first_seen)).alias("severity")


def label_attack_types(events: DataFrame) -> DataFrame:
    """Return the count, ``severities`` in first-seen order and label per export and attack type."""
    occurrence = when(F.col("severity").isNotNull(), struct("first_seq", "severity"))
    severities = sort_array(collect_list(occurrence))["severity"].alias("severities")
    return (
        count_type_severity_pairs(events)
        .groupBy("export_id", "attack_type")
        .agg(*sum_counts("num_of_events"), severities, _type_label())
    )


def rank_attack_types(events: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top N attack types per export, plus an ``Others`` row for any remaining types.

    The export total is included as a null attack type that always ranks first, so the remainder
    needs no second pass. ``is_other`` distinguishes that row from a real type named ``Others``.
    """
    keys = ["export_id", "attack_type"]
    counts = (
        count_type_severity_pairs(events)
        .groupingSets([keys, ["export_id"]], *keys)
        .agg(*sum_counts("num_of_events"), _type_label())
    )
    is_other = F.col("attack_type").isNull()
    top_sum = F.sum(when(~is_other, F.col("num_of_events"))).over(
        Window.partitionBy("export_id")
    )
    return (
        most_frequent_values(counts, ["export_id"], "attack_type", top_n + 1)
        .select(
            "export_id",
            when(is_other, top_n + 1).otherwise(F.col("rank") - 1).alias("rank"),
            coalesce("attack_type", lit(OTHERS_TYPE)).alias("attack_type"),
            (F.col("num_of_events") - when(is_other, top_sum).otherwise(0)).alias(
                "num_of_events"
            ),
            when(is_other, OTHERS_SEVERITY)
            .otherwise(F.col("severity"))
            .alias("severity"),
            is_other.alias("is_other"),
        )
        .where(F.col("num_of_events") > 0)
    )


def count_values(events: DataFrame, column: str, name: str) -> DataFrame:
    """Count events per export and non-null value of ``column``, which is aliased to ``name``."""
    return (
        events.where(F.col(column).isNotNull())
        .groupBy("export_id", F.col(column).alias(name))
        .agg(count_events())
    )


def rank_values(
    events: DataFrame, column: str, name: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the N most frequent values of ``column`` per export."""
    ranked = most_frequent_values(
        count_values(events, column, name), ["export_id"], name, top_n
    )
    return ranked.select("export_id", "rank", name, "num_of_events")


def rank_ips(events: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top N client IPs per export. An empty string counts as an IP."""
    return rank_values(events, "client_ip", "ip", top_n)


def rank_countries(events: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top N countries per export, ignoring null and empty values."""
    return rank_values(filter_non_blank(events, "country"), "country", "cn", top_n)


def rank_browsers(events: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top N browsers per export, ignoring null and empty values."""
    return rank_values(filter_non_blank(events, "browser"), "browser", "ua", top_n)


def build_top_lists(events: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Build ``top_ips``, ``top_countries`` and ``top_browsers`` in one pass, one row per export.

    The arrays match ``rank_ips``, ``rank_countries`` and ``rank_browsers``, with shares added.
    """
    list_specs = {
        "top_ips": ("ip", F.col("client_ip")),
        "top_countries": ("cn", blank_as_null("country")),
        "top_browsers": ("ua", blank_as_null("browser")),
    }
    values = posexplode(array(*(col for _, col in list_specs.values()))).alias(
        "list", "value"
    )
    counts = (
        events.select("export_id", values)
        .where(F.col("value").isNotNull())
        .groupBy("export_id", "list", "value")
        .agg(count_events())
    )
    keys = ["export_id", "list"]
    ranked = with_share(most_frequent_values(counts, keys, "value", top_n), keys)

    def collect_top(index: int, name: str) -> Column:
        entry = struct(
            F.col("value").alias(list_specs[name][0]), "num_of_events", "share"
        )
        ranked_entry = when(
            F.col("list") == index, struct("rank", entry.alias("entry"))
        )
        return sort_array(collect_list(ranked_entry))["entry"].alias(name)

    return ranked.groupBy("export_id").agg(
        *(collect_top(*item) for item in enumerate(list_specs))
    )


def count_user_agents(events: DataFrame) -> DataFrame:
    """Count events per export, attack type and raw user agent. Empty values count, nulls do not."""
    return (
        events.where(F.col("attack_type").isNotNull() & F.col("user_agent").isNotNull())
        .groupBy("export_id", "attack_type", "user_agent")
        .agg(count_events())
    )


def write_user_agents(events: DataFrame, output_dir: str) -> DataFrame:
    """Write user-agent counts as CSV to ``user_agents/export_id=<id>``; return the written rows."""
    counts = count_user_agents(events)
    sort_by = ["attack_type", "user_agent"]
    with bounded_tasks(events):
        return write_csv_per_export(
            counts, output_dir, "user_agents", USER_AGENT_HEADERS, sort_by
        )

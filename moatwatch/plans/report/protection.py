"""The report's protection section: enabled protectors and their rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import last_row_per_group
from moatwatch.operators.sequences import OrderedGroups

PROTECTOR_KEY = ["export_id", "protector"]


def filter_enabled(df: DataFrame) -> DataFrame:
    """Return the protectors or rules whose own ``enabled`` flag is true."""
    return df.where("enabled")


def deduplicate_protectors(protectors: DataFrame) -> DataFrame:
    """Keep the last record for each export and non-null protector key."""
    non_null = protectors.where(col("protector").isNotNull())
    return last_row_per_group(
        non_null, PROTECTOR_KEY, "seq", ["enabled", "protector_name"]
    )


def get_active_rules(protectors: DataFrame, rules: DataFrame) -> DataFrame:
    """Return enabled rules whose protector is also enabled."""
    enabled_protectors = filter_enabled(deduplicate_protectors(protectors))
    return lookup(filter_enabled(rules), enabled_protectors, PROTECTOR_KEY, "left_semi")


def with_position(rules: DataFrame) -> DataFrame:
    """Add each rule's 1-based ``position`` within its protector, in file order."""
    numbered = OrderedGroups(rules, PROTECTOR_KEY, ["seq"]).with_running_sum(
        "position", lit(1)
    )
    return numbered.withColumn("position", col("position").cast("int"))


def nest_rules(protectors: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each protector with an array of its enabled ``rules``, in file order.

    The array is empty for an enabled protector with no enabled rules, and null for a disabled one.
    The rules' ``extras`` column is preserved if present.
    """
    fields = [
        name for name in ("rule_name", "mode_label", "extras") if name in rules.columns
    ]
    rule = struct("seq", struct(*fields).alias("rule"))
    grouped_rules = (
        filter_enabled(rules)
        .groupBy(*PROTECTOR_KEY)
        .agg(sort_array(collect_list(rule))["rule"].alias("rules"))
    )
    active_rules = when(col("enabled"), coalesce("rules", array())).alias("rules")
    return (
        deduplicate_protectors(protectors)
        .join(grouped_rules, PROTECTOR_KEY, "left")
        .select(*PROTECTOR_KEY, "enabled", active_rules)
    )

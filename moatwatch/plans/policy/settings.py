"""Compare rule settings over time and across applications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from moatwatch.functions.cells import is_not_blank
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import last_row_per_group
from moatwatch.plans.policy.snapshots import RULE_KEY, changes, get_rule_settings
from moatwatch.sources.records import with_webapp_id
from moatwatch.workspace import stage


def find_drift(rules: DataFrame, meta: DataFrame) -> DataFrame:
    """Return rules added, removed or changed since an application's previous export with rules."""
    settings = stage(with_webapp_id(get_rule_settings(rules), meta))
    change_type = when(col("old").isNull(), "added").when(
        col("new").isNull(), "removed"
    )
    return (
        changes(settings, RULE_KEY, struct("enabled", "rule_mode"))
        .where(col("prev_export_id").isNotNull())
        .select(
            "export_id",
            *RULE_KEY,
            "webapp_id",
            "prev_export_id",
            change_type.otherwise("changed").alias("change"),
            col("old.enabled").alias("old_enabled"),
            col("new.enabled").alias("new_enabled"),
            col("old.rule_mode").alias("old_mode"),
            col("new.rule_mode").alias("new_mode"),
        )
    )


def find_deviations(rules: DataFrame, meta: DataFrame) -> DataFrame:
    """Return rule settings that differ from the majority of applications with the same policy.

    Uses each application's latest export with rules. A setting is the majority only if more than
    half of the applications that have the rule use it.
    """
    settings = get_rule_settings(rules)
    eligible_exports = meta.where(
        is_not_blank("webapp_id") & is_not_blank("policy_name")
    ).join(settings.select("export_id").distinct(), "export_id")
    latest_exports = last_row_per_group(
        eligible_exports, ["webapp_id"], "export_id", ["policy_name", "export_id"]
    )
    current_settings = stage(lookup(settings, latest_exports, ["export_id"]))
    policy_rule_key = ["policy_name", *RULE_KEY]
    majority_settings = (
        current_settings.groupBy(*policy_rule_key, "enabled", "rule_mode")
        .count()
        .groupBy(*policy_rule_key)
        .agg(
            max_by("enabled", "count").alias("usual_enabled"),
            max_by("rule_mode", "count").alias("usual_mode"),
            F.sum("count").alias("num_apps"),
            F.max("count").alias("num_usual"),
        )
        .where(2 * col("num_usual") > col("num_apps"))
    )
    same_mode = col("rule_mode").eqNullSafe(col("usual_mode"))
    return (
        lookup(current_settings, majority_settings, policy_rule_key)
        .where((col("enabled") != col("usual_enabled")) | ~same_mode)
        .select(
            "webapp_id",
            *RULE_KEY,
            "policy_name",
            "export_id",
            "enabled",
            "rule_mode",
            *majority_settings.drop(*policy_rule_key).columns,
        )
    )

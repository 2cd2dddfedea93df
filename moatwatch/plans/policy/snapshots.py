"""Compare an application's exports as successive configuration snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import last_row_per_group
from moatwatch.operators.sequences import OrderedGroups
from moatwatch.workspace import stage

RULE_KEY = ["protector", "rule_name"]


def get_rule_settings(rules: DataFrame) -> DataFrame:
    """Return ``enabled`` and ``rule_mode`` from the last record of each named rule per export."""
    named_rules = rules.where(
        col("protector").isNotNull() & col("rule_name").isNotNull()
    )
    return last_row_per_group(
        named_rules, ["export_id", *RULE_KEY], "seq", ["enabled", "rule_mode"]
    )


def changes(snapshots: DataFrame, key_cols: Sequence[str], value: Column) -> DataFrame:
    """Return the keys whose value differs between consecutive exports of an application.

    ``snapshots`` has one row per ``webapp_id``, ``export_id`` and ``key_cols``. The result adds
    ``prev_export_id`` (null for an application's first export) and the ``old`` and ``new`` values
    (null where the key is absent). Consecutive export IDs are paired first to avoid sorting all of
    an application's rows in one partition.
    """
    exports = snapshots.select("webapp_id", "export_id").distinct()
    ordered_exports = OrderedGroups(exports, ["webapp_id"], ["export_id"])
    export_pairs = stage(ordered_exports.with_previous("export_id"))
    current = snapshots.select("export_id", *key_cols, value.alias("new"))
    previous = current.withColumnsRenamed({"export_id": "prev_export_id", "new": "old"})
    old_values = lookup(previous, export_pairs, ["prev_export_id"]).select(
        "export_id", *key_cols, "old"
    )
    diff = current.join(old_values, ["export_id", *key_cols], "full").where(
        ~col("old").eqNullSafe(col("new"))
    )
    return lookup(diff, export_pairs, ["export_id"])

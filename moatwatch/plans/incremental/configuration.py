"""Incremental configuration history per application, built from full-snapshot exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import last_row_per_group
from moatwatch.operators.sequences import OrderedGroups
from moatwatch.plans.incremental.loads import IncrementalJob
from moatwatch.plans.policy.snapshots import RULE_KEY, changes, get_rule_settings
from moatwatch.plans.report.protection import deduplicate_protectors
from moatwatch.sources.load_folders import Load, StoredTable, partition_by_hash
from moatwatch.sources.records import Exports, with_webapp_id
from moatwatch.workspace import stage


def _latest_rule_settings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("webapp_id", *RULE_KEY).agg(
        max_by("enabled", "last_export_id").alias("enabled"),
        max_by("rule_mode", "last_export_id").alias("rule_mode"),
        F.min("first_export_id").alias("first_export_id"),
        F.max("last_export_id").alias("last_export_id"),
    )


def _latest_export_per_application(rows: DataFrame) -> DataFrame:
    return rows.groupBy("webapp_id").agg(F.max("latest").alias("latest"))


# High-water mark per application: rules last seen before this export are treated as deleted.
LATEST_EXPORTS = StoredTable(
    "latest_exports",
    "webapp_id string, latest bigint",
    combine=_latest_export_per_application,
)


class CurrentRules(IncrementalJob):
    """Maintain the latest settings of every rule seen per application, with a soft-delete flag.

    Loads are append-only and do not read existing data.
    """

    needs = "rules"
    table = StoredTable(
        "current_rules",
        "webapp_id string, protector string, rule_name string, enabled boolean, rule_mode string, "
        "first_export_id bigint, last_export_id bigint",
        combine=_latest_rule_settings,
    )
    side_tables = (LATEST_EXPORTS,)

    def absorb(self, load: Load, exports: Exports) -> None:
        rule_settings = with_webapp_id(
            get_rule_settings(exports.rules), exports.meta
        ).withColumns(
            {"first_export_id": col("export_id"), "last_export_id": col("export_id")}
        )
        written = load.write(self.table, _latest_rule_settings(rule_settings))
        last_seen = written.withColumnRenamed("last_export_id", "latest")
        load.write(LATEST_EXPORTS, _latest_export_per_application(last_seen))

    def read(self) -> DataFrame:
        rules = lookup(
            *self.folders.read_together(self.table, LATEST_EXPORTS), ["webapp_id"]
        )
        is_deleted = col("last_export_id") < col("latest")
        return rules.withColumn("is_deleted", is_deleted).drop("latest")


RUN_KEY = ["webapp_id", "protector", "from_export_id"]


def _latest_run_revisions(runs: DataFrame) -> DataFrame:
    return last_row_per_group(
        runs, RUN_KEY, "revision", ["to_export_id", "state", "revision"]
    )


BY_APPLICATION = partition_by_hash("webapp_id", 32)

# Per-export states are kept because a late-arriving export can split a run, and the state after
# that export cannot be derived from the runs alone.
PROTECTOR_STATES = StoredTable(
    "protector_states",
    "webapp_id string, export_id bigint, protector string, enabled boolean",
    BY_APPLICATION,
)


class ProtectorHistory(IncrementalJob):
    """Maintain an SCD Type 2 history of protector states (on, off or absent) per application.

    Each row is a run of consecutive exports with the same state. A run ends where the next begins,
    and ``to_export_id`` is null for the current one. A load reads only the partitions of the
    affected applications, and writes new revisions only for the runs that it closes, opens or
    deletes. A deleted run is written as a tombstone with a null state.
    """

    needs = "protectors"
    table = StoredTable(
        "protector_history",
        "webapp_id string, protector string, from_export_id bigint, to_export_id bigint, "
        "state string, revision bigint",
        BY_APPLICATION,
        combine=_latest_run_revisions,
    )
    side_tables = (PROTECTOR_STATES,)

    def absorb(self, load: Load, exports: Exports) -> None:
        new_states = with_webapp_id(
            deduplicate_protectors(exports.protectors), exports.meta
        )
        new_states = load.write(PROTECTOR_STATES, new_states)
        affected_apps = new_states.select("webapp_id").distinct()
        partitions = BY_APPLICATION.touched_by(affected_apps)
        stored_states, stored_runs = (
            lookup(
                self.folders.read(table, partitions),
                affected_apps,
                ["webapp_id"],
                "left_semi",
            )
            for table in (PROTECTOR_STATES, self.table)
        )
        states = stage(stored_states.unionByName(new_states))
        run_values = struct("to_export_id", "state")
        joined = _build_state_runs(states).join(
            stored_runs.select(*RUN_KEY, run_values.alias("stored")), RUN_KEY, "full"
        )
        changed_runs = joined.where(~run_values.eqNullSafe(col("stored")))
        load.write(self.table, changed_runs.withColumn("revision", lit(load.number)))

    def read(self) -> DataFrame:
        return super().read().where(col("state").isNotNull()).drop("revision")


def _build_state_runs(states: DataFrame) -> DataFrame:
    group_keys = ["webapp_id", "protector"]
    state = when(col("new"), "on").when(~col("new"), "off").otherwise("absent")
    run_starts = changes(states, ["protector"], col("enabled")).select(
        *group_keys, "export_id", state.alias("state")
    )
    runs = OrderedGroups(stage(run_starts), group_keys, ["export_id"]).with_next(
        "export_id"
    )
    return runs.toDF(*group_keys, "from_export_id", "state", "to_export_id")

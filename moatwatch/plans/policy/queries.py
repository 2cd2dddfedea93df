"""Configuration analyses over all exports in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from moatwatch.plans.policy import advice, audit, effect, rollout, settings
from moatwatch.sources.deliveries import unpack_to_export_folders
from moatwatch.sources.load_folders import LoadFolders
from moatwatch.sources.tables import read_exports
from moatwatch.workspace import new_scratch_path, temporary_folders


def config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned or shadowed rules, empty or overridden protectors, and invalid flags or modes."""
    exports = read_exports(spark, data_dir)
    return audit.audit_config(exports.protectors, exports.rules)


def rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules added, removed or changed between an application's consecutive exports."""
    exports = read_exports(spark, data_dir)
    return settings.find_drift(exports.rules, exports.meta)


def policy_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule settings that differ from the majority of applications with the same policy."""
    exports = read_exports(spark, data_dir)
    return settings.find_deviations(exports.rules, exports.meta)


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per active rule to identify noisy and unused rules."""
    exports = read_exports(spark, data_dir)
    return effect.count_rule_hits(exports.events, exports.protectors, exports.rules)


def events_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each export's attacks that its rules block, sanitise or allow."""
    exports = read_exports(spark, data_dir)
    return effect.count_outcomes(exports.events, exports.protectors, exports.rules)


def protection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each application's unblocked high-severity attack types and how many peers block them."""
    return advice.find_protection_gaps(read_exports(spark, data_dir))


def protection_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attack types that an application stopped blocking, and count the unblocked events."""
    return advice.find_regressions(read_exports(spark, data_dir))


def false_positive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank blocking rules by harmless IPs blocked, to identify candidates for an exception."""
    return advice.find_false_positives(read_exports(spark, data_dir))


def config_rollout_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which attacks the latest delivered configuration would block or allow per export."""
    output = LoadFolders(spark, new_scratch_path(spark, "rollout"))
    with temporary_folders():
        folders = unpack_to_export_folders(
            spark, data_dir, "events", *rollout.CONFIG_KINDS
        )
        if candidate := rollout.find_latest_configuration(folders):
            rollout.preview_rollout(folders, candidate, output)
    return output.read(rollout.PREVIEW_TABLE)

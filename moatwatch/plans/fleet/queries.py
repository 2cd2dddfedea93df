"""Analyses across all applications in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from moatwatch.plans.fleet import overview, quality, reconciliation, trends
from moatwatch.sources.tables import read_events, read_exports
from moatwatch.workspace import new_scratch_path


def fleet_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report's four top-10 lists across all exports combined."""
    return overview.build_fleet_top_lists(read_events(spark, data_dir))


def fleet_severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks and distinct attackers per application, per policy and overall."""
    exports = read_exports(spark, data_dir)
    return overview.roll_up_severities(exports.events, exports.meta)


def country_attack_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source country's attack type distribution with that of all traffic."""
    return overview.attack_mix_by_country(read_events(spark, data_dir))


def top_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 user agent families per attack type, ignoring version numbers."""
    return overview.rank_agent_families(read_events(spark, data_dir))


def weekly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks by severity, local weekday and hour."""
    return trends.build_heatmap(read_events(spark, data_dir))


def attack_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an application's attacks spiked above its trailing 24-hour baseline."""
    exports = read_exports(spark, data_dir)
    return trends.find_spikes(exports.events, exports.meta)


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report with the prior period: growth, and new, returning and departed IPs."""
    exports = read_exports(spark, data_dir)
    return trends.compare_periods(exports.events, exports.meta)


def event_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues per export that would fail or silently distort a report."""
    exports = read_exports(spark, data_dir)
    return quality.profile_events(exports.events, exports.meta)


def export_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's export coverage intervals, labelling gaps and overlaps."""
    return quality.coverage(read_exports(spark, data_dir).meta)


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile events between exports of the same application where their periods overlap."""
    exports = read_exports(spark, data_dir)
    output_dir = new_scratch_path(spark, "reconciliation")
    return reconciliation.reconcile_exports(exports.events, exports.meta, output_dir)

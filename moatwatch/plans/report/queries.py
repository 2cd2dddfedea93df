"""Queries for the full report and each of its sections, over all exports in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from moatwatch.operators.ranking import with_share
from moatwatch.plans.report import (
    applications,
    attacks,
    dataset,
    documents,
    protection,
    timeline,
)
from moatwatch.plans.report.job import run_report_job
from moatwatch.sources.deliveries import unpack_deliveries
from moatwatch.sources.records import EVENT_VALUE_COLUMNS
from moatwatch.sources.sinks import write_csv_per_export
from moatwatch.sources.tables import read_deliveries, read_events, read_exports
from moatwatch.workspace import new_scratch_path, temporary_folders


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the delivered CSV files, write reports and user-agent counts, and return a summary."""
    output_dir = new_scratch_path(spark, "report-job")
    with temporary_folders():
        input_dir = new_scratch_path(spark, "exports")
        unpack_deliveries(read_deliveries(spark, data_dir), input_dir, compact=True)
        return run_report_job(
            spark, input_dir, output_dir, user_agents=True, id_type="bigint"
        )


def report_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each export's full report record, including the data for every chart and table."""
    return dataset.write_reports(
        read_exports(spark, data_dir), new_scratch_path(spark, "reports")
    )


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each export's report as a Markdown document."""
    reports = report_dataset(spark, data_dir)
    return documents.write_documents(reports, new_scratch_path(spark, "documents"))


def application_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one report record per application across its exports, deduplicating overlaps."""
    return applications.build_application_reports(read_exports(spark, data_dir))


def report_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application name and reporting period for each report header."""
    return dataset.build_report_headers(read_exports(spark, data_dir).meta)


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks per export at each of the four severity levels."""
    exports = read_exports(spark, data_dir)
    return attacks.count_severities(exports.events, exports.raw("meta"))


def high_severity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that the reports count as high severity."""
    events = attacks.filter_by_severity(read_events(spark, data_dir), "high")
    return events.select("seq", "export_id", "ts", *EVENT_VALUE_COLUMNS)


def resolved_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for which the firewall resolved both the country and the browser."""
    events = attacks.filter_non_blank(
        read_events(spark, data_dir), "country", "browser"
    )
    return events.select("seq", "export_id", "client_ip", "country", "browser")


def time_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equal-width bins of each export's timeline."""
    exports = read_exports(spark, data_dir)
    return timeline.build_time_bins(exports.events, exports.meta)


def attack_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks per export, time bin and severity."""
    exports = read_exports(spark, data_dir)
    return timeline.unpivot_severity_counts(
        timeline.count_per_bin(exports.events, exports.meta)
    )


def type_severity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and first occurrence per export, attack type and severity."""
    return attacks.count_type_severity_pairs(read_events(spark, data_dir))


def attack_types_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's attack types with their count, severities and report label."""
    return attacks.label_attack_types(read_events(spark, data_dir))


def type_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity label that determines each attack type's colour in the report."""
    return attack_types_labelled(spark, data_dir).select(
        "export_id", "attack_type", "severity"
    )


def attack_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per export and attack type."""
    return attacks.count_values(
        read_events(spark, data_dir), "attack_type", "attack_type"
    )


def top_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 attack types per export with their labels, grouping the rest as Others."""
    return attacks.rank_attack_types(read_events(spark, data_dir))


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 client IPs per export."""
    return attacks.rank_ips(read_events(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 source countries per export."""
    return attacks.rank_countries(read_events(spark, data_dir))


def top_browsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 browsers per export."""
    return attacks.rank_browsers(read_events(spark, data_dir))


def top_ip_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 client IPs per export with their shares of the top-10 total."""
    return with_share(top_ips(spark, data_dir), ["export_id"])


def top_country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 source countries per export with their shares of the top-10 total."""
    return with_share(top_countries(spark, data_dir), ["export_id"])


def top_browser_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 browsers per export with their shares of the top-10 total."""
    return with_share(top_browsers(spark, data_dir), ["export_id"])


def user_agent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per export, attack type and raw user agent."""
    return attacks.count_user_agents(read_events(spark, data_dir))


def user_agent_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each export's counts by attack type and user agent as CSV."""
    return attacks.write_user_agents(
        read_events(spark, data_dir), new_scratch_path(spark, "agents")
    )


def protector_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enabled status of each protection module per export."""
    return protection.deduplicate_protectors(read_exports(spark, data_dir).protectors)


def enabled_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enabled rules, regardless of whether their protector is enabled."""
    rules = protection.filter_enabled(read_exports(spark, data_dir).rules)
    return rules.select("seq", "export_id", "protector", "rule_name", "rule_mode")


def active_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's active rules, numbered within their protector."""
    exports = read_exports(spark, data_dir)
    rules = protection.with_position(
        protection.get_active_rules(exports.protectors, exports.rules)
    )
    return rules.select(
        "seq", "export_id", "protector", "position", "rule_name", "rule_mode"
    )


def active_rule_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each export's active rules and their mode labels as CSV."""
    exports = read_exports(spark, data_dir)
    rules = protection.get_active_rules(exports.protectors, exports.rules)
    headers = {
        "seq": "seq",
        "protector": "protector",
        "rule_name": "name",
        "mode_label": "mode",
    }
    return write_csv_per_export(
        rules, new_scratch_path(spark, "rules"), "active_rules", headers, ["seq"]
    )


def rules_by_protector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's protectors with their enabled rules as a nested array."""
    exports = read_exports(spark, data_dir)
    return protection.nest_rules(exports.protectors, exports.rules)

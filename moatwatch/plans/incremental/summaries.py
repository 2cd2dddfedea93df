"""Incremental attack counts in which a later or more complete export supersedes an earlier one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from moatwatch.functions.cells import SEVERITY_COLUMNS, is_not_blank
from moatwatch.functions.measures import count_events, count_high_severity, sum_counts
from moatwatch.functions.times import local_day
from moatwatch.operators.joins import lookup
from moatwatch.plans.incremental.loads import IncrementalJob
from moatwatch.plans.report.applications import select_largest_daily_exports
from moatwatch.plans.report.attacks import count_severities
from moatwatch.sources.load_folders import BY_LOCAL_DAY, Load, StoredTable
from moatwatch.sources.records import Exports, filter_valid_timestamps, with_webapp_id


def _latest_per_period(summaries: DataFrame) -> DataFrame:
    value_cols = ["export_id", *SEVERITY_COLUMNS.values()]
    return summaries.groupBy("webapp_id", "start_ts", "end_ts").agg(
        *sum_counts("num_exports"),
        *(max_by(name, "export_id").alias(name) for name in value_cols)
    )


class ReportSummaries(IncrementalJob):
    """Maintain severity counts per application and period, using the period's latest export."""

    needs = "meta"
    table = StoredTable(
        "report_summaries",
        "webapp_id string, start_ts timestamp, end_ts timestamp, export_id bigint, "
        "num_exports bigint, num_of_high_attacks bigint, num_of_medium_attacks bigint, "
        "num_of_low_attacks bigint, num_of_info_attacks bigint",
        combine=_latest_per_period,
    )

    def absorb(self, load: Load, exports: Exports) -> None:
        periods = exports.meta.where(col("usable") & is_not_blank("webapp_id"))
        summaries = periods.select(
            "webapp_id", "start_ts", "end_ts", "export_id", lit(1).alias("num_exports")
        ).join(count_severities(exports.events, exports.raw("meta")), "export_id")
        load.write(self.table, summaries)


def _filter_to_largest_daily_exports(counts: DataFrame) -> DataFrame:
    largest_exports = select_largest_daily_exports(counts)
    return lookup(counts, largest_exports, largest_exports.columns, "left_semi")


class DailyRollup(IncrementalJob):
    """Maintain attack counts per application, local day and attack type.

    Each day uses the export with the most events for that day. Rows from a superseded export are
    excluded from reads immediately and removed from the files on compaction.
    """

    needs = "meta"
    table = StoredTable(
        "daily_rollup",
        "webapp_id string, local_day date, attack_type string, export_id bigint, "
        "num_of_events bigint, num_high bigint",
        BY_LOCAL_DAY,
        combine=_filter_to_largest_daily_exports,
    )

    def absorb(self, load: Load, exports: Exports) -> None:
        counts = (
            filter_valid_timestamps(
                exports.events.where(col("attack_type").isNotNull())
            )
            .groupBy(
                "export_id", local_day(col("ts")).alias("local_day"), "attack_type"
            )
            .agg(count_events(), count_high_severity())
        )
        load.write(self.table, with_webapp_id(counts, exports.meta))

"""Build one report per application across all of its exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, max_by, min_by, struct

from moatwatch.functions.cells import is_not_blank
from moatwatch.functions.measures import count_events, sum_counts
from moatwatch.functions.times import DAY, local_day, micros_between
from moatwatch.operators.joins import lookup
from moatwatch.plans.report.dataset import build_reports
from moatwatch.sources.records import Exports, num_bins, with_webapp_id
from moatwatch.workspace import stage


def select_largest_daily_exports(counts: DataFrame) -> DataFrame:
    """Select the export with the most events per application and local day; ties go to the latest."""
    app_day_key = ["webapp_id", "local_day"]
    return (
        counts.groupBy(*app_day_key, "export_id")
        .agg(*sum_counts("num_of_events"))
        .groupBy(*app_day_key)
        .agg(
            max_by("export_id", struct("num_of_events", "export_id")).alias("export_id")
        )
    )


def build_application_reports(exports: Exports) -> DataFrame:
    """Build one report record per ``webapp_id`` from its exports with usable parameters.

    Overlapping exports are deduplicated by taking each day's events from the export that has the
    most. Events without a valid timestamp are grouped as one extra day. The name and protection
    settings come from the latest export. The timeline has four bins per day, from the earliest
    period's start to the latest period's end.
    """
    usable_meta = stage(exports.meta.where(col("usable") & is_not_blank("webapp_id")))
    num_days = ceil(micros_between(F.min("start_ts"), F.max("end_ts")) / DAY)
    app_meta = stage(
        usable_meta.groupBy("webapp_id", "usable").agg(
            F.max("export_id").alias("export_id"),
            max_by("webapp", "export_id").alias("webapp"),
            min_by("start_date", struct("start_ts", "export_id")).alias("start_date"),
            max_by("end_date", struct("end_ts", "export_id")).alias("end_date"),
            num_bins(num_days.cast("int")).alias("num_bins"),
        )
    )
    # The struct makes the join key null-safe, so events without a timestamp also match.
    dated_events = exports.events.withColumn(
        "local_day", struct(local_day(col("ts")).alias("day"))
    )
    export_day_key = ["export_id", "local_day"]
    counts = with_webapp_id(
        dated_events.groupBy(*export_day_key).agg(count_events()), usable_meta
    )
    events = lookup(
        dated_events, stage(select_largest_daily_exports(counts)), export_day_key
    )
    reports = build_reports(
        stage(
            _rekey_by_application(events).drop("event_time", "local_day", "user_agent")
        ),
        _rekey_by_application(app_meta),
        _rekey_by_application(with_webapp_id(exports.protectors, app_meta)),
        _rekey_by_application(with_webapp_id(exports.rules, app_meta)),
    )
    return reports.withColumnRenamed("export_id", "webapp_id")


def _rekey_by_application(df: DataFrame) -> DataFrame:
    return df.drop("export_id").withColumnRenamed("webapp_id", "export_id")

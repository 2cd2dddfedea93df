"""Data quality checks for exports: event-level issues and gaps in period coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack, when

from moatwatch.functions.cells import has_known_severity, is_blank, is_not_blank
from moatwatch.functions.measures import count_events
from moatwatch.operators.joins import lookup
from moatwatch.operators.sequences import OrderedGroups
from moatwatch.sources.records import EVENT_VALUE_COLUMNS
from moatwatch.task_sizes import run_with_bounded_tasks
from moatwatch.workspace import stage


def profile_events(events: DataFrame, meta: DataFrame) -> DataFrame:
    """Count events per export for each data quality issue that fails or distorts a report."""
    return run_with_bounded_tasks(events, lambda df: _count_quality_issues(df, meta))


def _count_quality_issues(events: DataFrame, meta: DataFrame) -> DataFrame:
    ts = col("ts")
    value_checks = {
        "unknown_severities": ~has_known_severity(),
        "blank_ips": is_blank("client_ip"),
        "blank_countries": is_blank("country"),
        "blank_browsers": is_blank("browser"),
    }
    row_count = col("count")
    value_issues = (
        events.groupBy("export_id", "event_time", *EVENT_VALUE_COLUMNS)
        .count()
        .groupBy("export_id")
        .agg(
            *(
                F.sum(row_count * has_issue.cast("int")).alias(name)
                for name, has_issue in value_checks.items()
            ),
            F.sum(row_count - 1).alias("repeats"),
        )
    )
    in_file_order = OrderedGroups(
        events.select("export_id", "seq", ts), ["export_id"], ["seq"]
    )
    periods = meta.select("export_id", "start_ts", "end_ts")
    outside_period_count = count_if((ts < col("start_ts")) | (ts >= col("end_ts")))
    timestamp_issues = (
        lookup(
            in_file_order.with_running_max("latest", ts), periods, ["export_id"], "left"
        )
        .groupBy("export_id")
        .agg(
            count_events(),
            count_if(ts.isNull()).alias("unreadable_times"),
            when(count("start_ts") > 0, outside_period_count).alias("outside_period"),
            count_if(ts < col("latest")).alias("out_of_order"),
        )
    )
    return timestamp_issues.join(value_issues, "export_id")


def coverage(meta: DataFrame) -> DataFrame:
    """Split each application's timeline into intervals covered by a constant number of exports."""
    periods = meta.where(is_not_blank("webapp_id") & (col("start_ts") < col("end_ts")))
    boundary_deltas = stack(lit(2), "start_ts", lit(1), "end_ts", lit(-1)).alias(
        "from_ts", "step"
    )
    changes = (
        periods.select("webapp_id", boundary_deltas)
        .groupBy("webapp_id", "from_ts")
        .agg(F.sum("step").alias("step"))
        .where(col("step") != 0)
    )
    window_keys = (["webapp_id"], ["from_ts"])
    export_counts = OrderedGroups(stage(changes), *window_keys).with_running_sum(
        "num_exports", col("step")
    )
    num_exports = col("num_exports")
    state = (
        when(num_exports == 0, "gap")
        .when(num_exports == 1, "covered")
        .otherwise("overlap")
    )
    return (
        OrderedGroups(export_counts, *window_keys)
        .with_next("from_ts")
        .withColumnRenamed("next_from_ts", "to_ts")
        .where(col("to_ts").isNotNull())
        .select("webapp_id", "from_ts", "to_ts", num_exports, state.alias("state"))
    )

"""Reconciliation of an application's exports where their periods overlap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    least,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from moatwatch.functions.cells import is_not_blank
from moatwatch.functions.measures import sum_counts
from moatwatch.operators.ranges import join_ranges, find_overlaps
from moatwatch.sources.records import EVENT_VALUE_COLUMNS, filter_valid_timestamps
from moatwatch.sources.sinks import write_dataset
from moatwatch.workspace import stage

EXPORT_PAIR_KEY = ["old_export_id", "new_export_id"]


def reconcile_exports(events: DataFrame, meta: DataFrame, output_dir: str) -> DataFrame:
    """Count matched and unmatched events in the shared interval of each overlapping export pair.

    Rows match if their timestamps and all value columns are equal. Duplicates count: an event that
    occurs three times in one export and once in the other gives one match and two unmatched rows.
    ``agreement`` is the match rate, or null if there are no events. Mismatched events are written
    to ``differences``, with their occurrence counts in ``old_copies`` and ``new_copies``.
    """
    periods = meta.where(col("usable") & is_not_blank("webapp_id")).select(
        "webapp_id",
        "export_id",
        unix_micros("start_ts").alias("low"),
        unix_micros("end_ts").alias("high"),
    )
    pairs = find_overlaps(stage(periods), "export_id", ["webapp_id"])
    pairs = stage(pairs.toDF("webapp_id", *EXPORT_PAIR_KEY, "low", "high"))
    event_counts = stage(_compare_event_counts(events, pairs))
    old_count = col("old_copies")
    new_count = col("new_copies")
    differences = event_counts.where(old_count != new_count).select(
        *EXPORT_PAIR_KEY, "event.*", old_count, new_count
    )
    write_dataset(differences, output_dir, "differences")

    matched = least(old_count, new_count)
    counts = {
        "matched_events": matched,
        "only_old": old_count - matched,
        "only_new": new_count - matched,
    }
    pair_totals = (
        event_counts.withColumns(counts)
        .groupBy(*EXPORT_PAIR_KEY)
        .agg(*sum_counts(*counts))
    )
    return (
        pairs.join(pair_totals, EXPORT_PAIR_KEY, "left")
        .fillna(0, list(counts))
        .select(
            *EXPORT_PAIR_KEY,
            "webapp_id",
            timestamp_micros("low").alias("from_ts"),
            timestamp_micros("high").alias("to_ts"),
            *counts,
            try_divide("matched_events", sum(map(col, counts))).alias("agreement"),
        )
    )


def _compare_event_counts(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each event in both exports of a pair, keeping its values only if the counts differ."""
    overlaps = pairs.select(
        explode(array(*EXPORT_PAIR_KEY)).alias("export_id"),
        *EXPORT_PAIR_KEY,
        "low",
        "high",
    )
    event = struct("ts", *EVENT_VALUE_COLUMNS)
    points = filter_valid_timestamps(events).select(
        "export_id", "ts", *EVENT_VALUE_COLUMNS, unix_micros("ts").alias("at")
    )
    old_count, new_count = (
        count_if(col("export_id") == col(side)) for side in EXPORT_PAIR_KEY
    )
    return (
        join_ranges(points, overlaps, "at", ["export_id"])
        .groupBy(*EXPORT_PAIR_KEY, "ts", *EVENT_VALUE_COLUMNS)
        .agg(old_count.alias("old_copies"), new_count.alias("new_copies"))
        .withColumn("event", when(expr("old_copies <> new_copies"), event))
        .drop("ts", *EVENT_VALUE_COLUMNS)
    )

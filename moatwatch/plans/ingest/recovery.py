"""Timestamp recovery for events quarantined because their event time could not be parsed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from moatwatch.functions.times import parse_any_iso_time, parse_by_pattern
from moatwatch.operators.joins import lookup
from moatwatch.operators.sequences import OrderedGroups
from moatwatch.sources.records import to_raw_events, filter_valid_timestamps
from moatwatch.sources.sinks import append_new_rows
from moatwatch.workspace import stage, temporary_folders

READABLE, UNDATED = "readable", "none"


def recover_times(events: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Return events with unparseable times, filling ``ts`` by the first ``method`` that succeeds.

    ``iso`` parses any other ISO-8601 format and ``declared`` tries the Spark patterns in
    ``time_formats``. Failing that, ``previous`` forward-fills and ``next`` backfills from valid
    timestamps in the same export. Recovered timestamps are never used to fill other events.
    """
    undated = stage(events.where(col("ts").isNull()).drop("ts"))
    affected_exports = undated.select("export_id").distinct()
    times = stage(
        lookup(events, affected_exports, ["export_id"], "left_semi")[
            "export_id", "seq", "ts"
        ]
    )
    valid_seq_ts = when(col("ts").isNotNull(), struct("seq", "ts"))
    forward_filled = OrderedGroups(times, ["export_id"], ["seq"]).with_running_max(
        "_previous", valid_seq_ts
    )
    # If no valid timestamp precedes an event, the next valid one is the first in its export.
    first_valid = times.groupBy("export_id").agg(F.min(valid_seq_ts).alias("_next"))
    fill_values = lookup(
        forward_filled.where(col("ts").isNull()), first_valid, ["export_id"]
    ).drop("ts")

    raw_time = col("event_time")
    null_ts = lit(None).cast("timestamp")
    declared_ts = coalesce(
        *(parse_by_pattern(raw_time, pattern) for pattern in time_formats), null_ts
    )
    ts_by_method = {
        "iso": col("_iso"),
        "declared": col("_declared"),
        "previous": col("_previous.ts"),
        "next": col("_next.ts"),
    }
    method = coalesce(
        *(when(ts.isNotNull(), name) for name, ts in ts_by_method.items())
    )
    return (
        undated.join(fill_values, ["export_id", "seq"])
        .withColumns({"_iso": parse_any_iso_time(raw_time), "_declared": declared_ts})
        .select(
            *undated.columns,
            coalesce(*ts_by_method.values()).alias("ts"),
            coalesce(method, lit(UNDATED)).alias("method"),
        )
    )


@temporary_folders()
def store_dated_events(
    events: DataFrame, output_dir: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Write events with a valid or recovered timestamp to ``dated_events``, with their ``method``.

    The rest are written unchanged to ``undated_events``. Both appends are idempotent: existing
    rows are skipped. Returns the stored recovery result for each event with an unparseable time.
    """
    recovered = stage(recover_times(events, time_formats))
    has_timestamp = col("ts").isNotNull()
    valid_events = filter_valid_timestamps(events).withColumn("method", lit(READABLE))
    dated = valid_events.unionByName(recovered.where(has_timestamp))
    dated = append_new_rows(dated, output_dir, "dated_events", "seq")
    undated = to_raw_events(recovered.where(~has_timestamp).drop("method"))
    undated = append_new_rows(undated, output_dir, "undated_events", "seq")
    return (
        dated.where(col("method") != READABLE)
        .unionByName(
            undated.withColumn("method", lit(UNDATED)), allowMissingColumns=True
        )
        .select("seq", "export_id", "event_time", "method", "ts")
    )

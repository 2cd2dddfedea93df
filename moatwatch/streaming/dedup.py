"""Deduplicate a stream of parsed events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import DataStreamWriter

from moatwatch.operators.joins import lookup
from moatwatch.sources.layout import to_ddl, raw_columns
from moatwatch.sources.load_folders import BY_EXPORT_RANGE, Load, StoredTable
from moatwatch.sources.records import (
    EVENT_VALUE_COLUMNS,
    to_raw_events,
    filter_valid_timestamps,
)
from moatwatch.streaming.jobs import LiveTable
from moatwatch.workspace import stage


class DistinctEvents(LiveTable):
    """Appends each export's distinct events to ``events`` once, however late duplicates arrive.

    Rows with unparseable timestamps are written unchanged to ``quarantine``. Each micro-batch is
    deduplicated with a partial aggregation, so heavily duplicated rows do not skew a single task.
    It is then unioned with the stored events in the time range it covers for each export, and
    range-partitioned by export and time. The same partitioning is used both to exclude events that
    are already stored and to write the output.
    """

    columns = {
        "export_id": "bigint",
        "ts": "timestamp",
        **dict.fromkeys(EVENT_VALUE_COLUMNS, "string"),
    }
    table = StoredTable("events", to_ddl(columns), BY_EXPORT_RANGE)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_timestamps(stream_df).select(*self.columns)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def absorb(self, load: Load, batch_df: DataFrame) -> None:
        bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        time_ranges = stage(batch_df.groupBy("export_id").agg(*bounds))
        stored_events = self.folders.read(
            self.table, BY_EXPORT_RANGE.touched_by(time_ranges)
        )
        overlapping_events = lookup(stored_events, time_ranges, ["export_id"]).where(
            "ts BETWEEN first_ts AND last_ts"
        )
        new_events = (
            batch_df.withColumn("is_stored", lit(False))
            .unionByName(
                overlapping_events.select(*self.columns, lit(True).alias("is_stored"))
            )
            .repartitionByRange(*self.columns)
            .groupBy(*self.columns)
            .agg(bool_or("is_stored").alias("is_stored"))
            .where("NOT is_stored")
        )
        load.write(self.table, new_events, is_ranged=True)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        invalid_events = to_raw_events(stream_df.where(col("ts").isNull()))
        return {
            **super().writers(stream_df),
            "quarantine": self.folder_writer(invalid_events, "quarantine"),
        }

    def quarantined(self) -> DataFrame:
        """Return the raw rows whose timestamps could not be parsed."""
        return self.read_folder("quarantine", to_ddl(raw_columns("events")))

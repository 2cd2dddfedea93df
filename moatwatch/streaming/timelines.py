"""Streaming versions of the report's attack timeline and top IP ranking."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from moatwatch.functions.cells import has_known_severity
from moatwatch.functions.measures import count_events, sum_counts
from moatwatch.functions.times import local_day
from moatwatch.operators.ranking import most_frequent_values, with_share
from moatwatch.sources.load_folders import Load, StoredTable
from moatwatch.sources.records import (
    Exports,
    get_export_applications,
    filter_valid_timestamps,
    with_webapp_id,
)
from moatwatch.streaming.jobs import LiveTable
from moatwatch.workspace import stage


def _sum_window_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("webapp_id", "window_start", "severity").agg(
        *sum_counts("num_of_events")
    )


class SeverityWindows(LiveTable):
    """Counts attacks per application and severity in six-hour windows aligned to local midnight.

    Counts are additive, so the stored table is the job's only state.
    """

    table = StoredTable(
        "severity_windows",
        "webapp_id string, window_start timestamp, severity string, num_of_events bigint",
        combine=_sum_window_counts,
    )

    def __init__(self, spark: SparkSession, path: str, meta: DataFrame):
        super().__init__(spark, path)
        self.meta = meta

    @classmethod
    def create(cls, spark: SparkSession, path: str, exports: Exports) -> Self:
        return cls(spark, path, stage(get_export_applications(exports.meta)))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_timestamps(stream_df.where(has_known_severity())).select(
            "export_id", "ts", "severity"
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        window_start = window("ts", "6 hours", startTime="3 hours")["start"].alias(
            "window_start"
        )
        return batch_df.groupBy("export_id", window_start, "severity").agg(
            count_events()
        )

    def absorb(self, load: Load, changes_df: DataFrame) -> None:
        load.write(self.table, with_webapp_id(changes_df, self.meta))


def _get_daily_top_ips(df: DataFrame) -> DataFrame:
    latest_df = df.groupBy("local_day", "ip").agg(
        F.max("num_of_events").alias("num_of_events")
    )
    return with_share(
        most_frequent_values(latest_df, ["local_day"], "ip"), ["local_day"]
    )


class DailyTopIps(LiveTable):
    """Tracks the ten most active IPs per local day, with exact counts.

    Spark's state store holds a running count for every IP. Counts only increase, so a day's top
    ten is a subset of the combined per-batch top tens, and no other IPs need to be written.
    """

    table = StoredTable(
        "daily_top_ips",
        "local_day date, rank int, ip string, num_of_events bigint, share double",
        combine=_get_daily_top_ips,
    )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_valid_timestamps(stream_df.where(col("client_ip").isNotNull()))
            .groupBy(
                local_day(col("ts")).alias("local_day"), col("client_ip").alias("ip")
            )
            .agg(count_events())
        )

    def absorb(self, load: Load, changes_df: DataFrame) -> None:
        load.write(self.table, _get_daily_top_ips(changes_df))

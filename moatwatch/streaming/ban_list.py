"""Maintain a live IP ban list across all applications, with corrections for late events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from moatwatch.functions.cells import is_high
from moatwatch.functions.measures import sum_counts
from moatwatch.functions.times import DAY, WEEK_DAYS, micros_between
from moatwatch.operators.joins import lookup
from moatwatch.plans.attackers.bans import BAN_COLUMNS, BAN_SCHEMA, BanRule, find_bans
from moatwatch.sources.load_folders import (
    Load,
    PartitionSpec,
    StoredTable,
    partition_by_period,
)
from moatwatch.sources.records import filter_valid_events
from moatwatch.streaming.jobs import LiveTable
from moatwatch.workspace import stage

_WEEK = WEEK_DAYS * DAY


def _partition_by_week(column: str) -> PartitionSpec:
    return partition_by_period(column, "week", _WEEK)


def _sum_ban_changes(changes: DataFrame) -> DataFrame:
    """Sum ``change`` per ban (1 issues it, -1 retracts it) and drop bans that net to zero."""
    return (
        changes.groupBy(*BAN_COLUMNS)
        .agg(*sum_counts("change"))
        .where(col("change") != 0)
    )


OFFENCES = StoredTable(
    "offences", "client_ip string, ts timestamp", _partition_by_week("ts")
)
BANS = StoredTable("banned", BAN_SCHEMA, is_rewritten=True)
CLOCK = StoredTable("clock", "ts timestamp", is_rewritten=True)


class BanList(LiveTable):
    """Tracks all bans triggered by high-severity events, and whether each is still ``in_force``.

    The job's clock is the latest event time across all severities. After each micro-batch it
    publishes the bans that end after that time to ``banned``, so a ban expires even if its IP sends
    no further events.

    A late event can shift all later bans for its IP. Each batch therefore recomputes an IP's bans
    from its earliest new offence and writes only the differences. Older weekly partitions are
    pruned, so on a roughly ordered stream the cost per batch does not grow with the history.
    """

    fixed_settings = ("rule",)
    table = StoredTable(
        "bans",
        f"{BAN_SCHEMA}, change bigint",
        _partition_by_week("ban_end"),
        combine=_sum_ban_changes,
    )
    side_tables = (OFFENCES, BANS, CLOCK)

    def __init__(self, spark: SparkSession, path: str, rule: BanRule = BanRule()):
        super().__init__(spark, path)
        self.rule = rule

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_events(stream_df).select("client_ip", "ts", "severity")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Return the distinct offences, plus one null-IP row for the latest non-offence event."""
        offence_ip, offence_ts = (
            when(is_high(), col(name)) for name in ("client_ip", "ts")
        )
        offences = batch_df.groupBy(offence_ip.alias("client_ip"), offence_ts)
        return offences.agg(F.max("ts").alias("ts")).select("client_ip", "ts")

    def absorb(self, load: Load, batch_df: DataFrame) -> None:
        clock_df = (
            self.folders.read(CLOCK)
            .union(batch_df.select("ts"))
            .agg(F.max("ts").alias("ts"))
        )
        corrections = self._corrections(load.write(OFFENCES, batch_df.dropna()))
        current_bans = self.folders.read(BANS).withColumn("change", lit(1))
        current_bans = _sum_ban_changes(
            current_bans.union(load.write(self.table, corrections))
        )
        load.write(
            BANS, current_bans.where(_is_ban_active(load.write(CLOCK, clock_df)))
        )

    def read(self) -> DataFrame:
        bans, clock_df = self.folders.read_together(self.table, CLOCK)
        return bans.select(*BAN_COLUMNS, _is_ban_active(clock_df).alias("in_force"))

    def banned(self) -> DataFrame:
        """Return the latest published snapshot of banned IPs and their active bans."""
        return self.folders.read(BANS)

    def _corrections(self, offences: DataFrame) -> DataFrame:
        """Return the bans to issue and retract as a result of new offences."""
        recompute_starts = stage(
            offences.groupBy("client_ip").agg(F.min("ts").alias("since"))
        )
        earliest_micros = recompute_starts.agg(F.min(unix_micros("since"))).first()[0]

        def read_recent(table: StoredTable, lookback: int) -> DataFrame:
            first_week = (
                None
                if earliest_micros is None
                else (earliest_micros - lookback) // _WEEK
            )
            df = self.folders.read(table, col("week") >= first_week)
            return lookup(df, recompute_starts, ["client_ip"])

        since = col("since")
        in_escalation_window = micros_between(col("ban_end"), since) < self.rule.memory
        stored_bans = stage(
            read_recent(self.table, self.rule.memory).where(in_escalation_window)
        )
        later_offences = (
            read_recent(OFFENCES, 0).where(col("ts") >= since).drop("since")
        )
        prior_bans = stored_bans.where(col("ban_start") < since)
        bans = find_bans(offences.unionByName(later_offences), prior_bans, self.rule)
        issued_bans = bans.withColumn("change", lit(1))
        return _sum_ban_changes(
            issued_bans.union(stored_bans.select(*BAN_COLUMNS, lit(-1)))
        )


def _is_ban_active(clock_df: DataFrame) -> Column:
    return col("ban_end") > clock_df.scalar()

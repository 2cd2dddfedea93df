"""Streaming jobs that detect alerts and incidents in the event feed."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, window
from pyspark.sql.streaming import DataStreamWriter

from moatwatch.functions.cells import blank_as_null, is_high
from moatwatch.functions.measures import count_events, count_high_severity, sum_counts
from moatwatch.functions.times import MINUTE, time_bucket_start
from moatwatch.operators.joins import lookup
from moatwatch.operators.time_windows import aggregate_time_slots, with_session_start
from moatwatch.plans.policy.effect import (
    ATTACK_KEY,
    resolve_effective_rules,
    is_blocked,
)
from moatwatch.sources.load_folders import (
    BY_EXPORT_RANGE,
    Load,
    LoadFolders,
    StoredTable,
)
from moatwatch.sources.records import (
    Exports,
    filter_valid_events,
    filter_valid_timestamps,
)
from moatwatch.streaming.jobs import LiveTable, StreamingJob
from moatwatch.workspace import stage

ATTACKER_KEY = ["export_id", "client_ip"]


def _union_with_stored(
    batch_df: DataFrame, folders: LoadFolders, table: StoredTable, key: list[str]
) -> DataFrame:
    """Union a batch with the stored rows that share its keys, pruning other export ranges."""
    stored_df = folders.read(table, BY_EXPORT_RANGE.touched_by(batch_df))
    return lookup(
        stored_df, batch_df.select(*key).distinct(), key, "left_semi"
    ).unionByName(batch_df)


def _sum_per_minute(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*ATTACKER_KEY, "minute").agg(
        *sum_counts("num_of_events", "num_high")
    )


def _latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest counts per attacker and window. Counts never decrease, so take the max."""
    max_counts = (F.max(name).alias(name) for name in ("num_of_events", "num_high"))
    return alerts.groupBy(*ATTACKER_KEY, "window_start").agg(*max_counts)


MINUTE_COUNTS = StoredTable(
    "minute_counts",
    "export_id bigint, client_ip string, minute timestamp, num_of_events bigint, num_high bigint",
    BY_EXPORT_RANGE,
    combine=_sum_per_minute,
)


class BurstAlerts(LiveTable):
    """Detects IPs with at least ``min_events`` events in a five-minute window sliding every minute.

    The job stores counts per IP and minute, and recomputes the window totals for the IPs in each
    micro-batch.
    """

    table = StoredTable(
        "burst_alerts",
        "export_id bigint, client_ip string, window_start timestamp, num_of_events bigint, "
        "num_high bigint",
        combine=_latest_alerts,
    )
    side_tables = (MINUTE_COUNTS,)
    fixed_settings = ("min_events",)

    def __init__(self, spark: SparkSession, path: str, min_events: int = 30):
        super().__init__(spark, path)
        self.min_events = min_events

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_events(stream_df).select(*ATTACKER_KEY, "ts", "severity")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        minute = time_bucket_start(col("ts"), MINUTE).alias("minute")
        return batch_df.groupBy(*ATTACKER_KEY, minute).agg(
            count_events(), count_high_severity()
        )

    def absorb(self, load: Load, batch_df: DataFrame) -> None:
        load.write(MINUTE_COUNTS, batch_df)
        alerts = (
            _union_with_stored(batch_df, self.folders, MINUTE_COUNTS, ATTACKER_KEY)
            .groupBy(*ATTACKER_KEY, window("minute", "5 minutes", "1 minute"))
            .agg(*sum_counts("num_of_events", "num_high"))
            .where(col("num_of_events") >= self.min_events)
            .withColumn("window_start", col("window.start"))
        )
        load.write(self.table, alerts)


def _latest_waves(waves: DataFrame) -> DataFrame:
    """Return the waves in the latest revision for each export and attack type.

    Waves only grow or merge, so once an attack type has a wave, no later revision of it is empty.
    """
    latest_revisions = waves.groupBy(*ATTACK_KEY).agg(
        F.max("revision").alias("revision")
    )
    return lookup(waves, latest_revisions, latest_revisions.columns, "left_semi")


WAVE_SLOTS = StoredTable(
    "wave_slots",
    "export_id bigint, attack_type string, attacker string, slot timestamp, first_ts timestamp, "
    "last_ts timestamp, num_of_events bigint",
    BY_EXPORT_RANGE,
)


class AttackWaves(LiveTable):
    """Sessionizes events into waves per export and attack type, including waves still open.

    Spark's session windows emit a session only after the watermark closes it, and cannot count
    distinct IPs. The job instead stores activity per IP and time slot, and recomputes the waves for
    the attack types in each micro-batch. A late event can then merge two waves without special
    handling.
    """

    table = StoredTable(
        "attack_waves",
        "export_id bigint, attack_type string, wave_start timestamp, wave_end timestamp, "
        "num_of_events bigint, num_attackers bigint, revision bigint",
        combine=_latest_waves,
    )
    side_tables = (WAVE_SLOTS,)
    fixed_settings = ("gap", "min_events")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: int = 15 * MINUTE,
        min_events: int = 10,
    ):
        super().__init__(spark, path)
        self.gap = gap
        self.min_events = min_events

    def changes(self, stream_df: DataFrame) -> DataFrame:
        attack_events = filter_valid_timestamps(
            stream_df.where(col("attack_type").isNotNull())
        )
        return attack_events.select(
            *ATTACK_KEY, "ts", blank_as_null("client_ip").alias("attacker")
        )

    def absorb(self, load: Load, batch_df: DataFrame) -> None:
        """Build waves from slot totals, then count IPs only for waves that reach ``min_events``."""
        new_slots = aggregate_time_slots(
            batch_df, [*ATTACK_KEY, "attacker"], self.gap, [count_events()]
        )
        slots = _union_with_stored(
            load.write(WAVE_SLOTS, new_slots), self.folders, WAVE_SLOTS, ATTACK_KEY
        )
        slot_key = [*ATTACK_KEY, "slot"]
        wave_key = [*ATTACK_KEY, "wave_start", "wave_end", "num_of_events"]
        slot_totals = slots.groupBy(*slot_key).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *sum_counts("num_of_events"),
        )
        wave_window = Window.partitionBy(*ATTACK_KEY, "session_start")
        sessionized_slots = with_session_start(
            slot_totals, ATTACK_KEY, self.gap
        ).select(
            *slot_key,
            col("session_start").alias("wave_start"),
            F.max("last_ts").over(wave_window).alias("wave_end"),
            F.sum("num_of_events").over(wave_window).alias("num_of_events"),
        )
        qualifying_slots = stage(
            sessionized_slots.where(col("num_of_events") >= self.min_events)
        )
        waves = (
            lookup(slots.select(*slot_key, "attacker"), qualifying_slots, slot_key)
            .groupBy(*wave_key)
            .agg(count_distinct("attacker").alias("num_attackers"))
        )
        load.write(self.table, waves.withColumn("revision", lit(load.number)))

    def read(self) -> DataFrame:
        return super().read().drop("revision")


class UnblockedAlerts(StreamingJob):
    """Appends high-severity events that are not blocked by an active rule to ``alerts``."""

    schema = (
        "seq bigint, export_id bigint, ts timestamp, attack_type string, client_ip string, "
        "protector string, rule_mode string"
    )

    def __init__(
        self, spark: SparkSession, path: str, protectors: DataFrame, rules: DataFrame
    ):
        super().__init__(spark, path)
        self.deciding = resolve_effective_rules(protectors, rules)

    @classmethod
    def create(cls, spark: SparkSession, path: str, exports: Exports) -> Self:
        return cls(spark, path, exports.protectors, exports.rules)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        alerts = (
            lookup(stream_df.where(is_high()), stage(self.deciding), ATTACK_KEY, "left")
            .where(~is_blocked())
            .select(
                "seq",
                "export_id",
                "ts",
                "attack_type",
                "client_ip",
                "protector",
                "rule_mode",
            )
        )
        return {"alerts": self.folder_writer(alerts, "alerts")}

    def read(self) -> DataFrame:
        return self.read_folder("alerts", self.schema)

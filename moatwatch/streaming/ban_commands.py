"""Generate firewall commands to ban and unban IP addresses."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from moatwatch.functions.cells import is_high
from moatwatch.functions.times import MINUTE, time_bucket_start
from moatwatch.operators.rows import deduplicate_within_batches
from moatwatch.plans.attackers.bans import BanRule
from moatwatch.sources.records import filter_valid_events
from moatwatch.streaming.jobs import StreamingJob


class BanCommands(StreamingJob):
    """Appends a ``ban`` to ``commands`` as soon as it is triggered, and a ``lift`` when it expires.

    Applies ``BanRule`` to a time-ordered stream at minute granularity. Unlike the ban list, it
    never retracts output, so it needs no history. Each IP's latest ban is kept in state and times
    out twice: once to lift the ban, and once to evict it when it can no longer escalate a new ban.

    The overhead of a Python call far exceeds the cost of processing one IP's few offences, so IPs
    are hash-partitioned into ``shards``, each with one state row and one timer. Use several shards
    per core.

    Time is driven by Spark's watermark, which starts at the Unix epoch and lags the latest
    high-severity event by ``lateness``. An offence older than the watermark triggers no ban and is
    reported as ``late`` with level 0.
    """

    arrival_order = "ts"
    fixed_settings = ("rule", "shards")
    schema = "client_ip string, command string, effective_at timestamp, level int"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: BanRule = BanRule(),
        lateness: str = "5 minutes",
        shards: int = 1024,
    ):
        if shards < 1:
            raise ValueError("shards must be positive")
        super().__init__(spark, path)
        self.rule = rule
        self.lateness = lateness
        self.shards = shards

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        minute = time_bucket_start(col("ts"), MINUTE).alias("minute")
        offences = filter_valid_events(stream_df.where(is_high())).select(
            "client_ip", minute
        )
        # Deduplicate to one row per IP and minute before shuffling by shard, to limit skew.
        offences = deduplicate_within_batches(offences)
        # Spark drops rows older than the watermark, so add a copy with a null event time to keep them.
        exploded_df = offences.withColumn("clock", explode(array("minute", lit(None))))
        commands = _build_commands(
            exploded_df.withWatermark("clock", self.lateness), self.rule, self.shards
        )
        return {"commands": self.folder_writer(commands, "commands")}

    def read(self) -> DataFrame:
        return self.read_folder("commands", self.schema)


def _build_commands(offences: DataFrame, rule: BanRule, shards: int) -> DataFrame:
    duration_step = rule.step
    escalation_window = rule.memory

    def update_ban_state(
        _shard: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bans = {client_ip: ban for client_ip, *ban in zip(*(state.getOption or ()))}
        watermark = state.getCurrentWatermarkMs() * 1000
        new_offences = set()
        commands = []
        for batch in batches:
            new_offences.update(
                zip(batch["micros"].tolist(), batch["client_ip"].tolist())
            )
        for minute, client_ip in sorted(new_offences):
            ban_end, level, is_lifted = bans.get(client_ip, (0, 0, True))
            if minute < watermark:
                commands.append((client_ip, "late", minute, 0))
            elif minute >= ban_end:
                if not is_lifted:
                    commands.append((client_ip, "lift", ban_end, level))
                level = level + 1 if minute - ban_end < escalation_window else 1
                bans[client_ip] = minute + level * duration_step, level, False
                commands.append((client_ip, "ban", minute, level))

        retained_bans = []
        for client_ip, (ban_end, level, is_lifted) in bans.items():
            if ban_end <= watermark and not is_lifted:
                commands.append((client_ip, "lift", ban_end, level))
            if ban_end + escalation_window > watermark:
                retained_bans.append((client_ip, ban_end, level, ban_end <= watermark))
        if retained_bans:
            state.update(tuple(map(list, zip(*retained_bans))))
            timeout_at = min(
                ban_end + escalation_window if is_lifted else ban_end
                for _, ban_end, _, is_lifted in retained_bans
            )
            # Subtract 1 ms because a timeout fires only once the watermark exceeds it.
            state.setTimeoutTimestamp(timeout_at // 1000 - 1)
        else:
            state.remove()
        if commands:
            yield pd.DataFrame(
                commands, columns=["client_ip", "command", "effective_at", "level"]
            )

    shard = pmod(xxhash64("client_ip"), lit(shards)).alias("shard")
    commands_df = (
        offences.select(
            shard, "client_ip", unix_micros("minute").alias("micros"), "clock"
        )
        .groupBy("shard")
        .applyInPandasWithState(
            update_ban_state,
            "client_ip string, command string, effective_at bigint, level int",
            "client_ips array<string>, ban_ends array<bigint>, levels array<int>, "
            "are_lifted array<boolean>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return commands_df.withColumn("effective_at", timestamp_micros("effective_at"))

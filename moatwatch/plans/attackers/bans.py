"""Temporary bans with escalating durations for repeat offenders."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc,
    col,
    collect_list,
    get,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from moatwatch.functions.numbers import div
from moatwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    micros_between,
    time_bucket_start,
)
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import top_n_per_group
from moatwatch.workspace import stage

BAN_COLUMNS = ["client_ip", "ban_start", "ban_end", "level"]
BAN_SCHEMA = "client_ip string, ban_start timestamp, ban_end timestamp, level int"

# Maximum number of offences collected per address and time slot.
OFFENCES_PER_SLOT = 64

_ADDRESS_KEY = ["client_ip"]


@dataclass(frozen=True)
class BanRule:
    """Ban policy: an offence from an unbanned address starts a ban lasting ``level * step``.

    The level is 1, or the previous ban's level plus one if it ended less than ``memory`` earlier.
    Offences during a ban do not extend it. Both durations are in microseconds.
    """

    step: int = HOUR
    memory: int = DAY

    def __post_init__(self):
        if (
            self.step < MINUTE
            or self.memory < 0
            or self.step % MINUTE
            or self.memory % MINUTE
        ):
            raise ValueError(
                "step and memory must be whole minutes, and step at least one"
            )


def find_bans(offences: DataFrame, earlier: DataFrame, rule: BanRule) -> DataFrame:
    """Return the ``earlier`` bans plus those triggered by later offences (``client_ip``, ``ts``).

    Each ban depends on the previous one, but no single task should hold all offences of a
    high-volume address. Bans are therefore computed from the first few offences of each minute and
    validated against the full set. Addresses with an uncovered offence are recomputed, adding the
    first few offences after each multiple of ``rule.step`` from that point, since that is where
    their subsequent bans end.
    """
    candidates, finalized = (
        _earliest_offences_per_slot(offences, time_bucket_start(col("ts"), MINUTE)),
        [],
    )
    while True:
        bans = stage(_bans_in_turn(candidates, earlier, rule))
        uncovered = stage(_find_first_uncovered_offences(bans, offences))
        if uncovered.isEmpty():
            return reduce(DataFrame.unionByName, finalized, bans).select(*BAN_COLUMNS)
        finalized.append(lookup(bans, uncovered, _ADDRESS_KEY, "left_anti"))
        pending = stage(
            lookup(offences, uncovered, _ADDRESS_KEY).where("ts >= sure_until")
        )
        step_index = div(micros_between(col("sure_until"), col("ts")), rule.step)
        candidates, earlier = (
            lookup(df, uncovered, _ADDRESS_KEY, "left_semi")
            for df in (candidates, earlier)
        )
        candidates, earlier = stage(
            candidates.union(
                _earliest_offences_per_slot(pending, step_index)
            ).distinct()
        ), stage(earlier)
        offences = pending.drop("sure_until")


def _earliest_offences_per_slot(offences: DataFrame, slot: Column) -> DataFrame:
    bucketed = offences.select("client_ip", "ts", slot.alias("slot"))
    earliest = top_n_per_group(
        bucketed, ["client_ip", "slot"], [asc("ts")], OFFENCES_PER_SLOT
    )
    return earliest.select("client_ip", "ts")


def _bans_in_turn(offences: DataFrame, earlier: DataFrame, rule: BanRule) -> DataFrame:
    """Compute bans sequentially from only the given offences, adding each ban's ``next_start``."""

    def apply_offence(bans: Column, ts: Column) -> Column:
        last_ban = try_element_at(bans, lit(-1))
        level = when(
            micros_between(last_ban.ban_end, ts) < rule.memory, last_ban.level + 1
        ).otherwise(1)
        ban_end = timestamp_micros(unix_micros(ts) + level.cast("bigint") * rule.step)
        ban = struct(
            ts.alias("ban_start"), ban_end.alias("ban_end"), level.alias("level")
        )
        return when(ts < last_ban.ban_end, bans).otherwise(array_append(bans, ban))

    def with_next_start(ban: Column, index: Column) -> Column:
        return ban.withField("next_start", get("bans", index + 1).ban_start)

    initial_bans, timestamps = (
        sort_array(collect_list(name)) for name in ("ban", "ts")
    )
    return (
        earlier.select("client_ip", struct(*BAN_COLUMNS[1:]).alias("ban"))
        .unionByName(offences, allowMissingColumns=True)
        .groupBy("client_ip")
        .agg(aggregate(timestamps, initial_bans, apply_offence).alias("bans"))
        .select("client_ip", inline(transform("bans", with_next_start)))
    )


def _find_first_uncovered_offences(bans: DataFrame, offences: DataFrame) -> DataFrame:
    """Find addresses with an offence between two bans or after their last ban.

    ``sure_until`` is the end of the ban preceding the first such offence. The first offence of
    every minute has already been processed, so an uncovered one must fall in a minute in which a
    ban ends.
    """
    ban_ends = bans.withColumn("minute", time_bucket_start(col("ban_end"), MINUTE))
    bucketed = offences.withColumn("minute", time_bucket_start(col("ts"), MINUTE))
    return (
        lookup(bucketed, ban_ends, ["client_ip", "minute"])
        .where("ts >= ban_end AND (ts < next_start OR next_start IS NULL)")
        .groupBy("client_ip")
        .agg(F.min("ban_end").alias("sure_until"))
    )

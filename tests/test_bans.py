"""Test escalating bans against a Python reference, and the streaming ban list with late events."""

import random

import pytest
from pyspark.sql.functions import timestamp_micros, unix_micros

from moatwatch.functions import times
from moatwatch.operators.rows import empty_dataframe
from moatwatch.plans.attackers import bans
from moatwatch.plans.attackers.bans import BAN_SCHEMA, BanRule, find_bans
from moatwatch.streaming.ban_list import BanList
from tests.support import rows_of
from tests.tables import event, datetime_at

HOUR, DAY = 3600, 86400


def make_offence(seconds: float, ip: str = "a") -> dict:
    return event(seconds, severity="high", ip=ip)


def test_bans_for_hot_ip_are_exact_without_collecting_all_offences(spark, monkeypatch):
    rng = random.Random(5)
    rule = BanRule(2 * times.MINUTE, 5 * times.MINUTE)
    offences = [
        ("flood", rng.randrange(-20_000_000, times.HOUR)) for _ in range(30_000)
    ]
    offences += [(ip, rng.randrange(90) * times.MINUTE) for ip in "abc" * 20]
    expected, last_ban = [], {}
    for ip, micros in sorted(offences):
        ban_end, level = last_ban.get(ip, (-times.DAY, 0))
        if micros >= ban_end:
            level = level + 1 if micros - ban_end < rule.memory else 1
            last_ban[ip] = micros + level * rule.step, level
            expected.append((ip, micros, *last_ban[ip]))

    input_counts = []

    def record_input_count(df, *args, original=bans._bans_in_turn):
        input_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(bans, "OFFENCES_PER_SLOT", 16)
    monkeypatch.setattr(bans, "_bans_in_turn", record_input_count)
    offences_df = spark.createDataFrame(offences, "client_ip string, ts long")
    bans_df = find_bans(
        offences_df.withColumn("ts", timestamp_micros("ts")),
        empty_dataframe(spark, BAN_SCHEMA),
        rule,
    )
    micros_columns = {name: unix_micros(name) for name in ("ban_start", "ban_end")}
    assert rows_of(bans_df.withColumns(micros_columns)) == expected
    assert 2 <= len(input_counts) <= 3 and max(input_counts) < len(offences) / 15


def test_bans_expire_and_late_events_shift_subsequent_bans(spark, tmp_path, deliver):
    def run_batch(*rows: dict) -> tuple[list, list]:
        job = BanList(spark, str(tmp_path / "job"))
        stored_df = deliver(job, list(rows)).where("client_ip = 'a'")
        return rows_of(stored_df["ban_start", "level", "in_force"]), rows_of(
            job.banned()
        )

    stored, active = run_batch(
        make_offence(0),
        make_offence(HOUR - 1),
        make_offence(HOUR),
        make_offence(HOUR, "b"),
    )
    assert stored == [(datetime_at(0), 1, False), (datetime_at(HOUR), 2, True)]
    assert [row[0] for row in active] == ["a", "b"]

    stored, active = run_batch(
        make_offence(-1), make_offence(0), event(2 * HOUR, ip="c"), event(DAY, ip="")
    )
    assert stored == [(datetime_at(-1), 1, False), (datetime_at(HOUR - 1), 2, True)]
    assert active == [("a", datetime_at(HOUR - 1), datetime_at(3 * HOUR - 1), 2)]

    stored, active = run_batch(event(3 * HOUR - 1, ip="c"))
    assert [row[2] for row in stored] == [False, False] and active == []

    stored, _ = run_batch(
        make_offence(DAY + 3 * HOUR - 2), make_offence(2 * DAY + 6 * HOUR - 2)
    )
    assert [row[1] for row in stored] == [1, 2, 3, 1]


def test_batch_does_not_read_earlier_week_partitions(spark, tmp_path, deliver):
    job = BanList(spark, str(tmp_path / "job"))
    deliver(job, [make_offence(0)])
    for path in tmp_path.glob("job/tables/*/*/week=*/*.parquet"):
        path.write_text("made unreadable for the test")
    deliver(job, [make_offence(9 * DAY)])
    assert rows_of(job.banned()) == [
        ("a", datetime_at(9 * DAY), datetime_at(9 * DAY + HOUR), 1)
    ]


def test_ban_rule_requires_whole_minutes():
    with pytest.raises(ValueError, match="whole minutes"):
        BanRule(step=90 * times.SECOND)

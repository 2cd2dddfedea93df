"""Tests for watermarked streams: window finalisation, ban expiry and probe state eviction."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, explode, unix_seconds

from moatwatch.sources.tables import read_events
from moatwatch.streaming import queries
from moatwatch.streaming.ban_commands import BanCommands
from moatwatch.streaming.escalation import ProbedStrikes, detect_escalations
from moatwatch.streaming.hourly import OPEN_HOURS, HourlyCounts
from tests.support import assert_matches_definition, rows_of
from tests.tables import as_table, event, datetime_at

HOUR = 3600
DAY = 24 * HOUR


def _read_state_store(job, name: str, **options):
    """Read the Spark state store for the job output with the given name."""
    return job.spark.read.load(f"{job.path}/progress/{name}", "statestore", **options)


@pytest.mark.parametrize("batch_size", [4, 10])
def test_hourly_window_is_finalised_two_hours_after_window_end(
    spark, tmp_path, deliver, batch_size
):
    rows = [
        event(10, severity="high"),
        event(3 * HOUR - 1e-6),
        event(99 * HOUR, export_id=2),
        event(HOUR - 1, severity=None),
        event(3 * HOUR),
        event(20, severity="high"),
        event("soon"),
        event(HOUR),
        event(20, severity="high"),
        event(-5 * HOUR),
    ]
    rows = [{"seq": seq, **row} for seq, row in enumerate(rows)]
    for start in range(0, len(rows), batch_size):
        job = HourlyCounts(spark, str(tmp_path / "job"))
        result_df = deliver(job, rows[start : start + batch_size][::-1])
        assert rows_of(job.published()) == [(1, datetime_at(0), 2, 1)] * (
            start + batch_size > 4
        )
    assert rows_of(result_df) == [
        (1, datetime_at(-5 * HOUR), 0, 0, 1, True),
        (1, datetime_at(0), 2, 1, 2, True),
        *((1, datetime_at(hour * HOUR), 1, 0, 0, False) for hour in (1, 2, 3)),
        (2, datetime_at(99 * HOUR), 1, 0, 0, False),
    ]
    reasons = {5: "late", 6: "unreadable time", 8: "late", 9: "late"}
    raw_rows = rows_of(as_table("events", rows))
    assert rows_of(job.quarantined()) == [
        (*raw_rows[seq], reason) for seq, reason in reasons.items()
    ]


def test_batch_depends_only_on_last_three_hours_per_export(spark, tmp_path, deliver):
    job = HourlyCounts(spark, str(tmp_path / "job"))
    for start_hour in (0, 50):
        hours = range(start_hour, start_hour + 50)
        deliver(
            job,
            [
                event(hour * HOUR, export_id=export_id)
                for hour in hours
                for export_id in (1, 2)
            ],
        )
        open_hours_df = spark.read.parquet(*job.folders.read(OPEN_HOURS).inputFiles())
        assert rows_of(open_hours_df) == [
            (export_id, datetime_at(hour * HOUR), 1, 0)
            for export_id in (1, 2)
            for hour in hours[-3:]
        ]
        for path in tmp_path.glob("job/tables/[cq]*/*/*.parquet"):
            path.write_text("made unreadable for the test")


def test_inactive_ip_is_unbanned_then_evicted_across_restarts(spark, tmp_path, deliver):
    def process_offences(*offences: tuple[str, float]) -> list[tuple]:
        rows = [event(seconds, severity="high", ip=ip) for ip, seconds in offences]
        result_df = deliver(BanCommands(spark, str(tmp_path / "job")), rows)
        return rows_of(
            result_df.where("client_ip = 'a'")["effective_at", "command", "level"]
        )

    expected = [(datetime_at(0), "ban", 1)]
    assert process_offences(("a", 59), ("a", HOUR - 1), ("b", HOUR + 299)) == expected
    expected.append((datetime_at(HOUR), "lift", 1))
    assert process_offences(("c", HOUR + 300)) == expected
    expected += [
        (datetime_at(25 * HOUR - 60), "ban", 2),
        (datetime_at(27 * HOUR - 60), "lift", 2),
    ]
    assert process_offences(("a", 25 * HOUR - 1), ("d", 52 * HOUR)) == expected

    job = BanCommands(spark, str(tmp_path / "job"))
    result_df = deliver(job, [event(0, severity="high", ip="e")])
    assert rows_of(result_df.where("client_ip = 'e'")) == [
        ("e", "late", datetime_at(0), 0)
    ]
    tracked_ips = explode("value.groupState.client_ips")
    assert rows_of(_read_state_store(job, "commands").select(tracked_ips)) == [("d",)]


def test_strike_joins_probes_in_either_arrival_order_and_after_eviction(
    spark, tmp_path, deliver
):
    def make_strike(seconds: float, ip: str = "a") -> dict:
        return event(seconds, severity="high", ip=ip)

    job = ProbedStrikes(spark, str(tmp_path / "job"))
    probes = [event(seconds, ip="a") for seconds in (99.9, 100, 100.5, 400, 399)]
    initial_df = deliver(
        job, [*probes[:4], event(300, ip="b"), make_strike(400.7), make_strike(400.8)]
    )
    assert rows_of(initial_df) == [
        ("a", datetime_at(400), datetime_at(100), datetime_at(100), 1)
    ]
    watermark_events = [event(9 * HOUR, ip="c"), make_strike(9 * HOUR, "d")]
    assert rows_of(deliver(job, [*probes, make_strike(700), *watermark_events])) == [
        ("a", datetime_at(400), datetime_at(100), datetime_at(399), 2),
        ("a", datetime_at(700), datetime_at(400), datetime_at(400), 1),
    ]
    assert rows_of(deliver(job, [event(300, ip="a")])) == [
        ("a", datetime_at(400), datetime_at(100), datetime_at(399), 3),
        ("a", datetime_at(700), datetime_at(400), datetime_at(400), 1),
    ]
    assert job.behind_watermark == 1
    for side, column, buffered_ip in (
        ("left", "client_ip", "d"),
        ("right", "prober", "c"),
    ):
        state_df = _read_state_store(job, job.table.name, joinSide=side)
        assert rows_of(state_df.select(col("value")[column]).distinct()) == [
            (buffered_ip,)
        ]


def test_escalations_match_brute_force_join_in_any_arrival_order(
    spark, tmp_path, deliver
):
    rng, seen_events = random.Random(5), set()
    midnight = DAY - (datetime_at(0) - datetime(1970, 1, 1)).seconds
    for offset in (-40, 0, 10, -20, 60, 0):
        batch = [
            (
                rng.choice("ab"),
                midnight + offset + rng.randint(-45, 45),
                rng.random() < 0.4,
            )
            for _ in range(40)
        ]
        seen_events.update(batch)
        job = ProbedStrikes(
            spark, str(tmp_path / "job"), horizon_seconds=20, lateness_seconds=30
        )
        rows = [
            event(ts, ip=ip, severity="high" if is_strike else "low")
            for ip, ts, is_strike in batch
        ]
        probes_by_strike = {
            (ip, ts): [
                datetime_at(probe_ts)
                for probe_ts in range(ts - 20, ts)
                if (ip, probe_ts, False) in seen_events
            ]
            for ip, ts, is_strike in seen_events
            if is_strike
        }
        assert rows_of(deliver(job, rows)) == sorted(
            (ip, datetime_at(ts), probe_times[0], probe_times[-1], len(probe_times))
            for (ip, ts), probe_times in probes_by_strike.items()
            if probe_times
        )
        if offset == 60:
            job.compact()


def test_late_strike_reads_only_its_own_day_partition(spark, tmp_path, deliver):
    job = ProbedStrikes(spark, str(tmp_path / "job"))
    deliver(job, [event(day * DAY + 12 * HOUR, ip="a") for day in range(3)])
    for path in sorted(tmp_path.glob("job/tables/sightings/*/day=*/*.parquet"))[1:]:
        path.write_text("made unreadable for the test")
    result_df = deliver(job, [event(12 * HOUR + 9, ip="a", severity="high")])
    assert rows_of(result_df) == [
        ("a", datetime_at(12 * HOUR + 9), *[datetime_at(12 * HOUR)] * 2, 1)
    ]


def test_escalations_before_initial_watermark_are_detected(spark, tmp_path, deliver):
    timestamps = "1969-12-31T23:59:58Z", "1969-12-31T23:59:59Z", "1970-01-01T00:00:01Z"
    rows = [
        event(ts, ip="a", severity=severity)
        for ts in timestamps
        for severity in ("low", "high")
    ]
    result_df = deliver(ProbedStrikes(spark, str(tmp_path / "job")), rows)
    counts_df = result_df.select(unix_seconds("strike_at"), "probing_seconds")
    assert rows_of(counts_df) == [(-1, 1), (1, 2)]


def test_batch_escalation_join_matches_streaming_definition(spark, awkward_dir):
    batch_df = detect_escalations(read_events(spark, awkward_dir))
    assert_matches_definition(batch_df, queries.stream_probed_strikes, awkward_dir)

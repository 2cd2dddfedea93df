"""Tests that streaming results are independent of batching, late data and restarts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moatwatch.catalog import STREAMS
from moatwatch.plans.attackers.bans import BanRule
from moatwatch.plans.attackers.threats import score_threats
from moatwatch.sources.tables import read_events, table_path
from moatwatch.streaming.alerts import AttackWaves, BurstAlerts
from moatwatch.streaming.dedup import DistinctEvents
from moatwatch.streaming.feeds import replay
from moatwatch.streaming.jobs import SettingMismatchError
from moatwatch.streaming.threat_scores import ThreatScores
from moatwatch.streaming.timelines import DailyTopIps
from moatwatch.workspace import get_checkpoint_dir
from tests.support import assert_same_rows, query_typed_views, rows_of
from tests.tables import event, datetime_at, read_rows


@pytest.mark.parametrize(
    ("name", "setting", "value"),
    [
        ("stream_burst_alerts", "min_events", 2),
        ("stream_attack_waves", "gap", 1),
        ("stream_late_quarantine", "grace_hours", 5),
        ("stream_ban_list", "rule", BanRule(memory=0)),
        ("stream_ban_commands", "rule", BanRule(memory=0)),
        ("stream_probed_strikes", "horizon_seconds", 60),
        ("stream_threat_scores", "half_life", 1),
        ("stream_threat_scores", "weights", {"n/a=": 1}),
    ],
)
def test_restart_with_changed_setting_raises(
    spark, tmp_path, monkeypatch, name, setting, value
):
    job_type = STREAMS[name]
    monkeypatch.setattr(job_type, "writers", lambda job, feed: {})
    for _ in range(2):
        job_type(spark, str(tmp_path), **{setting: value}).start(None)
    with pytest.raises(SettingMismatchError, match=setting):
        job_type(spark, str(tmp_path)).start(None)


def test_late_attack_extends_score_decay_time(spark, tmp_path, deliver):
    job = ThreatScores(spark, str(tmp_path / "job"))
    initial_df = deliver(
        job, [event(86400, severity="high", ip="a")] * 2 + [event(0, ip="b")]
    )
    updated_df = deliver(job, [event(0, severity="high", ip="a")] * 4)
    for scores_df, expected_hours in ((initial_df, 24.0), (updated_df, 48.0)):
        decay_df = scores_df.select("client_ip", F.round("hours_to_cool", 3))
        assert_same_rows(decay_df, [("a", expected_hours), ("b", 0.0)])


def test_streaming_scores_exactly_match_batch_scores(
    spark, awkward_dir, tmp_path, deliver
):
    job = ThreatScores(spark, str(tmp_path / "job"))
    rows = read_rows(awkward_dir, "events")
    for offset in (2, 0, 1):
        job.compact()
        scores_df = deliver(job, rows[offset::3]).drop("hours_to_cool")
    assert rows_of(scores_df) == rows_of(score_threats(read_events(spark, awkward_dir)))


def test_late_event_merges_two_waves(spark, tmp_path, deliver):
    job = AttackWaves(spark, str(tmp_path / "job"), min_events=2)
    assert deliver(job, [event(0), event(0), event(1800), event(1800)]).count() == 2
    assert rows_of(deliver(job, [event(900, ip="192.0.2.2")])) == [
        (1, "scan", datetime_at(0), datetime_at(1800), 5, 2)
    ]


def test_attack_waves_batch_skips_files_of_unrelated_exports(spark, tmp_path, deliver):
    job = AttackWaves(spark, str(tmp_path / "job"), min_events=1)
    deliver(job, [event(0)])
    for path in tmp_path.glob("job/tables/wave_slots/**/*.parquet"):
        path.write_text("made unreadable for the test")
    assert deliver(job, [event(0, export_id=1000)]).count() == 2


@pytest.mark.parametrize(
    ("job_type", "rows_per_burst"), [(BurstAlerts, 5), (DistinctEvents, 1)]
)
def test_arbitrarily_late_rows_are_processed(
    spark, tmp_path, deliver, job_type, rows_per_burst
):
    job = job_type(spark, str(tmp_path / "job"))
    deliver(job, [event(400 * 86400)] * 30 + [event(0)] * 15)
    assert deliver(job, [event(0)] * 15).count() == 2 * rows_per_burst


def test_replay_batch_count_scales_with_table_size(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("moatwatch.streaming.feeds.BATCH_BYTES_PER_CORE", 1)
    stream_df = replay(spark, "events", table_path(awkward_dir, "events"))
    writer = stream_df.writeStream.format("noop").trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert len(list(tmp_path.glob("commits/[0-9]*"))) == 12


def test_new_top_ip_includes_events_from_earlier_batches(spark, tmp_path, deliver):
    job = DailyTopIps(spark, str(tmp_path / "job"))
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    staged_before = set(checkpoint_dir.glob("staged-*"))
    initial_df = deliver(job, [event(ip=ip) for ip in "abcdefghij" * 2 + "z"])
    assert "z" not in [row[2] for row in rows_of(initial_df)]
    assert rows_of(deliver(job, [event(ip="z")] * 2))[0][1:4] == (1, "z", 3)
    assert set(checkpoint_dir.glob("staged-*")) == staged_before


def test_replay_runs_multiple_batches_and_quarantines_invalid_rows(
    spark, awkward_dir, tmp_path
):
    job = DistinctEvents(spark, str(tmp_path))
    job.catch_up(replay(spark, "events", table_path(awkward_dir, "events")))
    assert len(list(tmp_path.glob("progress/events/commits/[0-9]*"))) == 3
    invalid_rows_sql = "FROM waf_events WHERE seq NOT IN (SELECT seq FROM timed_events)"
    assert rows_of(job.quarantined()) == query_typed_views(
        awkward_dir, invalid_rows_sql
    )

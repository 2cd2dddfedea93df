"""Entry points that run each streaming job to completion over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from moatwatch.sources.tables import read_exports, table_path
from moatwatch.streaming.alerts import AttackWaves, BurstAlerts, UnblockedAlerts
from moatwatch.streaming.arrivals import ExportArrivals
from moatwatch.streaming.ban_commands import BanCommands
from moatwatch.streaming.ban_list import BanList
from moatwatch.streaming.dedup import DistinctEvents
from moatwatch.streaming.escalation import ProbedStrikes
from moatwatch.streaming.feeds import replay, replay_in_order
from moatwatch.streaming.hourly import HourlyCounts
from moatwatch.streaming.jobs import StreamingJob
from moatwatch.streaming.threat_scores import ThreatScores
from moatwatch.streaming.timelines import DailyTopIps, SeverityWindows
from moatwatch.workspace import new_scratch_path, temporary_folders


def _run_replay(
    kind: type[StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = kind.create(
        spark, new_scratch_path(spark, "stream"), read_exports(spark, data_dir)
    )
    path = table_path(data_dir, job.reads)
    with temporary_folders():
        if job.arrival_order is None:
            return job.catch_up(replay(spark, job.reads, path))
        for stream_df in replay_in_order(spark, path, job.arrival_order):
            result_df = job.catch_up(stream_df)
        return result_df


def stream_export_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each export became complete enough for reporting."""
    return _run_replay(ExportArrivals, spark, data_dir)


def stream_severity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks per application and severity in six-hour tumbling windows."""
    return _run_replay(SeverityWindows, spark, data_dir)


def stream_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active IP addresses for each day."""
    return _run_replay(DailyTopIps, spark, data_dir)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log lines and return them as typed events."""
    return _run_replay(DistinctEvents, spark, data_dir)


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on IPs that send a burst of events to one application within five minutes."""
    return _run_replay(BurstAlerts, spark, data_dir)


def stream_attack_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group continuous activity of one attack type into incidents, regardless of source IP."""
    return _run_replay(AttackWaves, spark, data_dir)


def stream_unblocked_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each high-severity event that is not blocked by an active rule."""
    return _run_replay(UnblockedAlerts, spark, data_dir)


def stream_late_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each export's hourly attack counts once and quarantine late-arriving events."""
    return _run_replay(HourlyCounts, spark, data_dir)


def stream_ban_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return auto-expiring bans across all applications, with longer bans for repeat offenders."""
    return _run_replay(BanList, spark, data_dir)


def stream_ban_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit commands to ban each offending IP immediately and unban it when the ban expires."""
    return _run_replay(BanCommands, spark, data_dir)


def stream_probed_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-severity attacks from IPs that sent a probe in the preceding five minutes."""
    return _run_replay(ProbedStrikes, spark, data_dir)


def stream_threat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's current threat score and its cooldown time in hours of inactivity."""
    return _run_replay(ThreatScores, spark, data_dir)

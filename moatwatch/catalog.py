"""Registry of the library's queries, stored tables and streams, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moatwatch.plans.attackers import queries as attackers
from moatwatch.plans.estimates import queries as estimates
from moatwatch.plans.fleet import queries as fleet
from moatwatch.plans.incremental import queries as incremental
from moatwatch.plans.ingest import queries as ingest
from moatwatch.plans.models import queries as models
from moatwatch.plans.policy import queries as policy
from moatwatch.plans.report import queries as report
from moatwatch.streaming import queries as streaming
from moatwatch.streaming.alerts import AttackWaves, BurstAlerts, UnblockedAlerts
from moatwatch.streaming.arrivals import ExportArrivals
from moatwatch.streaming.ban_commands import BanCommands
from moatwatch.streaming.ban_list import BanList
from moatwatch.streaming.dedup import DistinctEvents
from moatwatch.streaming.escalation import ProbedStrikes
from moatwatch.streaming.hourly import HourlyCounts
from moatwatch.streaming.threat_scores import ThreatScores
from moatwatch.streaming.timelines import DailyTopIps, SeverityWindows

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    report,
    ingest,
    policy,
    fleet,
    attackers,
    estimates,
    models,
    incremental,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Jobs that persist state between runs, keyed by the name of the query that runs each from scratch.
STORED_TABLES = {}

STREAMS = {
    "stream_export_arrivals": ExportArrivals,
    "stream_severity_windows": SeverityWindows,
    "stream_top_ips": DailyTopIps,
    "stream_event_dedup": DistinctEvents,
    "stream_burst_alerts": BurstAlerts,
    "stream_attack_waves": AttackWaves,
    "stream_unblocked_alerts": UnblockedAlerts,
    "stream_late_quarantine": HourlyCounts,
    "stream_ban_list": BanList,
    "stream_ban_commands": BanCommands,
    "stream_probed_strikes": ProbedStrikes,
    "stream_threat_scores": ThreatScores,
}

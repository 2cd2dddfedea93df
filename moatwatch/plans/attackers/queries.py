"""Attacker analyses over all exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from moatwatch.plans.attackers import (
    backtest,
    behaviour,
    defences,
    networks,
    population,
    threats,
    ties,
    tooling,
)
from moatwatch.sources.records import deduplicate_across_exports
from moatwatch.sources.tables import read_events, read_exports
from moatwatch.task_sizes import bounded_tasks
from moatwatch.workspace import new_scratch_path


def attacker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each attacker's events into sessions of continuous activity."""
    return behaviour.find_sessions(read_events(spark, data_dir))


def attacker_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's peak event count in any 60-second window, for choosing rate limits."""
    return behaviour.find_peak_rates(read_events(spark, data_dir))


def severity_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attackers who escalated from probing to a high-severity attack, with the time taken."""
    return behaviour.find_escalations(read_events(spark, data_dir))


def attack_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between the attack types of an attacker's consecutive events."""
    return behaviour.count_transitions(read_events(spark, data_dir))


def daily_attacker_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and returning attackers per day, with a rolling seven-day total."""
    return population.count_daily_turnover(read_events(spark, data_dir))


def attacker_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank IPs by event count, with the share of traffic that blocking the top N would remove."""
    return population.compute_attacker_concentration(read_events(spark, data_dir))


def shared_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of applications targeted by the same IPs, ignoring mass scanners."""
    exports = read_exports(spark, data_dir)
    return population.find_shared_targets(exports.events, exports.meta)


def subnet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attacks by IPv4 /24 and IPv6 /64 subnet."""
    return networks.roll_up_subnets(read_events(spark, data_dir))


def blocklist_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a compact blocklist of the narrowest IPv4 prefixes with a notable share of attacks."""
    return networks.propose_blocklist(read_events(spark, data_dir))


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an earlier blocklist on the last week, counting stopped attacks and overblocking."""
    return backtest.backtest_blocklist(
        read_events(spark, data_dir), new_scratch_path(spark, "backtest")
    )


def attacker_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each IP, count the IPs with both more high-severity events and more exports attacked."""
    return threats.rank_by_dominance(read_events(spark, data_dir))


def attack_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-IP sequences of probe, medium- and high-severity events within 30 minutes."""
    return threats.find_attack_chains(read_events(spark, data_dir))


def attacker_threat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each IP by its severity-weighted attacks, decayed with a one-day half-life."""
    return threats.score_threats(read_events(spark, data_dir))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IPs into campaigns by shared rare user agents."""
    return ties.find_campaigns(read_events(spark, data_dir))


def suspect_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each IP's hop distance to the most severe attackers via shared rare user agents."""
    return ties.trace_suspects(read_events(spark, data_dir))


def attacker_threat_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of IPs and applications in the attacker-target graph."""
    exports = read_exports(spark, data_dir)
    return ties.rank_threats(exports.events, exports.meta)


def frequent_attack_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of attack types, which serve as tool signatures."""
    return tooling.find_attack_itemsets(read_events(spark, data_dir))


def nearest_known_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match user agents that the firewall could not resolve to similar resolved ones."""
    return tooling.match_unknown_agents(read_events(spark, data_dir))


def scanner_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of continuous activity in which one IP attacked at least three applications."""
    return behaviour.find_sweeps(_merged(spark, data_dir))


def rate_limit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate several per-minute rate limits and count the events and IPs that each affects."""
    with bounded_tasks(read_events(spark, data_dir)):
        return defences.simulate_rate_limits(_merged(spark, data_dir))


def auto_ban_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate bans triggered by high-severity attacks and count blocked events per duration."""
    return defences.simulate_bans(_merged(spark, data_dir))


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = read_exports(spark, data_dir)
    return deduplicate_across_exports(exports.events, exports.meta)

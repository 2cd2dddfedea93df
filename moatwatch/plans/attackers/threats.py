"""Attacker prioritisation by Pareto dominance, attack chains and time-decayed threat scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    map_from_arrays,
    timestamp_micros,
    unix_micros,
)

from moatwatch.functions.cells import is_not_blank, is_high, is_probe
from moatwatch.functions.measures import count_high_severity
from moatwatch.functions.times import DAY, MINUTE
from moatwatch.operators.aggregates import DecayingSum
from moatwatch.operators.dominance import with_dominance_count
from moatwatch.operators.patterns import match_pattern
from moatwatch.sources.records import filter_valid_events
from moatwatch.workspace import stage

SEVERITY_WEIGHTS = {"info": 1, "low": 2, "medium": 5, "high": 10}


def rank_by_dominance(events: DataFrame) -> DataFrame:
    """For each IP, count the IPs with both more high-severity events and more exports.

    This ranks attackers without choosing weights for the two metrics. IPs with ``exceeded_by`` of 0
    form the Pareto frontier, and the top N under any weighting are dominated by fewer than N IPs.
    """
    ip_metrics = (
        events.where(is_not_blank("client_ip"))
        .groupBy("client_ip")
        .agg(count_high_severity(), count_distinct("export_id").alias("num_exports"))
    )
    return with_dominance_count(stage(ip_metrics), "num_high", "num_exports")


def find_attack_chains(events: DataFrame, max_duration: int = 30 * MINUTE) -> DataFrame:
    """Find sequences in which an IP escalated from a probe to medium and then high severity.

    For each high-severity event (``strike``), ``trial`` is the IP's latest preceding medium event
    on any application, and ``probe`` is its latest info or low event before that. Each ``probe``
    is matched only to its first ``strike``.
    """
    steps = {
        "probe": is_probe(),
        "trial": col("severity") == "medium",
        "strike": is_high(),
    }
    matches = match_pattern(
        filter_valid_events(events), "client_ip", list(steps.values()), max_duration
    )
    matched_steps = {name: col("steps")[index] for index, name in enumerate(steps)}
    return matches.select(
        "client_ip",
        *(step.ts.alias(f"{name}_at") for name, step in matched_steps.items()),
        *(step.seq.alias(f"{name}_seq") for name, step in matched_steps.items()),
    )


def score_threats(
    events: DataFrame,
    half_life: int = DAY,
    weights: Mapping[str, int] = SEVERITY_WEIGHTS,
) -> DataFrame:
    """Score each IP by summing severity weights that decay exponentially with ``half_life``.

    ``score_when_seen`` is the score as of the IP's latest event, and ``threat_score`` is that score
    decayed to the latest event overall. Severities missing from ``weights`` are ignored.
    """
    decay = DecayingSum(half_life)
    return finalise_threat_scores(
        stage(build_threat_states(events, decay, weights)), decay
    )


def build_threat_states(
    events: DataFrame, decay: DecayingSum, weights: Mapping[str, int]
) -> DataFrame:
    """Build each IP's aggregation ``state``, which can be merged with states from other events."""
    weight_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    valid_events = filter_valid_events(events.where(col("severity").isin(*weights)))
    inputs = unix_micros("ts"), weight_map[col("severity")]
    return decay.merge_states(
        decay.partial_states(valid_events, "client_ip", *inputs), "client_ip"
    )


def finalise_threat_scores(states: DataFrame, decay: DecayingSum) -> DataFrame:
    """Compute the ``score_threats`` output from one aggregation state per IP."""
    decayed_sums = states.select("client_ip", decay.result().alias("result"))
    last_seen = col("result.last")
    score = col("result.value")
    idle_micros = states.agg(F.max("state.last")).scalar() - last_seen
    return decayed_sums.select(
        "client_ip",
        timestamp_micros(last_seen).alias("last_seen"),
        score.alias("score_when_seen"),
        (score * F.pow(0.5, idle_micros / decay.half_life)).alias("threat_score"),
    )

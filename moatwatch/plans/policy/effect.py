"""Compute attack outcomes and rule hits. An event's type is the name of the rule it triggered."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, min_by, when

from moatwatch.functions.cells import BLOCKING_MODES, blank_as_null, is_one_of
from moatwatch.functions.measures import count_events, count_high_severity, sum_counts
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import with_share
from moatwatch.plans.report.protection import (
    PROTECTOR_KEY,
    deduplicate_protectors,
    get_active_rules,
)

ATTACK_KEY = ["export_id", "attack_type"]


def resolve_effective_rules(
    protectors: DataFrame, rules: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first active rule per export and rule name, aliasing the name as ``attack_type``.

    The result includes the rule's protector, mode and any ``extra_cols``. If all rules with that
    name are inactive, these columns are null and ``is_active`` is false.
    """
    flags = deduplicate_protectors(protectors).select(
        *PROTECTOR_KEY, col("enabled").alias("is_on")
    )
    active_seq = when(col("enabled") & col("is_on"), col("seq"))
    rule_cols = ["protector", "rule_mode", *extra_cols]
    return (
        lookup(rules.where(col("rule_name").isNotNull()), flags, PROTECTOR_KEY, "left")
        .groupBy("export_id", col("rule_name").alias("attack_type"))
        .agg(
            F.min(active_seq).isNotNull().alias("is_active"),
            *(min_by(name, active_seq).alias(name) for name in rule_cols),
        )
    )


def is_blocked() -> Column:
    """Return whether the effective rule blocks the request, its IP address or its session."""
    return is_one_of(col("rule_mode"), BLOCKING_MODES)


def attack_outcome() -> Column:
    """Derive an attack's outcome from its effective rule's columns, which may be null."""
    return (
        when(col("is_active").isNull(), "no_rule")
        .when(~col("is_active"), "inactive")
        .when(is_blocked(), "blocked")
        .when(col("rule_mode") == "sanitize", "sanitized")
        .otherwise("passed")
        .alias("outcome")
    )


def count_outcomes(
    events: DataFrame, protectors: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count events per export and outcome, with each outcome's share of the export's total."""
    counts = events.groupBy(*ATTACK_KEY).agg(count_events(), count_high_severity())
    by_outcome = (
        counts.join(resolve_effective_rules(protectors, rules), ATTACK_KEY, "left")
        .groupBy("export_id", attack_outcome())
        .agg(*sum_counts("num_of_events", "num_high"))
    )
    return with_share(by_outcome, ["export_id"])


def count_rule_hits(
    events: DataFrame, protectors: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each active rule's event count, distinct attackers and last hit, matched by name."""
    hits = events.groupBy("export_id", col("attack_type").alias("rule_name")).agg(
        count_events(),
        count_distinct(blank_as_null("client_ip")).alias("num_attackers"),
        F.max("ts").alias("last_hit"),
    )
    return (
        lookup(
            get_active_rules(protectors, rules),
            hits,
            ["export_id", "rule_name"],
            "left",
        )
        .fillna(0, ["num_of_events", "num_attackers"])
        .select(
            "seq",
            *PROTECTOR_KEY,
            "rule_name",
            "num_of_events",
            "num_attackers",
            "last_hit",
        )
    )

"""Detect configuration issues that an export's report does not show."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from moatwatch.functions.cells import MODE_LABELS, is_one_of
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import last_row_per_group
from moatwatch.plans.report.protection import PROTECTOR_KEY, filter_enabled


def audit_config(protectors: DataFrame, rules: DataFrame) -> DataFrame:
    """Audit protectors and rules, returning one row per record and finding.

    * ``orphan_rule``: no protector matches the rule's key.
    * ``shadowed_rule``: the rule is enabled, but its protector is disabled.
    * ``unknown_mode``: the report has no label for the rule's mode.
    * ``overridden_protector``: a later record has the same key.
    * ``empty_protector``: the protector is enabled, but has no enabled rules.
    * ``odd_flag``: the flag is neither ``True`` nor ``False``, so it is treated as disabled.
    """
    latest_protectors = last_row_per_group(
        protectors, PROTECTOR_KEY, "seq", ["seq", "enabled"]
    ).toDF(*PROTECTOR_KEY, "deciding_seq", "protector_on")
    rule_counts = (
        filter_enabled(rules).groupBy(*PROTECTOR_KEY).agg(count("*").alias("rules_on"))
    )
    is_overridden = coalesce(col("seq") < col("deciding_seq"), lit(False))
    rule_findings = _run_checks(
        "rules",
        lookup(rules, latest_protectors, PROTECTOR_KEY, "left"),
        orphan_rule=col("deciding_seq").isNull(),
        shadowed_rule=col("enabled") & ~col("protector_on"),
        unknown_mode=~is_one_of(col("rule_mode"), tuple(MODE_LABELS)),
    )
    protector_findings = _run_checks(
        "protectors",
        lookup(
            protectors,
            latest_protectors.join(rule_counts, PROTECTOR_KEY, "left"),
            PROTECTOR_KEY,
            "left",
        ),
        overridden_protector=is_overridden,
        empty_protector=col("enabled") & ~is_overridden & col("rules_on").isNull(),
    )
    return rule_findings.unionByName(protector_findings)


def _run_checks(source: str, records: DataFrame, **checks: Column) -> DataFrame:
    checks["odd_flag"] = ~is_one_of(col("flag"), ("True", "False"))
    findings = array_compact(
        array(*(when(check, name) for name, check in checks.items()))
    )
    return records.select(
        lit(source).alias("source"),
        "seq",
        explode(findings).alias("finding"),
        *PROTECTOR_KEY
    )

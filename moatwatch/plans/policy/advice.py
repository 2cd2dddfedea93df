"""Find protection gaps, regressions and rules that are likely to cause false positives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from moatwatch.functions.cells import is_not_blank, is_high
from moatwatch.functions.measures import count_events, count_high_severity
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import last_row_per_group, with_overall_rank
from moatwatch.plans.policy.effect import (
    ATTACK_KEY,
    resolve_effective_rules,
    is_blocked,
    attack_outcome,
)
from moatwatch.plans.policy.snapshots import changes
from moatwatch.sources.records import Exports, with_webapp_id
from moatwatch.workspace import stage


def find_protection_gaps(exports: Exports) -> DataFrame:
    """Return the high-severity attack types that each application's latest export did not block.

    ``num_peers`` counts the other applications with the same policy, and ``blocking_peers`` those
    whose latest export blocks the type. If most do, closing the gap is unlikely to break anything.
    An application whose latest export has no policy name has no peers.
    """
    app_exports = exports.meta.where(is_not_blank("webapp_id"))
    latest_exports = stage(
        last_row_per_group(
            app_exports, ["webapp_id"], "export_id", ["policy_name", "export_id"]
        )
    )
    effective_rules = stage(
        lookup(
            resolve_effective_rules(exports.protectors, exports.rules),
            latest_exports,
            ["export_id"],
        )
    )
    has_policy = is_not_blank("policy_name")
    app_counts = latest_exports.where(has_policy).groupBy("policy_name").count()
    blocking_counts = (
        effective_rules.where(is_blocked() & has_policy)
        .groupBy("policy_name", "attack_type")
        .agg(count("*").alias("blocking_peers"))
    )
    severe_events = exports.events.where(is_high() & is_not_blank("attack_type"))
    gaps = lookup(
        severe_events.groupBy(*ATTACK_KEY).agg(count_high_severity()),
        latest_exports,
        ["export_id"],
    )
    gaps = gaps.join(
        effective_rules.drop("webapp_id", "policy_name"), ATTACK_KEY, "left"
    ).where(~is_blocked())
    gaps = lookup(gaps, app_counts, ["policy_name"], "left")
    return lookup(gaps, blocking_counts, ["policy_name", "attack_type"], "left").select(
        "webapp_id",
        "attack_type",
        "policy_name",
        "export_id",
        attack_outcome(),
        "num_high",
        zeroifnull(col("count") - 1).alias("num_peers"),
        zeroifnull("blocking_peers").alias("blocking_peers"),
    )


def find_regressions(exports: Exports) -> DataFrame:
    """Return attack types no longer blocked since an application's previous export with rules.

    Removing or disabling a rule, making it non-blocking and losing its protector all count as
    regressions. ``num_of_events`` and ``num_high`` count the events left unblocked as a result.
    """
    effective_rules = resolve_effective_rules(exports.protectors, exports.rules)
    outcomes = stage(
        with_webapp_id(
            effective_rules.select(*ATTACK_KEY, attack_outcome()), exports.meta
        )
    )
    regressions = changes(outcomes, ["attack_type"], col("outcome")).where(
        col("old") == "blocked"
    )
    hits = exports.events.groupBy(*ATTACK_KEY).agg(
        count_events(), count_high_severity()
    )
    return regressions.join(hits, ATTACK_KEY, "left").select(
        *ATTACK_KEY,
        "webapp_id",
        "prev_export_id",
        coalesce("new", lit("no_rule")).alias("outcome"),
        *(zeroifnull(name).alias(name) for name in ("num_of_events", "num_high")),
    )


def find_false_positives(exports: Exports) -> DataFrame:
    """Rank each policy's blocking rules by the number of otherwise harmless IPs they block.

    An IP is harmless for a rule if it has used a real browser and has no high-severity events
    across the fleet other than those that trigger this rule.
    """
    ip_activity = stage(
        exports.events.where(is_not_blank("client_ip"))
        .groupBy(*ATTACK_KEY, "client_ip")
        .agg(
            count_high_severity(),
            count_if(is_not_blank("browser")).alias("num_browsing"),
        )
    )
    # Wrap in a struct so that min and max do not skip null attack types.
    severe_type = when(col("num_high") > 0, struct("attack_type"))
    ip_profiles = ip_activity.groupBy("client_ip").agg(
        (
            (F.sum("num_browsing") > 0)
            & F.min(severe_type).eqNullSafe(F.max(severe_type))
        ).alias("may_pass"),
        F.min(severe_type).alias("severe"),
    )
    policies = exports.meta.select("export_id", "policy_name")
    blocking_rules = resolve_effective_rules(exports.protectors, exports.rules).where(
        is_blocked()
    )
    blocking_rules = lookup(blocking_rules, policies, ["export_id"], "left").fillna(
        "", "policy_name"
    )
    blocked_ips = lookup(ip_activity, blocking_rules, ATTACK_KEY)[
        "policy_name", "attack_type", "client_ip"
    ].distinct()
    no_other_severe_type = col("severe").isNull() | (
        col("severe.attack_type") == col("attack_type")
    )
    counts = (
        lookup(blocked_ips, ip_profiles, ["client_ip"])
        .groupBy("policy_name", col("attack_type").alias("rule_name"))
        .agg(
            count("*").alias("blocked_addresses"),
            count_if(col("may_pass") & no_other_severe_type).alias(
                "harmless_addresses"
            ),
        )
    )
    num_harmless = col("harmless_addresses")
    num_blocked = col("blocked_addresses")
    sort_order = [
        asc("policy_name"),
        num_harmless.desc(),
        num_blocked.asc(),
        asc("rule_name"),
    ]
    ranked = with_overall_rank(counts, sort_order)
    first_ranks = ranked.groupBy("policy_name").agg(F.min("rank").alias("first_rank"))
    return lookup(ranked, first_ranks, ["policy_name"]).select(
        "policy_name",
        "rule_name",
        (col("rank") - col("first_rank") + 1).cast("int").alias("rank"),
        num_blocked,
        num_harmless,
        (num_harmless / num_blocked).alias("harmless_share"),
    )

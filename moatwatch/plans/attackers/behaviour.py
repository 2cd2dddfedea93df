"""Per-address behaviour over time: sessions, rates, escalations and attack type transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    min_by,
    struct,
    unix_micros,
)

from moatwatch.functions.cells import is_not_blank, is_high, is_probe
from moatwatch.functions.measures import (
    count_events,
    count_high_severity,
    sum_event_counts,
    sum_counts,
)
from moatwatch.functions.numbers import pack_sort_key
from moatwatch.functions.times import MINUTE, micros_between, seconds_between
from moatwatch.operators.joins import lookup, with_group_total
from moatwatch.operators.sequences import OrderedGroups
from moatwatch.operators.time_windows import (
    aggregate_time_slots,
    apply_by_key_skew,
    rolling_counts,
    with_session_start,
    with_shared_session_start,
)
from moatwatch.sources.records import filter_valid_events
from moatwatch.task_sizes import run_with_bounded_tasks
from moatwatch.workspace import stage

SESSION_GAP = 30 * MINUTE

ATTACKER_KEY = ["export_id", "client_ip"]


def find_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize events per export and address. Inactivity longer than ``gap`` ends a session."""
    earliest = F.min(pack_sort_key(unix_micros("ts"), col("seq"))).alias("earliest")

    def aggregate_slots(attacks: DataFrame) -> DataFrame:
        measures = [count_events(), count_high_severity(), earliest]
        return aggregate_time_slots(
            attacks, [*ATTACKER_KEY, "attack_type"], gap, measures
        )

    def aggregate_sessions(slots: DataFrame) -> DataFrame:
        return slots.groupBy(*ATTACKER_KEY, "session_start").agg(
            F.max("last_ts").alias("session_end"),
            *sum_counts("num_of_events", "num_high"),
            count_distinct("attack_type").alias("num_attack_types"),
            min_by("attack_type", "earliest").alias("first_attack_type"),
        )

    def sessionize_regular_keys(attacks: DataFrame) -> DataFrame:
        return aggregate_sessions(
            with_session_start(
                aggregate_slots(attacks.repartition(*ATTACKER_KEY)), ATTACKER_KEY, gap
            )
        )

    def sessionize_hot_keys(attacks: DataFrame) -> DataFrame:
        return aggregate_sessions(
            with_shared_session_start(
                stage(aggregate_slots(attacks)), ATTACKER_KEY, gap
            )
        )

    return apply_by_key_skew(
        events.where(is_not_blank("client_ip")),
        ATTACKER_KEY,
        sessionize_regular_keys,
        sessionize_hot_keys,
    )


def find_sweeps(
    deduplicated: DataFrame, min_applications: int = 3, gap: int = SESSION_GAP
) -> DataFrame:
    """Find sessions in which one address targeted at least ``min_applications`` applications.

    Expects the output of ``deduplicate_across_exports``. A single application's report shows only
    a few events of such a sweep.
    """
    app_events = deduplicated.where(col("webapp_id").isNotNull())
    slots = aggregate_time_slots(
        app_events, ["webapp_id", "client_ip"], gap, sum_event_counts()
    )
    return (
        with_shared_session_start(stage(slots), ["client_ip"], gap)
        .groupBy("client_ip", col("session_start").alias("sweep_start"))
        .agg(
            F.max("last_ts").alias("sweep_end"),
            count_distinct("webapp_id").alias("num_applications"),
            *sum_counts("num_of_events", "num_high"),
        )
        .where(col("num_applications") >= min_applications)
    )


def find_peak_rates(events: DataFrame, span: int = MINUTE) -> DataFrame:
    """Return each address's peak event count in any ``span``, and when it was first reached.

    Events are counted across all exports.
    """
    peak_sort_key = pack_sort_key(-col("trailing"), unix_micros("ts"))

    def compute_peaks(df: DataFrame) -> DataFrame:
        return (
            rolling_counts(df.where(is_not_blank("client_ip")), ["client_ip"], span)
            .groupBy("client_ip")
            .agg(
                *sum_counts("num_of_events"),
                F.max("trailing").alias("peak_events"),
                min_by("ts", peak_sort_key).alias("peak_at"),
            )
        )

    return run_with_bounded_tasks(events, compute_peaks)


def find_escalations(events: DataFrame) -> DataFrame:
    """Find each address's first high-severity event after its first probe in an export."""
    attacks = filter_valid_events(events)
    first_probes = (
        attacks.where(is_probe())
        .groupBy(*ATTACKER_KEY)
        .agg(F.min("ts").alias("probe_at"))
    )
    first_event = F.min(struct("ts", "seq", "attack_type"))
    escalations = (
        lookup(attacks.where(is_high()), stage(first_probes), ATTACKER_KEY)
        .where(col("ts") > col("probe_at"))
        .groupBy(*ATTACKER_KEY, "probe_at")
        .agg(
            first_event["ts"].alias("strike_at"),
            first_event["attack_type"].alias("strike_type"),
        )
    )
    lead_seconds = seconds_between(col("probe_at"), col("strike_at"))
    return (
        lookup(attacks, stage(escalations), ATTACKER_KEY)
        .where((col("ts") >= col("probe_at")) & (col("ts") < col("strike_at")))
        .groupBy(*escalations.columns)
        .agg(lead_seconds.alias("lead_seconds"), count("*").alias("events_before"))
    )


def get_attack_transitions(events: DataFrame) -> DataFrame:
    """Return each event with the previous event's attack type and the ``gap`` between them.

    Events are ordered by timestamp and then ``seq`` per export and address. The first event of
    each group is dropped.
    """
    attacks = filter_valid_events(events).select(
        *ATTACKER_KEY, "ts", "seq", "attack_type"
    )
    return (
        OrderedGroups(attacks, ATTACKER_KEY, ["ts", "seq"])
        .with_previous("ts", "attack_type")
        .where(col("prev_ts").isNotNull())
        .withColumn("gap", micros_between(col("prev_ts"), col("ts")))
    )


def count_transitions(events: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Count how often one attack type follows another from the same address within ``max_gap``."""
    transitions = (
        get_attack_transitions(events.where(is_not_blank("attack_type")))
        .where(col("gap") <= max_gap)
        .withColumnsRenamed({"prev_attack_type": "from_type", "attack_type": "to_type"})
        .groupBy("from_type", "to_type")
        .agg(
            count("*").alias("num_transitions"),
            count_distinct("client_ip").alias("num_attackers"),
        )
    )
    with_totals = with_group_total(
        stage(transitions), ["from_type"], "num_transitions", "from_total"
    )
    probability = col("num_transitions") / col("from_total")
    return with_totals.select(*transitions.columns, probability.alias("probability"))

"""Impute missing or unknown severities so that reports can count those events.

Severity is determined by attack type unless an application overrides it. The model is therefore a
lookup table of severities per type and a table of overrides per application. Both grow with the
fleet, so they are computed by aggregation, saved as Parquet and applied with joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, struct, when

from moatwatch.functions.cells import SEVERITIES, has_known_severity
from moatwatch.functions.measures import count_events, sum_counts
from moatwatch.functions.times import local_day
from moatwatch.operators.joins import lookup
from moatwatch.plans.models.holdout import LastWeek
from moatwatch.sources.records import filter_valid_timestamps, with_webapp_id
from moatwatch.sources.sinks import write_dataset
from moatwatch.workspace import stage

# Strength of each attack type's fleet-wide prior, as a pseudocount of application events.
PRIOR_EVENTS = 2


def _most_likely_severity(scores: dict[str, Column]) -> Column:
    """Return the highest-scoring severity, breaking ties in favour of the lower severity."""
    max_score = greatest(*scores.values())
    return coalesce(
        *(when(score == max_score, level) for level, score in scores.items())
    )


def train_severity_model(counts: DataFrame, meta: DataFrame, model_dir: str) -> None:
    """Train on ``num_of_events`` per export, attack type and severity, and save the model tables."""
    count_cols = ["num_of_events", *SEVERITIES]
    per_export = counts.where(has_known_severity()).withColumns(
        {
            level: when(col("severity") == level, col("num_of_events"))
            for level in SEVERITIES
        }
    )
    per_application = stage(
        with_webapp_id(per_export, meta, "left")
        .groupBy("webapp_id", "attack_type")
        .agg(*sum_counts(*count_cols))
    )
    most_frequent = _most_likely_severity({level: col(level) for level in SEVERITIES})
    per_type = (
        per_application.groupBy("attack_type")
        .agg(*sum_counts(*count_cols))
        .select(
            "attack_type",
            most_frequent.alias("type_grade"),
            struct(*count_cols).alias("fleet"),
        )
    )
    fleet_counts = col("fleet")
    smoothed_counts = {
        level: col(level)
        + PRIOR_EVENTS * fleet_counts[level] / fleet_counts["num_of_events"]
        for level in SEVERITIES
    }
    overrides = (
        lookup(
            per_application.where(col("webapp_id").isNotNull()),
            per_type,
            ["attack_type"],
        )
        .withColumn("own_grade", _most_likely_severity(smoothed_counts))
        .where(col("own_grade") != col("type_grade"))
        .select("webapp_id", "attack_type", "own_grade")
    )
    overall = per_application.agg(*sum_counts(*SEVERITIES)).select(
        most_frequent.alias("grade")
    )
    write_dataset(overall, model_dir, "overall_grade")
    write_dataset(per_type.drop("fleet"), model_dir, "type_grades")
    write_dataset(overrides, model_dir, "application_grades")


def predict_severities(
    attacks: DataFrame, meta: DataFrame, model_dir: str
) -> DataFrame:
    """Add the saved model's ``predicted_severity`` to rows with an export and an attack type.

    Null or unseen attack types fall back to the most frequent severity overall.
    """
    read_parquet = attacks.sparkSession.read.parquet
    enriched = with_webapp_id(attacks, meta, "left")
    enriched = lookup(
        enriched, read_parquet(f"{model_dir}/type_grades"), ["attack_type"], "left"
    )
    overrides = read_parquet(f"{model_dir}/application_grades")
    enriched = lookup(enriched, overrides, ["webapp_id", "attack_type"], "left")
    predicted = coalesce(
        "own_grade", "type_grade", read_parquet(f"{model_dir}/overall_grade").scalar()
    )
    return enriched.select(*attacks.columns, predicted.alias("predicted_severity"))


def impute_severities(events: DataFrame, meta: DataFrame, output_dir: str) -> DataFrame:
    """Predict severity for events without a known one and, for validation, the whole last week."""
    dated_events = filter_valid_timestamps(events).withColumn(
        "local_day", local_day(col("ts"))
    )
    key_cols = ["export_id", "attack_type"]
    counts = stage(
        dated_events.groupBy(*key_cols, "severity", "local_day").agg(count_events())
    )
    week = LastWeek.of(counts)
    model_dir = f"{output_dir}/severity_model"
    train_severity_model(week.before(counts), meta, model_dir)
    # Predict per distinct key so that the events are joined only once. The struct makes the join
    # key null-safe, so null attack types also match.
    should_predict = week.has_row() | ~has_known_severity()
    join_key = struct(*key_cols).alias("case")
    attacks = counts.where(should_predict).select(*key_cols).distinct()
    predictions = stage(
        predict_severities(attacks, meta, model_dir).select(
            join_key, "predicted_severity"
        )
    )
    label = when(has_known_severity(), col("severity")).alias("known_severity")
    return lookup(
        dated_events.where(should_predict).select("seq", label, join_key),
        predictions,
        ["case"],
    ).drop("case")

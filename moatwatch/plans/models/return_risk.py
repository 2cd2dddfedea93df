"""Predict the probability that a known attacker returns within a week."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    count,
    lit,
    log,
    log1p,
    when,
)

from moatwatch.plans.attackers.population import count_daily_activity
from moatwatch.plans.models.holdout import LastWeek
from moatwatch.workspace import stage

# Half-lives, in days, of the exponentially decayed active-day counts. Decay keeps these features
# stable when the history grows by a week, as it does between training and inference.
HALF_LIVES = (3, 10)

_NUM_FEATURES = len(HALF_LIVES) + 4


def build_return_features(activity: DataFrame, week: LastWeek) -> DataFrame:
    """Build historical ``features`` and a ``returned`` label for each IP seen before ``week``."""
    age_days = when(week.days_before() > 0, week.days_before())
    past_events = F.sum(when(age_days.isNotNull(), col("num_of_events")))
    past_high_severity = F.sum(when(age_days.isNotNull(), col("num_high")))
    features = array(
        log(past_events / count(age_days)),
        past_high_severity / past_events,
        log(F.min(age_days)),
        log1p(F.max(age_days) - F.min(age_days)),
        *(log1p(F.sum(F.pow(0.5, age_days / half_life))) for half_life in HALF_LIVES),
    )
    return (
        activity.groupBy("client_ip")
        .agg(
            past_events.alias("past_events"),
            bool_or(week.has_row()).alias("returned"),
            when(past_events > 0, features).alias("features"),
        )
        .where(col("past_events") > 0)
    )


def train_return_model(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on labelled examples and save it."""
    # One all-zero example per class keeps the odds finite, even with an empty training set.
    pseudo_examples = examples.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").alias("label"),
        array_repeat(lit(0.0), _NUM_FEATURES).alias("features"),
    )
    labelled = examples.select(col("returned").cast("int").alias("label"), "features")
    model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(
        _vectorise_features(stage(labelled.unionByName(pseudo_examples)))
    )
    model.save(model_path)


def predict_returns(features_df: DataFrame, model_path: str) -> DataFrame:
    """Score rows with the saved model, replacing ``features`` with ``probability``."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _vectorise_features(features_df)
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return scored.select(*features_df.drop("features").columns, probability)


def score_return_risk(events: DataFrame, output_dir: str) -> DataFrame:
    """Score each previously seen IP's probability of returning in the last week, with the outcome.

    The model is trained on the preceding week's outcomes.
    """
    daily_counts = stage(count_daily_activity(events))
    week = LastWeek.of(daily_counts)
    activity = daily_counts.dropna(subset="client_ip")
    model_path = f"{output_dir}/return_model"
    train_return_model(
        build_return_features(week.before(activity), week.previous()), model_path
    )
    return predict_returns(build_return_features(activity, week), model_path)


def _vectorise_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))

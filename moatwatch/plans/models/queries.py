"""Entry points for running the machine learning jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from moatwatch.plans.models import (
    anomalies,
    browsers,
    forecast,
    return_risk,
    severities,
)
from moatwatch.sources.tables import read_events, read_exports
from moatwatch.workspace import new_scratch_path


def browser_from_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the browser for each user agent first seen in the last week."""
    return browsers.classify_new_agents(
        read_events(spark, data_dir), new_scratch_path(spark, "models")
    )


def severity_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or unknown severities, and predict the last week's for validation."""
    exports = read_exports(spark, data_dir)
    return severities.impute_severities(
        exports.events, exports.meta, new_scratch_path(spark, "models")
    )


def attack_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly attack counts per severity for the last week."""
    return forecast.forecast_last_week(read_events(spark, data_dir))


def attacker_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely known attackers are to return, to decide which stay on a block list."""
    return return_risk.score_return_risk(
        read_events(spark, data_dir), new_scratch_path(spark, "models")
    )


def unusual_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank exports by deviation from their application's baseline distribution."""
    exports = read_exports(spark, data_dir)
    return anomalies.rank_anomalous_exports(exports.events, exports.meta)

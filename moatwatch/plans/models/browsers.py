"""Classify user agents by browser, training on the agents that the firewall resolved.

The model is Bernoulli naive Bayes over token presence *and absence*. User agents often mention
other browsers, so a browser may be identifiable only by a missing token. The vocabulary and classes
grow with the data, so weights are computed by aggregation, saved as Parquet and applied with joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    log,
    log1p,
    min_by,
    struct,
    when,
    zeroifnull,
)

from moatwatch.functions.agents import agent_words
from moatwatch.functions.cells import blank_as_null, is_not_blank
from moatwatch.functions.measures import count_events, sum_counts
from moatwatch.functions.times import local_day
from moatwatch.operators.joins import lookup, with_group_total
from moatwatch.plans.models.holdout import LastWeek
from moatwatch.sources.records import filter_valid_timestamps
from moatwatch.sources.sinks import write_dataset
from moatwatch.workspace import stage

# Smoothing pseudocount for unseen token/browser pairs, as a fraction of one user agent.
SMOOTHING = 0.1


def _log_odds(probability: Column) -> Column:
    return log(probability) - log1p(-probability)


def train_browser_model(agent_counts: DataFrame, model_dir: str) -> None:
    """Train on ``num_of_events`` per user agent and browser, and save the model tables.

    Each user agent is one example, split across its browsers in proportion to event count, so that
    a few high-volume agents do not outweigh the rare browsers.
    """
    labelled = agent_counts.where(col("browser").isNotNull())
    examples = stage(
        with_group_total(labelled, ["user_agent"], "num_of_events", "agent_events")
        .groupBy(agent_words(col("user_agent")).alias("words"), "browser")
        .agg(F.sum(col("num_of_events") / col("agent_events")).alias("agents"))
    )
    class_sizes = examples.groupBy("browser").agg(F.sum("agents").alias("size"))
    unseen_prob = lit(SMOOTHING / (1 + (examples.agg(F.sum("agents")).first()[0] or 0)))
    word_groups = examples.withColumn("word", explode_outer("words")).groupBy(
        "word", "browser"
    )
    word_prob = unseen_prob + (1 - unseen_prob) * col("agents") / (
        col("size") + SMOOTHING
    )
    likelihoods = stage(
        lookup(
            word_groups.agg(F.sum("agents").alias("agents")), class_sizes, ["browser"]
        ).withColumn("chance", when(col("word").isNotNull(), word_prob))
    )
    weight = (_log_odds(col("chance")) - _log_odds(unseen_prob)).alias("weight")
    write_dataset(
        likelihoods.select("word", "browser", weight).dropna(),
        model_dir,
        "word_weights",
    )
    absence_term = zeroifnull(F.sum(log1p(-col("chance")) - log1p(-unseen_prob)))
    biases = likelihoods.groupBy("browser", "size").agg(
        (log("size") + absence_term).alias("bias")
    )
    write_dataset(biases, model_dir, "browsers")


def predict_browsers(agents: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted_browser`` to rows that have a ``user_agent``.

    A user agent with no known tokens falls back to the browser with the most agents.
    """

    def argmax_browser(score: Column) -> Column:
        # Round so that floating-point summation order does not affect tie-breaking.
        return F.min(struct(-F.round(score, 6), "browser"))["browser"].alias(
            "likeliest"
        )

    read_parquet = agents.sparkSession.read.parquet
    browsers = read_parquet(f"{model_dir}/browsers")
    tokenised = stage(agents.withColumn("words", agent_words(col("user_agent"))))
    words = tokenised.select("words").distinct().withColumn("word", explode("words"))
    evidence = (
        lookup(words, read_parquet(f"{model_dir}/word_weights"), ["word"])
        .groupBy("words", "browser")
        .agg(F.sum("weight").alias("evidence"))
    )
    scored = lookup(evidence, browsers, ["browser"])
    predictions = scored.groupBy("words").agg(
        argmax_browser(col("bias") + col("evidence"))
    )
    predicted_browser = coalesce(
        "likeliest", browsers.agg(argmax_browser(col("size"))).scalar()
    )
    return lookup(tokenised, predictions, ["words"], "left").select(
        *agents.columns, predicted_browser.alias("predicted_browser")
    )


def classify_new_agents(events: DataFrame, output_dir: str) -> DataFrame:
    """Return the predicted and observed browser for user agents first seen in the last week."""
    daily_counts = stage(
        filter_valid_timestamps(events)
        .groupBy(
            "user_agent",
            blank_as_null("browser").alias("browser"),
            local_day(col("ts")).alias("local_day"),
        )
        .agg(count_events())
    )
    week = LastWeek.of(daily_counts)
    agent_counts = daily_counts.where(is_not_blank("user_agent"))
    model_dir = f"{output_dir}/browser_model"
    train_browser_model(week.before(agent_counts), model_dir)
    sort_key = when(
        col("browser").isNotNull(), struct(-col("num_of_events"), "browser")
    )
    new_agents = (
        agent_counts.groupBy("user_agent", "browser")
        .agg(*sum_counts("num_of_events"), F.min("local_day").alias("local_day"))
        .groupBy("user_agent")
        .agg(
            min_by("browser", sort_key).alias("observed_browser"),
            F.min("local_day").alias("local_day"),
        )
        .where(week.has_row())
    )
    return predict_browsers(new_agents, model_dir).select(
        "user_agent", "predicted_browser", "observed_browser"
    )

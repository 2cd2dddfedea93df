"""Streaming threat scores, stored as partial sums that can be merged in any order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, log2

from moatwatch.functions.times import DAY, HOUR
from moatwatch.operators.aggregates import DecayingSum
from moatwatch.plans.attackers.threats import (
    SEVERITY_WEIGHTS,
    finalise_threat_scores,
    build_threat_states,
)
from moatwatch.sources.load_folders import StoredTable
from moatwatch.streaming.jobs import LiveTable


class ThreatScores(LiveTable):
    """Incrementally maintains ``score_threats`` over all events without storing raw events.

    Each micro-batch writes one bounded state per IP without reading existing state. States are
    merged exactly on read and by ``compact``, so batching and late data do not affect the scores.

    ``hours_to_cool`` is how long an IP must be inactive for its score to decay to
    ``watch_score``, or 0 if the score is already at or below that threshold.
    """

    output_mode = "append"
    fixed_settings = ("half_life", "weights")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        half_life: int = DAY,
        weights: Mapping[str, int] = SEVERITY_WEIGHTS,
        watch_score: float = 10,
    ):
        if watch_score <= 0:
            raise ValueError("watch_score must be positive")
        super().__init__(spark, path)
        self.half_life = half_life
        self.weights = dict(sorted(weights.items()))
        self.watch_score = watch_score
        self._decay = decay = DecayingSum(half_life)
        self.table = StoredTable(
            "threat_states",
            f"client_ip string, state {decay.state_type}",
            combine=lambda states_df: decay.merge_states(states_df, "client_ip"),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("client_ip", "ts", "severity")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return build_threat_states(batch_df, self._decay, self.weights)

    def read(self) -> DataFrame:
        scores_df = finalise_threat_scores(self.folders.read(self.table), self._decay)
        num_half_lives = log2(greatest(col("threat_score") / self.watch_score, lit(1)))
        return scores_df.withColumn(
            "hours_to_cool", num_half_lives * (self.half_life / HOUR)
        )

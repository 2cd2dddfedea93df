"""Extract collocations: phrases whose words co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    size,
    struct,
    zeroifnull,
)

from moatwatch.functions.numbers import div, to_wide_decimal
from moatwatch.llm.frames import stage
from moatwatch.llm.language_id import UNDETERMINED
from moatwatch.llm.phrase_counts import count_phrases
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import with_overall_rank

SCORE_SCALE = 1000

_PHRASE_KEY = ["lang", "phrase"]


def find_collocations(
    documents: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    absorbed_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang``, ranked by their lowest-scoring two-way split.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times across the full
    texts, as counted by ``count_phrases``. A split's score is 1000 times the phrase count divided
    by the count expected if both parts were independent, rounded down using exact arithmetic. The
    lowest-scoring split is used, with ties going to the first. A candidate is dropped if a longer
    phrase containing it accounts for at least ``absorbed_percent`` percent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``count``, ``left_count``, ``right_count``, ``n_words``
    (the language's total) and ``score``. Score ties are broken by count, then by phrase byte order.

    A null language is treated as ``und``. Null and empty texts contribute nothing, duplicate rows
    are each counted, and very long texts are processed in chunks. IDs and other columns are
    ignored. Empty input produces an empty result.
    """
    if max_words < 2 or min(min_count, absorbed_percent, top) < 1:
        raise ValueError(
            "need max_words >= 2 and positive min_count, absorbed_percent and top"
        )
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang")
    counts = count_phrases(documents.select(lang, "text"), max_words, min_count)
    scored = stage(
        _score_candidates(_drop_subsumed_phrases(counts, absorbed_percent), counts)
    )

    # Rank with one global sort so that no language, however large, has to fit in a single task.
    order = [asc("lang"), desc("score"), desc("count"), asc("phrase")]
    ranked = with_overall_rank(scored, order)
    rank_offsets = ranked.groupBy("lang").agg((F.min("rank") - 1).alias("earlier"))
    return (
        lookup(ranked, rank_offsets, ["lang"])
        .withColumn("rank", col("rank") - col("earlier"))
        .where(col("rank") <= top)
        .select(
            "lang",
            "rank",
            "phrase",
            "count",
            "left_count",
            "right_count",
            "n_words",
            "score",
        )
    )


def _slice_phrase(start: Column | int = 1, length: Column | None = None) -> Column:
    """Join a slice of the ``words`` column with spaces. ``start`` is 1-based."""
    return array_join(
        F.slice("words", start, size("words") if length is None else length), " "
    )


def _drop_subsumed_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """Return multi-word phrases, except those a longer phrase covers ``percent``% of the time.

    Extending a phrase never raises its count, so only one-word extensions need to be checked.
    """
    subphrases = array(_slice_phrase(1, size("words") - 1), _slice_phrase(2))
    extension_counts = (
        counts.where(size("words") > 2)
        .select("lang", explode(subphrases).alias("phrase"), "count")
        .groupBy(*_PHRASE_KEY)
        .agg(F.max("count").alias("longer"))
    )
    return (
        counts.where(size("words") > 1)
        .withColumn("phrase", _slice_phrase())
        .join(extension_counts, _PHRASE_KEY, "left")
        .where(100 * zeroifnull("longer") < percent * col("count"))
    )


def _score_candidates(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring split.

    Every subphrase of a frequent phrase is also frequent, so all are present in ``counts``.
    """
    split_pos = col("cut")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size("words") - 1)))
    for name, part in (
        ("left_count", _slice_phrase(1, split_pos)),
        ("right_count", _slice_phrase(split_pos + 1)),
    ):
        part_counts = counts.select(
            "lang", _slice_phrase().alias("part"), col("count").alias(name)
        )
        splits = lookup(splits.withColumn("part", part), part_counts, ["lang", "part"])
    totals = counts.where(size("words") == 0).select(
        "lang", col("count").alias("n_words")
    )
    observed = to_wide_decimal(col("count")) * col("n_words") * SCORE_SCALE
    expected = to_wide_decimal(col("left_count")) * col("right_count")
    min_split = F.min(struct("score", split_pos, "left_count", "right_count"))
    return (
        lookup(splits, totals, ["lang"])
        .withColumn("score", div(observed, expected))
        .groupBy(*_PHRASE_KEY, "count", "n_words")
        .agg(
            *(
                min_split[name].alias(name)
                for name in ("left_count", "right_count", "score")
            )
        )
    )

"""A URL filter that generalizes a small rule set to all URLs with character n-gram language models.

Uses only built-in DataFrame functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    left,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from moatwatch.llm.frames import stage
from moatwatch.operators.joins import lookup

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BEGIN, _END = "\x02", "\x03"
# Uniform base probability of a character in an untrained model.
_UNSEEN_PROBABILITY = 1 / 256
# Log ratios are summed as fixed-point integers so that scores do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
# Calibration uses score bins of width 0.01. Scores beyond the limit are clamped to the outer bins.
_STEPS, _SCORE_LIMIT = 100, 20


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse each URL and apply the longest matching rule.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. The host follows the
    first ``://`` and has its ASCII letters lowercased. If there is no ``://``, host and path are
    empty. Ties go to the earlier rule. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, n), lit("")) for n in (1, 2)
    )
    host = translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = coalesce(*matches, lit(None).cast("array<string>"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = 4, calibration_folds: int = 5
) -> DataFrame:
    """Classify each URL by its matching rule, falling back to the language models.

    Rule-labeled URLs train two character-level Markov models, with contexts of up to ``order``
    characters and Witten-Bell smoothing. A URL's ``score`` is its per-character log-likelihood
    under the allow model minus that under the block model. One in ``calibration_folds`` labeled
    URLs is held out to select the threshold that maximizes balanced accuracy.

    Returns the columns of ``apply_rules`` with ``verdict`` filled in, plus ``score``, ``threshold``
    and ``model_verdict``, which is ``block`` for scores below the threshold.

    Null URLs are scored as empty strings. If either verdict has no training examples, the threshold
    is null and the models allow every URL. All rows are preserved, including duplicates and null
    ids, and long URLs are not truncated. Other columns are ignored. Empty input returns an empty
    result.
    """
    normalized_url = lower(coalesce("url", lit("")))
    labeled = apply_rules(pages, rules).withColumn("key", xxhash64(normalized_url))
    is_held_out = pmod("key", lit(calibration_folds)) == 0
    padded = concat(lit(_BEGIN * order), normalized_url, lit(_END))
    ngram_pattern = f"(?s)(?=(.{{{order + 1}}}))."
    ngrams = labeled.select(
        "key",
        when(~is_held_out, col("verdict")).alias("trains"),
        explode(regexp_extract_all(padded, lit(ngram_pattern))).alias("gram"),
    )
    counts = stage(
        ngrams.groupBy("gram").agg(
            *(count_if(col("trains") == v).alias(v) for v in VERDICTS)
        )
    )
    scores = (
        lookup(
            ngrams.drop("trains"), stage(_compute_log_ratios(counts, order)), ["gram"]
        )
        .groupBy("key")
        .agg((F.sum("log_ratio") / F.count("*") / _FIXED_POINT_SCALE).alias("score"))
    )
    scored = stage(lookup(labeled, scores, ["key"]))

    has_both_classes = all(counts.agg(*map(F.sum, VERDICTS)).first())
    threshold = lit(
        _find_best_threshold(scored.where(is_held_out)) if has_both_classes else None
    ).cast("double")
    model_verdict = when(col("score") < threshold, BLOCK).otherwise(ALLOW)
    return scored.drop("key").withColumns(
        {
            "verdict": coalesce("verdict", model_verdict),
            "threshold": threshold,
            "model_verdict": model_verdict,
        }
    )


def _compute_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the allow-to-block log probability ratio of each n-gram's last character."""
    suffixes = array(*(right("gram", lit(length)) for length in range(1, order + 2)))
    by_suffix = counts.select("*", posexplode(suffixes).alias("depth", "suffix"))
    # A context has one row per following character, so alphabet size bounds each window partition.
    context_window = Window.partitionBy(left("suffix", F.length("suffix") - 1))

    def build_context_stats(verdict: str) -> Column:
        return struct(
            col(verdict).alias("seen"),
            F.sum(verdict).over(context_window).alias("total"),
            count_if(col(verdict) > 0).over(context_window).alias("kinds"),
        ).alias(verdict)

    def estimate_prob(verdict: str) -> Column:
        def interpolate(backoff: Column, level: Column) -> Column:
            count, total, n_types = (
                level[verdict][name] for name in ("seen", "total", "kinds")
            )
            return coalesce(
                try_divide(count + n_types * backoff, total + n_types), backoff
            )

        return aggregate("levels", lit(_UNSEEN_PROBABILITY), interpolate)

    suffix_counts = by_suffix.groupBy("suffix").agg(
        *(F.sum(v).alias(v) for v in VERDICTS)
    )
    suffix_stats = suffix_counts.select("suffix", *map(build_context_stats, VERDICTS))
    log_ratio = F.round(
        log(estimate_prob(ALLOW) / estimate_prob(BLOCK)) * _FIXED_POINT_SCALE
    ).cast("long")
    return (
        lookup(by_suffix.drop(*VERDICTS), suffix_stats, ["suffix"])
        .groupBy("gram")
        .agg(sort_array(collect_list(struct("depth", *VERDICTS))).alias("levels"))
        .select("gram", log_ratio.alias("log_ratio"))
    )


def _find_best_threshold(scored: DataFrame) -> float:
    """Return the midpoint between score bins that maximizes balanced accuracy.

    Falls back to 0 if either verdict is missing or there are fewer than two bins.
    """
    clamped = greatest(lit(-_SCORE_LIMIT), least(lit(_SCORE_LIMIT), col("score")))
    histogram = sorted(
        scored.where(col("verdict").isNotNull())
        .groupBy(floor(clamped * _STEPS))
        .agg(*(count_if(col("verdict") == verdict) for verdict in VERDICTS))
        .collect()
    )
    if len(histogram) < 2:
        return 0.0
    bins, allowed, blocked = zip(*histogram)
    n_allowed, n_blocked = sum(allowed), sum(blocked)
    if not (n_allowed and n_blocked):
        return 0.0
    gains = list(
        accumulate(b * n_allowed - a * n_blocked for a, b in zip(allowed, blocked))
    )
    best_index = gains.index(max(gains[:-1]))
    return (bins[best_index] + 1 + bins[best_index + 1]) / 2 / _STEPS

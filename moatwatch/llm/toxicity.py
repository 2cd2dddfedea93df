"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Each window of a text is
compressed with both. The bytes saved by the toxic dictionary (the gain) are evidence of toxicity.

zstandard's own trainer selects each class's *most frequent* segments. Because toxic text is mostly
ordinary words, such dictionaries would differ mainly by noise. This module selects the most
discriminative segments for each class instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    asc,
    broadcast,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from moatwatch.llm.blocks import (
    Batches,
    Ragged,
    apply_in_chunks,
    concat_ranges,
    runs,
    iter_text_blocks,
    iter_text_slices,
)
from moatwatch.llm.frames import stage
from moatwatch.llm.shingles import CharacterTable, WordShingles, to_code_points
from moatwatch.operators.ranking import top_n_per_group
from moatwatch.operators.rows import expand_dimensions

# Equal to the compressor's minimum match length, so a segment cannot match partially.
_SEGMENT_BYTES = 6
# zstandard does not entropy-code literals below 64 bytes, so compressed sizes differ only through
# matches. Windows overlap so that every segment is fully contained in exactly one.
_WINDOW_BYTES = 60
_STRIDE = _WINDOW_BYTES - _SEGMENT_BYTES + 1
# Zero padding keeps every window compressible. Otherwise it would be stored raw, hiding a match.
_FILLER = 32
_MAX_GAIN = 12
# Windows per section (a few hundred words). A text is scored by its most toxic section, so
# surrounding ordinary text cannot dilute the score.
_SECTION_SIZE = 64
_MIN_GAINS = range(1, _SEGMENT_BYTES)
_NUM_FOLDS = 4
_STEP_WINDOWS = 1 << 14
_SPACE = ord(" ")


@dataclass(frozen=True)
class Dictionaries:
    ordinary: bytes
    toxic: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    Windows that gain fewer than ``min_gain`` bytes are ignored. ``weights`` are the logistic
    regression coefficients that map the gain features to log-odds.
    """

    dictionaries: Dictionaries
    min_gain: int
    weights: tuple[float, ...]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    dictionary_bytes: int = 64 * 1024,
    min_g_statistic: float = 25,
    min_ratio: float = 8,
) -> ToxicityModel:
    """Train and calibrate a model on up to ``max_examples`` ids from ``labels``, sampled by hash.

    A segment qualifies for a class's dictionary if it is at least ``min_ratio`` times as frequent
    there as in the other class and its G statistic is at least ``min_g_statistic``. The window
    threshold and score weights are then fitted on out-of-fold compression gains.

    ``labels`` has columns ``doc_id`` and ``toxic`` (1 or 0). Rows with nulls are dropped, and an id
    with conflicting labels is treated as toxic. Exact and near duplicates count once. With no
    examples, or only ordinary ones, every text scores below 0.5.
    """
    examples = stage(_sample_training_examples(documents, labels, max_examples))
    dictionaries = _train_dictionaries(
        examples, dictionary_bytes, min_g_statistic, min_ratio
    )

    def cross_validate(batches: Batches) -> Batches:
        scorers = [_CompressionGainScorer(pair) for pair in dictionaries[:_NUM_FOLDS]]
        for block in iter_text_blocks(batches):
            for fold, scorer in enumerate(scorers):
                held_out = block.filter(pc.equal(block["fold"], fold))
                gains = scorer(held_out["text"])
                gain_lists = Ragged.of_sizes(
                    gains.ravel(), np.full(len(gains), gains.shape[1])
                )
                yield held_out.select(["family", "toxic"]).append_column(
                    "gains", gain_lists.to_lists()
                )

    cv_gains = examples.mapInArrow(
        cross_validate, "family long, toxic boolean, gains array<long>"
    )
    cv_gains = cv_gains.toArrow().sort_by(
        [("family", "ascending"), ("toxic", "ascending")]
    )
    gains = (
        pc.list_flatten(cv_gains["gains"]).to_numpy().reshape(-1, len(_MIN_GAINS) + 1)
    )
    is_toxic = cv_gains["toxic"].to_numpy()
    fits = {
        gain: _fit_logistic(_extract_features(gains, gain), is_toxic)
        for gain in _MIN_GAINS
    }
    min_gain = min(fits, key=lambda gain: fits[gain][0])
    return ToxicityModel(dictionaries[_NUM_FOLDS], min_gain, fits[min_gain][1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the highest-gain section is toxic, and ``predicted``.

    ``predicted`` is 1 if the score is at least 0.5, otherwise 0. Null and empty texts score the
    same as any text with no window reaching ``min_gain``. Only ``text`` is read. All rows and other
    columns pass through, and existing ``score`` and ``predicted`` columns are replaced. Empty input
    returns an empty result.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _CompressionGainScorer(model.dictionaries)
        for texts in batches:
            for chunk in iter_text_slices(texts):
                features = _extract_features(scorer(texts[chunk]), model.min_gain)
                yield pa.array(_sigmoid((features * model.weights).sum(axis=1)))

    scored = documents.withColumn("score", score("text"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


class _TextNormalizer:
    """Normalizes texts to capitalized words delimited by two spaces.

    This way a segment encodes its position within a word, and a stem's segment matches all of its
    inflections.
    """

    def __init__(self):
        self._lower = CharacterTable(
            lambda c: ord(c.lower()[0]) if c.isalnum() else _SPACE
        )
        self._upper = CharacterTable(lambda c: ord(c.upper()[0]))

    def __call__(self, texts: pa.Array) -> Ragged:
        return apply_in_chunks(self._spell, texts, lead=2)

    def _spell(self, texts: pa.Array) -> Ragged:
        code_points = to_code_points(texts)
        boundaries = np.repeat(code_points.offsets, 2)[1:-1]
        chars = np.insert(self._lower(code_points.values), boundaries, _SPACE)
        padded = Ragged.of_sizes(chars, code_points.sizes + 2)
        is_space = chars == _SPACE
        follows_space = np.roll(is_space, 1)
        word_starts = np.flatnonzero(follows_space & ~is_space)
        chars[word_starts] = self._upper(chars[word_starts])
        repeats = np.where(is_space, 2 * ~follows_space, 1)
        repeats[padded.starts] = 2
        utf8 = (
            np.repeat(chars, repeats)
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        byte_widths = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        return Ragged.of_sizes(
            np.frombuffer(utf8, np.uint8), padded.sum(repeats * byte_widths)
        )


class _CompressionGainScorer:
    """Computes gains for a block of texts by compressing each window with both dictionaries."""

    def __init__(self, dictionaries: Dictionaries):
        self._spell = _TextNormalizer()
        self._compressors = [
            _build_compressor(dictionaries.ordinary),
            _build_compressor(dictionaries.toxic),
        ]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return a row per text: the section size in windows, then the peak section gains in bytes.

        Column ``n`` includes only windows where the toxic dictionary saves at least ``n`` bytes.
        """
        normalized = self._spell(texts)
        n_windows = -(-normalized.sizes // _STRIDE)
        rows = np.repeat(np.arange(len(texts)), n_windows)
        starts = normalized.starts[rows] + _STRIDE * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        lengths = np.minimum(normalized.offsets[rows + 1] - starts, _WINDOW_BYTES)
        gains = Ragged.of_sizes(
            self._window_gains(normalized.values, starts, lengths), n_windows
        )
        ends = np.minimum(np.arange(len(rows)) + _SECTION_SIZE, gains.offsets[rows + 1])
        prefix_sums = (
            np.append(0, np.cumsum(gains.values * (gains.values >= n)))
            for n in _MIN_GAINS
        )
        peaks = (
            np.maximum.reduceat(sums[ends] - sums[:-1], gains.starts)
            for sums in prefix_sums
        )
        return np.column_stack([np.minimum(n_windows, _SECTION_SIZE), *peaks])

    def _window_gains(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        width = _WINDOW_BYTES + _FILLER
        gains = np.empty(len(starts), np.int64)
        window_view = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, width)), width
        )
        for offset in range(0, len(starts), _STEP_WINDOWS):
            chunk = slice(offset, offset + _STEP_WINDOWS)
            windows = window_view[starts[chunk]] * (
                np.arange(width) < sizes[chunk, None]
            )
            windows = windows.view(f"V{width}").ravel().tolist()
            ordinary_sizes, toxic_sizes = (
                np.fromiter(
                    map(len, map(compressor.compress, windows)), np.int64, len(windows)
                )
                for compressor in self._compressors
            )
            gains[chunk] = np.minimum(ordinary_sizes - toxic_sizes, _MAX_GAIN)
        return gains


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_SEGMENT_BYTES,
        search_log=4,
        write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labeled texts, deduplicate by MinHash (``family``) and label, and assign folds."""

    @arrow_udf("long")
    def compute_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = WordShingles(3)
        for texts in batches:
            for chunk in iter_text_slices(texts):
                shingles = shingler(texts[chunk])
                min_hashes = np.full(len(shingles), np.iinfo(np.int64).max)
                np.minimum.at(min_hashes, shingles.rows, shingles.values.view(np.int64))
                yield pa.array(min_hashes)

    labels = labels.select("doc_id", "toxic").dropna()
    id_hash = xxhash64("doc_id")
    # Prefilter by hash so only about twice the requested ids reach the task that applies the limit.
    (n_labeled,) = labels.agg(approx_count_distinct("doc_id")).first()
    fraction = (2 * max_examples + 100) / max(n_labeled, 1)
    sampled_labels = (
        labels.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(id_hash)
        .limit(max_examples)
    )
    texts = (
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
    )
    hashed = texts.withColumn("family", compute_minhash("text"))
    deduped = top_n_per_group(
        hashed, ["family", "toxic"], [col("doc_id"), xxhash64("text")], 1
    )
    fold = pmod("family", lit(_NUM_FOLDS)).alias("fold")
    return deduped.select("family", fold, "toxic", "text")


def _count_segments(examples: DataFrame) -> DataFrame:
    """Count within-word segments by fold and class, capped at two occurrences each per text."""

    def count_per_block(batches: Batches) -> Batches:
        normalize = _TextNormalizer()
        bits = 8 * _SEGMENT_BYTES
        for block in iter_text_blocks(batches, 1 << 20):
            normalized = normalize(block["text"])
            counts = np.maximum(normalized.sizes - _SEGMENT_BYTES + 1, 0)
            starts, keys = concat_ranges(normalized.starts, counts), np.repeat(
                np.arange(len(block)), counts
            )
            is_delimiter = (normalized.values[:-1] == _SPACE) & (
                normalized.values[1:] == _SPACE
            )
            within_word = ~np.any(
                [is_delimiter[starts + i] for i in range(1, _SEGMENT_BYTES - 2)], axis=0
            )
            starts, keys = starts[within_word], keys[within_word]
            for offset in range(_SEGMENT_BYTES):
                keys = keys << 8 | normalized.values[starts + offset]
            key_runs = runs(np.sort(keys))
            keys = np.repeat(
                key_runs.values[key_runs.starts], np.minimum(key_runs.sizes, 2)
            )
            is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
            group = (2 * block["fold"].to_numpy() + is_toxic)[keys >> bits]
            keys, freqs = np.unique(group << bits | keys % 2**bits, return_counts=True)
            yield pa.record_batch(
                [keys % 2**bits, keys >> bits + 1, (keys >> bits) % 2 == 1, freqs],
                names=["segment", "fold", "toxic", "uses"],
            )

    counts = examples.mapInArrow(
        count_per_block, "segment long, fold long, toxic boolean, uses long"
    )
    return counts.groupBy("segment", "fold", "toxic").agg(F.sum("uses").alias("uses"))


def _train_dictionaries(
    examples: DataFrame, dictionary_bytes: int, min_g_statistic: float, min_ratio: float
) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all examples."""
    counts = expand_dimensions(
        stage(_count_segments(examples)), without=range(_NUM_FOLDS + 1)
    )
    counts = counts.where("fold <> without")
    class_sums = expr("sum(if(toxic, uses, 0))"), expr("sum(if(toxic, 0, uses))")
    totals = (
        counts.groupBy("without")
        .agg(*class_sums)
        .toDF("without", "all_toxic", "all_ordinary")
    )
    segments = counts.groupBy("without", "segment").agg(*class_sums)
    segments = segments.toDF("without", "segment", "toxic", "ordinary")

    def rate(label: str) -> Column:
        return try_divide(label, f"all_{label}")

    def compute_g_term(label: str) -> Column:
        pooled = expr("(toxic + ordinary) / (all_toxic + all_ordinary)")
        return when(
            col(label) > 0, 2 * col(label) * log(rate(label) / pooled)
        ).otherwise(0)

    rates = rate("toxic"), rate("ordinary")
    discriminative = (
        segments.join(broadcast(totals), "without")
        .withColumn("evidence", compute_g_term("toxic") + compute_g_term("ordinary"))
        .withColumn("is_toxic", rate("toxic") > rate("ordinary"))
        .where(col("evidence") >= min_g_statistic)
        .where(greatest(*rates) >= min_ratio * least(*rates))
    )
    order_by = [desc("evidence"), asc("segment")]
    max_entries = dictionary_bytes // (_SEGMENT_BYTES + 1)
    entries = top_n_per_group(
        discriminative, ["without", "is_toxic"], order_by, max_entries
    )
    # Entries are delimited by 0xFF, which never occurs in UTF-8. The end is padded because the
    # compressor skips the last eight bytes of a dictionary.
    contents = [([], []) for _ in range(_NUM_FOLDS + 1)]
    for held_out, is_toxic, segment in sorted(
        entries["without", "is_toxic", "segment"].collect()
    ):
        contents[held_out][is_toxic].append(segment.to_bytes(_SEGMENT_BYTES, "big"))
    return [
        Dictionaries(*(b"\xff".join([b"", *content, b"\xff" * 8]) for content in pair))
        for pair in contents
    ]


def _extract_features(gains: np.ndarray, min_gain: int) -> np.ndarray:
    """Build features from the peak section's total and per-window gain.

    All but the intercept are zero when there is no gain, so length alone cannot affect the score.
    """
    bytes_saved = gains[:, min_gain]
    density = np.maximum(bytes_saved, 1) / gains[:, 0]
    features = [
        np.ones(len(gains)),
        np.log(np.maximum(bytes_saved, 1)),
        np.log(density),
    ]
    return np.column_stack(
        [np.ones(len(gains)), *(column * (bytes_saved > 0) for column in features)]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit an L2-regularized logistic regression by Newton's method and return (loss, weights)."""
    l2 = 0.1
    # A negative prior on the intercept classifies texts as ordinary in the absence of evidence.
    prior = -np.eye(features.shape[1])[0]
    weights = np.zeros_like(prior)
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + l2 * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + l2 * np.eye(
            len(prior)
        )
        weights -= np.linalg.solve(hessian, gradient)
    logits = features @ weights
    return float(np.sum(np.logaddexp(0, logits) - labels * logits)), tuple(
        weights.tolist()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

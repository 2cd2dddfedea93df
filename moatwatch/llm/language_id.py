"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994)."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    col,
    collect_list,
    desc,
    least,
    lit,
    sort_array,
    struct,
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
from moatwatch.llm.frames import stage, with_struct_fields
from moatwatch.llm.shingles import CharacterTable, to_code_points, folded, mix64
from moatwatch.operators.ranking import top_n_per_group

UNDETERMINED = "und"

_SEPARATOR_SYMBOL = 1
_TRAINING_BLOCK_BYTES = 1 << 19
_MAX_BUFFERED_COUNTS = 1 << 20
_STEP_CHARACTERS = 1 << 20

# A text in a profile's language scores about 0.7 times the profile's coverage of its n-grams.
# The score threshold is this fraction of the coverage after subtracting this many standard errors.
_SCORED_FRACTION = 0.4
_STANDARD_ERRORS = 4


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed n-grams per language, most frequent first, and the parameters used to select them.

    ``coverage`` is the fraction of a language's training n-gram occurrences found in its profile.
    """

    grams: dict[str, list[int]]
    coverage: dict[str, float]
    size: int
    max_ngram: int


def train_language_profiles(
    documents: DataFrame,
    size: int = 400,
    max_ngram: int = 3,
    max_languages: int = 10_000,
) -> LanguageProfiles:
    """Build a profile per ``lang`` from the ``size`` most frequent n-grams in all its ``text``.

    N-grams span 1 to ``max_ngram`` characters of the lower-cased text, with everything between two
    words collapsed to one separator. Ties are broken by hash. Rows with no language or no letters
    are ignored, and duplicate rows are counted each time. The profiles are sent to every task, so
    more than ``max_languages`` distinct labels raises ``ValueError``.
    """

    def count_ngrams(batches: Batches) -> Batches:
        counter = NGramCounter(max_ngram)
        buffered_counts = []
        for block in iter_text_blocks(batches, _TRAINING_BLOCK_BYTES):
            labels = block["lang"].dictionary_encode()
            label_idx, ngrams, frequencies = counter.count(
                block["text"], labels.indices.to_numpy()
            )
            lang = labels.dictionary.take(label_idx)
            buffered_counts.append(
                pa.table({"lang": lang, "gram": ngrams, "uses": frequencies})
            )
            if sum(map(len, buffered_counts)) >= _MAX_BUFFERED_COUNTS:
                yield from _merge_counts(buffered_counts)
                buffered_counts = []
        if buffered_counts:
            yield from _merge_counts(buffered_counts)

    counts = stage(
        documents.where(col("lang").isNotNull())
        .select("lang", "text")
        .mapInArrow(count_ngrams, "lang string, gram long, uses long")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    profiles = (
        top_n_per_group(counts, ["lang"], [desc("uses"), asc("gram")], size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"], F.sum("uses"))
        .join(counts.groupBy("lang").agg(F.sum("uses").alias("total")), "lang")
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    ngrams_by_lang = {lang: top_ngrams for lang, top_ngrams, *_ in profiles}
    coverage = {lang: covered / total for lang, _, covered, total in profiles}
    return LanguageProfiles(ngrams_by_lang, coverage, size, max_ngram)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the full text, and a ``score`` from 0 to 1.

    A text's most frequent n-grams are ranked like a profile. An n-gram's out-of-place distance is
    the difference between its two ranks, or the profile size if the language lacks it. The score is
    1 - mean distance / profile size. Ties are broken by language name.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if ``profiles``
    is empty. Only ``text`` is read. All rows and columns are preserved, except that existing
    ``lang_pred`` and ``score`` columns are overwritten. Empty input gives an empty result.
    """
    return with_struct_fields(
        documents, _predict_language(profiles), "lang_pred", "score"
    )


def filter_by_language_score(
    documents: DataFrame, profiles: LanguageProfiles, max_threshold: float = 0.3
) -> DataFrame:
    """Keep rows, unchanged, that score above the threshold for their predicted language and length.

    A profile covers most of a text in a small alphabet, which then scores above 0.5, versus about
    0.2 for another language in the same script. Coverage is much lower for scripts with thousands
    of characters. The threshold therefore scales with the language's coverage, minus the sampling
    error for a text of that length, and is capped at ``max_threshold``.

    Texts that are null, have no letters or share no n-gram with any profile are dropped. Empty
    ``profiles`` would drop every row, so this raises ``ValueError`` unless no text has a letter.
    """
    if (
        not profiles.grams
        and not documents.where(col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError("no language was learned, as no text with a letter has a lang")
    prediction = _predict_language(profiles)
    return documents.where(
        prediction["score"] > least(prediction["bar"], lit(max_threshold))
    )


def _predict_language(profiles: LanguageProfiles) -> Column:
    @arrow_udf("lang_pred string, score double, bar double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _ProfileMatcher(profiles)
        for texts in batches:
            for chunk in iter_text_slices(texts):
                yield matcher(texts[chunk])

    return predict("text")


class NGramCounter:
    """Counts the character n-grams of texts as 32-bit hashes."""

    def __init__(self, max_ngram: int):
        self._max_ngram = max_ngram
        self._symbols = CharacterTable(_encode_character)

    def count(self, texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return sorted (group id, n-gram, count) arrays, given one group id per text."""
        symbols = apply_in_chunks(self._spell, texts, lead=1)
        has_letter = np.bitwise_and.reduceat(symbols.values, symbols.starts) & 1 == 0
        group_prefixes = np.where(has_letter, group_ids, -1).astype(np.int64) << 32
        keys, counts = self._count_from(0, symbols, group_prefixes)
        for start in range(_STEP_CHARACTERS, len(symbols.values), _STEP_CHARACTERS):
            chunk_result = self._count_from(start, symbols, group_prefixes)
            keys, counts = map(np.concatenate, zip((keys, counts), chunk_result))
            order = np.argsort(keys, kind="stable")
            key_runs = runs(keys[order])
            keys = key_runs.values[key_runs.starts]
            counts = key_runs.sum(counts[order])
        valid = slice(np.searchsorted(keys, 0), None)
        return keys[valid] >> 32, keys[valid] & 0xFFFFFFFF, counts[valid]

    def _count_from(
        self, start: int, symbols: Ragged, group_prefixes: np.ndarray
    ) -> list[np.ndarray]:
        """Return packed (group, n-gram) keys and counts for the n-grams that start in one chunk."""
        symbols = symbols.between(start, start + _STEP_CHARACTERS + self._max_ngram - 1)
        row_idx, values = symbols.rows, symbols.values
        prefixes = group_prefixes[row_idx]
        keys = []
        hashes = np.zeros(len(values) + 1, np.uint64)
        for offset in range(self._max_ngram):
            hashes = mix64(hashes[:-1] + values[offset:])
            is_valid = (
                row_idx[offset:] == row_idx[: len(hashes)]
                if offset
                else values != _SEPARATOR_SYMBOL
            )
            is_valid[_STEP_CHARACTERS:] = False
            keys.append((prefixes[offset:] | (hashes >> 32).view(np.int64))[is_valid])
        key_runs = runs(np.sort(np.concatenate(keys)))
        return [key_runs.values[key_runs.starts], key_runs.sizes]

    def _spell(self, texts: pa.Array) -> Ragged:
        """Encode each text as symbols, with a single separator between words and at both ends."""
        characters = to_code_points(texts)
        boundaries = np.repeat(characters.offsets, 2)[1:-1]
        symbols = np.insert(
            self._symbols(characters.values), boundaries, _SEPARATOR_SYMBOL
        )
        padded = Ragged.of_sizes(symbols, characters.sizes + 2)
        in_word = symbols != _SEPARATOR_SYMBOL
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[padded.starts] = True
        return padded.where(keep_mask)


def _encode_character(character: str) -> int:
    """Encode letters as even symbols, combining marks as odd, and the rest as the separator."""
    category = unicodedata.category(character)[0]
    return (
        2 * folded(character) + (category == "M")
        if category in "LM"
        else _SEPARATOR_SYMBOL
    )


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(counts).group_by(["lang", "gram"], use_threads=False)
    return (
        grouped.aggregate([("uses", "sum")])
        .rename_columns({"uses_sum": "uses"})
        .to_batches()
    )


class _ProfileMatcher:
    """Scores a block of texts against every language profile and picks the best match for each."""

    def __init__(self, profiles: LanguageProfiles):
        self._size = profiles.size
        self._grams = NGramCounter(profiles.max_ngram)
        languages = sorted(profiles.grams)
        self._names = pa.array([UNDETERMINED, *languages])
        self._coverage = np.array([0.0, *map(profiles.coverage.get, languages)])
        self._known = np.unique(np.concatenate([[-1], *profiles.grams.values()]))
        self._places = [
            np.searchsorted(self._known, profiles.grams[lang]) for lang in languages
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        text_profiles = self._commonest(texts)
        rank = (
            np.arange(len(text_profiles.values))
            - text_profiles.starts[text_profiles.rows]
        )
        vocab_idx = np.searchsorted(self._known, text_profiles.values, "right") - 1
        vocab_idx[self._known[vocab_idx] != text_profiles.values] = 0

        max_distance = text_profiles.sizes * self._size
        best_lang = np.zeros(len(texts), np.int64)
        min_distance = max_distance + (max_distance > 0)
        for lang_idx, lang_vocab_idx in enumerate(self._places, 1):
            language_rank = np.full(len(self._known), 2 * self._size)
            language_rank[lang_vocab_idx] = np.arange(len(lang_vocab_idx))
            distance = text_profiles.sum(
                np.minimum(np.abs(language_rank[vocab_idx] - rank), self._size)
            )
            best_lang[distance < min_distance], min_distance = lang_idx, np.minimum(
                min_distance, distance
            )
        score = np.maximum(max_distance - min_distance, 0) / np.maximum(max_distance, 1)
        coverage = self._coverage[best_lang]
        standard_error = np.sqrt(
            coverage * (1 - coverage) / np.maximum(text_profiles.sizes, 1)
        )
        threshold = _SCORED_FRACTION * np.maximum(
            coverage - _STANDARD_ERRORS * standard_error, 0
        )
        fields = {
            "lang_pred": self._names.take(best_lang),
            "score": score,
            "bar": threshold,
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _commonest(self, texts: pa.Array) -> Ragged:
        row_idx, ngrams, counts = self._grams.count(texts, np.arange(len(texts)))
        # A block has many short texts or one long one, so row index and count fit in 31 bits total.
        max_count = counts.max(initial=0)
        ranked = (
            np.sort((row_idx * (max_count + 1) + max_count - counts) << 32 | ngrams)
            & 0xFFFFFFFF
        )
        ngrams_by_text = Ragged.of_sizes(
            ranked, np.bincount(row_idx, minlength=len(texts))
        )
        sizes = np.minimum(ngrams_by_text.sizes, self._size)
        return Ragged.of_sizes(
            ranked[concat_ranges(ngrams_by_text.starts, sizes)], sizes
        )

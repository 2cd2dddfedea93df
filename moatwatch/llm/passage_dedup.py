"""Corpus-wide deduplication of paragraphs and passages, keeping the first occurrence."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    octet_length,
    struct,
    xxhash64,
)

from moatwatch.llm.blocks import (
    Batches,
    Ragged,
    concat_ranges,
    runs,
    iter_text_blocks,
    iter_text_slices,
)
from moatwatch.llm.collisions import find_bucket_collisions
from moatwatch.llm.frames import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
    stage,
    with_struct_fields,
)
from moatwatch.llm.minhash import Banding
from moatwatch.llm.near_copies import find_cluster_representatives
from moatwatch.llm.shingles import (
    RollingHash,
    WordSplitter,
    WordShingles,
    to_code_points,
    mix64,
)
from moatwatch.llm.verification import Similarity
from moatwatch.operators.joins import lookup

_RESULT_SCHEMA = (
    "text string, spans array<struct<start: long, end: long>>, n_words_removed long"
)
_BYTES_PER_WORD = 5
_SPLIT_BYTES = 1 << 20


def dedup_passages(
    documents: DataFrame,
    min_words: int = 50,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    max_bands: int = 32,
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words, keeping the first occurrence.

    Paragraphs are newline-delimited and may have any length. Those that collide in a MinHash band,
    tuned to ``recall`` at the threshold, are verified by the exact Jaccard similarity of their word
    n-grams. In each connected component of similar paragraphs, all but the first are duplicates. A
    run of consecutive duplicates is removed if it totals at least ``min_words`` words, so an
    isolated short one is kept. Blank lines do not end a run, but any non-duplicate paragraph does.

    A single edit can make a short line dissimilar, as in wrapped text, lists or dialogue. Each
    block of short lines between blank or long lines is therefore also compared as a whole with
    other blocks, if it has at least ``min_words`` words. Only the first in each component is kept.

    Paragraph matching misses passages quoted mid-paragraph, so every sliding window of
    ``min_words`` words is also min-hashed. A colliding window is removed if an earlier document
    contains exactly the same words. A window is also removed if it has an earlier, non-overlapping
    occurrence in its own text. The earlier occurrence must not overlap a removed paragraph, so a
    passage is never dropped in favour of a copy that is also dropped. Words are lower-cased and
    split on whitespace.

    Returns every input row with ``text`` rewritten, the removed ``spans`` as character offsets into
    the original text (``start`` inclusive, ``end`` exclusive), and ``n_words_removed``. Other
    columns pass through, unless they have one of these names.

    Null, empty and short texts are unchanged. Rows with the same ID and text count as one document
    and get the same result. Null IDs sort last, and texts sharing an ID sort by hash. A very long
    text is processed in full, in its own batch. Empty input produces an empty result.
    """
    banding = Banding.tuned(threshold, recall, max_bands)
    similarity = Similarity(_ParagraphShingles(ngram), threshold, banding)
    paragraphs = stage(
        _find_first_paragraph_occurrences(
            select_keyed_texts(documents), similarity, min_words
        )
    )
    windows = _find_repeated_windows(
        select_keyed_texts(documents), paragraphs, min_words
    )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_duplicates(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        word_windows = _WordWindows(min_words)
        for texts, first_occurrences, duplicate_starts in batches:
            for chunk in iter_text_slices(texts):
                yield _remove_duplicate_passages(
                    texts[chunk],
                    first_occurrences[chunk],
                    duplicate_starts[chunk],
                    word_windows,
                    min_words,
                )

    def rewrite_texts(df: DataFrame) -> DataFrame:
        result = remove_duplicates("text", "firsts", "repeats")
        rewritten = with_struct_fields(df, result, "text", "spans", "n_words_removed")
        return rewritten.drop("firsts", "repeats")

    return join_document_results(
        documents, paragraphs.join(windows, list(DOCUMENT_KEY), "full"), rewrite_texts
    )


def _iter_paragraphs(
    text: str | None, min_words: int
) -> Iterator[tuple[str, int, int]]:
    """Yield each non-blank line and block of short lines, with its start and end word offsets."""
    lines = ((line.strip(), len(line.split())) for line in (text or "").split("\n"))
    end = 0
    for is_short, group in groupby(lines, lambda line: 0 < line[1] < min_words):
        start, block = end, []
        for line, n_words in group:
            if n_words:
                yield line, end, end + n_words
                block.append(line)
                end += n_words
        if is_short and end - start >= min_words:
            yield "\n".join(block), start, end


class _ParagraphShingles(WordShingles):
    """Word shingles salted for multi-line blocks, so a block cannot match one of its own lines."""

    def __call__(self, texts: pa.Array) -> Ragged:
        shingles = super().__call__(texts)
        is_block = pc.match_substring(texts, "\n").to_numpy(zero_copy_only=False)
        return Ragged(
            shingles.values + np.repeat(is_block, shingles.sizes), shingles.offsets
        )


def _find_first_paragraph_occurrences(
    texts: DataFrame, similarity: Similarity, min_words: int
) -> DataFrame:
    """Return, per document key, the indices of lines and blocks that are first in their cluster."""

    def split_paragraphs(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, _SPLIT_BYTES):
            paragraphs_by_doc = [
                list(_iter_paragraphs(text, min_words))
                for text in block["text"].to_pylist()
            ]
            counts = np.array([len(doc) for doc in paragraphs_by_doc])
            rows = np.repeat(np.arange(len(block)), counts)
            yield pa.record_batch(
                {
                    **{name: block[name].take(rows) for name in DOCUMENT_KEY},
                    "number": concat_ranges(np.zeros_like(counts), counts),
                    "text": pa.array(
                        [
                            paragraph[0]
                            for doc in paragraphs_by_doc
                            for paragraph in doc
                        ],
                        pa.string(),
                    ),
                }
            )

    paragraphs = texts.mapInArrow(
        split_paragraphs, "doc_order long, text_hash long, number long, text string"
    )
    paragraphs = paragraphs.select(
        struct(*DOCUMENT_KEY, "number").alias("place"), "text"
    )
    by_document = (
        find_cluster_representatives(paragraphs, similarity)
        .select("place.*")
        .groupBy(*DOCUMENT_KEY)
    )
    return by_document.agg(collect_list("number").alias("firsts"))


class _WordWindows:
    """Hashing of fixed-width sliding windows of words."""

    def __init__(self, width: int):
        self._width = width
        self.shingles_per_window = width // 2 + 1
        self.words = WordSplitter()
        self._hash = RollingHash()

    def hashes(self, words: Ragged) -> Ragged:
        return self._hash.shingles(words, self._width, self._width)

    def min_hashes(self, words: Ragged) -> Ragged:
        """Return each window's minimum shingle hash, which long runs of adjacent windows share."""
        span = self.shingles_per_window
        shingles = self._hash.shingles(words, self._width - span + 1, self._width)
        minima, covered = shingles.values, 1
        while covered < span:
            step = min(covered, span - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        counts = np.maximum(shingles.sizes - span + 1, 0)
        return Ragged.of_sizes(minima[concat_ranges(shingles.starts, counts)], counts)

    def buckets(self, texts: pa.Array) -> Ragged:
        """Return one min-hash per run of adjacent windows that share it."""
        min_hashes = self.min_hashes(self.words(texts))
        is_run_start = np.zeros(len(min_hashes.values) + 1, bool)
        is_run_start[runs(min_hashes.values).offsets] = is_run_start[
            min_hashes.offsets
        ] = True
        return min_hashes.where(is_run_start[:-1])


def _find_repeated_windows(
    texts: DataFrame, paragraphs: DataFrame, width: int
) -> DataFrame:
    """Return, per document key, the word offsets of windows retained in an earlier document.

    No rows are emitted for windows that paragraph deduplication already removes in full, such as
    all those of a duplicate document.
    """
    windows = _WordWindows(width)
    join_key = xxhash64(*DOCUMENT_KEY).alias("key")
    texts = texts.select("*", join_key)
    buckets_per_text = (
        2 * octet_length("text") / _BYTES_PER_WORD / windows.shingles_per_window
    )
    collisions = find_bucket_collisions(texts, windows.buckets, buckets_per_text)
    colliding_docs = collisions.groupBy("key").agg(
        collect_set("bucket").alias("buckets")
    )
    colliding_docs = colliding_docs.join(
        paragraphs.select(join_key, "firsts"), "key", "left"
    )

    def extract_colliding_windows(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            words = windows.words(block["text"])
            hashes = windows.hashes(words)
            min_hashes = windows.min_hashes(words)
            buckets = Ragged.of_lists(block["buckets"]).values
            window_indices = np.flatnonzero(
                np.isin(min_hashes.values.view(np.int64), buckets)
            )
            rows = hashes.rows[window_indices]
            removal_mask = _duplicate_paragraph_mask(
                block["text"], words, block["firsts"], width
            )
            n_removed = _count_removed_per_window(words, removal_mask, width)[
                window_indices
            ]
            yield pa.record_batch(
                {
                    **{name: block[name].take(rows) for name in DOCUMENT_KEY},
                    "number": window_indices - hashes.starts[rows],
                    "window": hashes.values[window_indices].view(np.int64),
                    "is_intact": n_removed == 0,
                }
            ).filter(n_removed < width)

    schema = (
        "doc_order long, text_hash long, number long, window long, is_intact boolean"
    )
    candidates = stage(
        lookup(texts, colliding_docs, ["key"]).mapInArrow(
            extract_colliding_windows, schema
        )
    )
    doc_key = struct(*DOCUMENT_KEY)
    first_docs = (
        candidates.where("is_intact")
        .groupBy("window")
        .agg(F.min(doc_key).alias("origin"))
    )
    duplicates = lookup(candidates, first_docs, ["window"]).where(
        doc_key > col("origin")
    )
    return stage(
        duplicates.groupBy(*DOCUMENT_KEY).agg(collect_set("number").alias("repeats"))
    )


def _remove_duplicate_passages(
    texts: pa.Array,
    first_occurrences: pa.Array,
    duplicate_starts: pa.Array,
    windows: _WordWindows,
    min_words: int,
) -> pa.Array:
    characters = to_code_points(texts)
    words, starts, ends = windows.words.located(characters)
    removal_mask = _duplicate_paragraph_mask(texts, words, first_occurrences, min_words)
    is_intact = _count_removed_per_window(words, removal_mask, min_words) == 0
    intra_doc_starts = _find_intra_document_repeats(
        windows.hashes(words), is_intact, min_words
    )
    removal_mask |= _repeated_window_mask(
        words, Ragged.of_lists(duplicate_starts), min_words
    )
    removal_mask |= _repeated_window_mask(words, intra_doc_starts, min_words)

    rows = words.rows
    word_runs = runs(2 * rows + removal_mask)
    first_word = word_runs.starts
    last_word = word_runs.offsets[1:] - 1
    first_word, last_word = (
        first_word[removal_mask[first_word]],
        last_word[removal_mask[first_word]],
    )
    doc_start = characters.starts[rows[first_word]]
    spans = pa.ListArray.from_arrays(
        np.searchsorted(first_word, words.offsets).astype(np.int32),
        pa.StructArray.from_arrays(
            [starts[first_word] - doc_start, ends[last_word] - doc_start],
            ["start", "end"],
        ),
    )
    deduped_texts = pa.array(
        map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
    )
    return pa.StructArray.from_arrays(
        [deduped_texts, spans, words.sum(removal_mask)],
        ["text", "spans", "n_words_removed"],
    )


def _duplicate_paragraph_mask(
    texts: pa.Array, words: Ragged, first_occurrences: pa.Array, min_words: int
) -> np.ndarray:
    """Flag words in a duplicate block or in a run of duplicate lines of at least ``min_words``."""
    in_line, in_block = np.zeros((2, len(words.values)), bool)
    for text, doc_start, indices in zip(
        texts.to_pylist(), words.starts.tolist(), first_occurrences.to_pylist()
    ):
        first_indices = set(indices or ())
        for index, (paragraph, start, end) in enumerate(
            _iter_paragraphs(text, min_words)
        ):
            if index not in first_indices:
                (in_block if "\n" in paragraph else in_line)[
                    doc_start + start : doc_start + end
                ] = True
    run_lengths = runs(2 * words.rows + in_line).sizes
    return in_block | (in_line & np.repeat(run_lengths >= min_words, run_lengths))


def _count_removed_per_window(
    words: Ragged, removal_mask: np.ndarray, width: int
) -> np.ndarray:
    """Count the words flagged for removal in each window."""
    starts = concat_ranges(words.starts, np.maximum(words.sizes - width + 1, 0))
    prefix_sums = np.append(0, removal_mask.cumsum())
    return prefix_sums[starts + width] - prefix_sums[starts]


def _find_intra_document_repeats(
    window_hashes: Ragged, is_intact: np.ndarray, width: int
) -> Ragged:
    """Return word offsets of windows with an intact, non-overlapping copy earlier in their text."""
    rows = window_hashes.rows
    positions = np.arange(len(window_hashes.values))
    hash_ids = (
        pa.array(window_hashes.values + mix64(rows))
        .dictionary_encode()
        .indices.to_numpy()
    )
    first_positions = np.full(len(positions), len(positions))
    np.minimum.at(first_positions, hash_ids[is_intact], positions[is_intact])
    word_offsets = Ragged(positions - window_hashes.starts[rows], window_hashes.offsets)
    return word_offsets.where(positions >= first_positions[hash_ids] + width)


def _repeated_window_mask(
    words: Ragged, duplicate_starts: Ragged, width: int
) -> np.ndarray:
    window_ends = np.zeros(len(words.values), np.int64)
    starts = words.starts[duplicate_starts.rows] + duplicate_starts.values
    window_ends[starts] = starts + width
    return np.maximum.accumulate(window_ends) > np.arange(len(window_ends))


def _remove_spans(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    keep_starts = [0, *(span["end"] for span in spans)]
    keep_ends = [span["start"] for span in spans]
    return "".join(
        text[start:end] for start, end in zip(keep_starts, [*keep_ends, None])
    )

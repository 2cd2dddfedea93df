"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is close to zero between a short item and a long
document that contains it. Items are therefore partitioned into power-of-two size classes, and for
each class the documents are split into windows of twice the class's minimum size. Each item is
compared only with windows of similar size, so collision probability does not drop as documents grow.

A min-hash shared by many items, for example through a common question stem, would pair every
document with all of them. Those items are instead matched exactly on their rarest n-grams.
"""

import math
import unicodedata
import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from moatwatch.llm.blocks import Batches, Ragged, concat_ranges, runs, iter_text_blocks
from moatwatch.llm.bloom import BloomFilter, build_bloom_filter
from moatwatch.llm.frames import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    stage,
)
from moatwatch.llm.shingles import (
    CharacterTable,
    RollingHash,
    WordSplitter,
    to_code_points,
    mix64,
)
from moatwatch.operators.joins import lookup

CONTAINMENT, RUN = "containment", "run"

_UNSPACED_SCRIPTS = ("CJK ", "HIRAGANA ", "KATAKANA ", "HALFWIDTH KATAKANA ")
_BLOCK_BYTES = 1 << 18
_NARROW_WINDOW = 128


def find_contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    min_words: int = 3,
    min_run: int = 13,
    max_sharing: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``containment`` and ``rule`` for each document-item match.

    Containment is the fraction of an item's distinct word n-grams found anywhere in the document.
    Words are lowercased alphanumeric sequences, so punctuation and whitespace are ignored, and each
    Chinese or Japanese character counts as a word. A pair that meets ``threshold`` is detected with
    probability at least ``recall``, verified exactly, and given the rule ``containment``. The output
    also includes the document key. The benchmark is shuffle-joined, so it can be any size.

    A document containing ``min_run`` consecutive words of an item is always detected by the ``run``
    rule, because partial quotes also leak and upstream cleaning may have removed the rest. Items
    with Chinese or Japanese characters require twice as many words. A run shared by more than
    ``max_sharing`` distinct items is treated as boilerplate and ignored.

    Items shorter than ``ngram`` words are matched as a whole phrase. Items shorter than
    ``min_words`` are skipped with a warning. Null or empty documents never match. Rows are
    deduplicated on ID and text, and null IDs are kept. Other columns are ignored. If either input
    is empty, the result is empty.
    """
    if not (
        0 < threshold <= 1 and 0 < recall < 1 and min(ngram, min_words, min_run) >= 1
    ):
        raise ValueError(
            "need 0 < threshold <= 1, 0 < recall < 1, and positive word counts"
        )
    # Each shared n-gram is the min-hash of both the item and its window with probability at least
    # 1 / (item size + window size), and a window has at most twice as many n-grams as the item.
    sketch = _WindowSketch(math.ceil(math.log1p(-recall) / math.log1p(-threshold / 3)))
    items = stage(_index_items(benchmark, sketch, ngram, min_words, min_run))
    skipped_stats = (
        items.where(size("shingles") == 0).agg(count("*"), F.min("item_id")).first()
    )
    if skipped_stats[0]:
        message = (
            "{} benchmark items have too few words to be searched, among them item {}"
        )
        warnings.warn(message.format(*skipped_stats), stacklevel=2)
    items = items.where(size("shingles") > 0)
    entries = stage(_entries(items, threshold, max_sharing))
    candidate_docs = stage(_find_candidate_documents(documents, items, entries, sketch))

    hits = candidate_docs.select(*DOCUMENT_KEY, explode("hits").alias("hash"))
    hash_matches = lookup(hits, entries, ["hash"])
    has_run_match = F.max(col("kind") == RUN).alias("quoted")
    pairs = hash_matches.groupBy(*DOCUMENT_KEY, "item").agg(has_run_match)
    pairs = lookup(pairs, items.select("item", "item_id", "shingles"), ["item"])
    pairs = lookup(pairs, candidate_docs.drop("hits"), DOCUMENT_KEY)
    containment = size(array_intersect("shingles", "seen")) / size("shingles")
    rule = when(col("containment") >= threshold, CONTAINMENT).when(col("quoted"), RUN)
    verified = pairs.withColumn("containment", containment).withColumn("rule", rule)
    matches = verified.where(col("rule").isNotNull())
    return matches.select("doc_id", "item_id", "containment", "rule", *DOCUMENT_KEY)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, ``item_id``, ``containment`` and ``rule`` columns.

    The last three describe the best match and are null for clean documents. Ties go to the lowest
    ``item_id``. All input rows and columns are preserved, except that columns with these names are
    overwritten. See ``find_contained_items``.
    """
    best_match = F.min(struct((-col("containment")).alias("lack"), "item_id", "rule"))
    results = (
        find_contained_items(documents, benchmark, **options)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            lit(True).alias("contaminated"),
            count("*").alias("n_items"),
            best_match["item_id"].alias("item_id"),
            F.max("containment").alias("containment"),
            best_match["rule"].alias("rule"),
        )
    )
    defaults = {"contaminated": False, "n_items": 0}
    return join_document_results(documents, results, lambda df: df.fillna(defaults))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows matched by ``find_contained_items``, preserving all columns."""
    match_counts = (
        find_contained_items(documents, benchmark, **options)
        .groupBy(*DOCUMENT_KEY)
        .count()
    )
    return join_document_results(
        documents, match_counts, lambda df: df.where("count IS NULL").drop("count")
    )


class _WindowSketch:
    """Windowed MinHash whose window width is set by the size class, floor(log2(item size))."""

    def __init__(self, length: int):
        self.length = length
        self._factors = mix64(np.arange(1, length + 1)).astype(np.uint32) | 1

    def min_hashes(
        self, shingles: Ragged, size_class: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's row index and a signature matrix with one column per window."""
        width = 2 << size_class
        window_counts = -(-shingles.sizes // width)
        rows = np.repeat(np.arange(len(shingles)), window_counts)
        starts = shingles.starts[rows] + width * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        values = shingles.values.astype(np.uint32)
        if width <= _NARROW_WINDOW:
            # A column-wise minimum is much faster than reducing many short segments. Each row's
            # last window is padded with its last shingle, which does not affect the minimum.
            last_indices = shingles.offsets[rows + 1] - 1
            windows = values[
                np.minimum(starts + np.arange(width)[:, None], last_indices)
            ]
            minima = [(windows * factor).min(axis=0) for factor in self._factors]
        else:
            minima = [
                np.minimum.reduceat(values * factor, starts) for factor in self._factors
            ]
        salts = (np.arange(self.length, dtype=np.uint64) << 8 | size_class) << 32
        return rows, mix64(np.stack(minima) + salts[:, None])


def _is_unspaced(character: str) -> bool:
    return (
        unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        and character.isalnum()
    )


def _index_items(
    benchmark: DataFrame,
    sketch: _WindowSketch,
    ngram: int,
    min_words: int,
    min_run: int,
) -> DataFrame:
    """Compute each item's size class, distinct shingles, min-hashes and word-run hashes."""

    def index_batches(batches: Batches) -> Batches:
        splitter = WordSplitter(str.isalnum, _is_unspaced)
        hasher = RollingHash()
        is_unspaced = CharacterTable(_is_unspaced)
        for block in iter_text_blocks(batches):
            words = splitter(block["text"])
            code_points = to_code_points(block["text"])
            shingles = hasher.shingles(words, ngram, min_words)
            shingles = _distinct_per_row(shingles.rows, shingles.values, len(block))
            size_classes = np.frexp(shingles.sizes)[1] - 1
            run_widths = min_run * (
                1 + (code_points.sum(is_unspaced(code_points.values)) > 0)
            )
            for size_class, run_width in set(
                zip(size_classes.tolist(), run_widths.tolist())
            ):
                rows = np.flatnonzero(
                    (size_classes == size_class) & (run_widths == run_width)
                )
                shingle_sets = shingles.take(rows)
                signatures = sketch.min_hashes(shingle_sets, max(size_class, 0))[
                    1
                ].T.ravel()
                min_hashes = Ragged.of_sizes(
                    signatures, (shingle_sets.sizes > 0) * sketch.length
                )
                yield pa.record_batch(
                    {
                        "item_id": block["item_id"].take(rows),
                        "width": np.minimum(words.sizes[rows], ngram),
                        "run_width": run_widths[rows],
                        "size_class": size_classes[rows],
                        "shingles": shingle_sets.to_lists(),
                        "min_hashes": min_hashes.to_lists(),
                        "runs": hasher.shingles(
                            words.take(rows), run_width, run_width
                        ).to_lists(),
                    }
                )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"item_id {id_type}, width long, run_width long, size_class int, shingles array<long>, "
        "min_hashes array<long>, runs array<long>"
    )
    indexed = (
        benchmark.select("item_id", "text").distinct().mapInArrow(index_batches, schema)
    )
    return indexed.withColumn("item", monotonically_increasing_id())


def _entries(items: DataFrame, threshold: float, max_sharing: int) -> DataFrame:
    """Build an inverted index from ``hash`` to ``item``, tagging each entry with its ``kind``.

    An item whose min-hash is dropped as too frequent is indexed by its rarest shingles instead,
    using one more than a matching document may be missing. These hashes are bitwise inverted to
    distinguish them from the item's other shingles.
    """

    def explode_hashes(column: str, kind: str) -> DataFrame:
        hashes = items.select("item", xxhash64("shingles").alias("wording"), column)
        return hashes.select(
            "item", "wording", explode(column).alias("hash"), lit(kind)
        )

    entries = explode_hashes("min_hashes", "min_hash").union(
        explode_hashes("runs", RUN)
    )
    entries = entries.toDF("item", "wording", "hash", "kind")
    items_per_hash = entries.groupBy("hash").agg(
        count_distinct("wording").alias("items")
    )
    hot_hashes = stage(items_per_hash.where(col("items") > max_sharing))
    fallback_items = lookup(
        entries.where(col("kind") != RUN), hot_hashes, ["hash"], "left_semi"
    )
    shingles = items.join(fallback_items, "item", "left_semi").select(
        "item", explode("shingles").alias("hash")
    )
    rarest_first = sort_array(collect_list(struct("count", "hash")))["hash"]
    max_missing = floor(count("*") * (1 - threshold + 1e-12)).cast("int")
    rare_entries = (
        lookup(shingles, shingles.groupBy("hash").count(), ["hash"])
        .groupBy("item")
        .agg(F.slice(rarest_first, 1, max_missing + 1).alias("rarest"))
        .select("item", explode("rarest").alias("hash"), lit("shingle").alias("kind"))
    )
    filtered_entries = lookup(
        entries.drop("wording"), hot_hashes, ["hash"], "left_anti"
    )
    return filtered_entries.unionByName(
        rare_entries.withColumn("hash", bitwise_not("hash"))
    )


def _find_candidate_documents(
    documents: DataFrame, items: DataFrame, entries: DataFrame, sketch: _WindowSketch
) -> DataFrame:
    """Return documents with possible index ``hits``, plus their shingles that may be in an item.

    A Bloom filter prunes everything else before the shuffle, with no false negatives.
    """
    # Safe to collect: at most a few dozen size partitions, one per power of two and per short width.
    layouts = items.select("width", "size_class", "run_width").distinct().collect()
    size_partitions = sorted({(width, size_class) for width, size_class, _ in layouts})
    run_widths = {run_width for *_, run_width in layouts}
    item_hashes = entries.select("hash", "kind").union(
        items.select(explode("shingles"), lit(None))
    )
    hash_count, rare_count = item_hashes.agg(
        count("*"), count_if(col("kind") == "shingle")
    ).first()
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(
        build_bloom_filter(item_hashes, hash_count).words
    )

    def filter_candidates(batches: Batches) -> Batches:
        splitter = WordSplitter(str.isalnum, _is_unspaced)
        hasher = RollingHash()
        bloom = BloomFilter(bloom_broadcast.value)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words = splitter(block["text"])
            widths = {width for width, _ in size_partitions}
            shingles = {width: hasher.shingles(words, width, width) for width in widths}
            exact_hashes = [
                hasher.shingles(words, width, width) for width in run_widths
            ]
            if rare_count:
                exact_hashes += [
                    Ragged(~hashes.values, hashes.offsets)
                    for hashes in shingles.values()
                ]
            exact_hashes = [
                hashes.where(bloom.may_hold(hashes.values)) for hashes in exact_hashes
            ]
            hits = [(hashes.rows, hashes.values) for hashes in exact_hashes]
            for width, size_class in size_partitions:
                rows, signatures = sketch.min_hashes(shingles[width], size_class)
                hit_indices = np.flatnonzero(bloom.may_hold(signatures.ravel()))
                hits.append(
                    (
                        rows[hit_indices % max(len(rows), 1)],
                        signatures.ravel()[hit_indices],
                    )
                )
            hits = _merged(hits, len(block))
            candidates = np.flatnonzero(hits.sizes)
            seen = [hashes.take(candidates) for hashes in shingles.values()]
            seen = [hashes.where(bloom.may_hold(hashes.values)) for hashes in seen]
            yield pa.record_batch(
                {
                    **{
                        name: block[name].take(candidates)
                        for name in ("doc_id", *DOCUMENT_KEY)
                    },
                    "hits": hits.take(candidates).to_lists(),
                    "seen": _merged(
                        [(s.rows, s.values) for s in seen], len(candidates)
                    ).to_lists(),
                }
            )

    schema = "doc_id long, doc_order long, text_hash long, hits array<long>, seen array<long>"
    texts = documents.select(col("doc_id").cast("long"), *document_key(), "text")
    return texts.mapInArrow(filter_candidates, schema).distinct()


def _merged(entries: list[tuple[np.ndarray, np.ndarray]], row_count: int) -> Ragged:
    rows, values = zip((np.empty(0, np.int64), np.empty(0, np.uint64)), *entries)
    return _distinct_per_row(np.concatenate(rows), np.concatenate(values), row_count)


def _distinct_per_row(rows: np.ndarray, values: np.ndarray, row_count: int) -> Ragged:
    """Deduplicate the values within each row."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    distinct = np.union1d(runs(rows).starts, runs(values).starts)
    return Ragged.of_sizes(
        values[distinct], np.bincount(rows[distinct], minlength=row_count)
    )

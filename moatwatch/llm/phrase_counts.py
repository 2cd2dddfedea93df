"""Exact counts of frequent phrases (n-grams), aggregated from counts of maximum-length windows.

A sliding window starts at every word and is padded where its text segment ends. A phrase occurs
once for each window it is a prefix of, so a single ROLLUP over the window counts gives the counts
of phrases of every length, the unigram counts and the total word count.

Most windows are unique, and rolling them all up would multiply the shuffle size. Windows with the
same prefix are therefore routed to one task, which replaces each infrequent suffix with padding.
This merges most windows without changing the count of any frequent phrase. To limit skew, *hot*
prefixes, detected by sampling, are partitioned by their next word instead and are never pruned.

One Spark row per window would dominate the cost, so windows are shuffled in compressed payloads.
They are packed per partition for the shuffle, then repacked per *range* within the partition for a
local sort. This keeps payloads large while each range still fits in memory.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    desc,
    size,
    spark_partition_id,
)

from moatwatch.llm.blocks import (
    Batches,
    Ragged,
    runs,
    partial_sum_by_key,
    iter_text_blocks,
    rebatch_by_group,
)
from moatwatch.llm.frames import stage
from moatwatch.llm.shingles import RollingHash, mix64
from moatwatch.session import session_settings, shuffle_partitions

PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

# A prefix is hot once it has about SAMPLE_ONE_IN * CROWDED_SAMPLES windows. At most 8 MB of hot
# prefix hashes are broadcast. The choice of hot prefixes affects only load balancing.
SAMPLE_ONE_IN = 1 << 10
CROWDED_SAMPLES = 16
_MAX_HOT_PREFIXES = 1 << 20

# Number of windows processed per batch, both before and after the shuffle.
WINDOWS_PER_STEP = 1 << 18
_BLOCK_BYTES = 3 << 19
_RANGES_PER_PARTITION = 128
_SHUFFLE_SCHEMA = (
    "lang string, destination int, windows binary, uses binary, routes binary"
)
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_PADDING = ""
_NO_WORD = -1
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(PHRASE_DELIMITERS),
)


def count_phrases(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Return ``lang``, ``words`` and ``count`` for phrases occurring at least ``min_count`` times.

    ``texts`` must have a non-null ``lang`` and a ``text``. ASCII letters are lowercased, then texts
    are split into segments on ``PHRASE_DELIMITERS`` and into words on spaces and tabs. A phrase is
    up to ``max_words`` consecutive words of one segment, and occurrences may overlap. The empty
    phrase holds its language's total word count, even below ``min_count``. Null and empty texts
    are ignored.
    """
    word_cols = [f"word_{position}" for position in range(max_words)]
    windows = _count_padded_windows(texts.select("lang", "text"), word_cols, min_count)
    counts = (
        windows.rollup("lang", *word_cols)
        .agg(F.sum("uses").alias("count"))
        .select("lang", array_compact(array(*word_cols)).alias("words"), "count")
        .where(col("lang").isNotNull() & ~array_contains("words", _PADDING))
        .where((col("count") >= min_count) | (size("words") == 0))
    )
    with session_settings(texts.sparkSession, _SMALL_BATCH_CONF):
        return stage(counts)


def _count_padded_windows(
    texts: DataFrame, word_cols: list[str], min_count: int
) -> DataFrame:
    """Return partial window counts as ``lang``, ``word_cols`` and ``uses``. Windows may repeat."""
    spark, width = texts.sparkSession, len(word_cols)
    hot_prefixes, estimated_windows = _find_hot_prefixes(texts, width)
    hot_bc = spark.sparkContext.broadcast(hot_prefixes)
    min_partitions = estimated_windows // (WINDOWS_PER_STEP * _RANGES_PER_PARTITION) + 1
    num_partitions = max(shuffle_partitions(spark), min_partitions)

    def pack(batches: Batches) -> Batches:
        for lang, block in _split_by_language(iter_text_blocks(batches, _BLOCK_BYTES)):
            for windows in _sliding_windows(lang, block["text"], width):
                lines, counts, keys = windows.distinct(
                    hot_bc.value, block["salt"][0].as_py()
                )
                keys %= num_partitions * _RANGES_PER_PARTITION
                yield _pack_shuffle_batch(lang, lines, counts, keys, num_partitions)

    def repack(batches: Batches) -> Batches:
        for lang, batch in _split_by_language(
            iter_text_blocks(batches, WINDOWS_PER_STEP, "routes")
        ):
            yield _pack_shuffle_batch(
                lang, *_unpack_shuffle_batch(batch), _RANGES_PER_PARTITION
            )

    def prune_windows(batches: Batches) -> Batches:
        for lang, batch in _split_by_language(
            rebatch_by_group(batches, "destination", _BLOCK_BYTES)
        ):
            lines, counts, _ = _unpack_shuffle_batch(batch)
            line_ids, words = _split_non_empty(pc.binary_slice(lines, 0, -1), b" ")
            windows = _Windows(lang, words, line_ids, runs(line_ids).starts, width)
            windows.pad_rare_ends(counts, min_count, hot_bc.value)
            yield windows.counted(counts, word_cols)

    def count_windows(batches: Batches) -> Batches:
        # Hot prefixes appear in every range, so aggregate incrementally across ranges.
        return partial_sum_by_key(prune_windows(batches), "uses", WINDOWS_PER_STEP)

    schema = ", ".join(
        ["lang string", *(f"{name} string" for name in word_cols), "uses long"]
    )
    return (
        texts.withColumn("salt", spark_partition_id())
        .mapInArrow(pack, _SHUFFLE_SCHEMA)
        .repartitionById(num_partitions, "destination")
        .mapInArrow(repack, _SHUFFLE_SCHEMA)
        .sortWithinPartitions("destination")
        .mapInArrow(count_windows, schema)
    )


def _find_hot_prefixes(texts: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the sorted hashes of the hot prefixes and the estimated number of windows."""

    def sample_prefixes(batches: Batches) -> Batches:
        for lang, block in _split_by_language(iter_text_blocks(batches, _BLOCK_BYTES)):
            for windows in _sliding_windows(lang, block["text"], width):
                sample_keys = mix64(windows.hashes[-1] + mix64(np.arange(len(windows))))
                sampled = sample_keys % SAMPLE_ONE_IN == 0
                hashes = windows.hashes[:, sampled][
                    windows.columns[:, sampled] != _NO_WORD
                ]
                # Every window also has the empty prefix, so its count gives the number of windows.
                hashes = np.append(hashes, np.zeros(sampled.sum(), np.uint64))
                yield pa.record_batch({"hash": hashes.view(np.int64)})

    counts_df = texts.mapInArrow(sample_prefixes, "hash long").groupBy("hash").count()
    hot_df = counts_df.where(col("count") >= CROWDED_SAMPLES).orderBy(desc("count"))
    hashes, counts = (
        column.to_numpy() for column in hot_df.limit(_MAX_HOT_PREFIXES).toArrow()
    )
    return np.sort(hashes.view(np.uint64)), int(counts.max(initial=0)) * SAMPLE_ONE_IN


class _Windows:
    """Sliding windows for one language, stored as ``columns`` of word ids, one per position.

    ``hashes`` has the same shape and holds the hash of each window's prefix up to that position.
    """

    def __init__(
        self,
        lang: str,
        words: pa.Array,
        segment_ids: np.ndarray,
        starts: np.ndarray,
        width: int,
    ):
        encoded = words.dictionary_encode()
        self.lang = lang
        self._vocabulary = pa.concat_arrays(
            [encoded.dictionary, pa.array([_PADDING.encode()])]
        )
        word_ids = np.pad(encoded.indices.to_numpy(), (0, width))
        segment_ids = np.pad(segment_ids, (0, width), constant_values=-1)
        idx = starts + np.arange(width)[:, None]
        self.columns = np.where(
            segment_ids[idx] == segment_ids[starts], word_ids[idx], _NO_WORD
        )

        vocab = Ragged.of_bytes(
            pa.concat_arrays([encoded.dictionary, pa.array([b"\n"])])
        )
        word_hashes = RollingHash().spans(vocab.values, vocab.starts, vocab.offsets[1:])
        self.hashes = word_hashes[self.columns]
        self.hashes[0] += np.uint64(int.from_bytes(lang.encode()) % (2**61 - 1))
        for position in range(1, width):
            self.hashes[position] += mix64(self.hashes[position - 1])

    def __len__(self) -> int:
        return self.columns.shape[1]

    def distinct(
        self, hot_keys: np.ndarray, salt: int
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct windows as text lines, with their counts and routing keys."""
        lines = self._lines().dictionary_encode()
        line_ids = lines.indices.to_numpy()
        keys = np.empty(len(lines.dictionary), np.uint64)
        keys[line_ids] = self._routes(hot_keys, salt)
        return lines.dictionary, np.bincount(line_ids), keys

    def _routes(self, hot_keys: np.ndarray, salt: int) -> np.ndarray:
        """Hash each window's shortest non-hot prefix, or the salted window if all are hot."""
        keys = self.hashes[-1] + np.uint64(salt)
        pending = np.arange(len(self))
        for word_ids, hashes in zip(self.columns, self.hashes):
            pending = pending[word_ids[pending] != _NO_WORD]
            is_hot = _isin_sorted(hashes[pending], hot_keys)
            keys[pending[~is_hot]] = hashes[pending[~is_hot]]
            pending = pending[is_hot]
        return mix64(keys)

    def _lines(self) -> pa.Array:
        words = (
            self._vocabulary.take(pa.array(c, mask=c == _NO_WORD)) for c in self.columns
        )
        joined = pc.binary_join_element_wise(*words, b" ", null_handling="skip")
        return pc.binary_join_element_wise(joined, b"", b"\n")

    def pad_rare_ends(
        self, counts: np.ndarray, min_count: int, hot_keys: np.ndarray
    ) -> None:
        """Truncate each window to its longest prefix that is hot or reaches ``min_count``.

        All windows that share a non-hot prefix must be in this batch. A hash collision can only
        cause less to be pruned, so the counts stay exact.
        """
        padded = np.full_like(self.columns, _NO_WORD)
        frequent = np.arange(len(self))
        for padded_col, word_ids, hashes in zip(padded, self.columns, self.hashes):
            frequent = frequent[word_ids[frequent] != _NO_WORD]
            prefixes = pa.array(hashes[frequent]).dictionary_encode()
            prefix_ids = prefixes.indices.to_numpy()
            keep_mask = np.bincount(prefix_ids, counts[frequent]) >= min_count
            keep_mask |= _isin_sorted(prefixes.dictionary.to_numpy(), hot_keys)
            frequent = frequent[keep_mask[prefix_ids]]
            padded_col[frequent] = word_ids[frequent]
        self.columns = padded

    def counted(self, counts: np.ndarray, names: list[str]) -> pa.RecordBatch:
        """Sum ``counts`` per distinct window, using ``names`` as the word column names."""
        table = pa.table(
            [*self.columns % len(self._vocabulary), counts], [*names, "uses"]
        )
        sums = table.group_by(names, use_threads=False).aggregate([("uses", "sum")])
        words = self._vocabulary.view(pa.string())
        return pa.record_batch(
            {
                "lang": pa.repeat(self.lang, len(sums)),
                **{name: words.take(sums[name].to_numpy()) for name in names},
                "uses": sums["uses_sum"].to_numpy(),
            }
        )


def _sliding_windows(lang: str, texts: pa.Array, width: int) -> Iterator[_Windows]:
    """Yield the windows starting at each word of the texts, in batches of bounded size."""
    data = Ragged.of_bytes(texts)
    normalized = np.frombuffer(
        data.values.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    _, segments = _split_non_empty(Ragged(normalized, data.offsets).to_bytes(), b"\n")
    segment_ids, words = _split_non_empty(segments, b" ")
    for offset in range(0, len(words), WINDOWS_PER_STEP):
        starts = np.arange(min(WINDOWS_PER_STEP, len(words) - offset))
        word_slice = slice(offset, offset + len(starts) + width - 1)
        yield _Windows(lang, words[word_slice], segment_ids[word_slice], starts, width)


def _pack_shuffle_batch(
    lang: str,
    lines: pa.Array,
    counts: np.ndarray,
    routing_keys: np.ndarray,
    num_destinations: int,
) -> pa.RecordBatch:
    """Pack one compressed payload per destination, keeping each routing key's quotient."""
    quotients, destinations = np.divmod(routing_keys, num_destinations)
    order = np.argsort(destinations, kind="stable")
    groups = runs(destinations[order])
    data = Ragged.of_bytes(lines.take(order))
    payloads = np.split(data.values, data.offsets[groups.starts[1:]])
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(groups)),
            "destination": groups.values[groups.starts].astype(np.int32),
            "windows": list(map(zstandard.ZstdCompressor(level=1).compress, payloads)),
            "uses": Ragged(counts[order].astype("<i4"), groups.offsets).to_bytes(),
            "routes": Ragged(quotients[order].astype("u1"), groups.offsets).to_bytes(),
        }
    )


def _unpack_shuffle_batch(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    payloads = map(
        zstandard.ZstdDecompressor().decompress, batch["windows"].to_pylist()
    )
    data = np.frombuffer(b"".join(payloads), np.uint8)
    lines = Ragged(data, np.append(0, np.flatnonzero(data == ord("\n")) + 1))
    counts = Ragged.of_bytes(batch["uses"], "<i4")
    routing_keys = Ragged.of_bytes(batch["routes"])
    return lines.to_bytes(), counts.values, routing_keys.values


def _split_by_language(blocks: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for block in blocks:
        for lang in block["lang"].unique():
            yield lang.as_py(), block.filter(pc.equal(block["lang"], lang))


def _split_non_empty(values: pa.Array, separator: bytes) -> tuple[np.ndarray, pa.Array]:
    """Split on ``separator`` and return the parent row indices and the non-empty parts."""
    parts = pc.split_pattern(values, separator)
    is_non_empty = pc.greater(pc.binary_length(parts.flatten()), 0)
    parent_indices = pc.list_parent_indices(parts).filter(is_non_empty)
    return parent_indices.to_numpy(), parts.flatten().filter(is_non_empty)


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in ``sorted_hashes`` using binary search."""
    if not len(sorted_hashes):
        return np.zeros(len(hashes), bool)
    return (
        sorted_hashes.take(np.searchsorted(sorted_hashes, hashes), mode="clip")
        == hashes
    )

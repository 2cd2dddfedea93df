"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into ``m`` segments, with a hash table for each. Two codes that differ in fewer than
``m * (r + 1)`` bits differ in at most ``r`` bits of some segment. So all tables are probed at
radius 0, then 1, and so on, and a query stops once its k-th verified distance is below that bound.

Each table is partitioned into *cells* by the low bits of the segment, and skewed cells are salted
into slices. This bounds the codes a task holds in memory, and a query only probes cells within the
radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    asc,
    asc_nulls_last,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    count_if,
    dense_rank,
    explode,
    from_json,
    get,
    greatest,
    inline_outer,
    lit,
    median,
    pmod,
    posexplode,
    rpad,
    rtrim,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from moatwatch.llm.blocks import Batches, Ragged, concat_ranges, runs, slices
from moatwatch.llm.frames import stage
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import top_n_per_group
from moatwatch.session import shuffle_partitions

_HASH_TABLE_KEY = ("segment", "cell", "slice")
_CHUNK_SIZE = 1 << 19
_MAX_DISTANCE = 2**63 - 1


def sign_bits(vector: Column) -> Column:
    """Pack a vector into a binary code, in order, with a 1 per positive element. Null stays null."""

    @arrow_udf("binary")
    def pack_sign_bits(vectors: pa.Array) -> pa.Array:
        elements = Ragged.of_lists(vectors)
        byte_lengths = -(-elements.sizes // 8)
        bits = np.zeros(8 * byte_lengths.sum(), bool)
        bits[
            concat_ranges(8 * (np.cumsum(byte_lengths) - byte_lengths), elements.sizes)
        ] = (elements.values > 0)
        codes = Ragged.of_sizes(np.packbits(bits), byte_lengths).to_bytes()
        return pc.if_else(vectors.is_valid(), codes, None)

    return pack_sign_bits(vector)


def find_nearest_codes(
    corpus: DataFrame, queries: DataFrame, k: int = 10, cell_size: int = 100_000
) -> DataFrame:
    """Find the exact ``k`` nearest corpus rows to each query by Hamming distance.

    Both inputs have a long ``id`` and a binary ``code``. Returns ``query_id``, a 1-based ``rank``,
    ``neighbour_id`` and ``distance``. Ties are broken by the smaller id, and a query that is also
    in the corpus matches itself. ``cell_size`` bounds the codes that a task indexes at a time.

    Codes of different lengths are compared as if zero-padded. The hash tables cover the median code
    length, and extra bytes only count during candidate verification, so a few outliers do not widen
    every code. Rows with a null id or code are dropped from both inputs, and rows are deduplicated
    on id and code. If the corpus has fewer than ``k`` rows, all are returned. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    corpus, queries = (
        df.select(col("id").cast("long"), "code").dropna() for df in (corpus, queries)
    )
    combined = corpus.withColumn("asks", lit(False)).union(
        queries.withColumn("asks", lit(True))
    )
    combined = stage(combined)
    median_length, row_count = combined.agg(
        median(F.length("code")), count_if(~col("asks"))
    ).first()
    num_partitions = shuffle_partitions(corpus.sparkSession)
    layout = _Layout.fitting(
        math.ceil(median_length or 1), row_count, cell_size, num_partitions
    )
    combined = combined.withColumn(
        "code", _pad_code(col("code"), layout.code_bytes)
    ).distinct()

    # Among rows that share a code, only the k smallest ids can appear in any query's top k.
    candidates = top_n_per_group(combined.where("NOT asks"), ["code"], [asc("id")], k)
    entries = stage(layout.split(candidates, "id"))
    cells = stage(
        entries.groupBy("segment", "cell").agg(
            ceil(F.count("*") / cell_size).alias("slices")
        )
    )
    index = lookup(entries, cells, ["segment", "cell"])
    index = stage(
        index.withColumn("slice", pmod(xxhash64("id"), "slices")).drop("slices")
    )

    queries = combined.where("asks").select(col("id").alias("query_id"), "code")
    empty_neighbours = array().cast(
        "array<struct<distance: long, id: long, found: binary>>"
    )
    active_queries = queries.select(
        "code", empty_neighbours.alias("nearest")
    ).distinct()
    finished_queries = []
    for radius in count():
        hits = _probe_index(
            index, _build_probes(active_queries, cells, layout, radius, k), layout, k
        )
        top_k = stage(_merge_top_k(active_queries, hits, k))
        covered_distance = len(layout.widths) * (radius + 1) - 1
        is_finished = lit(radius >= min(layout.widths)) | (
            _kth_distance(k) <= covered_distance
        )
        finished_queries.append(top_k.where(is_finished))
        active_queries = top_k.where(~is_finished)
        if active_queries.isEmpty():
            break

    results = lookup(queries, reduce(DataFrame.union, finished_queries), ["code"])
    return results.select("query_id", posexplode("nearest")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.id").alias("neighbour_id"),
        "col.distance",
    )


@dataclass(frozen=True)
class _Layout:
    """Index layout: the segment widths and the number of low bits that select a segment's cell."""

    code_bytes: int
    widths: tuple[int, ...]
    cell_bits: int

    @classmethod
    def fitting(
        cls, code_bytes: int, row_count: int, cell_size: int, num_partitions: int
    ) -> "_Layout":
        """Use log2(rows)-bit segments (about one code per bucket) and enough cells for all tasks."""
        code_bits = 8 * code_bytes
        num_segments = math.ceil(code_bits / max(row_count.bit_length(), 2))
        widths = tuple(
            (code_bits + segment) // num_segments for segment in range(num_segments)
        )
        num_cells = max(row_count // cell_size, num_partitions // num_segments)
        return cls(code_bytes, widths, min(num_cells.bit_length(), *widths))

    def split(self, codes: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Explode each code into one row per ``segment``, with its ``cell`` and ``bucket``."""
        segment_values = []
        for start_bit, end_bit in pairwise(np.cumsum([0, *self.widths]).tolist()):
            start_byte = start_bit // 8
            end_byte = -(-end_bit // 8)
            raw_value = conv(
                F.hex(substring("code", start_byte + 1, end_byte - start_byte)), 16, 10
            )
            segment_values.append(
                shiftright(raw_value.cast("long"), 8 * end_byte - end_bit)
                % 2 ** (end_bit - start_bit)
            )
        segments = posexplode(array(*segment_values)).alias("segment", "value")
        return (
            codes.select("code", *extra_columns, segments)
            .withColumn("cell", col("value") % 2**self.cell_bits)
            .withColumn("bucket", shiftright("value", self.cell_bits))
            .drop("value")
        )


def _pad_code(code: Column, length: int) -> Column:
    """Zero-pad the code to ``length`` bytes and strip trailing zero bytes beyond that length."""
    padded = rpad(code, length, lit(b"\0"))
    hex_length = F.length(rtrim(F.hex(code), lit("0")))
    trimmed = substring(
        code, 1, greatest(ceil(hex_length / 2).cast("int"), lit(length))
    )
    return when(F.length(code) <= length, padded).otherwise(trimmed)


def _kth_distance(k: int) -> Column:
    """Return the pruning bound: the k-th best distance, or the maximum with fewer than k hits."""
    return coalesce(get("nearest", k - 1)["distance"], lit(_MAX_DISTANCE))


def _generate_flip_masks(num_bits: int, num_flips: int) -> np.ndarray:
    """Return all masks of width ``num_bits`` with exactly ``num_flips`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << num_bits)) == num_flips)


def _build_probes(
    active_queries: DataFrame, cells: DataFrame, layout: _Layout, radius: int, k: int
) -> DataFrame:
    """Replicate each query to all cells within the radius, with its remaining bit flip count."""
    flip_masks = np.concatenate(
        [
            _generate_flip_masks(layout.cell_bits, num_flips)
            for num_flips in range(radius + 1)
        ]
    )
    return (
        layout.split(active_queries, _kth_distance(k).alias("bound"))
        .withColumn(
            "flip", explode(from_json(lit(str(flip_masks.tolist())), "array<long>"))
        )
        .withColumn("cell", col("cell").bitwiseXOR(col("flip")))
        .withColumn("flips_left", radius - bit_count("flip"))
        .transform(lookup, cells, ["segment", "cell"])
        .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
        .drop("flip", "slices")
    )


def _probe_index(
    index: DataFrame, probes: DataFrame, layout: _Layout, k: int
) -> DataFrame:
    """Return the top ``k`` hits per probe. Each hash table's entries sort before its probes."""

    def search_partition(batches: Batches) -> Batches:
        current_key, entries, table = None, [], None
        for batch in batches:
            keys = [batch[name].to_numpy() for name in (*_HASH_TABLE_KEY, "flips_left")]
            for start, end in pairwise(
                reduce(np.union1d, (runs(key).offsets for key in keys))
            ):
                *table_key, flips_left = (int(key[start]) for key in keys)
                if table_key != current_key:
                    current_key, entries, table = table_key, [], None
                if flips_left < 0:
                    entries.append(batch[start:end])
                elif entries:
                    bucket_bits = layout.widths[table_key[0]] - layout.cell_bits
                    table = table or _HashTable(
                        pa.concat_batches(entries), bucket_bits, layout.code_bytes
                    )
                    yield from table.search(batch[start:end], flips_left, k)

    # There are about as many tables as tasks, so assign them round-robin rather than by hash.
    partition_id = col("cell") * len(layout.widths) + col("segment") + col("slice")
    return (
        index.withColumn("flips_left", lit(-1))
        .unionByName(probes, allowMissingColumns=True)
        .repartitionById(
            shuffle_partitions(index.sparkSession), partition_id.cast("int")
        )
        .sortWithinPartitions(*_HASH_TABLE_KEY, "flips_left")
        .mapInArrow(
            search_partition, "code binary, distance long, id long, found binary"
        )
    )


def _merge_top_k(active_queries: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Merge new hits into each query's top k, deduplicating rows matched by several segments."""
    rank = dense_rank().over(
        Window.partitionBy("code").orderBy(asc_nulls_last("distance"), "id", "found")
    )
    hit = when(col("id").isNotNull(), struct("distance", "id", "found"))
    return (
        active_queries.select("code", inline_outer("nearest"))
        .unionByName(hits)
        .withColumn("rank", rank)
        .where(col("rank") <= k)
        .groupBy("code")
        .agg(sort_array(array_distinct(collect_list(hit))).alias("nearest"))
    )


class _HashTable:
    """In-memory index of one slice of a cell, keyed by the remaining bits of the segment."""

    def __init__(self, entries: pa.RecordBatch, bucket_bits: int, code_bytes: int):
        self._entries = entries
        self._bits = bucket_bits
        self._code_bytes = code_bytes
        self._ids = entries["id"].to_numpy()
        self._codes = _Codes(entries["code"], code_bytes)
        buckets = entries["bucket"].to_numpy()
        self._order = np.argsort(buckets)
        self._sizes = np.bincount(buckets, minlength=1 << bucket_bits)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def search(
        self, probes: pa.RecordBatch, flips_left: int, k: int
    ) -> Iterator[pa.RecordBatch]:
        flip_masks = _generate_flip_masks(self._bits, flips_left)
        for chunk in slices(np.full(len(probes), len(flip_masks)), _CHUNK_SIZE):
            buckets = probes[chunk]["bucket"].to_numpy()[:, None] ^ flip_masks
            sizes = self._sizes[buckets]
            for subchunk in slices(sizes.sum(axis=1), _CHUNK_SIZE):
                entry_idx = self._order[
                    concat_ranges(
                        self._starts[buckets[subchunk]].ravel(), sizes[subchunk].ravel()
                    )
                ]
                candidates = Ragged.of_sizes(entry_idx, sizes[subchunk].sum(axis=1))
                yield self._verify(probes[chunk][subchunk], candidates, k)

    def _verify(
        self, probes: pa.RecordBatch, candidates: Ragged, k: int
    ) -> pa.RecordBatch:
        probe_idx = candidates.rows
        entry_idx = candidates.values
        distances = _Codes(probes["code"], self._code_bytes).distances(
            probe_idx, self._codes, entry_idx
        )
        hits = np.flatnonzero(distances <= probes["bound"].to_numpy()[probe_idx])
        hits = hits[
            np.lexsort((self._ids[entry_idx[hits]], distances[hits], probe_idx[hits]))
        ]
        by_probe = runs(probe_idx[hits])
        top_k = hits[concat_ranges(by_probe.starts, np.minimum(by_probe.sizes, k))]
        return pa.record_batch(
            {
                "code": probes["code"].take(probe_idx[top_k]),
                "distance": distances[top_k],
                "id": self._ids[entry_idx[top_k]],
                "found": self._entries["code"].take(entry_idx[top_k]),
            }
        )


class _Codes:
    """Binary codes stored as a ``length``-byte prefix in 64-bit words plus a variable-length tail."""

    def __init__(self, codes: pa.Array, length: int):
        prefixes = pc.binary_slice(codes, 0, length)
        tails = pc.binary_slice(codes, length, 2**31)
        matrix = Ragged.of_bytes(prefixes).values.reshape(len(codes), length)
        self._words = np.pad(matrix, ((0, 0), (0, -length % 8))).view(np.uint64)
        self._tails = Ragged.of_bytes(tails)
        self._tail_ones = self._tails.sum(np.bitwise_count(self._tails.values))

    def distances(
        self, self_idx: np.ndarray, other: "_Codes", other_idx: np.ndarray
    ) -> np.ndarray:
        """Return the Hamming distance for each pair of rows in ``self_idx`` and ``other_idx``."""
        differing_bits = np.bitwise_count(
            self._words[self_idx] ^ other._words[other_idx]
        )
        distance = differing_bits.sum(axis=1, dtype=np.int64)
        if not len(self._tails.values) + len(other._tails.values):
            return distance
        distance += self._tail_ones[self_idx] + other._tail_ones[other_idx]
        overlap_sizes = np.minimum(
            self._tails.sizes[self_idx], other._tails.sizes[other_idx]
        )
        for chunk in slices(overlap_sizes, _CHUNK_SIZE):
            self_bytes, other_bytes = (
                tails.values[
                    concat_ranges(tails.starts[row_idx[chunk]], overlap_sizes[chunk])
                ]
                for tails, row_idx in (
                    (self._tails, self_idx),
                    (other._tails, other_idx),
                )
            )
            common_bits = Ragged.of_sizes(
                np.bitwise_count(self_bytes & other_bytes), overlap_sizes[chunk]
            )
            distance[chunk] -= 2 * common_bits.sum(common_bits.values)
        return distance

"""Verify candidate pairs by exact Jaccard similarity, one size-bounded tile at a time.

A tile is either one set of texts compared pairwise or two sets compared against each other. Pairs
are only materialized within a task. Each linked text produces one output row, with a parent in its
connected component and its link count.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moatwatch.llm.blocks import (
    Batches,
    Ragged,
    concat_ranges,
    runs,
    slices,
    rebatch_by_group,
)
from moatwatch.llm.minhash import Banding
from moatwatch.llm.shingles import mix64
from moatwatch.llm.union_find import union_pairs

BOTH_SIDES, LEFT_SIDE, RIGHT_SIDE = 0, 1, 2

_BLOCK_BYTES = 1 << 18
_WORDS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Settings for linking texts whose shingle sets have a Jaccard similarity >= ``threshold``."""

    shingles: Callable[[pa.Array], Ragged]
    threshold: float
    banding: Banding


def verify_tiles(
    tiles: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return ``leader``, ``node``, ``parent`` and ``links`` for each text linked within a tile.

    ``tiles`` has columns ``tile``, ``side``, ``leader``, ``node``, ``core``, ``copies``, ``text``
    and ``bands``, a bitmask of the LSH bands in which the text shares a bucket with the leader.
    ``links`` is the sum of ``copies`` over the linked texts.

    To avoid double counting across tiles, ``count_links`` assigns each pair to the leader of its
    first shared bucket and excludes pairs with the same ``core``, which the caller counts.
    """

    def verify(batches: Batches) -> Batches:
        for block in rebatch_by_group(batches, "tile", _BLOCK_BYTES):
            yield _verify_block(block, similarity, count_links)

    # The sort keys define a total order, so a retried task produces the same parents.
    return (
        tiles.select(
            "tile", "side", "leader", "node", "core", "bands", "copies", "text"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "node")
        .mapInArrow(verify, "leader long, node long, parent long, links long")
    )


def _verify_block(
    block: pa.RecordBatch, similarity: Similarity, count_links: bool
) -> pa.RecordBatch:
    side, leader, node, core, bands, copies = (
        block[name].to_numpy()
        for name in ("side", "leader", "node", "core", "bands", "copies")
    )
    tiles = runs(block["tile"].to_numpy())
    shingles = similarity.shingles(block["text"])
    bitsets = _BitSets(shingles, tiles)
    if count_links:
        buckets = similarity.banding.buckets(shingles).values.reshape(len(block), -1)

    rows, tile = np.arange(len(block)), tiles.rows
    right_start = (tiles.starts + tiles.sum(side == LEFT_SIDE))[tile]
    first_candidate = np.where(side == BOTH_SIDES, rows + 1, right_start)
    n_candidates = np.where(
        side == RIGHT_SIDE, 0, tiles.offsets[tile + 1] - first_candidate
    )

    roots = rows
    link_counts = np.zeros(len(block), np.int64)
    for chunk in slices(
        n_candidates * (bitsets.bits.sizes + similarity.banding.bands), _WORDS_PER_STEP
    ):
        left = np.repeat(rows[chunk], n_candidates[chunk])
        right = concat_ranges(first_candidate[chunk], n_candidates[chunk])
        shared_bands = bands[left] & bands[right]
        if count_links:
            shared_bands &= 1 << (buckets[left] == buckets[right]).argmax(axis=1)
            shared_bands *= core[left] != core[right]
        left = left[shared_bands != 0]
        right = right[shared_bands != 0]
        is_similar = bitsets.jaccard(left, right) >= similarity.threshold
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_pairs(roots, left, right)

    columns = {
        "leader": leader,
        "node": node,
        "parent": node[roots],
        "links": link_counts,
    }
    return pa.record_batch(
        {name: values[link_counts > 0] for name, values in columns.items()}
    )


class _BitSets:
    """Per-text shingle bitsets, with a bit for each shingle occurring more than once in the tile."""

    def __init__(self, shingles: Ragged, tiles: Ragged):
        row = shingles.rows
        tile = tiles.rows[row]
        # Dictionary ids are assigned in order of first appearance, so a tile's ids are contiguous.
        ids = (
            pa.array(shingles.values + mix64(tile))
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = np.bincount(ids) > 1
        tile_by_id = np.empty(len(is_repeated), np.int64)
        tile_by_id[ids] = tile
        widths = np.bincount(tile_by_id[is_repeated], minlength=len(tiles))

        n_words = (widths // 64 + 1)[tiles.rows]
        self.bits = Ragged.of_sizes(np.zeros(n_words.sum(), np.uint64), n_words)
        has_bit = is_repeated[ids]
        bit_index = (
            np.cumsum(is_repeated)[ids] - 1 - (np.cumsum(widths) - widths)[tile]
        )[has_bit]
        word_index = self.bits.starts[row[has_bit]] + (bit_index >> 6)
        np.bitwise_or.at(
            self.bits.values, word_index, (1 << (bit_index & 63)).view(np.uint64)
        )
        self._sizes = shingles.sum(~has_bit) + self.bits.sum(
            np.bitwise_count(self.bits.values)
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each pair. Both texts must belong to the same tile."""
        left_bits = self.bits.take(left)
        right_bits = self.bits.take(right)
        intersection = left_bits.sum(
            np.bitwise_count(left_bits.values & right_bits.values)
        )
        return intersection / (self._sizes[left] + self._sizes[right] - intersection)

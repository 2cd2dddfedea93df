"""Bloom filter over 64-bit hashes, built with Spark and probed with numpy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

_NUM_PROBES = 4
_BITS_PER_HASH = 64
# 32 MB cap. Exceeding capacity raises the false positive rate but never causes false negatives.
_MAX_BITS = 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask that may have false positives but no false negatives."""
        candidates = np.arange(len(hashes))
        mask = np.zeros(len(hashes), bool)
        for probe in range(_NUM_PROBES):
            bit = (hashes + probe * (hashes >> 32)) & (64 * len(self.words) - 1)
            hits = np.flatnonzero(
                self.words[(bit >> 6).view(np.int64)] >> (bit & 63) & 1 > 0
            )
            candidates = candidates[hits]
            hashes = hashes[hits]
        mask[candidates] = True
        return mask


def build_bloom_filter(hashes: DataFrame, expected_count: int) -> BloomFilter:
    """Build a Bloom filter from the ``hash`` column, sized for about ``expected_count`` rows."""
    num_bits = min(
        1 << (_BITS_PER_HASH * max(expected_count, 1)).bit_length(), _MAX_BITS
    )
    hash_col = col("hash")
    low = hash_col.bitwiseAND(0xFFFFFFFF)
    high = shiftrightunsigned(hash_col, 32)
    probes = array(*((low + probe * high) % num_bits for probe in range(_NUM_PROBES)))
    nonzero_words = (
        hashes.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words.view(np.uint64))

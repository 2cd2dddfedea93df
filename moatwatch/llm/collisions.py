"""Find texts that share a hash bucket by shuffling on bucket ranges.

Each text maps to dozens of buckets, nearly all of them singletons. One Spark row per entry would
cost far more than the hashing itself, so entries are packed into one row per bucket range for the
shuffle, and only colliding entries are expanded into rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moatwatch.llm.blocks import (
    Batches,
    Ragged,
    runs,
    iter_text_blocks,
    rebatch_by_group,
)
from moatwatch.llm.shingles import mix64
from moatwatch.session import shuffle_partitions

# Number of 16-byte entries sorted at a time, both before and after the shuffle.
_BATCH_ENTRIES = 1 << 20
_RESOLVED_BUCKET_ENTRIES = 1 << 12
# Ranges are hash-partitioned, so each partition needs many of them to keep sizes balanced.
_RANGES_PER_PARTITION = 16


def find_bucket_collisions(
    texts: DataFrame,
    bucket_func: Callable[[pa.Array], Ragged],
    buckets_per_text: Column,
) -> DataFrame:
    """Return ``bucket`` and ``key`` for every entry in a bucket with multiple distinct keys.

    ``texts`` must have a long ``key`` column and a ``text`` column. ``buckets_per_text`` estimates
    how many buckets ``bucket_func`` returns, and is used to choose enough ranges for each to fit in
    memory. The result may contain duplicate rows.

    Hot buckets are never gathered in one partition. Entries that collide before the shuffle are
    already resolved and can go to any partition, with only one representative sent to the bucket's
    own range.
    """
    estimated_entries = texts.agg(F.sum(buckets_per_text)).first()[0] or 0
    min_ranges = _RANGES_PER_PARTITION * shuffle_partitions(texts.sparkSession)
    range_count = max(min_ranges, int(estimated_entries // _BATCH_ENTRIES) + 1)

    def pack(batches: Batches) -> Batches:
        for buckets, keys in _entries(batches, bucket_func):
            groups, keys, is_collision = _sort_and_flag_collisions(buckets, keys)
            distinct_buckets = groups.values[groups.starts]
            bucket_range = (((distinct_buckets >> 32) * range_count) >> 32).view(
                np.int64
            )
            yield _pack_shuffle_batch(
                bucket_range, distinct_buckets, keys[groups.starts]
            )

            buckets = groups.values[is_collision]
            keys = keys[is_collision]
            chunk_starts = (
                np.arange(len(keys))
                // _RESOLVED_BUCKET_ENTRIES
                * _RESOLVED_BUCKET_ENTRIES
            )
            salted_range = ~(
                (mix64(keys[chunk_starts]) ^ buckets[chunk_starts]) >> 1
            ).view(np.int64)
            yield _pack_shuffle_batch(salted_range, buckets, keys)

    def unpack(batches: Batches) -> Batches:
        for block in rebatch_by_group(batches, "range", 16 * _BATCH_ENTRIES):
            buckets = Ragged.of_bytes(block["buckets"], "<u8")
            keys = Ragged.of_bytes(block["keys"], "<i8").values
            is_resolved = np.repeat(block["range"].to_numpy() < 0, buckets.sizes)
            yield _rows(buckets.values[is_resolved], keys[is_resolved])
            groups, keys, is_collision = _sort_and_flag_collisions(
                buckets.values[~is_resolved], keys[~is_resolved]
            )
            yield _rows(groups.values[is_collision], keys[is_collision])

    # An entry's partition depends on adjacent rows, so sort to keep task retries deterministic.
    sorted_texts = texts.select("key", "text").sortWithinPartitions("key")
    packed = sorted_texts.mapInArrow(pack, "range long, buckets binary, keys binary")
    by_range = packed.repartition("range").sortWithinPartitions("range")
    return by_range.mapInArrow(unpack, "bucket long, key long")


def _entries(
    batches: Batches, bucket_func: Callable[[pa.Array], Ragged]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buckets, keys, count = [], [], 0
    for block in iter_text_blocks(batches):
        block = block.take(runs(block["key"].to_numpy()).starts)
        block_buckets = bucket_func(block["text"])
        buckets.append(block_buckets.values)
        keys.append(np.repeat(block["key"].to_numpy(), block_buckets.sizes))
        count += len(block_buckets.values)
        if count >= _BATCH_ENTRIES:
            yield np.concatenate(buckets), np.concatenate(keys)
            buckets, keys, count = [], [], 0
    if count:
        yield np.concatenate(buckets), np.concatenate(keys)


def _sort_and_flag_collisions(
    buckets: np.ndarray, keys: np.ndarray
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Sort entries by bucket and flag those whose bucket has multiple distinct keys."""
    order = np.argsort(buckets)
    groups, keys = runs(buckets[order]), keys[order]
    group_ids = groups.rows
    has_collision = np.zeros(len(groups), bool)
    has_collision[group_ids[keys != keys[groups.starts][group_ids]]] = True
    return groups, keys, has_collision[group_ids]


def _pack_shuffle_batch(
    range_ids: np.ndarray, buckets: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    groups = runs(range_ids)
    return pa.record_batch(
        {
            "range": range_ids[groups.starts],
            "buckets": Ragged(buckets, groups.offsets).to_bytes(),
            "keys": Ragged(keys, groups.offsets).to_bytes(),
        }
    )


def _rows(buckets: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"bucket": buckets.view(np.int64), "key": keys})

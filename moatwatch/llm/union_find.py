"""Connected components by distributed union-find."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from moatwatch.llm.blocks import Batches, rebatch_by_group
from moatwatch.llm.frames import stage
from moatwatch.operators.joins import lookup

_BLOCK_BYTES = 1 << 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node id in its component, returned as ``parent``.

    ``edges`` has columns ``node`` and ``parent`` of type long. The root of a component has no
    output row. Each iteration runs union-find on blocks of edges to merge a node's parents, then
    points every node at its grandparent (pointer jumping) to halve path lengths. No task needs to
    hold a whole component.
    """
    # Partition by both endpoints to avoid skew from high-degree nodes. After this pass, a node has
    # at most one parent per block.
    forest = _run_local_union_find(
        edges.select("node", "parent").repartition("node", "parent")
    )
    while not _is_flat(forest):
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        compressed = lookup(forest, grandparents, ["parent"], "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        forest = _run_local_union_find(compressed.repartition("node"))
    return forest


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return the smallest member of each item's set."""
    roots = roots.copy()
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _run_local_union_find(edges: DataFrame) -> DataFrame:
    def find_roots(batches: Batches) -> Batches:
        for block in rebatch_by_group(batches, "node", _BLOCK_BYTES):
            endpoints = np.concatenate(
                [block["node"].to_numpy(), block["parent"].to_numpy()]
            )
            nodes, indices = np.unique(endpoints, return_inverse=True)
            parents = nodes[union_pairs(np.arange(len(nodes)), *np.split(indices, 2))]
            is_child = parents != nodes
            yield pa.record_batch(
                {"node": nodes[is_child], "parent": parents[is_child]}
            )

    return stage(
        edges.sortWithinPartitions("node").mapInArrow(
            find_roots, "node long, parent long"
        )
    )


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = forest.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("uses")
    )
    return degrees.where("is_child = 1 AND uses > 1").isEmpty()

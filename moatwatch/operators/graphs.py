"""Graph algorithms implemented as iterative joins and aggregations.

No iteration collects a node's neighbours, so a hub costs only a partial aggregate and a skew join.
"""

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from moatwatch.operators.joins import lookup
from moatwatch.workspace import stage

# Maximum iterations in one query plan before the result is materialized.
STEPS_PER_PLAN = 16
HOPS_PER_PLAN = 4

MAX_LINKS_PER_TASK = 1_000_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(forward, backward)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with an edge to another, and its ``component`` (the smallest node in it).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The number of iterations grows
    with the logarithm of a component's size, not with its diameter.
    """
    oriented_edges = stage(
        edges.where(col("src") != col("dst"))
        .select(greatest("src", "dst").alias("src"), least("src", "dst").alias("dst"))
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = stage(_small_star(_large_star(oriented_edges)))
    roots = oriented_edges.select(col("dst").alias("src"), "dst").distinct()
    return oriented_edges.unionByName(roots).toDF("node", "component")


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Check that every component is a star: each node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(oriented_edges).groupBy("src")
    node_stats = by_node.agg(
        F.min("dst").alias("smallest"), F.count("*").alias("degree")
    )
    return node_stats.where(
        (col("smallest") < col("src")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to its smallest neighbour, if it has a smaller one."""
    min_neighbours = (
        oriented_edges.groupBy("src").agg(F.min("dst")).toDF("dst", "smallest")
    )
    joined = lookup(oriented_edges, min_neighbours, ["dst"], "left")
    return joined.select("src", coalesce("smallest", "dst").alias("dst"))


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    min_neighbours = oriented_edges.groupBy("src").agg(F.min("dst").alias("smallest"))
    node = when(col("dst") == col("smallest"), col("src")).otherwise(col("dst"))
    joined = lookup(oriented_edges, min_neighbours, ["src"])
    return joined.select(node.alias("src"), col("smallest").alias("dst")).distinct()


def find_nearest_sources(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``source`` (smallest on a tie) per reachable node.

    ``groups`` has one short ``members`` array per clique of nodes, and ``sources`` has a ``node``
    column. Runs a multi-source breadth-first search (BFS) until the frontier is empty. Each job
    expands several hops and then prunes the visited nodes. To keep long paths from requiring too
    many jobs, the small components of the remaining graph are periodically traversed to
    completion, each within a single task.
    """
    memberships = stage(groups.select(explode("members").alias("node"), "members"))
    frontier = stage(
        sources.select("node", lit(0).alias("hops"), col("node").alias("source"))
    )
    results = [frontier]
    for start_hop in count(0, HOPS_PER_PLAN):
        end_hop = start_hop + HOPS_PER_PLAN
        reached = stage(
            reduce(
                partial(_expand_frontier, memberships),
                range(start_hop, end_hop),
                frontier,
            )
        )
        results.append(reached.where(col("hops") > start_hop))
        frontier = reached.where(col("hops") == end_hop)
        if frontier.isEmpty():
            return _union(results)
        visited = reached.where(col("hops") < end_hop)
        memberships = stage(lookup(memberships, visited, ["node"], "left_anti"))
        if end_hop % STEPS_PER_PLAN == 0:
            traversed, frontier = _traverse_small_components(
                memberships, visited, frontier
            )
            results.append(stage(traversed))


def _expand_frontier(
    memberships: DataFrame, reached: DataFrame, hops: int
) -> DataFrame:
    """Add the neighbours of the nodes at distance ``hops``.

    Only the first hop of a plan can lead back to a previously visited node. That node has no
    memberships left, so the second hop drops it again.
    """
    next_nodes = when(col("hops") == hops, col("members")).otherwise(array("node"))
    hop_increment = (col("next") != col("node")).cast("int")
    nearest = F.min(struct((col("hops") + hop_increment).alias("hops"), "source"))
    return (
        lookup(memberships, reached, ["node"])
        .withColumn("next", explode(next_nodes))
        .groupBy("next")
        .agg(nearest["hops"], nearest["source"])
        .toDF("node", "hops", "source")
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _traverse_small_components(
    memberships: DataFrame, visited: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Finish the BFS in small components. Return the newly reached nodes and remaining frontier."""
    edges = memberships.select(
        col("node").alias("src"), explode("members").alias("dst")
    )
    edges = lookup(
        edges, visited.select(col("node").alias("dst")), ["dst"], "left_anti"
    )
    edges = stage(edges.where(col("src") != col("dst")))
    edges = lookup(
        edges.withColumnRenamed("src", "node"), connected_components(edges), ["node"]
    )
    edges = stage(lookup(edges, frontier, ["node"], "left"))
    is_eligible = (F.count("*") <= MAX_LINKS_PER_TASK) & (F.count("hops") > 0)
    eligible_components = (
        edges.groupBy("component")
        .agg(is_eligible.alias("is_wanted"))
        .where("is_wanted")
    )
    eligible_edges = lookup(edges, eligible_components, ["component"], "left_semi")

    def run_local_bfs(component: pa.Table) -> pa.Table:
        nodes = pc.unique(component["node"])
        src, dst = (
            pc.index_in(component[endpoint], nodes).to_numpy()
            for endpoint in ("node", "dst")
        )
        neighbours = dst[np.argsort(src)]
        degree = np.bincount(src)
        end_offsets = np.cumsum(degree)
        # Each node tracks the index of its seed row. Seeds are sorted by source to break ties.
        seeds = component.filter(component["hops"].is_valid()).sort_by("source")
        level, first_indices = np.unique(
            pc.index_in(seeds["node"], nodes).to_numpy(), return_index=True
        )
        hops = np.zeros(len(nodes), np.int32)
        seed_indices = np.full(len(nodes), len(seeds))
        hops[level], seed_indices[level] = seeds["hops"][0].as_py(), first_indices
        is_beyond_frontier = hops == 0
        while len(level):
            level_degrees = degree[level]
            edge_indices = np.arange(level_degrees.sum()) + np.repeat(
                end_offsets[level] - np.cumsum(level_degrees), level_degrees
            )
            is_unvisited = hops[neighbours[edge_indices]] == 0
            targets = neighbours[edge_indices][is_unvisited]
            np.minimum.at(
                seed_indices,
                targets,
                np.repeat(seed_indices[level], level_degrees)[is_unvisited],
            )
            hops[targets] = hops[level[0]] + 1
            level = np.unique(targets)
        reached = {
            "node": nodes,
            "hops": hops,
            "source": seeds["source"].take(seed_indices),
        }
        return pa.table(reached).filter(is_beyond_frontier)

    traversed = eligible_edges.groupBy("component").applyInArrow(
        run_local_bfs, frontier.schema.toNullable()
    )
    return traversed, frontier.join(
        eligible_edges.select("node").distinct(), "node", "left_anti"
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``node``, ``degree`` and PageRank ``score`` for an undirected graph of distinct edges.

    Nodes are first assigned numeric IDs, so that the iterations join and shuffle only integers.
    """
    edges = stage(edges)
    nodes = stage(
        _symmetrize_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(F.count("*").alias("degree"))
        .withColumn("id", monotonically_increasing_id())
    )
    node_ids = nodes.select("node", "id")
    for endpoint in ("src", "dst"):
        edges = (
            lookup(edges, node_ids.toDF(endpoint, "id"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("id", endpoint)
        )
    links = stage(_symmetrize_edges(edges).toDF("id", "neighbour"))
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("id", "degree", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = scores.select(
            "id", (col("score") / col("degree")).alias("passed_on")
        )
        score = (1 - damping) * uniform_score + damping * F.sum("passed_on")
        scores = (
            lookup(links, contributions, ["id"])
            .groupBy(col("neighbour").alias("id"))
            .agg(F.count("*").alias("degree"), score.alias("score"))
        )
        if iteration % STEPS_PER_PLAN == 0:
            scores = stage(scores)
    return node_ids.join(scores, "id").drop("id")

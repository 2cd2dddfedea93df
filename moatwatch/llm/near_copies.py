"""Near-duplicate clustering of lines, paragraphs or documents.

1. Shuffle the MinHash band hashes of the texts to find LSH buckets with collisions.
2. Deduplicate identical texts, retaining the text column only for those in a colliding bucket.
3. Group buckets by their minimum key, the *leader*. Near-duplicates share most of their buckets,
   so each text is shuffled to a few groups rather than once per band.
4. Split each group into tiles of bounded size, and verify the texts that share a bucket on their
   full shingle sets. No bucket is capped or skipped, but large groups skip pairs whose result can
   be inferred from earlier comparisons.
5. Run union-find on the links (verified similar pairs) to build the clusters.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from moatwatch.llm.collisions import find_bucket_collisions
from moatwatch.llm.frames import stage
from moatwatch.llm.minhash import MAX_BANDS
from moatwatch.llm.prefixes import extract_rare_prefixes
from moatwatch.llm.shapes import with_shapes
from moatwatch.llm.union_find import connected_components
from moatwatch.llm.verification import (
    BOTH_SIDES,
    LEFT_SIDE,
    RIGHT_SIDE,
    Similarity,
    verify_tiles,
)
from moatwatch.operators.joins import lookup

FINGERPRINT_COLUMNS = ("key", "check")

# Target size in bytes of a part (one side of a tile). A per-text overhead bounds its row count.
PART_BYTES = 1 << 20
_BYTES_PER_TEXT = 1 << 10

# A group is skewed if its open (not yet settled) texts need more than this many parts.
_SKEW_THRESHOLD_PARTS = 2
# Computing shapes shuffles one row per shingle several times, about as many bytes as replicating
# each text to this many tiles. Direct comparison is cheaper unless some group needs more.
_SHAPE_THRESHOLD_PARTS = 8
# Sentinel core ID shared by all texts whose links to each other are counted by shape.
_BY_SHAPE = 0


def with_fingerprint(texts: DataFrame) -> DataFrame:
    """Add the 128-bit fingerprint used to identify exact duplicates."""
    return texts.withColumns(
        {"key": xxhash64("text"), "check": xxhash64(lit(1), "text")}
    )


def find_cluster_representatives(
    records: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the minimum ``place`` per cluster, given records with ``text`` and ``place`` columns.

    Only connectivity is needed, so most texts in a huge group take a bounded number of comparisons.
    """
    texts = _deduplicate_texts(records, similarity)
    components = connected_components(
        _find_spanning_links(_explode_group_members(texts), similarity)
    )
    candidates = _with_cluster_id(texts.where(col("groups").isNotNull()), components)
    representatives = (
        candidates.groupBy("class").agg(F.min("place").alias("place")).select("place")
    )
    return representatives.union(texts.where(col("groups").isNull()).select("place"))


def compute_cluster_stats(records: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``first`` place, ``class_size`` and ``n_links`` per fingerprint.

    Singleton clusters are omitted. Links are counted between records, so each exact duplicate links
    to every other copy. Distinct texts that share a bucket are compared, with the work balanced
    across tasks, unless they share a core or are represented by another text of the same shape.
    """
    texts = _deduplicate_texts(records, similarity)
    links = stage(_find_links_with_counts(_explode_group_members(texts), similarity))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))

    candidates = texts.where(col("groups").isNotNull() | (col("copies") > 1))
    candidates = _with_cluster_id(
        candidates.drop("text", "groups"), connected_components(links)
    )
    candidates = stage(candidates.join(link_counts, "node", "left"))
    clusters = candidates.groupBy("class").agg(
        F.min("place").alias("first"), F.sum("copies").alias("class_size")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return lookup(candidates, clusters.where("class_size > 1"), ["class"]).select(
        *FINGERPRINT_COLUMNS, "first", "class_size", n_links.alias("n_links")
    )


def _deduplicate_texts(records: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per distinct text, with a unique ``node`` ID.

    ``text`` and ``groups`` are null for texts with no bucket collision.
    """
    records = with_fingerprint(records)
    banding = similarity.banding
    shingles = similarity.shingles
    collisions = stage(
        find_bucket_collisions(
            records, lambda texts: banding.buckets(shingles(texts)), lit(banding.bands)
        )
    )
    leaders = collisions.groupBy("bucket").agg(F.min("key").alias("leader"))
    groups = (
        lookup(collisions, leaders, ["bucket"])
        .groupBy("key", "leader")
        .agg(
            expr(f"bit_or(shiftleft(1L, int(pmod(bucket, {MAX_BANDS}))))").alias(
                "bands"
            )
        )
        .groupBy("key")
        .agg(collect_list(struct("leader", "bands")).alias("groups"))
    )
    return stage(
        lookup(records, groups, ["key"], "left")
        .withColumn("text", when(col("groups").isNotNull(), col("text")))
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.min("place").alias("place"),
            count("*").alias("copies"),
            first("text").alias("text"),
            first("groups").alias("groups"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _explode_group_members(texts: DataFrame) -> DataFrame:
    """Return one row per text and group. Each text starts unsettled, in its own core."""
    weight = least(octet_length("text") + _BYTES_PER_TEXT, lit(PART_BYTES))
    members = texts.select("key", "node", "copies", "text", inline("groups"))
    return members.withColumns(
        {"weight": weight, "core": col("key"), "settled": lit(False)}
    )


def _find_large_groups(members: DataFrame) -> DataFrame | None:
    """Return open and settled part counts for groups that need tiling, or None if none do."""

    def count_parts(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / PART_BYTES)

    part_counts = members.groupBy("leader").agg(
        count_parts(~col("settled")).alias("open_parts"),
        count_parts(col("settled")).alias("settled_parts"),
    )
    large_groups = stage(part_counts.where("open_parts > 1 OR settled_parts > 0"))
    return None if large_groups.isEmpty() else large_groups


def _assign_tiles(members: DataFrame, large_groups: DataFrame | None) -> DataFrame:
    """Hash-partition each group, and pair each open part with itself and all later parts.

    ``settled`` texts are known to be connected, so their parts are not paired with each other.
    """
    if large_groups is None:
        return members.withColumns({"tile": col("leader"), "side": lit(BOTH_SIDES)})
    sized_members = lookup(members, large_groups, ["leader"], "left").fillna(
        {"open_parts": 1, "settled_parts": 0}
    )
    settled, open_parts, part, other = map(
        col, ("settled", "open_parts", "part", "other")
    )
    part_id = when(settled, open_parts + _hash_partition_id("settled_parts")).otherwise(
        _hash_partition_id("open_parts")
    )
    n_paired_parts = when(settled, open_parts).otherwise(
        open_parts + col("settled_parts")
    )
    paired = sized_members.where(open_parts > 0).select(
        "*",
        part_id.alias("part"),
        explode(sequence(lit(0), n_paired_parts - 1)).alias("other"),
    )
    side = (
        when(part == other, BOTH_SIDES)
        .when(part < other, LEFT_SIDE)
        .otherwise(RIGHT_SIDE)
    )
    tile = xxhash64("leader", least(part, other), greatest(part, other))
    return paired.withColumns({"tile": tile, "side": side})


def _find_links_with_counts(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges that span each component, with ``links`` summing to each node's link count.

    Jaccard distance is a metric, so texts within half the maximum distance of a leader form a
    clique, its *core*, whose link counts follow from its size alone. If a group is still skewed
    after that, links are counted between the shapes of its texts.
    """
    large_groups = _find_large_groups(members)
    if large_groups is None:
        return verify_tiles(_assign_tiles(members, None), similarity, True)

    core_similarity = replace(similarity, threshold=(1 + similarity.threshold) / 2)
    leader_links = stage(
        _link_to_pivots(
            lookup(members, large_groups, ["leader"]), _is_leader(), core_similarity
        )
    )
    cores = leader_links.groupBy("node").agg(F.min("leader").alias("core"))
    cores = stage(members.select("node", "copies").join(cores, "node").distinct())
    labeled_members = _with_cores(members, large_groups, cores)
    known_links = _count_intra_core_links(cores)
    remaining_groups = _find_large_groups(labeled_members)
    if (
        remaining_groups is not None
        and not _filter_by_open_parts(
            remaining_groups, _SHAPE_THRESHOLD_PARTS
        ).isEmpty()
    ):
        skewed_members = lookup(
            labeled_members,
            _filter_by_open_parts(remaining_groups, _SKEW_THRESHOLD_PARTS),
            ["leader"],
        )
        counted_nodes, shape_links = _find_links_by_shape(skewed_members, similarity)
        cores = cores.join(counted_nodes, "node", "left_anti")
        known_links = _count_intra_core_links(cores).unionByName(shape_links)
        cores = stage(
            cores.unionByName(counted_nodes.withColumn("core", lit(_BY_SHAPE)))
        )
        labeled_members = _with_cores(members, large_groups, cores)
        # A group contained in a single core needs no further comparisons, regardless of its size.
        group_flags = labeled_members.groupBy("leader").agg(
            (F.min("core") < F.max("core")).alias("is_mixed")
        )
        labeled_members = lookup(
            labeled_members,
            stage(group_flags.where("is_mixed")),
            ["leader"],
            "left_semi",
        )
        remaining_groups = _find_large_groups(labeled_members)
    return known_links.unionByName(
        verify_tiles(_assign_tiles(labeled_members, remaining_groups), similarity, True)
    )


def _filter_by_open_parts(large_groups: DataFrame, threshold: int) -> DataFrame:
    return large_groups.where(col("open_parts") > threshold)


def _count_intra_core_links(cores: DataFrame) -> DataFrame:
    core_sizes = cores.groupBy("core").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("size")
    )
    return lookup(cores, core_sizes, ["core"]).select(
        col("core").alias("leader"),
        "node",
        "parent",
        expr("size - copies").alias("links"),
    )


def _with_cores(
    members: DataFrame, large_groups: DataFrame, cores: DataFrame
) -> DataFrame:
    """Assign core IDs and mark the largest core by weight in each large group as settled.

    A core can also span the groups of other leaders.
    """
    largest_cores = stage(
        lookup(
            members.select("leader", "node", "weight"),
            large_groups,
            ["leader"],
            "left_semi",
        )
        .join(cores, "node")
        .groupBy("leader", "core")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(F.max(struct("weight", "core"))["core"].alias("heaviest"))
    )
    members = members.drop("core").join(cores.drop("copies"), "node", "left")
    return lookup(members, largest_cores, ["leader"], "left").withColumns(
        {"settled": expr("(core = heaviest) IS TRUE"), "core": coalesce("core", "key")}
    )


def _find_links_by_shape(
    skewed_members: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return ``node`` and ``copies`` for texts in skewed groups, and all links among those texts.

    Only one representative per shape is compared, within its ``circle``. If tiling a circle would
    shuffle more bytes than tiling its texts' original groups, it is excluded from both results and
    its texts are compared in those groups instead.
    """
    shuffle_bytes = col("weight") * expr("open_parts + if(settled, 0, settled_parts)")
    passthrough_aggs = (
        first(name).alias(name) for name in ("key", "copies", "text", "weight")
    )
    texts = stage(
        skewed_members.groupBy("node").agg(
            *passthrough_aggs, F.sum(shuffle_bytes).alias("moved")
        )
    )
    node_shapes, shapes = with_shapes(texts.select("node", "text"), similarity)
    node_shapes = node_shapes.join(texts.select("node", "copies", "moved"), "node")
    shape_totals = (
        node_shapes.groupBy("shape")
        .sum("copies", "moved")
        .toDF("shape", "copies", "moved")
    )
    representatives = stage(
        texts.select(col("node").alias("shape"), "node", "key", "text", "weight")
        .join(shapes.join(shape_totals, "shape"), "shape")
        .withColumnsRenamed({"circle": "leader", "is_central": "settled"})
        .withColumns({"core": col("key"), "bands": lit(1).cast("long")})
    )

    counted_nodes = texts.select("node", "copies")
    large_groups = _find_large_groups(representatives)
    if large_groups is not None:
        extra_bytes = F.sum(shuffle_bytes - col("moved")).alias("extra")
        costs = (
            lookup(representatives, large_groups, ["leader"])
            .groupBy("leader")
            .agg(extra_bytes)
        )
        costly_groups = stage(costs.where("extra > 0"))
        excluded_shapes = lookup(
            representatives, costly_groups, ["leader"], "left_semi"
        ).select("shape")
        counted_nodes = counted_nodes.join(
            lookup(node_shapes, excluded_shapes, ["shape"]), "node", "left_anti"
        )
        representatives = lookup(
            representatives, costly_groups, ["leader"], "left_anti"
        )

    cores = representatives.where("settled").select(
        "node", "copies", col("leader").alias("core")
    )
    verified_links = verify_tiles(
        _assign_tiles(representatives, large_groups), similarity, False
    )
    inter_shape_links = stage(
        verified_links.unionByName(_count_intra_core_links(cores))
    )
    return counted_nodes, inter_shape_links.unionByName(
        _propagate_shape_links(node_shapes, representatives, inter_shape_links)
    )


def _propagate_shape_links(
    node_shapes: DataFrame, representatives: DataFrame, inter_shape_links: DataFrame
) -> DataFrame:
    """Copy each representative's link count to the texts of its shape, adding intra-shape links."""
    external_counts = inter_shape_links.groupBy(col("node").alias("shape")).agg(
        F.sum("links").alias("outward")
    )
    shapes = representatives.select(
        "shape", "leader", "is_close_knit", col("copies").alias("size")
    )
    inherited_links = when(
        col("node") != col("shape"), zeroifnull("outward")
    ).otherwise(0)
    n_links = inherited_links + expr("if(is_close_knit, size - copies, 0)")
    return (
        lookup(node_shapes, shapes.join(external_counts, "shape", "left"), ["shape"])
        .select("leader", "node", col("shape").alias("parent"), n_links.alias("links"))
        .where("links > 0")
    )


def _find_spanning_links(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return enough links to span every connected component.

    Texts in a large group are first compared only with its leader, and matches are marked settled.
    If many remain open, they are compared with one part of the settled texts. This covers most of a
    loosely connected group in which no single text is similar to all the others. A group that is
    still skewed after that is split by its rarest shingles.
    """
    large_groups = _find_large_groups(members)
    if large_groups is None:
        return verify_tiles(_assign_tiles(members, None), similarity, False)

    links = stage(
        _link_to_pivots(
            lookup(members, large_groups, ["leader"]), _is_leader(), similarity
        )
    )
    members = stage(_mark_linked_settled(members, links))
    large_groups = _find_large_groups(members)
    needs_second_pass = "open_parts > 1 AND settled_parts > 0"
    if large_groups is not None and not large_groups.where(needs_second_pass).isEmpty():
        sized_members = lookup(
            members, large_groups.where(needs_second_pass), ["leader"]
        )
        settled = col("settled")
        candidates = sized_members.where(
            ~settled | (_hash_partition_id("settled_parts") == 0)
        )
        new_links = stage(_link_to_pivots(candidates, settled, similarity))
        links = links.union(new_links)
        members = _mark_linked_settled(members, new_links)
        large_groups = _find_large_groups(members)
    if (
        large_groups is not None
        and not (
            skewed_groups := _filter_by_open_parts(large_groups, _SKEW_THRESHOLD_PARTS)
        ).isEmpty()
    ):
        members = stage(_split_by_rare_shingles(members, skewed_groups, similarity))
        large_groups = _find_large_groups(members)
    return links.union(
        verify_tiles(_assign_tiles(members, large_groups), similarity, False)
    )


def _split_by_rare_shingles(
    members: DataFrame, skewed_groups: DataFrame, similarity: Similarity
) -> DataFrame:
    """Split each skewed group into one subgroup per rare shingle, if that reduces shuffle size.

    Texts generated from one template collide without being linked. Their variable content is rare,
    so this prefix filter leaves most of them with no candidates to compare. No links are lost.
    """

    def sum_weight(condition: Column) -> Column:
        return F.sum(when(condition, col("weight")).otherwise(0))

    skewed_members = lookup(members, skewed_groups, ["leader"], "left_semi")
    subgroup_keys = ["leader", "shingle"]
    texts = skewed_members.groupBy("node").agg(first("text").alias("text"))
    member_prefixes = skewed_members.join(
        stage(extract_rare_prefixes(texts, similarity)), "node"
    )

    # A pair can be skipped if both texts are settled, or if neither has ``is_foremost`` set for the
    # shingle. Each subgroup uses whichever rule leaves fewer texts open, by weight.
    foremost_bytes = sum_weight(col("is_foremost"))
    unsettled_bytes = sum_weight(~col("settled"))
    shuffle_bytes = F.sum("weight") * ceil(
        least(foremost_bytes, unsettled_bytes) / PART_BYTES
    )
    subgroups = stage(
        member_prefixes.groupBy(*subgroup_keys)
        .agg(count("*"), shuffle_bytes, foremost_bytes < unsettled_bytes)
        .toDF(*subgroup_keys, "size", "moved", "by_place")
        .where("size > 1 AND moved > 0")
    )
    current_shuffle_bytes = (
        expr("open_parts * (open_parts + settled_parts)") * PART_BYTES
    )
    costs = skewed_groups.join(
        subgroups.groupBy("leader").sum("moved"), "leader", "left"
    )
    groups_to_split = stage(
        costs.where(zeroifnull("sum(moved)") < current_shuffle_bytes).select("leader")
    )
    regrouped = (
        lookup(
            member_prefixes,
            lookup(subgroups, groups_to_split, ["leader"]),
            subgroup_keys,
        )
        .withColumn("leader", xxhash64(*subgroup_keys))
        .withColumn("settled", expr("if(by_place, NOT is_foremost, settled)"))
    )
    unchanged = lookup(members, groups_to_split, ["leader"], "left_anti")
    return unchanged.unionByName(regrouped.select(*members.columns))


def _link_to_pivots(
    sized_members: DataFrame, is_pivot: Column, similarity: Similarity
) -> DataFrame:
    """Return the links between each group's pivots (at most one part) and its other texts."""
    all_parts = sequence(lit(0), col("open_parts") - 1)
    parts = when(is_pivot, all_parts).otherwise(array(_hash_partition_id("open_parts")))
    tiles = (
        sized_members.withColumn("part", explode(parts))
        .withColumn("tile", xxhash64("leader", "part"))
        .withColumn("side", when(is_pivot, LEFT_SIDE).otherwise(RIGHT_SIDE))
    )
    return verify_tiles(tiles, similarity, False)


def _mark_linked_settled(members: DataFrame, links: DataFrame) -> DataFrame:
    linked = links.select("leader", "node", lit(True).alias("linked")).distinct()
    joined = members.join(linked, ["leader", "node"], "left")
    return joined.withColumn("settled", coalesce("linked", "settled")).drop("linked")


def _is_leader() -> Column:
    return col("key") == col("leader")


def _hash_partition_id(part_count_col: str) -> Column:
    return pmod(xxhash64("key"), col(part_count_col))


def _with_cluster_id(texts: DataFrame, components: DataFrame) -> DataFrame:
    return texts.join(components, "node", "left").withColumn(
        "class", coalesce("parent", "node")
    )

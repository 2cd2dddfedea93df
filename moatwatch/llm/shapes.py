"""Reduce a large group of templated texts to the few representatives that must be compared.

A shingle unique to one text in a group contributes only to that text's size. Texts with the same
size and shared shingles therefore form an equivalence class, or *shape*: they are equally similar
to any other text in the group, so one can represent them all. A template has a bounded number of
shapes, however many texts are generated from it.

Shapes linked by their rarest shingles form a connected component (the ``circle`` column). The
prefix filter guarantees that no match crosses components, and components are disjoint, so no pair
is compared twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from moatwatch.llm.frames import stage
from moatwatch.llm.prefixes import sort_shingles_by_frequency, prefix_size
from moatwatch.llm.union_find import connected_components
from moatwatch.llm.verification import Similarity
from moatwatch.operators.joins import lookup


def with_shapes(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Assign a shape to each text that could match another in its group, and describe the shapes.

    ``texts`` must have a unique ``node`` and a ``text``. The first result maps each ``node`` to its
    ``shape``, identified by that shape's minimum node. Texts with too many unique shingles to
    reach the threshold are omitted. The second result has one row per ``shape`` with:

    - ``circle``: the minimum shape in its connected component;
    - ``is_close_knit``: whether the texts of this shape match each other, forming a clique;
    - ``is_central``: whether it is similar enough to the component's template to be guaranteed to
      match every other central shape in the component.
    """
    size = F.size("rarest")
    shared = expr("filter(rarest, s -> s.count IS NOT NULL).shingle")
    shared_prefix_size = prefix_size(size, similarity.threshold) - (
        size - F.size("shared")
    )
    fingerprint = struct(*(xxhash64(lit(seed), "size", "shared") for seed in (0, 1)))
    fingerprints = stage(
        sort_shingles_by_frequency(texts, similarity)
        .withColumn("shared", shared)
        .select("node", size.alias("size"), "shared", shared_prefix_size.alias("reach"))
        .where("reach > 0")
        .withColumn("outline", fingerprint)
    )
    shape_ids = stage(fingerprints.groupBy("outline").agg(F.min("node").alias("shape")))
    shapes = fingerprints.withColumnRenamed("node", "shape").join(
        shape_ids, "shape", "left_semi"
    )
    shapes = stage(_with_shape_component(shapes))
    intra_shape_jaccard = F.size("shared") / (2 * col("size") - F.size("shared"))
    shape_metadata = _with_centrality(shapes).select(
        "shape",
        "circle",
        (intra_shape_jaccard >= similarity.threshold).alias("is_close_knit"),
        (col("centrality") >= (1 + similarity.threshold) / 2).alias("is_central"),
    )
    assignments = lookup(fingerprints.select("node", "outline"), shape_ids, ["outline"])
    return stage(assignments.select("node", "shape")), stage(shape_metadata)


def _with_shape_component(shapes: DataFrame) -> DataFrame:
    prefix_shingle = explode(F.slice("shared", 1, col("reach")))
    prefixes = shapes.select(
        col("shape").alias("node"), prefix_shingle.alias("shingle")
    )
    parents = prefixes.groupBy("shingle").agg(F.min("node").alias("parent"))
    labels = connected_components(lookup(prefixes, parents, ["shingle"])).toDF(
        "shape", "circle"
    )
    return shapes.join(labels, "shape", "left").withColumn(
        "circle", coalesce("circle", "shape")
    )


def _with_centrality(shapes: DataFrame) -> DataFrame:
    """Add Jaccard similarity to the component's template: the shingles in most of its shapes."""
    shingles = shapes.select("circle", "shape", explode("shared").alias("shingle"))
    frequencies = shingles.groupBy("circle", "shingle").agg(count("*").alias("holders"))
    shape_counts = shapes.groupBy("circle").agg(count("*").alias("shapes"))
    templates = stage(
        lookup(frequencies, shape_counts, ["circle"]).where("2 * holders > shapes")
    )
    matched_shingles = lookup(shingles, templates, ["circle", "shingle"], "left_semi")
    overlaps = matched_shingles.groupBy("shape").agg(count("*").alias("common"))
    template_sizes = templates.groupBy("circle").agg(count("*").alias("template_size"))
    return (
        lookup(
            shapes.join(overlaps, "shape", "left"), template_sizes, ["circle"], "left"
        )
        .fillna(0, ["common", "template_size"])
        .withColumn("centrality", expr("common / (size + template_size - common)"))
    )

"""Prefix filtering for similarity joins: two similar texts must share one of their rarest shingles.

See Bayardo, Ma and Srikant (2007). With shingles sorted by ascending document frequency, the first
one that two similar texts share is in the probing prefix of both, and in the shorter indexing
prefix of the smaller text.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    posexplode,
    sort_array,
    struct,
)

from moatwatch.llm.blocks import Batches, iter_text_blocks
from moatwatch.llm.frames import stage
from moatwatch.llm.verification import Similarity
from moatwatch.operators.joins import lookup

# Prevents floating-point error from rounding an integer product up to the next integer.
_ROUNDING_TOLERANCE = 1e-12


def extract_rare_prefixes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``node``, ``shingle`` and ``is_foremost`` for each text's prefix shingles.

    ``texts`` must have a unique ``node`` and a ``text``. Any two matching texts share a returned
    shingle that is in the indexing prefix (``is_foremost``) of at least one of them. Shingles
    unique to one text count towards the prefix length but are omitted.
    """
    size = F.size("rarest")
    threshold = similarity.threshold
    return (
        sort_shingles_by_frequency(texts, similarity)
        .select(
            "node",
            prefix_size(size, 2 * threshold / (1 + threshold)).alias("foremost"),
            posexplode(F.slice("rarest", 1, prefix_size(size, threshold))),
        )
        .where(col("col.count").isNotNull())
        .select(
            "node", "col.shingle", (col("pos") < col("foremost")).alias("is_foremost")
        )
    )


def sort_shingles_by_frequency(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each ``node`` with its distinct shingles in ``rarest``, sorted by document frequency.

    The frequency, ``count``, is null for a shingle that occurs in only one text.
    """

    def extract_shingles(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            shingles = similarity.shingles(block["text"]).to_lists()
            yield pa.record_batch({"node": block["node"], "shingles": shingles})

    nodes = texts.mapInArrow(extract_shingles, "node long, shingles array<long>")
    shingles = stage(
        nodes.select("node", explode(array_distinct("shingles")).alias("shingle"))
    )
    doc_freqs = stage(shingles.groupBy("shingle").count().where(col("count") > 1))
    return (
        lookup(shingles, doc_freqs, ["shingle"], "left")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("rarest"))
    )


def prefix_size(size: Column, min_overlap_ratio: float) -> Column:
    """Return the prefix length that must contain a shared shingle at the given overlap ratio."""
    return size - ceil(size * (min_overlap_ratio - _ROUNDING_TOLERANCE)).cast("int") + 1

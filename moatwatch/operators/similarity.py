"""Jaccard nearest-neighbour search on token sets, with bounded error and no cross join."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from moatwatch.operators.joins import lookup
from moatwatch.session import shuffle_partitions
from moatwatch.workspace import stage

# Tokens per MinHash sketch. Short sketches find low-similarity matches, and long ones find close
# matches among many similar candidates.
_SKETCH_LENGTHS = (2, 3, 4, 6, 8, 10, 12, 16, 64)

# Prevents filters from dropping valid candidates due to floating-point error.
_EPSILON = 1e-9

# Similarity depends only on a set's tokens that also occur on the other side, and on its full size.
_SIGNATURE_COLUMNS = ["shared", "size"]


def find_nearest_sets(
    queries: DataFrame,
    targets: DataFrame,
    min_similarity: float,
    tolerance: float,
    pairs_per_entry: int = 32,
) -> DataFrame:
    """Match each ``query`` to a similar enough ``target``, if any, with their exact ``similarity``.

    Both inputs have a ``name`` and distinct ``tokens``. Every query whose best similarity reaches
    ``min_similarity + tolerance`` gets a match within ``tolerance`` of that best.

    1. Deduplicate sets that differ only in tokens absent from the other side, such as build ids.
    2. Compare each query with one target from each of its few MinHash buckets.
    3. Run an exact search for queries whose match is not yet provably within the tolerance.
       ``pairs_per_entry`` tunes its cost and has no effect on the guarantee.
    """
    all_sets = queries.withColumn("is_query", lit(True)).unionByName(
        targets.withColumn("is_query", lit(False))
    )
    sets = _with_shared_tokens(all_sets, min_similarity)
    signatures = stage(
        sets.groupBy("is_query", *_SIGNATURE_COLUMNS)
        .agg(F.min("id").alias("id"))
        .repartition(shuffle_partitions(sets.sparkSession), "id")
    )
    initial_matches = stage(_find_initial_matches(signatures))
    initial_similarity = when(col("is_query"), col("similarity"))
    search_input = signatures.join(initial_matches, _SIGNATURE_COLUMNS, "left").select(
        *signatures.columns,
        (greatest(initial_similarity, lit(min_similarity)) + tolerance).alias("needed"),
    )
    matches = _select_best_matches(
        initial_matches.unionByName(_search_matches(search_input, pairs_per_entry))
    )
    named_matches = lookup(
        matches.where(col("similarity") >= min_similarity),
        sets.select("id", "name").toDF("target_id", "target"),
        ["target_id"],
    )
    return lookup(sets.where("is_query"), named_matches, _SIGNATURE_COLUMNS).select(
        col("name").alias("query"), "target", "similarity"
    )


def _with_shared_tokens(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Add the codes of the tokens that occur on both sides, rarest first.

    Sets with too few shared tokens to reach ``min_similarity`` are dropped.
    """
    indexed = stage(sets.withColumn("id", monotonically_increasing_id()))
    occurrences = indexed.select("id", "is_query", explode("tokens").alias("token"))
    vocabulary = stage(
        occurrences.groupBy("token")
        .agg(F.count("*").alias("uses"), count_if("is_query").alias("query_uses"))
        .where(col("query_uses").between(1, col("uses") - 1))
        .select("token", "uses", monotonically_increasing_id().alias("code"))
    )
    shared_tokens = (
        lookup(occurrences, vocabulary, ["token"])
        .groupBy("id")
        .agg(sort_array(collect_list(struct("uses", "code")))["code"].alias("shared"))
    )
    return stage(
        indexed.join(shared_tokens, "id")
        .select("id", "name", "is_query", "shared", F.size("tokens").alias("size"))
        .where(F.size("shared") >= col("size") * min_similarity - _EPSILON)
    )


def _find_initial_matches(signatures: DataFrame) -> DataFrame:
    def compute_sketch(length: Column) -> Column:
        hashes = transform("shared", lambda token: xxhash64(token, length))
        return xxhash64(F.slice(sort_array(hashes), 1, length))

    sketches = transform(lit(list(_SKETCH_LENGTHS)), compute_sketch)
    entries = signatures.withColumn("bucket", explode(sketches))
    smallest_targets = (
        entries.where(~col("is_query")).groupBy("bucket").agg(_smallest_target())
    )
    return _select_best_matches(
        _score_pairs(lookup(entries.where("is_query"), smallest_targets, ["bucket"]))
    )


def _search_matches(signatures: DataFrame, pairs_per_entry: int) -> DataFrame:
    """Return matches that include each query's best, if it reaches the ``needed`` similarity.

    Uses prefix filtering: the rarest common token of two sufficiently similar sets lies in a short
    prefix of each (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007), so a set is
    assigned to one bucket per prefix token. Buckets with too many pairs are split repeatedly by the
    next common token instead of being joined. Among a bucket's pairs with no further common token,
    those with its smallest target score highest.
    """
    is_query = col("is_query")
    threshold = col("needed")
    pending = signatures.withColumns(
        {name: lit(0) for name in ("bucket", "passed", "other_size")}
    )
    matches = []
    for depth in count(1):
        prefix_tokens = F.slice("shared", col("passed") + 1, _prefix_length(depth))
        entries = stage(
            pending.select(
                "*", posexplode(prefix_tokens).alias("skipped", "token")
            ).select(
                *signatures.columns,
                "other_size",
                xxhash64("bucket", "token").alias("bucket"),
                (col("passed") + col("skipped") + 1).alias("passed"),
            )
        )
        num_pairs = count_if(is_query) * count_if(~is_query)
        buckets = stage(
            entries.groupBy("bucket")
            .agg(
                _smallest_target(),
                F.min(when(is_query, col("size"))).alias("least_size"),
                F.min(when(is_query, threshold)).alias("least_needed"),
                (num_pairs > pairs_per_entry * F.sum(_prefix_length(depth + 1))).alias(
                    "is_crowded"
                ),
            )
            .dropna()
        )
        unskewed = lookup(
            entries, buckets.where(~col("is_crowded")), ["bucket"], "left_semi"
        )
        skewed = lookup(entries, buckets.where("is_crowded"), ["bucket"])
        unskewed_targets = unskewed.where(~is_query).select(
            "bucket", _target_struct().alias("target")
        )
        for candidates in (lookup(entries, unskewed_targets, ["bucket"]), skewed):
            matches.append(
                _score_pairs(candidates.where(is_query), at_least=threshold - _EPSILON)
            )
        if buckets.where("is_crowded").isEmpty():
            return reduce(DataFrame.unionByName, matches)
        pending = skewed.withColumns(
            {
                "needed": greatest(threshold, "least_needed"),
                "other_size": when(is_query, col("target.size")).otherwise(
                    col("least_size")
                ),
            }
        )


def _prefix_length(depth: int) -> Column:
    """Return how many remaining tokens could be a qualifying pair's ``depth``-th common token."""
    size, threshold = col("size"), col("needed")
    min_overlap = greatest(
        threshold * size, threshold / (1 + threshold) * (size + col("other_size"))
    )
    remaining_overlap = greatest(
        ceil(min_overlap - _EPSILON).cast("int") - depth, lit(0)
    )
    return greatest(F.size("shared") - col("passed") - remaining_overlap, lit(0))


def _target_struct() -> Column:
    return when(~col("is_query"), struct("size", "shared", "id"))


def _smallest_target() -> Column:
    return F.min(_target_struct()).alias("target")


def _score_pairs(pairs: DataFrame, at_least: Column | float = 0.0) -> DataFrame:
    overlap = F.size(array_intersect("shared", "target.shared"))
    similarity = overlap / (col("size") + col("target.size") - overlap)
    return pairs.where(similarity >= at_least).select(
        *_SIGNATURE_COLUMNS,
        similarity.alias("similarity"),
        col("target.id").alias("target_id"),
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best = F.max(struct("similarity", "target_id")).alias("best")
    return (
        matches.groupBy(*_SIGNATURE_COLUMNS)
        .agg(best)
        .select(*_SIGNATURE_COLUMNS, "best.*")
    )

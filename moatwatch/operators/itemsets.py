"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few large baskets sharing forty items would make it
enumerate 2**40 itemsets. Here each pass extends only the frequent itemsets, by one item.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from moatwatch.operators.joins import lookup
from moatwatch.session import shuffle_partitions
from moatwatch.workspace import stage


def find_frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_baskets: int,
    max_size: int,
) -> DataFrame:
    """Return sorted ``items`` and ``num_baskets`` per frequent itemset of size 2 to ``max_size``.

    ``df`` has one row per basket and item. Infrequent items are dropped before baskets are built,
    so at 1% support no basket exceeds 100 times the average size. Identical baskets are
    deduplicated and weighted, and candidate itemsets feed directly into a partial aggregate.
    """
    item_codes = stage(
        df.groupBy(item_col)
        .count()
        .where(col("count") >= min_baskets)
        .select(item_col, monotonically_increasing_id().alias("code"))
    )
    baskets = stage(
        lookup(df, item_codes, [item_col])
        .groupBy(*basket_cols)
        .agg(sort_array(collect_list("code")).alias("codes"))
        .where(F.size("codes") > 1)
        .groupBy("codes")
        .agg(count("*").alias("weight"))
        .repartition(shuffle_partitions(df.sparkSession), "codes")
    )
    member_cols = ["member_1"]
    prefixes = _explode_with_suffix(baskets, "codes", member_cols[0], "options")
    results = []
    for size in range(2, max_size + 1):
        member_cols = [*member_cols, f"member_{size}"]
        candidates = prefixes.withColumn(member_cols[-1], explode("options")).drop(
            "extensions"
        )
        frequent = stage(
            candidates.groupBy(*member_cols)
            .agg(F.sum("weight").alias("num_baskets"))
            .where(col("num_baskets") >= min_baskets)
        )
        results.append(
            frequent.select(array(*member_cols).alias("codes"), "num_baskets")
        )
        prefixes = lookup(
            candidates, _candidate_extensions(frequent, member_cols), member_cols
        ).withColumn("options", array_intersect("options", "extensions"))
    encoded_items = reduce(DataFrame.unionByName, results).withColumn(
        "code", explode("codes")
    )
    return (
        lookup(encoded_items, item_codes, ["code"])
        .groupBy("codes", "num_baskets")
        .agg(sort_array(collect_list(item_col)).alias("items"))
        .select("items", "num_baskets")
    )


def _candidate_extensions(frequent: DataFrame, member_cols: Sequence[str]) -> DataFrame:
    """For each frequent itemset, list the later items that are frequent with the same prefix."""
    *prefix_cols, last_col = member_cols
    siblings = frequent.groupBy(*prefix_cols).agg(
        sort_array(collect_list(last_col)).alias("siblings")
    )
    extended = _explode_with_suffix(siblings, "siblings", last_col, "extensions")
    return extended.where(F.size("extensions") > 0)


def _explode_with_suffix(
    df: DataFrame, array_col: str, element_col: str, suffix_col: str
) -> DataFrame:
    suffix = F.slice(array_col, col("_index") + 2, F.size(array_col))
    exploded = df.select("*", posexplode(array_col).alias("_index", element_col))
    return exploded.withColumn(suffix_col, suffix).drop("_index", array_col)

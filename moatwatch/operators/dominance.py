"""2D dominance counting: count the matches of an inequality join without materializing the pairs.

Distinct points are ranked by each measure, descending, and the rank space is split into a grid.
Ranks are unique, so every strip (grid row or column) holds the same number of points regardless of
skew. A point's dominators lie either in cells above and to the left of its own, counted with prefix
sums over the grid, or in its own row or column, each of which is scanned by a single task.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, zeroifnull

from moatwatch.functions.numbers import div
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import with_overall_rank
from moatwatch.workspace import stage

# Minimum points per grid row or column. The square root of the point count is used if larger.
MIN_STRIP_POINTS = 1 << 14


def with_dominance_count(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Add ``exceeded_by``: the number of rows that are strictly greater in both columns.

    A row with a null in either column neither dominates nor is dominated. ``df`` is read twice.
    """
    measures = [x_col, y_col]
    points = (
        df.dropna(subset=measures).groupBy(*measures).agg(count("*").alias("_weight"))
    )
    # Points tied on one measure are ordered oppositely in the two ranks, so neither dominates.
    for rank_col, (primary, tiebreaker) in {
        "_x": measures,
        "_y": measures[::-1],
    }.items():
        ranked = with_overall_rank(points, [desc(primary), asc(tiebreaker)])
        points = ranked.withColumnRenamed("rank", rank_col)
    points = stage(points)
    num_points = points.count()
    strip_size = max(MIN_STRIP_POINTS, isqrt(num_points))
    points = points.withColumns(
        {"_column": div(col("_x"), strip_size), "_row": div(col("_y"), strip_size)}
    )

    counts = lookup(
        points,
        _dominating_cell_weights(points, num_points // strip_size + 1),
        ["_row", "_column"],
    )
    counts = _add_strip_dominance(counts, "_column", in_order="_x", lower="_y")
    counts = _add_strip_dominance(counts, "_row", in_order="_y", lower="_column")
    joined = lookup(
        df, stage(counts.select(*measures, "exceeded_by")), measures, "left"
    )
    return joined.select(*df.columns, zeroifnull("exceeded_by").alias("exceeded_by"))


def _dominating_cell_weights(points: DataFrame, num_strips: int) -> DataFrame:
    """Return, for each grid cell, the total weight of the cells both above it and to its left."""

    def exclusive_prefix_sum(
        order_col: str, partition_col: str, weight_col: str
    ) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum(weight_col).over(window))

    cell_keys = ["_row", "_column"]
    cell_ids = points.sparkSession.range(num_strips**2)
    grid = cell_ids.select(div(col("id"), num_strips), col("id") % num_strips, lit(0))
    return (
        points.select(*cell_keys, "_weight")
        .union(grid)
        .groupBy(*cell_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn("_above", exclusive_prefix_sum("_row", "_column", "_weight"))
        .select(
            *cell_keys,
            exclusive_prefix_sum("_column", "_row", "_above").alias("exceeded_by")
        )
    )


def _add_strip_dominance(
    points: DataFrame, strip_col: str, in_order: str, lower: str
) -> DataFrame:
    """Add to ``exceeded_by`` the weight of preceding points in the strip with a smaller ``lower``."""

    def count_dominators(table: pa.Table) -> pa.Table:
        table = table.sort_by(in_order)
        weights = table["_weight"].to_numpy()
        totals = table["exceeded_by"].to_numpy().copy()
        keys = np.unique(table[lower].to_numpy(), return_inverse=True)[1]
        # A smaller key shares its high bits with a larger one, then has a 0 where that has a 1.
        for bit in range(int(keys.max()).bit_length()):
            order = np.argsort(keys >> (bit + 1), kind="stable")
            high_bits, is_set = np.divmod(keys[order] >> bit, 2)
            unset_weights = weights[order] * (1 - is_set)
            prefix_sums = unset_weights.cumsum() - unset_weights
            totals[order] += is_set * (
                prefix_sums - prefix_sums[np.searchsorted(high_bits, high_bits)]
            )
        return table.drop_columns("exceeded_by").append_column(
            "exceeded_by", pa.array(totals)
        )

    return points.groupBy(strip_col).applyInArrow(count_dominators, points.schema)

"""Point-in-range joins that use binning to avoid a nested loop join.

A range is the half-open integer interval [``low``, ``high``). Its bin size is the next power of two
above its width, and it is assigned to the one or two bins it overlaps. Each point probes its own
bin at every bin size in use. This makes the join an equi-join, in which a point is compared only
with ranges within twice their own width of it, however much the widths vary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
)

from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import top_n_per_group
from moatwatch.workspace import stage


def join_ranges(
    points: DataFrame, ranges: DataFrame, point_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every range that contains it and matches on the ``by`` columns.

    Ranges may overlap and nest. Nulls and empty ranges match nothing. ``ranges`` is read twice.
    """
    low = col("low").cast("bigint")
    high = col("high").cast("bigint")
    ranges = ranges.where(low < high).withColumn("_bits", length(F.bin(high - low - 1)))
    bin_sizes = ranges.groupBy(*by).agg(collect_set("_bits").alias("_bits"))
    if by:
        with_bin_sizes = lookup(points, stage(bin_sizes), by)
    else:
        with_bin_sizes = points.withColumn(
            "_bits", lit(bin_sizes.first()[0]).cast("array<int>")
        )
    binned_points = with_bin_sizes.withColumn("_bits", explode("_bits")).withColumn(
        "_bin", _bin_index(col(point_col))
    )
    binned_ranges = ranges.withColumn(
        "_bin", explode(sequence(_bin_index(low), _bin_index(high - 1)))
    )
    candidates = lookup(binned_points, binned_ranges, [*by, "_bits", "_bin"]).drop(
        "_bits", "_bin"
    )
    return candidates.where((low <= col(point_col)) & (col(point_col) < high))


def join_narrowest_range(
    points: DataFrame, ranges: DataFrame, point_col: str
) -> DataFrame:
    """Join each distinct point to the narrowest range containing it (lowest ``low`` on a tie)."""
    narrowest_first = [col("high") - col("low"), col("low")]
    return top_n_per_group(
        join_ranges(points, ranges, point_col), [point_col], narrowest_first, 1
    ).drop("rank")


def find_overlaps(ranges: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Return overlapping range pairs with equal ``by``, and each overlap's ``low`` and ``high``.

    ``first`` and ``second`` are the smaller and larger of the pair's values in the unique column
    ``name``. Relies on the fact that when two ranges overlap, the later starts inside the earlier.
    """
    starts = ranges.where("low < high").select(*by, name, "low", "high")
    starts = starts.toDF(*by, "_name", "_low", "_high")
    pairs = join_ranges(starts, ranges.select(*by, name, "low", "high"), "_low", by)
    return pairs.where((col("low") < col("_low")) | (col(name) < col("_name"))).select(
        *by,
        least(name, "_name").alias("first"),
        greatest(name, "_name").alias("second"),
        col("_low").alias("low"),
        least("high", "_high").alias("high"),
    )


def _bin_index(value: Column) -> Column:
    return call_function("shiftright", value.cast("bigint"), col("_bits"))

"""Skew-resistant window functions over groups of any size.

A plain window sorts a whole group in one task. This module samples a few rows as *boundaries* and
runs the window over the *range buckets* between them (the ``piece`` columns). Boundaries follow the
data distribution, so buckets stay small even when rows are skewed towards one key or timestamp,
while most small groups are not split at all. The sample affects only how the work is distributed,
never the result.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from moatwatch.functions.numbers import div
from moatwatch.workspace import stage

ROWS_PER_PIECE = 2**13

# Caps the boundaries collected to the driver and sent to tasks. Past the cap, buckets grow instead.
MAX_BOUNDARIES = 2**16


class OrderedGroups:
    """Window operations over rows grouped by ``keys`` and sorted by ``order``.

    Key columns must be non-null, and order columns must be integers or timestamps. The last order
    column must be unique within a group.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        dtypes = dict(df.dtypes)
        sort_keys = [
            unix_micros(name) if dtypes[name] == "timestamp" else name for name in order
        ]
        positioned = df.withColumn("_position", array(xxhash64(*keys), *sort_keys))
        sample_hash = xxhash64(*keys, order[-1])
        boundaries = (
            positioned.where(sample_hash % ROWS_PER_PIECE == 0)
            .groupBy(pmod(div(sample_hash, ROWS_PER_PIECE), lit(MAX_BOUNDARIES)))
            .agg(min_by("_position", sample_hash).alias("cut"))
        )
        self._cuts = sorted(row.cut for row in boundaries.collect())
        self._rows = _with_range_bucket(positioned, self._cuts)
        self._columns = df.columns
        self._by = list(keys)
        self._in_piece = Window.partitionBy(xxhash64(*keys), *keys, "_piece").orderBy(
            *order
        )

    def with_piece(self) -> DataFrame:
        """Add each row's bucket index as ``piece``, and its ``group_hash``.

        When ordered by that hash, only a bucket's first and last groups can span other buckets.
        """
        group_hash = xxhash64(*self._by).alias("group_hash")
        return self._rows.select(
            *self._columns, col("_first_piece").alias("piece"), group_hash
        )

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``prev_<column>`` from the previous row in the group, or null for the first row."""
        lag_columns = {
            f"prev_{name}": lag(name).over(self._in_piece) for name in columns
        }
        windowed = (
            self._overlapping().withColumns(lag_columns).where("_piece = _first_piece")
        )
        return windowed.select(*self._columns, *lag_columns)

    def with_next(self, *columns: str) -> DataFrame:
        """Add ``next_<column>`` from the next row in the group, or null for the last row."""
        lead_columns = {
            f"next_{name}": lead(name).over(self._in_piece) for name in columns
        }
        windowed = (
            self._overlapping().withColumns(lead_columns).where("_piece = _last_piece")
        )
        return windowed.select(*self._columns, *lead_columns)

    def with_running_sum(self, name: str, value: Column) -> DataFrame:
        """Add the running sum of ``value`` within each group, including the current row."""
        return self._with_running(
            name, value, F.sum, lambda a, b: coalesce(a + b, a, b)
        )

    def with_running_max(self, name: str, value: Column) -> DataFrame:
        """Add the running maximum of ``value`` within each group, including the current row."""
        return self._with_running(name, value, F.max, greatest)

    def _overlapping(self) -> DataFrame:
        """Copy boundary rows into both adjacent buckets, so consecutive rows always share one."""
        return self._rows.withColumn(
            "_piece", explode(sequence("_first_piece", "_last_piece"))
        )

    def _with_running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add a running aggregate, seeding each bucket with the aggregate of preceding buckets."""
        df = self._rows.withColumnRenamed("_first_piece", "_piece")
        running = aggregate(value).over(
            self._in_piece.rowsBetween(Window.unboundedPreceding, 0)
        )
        if self._cuts:
            bucket_keys = [*self._by, "_piece"]
            preceding_window = Window.partitionBy(*self._by).orderBy("_piece")
            preceding_window = preceding_window.rowsBetween(
                Window.unboundedPreceding, -1
            )
            boundaries = df.sparkSession.range(1).select(
                explode(_array_literal(self._cuts)).alias("_cut")
            )
            # Only groups that were split need offsets, so there are at most two rows per boundary.
            offsets = stage(
                df.join(boundaries, xxhash64(*self._by) == col("_cut")[0], "semi")
                .groupBy(*bucket_keys)
                .agg(aggregate(value).alias("_whole"))
                .select(
                    *bucket_keys,
                    aggregate(col("_whole")).over(preceding_window).alias("_carried"),
                )
            )
            df = df.join(offsets, bucket_keys, "left")
            running = combine(col("_carried"), running)
        return df.select(*self._columns, running.alias(name))


def _with_range_bucket(df: DataFrame, boundaries: list[list[int]]) -> DataFrame:
    """Add each row's bucket index, which is the number of boundaries before it.

    A boundary row also belongs to the next bucket. The binary search uses one projection per level,
    which keeps it in generated code.
    """
    position = col("_position")
    bucket = col("_first_piece")
    df = df.withColumn("_first_piece", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = _array_literal(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        is_after_pivot = when(get(pivots, bucket) < position, 1).otherwise(0)
        df = df.withColumn("_first_piece", 2 * bucket + is_after_pivot)
    is_boundary = get(_array_literal(boundaries), bucket).eqNullSafe(position)
    return df.withColumn("_last_piece", bucket + is_boundary.cast("int"))


def _array_literal(positions: list[list[int]]) -> Column:
    """Build a single array constant, since ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(positions)), "array<array<bigint>>")

"""Skew-resistant joins that avoid sending all rows of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

_ROUTE = "_route"


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always broadcast or split skewed partitions.

    No join hints are used: Spark broadcasts a side only if it is under the session's threshold, and
    otherwise shuffles both and splits skewed partitions. However, it skips the split when a side is
    already partitioned by the join keys, as after an aggregation, or when a downstream aggregation
    would reuse the join's partitioning. Also joining on a hash of the keys prevents both cases.

    Stage ``lookup_df`` if it is derived from a large input. Spark then knows its size up front and
    does not shuffle ``rows`` before discovering that it could have used a broadcast join.
    """
    # Equal numbers of different widths hash differently, so both sides use the types of ``rows``.
    key_hash = F.hash(*(col(key).try_cast(rows.schema[key].dataType) for key in on))
    left = rows.withColumn(_ROUTE, key_hash)
    right = lookup_df.withColumn(_ROUTE, key_hash)
    return left.join(right, [*on, _ROUTE], how).drop(_ROUTE)


def with_group_total(
    rows: DataFrame, by: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the per-group sum of a column, without moving each group to one task as a window does.

    The ``by`` columns must not contain nulls.
    """
    return lookup(rows, rows.groupBy(*by).agg(F.sum(column).alias(name)), by)

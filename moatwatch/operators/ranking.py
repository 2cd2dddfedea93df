"""First, last and top-N rows per group, and exact global ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    try_divide,
)

from moatwatch.workspace import stage

DEFAULT_TOP_N = 10

# ``monotonically_increasing_id`` stores the row index within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of each group's first row by ``order``, which must be unique per group."""
    return rows.groupBy(*keys).agg(
        *(min_by(column, order).alias(column) for column in columns)
    )


def last_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of each group's last row by ``order``, which must be unique per group."""
    return rows.groupBy(*keys).agg(
        *(max_by(column, order).alias(column) for column in columns)
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per
    group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).where(col("rank") <= n)


def most_frequent_values(
    counts: DataFrame, keys: Sequence[str], value_col: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each group's top ``n`` values by ``num_of_events``. Ties go to the smaller value."""
    return top_n_per_group(counts, keys, [desc("num_of_events"), asc(value_col)], n)


def collect_small_groups(
    rows: DataFrame, key: str, member_col: str, max_size: int
) -> DataFrame:
    """Collect the sorted distinct ``members`` of each group with at most ``max_size`` members.

    Groups are truncated to ``max_size + 1`` members first, which is enough to detect oversized
    groups without collecting them in full.
    """
    truncated = top_n_per_group(
        rows.select(key, member_col).distinct(), [key], [asc(member_col)], max_size + 1
    )
    collected = truncated.groupBy(key).agg(
        sort_array(collect_list(member_col)).alias("members")
    )
    return collected.where(size("members") <= max_size)


def with_share(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's ``share`` of its group's ``num_of_events``, or null if the total is 0.

    Intended for groups of bounded size, such as top-N lists.
    """
    total = F.sum("num_of_events").over(Window.partitionBy(*keys))
    return rows.withColumn("share", try_divide("num_of_events", total))


def position_in_partition() -> Column:
    """Return the 0-based index of the row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def with_overall_rank(
    rows: DataFrame, order: Sequence[Column], summed: str | None = None
) -> DataFrame:
    """Add a consecutive, 1-based global ``rank``.

    If ``summed`` names a column, also add its ``running_total`` and ``total``.

    Rows are range-partitioned and numbered within each partition, so only the partition totals,
    one row each, go through a single task. Range boundaries are sampled, so the sorted rows are
    staged to ensure both steps see the same partitions.
    """
    indexed = stage(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_position": position_in_partition()}
        )
    )
    value = col(summed) if summed else lit(0)
    offset_window = Window.orderBy("_range")
    offsets = (
        indexed.groupBy("_range")
        .agg(count("*").alias("_rows"), F.sum(value).alias("_sum"))
        .select(
            "_range",
            (F.sum("_rows").over(offset_window) - col("_rows")).alias("_rows_before"),
            (F.sum("_sum").over(offset_window) - col("_sum")).alias("_sum_before"),
            F.sum("_sum").over(Window.partitionBy()).alias("_total"),
        )
    )
    new_columns = [(col("_rows_before") + col("_position") + 1).alias("rank")]
    if summed:
        local_running_sum = F.sum(value).over(
            Window.partitionBy("_range").orderBy("_position")
        )
        new_columns.append(
            (col("_sum_before") + local_running_sum).alias("running_total")
        )
        new_columns.append(col("_total").alias("total"))
    return indexed.join(broadcast(offsets), "_range").select(
        *rows.columns, *new_columns
    )

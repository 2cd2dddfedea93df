"""Aggregate expressions shared across jobs, with standard output column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from moatwatch.functions.cells import SEVERITY_COLUMNS, is_high


def count_events() -> Column:
    """Count the rows in each group as ``num_of_events``."""
    return count("*").alias("num_of_events")


def count_high_severity() -> Column:
    """Count the high-severity events in each group as ``num_high``."""
    return count_if(is_high()).alias("num_high")


def sum_event_counts() -> list[Column]:
    """Compute ``num_of_events`` and ``num_high``, weighting each row by ``copies``."""
    high_count = when(is_high(), col("copies")).otherwise(0)
    return [F.sum("copies").alias("num_of_events"), F.sum(high_count).alias("num_high")]


def count_by_severity() -> list[Column]:
    """Compute the four ``num_of_<severity>_attacks`` counts, ignoring unknown severities."""
    return [
        count_if(col("severity") == level).alias(column)
        for level, column in SEVERITY_COLUMNS.items()
    ]


def sum_counts(*columns: str) -> list[Column]:
    """Sum partial counts, keeping their column names. Empty input gives 0 instead of null."""
    return [coalesce(F.sum(column), lit(0)).alias(column) for column in columns]

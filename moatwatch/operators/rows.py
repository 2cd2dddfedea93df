"""Small row-wise operators that need no shuffle."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit
from pyspark.sql.types import ArrayType, StructType


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression and drop the rows where it is null.

    Predicate pushdown would duplicate the expression into a plain filter. The filter cannot be
    pushed below a generator, so exploding a one-element array evaluates the expression once, at
    this point in the plan.
    """
    return df.withColumn(name, explode(array(expr))).where(col(name).isNotNull())


def expand_dimensions(df: DataFrame, **dimensions: Iterable) -> DataFrame:
    """Repeat each row for every combination of a few fixed dimensions, e.g. for a chart grid."""
    for name, values in dimensions.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch of several thousand rows.

    Streaming ``dropDuplicates`` has no partial aggregation before its shuffle, so all copies of a
    heavily duplicated row would go to one task. This provides that map-side step.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema)
    return spark.range(1).select(inline(array().cast(ArrayType(struct_type)))).limit(0)

"""PCA whitening of embeddings: project onto the principal components and scale to unit variance.

The mean and the centred scatter matrix are aggregated over all rows on the executors. Only that
matrix, whose size depends only on the number of dimensions, is collected and decomposed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    desc,
    floor,
    posexplode,
    size,
    transform,
    when,
)

from moatwatch.functions.numbers import to_wide_decimal
from moatwatch.llm.blocks import Batches, Ragged
from moatwatch.llm.eigen import compute_principal_axes

# Values below this magnitude can be squared and summed without overflow.
_MAX_ABS_VALUE = 1e140


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors, with principal ``components`` as columns.

    The mean is ``origin + offset``. It is stored in two parts because a single double would lose
    too much precision for vectors that are tightly clustered far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def dimensions(self) -> int:
        return len(self.origin)

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()


def fit_whitening(
    df: DataFrame, column: str, max_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on an array column, with components sorted by descending variance.

    Uses the population variance (divisor n). Zero-variance directions are dropped, so fewer than
    two distinct vectors yield no components. Components with equal variance form an arbitrary
    orthonormal basis of their subspace.

    Rows are not deduplicated. A vector is skipped if it is null or empty, has an element that is
    null, non-finite or beyond 1e140, or does not have the most common length (longest on a tie).
    """
    vectors = df.select(col(column).cast("array<double>").alias("vector"))
    length_counts = (
        vectors.groupBy(size("vector").alias("length")).count().where("length > 0")
    )
    dimensions, _ = length_counts.orderBy(desc("count"), desc("length")).first() or (
        0,
        0,
    )
    *sums, count = _sum_over_blocks(
        vectors, dimensions, lambda block: _add_ones_column(block).sum(axis=0)
    )
    origin = np.array(sums) / max(count, 1)
    offset, covariance = _compute_moments(vectors, origin)
    variances, components = compute_principal_axes(covariance)
    top_k = slice(max_components)
    total_variance = covariance.trace()
    return WhiteningModel(
        int(count),
        origin,
        offset,
        components[:, top_k],
        variances[top_k],
        total_variance,
    )


def whiten(df: DataFrame, column: str, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``: each vector centred, projected onto the components and standardized.

    The result is null for vectors that ``fit_whitening`` would skip. All rows and columns are
    preserved, except that an existing ``whitened`` is replaced. Empty input gives empty output.
    """
    projection = model.components / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            is_valid, block = _filter_valid_vectors(vectors, model.dimensions)
            coordinates = ((block - model.origin - model.offset) @ projection).ravel()
            offsets = np.append(0, is_valid.cumsum() * projection.shape[1]).astype(
                np.int32
            )
            yield pa.ListArray.from_arrays(
                offsets, coordinates, mask=pa.array(~is_valid)
            )

    return df.withColumn("whitened", project(col(column).cast("array<double>")))


def identity_error(df: DataFrame, column: str, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training data this is rounding error; on other data it measures drift.
    """
    num_components = len(model.variances)
    if not num_components:
        return 0.0
    _, covariance = _compute_moments(
        whiten(df, column, model).select("whitened"), np.zeros(num_components)
    )
    return float(np.abs(covariance - np.eye(num_components)).max())


def quantize_vector(vector: Column, scale: int, shift: int = 0) -> Column:
    """Quantize each element to the long ``floor(scale * x) + shift``, so that sums are exact.

    Returns null if any element is null, non-finite or out of range.
    """
    elements = vector.cast("array<double>")
    limit = 2.0**62 / scale
    # NaN sorts last. With no match, array_contains returns null only if an element is null.
    in_range = (array_min(elements) > -limit) & (array_max(elements) < limit)
    has_no_nulls = array_contains(elements, limit).isNotNull()
    return when(
        in_range & has_no_nulls, transform(elements, lambda x: floor(x * scale) + shift)
    )


def with_deviation(
    df: DataFrame, column: str, training_df: DataFrame, model: WhiteningModel
) -> DataFrame:
    """Add ``deviation``: the squared distance of an integer vector from the mean, times n squared.

    ``training_df`` holds the n vectors that the model was fitted on. The result is an exact long,
    or null if it would overflow or the vector cannot be whitened.
    """
    elements = training_df.where(size(column) == model.dimensions).select(
        posexplode(column)
    )
    totals = elements.groupBy("pos").agg(F.sum(to_wide_decimal(col("col")))).collect()
    count = max(model.count, 1)
    means = [divmod(int(total or 0), count) for _, total in sorted(totals)]
    quotient, remainder = np.array(means, np.int64).reshape(-1, 2).T

    @arrow_udf("long")
    def compute_deviation(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            is_valid, _ = _filter_valid_vectors(vectors, model.dimensions)
            shape = is_valid.sum(), model.dimensions
            centred = (
                vectors.filter(is_valid).flatten().to_numpy().reshape(shape) - quotient
            )
            exact = np.zeros(len(vectors), np.int64)
            approx = np.full(len(vectors), np.inf)
            for sums, factor in ((exact, count), (approx, float(count))):
                sums[is_valid] = ((centred * factor - remainder) ** 2).sum(axis=1)
            # Detect overflow: a sum that has wrapped around is off by a multiple of 2**64.
            yield pa.array(exact, mask=np.abs(approx - exact) > 2.0**63)

    return df.withColumn(
        "deviation", compute_deviation(col(column).cast("array<long>"))
    )


def _filter_valid_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask and a matrix of the vectors with the expected length and all values in range."""
    elements = Ragged.of_lists(vectors)
    in_range = np.abs(elements.values) < _MAX_ABS_VALUE
    is_valid = (elements.sizes == dimensions) & (
        elements.sum(in_range) == max(dimensions, 1)
    )
    block = elements.values[np.repeat(is_valid, elements.sizes)]
    return is_valid, block.reshape(is_valid.sum(), dimensions)


def _add_ones_column(block: np.ndarray) -> np.ndarray:
    """Append a column of ones, so that the same sum or product also yields the row count."""
    return np.column_stack([block, np.ones(len(block))])


def _compute_moments(
    vectors: DataFrame, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean minus ``origin``, and the covariance. ``origin`` should be near the mean."""
    dimensions = len(origin)

    def compute_scatter(block: np.ndarray) -> np.ndarray:
        centred = _add_ones_column(block - origin)
        return centred.T @ centred

    sums = _sum_over_blocks(vectors, dimensions, compute_scatter)
    means = sums / max(sums[dimensions, dimensions], 1)
    offset = means[dimensions, :dimensions]
    return offset, means[:dimensions, :dimensions] - np.outer(offset, offset)


def _sum_over_blocks(
    vectors: DataFrame, dimensions: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks of vectors, merging per-partition sums with a shuffle."""
    shape = block_fn(np.empty((0, dimensions))).shape

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in batches:
            total += block_fn(_filter_valid_vectors(batch[0], dimensions)[1])
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

    partial_sums = vectors.toDF("vector").mapInArrow(
        sum_partition, "cell long, value double"
    )
    cells, values = partial_sums.groupBy("cell").sum("value").toArrow()
    total = np.zeros(shape)
    total.put(cells.to_numpy(), values.to_numpy())
    return total

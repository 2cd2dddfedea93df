"""Test whitening against NumPy's eigenvalue solver and exact integer arithmetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from moatwatch.llm.eigen import pivoted_cholesky, compute_principal_axes
from moatwatch.llm.queries import whitened_embeddings
from moatwatch.llm.whitening import (
    fit_whitening,
    identity_error,
    whiten,
    with_deviation,
)
from tests.llm.corpus import make_dataframe
from tests.support import rows_of

VECTORS_SCHEMA = "id long, vector array<double>"


@pytest.fixture
def draw():
    return np.random.default_rng(7)


@pytest.mark.parametrize(
    ("size", "rank"), [(1, 1), (2, 2), (7, 7), (64, 64), (64, 9), (5, 0)]
)
def test_cholesky_factor_is_triangular_and_principal_axes_are_eigenvectors(
    draw, size, rank
):
    points = draw.normal(size=(size, rank))
    scatter = points @ points.T
    factor = pivoted_cholesky(scatter)
    assert_allclose(factor @ factor.T, scatter, atol=1e-12)
    assert (factor == 0).sum(axis=0).tolist() == list(range(rank))

    eigenvalues, axes = compute_principal_axes(scatter)
    assert_allclose(eigenvalues, np.linalg.eigvalsh(scatter)[::-1][:rank], atol=1e-11)
    assert_allclose(axes.T @ axes, np.eye(rank), atol=1e-13)
    assert_allclose(scatter @ axes, axes * eigenvalues, atol=1e-11)


def test_tiny_eigenvalues_keep_their_relative_accuracy(draw):
    points = draw.normal(size=(6, 40))
    scales = 10.0 ** draw.permutation([0, -3, -6, -9, -12, -15])
    gram = points @ points.T
    eigenvalues, _ = compute_principal_axes(gram * np.outer(scales, scales))
    assert eigenvalues.prod() == pytest.approx(
        np.linalg.det(gram) * scales.prod() ** 2, 1e-12, 0
    )


def test_whitens_vectors_with_large_mean_and_returns_null_for_invalid_vectors(
    spark, draw
):
    valid_vectors = 1e12 + np.round(
        draw.normal(size=(200, 4)) @ draw.normal(size=(4, 4)) * 50
    )
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([0.0, 0.0, 0.0, value] for value in (None, math.nan, -math.inf, 1e200)),
    ]
    df = make_dataframe(
        spark,
        enumerate(
            [*valid_vectors.tolist(), *invalid_vectors, valid_vectors[0].tolist()]
        ),
        VECTORS_SCHEMA,
    )
    df = df.withColumns(
        {name: lit("extra") for name in ("whitened", "count", "length")}
    )
    model = fit_whitening(df, "vector", 3)
    result = whiten(df, "vector", model)
    assert result.columns == df.columns
    whitened = [row.whitened for row in result.orderBy("id").collect()]
    assert model.count == 201 and whitened[200:] == [None] * len(invalid_vectors) + [
        pytest.approx(whitened[0])
    ]

    shifted = np.vstack([valid_vectors, valid_vectors[:1]]) - 1e12
    eigenvalues, axes = np.linalg.eigh(np.cov(shifted.T, bias=True))
    expected = ((shifted - shifted.mean(axis=0)) @ axes / np.sqrt(eigenvalues))[
        :200, :0:-1
    ]
    assert_allclose(
        whitened[:200], expected * np.sign(expected[0] * whitened[0]), atol=1e-10
    )
    assert_allclose(model.explained, eigenvalues[:0:-1] / eigenvalues.sum())
    assert identity_error(df, "vector", model) < 1e-12
    assert identity_error(df.where("id < 9"), "vector", model) > 0.1


@pytest.mark.parametrize(
    ("vectors", "variances"),
    [
        ([], []),
        ([[1.0, 2.0]] * 3, []),
        ([[0.0, 0.0, 5.0], [6.0, 8.0, 5.0]], [25]),
        ([[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]], [1, 1]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, variances):
    df = make_dataframe(spark, enumerate(vectors), VECTORS_SCHEMA)
    model = fit_whitening(df, "vector")
    assert_allclose(model.variances, variances)
    sizes = whiten(df, "vector", model).select(F.size("whitened"))
    assert rows_of(sizes) == [(len(variances),)] * len(vectors)
    assert identity_error(df, "vector", model) < 1e-14


def test_deviation_is_null_on_long_overflow(spark):
    df = make_dataframe(
        spark, enumerate([[-(2**40)], [1], [2**40]]), "id long, vector array<long>"
    )
    result = with_deviation(df, "vector", df, fit_whitening(df, "vector"))
    assert rows_of(result["id", "deviation"]) == [(0, None), (1, 4), (2, None)]


def test_whitens_sample_embeddings_with_duplicate_and_invalid_rows(
    spark, small_dir, tmp_path
):
    table = pq.read_table(
        f"{small_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    valid_rows = sorted(table.to_pylist(), key=lambda row: row["vec_id"])
    valid_rows += [valid_rows[-1], {**valid_rows[0], "vec_id": 10**6}]
    embedding_tail = valid_rows[0]["embedding"][1:]
    invalid_vectors = [
        None,
        *([value, *embedding_tail] for value in (None, math.nan, math.inf, 3e38)),
    ]
    rows = valid_rows + [
        {"vec_id": -1, "embedding": vector} for vector in invalid_vectors
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), tmp_path / "embeddings.parquet"
    )
    result = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("component", "vec_id")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(16, -1).T for name in result.schema.names
    }

    points = (
        np.floor(64 * np.array([row["embedding"] for row in valid_rows])).astype(int)
        + 10**6
    )
    unique_points = np.unique(points, axis=0)
    scaled_deviations = len(unique_points) * points - unique_points.sum(axis=0)
    eigenvalues, axes = np.linalg.eigh(np.cov((unique_points - 10**6).T, bias=True))
    expected = (scaled_deviations / len(unique_points) @ axes / np.sqrt(eigenvalues))[
        :, :-17:-1
    ]
    signs = np.sign(expected[0] * actual["whitened"][0])
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == len(valid_rows) - 2
    ).all()
    assert (actual["deviation"].T == (scaled_deviations**2).sum(axis=1)).all()
    assert_allclose(actual["whitened"], expected * signs, atol=1e-10)
    assert_allclose(
        actual["explained"][0], eigenvalues[:-17:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert actual["identity_error"].max() < 1e-12

"""Helpers for comparing Spark results with DuckDB and pure Python reference results."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from moatwatch.definitions import prepend_typed_views, load_sql_definition
from moatwatch.sources.layout import KINDS
from moatwatch.sources.tables import table_path


def sample_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for ``sf0.001``, ``sf0.01`` or ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for kind in (*KINDS, "files"):
            conn.read_parquet(table_path(data_dir, kind)).create_view(f"waf_{kind}")
        return conn.sql(statement).to_arrow_table()


def query_typed_views(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the typed views of the raw tables and return its rows."""
    return rows_of(run_sql(data_dir, prepend_typed_views(statement)))


def plain(value):
    """Convert nested values to tuples and timezone-aware timestamps to naive UTC."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def rows_of(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return sorted(map(plain, result), key=_sort_key)


def _sort_key(value) -> tuple:
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0,) if value is None else (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_definition(
    result: DataFrame | pa.Table, query, data_dir: str
) -> None:
    """Assert that the columns and rows match the query's SQL definition run on ``data_dir``."""
    expected = run_sql(data_dir, load_sql_definition(query))
    assert result.schema.names == expected.schema.names, result.schema.names
    assert_same_rows(result, expected)

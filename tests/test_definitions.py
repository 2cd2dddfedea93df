"""Test that exact queries match their SQL definitions and all queries return documented columns."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from moatwatch.catalog import QUERIES
from moatwatch.definitions import has_sql_definition
from tests.support import assert_matches_definition

QUERIES_DOC = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")

QUERIES_WITH_DEFINITIONS = [
    name for name, query in QUERIES.items() if has_sql_definition(query)
]

# On empty input, these still return a full grid or global aggregate; all others return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "weekly_heatmap": 672,
    "attack_volume_forecast": 672,
    "fleet_severity_rollup": 1,
    "approx_distinct_attackers": 1,
}


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, empty_dir, request):
    """Run the selected tests' queries concurrently, since each query uses only one core."""
    input_dirs = {test_awkward_input: awkward_dir, test_empty_input: empty_dir}

    def run_query(item) -> pa.Table:
        query = QUERIES[item.callspec.params["name"]]
        return query(spark.newSession(), input_dirs[item.function]).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        # Lower the thresholds to trigger group splitting and hot-key handling, as on large input.
        patch.setattr("moatwatch.operators.time_windows.SAMPLE_ONE_IN", 1)
        patch.setattr("moatwatch.operators.time_windows.BUSY_SAMPLES", 20)
        patch.setattr("moatwatch.operators.sequences.ROWS_PER_PIECE", 7)
        selected_items = [
            item for item in request.session.items if item.function in input_dirs
        ]
        yield {item: pool.submit(run_query, item) for item in selected_items}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, request):
    return runs[request.node].result()


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_awkward_input(result, awkward_dir, name):
    assert result.num_rows > 0
    assert_matches_definition(result, QUERIES[name], awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input(result, name):
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    (doc_line,) = [line for line in QUERIES_DOC.splitlines() if f"`{name}`" in line]
    assert doc_line.endswith(f"| {', '.join(result.schema.names)} |")

"""Tests for the generic operators against brute-force results on random, skewed inputs."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import asc, col

from moatwatch.operators import graphs, ranking
from moatwatch.operators.itemsets import find_frequent_itemsets
from moatwatch.operators.joins import lookup
from moatwatch.operators.sequences import OrderedGroups
from moatwatch.operators.similarity import find_nearest_sets
from moatwatch.session import session_settings
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from tuples and space-separated column names."""
    return lambda rows, names: spark.createDataFrame(
        pa.table(list(zip(*rows)), names.split())
    )


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture
def series(draw):
    """Return ordered (position, value) pairs for each key, including some null values."""
    sizes = {"hot": 300, "few": 3, "one": 1}
    return {
        key: [
            (pos, draw.choice([None, *range(-3, 9)]))
            for pos in sorted(draw.sample(range(999), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(params=[1, 20, 10**6], ids=["every row a cut", "some cuts", "no cuts"])
def groups(table, series, request, monkeypatch):
    monkeypatch.setattr("moatwatch.operators.sequences.ROWS_PER_PIECE", request.param)
    df = table(
        [(key, *point) for key in series for point in series[key]], "key at value"
    )
    return OrderedGroups(df, ["key"], ["at"])


def test_lag_and_lead_cross_chunk_boundaries(groups, series):
    lag_rows, lead_rows = [], []
    for key, points in series.items():
        values = [value for _, value in points]
        lag_rows += [(key, *point, lag) for point, lag in zip(points, [None, *values])]
        lead_rows += [
            (key, *point, lead) for point, lead in zip(points, [*values[1:], None])
        ]
    assert_same_rows(groups.with_previous("value"), lag_rows)
    assert_same_rows(groups.with_next("value"), lead_rows)


@pytest.mark.parametrize(
    ("operator", "combine"),
    [(OrderedGroups.with_running_sum, sum), (OrderedGroups.with_running_max, max)],
)
def test_running_aggregates_cross_chunk_boundaries(groups, series, operator, combine):
    def combine_non_null(acc, value):
        non_null = [x for x in (acc, value) if x is not None]
        return combine(non_null) if non_null else None

    expected = [
        (key, *point, acc)
        for key, points in series.items()
        for point, acc in zip(
            points, accumulate((value for _, value in points), combine_non_null)
        )
    ]
    assert_same_rows(operator(groups, "so_far", col("value")), expected)


def test_overall_ranks_continue_across_partitions(spark, table, draw):
    rows = [(draw.choice([1, 1, 1, draw.randrange(50)]), name) for name in range(500)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = ranking.with_overall_rank(
            table(rows, "n name"), [asc("n"), asc("name")]
        )
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted(rows), 1)]
    )


def test_lookup_matches_int_and_bigint_keys_but_not_nulls(spark, table):
    int_df = table([(1, "a"), (None, "b")], "id name").withColumn(
        "id", col("id").cast("int")
    )
    bigint_df = table([(1,), (2**40,), (None,)], "id")
    assert rows_of(lookup(bigint_df, int_df, ["id"])) == [(1, "a")]
    assert rows_of(lookup(int_df, bigint_df, ["id"])) == [(1, "a")]


def test_connected_components_on_long_chain_star_and_random_edges(table, draw):
    chain = draw.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(700, 900)),
        (5000, 5000),
    ]
    edges += [(draw.randrange(400, 700), draw.randrange(400, 700)) for _ in range(170)]
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    expected = [(node, min(members)) for node, members in component_by_node.items()]
    assert_same_rows(graphs.connected_components(table(edges, "src dst")), expected)


def test_nearest_sources_traverses_long_chain_and_breaks_ties_by_smallest_source(table):
    groups_df = table([([node, node + 1],) for node in [*range(2000), 7000]], "members")
    nearest_df = graphs.find_nearest_sources(
        groups_df, table([(0,), (2000,), (9999,)], "node")
    )
    expected = [
        (node, min(node, 2000 - node), 0 if node <= 1000 else 2000)
        for node in range(2001)
    ]
    assert rows_of(nearest_df) == [*expected, (9999, 0, 9999)]


def test_nearest_sources_fully_traverses_component_too_large_for_one_task(
    table, monkeypatch
):
    monkeypatch.setattr(graphs, "STEPS_PER_PLAN", 4)
    monkeypatch.setattr(graphs, "MAX_LINKS_PER_TASK", 4)
    groups_df = table([([node, node + 1],) for node in range(17)], "members")
    nearest_df = graphs.find_nearest_sources(groups_df, table([(6,)], "node"))
    assert rows_of(nearest_df) == [(node, abs(node - 6), 6) for node in range(18)]


def test_frequent_itemset_counts_include_large_baskets(table, draw):
    baskets = [draw.sample(range(12), draw.randint(1, 7)) for _ in range(200)]
    baskets += [list(range(300))] * 3
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(sorted(set(basket) & set(range(12))), size)
    )
    items_df = table(
        [(i, item) for i, items in enumerate(baskets) for item in items], "at item"
    )
    expected = [(items, count) for items, count in counts.items() if count >= 8]
    assert {len(items) for items, _ in expected} == {2, 3, 4}
    assert_same_rows(find_frequent_itemsets(items_df, ["at"], "item", 8, 4), expected)


@pytest.mark.parametrize(
    ("tolerance", "pairs_per_entry"), [(0.1, 4), (0.0, 4), (0.0, 0)]
)
def test_nearest_sets_meet_tolerance_with_frequent_tokens(
    table, draw, tolerance, pairs_per_entry
):
    def make_token_sets(prefix: str) -> dict[str, set[str]]:
        names = [f"{prefix}{index}" for index in range(250)]
        vocabulary = "abcdefghijklmnop"
        return {
            name: set(draw.sample([*vocabulary, name], draw.randrange(12)))
            for name in names
        }

    def to_df(token_sets):
        return table(
            [(name, sorted(tokens)) for name, tokens in token_sets.items()],
            "name tokens",
        )

    def jaccard_similarity(query: str, target: str) -> float:
        union = queries[query] | targets[target]
        return len(queries[query] & targets[target]) / max(len(union), 1)

    queries = make_token_sets("query")
    targets = make_token_sets("target")
    nearest_df = find_nearest_sets(
        to_df(queries), to_df(targets), 0.6, tolerance, pairs_per_entry
    )
    matches = rows_of(nearest_df)
    score_by_query = {query: score for query, _, score in matches}
    assert len(score_by_query) == len(matches)
    assert all(
        score == jaccard_similarity(query, target) >= 0.6
        for query, target, score in matches
    )
    for query in queries:
        best_score = max(jaccard_similarity(query, target) for target in targets)
        assert (
            best_score < 0.6 + tolerance
            or score_by_query[query] >= best_score - tolerance
        )

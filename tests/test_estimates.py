"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from moatwatch.operators.bloom import BloomFilter
from moatwatch.plans.attackers.queries import nearest_known_agent
from moatwatch.plans.estimates import queries, sampling
from moatwatch.sources.tables import read_events
from tests.support import query_typed_views, rows_of

LAST_WEEK_FILTER = "local_day > (SELECT max(local_day) - 7 FROM timed_events)"


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_attackers(spark, data_dir):
    exact = query_typed_views(
        data_dir,
        """SELECT ['type_day', 'type', 'day', 'total'][1 + grouping(attack_type, local_day)],
            attack_type, local_day, count(*), count(DISTINCT client_ip)
        FROM attributed_events WHERE attack_type IS NOT NULL
        GROUP BY CUBE (attack_type, local_day)""",
    )
    estimated = rows_of(queries.approx_distinct_attackers(spark, data_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[4] == pytest.approx(exact_row[4], rel=0.03, abs=1)


def test_gap_quantiles(spark, data_dir):
    exact = query_typed_views(
        data_dir,
        """SELECT attack_type, list(gap / 1e6 ORDER BY gap)
        FROM (
            SELECT attack_type, epoch_us(ts) - lag(epoch_us(ts))
                OVER (PARTITION BY export_id, client_ip ORDER BY ts, seq) AS gap
            FROM attributed_events
        )
        WHERE attack_type IS NOT NULL AND gap IS NOT NULL GROUP BY ALL""",
    )
    estimated = rows_of(queries.approx_gap_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [(kind, len(gaps)) for kind, gaps in exact]
    for (_, count, *estimates), (_, gaps) in zip(estimated, exact):
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert gaps[min_rank - 1] <= estimate <= gaps[max_rank - 1]


def test_watchlist_has_no_false_negatives(spark, data_dir):
    exact = query_typed_views(
        data_dir,
        f"""SELECT client_ip, count(*) FILTER (recent) AS n,
            count(*) FILTER (NOT recent AND severity = 'high') > 0
        FROM (SELECT *, {LAST_WEEK_FILTER} AS recent FROM attributed_events)
        GROUP BY client_ip HAVING n > 0""",
    )
    estimated = rows_of(queries.approx_watchlist_match(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    outcomes = Counter(
        (expected[2], actual[2]) for expected, actual in zip(exact, estimated)
    )
    assert outcomes[True, True] > 0 and outcomes[False, False] > 0
    assert outcomes[True, False] == 0 and outcomes[False, True] <= 3


def test_stored_bloom_filter_has_no_strings_and_few_false_positives(spark):
    values = spark.range(60_000).select("id", col("id").cast("string").alias("text"))
    bloom_df = BloomFilter.build(values.where("id < 10000"), "text").to_table()
    assert {data_type for _, data_type in bloom_df.dtypes} == {"bigint"}
    hits = (
        BloomFilter.from_table(bloom_df)
        .screen(values, "text", "listed")
        .where("listed")
    )
    true_pos, false_pos = hits.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_pos == 10_000
    assert false_pos < 50_000 / 1000


def test_sample_is_stratified_deterministic_and_weighted(spark, data_dir):
    sample = rows_of(queries.event_review_sample(spark, data_dir))
    repartitioned_df = read_events(spark, data_dir).repartition(7)
    assert rows_of(sampling.sample_per_type(repartitioned_df)) == sample
    population = query_typed_views(
        data_dir,
        """SELECT seq, export_id, attack_type, client_ip, user_agent,
            count(*) OVER (PARTITION BY attack_type) AS n, n / least(n, 20)
        FROM typed_events WHERE attack_type IS NOT NULL""",
    )
    assert len(set(sample) & set(population)) == len(sample)
    assert Counter(row[2] for row in sample) == {
        row[2]: min(row[5], 20) for row in population
    }


def test_sample_is_not_biased_by_row_order(spark, medium_dir):
    is_early = dict(
        query_typed_views(
            medium_dir,
            """SELECT seq, cume_dist() OVER (PARTITION BY event_id ORDER BY seq) <= 0.5
            FROM waf_events""",
        )
    )
    sample = rows_of(queries.event_review_sample(spark, medium_dir))
    sampled_seqs = [row[0] for row in sample if row[5] > 40]
    assert sum(map(is_early.get, sampled_seqs)) / len(sampled_seqs) == pytest.approx(
        0.5, abs=0.05
    )


def test_nearest_known_agent_is_within_tolerance_of_best_match(spark, medium_dir):
    agents = query_typed_views(
        medium_dir,
        """SELECT user_agent, count(*) FILTER (browser <> '') > 0
        FROM typed_events WHERE user_agent <> '' GROUP BY ALL""",
    )
    tokens = {
        agent: set(map(str.lower, re.findall("[A-Za-z0-9]+", agent)))
        for agent, _ in agents
    }
    known_agents = {agent for agent, is_known in agents if is_known}

    def jaccard_similarity(left: str, right: str) -> float:
        return len(tokens[left] & tokens[right]) / max(
            len(tokens[left] | tokens[right]), 1
        )

    matches = rows_of(nearest_known_agent(spark, medium_dir))
    score_by_agent = {agent: score for agent, _, score in matches}
    assert len(score_by_agent) == len(matches) > 20
    for agent, match, score in matches:
        assert agent not in known_agents and match in known_agents
        assert score == jaccard_similarity(agent, match) >= 0.6
    for agent in tokens.keys() - known_agents:
        best_score = max(
            jaccard_similarity(agent, candidate) for candidate in known_agents
        )
        assert best_score < 0.7 or score_by_agent[agent] >= best_score - 0.1

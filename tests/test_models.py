"""Tests that models perform well on the holdout week and that it never leaks into training."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from moatwatch.functions.cells import SEVERITIES
from moatwatch.plans.models import queries
from tests.support import assert_same_rows, query_typed_views, rows_of
from tests.tables import event, make_meta_record, read_rows

DAY = 86400

DATED_EVENTS_SQL = """(
    SELECT *, local_day > (SELECT max(local_day) - 7 FROM timed_events) AS held_out,
        severity IN (FROM severities) IS TRUE AS is_graded
    FROM timed_events
)"""


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def with_other_last_week(small_dir, data):
    """Return a factory that copies the small dataset, overriding fields of all holdout events."""
    last_week = query_typed_views(
        small_dir, f"SELECT seq FROM {DATED_EVENTS_SQL} WHERE held_out"
    )
    holdout_seqs = {seq for (seq,) in last_week}

    def copy_with_overrides(**overrides):
        rows = read_rows(small_dir, "events")
        events = [
            {**row, **overrides} if row["seq"] in holdout_seqs else row for row in rows
        ]
        return data(events=events, meta=read_rows(small_dir, "meta"))

    return copy_with_overrides


@pytest.mark.parametrize(
    ("query", "cells", "prediction"),
    [
        (
            queries.browser_from_agent,
            {"client_browser": "X"},
            ["user_agent", "predicted_browser"],
        ),
        (
            queries.severity_fill,
            {"event_severity": "high"},
            ["seq", "predicted_severity"],
        ),
        (queries.attacker_return_risk, {"client_ip": ""}, ["client_ip", "probability"]),
        (
            queries.attack_volume_forecast,
            {"event_severity": "high"},
            ["severity", "hour_start", "forecast_events"],
        ),
    ],
)
def test_holdout_week_does_not_leak_into_predictions(
    spark, small_dir, with_other_last_week, query, cells, prediction
):
    original = rows_of(query(spark, small_dir).select(*prediction))
    assert original
    assert_same_rows(
        query(spark, with_other_last_week(**cells)).select(*prediction), original
    )


def test_browser_model_is_accurate_on_unseen_agents(spark, medium_dir):
    expected = query_typed_views(
        medium_dir,
        f"""SELECT user_agent, first(browser ORDER BY n DESC, browser) FILTER (browser <> '')
        FROM (
            SELECT user_agent, browser, count(*) AS n, bool_and(held_out) AS is_new
            FROM {DATED_EVENTS_SQL} WHERE user_agent <> '' GROUP BY ALL
        )
        GROUP BY user_agent HAVING bool_and(is_new)""",
    )
    predictions = rows_of(queries.browser_from_agent(spark, medium_dir))
    assert [(agent, observed) for agent, _, observed in predictions] == expected
    is_correct = [
        predicted == observed for _, predicted, observed in predictions if observed
    ]
    assert len(is_correct) >= 50 and np.mean(is_correct) >= 0.9


@pytest.mark.parametrize("browser", ["Fox", ""])
def test_browser_model_handles_empty_vocabulary_or_training_set(spark, data, browser):
    events = [event(0, agent="1.0", browser=browser), event(10 * DAY, agent="Owl/2")]
    predictions_df = queries.browser_from_agent(spark, data(events=events))
    assert rows_of(predictions_df) == [("Owl/2", browser or None, None)]


@pytest.mark.parametrize(("num_browsers", "num_words"), [(400, 400), (3, 21_000)])
def test_browser_model_learns_rare_labels_and_words(
    spark, data, num_browsers, num_words
):
    words = [
        "".join(chr(ord("a") + int(digit)) for digit in str(n))
        for n in range(num_words)
    ]
    events = [
        event(
            day * DAY,
            agent=f"Mozilla/5.0 {word}/{day}",
            browser=f"B{index % num_browsers}",
        )
        for day in (0, 10)
        for index, word in enumerate(words)
    ]
    predictions_df = queries.browser_from_agent(spark, data(events=events))
    assert (
        predictions_df.where("predicted_browser = observed_browser").count()
        == num_words
    )


def test_severity_model_beats_per_type_mode_baseline(spark, data_dir, medium_dir):
    baseline = query_typed_views(
        data_dir,
        f"""SELECT seq, if(is_graded, severity, NULL), coalesce(commonest, 'info')
        FROM {DATED_EVENTS_SQL}
        LEFT JOIN (
            SELECT attack_type, mode(severity) AS commonest FROM {DATED_EVENTS_SQL}
            WHERE is_graded AND NOT held_out GROUP BY ALL
        ) USING (attack_type)
        WHERE held_out OR NOT is_graded""",
    )
    predictions = rows_of(queries.severity_fill(spark, data_dir))
    assert [row[:2] for row in predictions] == [row[:2] for row in baseline]
    assert {row[2] for row in predictions} <= set(SEVERITIES)
    if data_dir == medium_dir:
        accuracy, baseline_accuracy = (
            np.mean(
                [observed == predicted for _, observed, predicted in rows if observed]
            )
            for rows in (predictions, baseline)
        )
        assert accuracy > baseline_accuracy + 0.03


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, medium_dir):
    hourly_sql = "SELECT severity, date_trunc('hour', ts), count(*) FROM timed_events GROUP BY ALL"
    counts = Counter(
        {row[:2]: row[2] for row in query_typed_views(data_dir, hourly_sql)}
    )
    rows = rows_of(queries.attack_volume_forecast(spark, data_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 672
    assert all(row[2] == counts[row[:2]] and 0 <= row[3] < np.inf for row in rows)
    holdout_count_sql = (
        f"SELECT count(*) FROM {DATED_EVENTS_SQL} WHERE held_out AND is_graded"
    )
    assert [(sum(row[2] for row in rows),)] == query_typed_views(
        data_dir, holdout_count_sql
    )
    if data_dir == medium_dir:
        model_sse = sum((actual - forecast) ** 2 for *_, actual, forecast in rows)
        naive_sse = sum(
            (row[2] - counts[row[0], row[1] - timedelta(days=7)]) ** 2 for row in rows
        )
        assert model_sse < 0.8 * naive_sse


def test_forecast_reproduces_weekly_seasonality_despite_outlier_timestamp(spark, data):
    events = [
        event(day * DAY + 9 * 3600) for day in range(21) for _ in range(30 + day % 7)
    ]
    rows = rows_of(
        queries.attack_volume_forecast(spark, data(events=[*events, event(-7 * DAY)]))
    )
    assert [row[3] for row in rows] == pytest.approx([row[2] for row in rows])


def test_forecast_retains_seasonality_across_nine_week_gap(spark, data):
    days = [*range(21), *range(84, 91)]
    events = [event(day * DAY + 3600 * (n % 20)) for day in days for n in range(500)]
    rows = rows_of(queries.attack_volume_forecast(spark, data(events=events)))
    assert [row[3] for row in rows] == pytest.approx([row[2] for row in rows])


def test_returning_attackers_get_higher_risk_scores(spark, data_dir, medium_dir):
    expected = query_typed_views(
        data_dir,
        f"""SELECT client_ip, count(*) FILTER (NOT held_out) AS past, bool_or(held_out)
        FROM {DATED_EVENTS_SQL} WHERE client_ip <> '' GROUP BY client_ip HAVING past > 0""",
    )
    rows = rows_of(queries.attacker_return_risk(spark, data_dir))
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] <= 1 for row in rows)
    if data_dir == medium_dir:
        returned = np.array([row[2] for row in rows])
        scores = np.array([row[3] for row in rows])
        positive_scores = scores[returned]
        negative_scores = scores[~returned]
        assert (
            np.sign(positive_scores[:, None] - negative_scores).mean() + 1
        ) / 2 >= 0.75


def test_return_risk_defaults_to_half_without_training_data(spark, data):
    predictions_df = queries.attacker_return_risk(
        spark, data(events=[event(0), event(7 * DAY)])
    )
    assert rows_of(predictions_df) == [("192.0.2.1", 1, True, 0.5)]


def test_export_anomalies_are_scored_per_application(spark, data):
    rng = random.Random(5)
    countries = {"shop": "Norland", "bank": "Sudland"}
    app_by_export = dict(enumerate(["shop"] * 5 + ["bank"] * 3 + ["shop"], 1))
    events = [
        event(
            rng.randrange(DAY),
            rng.choice("abc"),
            export_id=export_id,
            country=countries[app],
        )
        for export_id, app in list(app_by_export.items())[:-1]
        for _ in range(200)
    ]
    events += [
        event(rng.randrange(DAY), "a", export_id=2, country="Sudland")
        for _ in range(300)
    ]
    events.append(event(kind="never seen", export_id=9, country="Nowhere"))
    meta = [
        make_meta_record(export_id, app) for export_id, app in app_by_export.items()
    ]

    ranked = (
        queries.unusual_exports(spark, data(events=events, meta=meta))
        .sort("rank")
        .collect()
    )
    assert [row["rank"] for row in ranked] == list(range(1, 10))
    assert (ranked[0].export_id, ranked[0].dimension, ranked[0].value) == (
        2,
        "country",
        "Sudland",
    )
    assert ranked[0].share == 0.6 and ranked[0].normal_share < 0.1
    assert ranked[0].score > 3 * ranked[1].score

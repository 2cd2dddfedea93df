"""Tests for range and inequality joins against brute force, and for the jobs that use them."""

import random
import re
from itertools import combinations

import pytest

from moatwatch.cli import main
from moatwatch.operators.dominance import with_dominance_count
from moatwatch.operators.ranges import join_ranges, join_narrowest_range, find_overlaps
from moatwatch.session import session_settings
from tests.support import assert_same_rows, rows_of
from tests.tables import event, datetime_at, make_meta_record

DAY = 86400
RANGES_SCHEMA = "name long, owner string, low long, high long"


@pytest.fixture
def ranges():
    rng = random.Random(3)
    lows = [rng.randrange(-300, 300) for _ in range(90)]
    bounds = [(low, low + rng.choice([-1, 0, 1, 2, 3, 8, 9, 64, 500])) for low in lows]
    bounds += [*bounds[:9], (-(2**61), 2**61), (None, 5)]
    return [(name, rng.choice("ab"), *pair) for name, pair in enumerate(bounds)]


def test_range_join_matches_points_to_containing_ranges(spark, ranges, capsys):
    points = [
        (owner, value)
        for owner in ("a", "b", None)
        for value in (None, *range(-310, 810))
    ]
    ranges_df = spark.createDataFrame(ranges, RANGES_SCHEMA)
    non_null_ranges = ranges[:-1]
    points_df = spark.createDataFrame(points, "owner string, at int")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_ranges(points_df, ranges_df, "at", ["owner"])
        joined_df.explain()
        assert_same_rows(
            joined_df["at", "name"],
            [
                (value, name)
                for owner, value in points
                for name, range_owner, low, high in non_null_ranges
                if value is not None and owner == range_owner and low <= value < high
            ],
        )
    assert not re.search("Cartesian|NestedLoop|Broadcast", capsys.readouterr().out)

    def find_narrowest(x: int) -> tuple:
        width, low = min(
            (high - low, low) for *_, low, high in non_null_ranges if low <= x < high
        )
        return x, low, low + width

    narrowest_df = join_narrowest_range(spark.range(-310, 810), ranges_df, "id")
    assert_same_rows(
        narrowest_df["id", "low", "high"], list(map(find_narrowest, range(-310, 810)))
    )


def test_find_overlaps_returns_each_pair_once(spark, ranges):
    pairs = [
        (left[1], left[0], right[0], max(left[2], right[2]), min(left[3], right[3]))
        for left, right in combinations(ranges[:-1], 2)
        if left[1] == right[1]
    ]
    overlaps_df = find_overlaps(
        spark.createDataFrame(ranges, RANGES_SCHEMA), "name", ["owner"]
    )
    assert_same_rows(overlaps_df, [pair for pair in pairs if pair[3] < pair[4]])


@pytest.mark.parametrize("strip_points", [1, 10**6])
def test_dominance_counts_with_ties_duplicates_and_nulls(
    spark, monkeypatch, strip_points
):
    monkeypatch.setattr("moatwatch.operators.dominance.MIN_STRIP_POINTS", strip_points)
    rng = random.Random(3)
    points = [(rng.randrange(40), rng.randrange(-30, 30) / 2) for _ in range(600)]
    points += [(3, 1.0)] * 300
    expected = [(x, y, sum(a > x and b > y for a, b in points)) for x, y in points]
    expected += [(None, 99.0, 0), (0, None, 0)]
    df = spark.createDataFrame([row[:2] for row in expected], "x long, y double")
    assert_same_rows(with_dominance_count(df, "x", "y"), expected)


def test_backtest_applies_custom_blocklist_by_longest_prefix_match(
    spark, data, tmp_path, capsys
):
    events = [
        event(DAY - 1, severity="high", ip="192.0.2.1"),
        *[event(DAY, ip="192.0.2.1")] * 2,
        event(DAY, ip="192.0.2.127"),
        event(DAY, severity="high", ip="192.0.2.128"),
        event(DAY, ip="192.0.2.129"),
        event(DAY, ip="255.255.255.255"),
        event("soon", ip="192.0.2.1"),
        event(7 * DAY, ip="2001:db8::1"),
    ]
    blocklist_path = tmp_path / "list.txt"
    blocklist_path.write_text(
        "# made up\n0.0.0.0/0\n192.0.2.77/24\n192.0.2.0/24\n\n 192.0.2.128/25 # half\n"
        "192.0.2.129\n10.0.0.0/8\n"
    )
    args = [
        "backtest",
        data(events=events),
        str(tmp_path),
        "--prefixes",
        str(blocklist_path),
    ]
    assert main(args) == 0
    assert rows_of(spark.read.parquet(str(tmp_path / "prefixes"))) == [
        ("0.0.0.0", 0, 0, 1, 0, 1, 1),
        ("10.0.0.0", 8, 0, 0, 0, 0, 0),
        ("192.0.2.0", 24, 1, 3, 0, 2, 1),
        ("192.0.2.128", 25, 0, 1, 1, 1, 0),
        ("192.0.2.129", 32, 0, 1, 0, 1, 1),
    ]
    blocked_df = spark.read.parquet(str(tmp_path / "stopped_events"))
    assert rows_of(blocked_df["seq", "prefix_length"]) == list(
        enumerate([24, 24, 24, 25, 32, 0], 2)
    )

    blocklist_path.write_text("192.0.2.0/33\n")
    assert main(args) == 2 and "192.0.2.0/33 is not" in capsys.readouterr().err


def test_reconcile_writes_events_that_differ_between_exports(spark, data, tmp_path):
    meta = [
        make_meta_record(1),
        make_meta_record(2, first_day=6),
        make_meta_record(3, first_day=7),
        make_meta_record(4, "blog"),
    ]
    events = [
        *[event(6 * DAY)] * 3,
        event("2024-03-10T00:00:00+03:00", export_id=2),
        event(6 * DAY + 1, country=None),
        event(6 * DAY + 1, country="", export_id=2),
        event(6 * DAY - 1),
        event(7 * DAY),
    ]
    main(["reconcile", data(events=events, meta=meta), str(tmp_path)])
    assert rows_of(spark.read.parquet(str(tmp_path / "pairs"))) == [
        (1, 2, "shop", datetime_at(6 * DAY), datetime_at(7 * DAY), 1, 3, 1, 0.2),
        (2, 3, "shop", datetime_at(7 * DAY), datetime_at(13 * DAY), 0, 0, 0, None),
    ]
    differences_df = spark.read.parquet(str(tmp_path / "differences"))
    assert rows_of(differences_df["country", "old_copies", "new_copies"]) == [
        (None, 1, 0),
        ("", 0, 1),
        ("Norland", 3, 1),
    ]

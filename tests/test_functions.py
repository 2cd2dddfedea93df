"""Tests for column parsers against hand-computed values and Python's standard library."""

import ipaddress
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, struct

from moatwatch.functions import addresses, agents, cells, times
from moatwatch.session import session_settings
from tests.support import plain
from tests.tables import INVALID_TIMESTAMPS, EDGE_CASE_IPS


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, request):
    """Yield a helper that applies a column function to strings, with and without ANSI mode."""

    def evaluate(column_fn, values):
        df = spark.range(1).select(explode(lit(values)).alias("text"))
        return list(plain(df.select(column_fn(F.col("text"))).toArrow()[0].to_pylist()))

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_equivalent_timestamps_parse_to_same_instant(apply):
    timestamps = [
        "2024-03-10T05:30:00.25Z",
        "2024-03-10 05:30:00.250000",
        "2024-03-10T08:30:00.250+03",
        "2024-03-10T11:00:00.25+0530",
        "2024-03-09T11:30:00.25-18:00",
    ]
    expected = datetime(2024, 3, 10, 5, 30, 0, 250000)
    assert set(apply(times.parse_event_time, timestamps)) == {expected}


def test_invalid_timestamps_parse_to_null(apply):
    assert apply(times.parse_event_time, INVALID_TIMESTAMPS) == [None] * len(
        INVALID_TIMESTAMPS
    )


def test_custom_time_format_is_accepted_alongside_defaults(apply):
    timestamps = ["20240305T130000+03", "2024-03-05T10:00:00Z", "soon"]
    parsed = apply(
        lambda col: times.parse_event_time(col, "yyyyMMdd'T'HHmmssX"), timestamps
    )
    assert parsed == [datetime(2024, 3, 5, 10), datetime(2024, 3, 5, 10), None]


def test_local_time_uses_historical_utc_offsets(apply):
    def to_local_fields(col):
        ts = times.parse_event_time(col)
        fields = (
            times.to_local_timestamp(ts),
            times.local_day(ts),
            times.local_hour(ts),
        )
        return struct(*fields)

    timestamps = [
        "2020-07-11T22:00:00Z",
        "2013-07-11T22:00:00Z",
        "1969-12-31T20:59:59Z",
    ]
    assert apply(to_local_fields, timestamps) == [
        (datetime(2020, 7, 12, 1), date(2020, 7, 12), 1),
        (datetime(2013, 7, 12, 2), date(2013, 7, 12), 2),
        (datetime(1969, 12, 31, 23, 59, 59), date(1969, 12, 31), 23),
    ]


def test_parse_flag_requires_exact_match(apply):
    assert (
        apply(cells.parse_flag, ["True", "true", "1", "True ", "", None])
        == [True] + [False] * 5
    )


def test_modes_without_a_label_pass_through(apply):
    assert apply(cells.label_mode, ["sanitize", "Sanitize", "", None]) == [
        "Санитизация",
        "Sanitize",
        "",
        None,
    ]
    assert apply(
        lambda mode: cells.label_mode(mode, {"count": "Tally"}), ["count"]
    ) == ["Tally"]
    assert apply(lambda mode: cells.label_mode(mode, {}), ["count"]) == ["count"]


def _parse_or_none(parser, text):
    try:
        return parser(text)
    except ValueError:
        return None


def test_ipv4_addresses(apply):
    expected = [_parse_or_none(ipaddress.IPv4Address, text) for text in EDGE_CASE_IPS]
    assert apply(addresses.ipv4_number, EDGE_CASE_IPS) == [
        ip and int(ip) for ip in expected
    ]
    assert apply(
        lambda col: addresses.format_ipv4(
            addresses.ipv4_network(addresses.ipv4_number(col), 21)
        ),
        ["203.0.127.255", "junk"],
    ) == ["203.0.120.0", None]


def test_ipv6_addresses(apply):
    without_zone_or_ipv4 = [
        text and not set(text) & set("%.") and text for text in EDGE_CASE_IPS
    ]
    expected = [
        _parse_or_none(ipaddress.IPv6Address, text or "")
        for text in without_zone_or_ipv4
    ]
    expanded_ips = [ip and ip.exploded for ip in expected]
    assert apply(addresses.ipv6_full_form, EDGE_CASE_IPS) == expanded_ips


def test_user_agent_family_tokens_and_words(apply):
    agent = ["Scan/10.2 (scan; x64; Build/4d2d) Сканер ٣ K"]
    assert apply(agents.agent_family, agent) == [
        "Scan/#.# (scan; x#; Build/#d#d) Сканер ٣ K"
    ]
    assert apply(agents.agent_tokens, agent) == [
        ("scan", "10", "2", "x64", "build", "4d2d")
    ]
    assert apply(agents.agent_words, agent) == [("scan", "build", "сканер", "k")]

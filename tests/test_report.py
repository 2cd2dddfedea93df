"""Tests for each report section, using inputs small enough to verify by hand."""

import csv
import io
import math

import pytest

from moatwatch.plans.report import attacks, dataset, queries
from moatwatch.sources.layout import KINDS, MissingColumnsError
from moatwatch.sources.records import Exports
from moatwatch.sources.sinks import write_csv_per_export
from moatwatch.sources.tables import read_events, read_exports
from tests.support import assert_same_rows, rows_of
from tests.tables import (
    EDGE_CASE_TEXTS,
    event,
    datetime_at,
    make_meta_record,
    protector,
    rule,
)

HOUR = 3600
LINUX = "UA/1 (X11; Linux)"
BETA = 'UA/2 "beta", x'


@pytest.fixture
def one_day(data):
    """Create eight synthetic events spanning exactly one day, so each of 24 bins is one hour."""
    rows = [
        (0, "sqli", "high", "192.0.2.1", "Germany", "Chrome", LINUX),
        (HOUR - 1, "sqli", "low", "192.0.2.1", "Germany", "Chrome", LINUX),
        (HOUR, "sqli", "high", "192.0.2.1", "", "Firefox", BETA),
        (12.5 * HOUR, "xss", "medium", "192.0.2.2", "France", "", ""),
        (12.75 * HOUR, "xss", "medium", "", "France", "", ""),
        (23 * HOUR, "scan", "info", "192.0.2.3", "Germany", "Chrome", "UA/3"),
        (6 * HOUR, "scan", "HIGH", "192.0.2.3", "", "Chrome", "UA/3"),
        (24 * HOUR, "scan", "info", "192.0.2.2", "", "", "UA/3"),
    ]
    events = [
        event(*fields, country=country, browser=browser, agent=agent)
        for *fields, country, browser, agent in rows
    ]
    return data(events=events, meta=[make_meta_record(days=1), make_meta_record(2)])


def test_severity_counts_require_exact_match_and_are_zero_for_empty_exports(
    spark, one_day
):
    assert rows_of(queries.severity_counts(spark, one_day)) == [
        (1, 2, 2, 1, 2),
        (2, 0, 0, 0, 0),
    ]


def test_bins_are_start_inclusive_and_last_bin_is_end_inclusive(spark, one_day):
    bin_counts = rows_of(queries.attack_dynamics(spark, one_day))
    assert len(bin_counts) == 96
    assert [(row[1], row[2], row[5]) for row in bin_counts if row[5]] == [
        (0, "high", 1),
        (0, "low", 1),
        (1, "high", 1),
        (12, "medium", 2),
        (23, "info", 2),
    ]
    assert bin_counts[-1][3:5] == (datetime_at(23 * HOUR), datetime_at(24 * HOUR))


def test_single_timestamp_is_centred_in_one_second_timeline(spark, data):
    bin_counts = rows_of(
        queries.attack_dynamics(
            spark, data(events=[event(10)], meta=[make_meta_record(days=0)])
        )
    )
    assert (bin_counts[0][3], bin_counts[-1][4]) == (
        datetime_at(9.5),
        datetime_at(10.5),
    )
    assert [row[1] for row in bin_counts if row[5]] == [12]


def test_others_bucket_appears_only_when_attack_types_exceed_limit(spark, one_day):
    events_df = read_events(spark, one_day)
    top_two = [(1, 1, "scan", 3, "HIGH", False), (1, 2, "sqli", 3, "LOW", False)]
    assert rows_of(attacks.rank_attack_types(events_df, 3)) == [
        *top_two,
        (1, 3, "xss", 2, "MEDIUM", False),
    ]
    assert rows_of(attacks.rank_attack_types(events_df, 2)) == [
        *top_two,
        (1, 3, "Others", 2, "INFO", True),
    ]


def test_others_bucket_ranks_last_and_is_distinct_from_type_named_others(spark, data):
    events_df = read_events(
        spark, data(events=[event(kind=kind) for kind in ["Others", *"abc"]])
    )
    assert rows_of(attacks.rank_attack_types(events_df, 1)) == [
        (1, 1, "Others", 1, "LOW", False),
        (1, 2, "Others", 3, "INFO", True),
    ]


def test_top_shares_include_empty_ips_but_exclude_empty_countries_and_browsers(
    spark, one_day
):
    def collect_shares(query):
        return [row[2:] for row in rows_of(query(spark, one_day))]

    assert collect_shares(queries.top_ip_shares) == [
        ("192.0.2.1", 3, 0.375),
        ("192.0.2.2", 2, 0.25),
        ("192.0.2.3", 2, 0.25),
        ("", 1, 0.125),
    ]
    assert collect_shares(queries.top_country_shares) == [
        ("Germany", 3, 0.6),
        ("France", 2, 0.4),
    ]
    assert collect_shares(queries.top_browser_shares) == [
        ("Chrome", 4, 0.8),
        ("Firefox", 1, 0.2),
    ]


def test_ties_break_by_ascending_value_and_shares_are_relative_to_top_ten(spark, data):
    top_ips_df = queries.top_ip_shares(
        spark, data(events=[event(ip=ip) for ip in "kjihgfedcba"])
    )
    assert [row[2:] for row in rows_of(top_ips_df)] == [
        (ip, 1, 0.1) for ip in "abcdefghij"
    ]


def test_empty_rule_list_is_distinct_from_null(spark, data):
    data_dir = data(
        protectors=[
            protector("sql-guard"),
            protector("sql_guard"),
            protector("idle"),
            protector("off"),
            protector("off", "true"),
        ],
        rules=[
            rule("sql_guard", "z", mode="unknown"),
            rule("sql-guard", "a", mode="custom"),
            rule("idle", "b", "False"),
            rule("off", "c"),
            rule("orphan", "d"),
        ],
    )
    assert rows_of(queries.rules_by_protector(spark, data_dir)) == [
        (1, "idle", True, ()),
        (1, "off", False, None),
        (1, "sql_guard", True, (("z", "Неизвестный режим"), ("a", "custom"))),
    ]


def test_header_dates_use_first_meta_record_and_preserve_utc_offsets(spark, data):
    meta = [
        make_meta_record(
            1,
            start_date="2024-03-04 00:00:00+05:30",
            end_date="2024-03-10 23:00:00-11:00",
        ),
        make_meta_record(1, first_day=7),
        make_meta_record(2, range_days="week"),
        make_meta_record(2),
    ]
    assert rows_of(queries.report_header(spark, data(meta=meta))) == [
        (1, "shop.example", "04.03.2024", "10.03.2024")
    ]


def test_reports_are_overwritten_unless_input_column_is_missing(
    spark, one_day, data, tmp_path
):
    exports = read_exports(spark, one_day)
    dataset.write_reports(exports, str(tmp_path))
    raw_dfs = {kind: exports.raw(kind) for kind in KINDS}
    invalid_exports = Exports.of(
        **{**raw_dfs, "rules": raw_dfs["rules"].drop("rule_mode")}
    )
    with pytest.raises(
        MissingColumnsError, match="rules input lacks the columns rule_mode"
    ):
        dataset.write_reports(invalid_exports, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "reports")).count() == 2

    overwritten_df = dataset.write_reports(
        read_exports(spark, data(meta=[make_meta_record(9)])), str(tmp_path)
    )
    assert rows_of(overwritten_df) == [
        (
            9,
            "shop.example",
            "04.03.2024",
            "11.03.2024",
            0,
            0,
            0,
            0,
            (),
            (),
            (),
            (),
            (),
            (),
        )
    ]


@pytest.mark.parametrize("rows_per_file", [1000, 10])
def test_csv_output_matches_stdlib_csv_writer(spark, data, tmp_path, rows_per_file):
    attacks.write_user_agents(
        read_events(spark, data(events=[event(export_id=2)])), str(tmp_path)
    )
    pairs = sorted(
        (kind, agent) for kind in ("", "#a", "b;") for agent in EDGE_CASE_TEXTS
    )
    events = [event(kind=kind, agent=agent) for kind, agent in reversed(pairs)]
    written_df = write_csv_per_export(
        attacks.count_user_agents(read_events(spark, data(events=events))),
        str(tmp_path),
        "user_agents",
        attacks.USER_AGENT_HEADERS,
        ["attack_type", "user_agent"],
        rows_per_file,
    )

    expected = io.StringIO()
    csv.writer(expected, delimiter=";").writerows((*pair, 1) for pair in pairs)
    header = "EVENT_ID;CLIENT_USERAGENT;count\r\n"
    parts = [
        path.read_bytes().decode()
        for path in sorted(tmp_path.glob("user_agents/*/part-*"))
    ]
    assert len(parts) == math.ceil(len(pairs) / rows_per_file)
    assert all(part.startswith(header) for part in parts)
    assert "".join(part.removeprefix(header) for part in parts) == expected.getvalue()
    assert_same_rows(written_df, [(1, *pair, 1) for pair in pairs])


def test_documents_render_all_sections_and_escape_markup(spark, data):
    # This synthetic attack type would break the Markdown table if left unescaped.
    events = [
        event(0, "<b>|\n[x](y)", "high"),
        *[event(24 * HOUR, severity="high")] * 2,
    ]
    data_dir = data(
        events=events,
        meta=[make_meta_record(days=1), make_meta_record(2)],
        protectors=[protector("sql-guard"), protector("xss", "False")],
        rules=[rule("sql_guard", "scan", mode="monitoring")],
    )
    (_, document), (_, no_events_document) = rows_of(
        queries.report_documents(spark, data_dir)
    )
    assert document.startswith(
        "# Attacks on shop.example\n\n04.03.2024 to 05.03.2024\n"
    )
    assert {
        f"| high | 3 | ▄{'·' * 22}█ |",
        f"| low | 0 | {'·' * 24} |",
        r"| \<b\>\| \[x\](y) | HIGH | 1 |",
        "| 192.0.2.1 | 3 | 100.0% |",
        "| Norland | 3 | 100.0% |",
        "The bars run from 2024-03-04 00:00:00 to 2024-03-05 00:00:00, Europe/Moscow time."
        " Each of the 24 covers 60.00 minutes.",
    } <= set(document.splitlines())
    assert document.endswith("### sql\\_guard: on\n- scan: Мониторинг\n\n### xss: off")
    assert "| high | 0 |  |" in no_events_document


def test_overlapping_exports_produce_same_report_as_single_export(spark, data):
    events = [
        event(
            hour * HOUR,
            f"type {hour % 13}",
            ["low", "high"][hour % 2],
            f"192.0.2.{hour % 17}",
        )
        for hour in range(0, 10 * 24, 3)
    ]
    latest_config = {
        "protectors": [protector("http", export_id=2)],
        "rules": [rule("http", "new", export_id=2)],
    }
    single_export_dir = data(
        events=[{**row, "export_id": 2} for row in events],
        meta=[make_meta_record(2, days=10)],
        **latest_config,
    )
    overlapping_dir = data(
        events=[*events[:52], *({**row, "export_id": 2} for row in events[28:])],
        meta=[
            make_meta_record(1, webapp="old name"),
            make_meta_record(2, first_day=3),
            make_meta_record(3, webapp_id=""),
        ],
        protectors=[protector("xss"), *latest_config["protectors"]],
        rules=[rule("http", "old"), *latest_config["rules"]],
    )
    ((_, *expected),) = rows_of(queries.report_dataset(spark, single_export_dir))
    assert rows_of(queries.application_report(spark, overlapping_dir)) == [
        ("shop", *expected)
    ]


def test_application_report_deduplicates_undated_events(spark, data):
    events = [event(0, severity="high"), event("soon", severity="high")]
    events += [{**row, "export_id": 2} for row in events]
    data_dir = data(
        events=events, meta=[make_meta_record(1), make_meta_record(2, first_day=10_000)]
    )
    (report,) = queries.application_report(spark, data_dir).collect()
    assert (
        report.num_of_high_attacks,
        sum(row.high for row in report.attack_dynamics),
    ) == (2, 1)
    assert len(report.attack_dynamics) == 4 * 10_007

"""Test each query's edge cases on small inputs with hand-computed expected results.

Unlike the rest of the suite, these run with code generation enabled, as in production.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from moatwatch.catalog import QUERIES
from tests.support import assert_same_rows
from tests.tables import (
    event,
    datetime_at,
    make_meta_record,
    protector,
    rule,
    write_data_dir,
)

MINUTE, HOUR, DAY = 60, 3600, 86400
MICROSECOND = 1e-6
IP = "192.0.2.1"

# Maps each query name to its input tables, expected rows and an optional result filter (`only`).
EXAMPLES = {
    "config_audit": dict(
        protectors=[protector("a-b"), protector("a_b", "False"), protector("idle")],
        rules=[rule("a-b", "r"), rule("lost", "r", "true", "custom")],
        expected=[
            ("protectors", 1, "overridden_protector", 1, "a_b"),
            ("protectors", 3, "empty_protector", 1, "idle"),
            ("rules", 1, "shadowed_rule", 1, "a_b"),
            ("rules", 2, "odd_flag", 1, "lost"),
            ("rules", 2, "orphan_rule", 1, "lost"),
            ("rules", 2, "unknown_mode", 1, "lost"),
        ],
    ),
    # Export 2 has no rules. "False" and "true" both parse as disabled, so that is not a change.
    "rule_drift": dict(
        meta=[make_meta_record(1), make_meta_record(2), make_meta_record(3)],
        rules=[
            *(rule("p", name, "False", "count") for name in ("same", "flipped", "old")),
            *(rule("p", name, "True", "count", 3) for name in ("flipped", "new")),
            rule("p", "same", "true", "count", 3),
        ],
        expected=[
            (3, "p", "flipped", "shop", 1, "changed", False, True, "count", "count"),
            (3, "p", "new", "shop", 1, "added", None, True, None, "count"),
            (3, "p", "old", "shop", 1, "removed", False, None, "count", None),
        ],
    ),
    # A setting shared by exactly half of the applications is not a majority.
    "policy_deviations": dict(
        meta=[make_meta_record(n, name) for n, name in enumerate("abcd")],
        rules=[
            *(
                rule("p", "half", mode=mode, export_id=n)
                for n, mode in enumerate("xxyz")
            ),
            *(
                rule("p", "most", mode=mode, export_id=n)
                for n, mode in enumerate("xxxy")
            ),
        ],
        expected=[("d", "p", "most", "Baseline", 3, True, "y", True, "x", 4, 3)],
    ),
    "rule_hits": dict(
        protectors=[protector("p")],
        rules=[rule("p", "scan"), rule("p", "quiet"), rule("p", "scan", "False")],
        events=[event(5), event("soon"), event(1, ip=""), event(9, export_id=2)],
        expected=[
            (1, 1, "p", "scan", 3, 1, datetime_at(5)),
            (2, 1, "p", "quiet", 0, 0, None),
        ],
    ),
    # The first active rule with a matching name determines the action.
    "events_by_action": dict(
        protectors=[protector("p")],
        rules=[
            rule("p", "a", mode="count"),
            rule("p", "a"),
            rule("p", "b"),
            rule("q", "c"),
        ],
        events=[event(0, "a", "high"), event(0, "b"), event(0, "c"), event(0, None)],
        expected=[
            (1, "blocked", 1, 0, 0.25),
            (1, "inactive", 1, 0, 0.25),
            (1, "no_rule", 1, 0, 0.25),
            (1, "passed", 1, 1, 0.25),
        ],
    ),
    # An empty policy name does not fall back to an older export or group applications as peers.
    "protection_gaps": dict(
        meta=[
            *(make_meta_record(n, name) for n, name in enumerate("abc", 1)),
            *(
                make_meta_record(n, name, policy_name="")
                for n, name in enumerate("ad", 4)
            ),
        ],
        protectors=[protector("p", export_id=n) for n in (3, 5)],
        rules=[rule("p", "new", export_id=n) for n in (3, 5)],
        events=[
            event(0, "old" if n == 1 else "new", "high", export_id=n)
            for n in (1, 2, 3, 4)
        ],
        expected=[
            ("a", "new", "", 4, "no_rule", 1, 0, 0),
            ("b", "new", "Baseline", 2, "no_rule", 1, 1, 1),
        ],
    ),
    "protection_regressions": dict(
        meta=[make_meta_record(1), make_meta_record(2)],
        protectors=[protector("p"), protector("p", export_id=2)],
        rules=[
            *(rule("p", name) for name in ("kept", "watched", "gone")),
            rule("p", "kept", mode="block_ip", export_id=2),
            rule("p", "watched", mode="monitoring", export_id=2),
        ],
        events=[event(0, "watched", "high", export_id=2), event(0, "gone")],
        expected=[
            (2, "gone", "shop", 1, "no_rule", 0, 0),
            (2, "watched", "shop", 1, "passed", 1, 1),
        ],
    ),
    # Only IP a is benign for "x": b has no browser; c has a high-severity event with a null type.
    "false_positive_rules": dict(
        protectors=[protector("p")],
        rules=[rule("p", "x"), rule("p", "y"), rule("p", "watched", mode="monitoring")],
        events=[
            *(
                event(0, "x", "high", ip, browser="" if ip == "b" else "Fox")
                for ip in "abc"
            ),
            *(event(0, kind, ip="a") for kind in ("y", "watched")),
            event(0, None, "high", "c", export_id=2),
        ],
        expected=[("", "x", 1, 3, 1, 1 / 3), ("", "y", 2, 1, 0, 0.0)],
    ),
    "fleet_top_lists": dict(
        events=[event(ip="", country=""), event(kind=None, export_id=2)],
        expected=[
            ("attack_type", 1, "scan", 1, 1, 1.0, 0.5),
            ("country", 1, "Norland", 1, 1, 1.0, 0.5),
            ("ip", 1, "", 1, 1, 0.5, 0.5),
            ("ip", 2, IP, 1, 1, 0.5, 0.5),
        ],
    ),
    # Event counts are additive across rollup levels; distinct attacker counts are not.
    "fleet_severity_rollup": dict(
        meta=[make_meta_record()],
        events=[event(severity="high"), event(severity="HIGH", export_id=2)],
        expected=[
            ("application", "", "", 1, 0, 0, 0, 0, 1),
            ("application", "Baseline", "shop", 1, 1, 0, 0, 0, 1),
            ("policy", "", None, 1, 0, 0, 0, 0, 1),
            ("policy", "Baseline", None, 1, 1, 0, 0, 0, 1),
            ("total", None, None, 2, 1, 0, 0, 0, 1),
        ],
    ),
    "country_attack_mix": dict(
        events=[
            event(0, kind, country=country)
            for kind, country in zip("aabba", [*"NNN ", ""])
        ],
        expected=[
            (" ", "b", 1, 1.0, 2.0),
            ("N", "a", 2, 2 / 3, 4 / 3),
            ("N", "b", 1, 1 / 3, 2 / 3),
        ],
    ),
    "top_agent_families": dict(
        events=[
            event(agent=agent)
            for agent in ("s/10.2", "s/10.2", "s/9.0", "S/1.1", "", None)
        ],
        expected=[
            ("scan", 1, "s/#.#", 3, 2),
            ("scan", 2, "", 1, 1),
            ("scan", 3, "S/#.#", 1, 1),
        ],
    ),
    # Moscow was UTC+4 in 2013.
    "weekly_heatmap": dict(
        events=[
            event(0),
            event(HOUR - MICROSECOND),
            event(-MICROSECOND),
            event("2013-01-01T00:00:00Z"),
        ],
        only="num_of_events > 0",
        expected=[
            ("low", 1, 0, 2, 0.5),
            ("low", 2, 4, 1, 0.25),
            ("low", 7, 23, 1, 0.25),
        ],
    ),
    # Mean and standard deviation are both 15, so 60 events equal the threshold and 61 exceed it.
    "attack_spikes": dict(
        meta=[make_meta_record(60, "at"), make_meta_record(61, "beyond")],
        events=[
            event(hour * HOUR, export_id=peak_count)
            for peak_count in (60, 61)
            for hour in [*range(12)] * 30 + [24] * peak_count
        ],
        expected=[("beyond", datetime_at(DAY), 61, 15.0, 15.0)],
    ),
    "period_over_period": dict(
        meta=[
            make_meta_record(1),
            make_meta_record(2),
            make_meta_record(3, first_day=7),
            make_meta_record(4, first_day=15),
        ],
        events=[event(ip=ip, export_id=n) for n, ip in zip([2, 2, 3, 3, 3], "abbcd")],
        expected=[
            (1, "shop", 0, *[None] * 6),
            (2, "shop", 2, *[None] * 6),
            (3, "shop", 3, 2, 2, 0.5, 2, 1, 1),
            (4, "shop", 0, *[None] * 6),
        ],
    ),
    # The period start is inclusive and the end is exclusive.
    "event_quality_profile": dict(
        meta=[make_meta_record()],
        events=[
            event(0),
            event(0),
            event(7 * DAY),
            event(5, ip=""),
            event("soon", severity="LOW"),
        ],
        expected=[(1, 5, 1, 1, 1, 1, 1, 0, 5, 1)],
    ),
    "export_coverage": dict(
        meta=[
            make_meta_record(n, first_day=day) for n, day in enumerate([0, 7, 12, 20])
        ],
        expected=[
            ("shop", datetime_at(0), datetime_at(12 * DAY), 1, "covered"),
            ("shop", datetime_at(12 * DAY), datetime_at(14 * DAY), 2, "overlap"),
            ("shop", datetime_at(14 * DAY), datetime_at(19 * DAY), 1, "covered"),
            ("shop", datetime_at(19 * DAY), datetime_at(20 * DAY), 0, "gap"),
            ("shop", datetime_at(20 * DAY), datetime_at(27 * DAY), 1, "covered"),
        ],
    ),
    # An inactivity gap of exactly 30 minutes does not end the session.
    "attacker_sessions": dict(
        events=[
            event(30 * MINUTE, "b", "high"),
            event(0, None),
            event(0),
            event(HOUR + MICROSECOND),
        ],
        expected=[
            (1, IP, datetime_at(0), datetime_at(30 * MINUTE), 3, 1, 2, None),
            (
                1,
                IP,
                datetime_at(HOUR + MICROSECOND),
                datetime_at(HOUR + MICROSECOND),
                1,
                0,
                1,
                "scan",
            ),
        ],
    ),
    # An event exactly 60 seconds earlier falls outside the sliding window.
    "attacker_peak_rates": dict(
        events=[
            event(0, ip="a"),
            event(60, ip="a"),
            event(MICROSECOND, ip="b"),
            event(60, ip="b"),
        ],
        expected=[("a", 2, 1, datetime_at(0)), ("b", 2, 2, datetime_at(60))],
    ),
    "severity_escalation": dict(
        events=[
            event(1),
            *(event(ts, kind, "high") for ts, kind in zip([0, 1, 3.5, 3.5], "abdc")),
        ],
        expected=[(1, IP, datetime_at(1), datetime_at(3.5), "d", 2.5, 2)],
    ),
    "attack_type_transitions": dict(
        events=[
            event(0, "a"),
            event(0, "a"),
            event(30 * MINUTE, "b"),
            event(HOUR + MICROSECOND, "c"),
        ],
        expected=[("a", "a", 1, 1, 0.5), ("a", "b", 1, 1, 0.5)],
    ),
    # An IP stays in the rolling count for six days after it was last seen.
    "daily_attacker_turnover": dict(
        events=[
            event(0, ip="a"),
            event(7 * DAY - MICROSECOND, ip="b"),
            event(7 * DAY, ip="b"),
        ],
        expected=[
            (date(2024, 3, 4), 1, 1, 0, 1),
            (date(2024, 3, 10), 1, 1, 0, 2),
            (date(2024, 3, 11), 1, 0, 1, 1),
        ],
    ),
    "attacker_concentration": dict(
        events=[event(ip=ip) for ip in [*"cbac", ""]],
        expected=[("a", 2, 1, 0.75), ("b", 3, 1, 1.0), ("c", 1, 2, 0.5)],
    ),
    # An IP that hits 20 applications is included; one that hits 21 is excluded as a mass scanner.
    "shared_attackers": dict(
        meta=[make_meta_record(n, f"app {n}") for n in range(21)],
        events=[
            event(ip=ip, export_id=n)
            for ip, app_count in zip("abcde", [1, 2, 3, 20, 21])
            for n in range(app_count)
        ],
        expected=[("app 0", "app 1", 3, 0.75)],
    ),
    "subnet_rollup": dict(
        events=[
            event(ip=ip)
            for ip in (IP, "192.0.2.255", "192.0.2.01", "A::1", "a:0:0::0001")
        ],
        expected=[
            ("000a:0000:0000:0000::/64", 6, 2, 0, 1, 1),
            ("192.0.2.0/24", 4, 2, 0, 2, 1),
        ],
    ),
    # Two of 2000 events exactly meet the 0.1% threshold.
    "blocklist_prefixes": dict(
        events=[
            event(ip=ip)
            for ip in [*[IP] * 1997, "192.0.2.0", "192.0.2.7", "203.0.113.1"]
        ],
        expected=[("192.0.2.0", 29, 2, 1999), (IP, 32, 1997, 1997)],
    ),
    # A user agent shared by 10 IPs counts as rare; one shared by 11 does not.
    "attack_campaigns": dict(
        events=[
            event(ip=ip, agent=ips)
            for ips in ("abcdefghij", "jklmnopqrst")
            for ip in ips
        ],
        expected=[(ip, "a", 10, 11) for ip in "abcdefghij"],
    ),
    # An IP with 20 high-severity events is a source node; one with 19 is not.
    "suspect_hops": dict(
        events=[
            *(event(severity="high", ip=ip, agent="") for ip in "ae" * 20 + "c" * 19),
            *(
                event(ip=ip, agent=pair)
                for pair in ("ab", "bc", "cd", "de", "xy")
                for ip in pair
            ),
        ],
        expected=[
            ("a", 0, "a"),
            ("b", 1, "a"),
            ("c", 2, "a"),
            ("d", 1, "e"),
            ("e", 0, "e"),
        ],
    ),
    # The application's score converges to 18/37; each iteration multiplies the error by -0.85.
    "attacker_threat_rank": dict(
        meta=[make_meta_record()],
        events=[event(ip=ip) for ip in "aab"],
        expected=[
            ("address", "a", 1, 19 / 74 + 17 / 222 * 0.85**10),
            ("address", "b", 1, 19 / 74 + 17 / 222 * 0.85**10),
            ("application", "shop", 2, 18 / 37 - 17 / 111 * 0.85**10),
        ],
    ),
    # Five of 500 baskets exactly meet the minimum support; four do not.
    "frequent_attack_sets": dict(
        events=[
            event(0, kind, ip=str(n))
            for n, basket in enumerate(["abc"] * 4 + ["abb"] + ["a"] * 495)
            for kind in basket
        ],
        expected=[(("a", "b"), 2, 5, 0.01)],
    ),
    # Export 4 is deduplicated against export 1; identical events within export 1 are kept.
    "scanner_sweeps": dict(
        meta=[make_meta_record(n, name) for n, name in enumerate("abca", 1)],
        events=[
            *(event(0, severity="high", export_id=n) for n in (1, 1, 4, 4)),
            *(
                event(ts, export_id=n)
                for n, ts in ((2, HOUR / 2), (3, HOUR), (2, 2 * HOUR))
            ),
        ],
        expected=[(IP, datetime_at(0), datetime_at(HOUR), 3, 4, 2)],
    ),
    # Four requests exported twice deduplicate to four. Six identical requests are all kept if they
    # are in one export, or split three each across two exports with no application name.
    "rate_limit_impact": dict(
        meta=[make_meta_record(1), make_meta_record(2)],
        events=[
            *(event(ts, ip="a", export_id=n) for n in (1, 2) for ts in range(4)),
            *[event(ip="b")] * 6,
            *[event(ip="c", export_id=3), event(ip="c", export_id=4)] * 3,
        ],
        only="rate_limit <= 10",
        expected=[(5, 2, 2, 0.125), (10, 0, 0, 0.0)],
    ),
    # A ban excludes its triggering event and includes its end time. Export 2 is deduplicated.
    "auto_ban_impact": dict(
        meta=[make_meta_record(1), make_meta_record(2)],
        events=[
            event(ts, severity="low" if ts else "high", export_id=n)
            for n in (1, 2)
            for ts in (0, 60, 60, 60 + MICROSECOND)
        ],
        only="ban_minutes <= 10",
        expected=[(1, 2, 0, 1, 0.5), (10, 3, 0, 1, 0.75)],
    ),
    # Two of 1000 events exactly meet the 1/500 heavy-hitter threshold.
    "approx_heavy_agents": dict(
        events=[event(agent=agent) for agent in ["", "", None, *map(str, range(998))]],
        expected=[("scan", "", 2, 1000)],
    ),
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory, request):
    """Run the selected examples concurrently, since each uses only one core."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str, expected: list, only: str = "true", **tables):
        session = spark.newSession()
        session.conf.set("spark.sql.codegen.wholeStage", "true")
        session.conf.set("spark.sql.codegen.factoryMode", "FALLBACK")
        (base_dir / name).mkdir()
        return (
            QUERIES[name](session, write_data_dir(base_dir / name, **tables))
            .where(only)
            .toArrow()
        )

    selected = (
        test for test in request.session.items if test.function is test_worked_example
    )
    query_names = [test.callspec.params["name"] for test in selected]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, **EXAMPLES[name])
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(runs, name):
    assert_same_rows(runs[name].result(), EXAMPLES[name]["expected"])

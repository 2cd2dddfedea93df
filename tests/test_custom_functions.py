"""Test pattern matching, the mergeable aggregate and typed extra fields against plain Python."""

import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, timestamp_micros, to_json

from moatwatch.functions.variants import get_variant_field, get_variant_type, typed_cell
from moatwatch.operators.aggregates import DecayingSum
from moatwatch.operators.patterns import match_pattern
from moatwatch.operators.sequences import OrderedGroups
from moatwatch.plans.ingest import queries
from moatwatch.session import session_settings
from moatwatch.workspace import stage
from tests.support import assert_matches_definition, assert_same_rows, rows_of
from tests.tables import as_csv, event

SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
VARIANT_PUSHDOWN_SETTINGS = {
    "spark.sql.codegen.factoryMode": "FALLBACK",
    "spark.sql.variant.pushVariantIntoScan": "true",
}


def _expected_matches(
    events: list[tuple], steps: list[str], within: int
) -> list[tuple]:
    chains_by_key, matches = defaultdict(dict), {}
    for key, ts, seq, letter in sorted(events):
        chains = chains_by_key[key]
        for step in reversed(range(len(steps))):
            if letter and letter in steps[step] and (step == 0 or step - 1 in chains):
                chains[step] = [*chains.get(step - 1, []), (ts, seq)]
        if (chain := chains.pop(len(steps) - 1, None)) and ts - chain[0][0] <= within:
            matches.setdefault(chain[0], (key, [seq for _, seq in chain]))
    return list(matches.values())


@pytest.mark.parametrize(
    ("steps", "within", "piece_rows"),
    [
        (["a", "b", "c"], 9, 3),
        (["ab", "z", "bc", "b", "a"], 400, 100),
        (["z", "a"], 10**6, 10**6),
    ],
)
def test_patterns_match_across_chunks_and_batches(
    spark, monkeypatch, steps, within, piece_rows
):
    monkeypatch.setattr("moatwatch.operators.sequences.ROWS_PER_PIECE", piece_rows)
    rng = random.Random(9)
    keys = ["hot"] * 30 + list("abcdefghijklmnopqrst")
    letters = [*"abcd" * 15, "z", None]
    events = [
        (rng.choice(keys), rng.randrange(-900, 900), seq, rng.choice(letters))
        for seq in range(-50, 3000)
    ]
    df = spark.createDataFrame(events, "ip string, ts long, seq long, letter string")
    df = stage(df.withColumn("ts", timestamp_micros("ts")))
    expected = _expected_matches(events, steps, within)
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        matches = match_pattern(
            df, "ip", [col("letter").isin(*step) for step in steps], within
        )
        assert_same_rows(matches["ip", "steps.seq"], expected)
    chunk_sizes = (
        OrderedGroups(df, ["ip"], ["ts", "seq"]).with_piece().groupBy("piece").count()
    )
    assert (
        len(expected) > 30
        and chunk_sizes.agg(F.max("count")).first()[0] < 10 * piece_rows
    )


def test_decaying_sum_is_bit_identical_regardless_of_partitioning(spark):
    rng = random.Random(4)
    aggregator = DecayingSum(1000)
    keys = ["hot"] * 20 + [None, *"abcdefghijklmnopqrstuvwxyz"]
    rows = [
        (rng.choice(keys), int(rng.gauss(0, 60_000)), rng.randrange(9))
        for _ in range(4000)
    ]
    df = stage(spark.createDataFrame(rows, "key string, at long, weight int"))
    inputs = col("at"), col("weight")
    result = rows_of(aggregator.per_key(df.coalesce(1), "key", *inputs))

    def compute_expected(key: str | None) -> tuple:
        max_ts = max(ts for k, ts, _ in rows if k == key)
        terms = (
            weight * 0.5 ** ((max_ts - ts) / 1000) for k, ts, weight in rows if k == key
        )
        return max_ts, pytest.approx(math.fsum(terms), rel=1e-6)

    assert dict(result) == {key: compute_expected(key) for key in keys}
    assert aggregator.partial_states(df.coalesce(1), "key", *inputs).count() == len(
        set(keys)
    )
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        assert rows_of(aggregator.per_key(df.repartition(7), "key", *inputs)) == result

    def stage_states(predicate: str):
        partial_df = aggregator.partial_states(df.where(predicate), "key", *inputs)
        return stage(aggregator.merge_states(partial_df, "key"))

    merged_df = stage(
        aggregator.merge_states(
            stage_states("at >= 0").union(stage_states("at < 0")), "key"
        )
    )
    assert rows_of(merged_df.select("key", aggregator.result())) == result
    assert merged_df.agg(F.max(size("state.sums"))).first()[0] <= 128


def test_infers_variant_type_from_cell_text(spark):
    def make_request_target(path: str, query: str, **parameters: str) -> tuple:
        return "object", {"path": path, "query": query, "parameters": parameters}

    # Synthetic values, including strings that resemble other types.
    texts = [
        "007",
        "+1",
        "1e3",
        "9" * 19,
        "12\n",
        "TRUE",
        "null",
        " ",
        "{a}",
        "[1] [2]",
        "/a b",
    ]
    cases = {
        **{
            text: ("string", text) for text in [*texts, '{"a":1,"a":2}', '{}],{"b":[]}']
        },
        **dict.fromkeys([None, ""], ("null", None)),
        "-403": ("integer", -403),
        "0.25": ("decimal", 0.25),
        "False": ("boolean", False),
        '[1, "é"]': ("array", [1, "é"]),
        '{"geo": {"asn": 64496}}': ("object", {"geo": {"asn": 64496}}),
        "/": make_request_target("/", ""),
        '/x?a=1&flag&b="=?&a=2&aa=': make_request_target(
            "/x", 'a=1&flag&b="=?&a=2&aa=', a="2", b='"=?', aa=""
        ),
    }
    raw_df = spark.createDataFrame(list(enumerate(cases)), "id int, text string")
    typed_df = stage(raw_df.select("id", typed_cell(col("text")).alias("value")))
    actual = rows_of(
        typed_df.select("id", get_variant_type(typed_df.value), to_json("value"))
    )
    assert [(dtype, json.loads(text or "null")) for _, dtype, text in actual] == list(
        cases.values()
    )
    asn_df = (
        typed_df.select(get_variant_field(typed_df.value, "geo", "asn", as_type="int"))
        .toDF("n")
        .dropna()
    )
    assert rows_of(asn_df) == [(64496,)]


def test_extra_fields_handle_schema_drift(spark, data, capsys):
    header, record = as_csv("events", [event()]).splitlines()
    # Synthetic extra columns for three firewall versions.
    versions = [
        ("STATUS,NODE", ["403,edge", "403,", "200"]),
        (
            "REQUEST_PATH,STATUS,SCORE",
            ["/a?id=1&id=2,403,0.50", "/a?q=&id=2,blocked,0.5"],
        ),
        ("TLS,REQUEST_PATH,NODE", ["True,/a,edge", "true,no path,edge"]),
    ]
    files = [
        {
            "file_id": version,
            "export_id": version,
            "file_name": "events.csv",
            "csv_text": "\n".join(
                [f"{header},{columns}", *(f"{record},{row}" for row in rows)]
            ),
        }
        for version, (columns, rows) in enumerate(versions, 1)
    ]
    data_dir = data(files=files)
    fields = queries.event_extra_fields(spark, data_dir).toArrow()
    assert_matches_definition(fields, queries.event_extra_fields, data_dir)
    assert [row for row in rows_of(fields) if row[0][-1] in ("STATUS", "id")] == [
        (("REQUEST_PATH", "parameters", "id"), "string", 2, 1, 2, 2),
        (("STATUS",), "integer", 4, 2, 1, 2),
        (("STATUS",), "string", 1, 1, 2, 2),
    ]
    with session_settings(spark, VARIANT_PUSHDOWN_SETTINGS):
        paths_df = queries.attacked_paths(spark, data_dir)
        paths_df.explain()
        assert_matches_definition(paths_df, queries.attacked_paths, data_dir)
    assert "variant_get" not in capsys.readouterr().out

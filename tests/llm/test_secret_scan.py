"""Test the secret scan against brute-force regex matching. All credentials are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moatwatch.llm import frames
from moatwatch.llm.secret_scan import RULES, SecretRule, find_secrets, mark_secrets
from moatwatch.llm.trigram_index import build_trigram_index, search_postings
from moatwatch.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.corpus import make_dataframe, with_edge_case_rows
from tests.support import assert_same_rows, rows_of

# Fake credentials of every kind, plus near misses.
TEXTS_WITH_SECRETS = [
    "😀é PassWord\" = 'made/up+value==' and API_KEY:madeup01 apikey=madeup02 passwd=seven77",
    "token=secret:swallowed1 then secret:standing1",
    "to\N{KELVIN SIGN}en=notascii1 \N{LATIN SMALL LETTER LONG S}ecret=notascii2 token\t=tabbed123",
    f"token = \"{'0a' * 20}\" {'f' * 31} {'F' * 32} x{'e' * 32}x",
    f"AKIA{'X' * 11} AKIAAKIA{'7' * 8} akia{'X' * 12} AKIA{'1' * 32}",
    "-----BEGIN MADE UP PRIVATE KEY-----\nbWFkZSB1cA==\r\n-----END MADE UP PRIVATE KEY-----",
    f"Bearer eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9} at ftp://nobody:madeup@host.test/",
    f"ghp_{'x' * 36} xoxb-{'0' * 10} AIza{'x' * 35} sk_live_{'x' * 16} ghx_{'x' * 36}",
    "a broken toke with all trigrams",
]


def _expected_spans(text: str | None, rules=RULES) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def _matches_query(text: str, query) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    results = (_matches_query(text, subquery) for subquery in query.parts)
    return all(results) if isinstance(query, AllOf) else any(results)


def test_finds_all_secret_kinds_at_correct_offsets(spark, writer, as_if_large):
    long_text = (
        f"{'😀x' * 32_767}token=straddles1 {writer.text(30_000)} "
        + f"{'ab' * 16} " * 3000
    )
    rows = with_edge_case_rows(
        [
            *TEXTS_WITH_SECRETS,
            "\n".join(TEXTS_WITH_SECRETS),
            long_text,
            writer.text(500),
        ]
    )
    expected = [(*row, _expected_spans(row[1])) for row in rows]
    assert {span[0] for row in expected for span in row[2]} == {
        rule.kind for rule in RULES
    }
    assert_same_rows(mark_secrets(make_dataframe(spark, rows)), expected)


def test_rejected_match_suppresses_overlaps_and_ties_use_rule_order(spark):
    rules = [RULES[0], *map(SecretRule, "zax", ["secret", "secret:?", "x*"])]
    (row,) = mark_secrets(
        make_dataframe(spark, [(1, "token=secret:xxxxxxxx")]), rules=rules
    ).collect()
    assert row.secrets == [("z", 6, 12), ("a", 6, 13), ("x", 13, 21)]


def test_stored_index_contains_all_trigrams_and_selects_candidates(spark, monkeypatch):
    monkeypatch.setattr("moatwatch.llm.trigram_index.STRETCH_CHARACTERS", 7)
    rows = with_edge_case_rows(TEXTS_WITH_SECRETS)
    documents = make_dataframe(spark, rows)
    postings = frames.stage(build_trigram_index(documents))
    trigrams_df = postings.where("doc_order = 0").select("trigram").distinct()
    expected_trigrams = {
        trigram.lower()
        for trigram in re.findall(r"(?=([\x00-\x7f]{3}))", TEXTS_WITH_SECRETS[0])
    }
    assert {row.trigram for row in trigrams_df.collect()} == expected_trigrams

    candidates = search_postings(postings, {5: build_trigram_query("secret|token")})
    assert {row.doc_order for row in candidates.collect()} == {1, 2, 3, 8}

    # A document missing from the index is scanned only by the rule that has no trigrams.
    result = find_secrets(documents, postings=postings.where("doc_order <> 3"))
    expected = [
        (row[0], *span) for row in set(rows) for span in _expected_spans(row[1])
    ]
    expected = [span for span in expected if span[0] != 3 or span[1] == "hex"]
    assert_same_rows(result["doc_id", "kind", "start", "end"], expected)


@pytest.mark.parametrize("pattern", [r"\p{Upper}{4}X", r"AKIAX"])
def test_handles_all_unindexed_or_all_indexed_rules(spark, pattern):
    result = find_secrets(
        make_dataframe(spark, enumerate(TEXTS_WITH_SECRETS[3:5])),
        [SecretRule("own", f"^{pattern}")],
    )
    assert rows_of(result["doc_id", "start", "end"]) == [(1, 0, 5)]


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch, capsys):
    def explain_and_stage(df):
        df.explain()
        return frames.stage(df)

    monkeypatch.setattr("moatwatch.llm.secret_scan.stage", explain_and_stage)
    mark_secrets(make_dataframe(spark, enumerate(TEXTS_WITH_SECRETS))).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 3 and not re.search(
        "Python|Arrow|Pandas", plans
    )


def test_builds_trigram_query_from_pattern():
    def make_query(query_type, *subqueries):
        return query_type(frozenset(subqueries))

    assert build_trigram_query("AKIA[A-Z0-9]+") == make_query(AllOf, "aki", "kia")
    assert build_trigram_query("abc.*(def|gh[ij])") == make_query(
        AllOf, "abc", make_query(AnyOf, "def", "ghi", "ghj")
    )
    assert build_trigram_query("ab(cd)+") == make_query(AllOf, "abc", "bcd")
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    [
        "ab",
        "abc|d",
        "(abc)?",
        "ééé",
        r"\Qabc\E",
        "[a[b]]cd",
        r"\0101bc",
        "(?x)a b c",
        "(?iu)sss",
    ],
)
def test_pattern_without_required_trigrams_yields_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "B", "cd", "abc", "é", ".", "[ab]", "[a-z]", "[^a]", r"\d"]),
    lambda children: st.lists(children, min_size=2, max_size=4).map("".join)
    | st.builds("({}|{})".format, children, children)
    | st.builds(
        "({}){}".format,
        children,
        st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}"]),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(REGEX_STRATEGY, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert _matches_query(text, build_trigram_query(pattern))

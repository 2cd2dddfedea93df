"""Test the Hamming and containment searches against brute-force pairwise comparison."""

import re

import pytest
from pyspark.sql.functions import col, lit

from moatwatch.llm import decontamination
from moatwatch.llm.decontamination import find_contained_items, flag_contaminated
from moatwatch.llm.hamming_search import find_nearest_codes, sign_bits
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    shingles,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, rows_of

CODES = "id long, code binary"
ITEMS = "item_id long, text string"
MAX_CODE_LENGTH = 5000


def _brute_force_knn(rows, queries, k):
    rows, queries = (
        {
            (row[0], int.from_bytes(row[1].ljust(MAX_CODE_LENGTH, b"\0")))
            for row in table
            if None not in row
        }
        for table in (rows, queries)
    )
    return [
        (query_id, rank, neighbour_id, distance)
        for query_id, query_code in queries
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                ((query_code ^ code).bit_count(), neighbour_id)
                for neighbour_id, code in rows
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(("length", "cell_size"), [(3, 40), (9, 100_000)])
def test_knn_is_exact_with_ties_and_duplicates(spark, writer, length, cell_size):
    codes = [writer.randbytes(length) for _ in range(300)]
    codes += [codes[0]] * 200 + [
        codes[1][:-1] + writer.randbytes(1) for _ in range(150)
    ]
    rows = [*enumerate([*codes, b"", b"\x01", None]), (None, codes[2]), (3, codes[3])]
    queries = [*rows[::25], *rows[-5:], (-1, writer.randbytes(length))]
    codes_df = make_dataframe(spark, rows, CODES).withColumn("cell", lit("extra"))
    result = find_nearest_codes(
        codes_df, make_dataframe(spark, queries, CODES), 7, cell_size
    )
    assert_same_rows(result, _brute_force_knn(rows, queries, 7))


def test_oversized_codes_are_compared_without_truncation(spark, writer):
    codes = [writer.randbytes(2) for _ in range(20)]
    tail = writer.randbytes(MAX_CODE_LENGTH - 3)
    codes += [
        codes[0] + suffix
        for suffix in (tail, tail + b"\x03", b"\0", b"\x10", b"\x10\0\0")
    ]
    rows = [*enumerate([*codes, codes[1] + tail]), (0, codes[0] + b"\0\0")]
    result = find_nearest_codes(
        make_dataframe(spark, rows, CODES), make_dataframe(spark, rows, CODES), 4
    )
    assert_same_rows(result, _brute_force_knn(rows, rows, 4))


@pytest.mark.parametrize("rows", [[], [(1, b"\x00"), (2, b"\xff")]])
def test_knn_returns_all_rows_when_fewer_than_k(spark, rows):
    queries = [(9, b"\x00")]
    result = find_nearest_codes(
        make_dataframe(spark, rows, CODES), make_dataframe(spark, queries, CODES), 5
    )
    assert_same_rows(result, _brute_force_knn(rows, queries, 5))


def test_sign_bits(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 0.5, 0.5, 0.5, 2.0], [], None]
    vectors_df = make_dataframe(
        spark, enumerate(vectors), "id long, vector array<float>"
    )
    assert rows_of(vectors_df.select("id", sign_bits(col("vector")))) == [
        (0, bytes([0b10000111, 0b10000000])),
        (1, b""),
        (2, None),
    ]


def test_finds_contained_items_across_item_and_document_sizes(
    spark, writer, as_if_large
):
    texts = [
        writer.text(size) for size in (2, 3, 4, 5, 6, 9, 14, 20, 35, 36, 60, 150, 700)
    ]
    items = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (4, texts[4]), (None, texts[5])]
    doc_texts = [f"{writer.text(30_000)} {texts[6]}", " ".join(texts)]
    for text in texts:
        words = text.split()
        half = len(words) // 2
        doc_texts += [
            text,
            f"{writer.text(200)}\n{', '.join(words).replace('a', 'A')}. {writer.text(50)}",
            f"{writer.text(90)} {writer.edited(text, 1)}",
            " ".join([*words[:half], *writer.words(300), *words[half:]]),
            " ".join([*writer.words(20), *words[:-2]]),
        ]
    rows = with_edge_case_rows(doc_texts)

    def tokenize(text):
        return re.findall(r"[一-鿿]|[^\W_]+", (text or "").replace("İ", "i").lower())

    expected = []
    for doc_id, doc_text in set(rows):
        doc_shingles = {
            width: shingles(tokenize(doc_text), width) for width in (3, 4, 5, 13)
        }
        for item_id, item in set(items):
            if (size := len(tokenize(item))) >= 3:
                item_shingles = shingles(tokenize(item))
                containment = len(item_shingles & doc_shingles[min(size, 5)]) / len(
                    item_shingles
                )
                if containment >= 0.8 or (
                    size >= 13 and shingles(tokenize(item), 13) & doc_shingles[13]
                ):
                    expected.append((doc_id, item_id, containment))
    assert {0.8, 1.0} < {row[2] for row in expected}
    with pytest.warns(
        UserWarning, match="12 benchmark items have too few words .* item 0"
    ):
        result = find_contained_items(
            make_dataframe(spark, rows), make_dataframe(spark, items, ITEMS)
        )
    assert_same_rows(result["doc_id", "item_id", "containment"], expected)


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contaminated(
        make_dataframe(spark, [(1, "a b c d e")]), make_dataframe(spark, [], ITEMS)
    )
    assert rows_of(flagged_df) == [(1, "a b c d e", False, 0, None, None, None)]


def test_finds_long_verbatim_excerpt_below_containment_threshold(spark, writer):
    item = writer.words(48)
    excerpts = [item[10:], item[20:33], item[20:32], [*item[:12], "gap", *item[12:24]]]
    rows = enumerate(
        " ".join([*writer.words(99), *excerpt, *writer.words(99)])
        for excerpt in excerpts
    )
    result = find_contained_items(
        make_dataframe(spark, rows), make_dataframe(spark, [(1, " ".join(item))], ITEMS)
    )
    assert_same_rows(result["doc_id", "containment"], [(0, 34 / 44), (1, 9 / 44)])
    assert rows_of(result.select("rule")) == [("run",)] * 2


def test_finds_items_in_cjk_text_without_spaces(spark, writer):
    def make_cjk_text(size: int) -> str:
        return "".join(chr(0x4E00 + writer.randrange(3000)) for _ in range(size))

    short_item = f"{make_cjk_text(6)}です"
    long_item = make_cjk_text(90)
    rows = enumerate(
        make_cjk_text(500) + excerpt + make_cjk_text(9)
        for excerpt in (short_item, long_item[:26], long_item[:25])
    )
    result = find_contained_items(
        make_dataframe(spark, rows),
        make_dataframe(spark, enumerate([short_item, long_item]), ITEMS),
    )
    assert rows_of(result["doc_id", "item_id", "rule"]) == [
        (0, 0, "containment"),
        (1, 1, "run"),
    ]


def test_common_prefix_produces_no_matches_or_candidate_pairs(
    spark, writer, monkeypatch
):
    prefix = writer.text(30)
    items = [f"{prefix} {writer.text(14)}" for _ in range(200)]
    texts = [f"{writer.text(40)} {prefix} {writer.text(40)}" for _ in range(300)]
    texts += [
        items[0],
        *(
            " ".join(items[n].split()[:-num_dropped])
            for n, num_dropped in [(1, 8), (2, 9)]
        ),
    ]
    candidate_counts = []

    def lookup_spy(df, table, *args, lookup=decontamination.lookup):
        joined_df = lookup(df, table, *args)
        if {"doc_order", "hash"} < set(joined_df.columns):
            candidate_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    documents = make_dataframe(spark, enumerate(texts))
    benchmark = make_dataframe(spark, enumerate(items), ITEMS)
    containment_matches = [(300, 0, "containment"), (301, 1, "containment")]
    for min_run, run_matches in ((13, [(302, 2, "run")]), (99, [])):
        result = find_contained_items(documents, benchmark, min_run=min_run)
        assert (
            rows_of(result["doc_id", "item_id", "rule"])
            == containment_matches + run_matches
        )
    assert max(candidate_counts) < len(texts) + len(items)

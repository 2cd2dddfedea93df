"""Test phrase counts and collocations against a brute-force Python reference implementation."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, length, lit, spark_partition_id

from moatwatch.llm.collocations import find_collocations
from moatwatch.llm.phrase_counts import count_phrases
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe
from tests.support import assert_same_rows, rows_of

LABELLED_TEXT_SCHEMA = "lang string, text string"


def _expected_counts(rows, max_words: int = 5) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0a-\x0d]", lowercased):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def _expected_collocations(
    rows, min_count: int, percent: int, top_n: int
) -> list[tuple]:
    counts, ranked = _expected_counts(rows), []
    for lang in {lang for lang, _ in counts}:
        lang_counts = {
            words: count for (label, words), count in counts.items() if label == lang
        }
        candidates = {
            f" {' '.join(w)} ": w
            for w in lang_counts
            if len(w) > 1 and lang_counts[w] >= min_count
        }
        collocations = []
        for text, words in candidates.items():
            superphrase_counts = (
                lang_counts[w]
                for other, w in candidates.items()
                if text in other and text != other
            )
            if all(
                100 * count < percent * lang_counts[words]
                for count in superphrase_counts
            ):
                splits = [
                    (k, lang_counts[words[:k]], lang_counts[words[k:]])
                    for k in range(1, len(words))
                ]
                numerator = 1000 * lang_counts[words] * lang_counts[()]
                score, _, *split_counts = min(
                    (numerator // (a * b), k, a, b) for k, a, b in splits
                )
                collocations.append(
                    (
                        text[1:-1],
                        lang_counts[words],
                        *split_counts,
                        lang_counts[()],
                        score,
                    )
                )
        collocations.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [
            (lang, rank, *row) for rank, row in enumerate(collocations[:top_n], 1)
        ]
    return ranked


@pytest.fixture
def rows(writer):
    words = ["the"] * 8 + [
        "The",
        "of",
        "OF",
        "É",
        "é",
        "～",
        "😀",
        "a\u00a0b",
        "x\0",
        "x",
        "-",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        "\n",
        "\v",
        "\f",
        "\r",
        " ?! ",
        ";",
        ":",
    ]

    def make_text(size: int) -> str:
        sampled_words = (writer.choice([*words, writer.text(1)]) for _ in range(size))
        return "".join(word + writer.choice(separators) for word in sampled_words)

    rows = [
        (writer.choice(["en", "en", "", "und", None]), make_text(80)) for _ in range(60)
    ]
    rows += [("en", "all rights reserved by the owner. la la la la la la")] * 6
    rows += [
        ("en", "rights reserved"),
        ("long", make_text(30_000)),
        ("few", "one"),
        ("none", "."),
    ]
    return rows + [("odd", text) for text in EDGE_CASE_TEXTS] * 5


@pytest.mark.parametrize(
    ("max_words", "min_count", "sample_one_in"), [(5, 5, 1024), (5, 12, 3), (2, 1, 1)]
)
def test_counts_are_exact_regardless_of_hot_prefixes(
    spark, rows, monkeypatch, as_if_large, max_words, min_count, sample_one_in
):
    monkeypatch.setattr("moatwatch.llm.phrase_counts.SAMPLE_ONE_IN", sample_one_in)
    monkeypatch.setattr("moatwatch.llm.phrase_counts.CROWDED_SAMPLES", 3)
    monkeypatch.setattr("moatwatch.llm.phrase_counts.WINDOWS_PER_STEP", 700)
    docs_df = make_dataframe(spark, rows, LABELLED_TEXT_SCHEMA).fillna({"lang": "und"})
    expected = [(*key, n) for key, n in _expected_counts(rows, max_words).items()]
    expected = [row for row in expected if row[2] >= min_count or not row[1]]
    assert_same_rows(count_phrases(docs_df, max_words, min_count), expected)


@pytest.mark.parametrize(("percent", "top"), [(100, 2000), (80, 7)])
def test_scores_splits_subsumption_and_ranks_match_reference(spark, rows, percent, top):
    extra_columns = {
        name: lit("extra") for name in ("count", "words", "phrase", "rank", "salt")
    }
    docs_df = make_dataframe(spark, rows, LABELLED_TEXT_SCHEMA).withColumns(
        extra_columns
    )
    expected = _expected_collocations(rows, 5, percent, top)
    phrases = {row[2] for row in expected}
    assert "all rights" not in phrases and ("rights reserved" in phrases) == (
        percent == 100
    )
    assert_same_rows(find_collocations(docs_df, 5, 5, percent, top), expected)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    total = 10**16 + 1
    left_count = 10**15 + 7
    right_count = 10**15 + 37
    pair_count = 10**14 + 3
    counts = [
        ([], total),
        (["a"], left_count),
        (["b"], right_count),
        (["a", "b"], pair_count),
    ]
    counts_df = make_dataframe(
        spark, counts, "words array<string>, count long"
    ).withColumn("lang", lit("en"))
    monkeypatch.setattr(
        "moatwatch.llm.collocations.count_phrases", lambda *_: counts_df
    )
    result_df = find_collocations(make_dataframe(spark, [], LABELLED_TEXT_SCHEMA))
    assert rows_of(result_df) == [
        ("en", 1, "a b", pair_count, left_count, right_count, total, 999)
    ]


def test_hot_bigram_prefix_does_not_skew_partitions(spark, writer, monkeypatch):
    monkeypatch.setattr("moatwatch.llm.phrase_counts.SAMPLE_ONE_IN", 16)
    captured_dfs, df_class = [], type(spark.range(1))

    def spy_on_sort(df, *args, original_sort=df_class.sortWithinPartitions):
        captured_dfs.append(df.withColumn("partition", spark_partition_id()))
        return original_sort(df, *args)

    monkeypatch.setattr(df_class, "sortWithinPartitions", spy_on_sort)
    rows = [("en", " hot pair ".join(writer.words(100))) for _ in range(100)]
    count_phrases(make_dataframe(spark, rows, LABELLED_TEXT_SCHEMA), 5, 100)
    sizes_df = (
        captured_dfs[0]
        .groupBy("partition", "destination")
        .agg(F.sum(length("uses")).alias("n"))
    )
    max_size, mean_size = sizes_df.agg(F.max("n"), avg("n")).first()
    assert max_size < 2 * mean_size

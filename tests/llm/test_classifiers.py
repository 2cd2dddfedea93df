"""Test the URL, language and toxicity models against reference results and on held-out data."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import lit, pmod, xxhash64

from moatwatch.llm.language_id import (
    NGramCounter,
    identify_languages,
    filter_by_language_score,
    train_language_profiles,
)
from moatwatch.llm.queries import URL_RULES
from moatwatch.llm.toxicity import (
    Dictionaries,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from moatwatch.llm.url_filter import ALLOW, BLOCK, Rule, apply_rules, filter_urls
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, with_edge_case_rows
from tests.support import assert_same_rows, rows_of

PAGES_SCHEMA = "page_id long, url string"
LABELLED_TEXT_SCHEMA = "lang string, text string"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_longest_matching_rule_takes_precedence(spark):
    # Synthetic URLs.
    cases = {
        "https://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "https://example.net": ("example.net", "", None, None),
        "https://example.net?/en/": ("example.net", "", None, None),
        "https://example.net:80/": ("example.net:80", "/", None, None),
        "ftp://É.org/fr/#://x": ("É.org", "/fr/", "org/fr/", ALLOW),
        "http://example.com/de": ("example.com", "/de", None, None),
        "example.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        make_dataframe(spark, enumerate(cases), PAGES_SCHEMA), URL_RULES
    )
    assert [row[2:] for row in rows_of(result_df)] == list(cases.values())


def test_url_scores_match_smoothed_likelihood_ratios_and_generalise_to_unseen_hosts(
    spark, writer
):
    # Synthetic URLs: allowed URLs have paths of letters, blocked URLs have paths of digits.
    def make_url(host: str, alphabet: str) -> str:
        return f"http://{host}.test/{'/'.join(writer.words(6, alphabet))}"

    urls = [make_url(*args) for args in [("good", "abcdé"), ("bad", "0123😀")] * 60]
    urls += [
        make_url("new", "abcdé"),
        make_url("new", "0123😀"),
        make_url("new", "ab") * 2000,
    ]
    rows = with_edge_case_rows(urls)
    rules = [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]
    scored = filter_urls(make_dataframe(spark, rows, PAGES_SCHEMA), rules, order=2)
    scored = scored.withColumn("trains", pmod(xxhash64("url"), lit(5)) > 0).collect()

    def get_ngrams(text):
        padded = f"\x02\x02{(text or '').lower()}\x03"
        return [(padded[i - 2 : i], padded[i]) for i in range(2, len(padded))]

    counts = defaultdict(Counter)
    for row in scored:
        for context, character in (
            get_ngrams(row.url) if row.rule and row.trains else []
        ):
            for start in range(3):
                counts[row.verdict, context[start:]][character] += 1

    def log_prob(verdict, context, character):
        prob = 1 / 256
        for start in (2, 1, 0):
            if seen := counts[verdict, context[start:]]:
                prob = (seen[character] + len(seen) * prob) / (seen.total() + len(seen))
        return math.log(prob)

    assert_same_rows([row[:2] for row in scored], rows)
    for row in scored:
        log_ratios = [
            log_prob(ALLOW, *ngram) - log_prob(BLOCK, *ngram)
            for ngram in get_ngrams(row.url)
        ]
        assert row.score == pytest.approx(np.mean(log_ratios), abs=1e-6)
        assert row.verdict == row.model_verdict
    verdicts = {row.page_id: row.verdict for row in scored}
    assert (verdicts[120], verdicts[121]) == (ALLOW, BLOCK)


def test_single_class_training_data_allows_unmatched_urls(spark):
    pages_df = make_dataframe(
        spark,
        enumerate(["http://a.net/", "http://b.net/", "http://a.org/"]),
        PAGES_SCHEMA,
    )
    result_df = filter_urls(pages_df.withColumn("score", lit("extra")), URL_RULES)
    assert [
        row[1:] for row in rows_of(result_df["page_id", "verdict", "threshold"])
    ] == [
        (BLOCK, None),
        (BLOCK, None),
        (ALLOW, None),
    ]


def test_counts_ngrams_over_lowercased_words(writer):
    texts = [*EDGE_CASE_TEXTS, "Ab, ab!  AB", writer.text(200, "abc")]
    row_ids, _, counts = NGramCounter(3).count(pa.array(texts), np.arange(len(texts)))
    for row_id, text in enumerate(texts):
        words = re.findall(r"[^\W\d_]+", (text or "").replace("İ", "i").lower())
        normalised = f" {' '.join(words)} " * bool(words)
        ngrams = Counter(
            normalised[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalised) - n + 1)
        )
        del ngrams[" "]
        assert sorted(counts[row_ids == row_id]) == sorted(ngrams.values())


def test_selects_language_with_smallest_out_of_place_distance(spark, writer):
    alphabets = {"aa": "aaabcde", "bb": "abbbcde", "cc": "éßcxyz"}
    train_rows = [
        (lang, writer.text(150, letters)) for lang, letters in [*alphabets.items()] * 4
    ]
    train_rows += [("twin", text) for lang, text in train_rows if lang == "cc"]
    texts = [
        writer.text(size, letters)
        for size in (40, 1, 30_000)
        for letters in alphabets.values()
    ]
    rows = with_edge_case_rows(texts)

    def build_profile(texts):
        _, ngrams, counts = NGramCounter(3).count(
            pa.array(texts, pa.string()), np.zeros(len(texts))
        )
        return {
            ngram: rank
            for rank, (_, ngram) in enumerate(sorted(zip(-counts, ngrams))[:60])
        }

    reference_profiles = {
        lang: build_profile([t for label, t in train_rows if label == lang])
        for lang, _ in train_rows
    }

    def predict_language(text):
        if not (doc_profile := build_profile([text])):
            return "und", 0.0
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - rank) if g in ranks else 60
                    for g, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in reference_profiles.items()
        )
        return lang, 1 - distance / (60 * len(doc_profile))

    invalid_rows = [(None, texts[0]), ("none", None), ("digits", "123")]
    profiles = train_language_profiles(
        make_dataframe(spark, train_rows + invalid_rows, LABELLED_TEXT_SCHEMA), size=60
    )
    docs_df = make_dataframe(spark, rows)
    assert_same_rows(
        identify_languages(docs_df, profiles),
        [(*r, *predict_language(r[1])) for r in rows],
    )
    assert [predict_language(text)[0] for text in texts[:3] + texts[6:]] == [
        *alphabets
    ] * 2
    retained_texts = {
        row.text for row in filter_by_language_score(docs_df, profiles).collect()
    }
    assert set(texts) <= retained_texts and not retained_texts & {
        None,
        "",
        "?! 42",
        "汉字没有空格",
    }


def test_language_is_undetermined_without_training_data(spark):
    profiles = train_language_profiles(make_dataframe(spark, [], LABELLED_TEXT_SCHEMA))
    assert rows_of(identify_languages(make_dataframe(spark, [(1, "a")]), profiles)) == [
        (1, "a", "und", 0.0)
    ]


def test_language_filter_raises_without_usable_labels(spark):
    docs_df = make_dataframe(
        spark, [(None, "some words"), ("digits", "123")], LABELLED_TEXT_SCHEMA
    )
    with pytest.raises(ValueError, match="no language was learned"):
        filter_by_language_score(docs_df, train_language_profiles(docs_df))


def test_language_filter_keeps_short_cjk_texts_and_drops_unseen_languages(
    spark, writer
):
    def make_cjk_text(size: int, first_codepoint: int = 0x4E00) -> str:
        return "".join(
            chr(first_codepoint + writer.randrange(3000)) for _ in range(size)
        )

    known_lang_rows = [("zh", make_cjk_text(1000)) for _ in range(50)]
    known_lang_rows += [(None, make_cjk_text(size)) for size in (100, 300, 5000) * 30]
    known_lang_rows += [
        ("xx", writer.text(n, "eeeeeettttaaaooiinnsshrdlu")) for n in (3, 20, 900) * 9
    ]
    unseen_lang_rows = [
        (None, writer.text(90, "kkkyyzwvpae")),
        (None, make_cjk_text(300, 0xAC00)),
    ]
    docs_df = make_dataframe(
        spark, known_lang_rows + unseen_lang_rows, LABELLED_TEXT_SCHEMA
    )
    assert_same_rows(
        filter_by_language_score(docs_df, train_language_profiles(docs_df)),
        known_lang_rows,
    )


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 different"):
        train_language_profiles(
            make_dataframe(spark, [("a", "a"), ("b", "b")], LABELLED_TEXT_SCHEMA),
            max_languages=1,
        )


@pytest.mark.parametrize("min_gain", [1, 4])
def test_toxicity_scores_match_compression_gain_reference(spark, writer, min_gain):
    # Synthetic non-toxic and toxic dictionary contents.
    contents = [
        b"\xffThanks\xffPlease" + b"\xff" * 9,
        b"\xffGrumbl\xff  Zork" + b"\xff" * 9,
    ]
    model = ToxicityModel(Dictionaries(*contents), min_gain, (-2.0, 1.0, 0.5, 0.25))
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=4,
        write_dict_id=False,
    )
    compressors = []
    for content in contents:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        compressors.append(compressor)

    def score(text: str | None) -> float:
        words = re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower())
        normalised = "  ".join(
            ["", *(word[0].upper()[0] + word[1:] for word in words), ""]
        ).encode()
        gains = []
        for start in range(0, len(normalised), 55):
            window = normalised[start : start + 60].ljust(92, b"\0")
            benign_size, toxic_size = (
                len(compressor.compress(window)) for compressor in compressors
            )
            gains.append(
                min(benign_size - toxic_size, 12)
                if benign_size - toxic_size >= min_gain
                else 0
            )
        logit = -2.0
        if peak_gain := max(
            sum(gains[start : start + 64]) for start in range(len(gains))
        ):
            logit += (
                1
                + math.log(peak_gain) / 2
                + math.log(peak_gain / min(len(gains), 64)) / 4
            )
        return 1 / (1 + math.exp(-logit))

    vocabulary = [
        *writer.words(60),
        "grumbler,",
        "ZORKS",
        "thanks",
        "please!",
        "фыркал",
    ]
    sizes = [*range(0, 300, 7), 30_000]
    rows = with_edge_case_rows(
        [" ".join(writer.choices(vocabulary, k=size)) for size in sizes]
    )
    expected = [(*row, score(row[1]), int(score(row[1]) >= 0.5)) for row in rows]
    assert len({row[2] for row in expected}) > 15 and {row[3] for row in expected} == {
        0,
        1,
    }
    assert_same_rows(score_toxicity(make_dataframe(spark, rows), model), expected)


def test_detects_toxic_stems_with_unseen_suffixes_at_any_position(spark, writer):
    # Synthetic insults: a few stems with random suffixes.
    def make_text(size: int, is_toxic: bool) -> str:
        words = writer.choices(vocabulary, k=size)
        for index in writer.sample(range(size), 2 + size // 50) if is_toxic else []:
            words[index] = (
                writer.choice(["grumbl", "Zork", "фыркал"]) + writer.text(1)[:2]
            )
        return " ".join(words)

    vocabulary = writer.words(500)
    toxic_flags = [doc_id % 5 == 0 for doc_id in range(400)]
    rows = with_edge_case_rows(
        [make_text(writer.randint(5, 300), is_toxic) for is_toxic in toxic_flags]
    )
    rows += [
        (1000, f"{make_text(20_000, False)} {make_text(10_000, True)}"),
        (1001, make_text(30_000, False)),
    ]
    labels = [
        *((n, int(toxic_flags[n])) for n in range(300)),
        (0, 0),
        (None, 1),
        (301, None),
        (400, 1),
    ]
    docs_df = make_dataframe(spark, rows)
    scored = score_toxicity(
        docs_df,
        train_toxicity(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA), 250),
    )
    scored = scored.collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    flagged_ids = {
        row.doc_id for row in scored if row.predicted and (row.doc_id or 0) >= 300
    }
    assert flagged_ids == {*range(300, 400, 5), 1000}


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = make_dataframe(spark, [(1, "some words"), (2, None)])
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    )
    assert rows_of(scored_df["doc_id", "predicted"]) == [(1, 0), (2, 0)]


def test_flags_clustered_but_not_scattered_insults_in_long_text(spark, writer):
    # Synthetic insults: a few stems with random suffixes.
    def make_text(size: int, num_insults: int = 0) -> str:
        words = writer.choices(vocabulary, k=size)
        for i in range(num_insults):
            words[i * size // num_insults] = (
                writer.choice(["grumbl", "snarfl"]) + writer.text(1)[:2]
            )
        return " ".join(words)

    vocabulary = writer.words(500)
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    rows = [
        (n, make_text(writer.randint(100, 400), 10 * is_toxic + (n % 20 == 1)))
        for n, is_toxic in labels
    ]
    rows += [
        (1000, f"{make_text(15_000)} {make_text(300, 10)} {make_text(15_000)}"),
        (1001, make_text(30_300, 10)),
    ]
    docs_df = make_dataframe(spark, rows)
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    )
    assert rows_of(scored_df.where("doc_id >= 1000")["doc_id", "predicted"]) == [
        (1000, 1),
        (1001, 0),
    ]

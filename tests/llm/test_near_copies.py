"""Test the Jaccard join, line dedup and passage dedup against brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count_if

from moatwatch.llm.frames import DOCUMENT_KEY
from moatwatch.llm.jaccard_join import drop_near_duplicates, find_jaccard_clusters
from moatwatch.llm.line_dedup import dedup_lines
from moatwatch.llm.passage_dedup import dedup_passages
from moatwatch.llm.union_find import connected_components
from moatwatch.llm.verification import BOTH_SIDES, LEFT_SIDE, RIGHT_SIDE, verify_tiles
from tests.llm.corpus import (
    components,
    make_dataframe,
    find_similar_pairs,
    order,
    shingles,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, rows_of


@pytest.fixture(params=["one tile", "many tiles"])
def tiling(request, monkeypatch):
    if request.param == "many tiles":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("moatwatch.llm.near_copies.PART_BYTES", 8000)


@pytest.fixture
def comparisons(monkeypatch):
    """Record the candidate pair count of each verification, using blocks of about 20 texts."""
    pair_counts = []

    def verify_tiles_spy(tiles, *args):
        side_counts = (
            count_if(col("side") == side)
            for side in (BOTH_SIDES, LEFT_SIDE, RIGHT_SIDE)
        )
        tile_sizes = tiles.groupBy("tile").agg(*side_counts).collect()
        pair_counts.append(
            sum(
                both * (both - 1) // 2 + left * right
                for _, both, left, right in tile_sizes
            )
        )
        return verify_tiles(tiles, *args)

    monkeypatch.setattr("moatwatch.llm.near_copies.PART_BYTES", 50_000)
    monkeypatch.setattr("moatwatch.llm.near_copies.verify_tiles", verify_tiles_spy)
    return pair_counts


def _expected_clusters(rows: list[tuple]) -> list[tuple]:
    edges = find_similar_pairs(
        [shingles((text or "").lower().split()) for _, text in rows]
    )
    clusters = components(range(len(rows)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    expected = []
    for node, (doc_id, _) in enumerate(rows):
        canonical_id = min((rows[member][0] for member in clusters[node]), key=order)
        expected.append(
            (
                doc_id,
                canonical_id,
                len(clusters[node]),
                degrees[node],
                canonical_id != doc_id,
            )
        )
    return expected


def _make_near_duplicate_texts(writer, num_words: int) -> list[str]:
    """Generate variants around the threshold, a chain of edits, duplicates and unrelated texts."""
    base = writer.text(num_words)
    chain = [writer.text(num_words)]
    for _ in range(12):
        chain.append(writer.edited(chain[-1], 1))
    texts = [writer.edited(base, writer.randrange(5)) for _ in range(70)]
    texts += [
        *chain,
        chain[3].replace("a", "A"),
        *(writer.text(num_words) for _ in range(10)),
    ]
    writer.shuffle(texts)
    return texts


def test_connected_components_on_chain_star_and_random_graphs(
    spark, writer, as_if_large
):
    chain = writer.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), (5000, 5000)]
    edges += [
        edge for n in range(1, 99) for edge in ((1000, 1000 + n), (3000, 3000 - n))
    ]
    edges += [
        (writer.randrange(400, 700), writer.randrange(400, 700)) for _ in range(170)
    ]
    clusters = components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(members))
        for node, members in clusters.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(make_dataframe(spark, edges, "node long, parent long")),
        expected,
    )


def test_jaccard_join_finds_and_counts_all_edges(spark, writer, tiling):
    long_text = writer.text(30_000)
    rows = with_edge_case_rows(
        [
            *_make_near_duplicate_texts(writer, 100),
            long_text,
            writer.edited(long_text, 99),
            "a b",
            "A  b",
        ]
    )
    expected = _expected_clusters(rows)
    assert len({row[3] for row in expected}) > 8
    assert_same_rows(
        find_jaccard_clusters(make_dataframe(spark, rows)).drop(*DOCUMENT_KEY), expected
    )


def test_counts_dense_cluster_edges_without_all_pairs_comparison(
    spark, writer, comparisons
):
    page = writer.text(200)
    texts = [f"{page} visitor {i}" for i in range(400)]
    rows = with_edge_case_rows(
        [*texts, *texts[:9], *(writer.edited(page, n) for n in (3, 4, 5, 9))]
    )
    assert_same_rows(
        find_jaccard_clusters(make_dataframe(spark, rows)).drop(*DOCUMENT_KEY),
        _expected_clusters(rows),
    )
    assert sum(comparisons) < 20 * len(rows)


def _replace_words(writer, text: str, positions) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = writer.randbytes(6).hex()
    return " ".join(words)


def test_counts_loose_cluster_edges_by_template_variant(spark, writer, comparisons):
    page, form = writer.text(150), writer.text(150)
    field_positions = (0, 2, 30, 31, 33, 70, 110, 149)
    texts = [
        _replace_words(writer, page, writer.sample(field_positions, 3))
        for _ in range(700)
    ]
    texts += [_replace_words(writer, form, (20, 60, 100, 140)) for _ in range(400)]
    texts += [*texts[:9], *(f"{text} again" for text in texts[690:720])]
    rows = with_edge_case_rows(
        [*texts, *(writer.edited(page, n) for n in (1, 2, 3, 4, 5, 9))]
    )
    expected = _expected_clusters(rows)
    assert len({row[3] for row in expected}) > 20
    assert_same_rows(
        find_jaccard_clusters(make_dataframe(spark, rows)).drop(*DOCUMENT_KEY), expected
    )
    assert sum(comparisons) < 40 * len(rows), comparisons


def test_finds_all_edges_in_sliding_window_cluster(spark, writer, monkeypatch):
    monkeypatch.setattr("moatwatch.llm.near_copies.PART_BYTES", 2000)
    words, page = writer.words(360), writer.text(60)
    texts = [" ".join(words[start : start + 60]) for start in range(300)]
    texts += [
        _replace_words(writer, page, [writer.choice((0, 3, 20, 40))]) for _ in range(40)
    ]
    rows = with_edge_case_rows(texts)
    assert_same_rows(
        find_jaccard_clusters(make_dataframe(spark, rows)).drop(*DOCUMENT_KEY),
        _expected_clusters(rows),
    )


def test_deduplicates_loose_cluster_without_all_pairs_comparison(
    spark, writer, comparisons
):
    page = writer.text(150)
    rows = list(enumerate(writer.edited(page, 2) for _ in range(600)))
    deduped_df = drop_near_duplicates(make_dataframe(spark, rows)).select("doc_id")
    assert rows_of(deduped_df) == [
        (doc_id,)
        for doc_id, *_, is_duplicate in _expected_clusters(rows)
        if not is_duplicate
    ]
    leader_pairs, block_pairs, remaining_pairs = comparisons
    assert block_pairs < 40 * leader_pairs and remaining_pairs < block_pairs


def test_templated_lines_are_compared_only_when_variable_parts_overlap(
    spark, writer, comparisons
):
    footer = writer.text(18)
    ids = [writer.randbytes(10).hex() for _ in range(1200)]
    lines = [f"{footer} {hex_id}" for hex_id in ids]
    lines += [
        f"{footer} {hex_id[:prefix_len]}"
        for prefix_len, hex_id in enumerate(ids[:9], 11)
    ]
    lines += [
        f"{footer} {hex_id[:prefix_len]}{'z' * (20 - prefix_len)}"
        for prefix_len, hex_id in enumerate(ids[9:20], 9)
    ]
    clusters = components(
        range(len(lines)), find_similar_pairs([shingles(line) for line in lines])
    )
    expected = [
        (doc_id, int(doc_id != min(members))) for doc_id, members in clusters.items()
    ]
    result = dedup_lines(make_dataframe(spark, enumerate(lines)))
    assert_same_rows(result["doc_id", "n_lines_removed"], expected)
    assert 20 <= sum(removed for _, removed in expected) < 40
    assert sum(comparisons) < 60 * len(lines), comparisons


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark, writer):
    at_threshold = writer.words(14)
    below_threshold = writer.words(18)
    texts = [at_threshold, at_threshold[:12], below_threshold, below_threshold[:15]]
    rows = [(doc_id, " ".join(words), "first") for doc_id, words in enumerate(texts)]
    documents = make_dataframe(
        spark, [*rows, rows[0]], "doc_id long, text string, is_duplicate string"
    )
    assert rows_of(drop_near_duplicates(documents)) == [rows[0], rows[2], rows[3]]


def test_keeps_one_line_per_connected_component(spark, writer, tiling):
    lines = [
        *_make_near_duplicate_texts(writer, 24),
        "ok",
        "  OK\r",
        "",
        " ",
        writer.text(30_000),
    ]
    rows = with_edge_case_rows(
        ["\n".join(writer.choices(lines, k=6)) for _ in range(40)]
    )
    occurrences = sorted(
        (order(doc_id), line_number, text, line.strip(" \t\r").lower())
        for doc_id, text in set(rows)
        for line_number, line in enumerate((text or "").split("\n"))
        if line.strip(" \t\r")
    )
    clusters = components(
        range(len(occurrences)),
        find_similar_pairs([shingles(occurrence[3]) for occurrence in occurrences]),
    )
    removed = {
        occurrence[:3]
        for i, occurrence in enumerate(occurrences)
        if i != min(clusters[i])
    }

    def expected_row(doc_id, text):
        if text is None:
            return doc_id, None, 0, 0
        input_lines = text.split("\n")
        output_lines = [
            line
            for i, line in enumerate(input_lines)
            if (order(doc_id), i, text) not in removed
        ]
        return (
            doc_id,
            "\n".join(output_lines),
            len(input_lines),
            len(input_lines) - len(output_lines),
        )

    assert_same_rows(
        dedup_lines(make_dataframe(spark, rows)), [expected_row(*row) for row in rows]
    )


def test_removes_duplicate_paragraphs_and_passages_at_word_boundaries(
    spark, writer, as_if_large
):
    passage = writer.words(120)
    paragraphs = _make_near_duplicate_texts(writer, 100)

    def make_text_with_excerpt() -> str:
        start = writer.randrange(60)
        excerpt = passage[start : start + writer.choice([30, 49, 50, 51, 60])]
        words = [*writer.words(40), *excerpt, *writer.words(40)]
        return "".join(word + writer.choice(" " * 30 + "\n\t") for word in words)

    texts = [
        f"{writer.text(5)}\n{paragraph}\nA short footer." for paragraph in paragraphs
    ]
    texts += [
        *(make_text_with_excerpt() for _ in range(30)),
        f"{writer.text(30_000)} {' '.join(passage)}",
    ]
    rows = with_edge_case_rows([*texts, "\n".join([writer.text(50)] * 2)])

    documents = sorted({(order(doc_id), text) for doc_id, text in rows if text})
    words = {document: document[1].lower().split() for document in documents}
    segments, window_sources, removed_by_doc = (
        [],
        {},
        {document: set() for document in documents},
    )
    for document in documents:
        start = 0
        for size in (len(line.split()) for line in document[1].split("\n")):
            segments += [(document, start, start + size)] * (size > 0)
            start += size
    edges = find_similar_pairs(
        [shingles(words[document][start:end]) for document, start, end in segments]
    )
    clusters = components(range(len(segments)), edges)
    duplicates = {segments[i] for i, members in clusters.items() if i != min(members)}
    for (document, is_duplicate), run in groupby(
        segments, lambda segment: (segment[0], segment in duplicates)
    ):
        positions = [
            position for _, start, end in run for position in range(start, end)
        ]
        if is_duplicate and len(positions) >= 50:
            removed_by_doc[document].update(positions)
    for document in documents:
        removed_with_paragraphs = set(removed_by_doc[document])
        for start in range(len(words[document]) - 49):
            window = tuple(words[document][start : start + 50])
            positions = range(start, start + 50)
            if window_sources.get(window, document[0]) < document[0]:
                removed_by_doc[document].update(positions)
            elif removed_with_paragraphs.isdisjoint(positions):
                window_sources[window] = document[0]

    result = dedup_passages(
        make_dataframe(spark, rows).withColumn("old", col("text"))
    ).collect()
    assert (
        len(result) == len(rows) and 40 < sum(bool(row.spans) for row in result) < 110
    )
    for row in result:
        expected_removed = removed_by_doc.get((order(row.doc_id), row.old), set())
        word_offsets = (word.start() for word in re.finditer(r"\S+", row.old or ""))
        actual_removed = {
            n
            for n, offset in enumerate(word_offsets)
            if any(a <= offset < b for a, b in row.spans)
        }
        assert (actual_removed, row.n_words_removed) == (
            expected_removed,
            len(expected_removed),
        )
        expected_text = row.old
        for start, end in reversed(row.spans):
            expected_text = expected_text[:start] + expected_text[end:]
        assert row.text == expected_text


def test_keeps_passage_when_only_earlier_occurrence_is_in_removed_paragraph(
    spark, writer
):
    paragraph = writer.text(500)
    passage_a = writer.text(60)
    passage_b = writer.text(60)
    texts = [
        paragraph,
        f"{paragraph} {passage_a}",
        f"{paragraph} {passage_b}\n{writer.text(99)} {passage_b}",
    ]
    texts += [f"{writer.text(99)} {passage_a} {writer.text(99)}" for _ in range(2)]
    result = (
        dedup_passages(make_dataframe(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_words_removed for row in result] == [0, 560, 560, 0, 60]
    assert [
        sum(passage in row.text for row in result) for passage in (passage_a, passage_b)
    ] == [1, 1]


def test_removes_consecutive_short_near_duplicate_lines_reaching_min_length(
    spark, writer
):
    first, second, third = (writer.text(size) for size in (21, 26, 3))

    def make_variant(num_words: int = 26) -> str:
        return " ".join([*second.split()[: num_words - 1], writer.text(1)])

    texts = [
        f"{first}\n{second}\n{third}",
        f"Before\n{first}\n\n{make_variant()}\r\n{third}\nAfter",
        f"{first}\n{make_variant(25)}\n{third}",
        f"{first}\n{make_variant()}\n{writer.text(20)}\n{third}",
        f"{writer.text(60)}\n{second}\n{writer.text(60)}",
    ]
    expected = [(doc_id, text, 0) for doc_id, text in enumerate(texts)]
    expected[1] = (1, "Before\n\nAfter", 50)
    result = dedup_passages(make_dataframe(spark, enumerate(texts)))
    assert_same_rows(result["doc_id", "text", "n_words_removed"], expected)


def test_preserves_first_occurrence_of_passage_repeated_within_document(spark, writer):
    passage = writer.text(50)
    short_passage = writer.text(49)
    texts = [
        f"a {passage} b {passage} c",
        f"a {short_passage} b {short_passage} c",
        "x " * 99,
        "y " * 130,
    ]
    result = dedup_passages(make_dataframe(spark, enumerate(texts)))
    assert rows_of(result["doc_id", "text", "n_words_removed"]) == [
        (0, f"a {passage} b  c", 50),
        (1, texts[1], 0),
        (2, texts[2], 0),
        (3, "y " * 50 + " ", 80),
    ]


def test_keeps_passage_once_across_documents_with_duplicate_or_null_id(spark, writer):
    passages = {7: writer.text(50), None: writer.text(50)}
    rows = [
        (n, f"{writer.text(40)} {passages[n]} {writer.text(40)}")
        for n in [*passages] * 2
    ]
    result = dedup_passages(make_dataframe(spark, rows))["doc_id", "n_words_removed"]
    assert_same_rows(result, [(7, 0), (7, 50), (None, 0), (None, 50)])


def test_removes_line_wrapped_near_duplicate_despite_unmatched_edited_line(
    spark, writer
):
    def wrap_lines(words: list[str], width: int) -> str:
        return "\n".join(
            " ".join(words[i : i + width]) for i in range(0, len(words), width)
        )

    words = writer.words(90)
    variant_a, variant_b = (
        [*words[:45], writer.text(1), *words[46:]] for _ in range(2)
    )
    texts = [
        wrap_lines(words, 10),
        wrap_lines(variant_a, 10),
        f"Title\n\n{wrap_lines(variant_b, 7)}",
    ]
    texts.append(wrap_lines(writer.words(51), 49))
    result = dedup_passages(make_dataframe(spark, enumerate(texts)))
    assert_same_rows(
        result["doc_id", "text"], [*enumerate([texts[0], "", "Title\n\n", texts[3]])]
    )

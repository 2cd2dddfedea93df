"""Test token counting and sequence packing against tokenizing each document in full."""

import os
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from moatwatch.llm import queries
from moatwatch.llm.packing import assemble_sequences, pack_in_hilbert_order
from moatwatch.llm.pretokens import load_tokenizer
from moatwatch.llm.token_counts import count_tokens
from tests.llm.corpus import make_dataframe, with_edge_case_rows
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def rows(writer):
    texts = [writer.text(writer.randrange(1, 80), "abcé'1 ") for _ in range(40)]
    texts += ["it's <|endoftext|>  over\n", "z" * 9000, writer.text(20_000, "ab")]
    return with_edge_case_rows(texts)


@pytest.fixture(scope="module")
def encode():
    tokenizer = load_tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("broadcast_size", [0, 30, 10**5])
def test_token_counts_match_tokenizer(spark, rows, encode, broadcast_size, as_if_large):
    result = count_tokens(make_dataframe(spark, rows), broadcast_size=broadcast_size)
    assert_same_rows(result, [(*row, len(encode(row[1]))) for row in rows])


def test_queries_report_sizes_limit_flags_and_checksums(spark, rows, encode, tmp_path):
    rows = [*enumerate([*(text for _, text in rows), " a" * 512, " a" * 513])]
    make_dataframe(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    token_ids = {doc_id: encode(text) for doc_id, text in rows}
    assert {512, 513} < set(map(len, token_ids.values()))
    expected = [
        (n, len((text or "").encode()), len(token_ids[n]), len(token_ids[n]) > 512)
        for n, text in rows
    ]
    assert_same_rows(queries.token_counts(spark, str(tmp_path)), expected)
    for chunk in queries.hilbert_packing(spark, str(tmp_path)).collect():
        expected_ids = [*token_ids[chunk.doc_id], 1][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())


def test_rejects_tokenizer_with_unsupported_pre_tokenizer():
    with pytest.raises(ValueError, match="byte-level pattern"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_packed_sequences_are_full_and_round_trip_all_documents(
    spark, rows, encode, end_id, as_if_large
):
    packed_df = pack_in_hilbert_order(
        make_dataframe(spark, rows), end_id, sequence_length=256
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    token_stream, documents = [], []
    for chunk in chunks:
        token_ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert divmod(len(token_stream), 256) == (chunk.sequence_id, chunk.offset)
        assert 0 < len(token_ids) == chunk.length <= 256 - chunk.offset
        if chunk.start == 0:
            documents.append((chunk.doc_id, chunk.doc_tokens, []))
        assert len(documents[-1][2]) == chunk.start
        documents[-1][2].extend(token_ids)
        token_stream += token_ids
    expected = [
        (doc_id, len(token_ids := [*encode(text), end_id]), token_ids)
        for doc_id, text in rows
    ]
    assert_same_rows(documents, expected)
    assert all(prev.curve_key <= curr.curve_key for prev, curr in pairwise(chunks))

    sequences = rows_of(assemble_sequences(packed_df, pad_id=9, sequence_length=256))
    padded_ids = np.frombuffer(
        b"".join(sequence[2] for sequence in sequences), "<u4"
    ).tolist()
    assert padded_ids == token_stream + [9] * (-len(token_stream) % 256)


def test_packing_groups_documents_by_topic_regardless_of_partitioning(spark, writer):
    topics = [writer.words(30) for _ in range(8)]
    texts = (" ".join(writer.choices(topics[n % 8], k=300)) for n in range(160))
    documents = make_dataframe(spark, enumerate(texts))
    packed_rows = rows_of(
        pack_in_hilbert_order(documents, 1)["sequence_id", "offset", "doc_id", "start"]
    )
    topic_order = [doc_id % 8 for *_, doc_id, start in packed_rows if start == 0]
    assert (
        Counter(prev == curr for prev, curr in pairwise(topic_order))[True] > 0.75 * 160
    )
    repacked_df = pack_in_hilbert_order(documents.repartition(7), 1)
    assert (
        rows_of(repacked_df["sequence_id", "offset", "doc_id", "start"]) == packed_rows
    )

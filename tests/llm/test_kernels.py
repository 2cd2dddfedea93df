"""Unit tests for executor-side kernels, run without Spark."""

import tracemalloc
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moatwatch.llm import blocks, language_id, toxicity
from moatwatch.llm.blocks import Ragged, iter_text_blocks, rebatch_by_group
from moatwatch.llm.hilbert import compute_hilbert_keys
from moatwatch.llm.minhash import Banding
from moatwatch.llm.pretokens import PreTokenEncoder, PreTokenizer, load_tokenizer
from moatwatch.llm.shingles import CharacterShingles, WordShingles
from tests.llm.corpus import EDGE_CASE_TEXTS, shingles

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　'aZé汉7²½!_😀́",
    *("  ", "'s", "'t", "'re", "'ve", "'m", "'ll", "'d", "'S", "l", "r", "e"),
    *("<|endoftext|>", "<|"),
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_pretoken_encoding_matches_full_text_encoding(tokenizer, texts):
    vocabulary, pretoken_ids = PreTokenizer(tokenizer)(
        pa.array(["cut off", *texts], pa.string())[1:]
    )
    token_ids = PreTokenEncoder(tokenizer)(vocabulary)
    for row, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (
            token_ids.take(pretoken_ids.take(np.array([row])).values).values.tolist()
            == expected
        )


@pytest.mark.parametrize(
    ("shingler", "split"), [(WordShingles(3), str.split), (CharacterShingles(3), list)]
)
def test_hashing_preserves_shingle_overlap(shingler, split, writer):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b  C d",
        "a B\nc",
        "a b",
        *(writer.text(30, "ab") for _ in range(9)),
    ]
    hashes = shingler(pa.array(texts))
    hashes = [set(hashes.take(np.array([row])).values) for row in range(len(texts))]
    expected = [
        shingles(split("".join(c.lower()[0] for c in text or "")), 3) for text in texts
    ]
    for i, j in product(range(len(texts)), repeat=2):
        assert len(hashes[i] & hashes[j]) == len(expected[i] & expected[j])


@pytest.mark.parametrize("union", [10, 50, 200, 1000])
def test_lsh_banding_meets_target_recall_at_threshold(union):
    banding = Banding.tuned(0.8, 0.995, 24)
    num_pairs = 4000
    elements = np.random.default_rng(union).integers(
        2**64, size=(num_pairs, union), dtype=np.uint64
    )
    set_size = union * 9 // 10
    left_buckets, right_buckets = (
        banding.buckets(
            Ragged.of_sizes(subsets.ravel(), np.full(num_pairs, set_size))
        ).values
        for subsets in (elements[:, :set_size], elements[:, -set_size:])
    )
    assert banding.recall(0.8) >= 0.995 and banding.recall(0.3) < 0.01
    assert (left_buckets == right_buckets).reshape(num_pairs, -1).any(
        axis=1
    ).mean() >= 0.99


def test_lsh_banding_raises_on_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.999999, 4)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_block_size_is_bounded_without_splitting_texts():
    texts = ["a" * 100] * 9 + ["b" * 5000, None, ""]
    blocks = [
        b["text"].to_pylist()
        for b in iter_text_blocks([pa.record_batch({"text": texts})], 500)
    ]
    assert sum(blocks, []) == texts
    assert list(map(len, blocks)) == [3, 3, 3, 1, 2]


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    return np.stack(language_id.NGramCounter(3).count(texts, np.arange(len(texts))))


def _word_shingles(texts: pa.Array) -> np.ndarray:
    return WordShingles(5)(texts).values


def _run_speller(texts: pa.Array) -> np.ndarray:
    return toxicity._TextNormalizer()(texts).values


def _measure_gains(texts: pa.Array) -> np.ndarray:
    padding = b"\xff" * 9
    return toxicity._CompressionGainScorer(
        toxicity.Dictionaries(padding, b"\xff  Endoftext  " + padding)
    )(texts)


@pytest.mark.parametrize(
    "read", [_count_ngrams, _word_shingles, _run_speller, _measure_gains]
)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY, st.integers(1, 9))
def test_results_are_independent_of_chunk_size(read, texts, chunk_size):
    for block in ([*texts, None], ["".join(filter(None, texts))]):
        expected = read(pa.array(block, pa.string()))
        with (
            patch.object(blocks, "PIECE_BYTES", chunk_size),
            patch.object(language_id, "_STEP_CHARACTERS", chunk_size),
            patch.object(toxicity, "_STEP_WINDOWS", chunk_size),
        ):
            assert np.array_equal(read(pa.array(block, pa.string())), expected)


@pytest.mark.parametrize("read", [_count_ngrams, _word_shingles, _measure_gains])
def test_peak_memory_is_bounded_for_20_mb_text(read, writer):
    page = writer.text(5000) + "\n"
    texts = pa.array([page * (20_000_000 // len(page))])
    tracemalloc.start()
    try:
        read(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 14 * texts.nbytes


@pytest.mark.parametrize("batch_rows", [1, 4, 7, 100])
def test_rebatching_does_not_split_groups(batch_rows):
    groups = [1] * 11 + [2, 3, 3] + [4] * 9 + [5]
    batches = pa.table({"group": groups}).to_batches(batch_rows)
    blocks = [
        block["group"].to_pylist() for block in rebatch_by_group(batches, "group", 32)
    ]
    assert sum(blocks, []) == groups
    assert sum(len(set(block)) for block in blocks) == 5 and max(map(len, blocks)) == 11

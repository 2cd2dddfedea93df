"""Exact per-document token counts, computed without encoding whole documents."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log2,
    octet_length,
    when,
)

from moatwatch.llm.blocks import Batches, iter_text_blocks
from moatwatch.llm.frames import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
    stage,
)
from moatwatch.llm.pretokens import (
    PreTokenEncoder,
    PreTokenizer,
    count_pre_tokens,
    load_tokenizer,
)
from moatwatch.operators.joins import lookup

_BLOCK_BYTES = 1 << 21
_MAX_BROADCAST_BYTES = 32
_STEPS_PER_DOUBLING = 8
# Safe as a sentinel because real pre-tokens are never empty. Each input row emits one subtotal row,
# so counting them gives the number of copies of a document.
_SUBTOTAL_KEY = ""


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    broadcast_size: int = 250_000,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under a byte-level BPE tokenizer.

    Each distinct pre-token in the corpus is encoded once. Its token count is joined to the
    per-document pre-token frequencies, and the products are summed.

    The join is split in two to handle skew, since a few pre-tokens dominate any corpus. Up to
    ``broadcast_size`` of the most frequent pre-tokens of at most 32 bytes are broadcast and summed
    map-side. The rest go through a shuffle join. The split does not affect the counts.

    BOS and EOS tokens are not counted, and a special token inside a text counts as one. Null and
    empty texts have zero tokens. All input rows are preserved, including duplicates and null ids.
    Other columns pass through, and an existing ``n_tokens`` column is replaced. Empty input returns
    an empty result.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer = sc.broadcast(load_tokenizer(tokenizer_path))
    texts = select_keyed_texts(documents)
    token_counts = _count_tokens_per_pre_token(texts.select("text"), tokenizer)
    frequent = sc.broadcast(_commonest(token_counts, broadcast_size))
    frequencies = _pre_token_frequencies(texts, tokenizer, frequent)

    # Every document has a subtotal row with the same join key, so salt these rows to avoid skew.
    is_subtotal = col("pre_token") == _SUBTOTAL_KEY
    salted = frequencies.withColumn(
        "salt", when(is_subtotal, F.hash(*DOCUMENT_KEY)).otherwise(0)
    )
    unsalted = token_counts.select("pre_token", "pieces", lit(0).alias("salt"))
    totals = (
        lookup(salted, unsalted, ["pre_token", "salt"], "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum(col("uses") * coalesce("pieces", lit(1))).alias("tokens"),
            count_if(is_subtotal).alias("repeats"),
        )
        .selectExpr(*DOCUMENT_KEY, "tokens div repeats AS n_tokens")
    )
    return join_document_results(documents, totals, lambda df: df)


def _count_tokens_per_pre_token(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    def count_occurrences(batches: Batches) -> Batches:
        pre_tokenize = PreTokenizer(tokenizer.value)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            vocabulary, ids = pre_tokenize(block["text"])
            yield pa.record_batch(
                {"pre_token": vocabulary, "uses": np.bincount(ids.values)}
            )

    def add_token_counts(batches: Batches) -> Batches:
        encode = PreTokenEncoder(tokenizer.value)
        for block in iter_text_blocks(batches, _BLOCK_BYTES, "pre_token"):
            yield block.append_column(
                "pieces", pa.array(encode(block["pre_token"]).sizes)
            )

    schema = "pre_token string, uses long"
    frequencies = (
        texts.mapInArrow(count_occurrences, schema)
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
    )
    return stage(frequencies.mapInArrow(add_token_counts, f"{schema}, pieces long"))


def _commonest(token_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short pre-tokens.

    The cutoff comes from a frequency histogram, which avoids a global sort.
    """
    short = token_counts.where(octet_length("pre_token") <= _MAX_BROADCAST_BYTES)
    freq_bin = floor(_STEPS_PER_DOUBLING * log2("uses"))
    histogram = sorted(short.groupBy(freq_bin).count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    return (
        short.where(freq_bin.isin(top_bins))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _pre_token_frequencies(
    texts: DataFrame, tokenizer: Broadcast, frequent: Broadcast
) -> DataFrame:
    """Return each text's rare pre-token frequencies and a token subtotal for the frequent ones."""

    def count_per_document(batches: Batches) -> Batches:
        pre_tokenize = PreTokenizer(tokenizer.value)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            vocabulary, ids = pre_tokenize(block["text"])
            distinct, freqs = count_pre_tokens(ids)
            indices = pc.index_in(vocabulary, frequent.value["pre_token"])
            n_tokens = (
                frequent.value["pieces"]
                .take(indices)
                .fill_null(0)
                .to_numpy()[distinct.values]
            )
            rare = distinct.where(n_tokens == 0)
            rows = np.concatenate([rare.rows, np.arange(len(block))])
            subtotal_keys = pa.repeat(_SUBTOTAL_KEY, len(block))
            yield pa.record_batch(
                {
                    **{name: block[name].take(rows) for name in DOCUMENT_KEY},
                    "pre_token": pa.concat_arrays(
                        [vocabulary.take(rare.values), subtotal_keys]
                    ),
                    "uses": np.concatenate(
                        [freqs[n_tokens == 0], distinct.sum(freqs * n_tokens)]
                    ),
                }
            )

    return texts.mapInArrow(
        count_per_document,
        "doc_order long, text_hash long, pre_token string, uses long",
    )

"""Packing of documents into training sequences, with similar documents next to each other."""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
)
from tokenizers import Tokenizer

from moatwatch.llm.blocks import Batches, Ragged, concat_ranges, iter_text_blocks
from moatwatch.llm.frames import DOCUMENT_KEY, document_key, stage
from moatwatch.llm.hilbert import compute_hilbert_keys
from moatwatch.llm.pretokens import (
    PreTokenEncoder,
    PreTokenizer,
    count_pre_tokens,
    load_tokenizer,
)
from moatwatch.llm.shingles import RollingHash
from moatwatch.operators.ranking import with_overall_rank

_BLOCK_BYTES = 1 << 19
_ID_BYTES = 4
# Limits of the per-worker token ID cache: number of entries, and pre-token length in characters.
_REMEMBERED, _REMEMBERED_LENGTH = 150_000, 32


def pack_in_hilbert_order(
    documents: DataFrame,
    eos_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Concatenate documents in Hilbert order and split the tokens into fixed-length sequences.

    Each document is encoded as its token IDs followed by ``eos_id``. Its hashed bag of pre-tokens
    is projected to a few ``dimensions``, and its Hilbert curve index in that space is its sort key.
    Only the last sequence of the corpus can be shorter than ``sequence_length``.

    Returns one row per document segment within a sequence: ``doc_id``, ``start`` within the
    document, ``length``, ``ids`` as little-endian unsigned 32-bit integers, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``curve_key``.

    A null or empty text encodes to just ``eos_id``. Every row is packed, including duplicates and
    null IDs. Ties are broken by document ID, so the result is independent of input partitioning.
    A very long text is encoded in full by a single task and spans as many sequences as it needs.
    Other columns are ignored, and empty input produces an empty result.
    """
    if sequence_length < 1 or not 2 <= dimensions <= 31:
        raise ValueError("need a positive sequence_length and 2 to 31 dimensions")
    tokenizer = load_tokenizer(tokenizer_path)
    id_dtype = "<u2" if max(*tokenizer.get_vocab().values(), eos_id) < 2**16 else "<u4"
    encoded = _encode_documents(documents, tokenizer, eos_id, id_dtype, dimensions)
    encoded = stage(encoded.withColumn("row", monotonically_increasing_id()))

    def split_documents(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, _BLOCK_BYTES, "ids"):
            yield _split_at_sequence_boundaries(block, id_dtype, sequence_length)

    with_offsets = encoded.select("row", "doc_id", "curve_key", "ids").join(
        _compute_token_offsets(encoded), "row"
    )
    return with_offsets.mapInArrow(
        split_documents,
        "doc_id long, start long, length long, ids binary, doc_tokens long,"
        " sequence_id long, offset long, curve_key long",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``length`` and ``documents`` offsets."""
    sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("length")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "length",
        rpad(ids, sequence_length * _ID_BYTES, padding).alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "documents"
        ),
    )


def _encode_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    id_dtype: str,
    dimensions: int,
) -> DataFrame:
    # Workers reuse their copy of a broadcast variable, so the token ID cache persists across tasks.
    broadcast_state = documents.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def encode(batches: Batches) -> Batches:
        # Reused workers retain memory freed by earlier jobs. Release it before loading the
        # tokenizer to limit peak usage.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        worker_tokenizer, cache = broadcast_state.value
        pre_tokenizer = PreTokenizer(worker_tokenizer)
        encoder = PreTokenEncoder(worker_tokenizer)
        hasher = RollingHash()
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            vocabulary, vocab_indices = pre_tokenizer(block["text"])
            tokens = _encode_vocabulary(vocabulary, encoder, cache, id_dtype).take(
                vocab_indices.values
            )
            doc_offsets = tokens.offsets[vocab_indices.offsets]
            ids = Ragged.of_sizes(
                np.insert(tokens.values, doc_offsets[1:], eos_id),
                np.diff(doc_offsets) + 1,
            )
            vocab_bytes = Ragged.of_bytes(vocabulary)
            feature_hashes = hasher.spans(
                vocab_bytes.values, vocab_bytes.starts, vocab_bytes.offsets[1:]
            )
            yield pa.record_batch(
                {
                    **{name: block[name] for name in ("doc_id", *DOCUMENT_KEY)},
                    "curve_key": _compute_curve_keys(
                        feature_hashes, vocab_indices, dimensions
                    ),
                    "doc_tokens": ids.sizes,
                    "ids": ids.to_bytes(),
                }
            )

    return documents.select(
        col("doc_id").cast("long"), *document_key(), "text"
    ).mapInArrow(
        encode,
        "doc_id long, doc_order long, text_hash long, curve_key long, doc_tokens long, ids binary",
    )


def _encode_vocabulary(
    vocabulary: pa.Array,
    encoder: PreTokenEncoder,
    cache: dict[str, bytes],
    id_dtype: str,
) -> Ragged:
    pre_tokens = vocabulary.to_numpy(zero_copy_only=False).tolist()
    ids = list(map(cache.get, pre_tokens))
    cache_misses = [index for index, cached in enumerate(ids) if cached is None]
    new_ids = encoder(vocabulary.take(np.array(cache_misses, np.int64)))
    new_ids = Ragged(new_ids.values.astype(id_dtype), new_ids.offsets).to_bytes()
    if len(cache) > _REMEMBERED:
        # Frequent pre-tokens tend to be cached early, so evict the newest entries.
        for pre_token in list(islice(reversed(cache), len(cache) // 4)):
            del cache[pre_token]
    for index, encoded in zip(cache_misses, new_ids.to_numpy(zero_copy_only=False)):
        ids[index] = encoded
        if len(pre_tokens[index]) <= _REMEMBERED_LENGTH:
            cache[pre_tokens[index]] = encoded
    return Ragged.of_bytes(pa.array(ids, pa.binary()), id_dtype)


def _compute_curve_keys(
    feature_hashes: np.ndarray, vocab_indices: Ragged, dimensions: int
) -> np.ndarray:
    """Compute Hilbert keys from a random sign projection of log-weighted pre-token counts."""
    distinct, counts = count_pre_tokens(vocab_indices)
    weights = np.frexp(counts)[1].astype(np.int64)
    feature_hashes = feature_hashes[distinct.values].view(np.int64)
    projections = [
        distinct.sum(weights * (2 * (feature_hashes >> axis & 1) - 1))
        for axis in range(dimensions)
    ]
    points = (
        np.stack(projections, axis=1)
        / np.sqrt(np.maximum(distinct.sum(weights**2), 1))[:, None]
    )
    # Coordinates are roughly standard normal; an approximate CDF spreads them evenly over the grid.
    quantiles = (1 + np.tanh(0.85 * points)) / 2
    bits = 63 // dimensions
    return compute_hilbert_keys((quantiles * (2**bits - 1)).astype(np.int64), bits)


def _compute_token_offsets(encoded: DataFrame) -> DataFrame:
    """Compute each row's token offset in Hilbert order, range-sorting without the token IDs."""
    sort_cols = [col(name) for name in ("curve_key", *DOCUMENT_KEY, "row")]
    ranked = with_overall_rank(
        encoded.select(*sort_cols, "doc_tokens"), sort_cols, summed="doc_tokens"
    )
    return ranked.select(
        "row", (col("running_total") - col("doc_tokens")).alias("position")
    )


def _split_at_sequence_boundaries(
    block: pa.RecordBatch, id_dtype: str, sequence_length: int
) -> pa.RecordBatch:
    ids = Ragged.of_bytes(block["ids"], id_dtype)
    doc_start = block["position"].to_numpy()
    doc_end = doc_start + ids.sizes
    first_seq = doc_start // sequence_length
    last_seq = (doc_end - 1) // sequence_length
    sequences = Ragged.of_sizes(
        concat_ranges(first_seq, last_seq - first_seq + 1), last_seq - first_seq + 1
    )
    rows = sequences.rows
    sequence_start = sequences.values * sequence_length
    segment_start = np.maximum(doc_start[rows], sequence_start)
    lengths = (
        np.minimum(doc_end[rows], sequence_start + sequence_length) - segment_start
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(rows),
            "start": segment_start - doc_start[rows],
            "length": lengths,
            "ids": Ragged.of_sizes(ids.values.astype("<u4"), lengths).to_bytes(),
            "doc_tokens": ids.sizes[rows],
            "sequence_id": sequences.values,
            "offset": segment_start - sequence_start,
            "curve_key": block["curve_key"].take(rows),
        }
    )

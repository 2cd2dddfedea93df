"""Similarity self-join of documents on word n-grams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from moatwatch.llm.frames import DOCUMENT_KEY, join_document_results, document_key
from moatwatch.llm.minhash import Banding
from moatwatch.llm.near_copies import (
    FINGERPRINT_COLUMNS,
    compute_cluster_stats,
    find_cluster_representatives,
    with_fingerprint,
)
from moatwatch.llm.shingles import WordShingles
from moatwatch.llm.verification import Similarity
from moatwatch.operators.joins import lookup

# Any non-whitespace character, as defined by Python's ``str.isspace``.
_WORD_CHARACTER = r"(?U)[^\s\x1c-\x1f]"


def document_similarity(
    ngram: int = 5, threshold: float = 0.8, recall: float = 0.9999, max_bands: int = 48
) -> Similarity:
    """Configure document matching on a word n-gram Jaccard similarity of at least ``threshold``.

    Text is lower-cased and split on whitespace; fewer than ``ngram`` words form a single n-gram.
    MinHash LSH finds a pair exactly at the threshold with probability ``recall``, and more similar
    pairs with higher probability.
    """
    return Similarity(
        WordShingles(ngram), threshold, Banding.tuned(threshold, recall, max_bands)
    )


def find_jaccard_clusters(documents: DataFrame, **options) -> DataFrame:
    """Cluster near-duplicates with a self-join, passing ``options`` to ``document_similarity``.

    Every candidate pair is verified on its full n-gram sets, so there are no false positives.
    Returns one row per input row, with the document key and:

    - ``doc_id``;
    - ``class_id``, the smallest id in the document's connected component, and ``class_size``;
    - ``n_links``, the number of other rows that it matches, including exact duplicates;
    - ``is_duplicate``, false only for the first document of a cluster.

    Null, empty and blank texts match nothing. Duplicate rows match each other and get the same
    result. Null ids sort last, and texts that share an id are ordered by hash. A very long text is
    compared in full, in its own block. Other columns are ignored, and empty input gives an empty
    result.
    """
    keyed_texts = _select_text_with_sort_key(documents)
    cluster_stats = compute_cluster_stats(
        keyed_texts.where(_has_word()), document_similarity(**options)
    )
    representative = coalesce("first", "place")
    return lookup(
        with_fingerprint(keyed_texts), cluster_stats, FINGERPRINT_COLUMNS, "left"
    ).select(
        "place.*",
        representative["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (representative != col("place")).alias("is_duplicate"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, per cluster as defined by ``find_jaccard_clusters``.

    The first document of each cluster is kept, deduplicated on id and text. Matches are not counted
    here, so documents already known to be connected are not compared.
    """
    non_blank_texts = _select_text_with_sort_key(documents).where(_has_word())
    representatives = find_cluster_representatives(
        non_blank_texts, document_similarity(**options)
    ).select("place.*")

    def keep_first_or_blank(df: DataFrame) -> DataFrame:
        return df.where(col("is_first") | ~_has_word()).drop("is_first")

    representative_flags = representatives.select(
        *DOCUMENT_KEY, lit(True).alias("is_first")
    )
    return join_document_results(
        documents, representative_flags, keep_first_or_blank, once=True
    )


def _select_text_with_sort_key(documents: DataFrame) -> DataFrame:
    return documents.select(struct(*document_key(), "doc_id").alias("place"), "text")


def _has_word() -> Column:
    return col("text").rlike(_WORD_CHARACTER).eqNullSafe(True)

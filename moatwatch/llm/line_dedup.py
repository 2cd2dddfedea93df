"""Corpus-wide removal of exact and near-duplicate lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from moatwatch.llm.frames import DOCUMENT_KEY, join_document_results, select_keyed_texts
from moatwatch.llm.minhash import Banding
from moatwatch.llm.near_copies import find_cluster_representatives
from moatwatch.llm.shingles import CharacterShingles
from moatwatch.llm.verification import Similarity

_TRIM_CHARACTERS = " \t\r\f\v"


def line_similarity(
    shingle: int = 5, threshold: float = 0.8, recall: float = 0.995, max_bands: int = 24
) -> Similarity:
    """Configure line matching on a character shingle Jaccard similarity of at least ``threshold``.

    Lines are trimmed and lower-cased, and a line shorter than ``shingle`` forms a single shingle.
    MinHash LSH finds a pair exactly at the threshold with probability ``recall``.
    """
    banding = Banding.tuned(threshold, recall, max_bands)
    return Similarity(CharacterShingles(shingle), threshold, banding)


def dedup_lines(documents: DataFrame, **options) -> DataFrame:
    """Keep only the first line of every connected component of similar lines.

    Text is split on line feeds, and ``options`` are passed to ``line_similarity``. Every candidate
    pair is verified exactly. Lines are ordered by ``doc_id``, then by position in the text.

    Returns every input row with ``text`` rewritten and ``n_lines`` and ``n_lines_removed`` added,
    overwriting existing columns with those names. Other columns pass through.

    Blank lines are always kept. A null text stays null and has no lines; a text that loses all its
    lines becomes empty. Rows with the same id and text are one document and get the same result.
    Null ids sort last, and texts that share an id are ordered by hash. A very long line is compared
    in full, in its own block. Empty input gives an empty result.
    """
    return join_document_results(
        documents,
        find_first_line_occurrences(documents, line_similarity(**options)),
        _rebuild_text,
    )


def drop_repeated_lines(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but add no columns and drop rows left null or blank."""

    def rebuild_non_blank(rows: DataFrame) -> DataFrame:
        return _rebuild_text(rows.where(col("firsts").isNotNull())).drop(
            "n_lines", "n_lines_removed"
        )

    return join_document_results(
        documents,
        find_first_line_occurrences(documents, line_similarity(**options)),
        rebuild_non_blank,
    )


def find_first_line_occurrences(
    documents: DataFrame, similarity: Similarity, min_bytes: int = 1
) -> DataFrame:
    """Collect the line numbers of each cluster's first line into ``firsts``, per document key.

    Lines shorter than ``min_bytes`` after trimming are excluded from clustering.
    """
    lines = select_keyed_texts(documents).select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("number", "line")
    )
    keyed_lines = lines.select(
        struct(*DOCUMENT_KEY, "number").alias("place"),
        _trim_line(col("line")).alias("text"),
    )
    representatives = find_cluster_representatives(
        keyed_lines.where(octet_length("text") >= min_bytes), similarity
    )
    by_document = representatives.select("place.*").groupBy(*DOCUMENT_KEY)
    return by_document.agg(collect_list("number").alias("firsts"))


def _rebuild_text(rows: DataFrame) -> DataFrame:
    lines = col("lines")
    sorted_indices = col("kept")
    blank_indices = transform(lines, lambda line, i: when(_trim_line(line) == "", i))
    retained_indices = concat(array_compact(blank_indices), coalesce("firsts", array()))
    has_text = col("text").isNotNull()
    output_columns = {
        "text": array_join(transform(sorted_indices, lambda i: lines[i]), "\n"),
        "n_lines": when(has_text, size(lines)).otherwise(0),
        "n_lines_removed": when(has_text, size(lines) - size(sorted_indices)).otherwise(
            0
        ),
    }
    return (
        rows.withColumn("lines", split("text", "\n"))
        .withColumn("kept", sort_array(retained_indices))
        .withColumns(output_columns)
        .drop("lines", "kept", "firsts")
    )


def _trim_line(line: Column) -> Column:
    """Trim whitespace only where present, as trimming by a character set scans the whole line."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _TRIM_CHARACTERS)
    )
    return when(needs_trim, btrim(line, lit(_TRIM_CHARACTERS))).otherwise(line)

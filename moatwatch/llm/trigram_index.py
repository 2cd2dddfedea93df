"""An inverted index of the trigrams of documents, built and searched with built-in functions."""

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import groupby
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    when,
)

from moatwatch.llm.frames import DOCUMENT_KEY, select_keyed_texts
from moatwatch.llm.trigram_queries import AllOf, Query, trigrams_in

# A longer text is indexed in stretches, so that its trigrams are never all in memory.
STRETCH_CHARACTERS = 1 << 16


def build_trigram_index(
    documents: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """The postings: a ``trigram`` and the key of a document that has it, in either case.

    Without ``only``, all ASCII trigrams are indexed, and the stored table serves any later rule.
    Texts that are null or shorter than three characters have no postings. Those of repeated rows
    and of very long texts may repeat, which changes no search.
    """
    wanted = r"\p{ASCII}{3}" if only is None else _build_trie_regex(sorted(only))
    found = regexp_extract_all("stretch", lit(f"(?i)(?=({wanted}))"), 1)
    return (
        select_keyed_texts(documents)
        .select(
            *DOCUMENT_KEY,
            explode(_split_overlapping_chunks(col("text"))).alias("stretch"),
        )
        .select(*DOCUMENT_KEY, explode(array_distinct(found)).alias("trigram"))
        .select(lower("trigram").alias("trigram"), *DOCUMENT_KEY)
    )


def search_postings(postings: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """By document key, the numbers of the queries that it satisfies, as ``satisfied``.

    Only the postings of the queries' trigrams are read, and one shuffle by document intersects and
    unites them for all queries. No posting list is ever gathered, so no trigram can be too common.
    """
    wanted = set().union(*map(trigrams_in, queries.values()))
    verdicts = (when(_satisfies(query), number) for number, query in queries.items())
    return (
        postings.where(col("trigram").isin(*wanted))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("trigram").alias("trigrams"))
        .select(*DOCUMENT_KEY, array_compact(array(*verdicts)).alias("satisfied"))
        .where(F.size("satisfied") > 0)
    )


def _satisfies(query: Query) -> Column:
    if isinstance(query, str):
        return array_contains("trigrams", query)
    is_conjunction = isinstance(query, AllOf)
    parts = map(_satisfies, query.parts)
    return reduce(and_ if is_conjunction else or_, parts, lit(is_conjunction))


def _split_overlapping_chunks(text: Column) -> Column:
    """Neighbouring stretches overlap by two characters, so every trigram lies whole in one."""
    size = STRETCH_CHARACTERS
    cut = regexp_extract_all(
        text, lit(f"(?s)(?=(.{{1,{size + 2}}}+)).{{1,{size}}}+"), 1
    )
    return when(octet_length(text) > size, cut).otherwise(array(text))


def _build_trie_regex(strings: list[str]) -> str:
    """Any of the sorted strings, all of one length. A shared beginning is tried only once."""
    if strings == [""]:
        return ""
    branches = [
        f"\\x{ord(first):02x}{_build_trie_regex([text[1:] for text in texts])}"
        for first, texts in groupby(strings, lambda text: text[0])
    ]
    return f"(?:{'|'.join(branches)})" if branches else "(?!)"

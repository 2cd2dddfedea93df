"""Scan documents for credentials, prefiltered by a trigram index. Runs entirely in the JVM."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from moatwatch.llm.frames import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    stage,
)
from moatwatch.llm.trigram_index import build_trigram_index, search_postings
from moatwatch.llm.trigram_queries import MATCH_ALL, build_trigram_query, trigrams_in
from moatwatch.operators.joins import lookup


@dataclass(frozen=True)
class SecretRule:
    """Detects secrets of one ``kind`` as leftmost, non-overlapping matches of a Java ``pattern``.

    A match whose ``group`` is shorter than ``min_length`` is dropped, but still consumes its text.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]{1,100}:[^\s/@]{3,100}@"),
    SecretRule("github", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``kind``, ``start`` and ``end`` for every secret in the full texts.

    A span covers the full match, in zero-based code point offsets with an exclusive end. Spans of
    different rules may overlap. The result also includes the document key and the ``rule`` index.

    A rule runs only on documents that satisfy the trigram query derived from its pattern, or on all
    documents if the pattern has no required trigram. ``postings`` is the precomputed output of
    ``build_trigram_index`` for these documents. If omitted, only the rules' trigrams are indexed.

    Null and empty texts have no secrets. Rows are deduplicated by id and text, and null ids are
    kept. Other columns are ignored, and empty input gives an empty result.
    """
    if not rules:
        raise ValueError("need at least one rule")
    matches = array_compact(
        array(*(_extract_matches(*entry) for entry in enumerate(rules)))
    )
    match_lengths = (
        _with_candidate_rules(documents, rules, postings)
        .select("doc_id", *DOCUMENT_KEY, inline(flatten(matches)))
        .distinct()
    )
    match_window = Window.partitionBy(*DOCUMENT_KEY, "doc_id", "rule").orderBy("number")
    start = (col("end") - col("length")).alias("start")
    kind = get(lit([rule.kind for rule in rules]), col("rule")).alias("kind")
    return (
        match_lengths.withColumn(
            "end", F.sum(col("gap") + col("length")).over(match_window)
        )
        .where("is_long_enough")
        .select("doc_id", kind, start, "end", "rule", *DOCUMENT_KEY)
    )


def mark_secrets(documents: DataFrame, **options) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each match from ``find_secrets``.

    Matches are sorted by start offset, then by rule order. The array is empty for clean, empty or
    null texts. All rows and columns are preserved, except an existing ``secrets`` column.
    """
    sorted_spans = sort_array(collect_list(struct("start", "rule", "end", "kind")))
    spans = transform(
        sorted_spans, lambda span: struct(span.kind, span.start, span.end)
    )
    secrets = (
        find_secrets(documents, **options)
        .groupBy(*DOCUMENT_KEY)
        .agg(spans.alias("secrets"))
    )

    def fill_null_secrets(df: DataFrame) -> DataFrame:
        return df.withColumn("secrets", coalesce("secrets", array()))

    return join_document_results(documents, stage(secrets), fill_null_secrets)


def _with_candidate_rules(
    documents: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """Return the texts with ``to_try``, the indices of the rules that pass the trigram filter."""
    texts = documents.select("doc_id", *document_key(), "text")
    queries = dict(enumerate(build_trigram_query(rule.pattern) for rule in rules))
    indexed = {
        rule_index: query for rule_index, query in queries.items() if query != MATCH_ALL
    }
    unindexed = [rule_index for rule_index in queries if rule_index not in indexed]
    unindexed_col = lit(unindexed).cast("array<int>")
    if not indexed:
        return texts.withColumn("to_try", unindexed_col)
    if postings is None:
        postings = build_trigram_index(
            documents, set().union(*map(trigrams_in, indexed.values()))
        )
    candidates = stage(search_postings(postings, indexed))
    texts = lookup(texts, candidates, DOCUMENT_KEY, "left" if unindexed else "inner")
    return texts.withColumn(
        "to_try", concat(unindexed_col, coalesce("satisfied", array()))
    )


def _extract_matches(rule_index: int, rule: SecretRule) -> Column:
    """Return each match's length and preceding ``gap``, as Spark cannot list match offsets."""
    text, pattern = col("text"), lit(rule.pattern)
    full_matches = regexp_extract_all(text, pattern, 0)
    # Splitting yields a gap before every match except a zero-length match at the start.
    gaps = array_prepend(split(text, pattern), "")
    match_parts = arrays_zip(
        F.slice(gaps, -size(full_matches) - 1, size(full_matches)).alias("gap"),
        full_matches.alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("group"),
    )

    def build_match_struct(match: Column, match_index: Column) -> Column:
        return struct(
            lit(rule_index).alias("rule"),
            match_index.alias("number"),
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["group"]) >= rule.min_length).alias("is_long_enough"),
        )

    has_match = array_contains("to_try", rule_index) & rlike(text, pattern)
    return when(has_match, transform(match_parts, build_match_struct))

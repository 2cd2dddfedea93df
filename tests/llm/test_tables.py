"""Test queries on the sample tables, and all operators on empty input and column collisions."""

import zlib
from importlib.resources import files

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from moatwatch.definitions import has_sql_definition
from moatwatch.llm import queries
from moatwatch.llm.decontamination import flag_contaminated
from moatwatch.llm.frames import read_table
from moatwatch.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_profiles,
)
from moatwatch.llm.line_dedup import dedup_lines
from moatwatch.llm.passage_dedup import dedup_passages
from moatwatch.llm.secret_scan import mark_secrets
from moatwatch.llm.token_counts import count_tokens
from moatwatch.llm.toxicity import Dictionaries, ToxicityModel, score_toxicity
from tests.llm.corpus import make_dataframe
from tests.support import assert_same_rows

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")

QUERIES = [
    queries.hamming_neighbours,
    queries.hilbert_packing,
    queries.url_verdicts,
    queries.document_languages,
    queries.benchmark_contamination,
    queries.line_dedup,
    queries.passage_dedup,
    queries.toxicity_scores,
    queries.token_counts,
    queries.jaccard_join,
    queries.secret_scan,
    queries.phrase_collocations,
    queries.whitened_embeddings,
]

UNTRAINED_MODEL = ToxicityModel(
    Dictionaries(b"\xff" * 8, b"\xff" * 8), 1, (-1.0, 0.0, 0.0, 0.0)
)

# Transforms that pass extra columns through, keyed by one of the columns they add.
TRANSFORMS_BY_ADDED_COLUMN = {
    "n_lines": dedup_lines,
    "spans": dedup_passages,
    "n_tokens": count_tokens,
    "secrets": mark_secrets,
    "contaminated": lambda df: flag_contaminated(df, df.withColumn("item_id", lit(1))),
    "score": lambda df: identify_languages(df, train_language_profiles(df)),
    "predicted": lambda df: score_toxicity(df, UNTRAINED_MODEL),
}


@pytest.fixture(scope="module")
def no_rows_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-rows")
    for name in (f"{table}.parquet" for table in TABLES):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), data_dir / name
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


@pytest.mark.parametrize("added", TRANSFORMS_BY_ADDED_COLUMN)
def test_extra_columns_pass_through_unless_overwritten_by_output(spark, added):
    conflicting_columns = [
        "key",
        "text_hash",
        "firsts",
        "lines",
        "place",
        "lang",
        "_input_0",
        "odd.`name",
    ]
    df = make_dataframe(spark, [(1, "a b c d e")]).withColumns(
        {n: lit(n) for n in [*conflicting_columns, added]}
    )
    (result,) = TRANSFORMS_BY_ADDED_COLUMN[added](df).collect()
    assert result[: 2 + len(conflicting_columns)] == (
        1,
        "a b c d e",
        *conflicting_columns,
    )
    assert result[added] != added and result.__fields__.count(added) == 1


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if has_sql_definition(query)]
)
def test_query_matches_sql_definition(spark, medium_dir, query):
    statement = (files("moatwatch.llm") / "sql" / f"{query.__name__}.sql").read_text(
        "utf-8"
    )
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(statement).to_arrow_table()
    result = query(spark, medium_dir)
    assert result.columns == expected.schema.names
    assert_same_rows(result, expected)


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    labels = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, medium_dir).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) > 0.9 * len(is_correct) > 150


def test_language_filter_rejects_unseen_language_and_keeps_others(spark, medium_dir):
    documents = read_table(spark, medium_dir, "documents")
    filtered_df = filter_by_language_score(
        documents, train_language_profiles(documents.where("lang <> 'de'"))
    )
    counts_before, counts_after = (
        dict(df.groupBy("lang").count().collect()) for df in (documents, filtered_df)
    )
    assert counts_after.pop("de", 0) < 0.2 * counts_before.pop("de")
    assert counts_after == counts_before


def test_toxicity_accuracy_on_held_out_documents(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels")
    rows = queries.toxicity_scores(spark, medium_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    num_errors = sum(row.predicted != row.toxic for row in held_out)
    assert num_errors <= sum(row.toxic for row in held_out) / 2

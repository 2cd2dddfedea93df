"""Test the pipeline end to end on a corpus with one synthetic case per stage."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from moatwatch.llm.frames import read_table
from moatwatch.llm.pretokens import load_tokenizer

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)


def _write_data_dir(path, documents: list[dict], benchmark_text: str) -> str:
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA), path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}), path / "benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages_and_packs_clean_documents_intact(
    spark, writer, tmp_path
):
    letters = "eeeeeettttaaaooiinnsshrdlu"
    sizes = (90, 30_000, 12, 20, 40)
    clean_text, long_text, footer, benchmark_text, short_text = (
        writer.text(size, letters) for size in sizes
    )
    rewrapped = "\n".join(
        " ".join(clean_text.split()[start : start + 9]) for start in range(0, 90, 9)
    )
    texts = {
        1: f"{clean_text}\n{footer}",
        2: f"{footer}!\n{long_text}",
        3: f"{clean_text}\n{footer}",
        4: f"{rewrapped} {footer}",
        5: f"{writer.text(99, letters)} {benchmark_text} {writer.text(99, letters)}",
        6: "404 - 2024",
        7: "汉字没有空格",
        8: None,
        9: writer.text(90, "kkkyyzwvpae"),
        None: short_text,
    }
    rows = [
        {"doc_id": n, "text": texts[n], "lang": "xx" if n == 2 else None} for n in texts
    ]
    chunks_df = corpus_pipeline.run(
        spark, _write_data_dir(tmp_path, [*rows, rows[0]], benchmark_text)
    ).sort("start")
    tokens_by_doc = {}
    for chunk in chunks_df.collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    decode = load_tokenizer().decode
    assert {doc_id: decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()} == {
        1: texts[1],
        2: long_text,
        None: texts[None],
    }


@pytest.mark.parametrize("size", [0, 1])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_schema_with_empty_input_or_extra_columns(
    spark, tmp_path, name, size
):
    row = {"doc_id": 1, "text": "some words", "lang": "xx", "n_chars": 10}
    data_dir = _write_data_dir(tmp_path, [row] * size, "words of another text")
    extra_columns = {
        name: lit(name) for name in ("score", "n_lines", "rank", "count", "row", "key")
    }
    documents = read_table(spark, data_dir, "documents").withColumns(extra_columns)
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, data_dir)
    if name == "packing":
        assert result.count() == size
    else:
        assert (result.dtypes, result.collect()) == (
            documents.dtypes,
            documents.collect(),
        )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("line_dedup", [None, 3, 3]),
        ("jaccard_join", [None, 1, 2, 3]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_null_empty_and_duplicate_rows(spark, tmp_path, name, kept):
    texts = [
        (1, None),
        (2, ""),
        *((n, "some words") for n in (3, 3, 4)),
        (None, "more swords"),
    ]
    rows = [{"doc_id": n, "text": text, "lang": n and "xx"} for n, text in texts]
    data_dir = _write_data_dir(tmp_path, rows, "words of another text")
    documents = read_table(spark, data_dir, "documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, data_dir)
    assert [row.doc_id for row in result.orderBy("doc_id").collect()] == kept

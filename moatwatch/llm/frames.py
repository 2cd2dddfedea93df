"""Shared DataFrame helpers for corpus operators: table loading, document keys and staging."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from moatwatch import workspace
from moatwatch.operators.joins import lookup
from moatwatch.operators.ranking import top_n_per_group
from moatwatch.session import session_settings

DOCUMENT_KEY = ("doc_order", "text_hash")

_NULL_ID_SORT_KEY = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, either a single file or a directory, from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared workspace, clean up its shuffle files, and read it back."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(df.sparkSession, cleanup_conf):
        return workspace.stage(df)


def document_key() -> list[Column]:
    """Return the key columns that identify a document, even with duplicate or null IDs.

    Rows with the same ID and text are the same document. Keys sort by ID, with nulls last.
    """
    sort_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY))
    return [sort_key.alias("doc_order"), xxhash64("text").alias("text_hash")]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the document key and text to avoid name collisions with operator columns."""
    return documents.select(*document_key(), "text")


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    once: bool = False,
) -> DataFrame:
    """Left-join per-document results onto the input rows, appending them after the input columns.

    ``results`` must have at most one row per document key. ``postprocess`` receives the joined rows,
    including ``text``, with null results for unmatched documents. It must pass through columns it
    does not recognize. Any other column it returns is treated as a result and replaces the input
    column of the same name. If ``once`` is set, rows are deduplicated by document key.
    """
    aliases = {name: f"_input_{i}" for i, name in enumerate(documents.columns)}
    passthrough_cols = [
        _quoted_col(name).alias(alias) for name, alias in aliases.items()
    ]
    keyed = documents.select(*document_key(), "text", *passthrough_cols)
    if once:
        tiebreaker = struct(
            *(alias for name, alias in aliases.items() if name != "text")
        )
        keyed = top_n_per_group(
            keyed, DOCUMENT_KEY, [xxhash64(tiebreaker.cast("string"))], 1
        ).drop("rank")
        # Deduplication removes key skew, so a plain join can reuse its shuffle.
        joined = keyed.join(results, list(DOCUMENT_KEY), "left")
    else:
        joined = lookup(keyed, results, DOCUMENT_KEY, "left")
    return _restore_columns(postprocess(joined).drop(*DOCUMENT_KEY), aliases)


def with_struct_fields(df: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in names})


def _restore_columns(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    columns = {name.lower(): col(alias).alias(name) for name, alias in aliases.items()}
    columns |= {name: col(name) for name in df.columns if name not in aliases.values()}
    return df.select(*columns.values())


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")

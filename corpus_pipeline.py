"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder, and processes the
full output of the previous stage. All but the last return the ``documents`` columns and pass
through any extra columns, regardless of name. Every stage reads texts without truncation, keeps
null ids and accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from moatwatch.folders import Folder
from moatwatch.llm.decontamination import drop_contaminated
from moatwatch.llm.frames import read_table
from moatwatch.llm.jaccard_join import drop_near_duplicates
from moatwatch.llm.language_id import filter_by_language_score, train_language_profiles
from moatwatch.llm.line_dedup import drop_repeated_lines
from moatwatch.llm.packing import pack_in_hilbert_order
from moatwatch.llm.queries import END_OF_DOCUMENT_ID
from moatwatch.workspace import new_scratch_path, temporary_folders


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages.

    Null and empty texts are dropped, and duplicate rows are kept or dropped together. Unlabelled
    rows are scored like any other. Raises ``ValueError`` if the corpus has words but no labels.
    """
    return filter_by_language_score(docs, train_language_profiles(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that end up blank.

    The line with the lowest id is kept (nulls last). Null and empty texts are dropped as blank.
    Rows with the same id and text get the same result. ``n_chars`` is recomputed.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near duplicates.

    The document with the lowest id is kept (nulls last). Null and empty texts never match and are
    kept. Rows with the same id and text are deduplicated to one row.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data folder's benchmark table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks and their token ids into sequences of 2048 tokens.

    A null or empty text yields only the end-of-document token. Duplicate rows are each packed, and
    ties on the Hilbert curve are broken by id. Extra columns are dropped.
    """
    return pack_in_hilbert_order(docs, END_OF_DOCUMENT_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet on shared storage.

    Once a stage's output is written, its temporary files and the previous output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with temporary_folders():
            stage(spark, docs, sf_dir).write.parquet(path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(path)
        previous_output = Folder(spark, path)
    return docs

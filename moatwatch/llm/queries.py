"""Queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
)

from moatwatch.llm.collocations import find_collocations
from moatwatch.llm.decontamination import flag_contaminated
from moatwatch.llm.frames import DOCUMENT_KEY, read_table, stage
from moatwatch.llm.hamming_search import find_nearest_codes, sign_bits
from moatwatch.llm.jaccard_join import find_jaccard_clusters
from moatwatch.llm.language_id import identify_languages, train_language_profiles
from moatwatch.llm.line_dedup import dedup_lines
from moatwatch.llm.packing import pack_in_hilbert_order
from moatwatch.llm.passage_dedup import dedup_passages
from moatwatch.llm.secret_scan import GENERIC_RULES, mark_secrets
from moatwatch.llm.token_counts import count_tokens
from moatwatch.llm.toxicity import score_toxicity, train_toxicity
from moatwatch.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from moatwatch.llm.whitening import (
    fit_whitening,
    identity_error,
    quantize_vector,
    whiten,
    with_deviation,
)

END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 512
QUERY_ID_STEP = 100
GRID_STEPS, GRID_SHIFT = 64, 1_000_000
WHITENED_COMPONENTS = 16
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by Hamming distance on sign bits."""
    codes = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), sign_bits(col("embedding")).alias("code")
    )
    return find_nearest_codes(codes, codes.where(col("id") % QUERY_ID_STEP == 0), k=10)


def hilbert_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    chunks = pack_in_hilbert_order(_read_texts(spark, data_dir), END_OF_DOCUMENT_ID)
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to models trained from them."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with a 25% holdout."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    profiles = train_language_profiles(documents.where("NOT held_out"))
    predictions = identify_languages(documents, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, data_dir), benchmark).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    return dedup_lines(_read_texts(spark, data_dir))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and 50-word passages across the corpus."""
    return dedup_passages(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    documents = _read_texts(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 512 tokens."""
    # Count bytes first to keep the text column out of the join.
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    counts = count_tokens(_read_texts(spark, data_dir).withColumn("n_bytes", n_bytes))
    return counts.drop("text").withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matching documents."""
    return find_jaccard_clusters(_read_texts(spark, data_dir)).drop(*DOCUMENT_KEY)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic-rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return mark_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to five words by association score."""
    aliases = {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    return find_collocations(
        read_table(spark, data_dir, "documents")
    ).withColumnsRenamed(aliases)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each embedding using the top 16 principal components of the distinct embeddings."""
    quantized = quantize_vector(col("embedding"), GRID_STEPS, GRID_SHIFT).alias("point")
    points = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    distinct_points = stage(points.select("point").distinct())
    model = fit_whitening(distinct_points, "point", WHITENED_COMPONENTS)
    whitened = with_deviation(
        whiten(points, "point", model), "point", distinct_points, model
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained).cast("array<double>"), "pos").alias("explained"),
        lit(identity_error(distinct_points, "point", model)).alias("identity_error"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check if the CRC32 of the ``doc_id`` string modulo ``of`` equals ``fold``. False if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)

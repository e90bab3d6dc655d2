"""Queries that apply each operator to a full table in a corpus directory, using production settings.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``. The SQL constant
that follows a query is its DuckDB reference implementation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.embedding_dedup import embedding_components
from wakeline.llm.html_text import extract_main_text
from wakeline.llm.language_model import train_language_model
from wakeline.llm.line_dedup import dedup_lines
from wakeline.llm.mixing import Mixture, schedule_blocks
from wakeline.llm.quality import QualityClassifier
from wakeline.llm.simhash import simhash_components
from wakeline.llm.tokenization import encode_texts, load_model
from wakeline.llm.top_k import top_k_search
from wakeline.llm.vectors import quantize

MIN_QUALITY = 0.3
# With N folds, one in N documents is held out of training for evaluation.
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` is in the holdout set. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(0)
        .alias("held_out")
    )


def train_quality_classifier(
    documents: DataFrame, source_dir: str
) -> QualityClassifier:
    """Fit the classifier on the documents that have a quality label, excluding the holdout set."""
    labels = read_table(documents.sparkSession, source_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return QualityClassifier.fit(documents, labels.filter(~held_out(QUALITY_FOLDS)))


def source_mix(
    spark: SparkSession,
    source_dir: str,
    *,
    exponent: float = 0.5,
    block_size: int = 8192,
) -> DataFrame:
    """Assign each document chunk a slot in a temperature-scaled mixture that downweights large sources."""
    documents = read_table(spark, source_dir, "documents")
    return schedule_blocks(documents, Mixture.tempered(documents, exponent), block_size)


def document_quality(
    spark: SparkSession, source_dir: str, *, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Return each document's quality score and predicted label."""
    documents = read_table(spark, source_dir, "documents")
    score = train_quality_classifier(documents, source_dir).score("text")
    scored = documents.select("doc_id", held_out(QUALITY_FOLDS), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def embedding_duplicates(
    spark: SparkSession, source_dir: str, *, min_cosine: float = 0.98
) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and the representative to keep."""
    return embedding_components(read_table(spark, source_dir, "embeddings"), min_cosine)


def nearest_embeddings(
    spark: SparkSession, source_dir: str, *, k: int = 10
) -> DataFrame:
    """Run an exact top-k inner product search for ids divisible by 100, on embeddings quantized to steps of 1/1024."""
    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", 1024).alias("embedding")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.steps, c.steps)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, source_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate lines. Return each document's total and dropped line counts, and a hash of its remaining text."""
    text_hash = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return dedup_lines(documents).select("doc_id", "n_lines", "n_dropped", text_hash)


REPEATED_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT doc_id, place, line, coalesce(doc_id != keeper, false) AS goes FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def document_perplexity(
    spark: SparkSession, source_dir: str, *, order: int = 3
) -> DataFrame:
    """Score every document with an n-gram language model trained on the documents outside the holdout set."""
    documents = read_table(spark, source_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(documents.filter(~is_held_out), order)
    train_tokens = F.lit(model.training_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component id."""
    components = simhash_components(read_table(spark, source_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_round_trip(
    spark: SparkSession, source_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Return each document's token count, and hashes of its token ids and decoded text."""
    encoded = encode_texts(
        read_table(spark, source_dir, "documents"),
        load_model(model_file),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

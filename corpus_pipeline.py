"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All stages except the last return the ``documents`` columns. See each operator's docstring for
edge-case handling. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.line_dedup import dedup_lines
from wakeline.llm.mixing import Mixture, mix_documents
from wakeline.llm.queries import MIN_QUALITY, read_table, train_quality_classifier
from wakeline.llm.simhash import drop_near_duplicates
from wakeline.llm.tokenization import encode_texts, load_model
from wakeline.storage import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the quality labels in ``sf_dir``. Null text is scored as empty."""
    return train_quality_classifier(docs, sf_dir).keep(
        docs.select(DOCUMENT_COLUMNS), MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents and recompute ``n_chars``. No rows are dropped."""
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Texts without words form one group; rows with a null id are dropped."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, radius=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, downsampling sources that exceed their share."""
    return mix_documents(docs.select(DOCUMENT_COLUMNS), Mixture.tempered(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as EOS-terminated ``ids`` and flag lossless round trips. Null text is treated as empty."""
    encoded_df = encode_texts(
        docs.select(DOCUMENT_COLUMNS), load_model(), round_trip=True
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    n_tokens = F.size("ids").cast("bigint")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        n_tokens.alias("n_tokens"),
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

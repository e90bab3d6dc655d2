"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) for scoring documents by perplexity.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an EOS token. BOS tokens pad the
context of the first words. Let c be an n-gram's raw count at the highest order, and its continuation count (the number
of distinct preceding words) at lower orders. Then

    p(word | context) = (c - discount(c) + backoff_mass(context) * p(word | shorter context)) / total(context)

where ``backoff_mass`` is the sum of the discounts within the context. Unigrams back off to a uniform distribution over
the vocabulary plus one unknown token. The model stores exact counts and, by default, prunes no n-grams.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from wakeline.llm.batches import (
    TextSegments,
    lengths_to_offsets,
    splitmix64,
    slice_batches_by_text,
)
from wakeline.llm.hash_arrays import HashTable, store_shard
from wakeline.llm.ngram_counts import (
    HIGHEST_COUNT,
    SHARD_PAYLOAD_SCHEMA,
    NUM_STATISTICS,
    Ngrams,
    store_counts,
    summarize_counts,
)
from wakeline.storage import Folder, materialize, create_scratch_folder

UNKNOWN_ID, BEGIN_ID, FIRST_WORD_ID = 0, 1, 2
# Words are never empty, so this cannot collide with a real word.
EOS_TOKEN = b""
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1
# Keep counting parallel even for small models.
MIN_SHARDS = 8

_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_rows: int = 1_000_000,
    drop_singletons: bool = False,
) -> LanguageModel:
    """Train a model on the full ``text`` of every document and write it to a new ``folder``.

    ``folder`` defaults to a scratch folder that lasts until the application ends.

    Each task holds one shard of about ``shard_rows`` n-grams, at roughly 150 bytes each, and scoring workers memory-map
    all shards. Increase ``shard_rows`` with the corpus size to stay within a few thousand shards. Null texts are
    treated as empty, and rows are not deduplicated. A model trained on no texts contains only the unknown token.

    With ``drop_singletons``, bigrams and longer n-grams with a count of one are fully discounted and can be pruned.
    This shrinks the model to a fraction of its size while its probabilities still sum to one.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select("text")
    folder = folder or create_scratch_folder(spark, "language-model")
    arrays_uri = Folder(spark, f"{folder}/arrays").uri()
    _store_vocabulary(texts, arrays_uri, shard_rows).write.parquet(
        f"{folder}/vocabulary"
    )
    vocabulary = _TableMetadata.of(
        spark.read.parquet(f"{folder}/vocabulary").collect(), arrays_uri
    )
    shards = max(math.ceil(vocabulary.total / shard_rows), MIN_SHARDS)
    payloads = texts.mapInArrow(
        partial(_count_ngrams, vocabulary=vocabulary, order=order, shards=shards),
        SHARD_PAYLOAD_SCHEMA,
    )
    manifest = store_counts(payloads, order, shards, arrays_uri, drop_singletons)
    settings = {"shards": F.lit(shards), "has_singletons": F.lit(not drop_singletons)}
    _release_finished_shuffles(spark)
    manifest.withColumns(settings).write.parquet(f"{folder}/orders")
    return load_language_model(spark, folder)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a stored model from its shard manifests, without opening the shard files."""
    arrays_uri = Folder(spark, f"{folder}/arrays").uri()
    vocab_rows, ngram_rows = (
        spark.read.parquet(f"{folder}/{name}").collect()
        for name in ("vocabulary", "orders")
    )
    orders = sorted({row.ngram_order for row in ngram_rows})
    tables = [
        _TableMetadata.of(
            [row for row in ngram_rows if row.ngram_order == n], arrays_uri
        )
        for n in orders
    ]
    return LanguageModel(
        _TableMetadata.of(vocab_rows, arrays_uri),
        tuple(tables),
        all(row.has_singletons for row in ngram_rows),
    )


@dataclass(frozen=True)
class _TableMetadata:
    """Shard files and count statistics for the vocabulary or for one n-gram order."""

    files: Mapping[int, str]
    shards: int
    total: int
    by_count: np.ndarray

    @classmethod
    def of(cls, manifest: Sequence[Row], folder_uri: str) -> _TableMetadata:
        return cls(
            files={row.shard: f"{folder_uri}/{row.file}" for row in manifest},
            shards=manifest[0].shards if manifest else 1,
            total=sum(row.total for row in manifest),
            by_count=sum(
                (np.array(row.by_count) for row in manifest),
                np.zeros(HIGHEST_COUNT + 1, np.int64),
            ),
        )

    def open(self, width: int) -> HashTable:
        return HashTable.open(self.files, self.shards, width)


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: _TableMetadata
    """Word ids and counts, keyed by word hash."""
    orders: tuple[_TableMetadata, ...]
    """N-gram statistics for each order, keyed by the hash of the n-gram's token ids."""
    has_singletons: bool

    @property
    def training_tokens(self) -> int:
        return self.vocabulary.total

    @property
    def vocabulary_size(self) -> int:
        return int(self.vocabulary.by_count.sum())

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each (``doc_id``, ``text``) row without a shuffle, treating null texts as empty.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (log10 probability),
        ``base_score`` (log10 probability under a smoothed unigram model) and ``perplexity``. Other columns are dropped.
        """
        texts = documents.select("doc_id", "text")
        schema = StructType([texts.schema[0], *StructType.fromDDL(_SCORE_SCHEMA)])
        return texts.mapInArrow(self._score_batches, schema)

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = self.vocabulary.open(2)
        tables = [
            table.open(1 if table is self.orders[-1] else NUM_STATISTICS)
            for table in self.orders
        ]
        base_total = self.training_tokens + BASE_SMOOTHING * (self.vocabulary_size + 1)
        for batch in slice_batches_by_text(batches):
            tokens = _Tokens.of(batch["text"], vocabulary, max(1, len(tables)))
            score = tokens.sum(np.log10(self._probabilities(tokens, tables)))
            columns = {
                "doc_id": batch.column(0),
                "n_tokens": tokens.lengths,
                "n_known": tokens.sum(
                    (tokens.counts > 0).astype(np.int64)[tokens.codes]
                ),
                "base_score": tokens.sum(
                    np.log10((tokens.counts + BASE_SMOOTHING) / base_total)[
                        tokens.codes
                    ]
                ),
                "score": score,
                "perplexity": 10 ** (-score / tokens.lengths),
            }
            yield pa.record_batch(columns)

    def _probabilities(self, tokens: _Tokens, tables: list[HashTable]) -> np.ndarray:
        """Compute token probabilities by interpolating from the lowest order to the highest.

        An n-gram's context is the (n-1)-gram that ends at the previous token.
        """
        uniform = 1 / (self.vocabulary_size + 1)
        if not tables:
            return np.full(len(tokens.codes), uniform)
        unigrams = self.orders[0]
        hashes = splitmix64(tokens.ids)
        count, *context = tables[0].find(hashes)
        discount = discounts(unigrams.by_count)
        backoff_mass = (
            discount.take(np.arange(HIGHEST_COUNT + 1), mode="clip") @ unigrams.by_count
        )
        probability = (
            (count - discount.take(count, mode="clip") + backoff_mass * uniform)
            / unigrams.total
        )[tokens.codes]
        ids, hashes, context = (
            tokens.ids[tokens.codes],
            hashes[tokens.codes],
            [c[tokens.codes] for c in context],
        )
        for ngrams, table in zip(self.orders[1:], tables[1:]):
            discount = discounts(ngrams.by_count)
            if not self.has_singletons:
                discount[1] = 1
            total = np.roll(context[0], 1)
            backoff_mass = np.roll(sum(map(np.multiply, discount[1:], context[1:])), 1)
            hashes = splitmix64(np.roll(hashes, 1) + ids)
            count, *context = table.find(hashes)
            mass = (
                count - discount.take(count, mode="clip") + backoff_mass * probability
            )
            np.divide(mass, total, out=probability, where=total > 0)
        return probability


def discounts(by_count: Sequence[int]) -> np.ndarray:
    """Estimate the Kneser-Ney discounts for counts of 0, 1, 2 and 3+ from the n-gram count histogram."""
    if all(by_count[1:5]):
        base_discount = by_count[1] / (by_count[1] + 2 * by_count[2])
        estimates = [
            count - (count + 1) * base_discount * by_count[count + 1] / by_count[count]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array(FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class _Tokens:
    """Texts flattened into one token sequence, each padded with BOS tokens so that no n-gram spans two texts."""

    codes: np.ndarray
    """Each token's index into ``ids`` and ``counts``."""
    ids: np.ndarray
    counts: np.ndarray
    is_predicted: np.ndarray
    """False for BOS tokens."""
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: HashTable, order: int) -> _Tokens:
        words = TextSegments.words(texts)
        ids, counts = vocabulary.find(_hash_distinct_words(words))
        eos_code = len(words.distinct)
        bos_code = len(words.distinct) + 1
        lengths = np.bincount(words.owners, minlength=len(texts)) + 1
        end_offsets = np.cumsum(lengths + order - 1)
        codes = np.full(end_offsets[-1], bos_code)
        codes[np.arange(len(words.codes)) + words.owners * order + order - 1] = (
            words.codes
        )
        codes[end_offsets - 1] = eos_code
        return cls(
            codes,
            np.r_[ids, BEGIN_ID].astype(np.uint64),
            np.r_[counts, 0],
            codes != bos_code,
            lengths,
        )

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text, including EOS and excluding BOS tokens."""
        return np.add.reduceat(
            values[self.is_predicted], lengths_to_offsets(self.lengths)[:-1]
        )


def _hash_distinct_words(words: TextSegments) -> np.ndarray:
    """Return the hashes of the distinct words, followed by the hash of the EOS token."""
    word_bytes = [
        *words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        EOS_TOKEN,
    ]
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text(batches):
        words = TextSegments.words(batch["text"])
        counts = np.r_[np.bincount(words.codes), len(batch)]
        yield pa.record_batch(
            [_hash_distinct_words(words).view(np.int64), counts], ["word", "count"]
        )


def _store_vocabulary(texts: DataFrame, folder_uri: str, shard_rows: int) -> DataFrame:
    """Count words, write the vocabulary shards and return a manifest with one row per shard."""
    partial_counts = texts.mapInArrow(_count_words, "word bigint, count bigint")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # A power-of-two shard count maps Spark's signed hashes and NumPy's unsigned hashes to the same shards.
    shards = 1 << (word_counts.count() // shard_rows).bit_length()

    def write_shard(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        hashes = rows["word"].to_numpy().view(np.uint64)
        sort_indices = np.argsort(hashes)
        counts = rows["count"].to_numpy()[sort_indices]
        ids = np.empty(len(rows), np.int64)
        # Interleave ids across shards so they are unique and increase as words get rarer, without a global sort.
        ids[np.argsort(-counts, kind="stable")] = (
            FIRST_WORD_ID + shard + shards * np.arange(len(rows))
        )
        file = store_shard(
            folder_uri, hashes[sort_indices], [ids, counts], tail_bits=64
        )
        return pa.Table.from_pylist(
            [
                {
                    "shard": shard,
                    "shards": shards,
                    "file": file,
                    **summarize_counts(counts),
                }
            ]
        )

    schema = (
        "shard bigint, shards bigint, file string, total bigint, by_count array<bigint>"
    )
    return (
        word_counts.withColumn("shard", F.pmod("word", shards))
        .groupBy("shard")
        .applyInArrow(write_shard, schema)
    )


def _release_finished_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark cleans up unused shuffle files.

    Spark deletes a shuffle's files only once its plan is garbage-collected, which may otherwise take half an hour.
    """
    gc.collect()
    spark._jvm.System.gc()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    vocabulary: _TableMetadata,
    order: int,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    vocab_table = vocabulary.open(2)
    for batch in slice_batches_by_text(batches):
        tokens = _Tokens.of(batch["text"], vocab_table, order)
        ids, ends = tokens.ids[tokens.codes], np.flatnonzero(tokens.is_predicted)
        yield Ngrams(
            [ids[ends - lag] for lag in reversed(range(order))],
            [np.ones(len(ends), bool)],
        ).parcels(shards)

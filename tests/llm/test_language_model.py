"""Tests for the n-gram language model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_records, sample_dir, collect_sorted_tuples
from wakeline.llm.language_model import (
    discounts,
    load_language_model,
    train_language_model,
)
from wakeline.llm.ngram_counts import Ngrams
from wakeline.llm.queries import document_perplexity

BEGIN, END = " begin", " end"


def tokenize(text: str | None) -> list[str]:
    return [
        *re.findall(
            r"[^\x20\x09-\x0d]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END,
    ]


class ReferenceModel:
    def __init__(
        self, texts: list[str | None], order: int, drop_singletons: bool = False
    ):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            n = Counter(counts.values())
            y = n[1] / max(1, n[1] + 2 * n[2])
            estimates = [
                c - (c + 1) * y * n[c + 1] / n[c] if n[c] and n[4] else 0
                for c in (1, 2, 3)
            ]
            self.discounts[length] = (
                [0, *estimates] if min(estimates) > 0 else [0, 0.5, 1, 1.5]
            )
            if drop_singletons and length > 1:
                self.discounts[length][1] = 1
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def ngrams(self, text: str | None) -> list[tuple[str, ...]]:
        padded = [BEGIN] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[start:] for start in range(self.order))))

    def probability(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.totals[context]:
            return backoff_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * backoff_prob
        ) / self.totals[context]

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([prose(seed) for seed in range(50)], 3)
    words = [word for (word,) in model.counts[1]] + ["unseen"]
    for context in [
        (BEGIN, BEGIN),
        ("ka", "lo"),
        ("unseen", "ka"),
        tuple(tokenize(prose(0))[:2]),
    ]:
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_edge_case_scores_match_reference(spark, tmp_path, order):
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(40)), *["hot pair " * 300] * 30]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(3),
        prose(100),
        "never seen before",
        "HOT pair unseen hot pair",
    ]
    model_dir = f"{tmp_path}/language model"
    train_df = with_clashing_columns(
        create_documents_df(spark, train_texts), "word", "count", "shard"
    )
    train_language_model(train_df, order, model_dir, shard_rows=4000)
    scored_df = load_language_model(spark, model_dir).score(
        with_clashing_columns(create_documents_df(spark, texts), "score")
    )
    actual = sorted(collect_records(scored_df), key=lambda row: row["doc_id"])
    reference = ReferenceModel(train_texts, order)
    assert [row["score"] for row in actual] == pytest.approx(
        [reference.score(text) for text in texts], rel=1e-9
    )
    assert all(
        row["perplexity"] == pytest.approx(10 ** (-row["score"] / row["n_tokens"]))
        for row in actual
    )


def test_sample_scores_match_reference(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("documents", "sf0.001")
    }
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    reference = ReferenceModel(train_texts, 3)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    actual = collect_records(document_perplexity(spark, sample_dir("sf0.001")))
    assert len(actual) == len(texts)
    for row in actual:
        tokens, total = tokenize(texts[row["doc_id"]]), counts.total()
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out,
            total,
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        assert (row["base_score"], row["score"]) == pytest.approx(
            (base_score, reference.score(texts[row["doc_id"]])), rel=1e-9
        )
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )


def test_singleton_pruning_shrinks_model_and_preserves_normalization(spark, tmp_path):
    train_texts = [prose(seed, 400) for seed in range(40)]
    texts = [prose(1, 400), prose(99), "ka unseen"]
    sizes = []
    for name, prune in [("full", False), ("small", True)]:
        model = train_language_model(
            create_documents_df(spark, train_texts),
            3,
            f"{tmp_path}/{name}",
            drop_singletons=prune,
        )
        sizes.append(
            sum(file.stat().st_size for file in (tmp_path / name / "arrays").iterdir())
        )
    reference = ReferenceModel(train_texts, 3, drop_singletons=True)
    assert sum(
        reference.probability(("ka", "lo", *word))
        for word in [*reference.counts[1], ["unseen"]]
    ) == pytest.approx(1)
    scores = [
        score
        for _, score in collect_sorted_tuples(
            model.score(create_documents_df(spark, texts)), "doc_id", "score"
        )
    ]
    assert (
        scores == pytest.approx(list(map(reference.score, texts)), rel=1e-9)
        and sizes[1] < 0.5 * sizes[0]
    )


def test_empty_training_set_and_null_ids(spark):
    model = train_language_model(create_documents_df(spark, []))
    documents_df = create_df(
        spark, [(None, "a b"), (1, None), (1, None)], "doc_id bigint, text string"
    )
    assert collect_sorted_tuples(model.score(documents_df)) == [
        *[(1, 1, 0, 0.0, 0.0, 1.0)] * 2,
        (None, 3, 0, 0.0, 0.0, 1.0),
    ]
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_discounts_match_expected_values():
    assert discounts([0, 100, 50, 20, 10, 7]).tolist() == pytest.approx(
        [0, 0.5, 1.4, 2.0]
    )
    assert (
        discounts([0, 100, 0, 20, 10, 7]).tolist()
        == discounts([0, 100, 1, 50, 10, 7]).tolist()
        == [0, 0.5, 1, 1.5]
    )


def test_ngram_serialization_preserves_64_bit_ids_and_counts():
    def pack_ngrams(*columns: list[int]) -> pa.RecordBatch:
        first, second, counts = (np.array(column, np.uint64) for column in columns)
        return Ngrams([first, second], [counts]).parcels(shards=3)

    batches = [
        pack_ngrams([2**40, 5, 5, 0], [1, 2**33, 2**33, 0], [2**35, 255, 1, 0]),
        pack_ngrams([2**40], [1], [1]),
    ]
    ngrams, _ = Ngrams.unpack(
        pa.Table.from_batches([*batches, pack_ngrams([], [], [])]), length=2
    ).summed()
    assert sorted(zip(*ngrams.words, *ngrams.statistics)) == [
        (0, 0, 0),
        (5, 2**33, 256),
        (2**40, 1, 2**35 + 1),
    ]

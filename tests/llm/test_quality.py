"""Test the additive model and the quality classifier on held-out data."""

from __future__ import annotations

import zlib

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
from wakeline.llm.additive_model import AdditiveModel
from wakeline.llm.quality import QualityClassifier, extract_text_features
from wakeline.llm.queries import document_quality

LABEL_SCHEMA = "doc_id bigint, label int"


def make_corrupted_text(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    words = prose(seed).split()
    return ["!! ".join(words).upper(), "#$% ".join(words), " ".join(words[:1] * 60)][
        seed % 3
    ]


def create_labelled_documents(spark, count: int):
    texts = [
        prose(doc_id) if doc_id % 4 else make_corrupted_text(doc_id)
        for doc_id in range(count)
    ]
    return create_documents_df(spark, texts), create_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(count)], LABEL_SCHEMA
    )


def test_main_effects_learn_nonlinear_relationship():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    labels = (np.abs(features[:, 1]) < 0.5).astype(float)
    model = AdditiveModel.fit(features[:3000], labels[:3000], pairs=0)
    assert np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.98


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], pairs=pairs)
        for pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    accuracy = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (main_effects_model, pairwise_model)
    ]
    assert accuracy[0] < 0.6 and accuracy[1] > 0.95


def test_text_features_match_known_values():
    features = extract_text_features(pa.array([None, "Go go GO!\né 42\né 42"]))
    assert not any(values[0] for values in features.values())
    expected = {
        "characters": 19,
        "upper_case": 3 / 19,
        "digits": 4 / 19,
        "beyond_ascii": 2 / 19,
        "words": 7,
        "words_with_letters": 5 / 7,
        "repeated_words": 3 / 7,
        "commonest_word": 2 / 7,
        "stutters": 1 / 7,
        "finished_lines": 1 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)


def test_held_out_accuracy_on_sample_data(spark):
    true_labels = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    predictions = collect_records(document_quality(spark, sample_dir()))
    assert sorted(row["doc_id"] for row in predictions) == sorted(
        row["doc_id"] for row in read_sample_rows("documents")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in predictions)
    held_out_correct = [
        row["predicted"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert len(held_out_correct) > 50 and np.mean(held_out_correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents, labels = create_labelled_documents(spark, 80)
    scores = []
    for name, label_expr in [
        ("true", "label"),
        ("flipped", "IF(crc32(string(doc_id)) % 5 = 0, 1 - label, label)"),
    ]:
        documents.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.selectExpr("doc_id", f"{label_expr} AS quality").write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        scores.append(
            collect_sorted_tuples(document_quality(spark, f"{tmp_path}/{name}"))
        )
    assert scores[0] == scores[1]


def test_edge_case_rows_with_training_row_limit(spark):
    documents, labels = create_labelled_documents(spark, 300)
    dirty_labels = labels.union(labels).union(
        create_df(spark, [(None, 1), (1, None), (999, 0)], LABEL_SCHEMA)
    )
    clashing_df = with_clashing_columns(documents.union(documents), "label", "features")
    classifier = QualityClassifier.fit(clashing_df, dirty_labels, max_training_rows=120)
    # Corrupted text must be detected even when it follows a page of clean text.
    texts = [
        *EDGE_CASE_TEXTS,
        prose(500),
        make_corrupted_text(501),
        prose(502) + make_corrupted_text(502) * 300,
    ]
    scores = dict(
        collect_sorted_tuples(
            create_documents_df(spark, texts).select("doc_id", classifier.score("text"))
        )
    )
    assert all(0 <= score <= 1 for score in scores.values()) and scores[0] == scores[1]
    assert [scores[len(EDGE_CASE_TEXTS) + offset] >= 0.3 for offset in range(3)] == [
        True,
        False,
        False,
    ]
    filtered_df = classifier.keep(clashing_df, 0.3)
    assert filtered_df.columns == clashing_df.columns
    assert sorted(row["doc_id"] for row in collect_records(filtered_df)) == sorted(
        2 * [n for n in range(300) if n % 4]
    )


def test_empty_or_single_class_training_set(spark):
    documents, labels = create_labelled_documents(spark, 8)
    untrained_classifier = QualityClassifier.fit(create_documents_df(spark, []), labels)
    assert set(
        collect_sorted_tuples(documents.select(untrained_classifier.score("text")))
    ) == {(0.5,)}
    assert untrained_classifier.keep(create_documents_df(spark, []), 0.3).isEmpty()
    assert (
        QualityClassifier.fit(documents, labels.filter("label = 1"))
        .keep(documents, 0.5)
        .count()
        == 8
    )

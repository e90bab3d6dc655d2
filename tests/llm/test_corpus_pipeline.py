"""Tests for the corpus pipeline, both per stage on synthetic cases and end to end."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_records, sample_dir
from wakeline.storage import materialize

BANNER = "Subscribe to our newsletter today."


def write_corpus(
    spark, corpus_dir: str, rows: list[tuple], labels: list[tuple]
) -> DataFrame:
    documents_df = with_clashing_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "score", "slot", "ids"
    )
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return documents_df


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = {
        doc_id: prose(doc_id, 300) + (f"\n{BANNER}" if doc_id < 5 else "")
        for doc_id in range(240)
    }
    # Synthetic text, deliberately corrupted for this test.
    low_quality = {
        doc_id: prose(doc_id, 300).upper().replace(" ", "!! ")
        for doc_id in range(300, 340)
    }
    duplicates = {400: clean[10], 401: clean[11].replace(". ", ".\n", 1)}
    texts = clean | low_quality | duplicates
    rows = [
        (doc_id, text, "en", ["a", "b", *["hot"] * 6][doc_id % 8], len(text))
        for doc_id, text in texts.items()
    ]
    docs = write_corpus(
        spark,
        str(tmp_path),
        rows,
        [(doc_id, int(doc_id not in low_quality)) for doc_id in texts if doc_id % 2],
    )

    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs.append({row["doc_id"]: row for row in collect_records(docs)})
    filtered, line_deduped, near_deduped, mixed, encoded = outputs

    assert all(
        list(row) == corpus_pipeline.DOCUMENT_COLUMNS
        for records in outputs[:-1]
        for row in records.values()
    )
    assert filtered.keys() == line_deduped.keys() == clean.keys() | duplicates.keys()
    assert [
        doc_id for doc_id, row in line_deduped.items() if BANNER in row["text"]
    ] == [4]
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped.values())
    assert near_deduped.keys() == clean.keys()
    source_counts = Counter(row["source"] for row in mixed.values())
    assert (
        min(source_counts["a"], source_counts["b"]) >= 28
        and 110 <= source_counts["hot"] <= 150
    )
    assert encoded.keys() == mixed.keys()
    for row in encoded.values():
        assert (
            row["lossless"]
            and row["ids"][-1] == 2
            and row["n_tokens"] == len(row["ids"])
        )


def test_sample_output_has_unique_ids_and_excludes_low_quality(spark):
    output_ids = [
        row["doc_id"]
        for row in collect_records(corpus_pipeline.run(spark, sample_dir()))
    ]
    assert len(output_ids) == len(set(output_ids)) > 700
    assert not {
        row["doc_id"] for row in read_sample_rows("labels") if row["quality"] == 0
    } & set(output_ids)


def test_edge_case_rows_without_labels(spark, tmp_path):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    write_corpus(
        spark,
        str(tmp_path),
        [*rows, *rows, (None, "no id", None, None, None)],
        [(None, None)],
    )
    output_ids = sorted(
        row["doc_id"]
        for row in collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    )
    assert output_ids == [0, 3, 4, 5, 6, 7, 9, 10]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

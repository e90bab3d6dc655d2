"""Tests for the cuckoo filter and line deduplication with incremental inserts and deletes."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    sample_dir,
    collect_sorted_tuples,
)
from wakeline.llm.batches import splitmix64
from wakeline.llm.cuckoo import CuckooFilter
from wakeline.llm.line_dedup import LineIndex, dedup_lines
from wakeline.llm.mapped import memory_map_arrays
from wakeline.llm.queries import REPEATED_LINE_REMOVAL_SQL, repeated_line_removal

BANNER = "Subscribe to our newsletter"


def make_hashes(start: int, stop: int) -> np.ndarray:
    return splitmix64(np.arange(start, stop, dtype=np.uint64))


def reference_dedup_lines(
    indexed_texts: dict[int, str], texts: dict[int, str]
) -> dict[int, str]:
    def normalize(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    return {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        )
        for doc_id, text in texts.items()
    }


def test_cuckoo_filter_insert_lookup_and_remove():
    cuckoo = CuckooFilter.with_room_for(50_000)
    members = make_hashes(0, cuckoo.room)
    cuckoo.insert(members)
    assert cuckoo.contains(members).all() and len(cuckoo.stash) == 0
    assert cuckoo.contains(make_hashes(10**6, 2 * 10**6)).mean() < 2e-4
    cuckoo.remove(members[::2])
    assert (
        cuckoo.contains(members[1::2]).all()
        and cuckoo.contains(members[::2]).mean() < 1e-3
    )
    cuckoo.remove(members[1::2])
    assert not cuckoo.table.any()


def test_no_false_negatives_on_overflow_or_fingerprint_collisions():
    cuckoo = CuckooFilter.with_room_for(10)
    members = np.r_[make_hashes(0, 60), np.zeros(12, np.uint64)]
    cuckoo.insert(members)
    assert len(cuckoo.stash) > 0
    for start in range(0, len(members), 8):
        assert cuckoo.contains(members[start:]).all()
        cuckoo.remove(members[start : start + 8])
    assert not cuckoo.table.any() and len(cuckoo.stash) == 0


def test_dedup_applies_normalization_and_thresholds(spark):
    min_length_line = "é" * 20
    short_line = "é" * 19
    rare_line = "Only two documents have this line"
    texts = {
        1: f"{BANNER}\nown\n{BANNER}\n{rare_line}\n{rare_line}\n{min_length_line}\n{short_line}",
        2: f"\t {BANNER.upper()}\r\n{rare_line}\n{min_length_line}\n{short_line}\n",
        3: f"{min_length_line}\n{short_line}\n{min_length_line}\n{BANNER}\xa0",
        4: BANNER,
        5: f"{BANNER}\n{BANNER}\n{min_length_line.upper()}",
    }
    assert collect_sorted_tuples(
        dedup_lines(create_documents_df(spark, texts)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    ) == [
        (1, f"own\n{rare_line}\n{rare_line}\n{short_line}", 7, 3),
        (2, f"{rare_line}\n{short_line}\n", 5, 2),
        (3, texts[3], 4, 0),
        (4, "", 1, 1),
        (5, texts[5], 3, 0),
    ]


def test_query_matches_reference_sql(spark, as_if_large, tmp_path):
    assert assert_matches_sql(
        repeated_line_removal(spark, sample_dir()),
        sample_dir(),
        REPEATED_LINE_REMOVAL_SQL,
    )
    banner_texts = [f"{prose(seed)}\n{BANNER}" for seed in range(100)]
    for name, texts in [
        (
            "odd",
            [*EDGE_CASE_TEXTS * 3, *banner_texts, "\n".join([BANNER] * 20_000), BANNER],
        ),
        ("none", []),
    ]:
        corpus_dir = f"{tmp_path}/{name}"
        create_documents_df(spark, texts).write.parquet(
            f"{corpus_dir}/documents.parquet"
        )
        assert assert_matches_sql(
            repeated_line_removal(spark, corpus_dir),
            corpus_dir,
            REPEATED_LINE_REMOVAL_SQL,
        ) == len(texts)


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    single_doc_line = "A line that one document has thrice"
    rows = [
        *[(1, f"{BANNER}\n{single_doc_line}")] * 3,
        (2, BANNER),
        (3, BANNER),
        (4, None),
        (None, BANNER),
    ]
    base_df = create_df(spark, rows, "doc_id int, text string")
    documents_df = with_clashing_columns(base_df, "key", "lost", "n_lines", "document")
    result_df = dedup_lines(documents_df)
    assert result_df.columns == [*documents_df.columns, "n_dropped"]
    assert collect_sorted_tuples(result_df, "doc_id", "text", "n_lines", "lost") == [
        *[(1, single_doc_line, 2, "extra")] * 3,
        (2, "", 1, "extra"),
        (3, BANNER, 1, "extra"),
        (4, None, 1, "extra"),
        (None, BANNER, 1, "extra"),
    ]


def test_incremental_updates_match_full_recompute(spark, tmp_path):
    rng = random.Random(0)
    lines = [prose(seed, 8) for seed in range(150)]
    texts = {
        doc_id: "\n".join(rng.choices(lines[: 10 + 3 * doc_id], k=12))
        for doc_id in range(60)
    }
    updated_texts = {
        doc_id: "\n".join(rng.choices(lines, k=5)) for doc_id in (3, 20, 59)
    }
    operations = [
        ("delete", {1: ""}),
        ("insert", {doc_id: texts[doc_id] for doc_id in range(8)}),
        ("insert", {doc_id: texts[doc_id] for doc_id in range(5, 60)}),
        ("delete", dict.fromkeys([*range(35, 60), 999], "")),
        ("insert", updated_texts),
    ]
    indexed_texts: dict[int, str] = {}
    for operation, documents in operations:
        index = LineIndex(spark, f"{tmp_path}/line index", shards=2)
        getattr(index, operation)(create_documents_df(spark, documents))
        unchanged = {
            doc_id: text
            for doc_id, text in indexed_texts.items()
            if doc_id not in documents
        }
        indexed_texts = unchanged | documents if operation == "insert" else unchanged
        assert dict(
            collect_sorted_tuples(
                index.scrub(create_documents_df(spark, texts)), "doc_id", "text"
            )
        ) == reference_dedup_lines(indexed_texts, texts)

    index.delete(create_documents_df(spark, texts))
    assert index.repeated_lines().isEmpty()
    assert [
        memory_map_arrays(file)["table"].any() for file in index.filter_files().values()
    ] == [False, False]


def test_interrupted_update_is_invisible_until_next_update_commits_it(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path), shards=2)
    documents_df = create_documents_df(spark, [BANNER] * 3)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LineIndex, "_refiltered", lambda *_: 1 / 0)
        index.insert(documents_df)
    assert collect_sorted_tuples(index.scrub(documents_df), "n_dropped") == [
        (0,),
        (0,),
        (0,),
    ]
    index.insert(create_documents_df(spark, {7: BANNER}))
    assert collect_sorted_tuples(index.repeated_lines(), "documents", "keeper") == [
        (4, 7)
    ]
    with pytest.raises(ValueError, match="other settings"):
        LineIndex(spark, str(tmp_path), min_documents=5, shards=2)

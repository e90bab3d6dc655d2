"""Test SimHash fingerprints and connected components against a brute-force reference implementation."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_sample_rows,
    compute_component_roots,
    with_clashing_columns,
)
from tests.support import create_df, collect_records, sample_dir, collect_sorted_tuples
from wakeline.llm.queries import simhash_duplicates
from wakeline.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    simhash_components,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_components(
    texts: dict[int, str | None], radius: int = 2
) -> dict[int, tuple[int, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return {
        doc_id: (fingerprints[doc_id], root)
        for doc_id, root in compute_component_roots(fingerprints, edges).items()
    }


def make_near_duplicates(count: int) -> list[str]:
    words = prose(1, 400).split()
    rng = random.Random(2)
    return [
        " ".join(f"edit{variant}" if rng.random() < 0.004 else word for word in words)
        for variant in range(count)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = build_covering_masks(radius)
    for positions in combinations(range(64), radius):
        assert any(
            not mask & sum(1 << position for position in positions) for mask in masks
        )


def test_split_buckets_leave_at_most_twelve_free_bits():
    for mask in build_covering_masks(2):
        free_bit_masks = [
            ~(mask | split_mask) % 2**64
            for split_mask in build_covering_masks(2, ~mask)
        ]
        assert max(bits.bit_count() for bits in free_bit_masks) <= 12
        ignored_positions = [
            position for position in range(64) if ~mask >> position & 1
        ]
        assert all(
            any(bits >> a & bits >> b & 1 for bits in free_bit_masks)
            for a, b in combinations(ignored_positions, 2)
        )


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 512), (2, 2), (3, 2)])
def test_edge_case_texts_and_large_near_duplicate_cluster(
    spark, as_if_large, radius, bucket_limit
):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *make_near_duplicates(150),
                *[prose(3)] * 80,
                *map(prose, range(10, 30)),
            ],
            -5,
        )
    )
    documents = with_clashing_columns(
        create_documents_df(spark, texts), "fingerprint", "node", "component_id"
    )
    actual = collect_sorted_tuples(
        simhash_components(documents, radius=radius, bucket_limit=bucket_limit)
    )
    expected = reference_components(texts, radius)
    assert {
        doc_id: (fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
    } == expected
    assert any(
        (fingerprint ^ expected[root][0]).bit_count() > radius
        for fingerprint, root in expected.values()
    )


def test_sample_documents_match_reference(spark):
    expected = reference_components(
        {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    )
    actual = collect_sorted_tuples(simhash_duplicates(spark, sample_dir()))
    assert sorted(actual) == sorted(
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, (fingerprint, root) in expected.items()
    )


def test_duplicate_rows_and_null_ids(spark):
    rows = [
        (4, "a b c"),
        (4, "a b c"),
        (7, "A B C"),
        (None, "a b c"),
        (9, None),
        (8, ""),
    ]
    documents = with_clashing_columns(
        create_df(spark, rows, "doc_id bigint, text string"), "copy", "document"
    )
    actual = collect_sorted_tuples(
        simhash_components(documents), "doc_id", "component_id"
    )
    assert actual == [(4, 4), (4, 4), (7, 4), (8, 8), (9, 8), (None, None)]
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns and collect_sorted_tuples(
        deduplicated_df, "doc_id", "copy"
    ) == [(4, "extra"), (8, "extra")]


def test_empty_input(spark):
    assert collect_records(drop_near_duplicates(create_documents_df(spark, []))) == []

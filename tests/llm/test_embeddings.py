"""Tests for the embedding range join and top-k search against brute-force reference implementations."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    read_sample_rows,
    compute_component_roots,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    sample_dir,
    collect_sorted_tuples,
)
from wakeline.llm.embedding_dedup import embedding_components
from wakeline.llm.queries import (
    NEAREST_EMBEDDINGS_SQL,
    embedding_duplicates,
    nearest_embeddings,
)
from wakeline.llm.top_k import top_k_search

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [1.0, None, 0.0, 0.0],
    [math.nan, 1.0, 0.0, 0.0],
    [-math.inf, 1.0, 0.0, 0.0],
]


def reference_components(rows: list[tuple], min_cosine: float) -> list[tuple]:
    unit_vectors = {
        vec_id: (label, np.array(vector) / np.linalg.norm(vector))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    edges = [
        (a, b)
        for (a, (label_a, x)), (b, (label_b, y)) in combinations(
            unit_vectors.items(), 2
        )
        if label_a == label_b and len(x) == len(y) and x @ y >= min_cosine
    ]
    endpoints = [node for edge in edges for node in edge]
    roots = compute_component_roots([row[0] for row in rows], edges)
    return sorted(
        (vec_id, endpoints.count(vec_id), root, vec_id == root)
        for vec_id, root in roots.items()
    )


def make_random_vectors(count: int, dim: int, seed: int) -> list[list[float]]:
    return (
        np.random.default_rng(seed)
        .normal(size=(count, dim))
        .astype(np.float32)
        .tolist()
    )


@pytest.mark.parametrize(
    ("min_cosine", "cell_rows", "tile_rows"),
    [(0.98, 256, 4096), (0.98, 8, 25), (0.8, 5, 40)],
)
def test_range_join_across_cells_and_tiles(
    spark, as_if_large, min_cosine, cell_rows, tile_rows
):
    # In four dimensions, many edges cross cell boundaries.
    cluster = (
        (np.array(make_random_vectors(120, 4, 1)) * 0.08 + [1, 0, 0, 0])
        .astype(np.float32)
        .tolist()
    )
    vectors = [
        *make_random_vectors(500, 4, 0),
        *cluster,
        *[cluster[0]] * 200,
        *make_random_vectors(40, 2, 2),
        *INVALID_EMBEDDINGS * 2,
    ]
    vectors += [
        [0.0] * 4,
        [0.0] * 4,
        [],
        [],
        [3.0, 0.0, -0.0, 0.0],
        [6.0, 0.0, 0.0, 0.0],
    ]
    vectors += [[2.0**120] * 4, [2.0**-140] * 4]
    labels = [0, 0, 0, 0, 1, 1, None]
    rows = [(7 * i - 100, vector, labels[i % 7]) for i, vector in enumerate(vectors)]
    embeddings_df = with_clashing_columns(
        create_df(spark, [*rows, *rows[:9], (None, cluster[0], 0)], EMBEDDING_SCHEMA),
        "vector",
        "node",
        "cell",
        "kept",
    )
    result_df = embedding_components(
        embeddings_df.repartition(3),
        min_cosine,
        cell_rows=cell_rows,
        tile_rows=tile_rows,
    )
    assert sorted(collect_sorted_tuples(result_df)) == reference_components(
        rows, min_cosine
    )


def test_components_are_transitive_and_respect_threshold(spark):
    max_angle = math.acos(0.98)
    angles = [0, 0.999 * max_angle, 1.998 * max_angle, 2.999 * max_angle]
    rows = [
        (vec_id, [math.cos(angle), math.sin(angle)], 1)
        for vec_id, angle in enumerate(angles)
    ]
    actual = collect_sorted_tuples(
        embedding_components(
            create_df(spark, [*rows, (4, [1.0, 0.0], 2)], EMBEDDING_SCHEMA)
        )
    )
    assert actual == [
        (0, 1, 0, True),
        (1, 2, 0, False),
        (2, 1, 0, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_sample_duplicates_match_reference(spark):
    rows = [tuple(row.values()) for row in read_sample_rows("embeddings")]
    result_df = embedding_duplicates(spark, sample_dir())
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert sorted(collect_sorted_tuples(result_df)) == reference_components(rows, 0.98)


def reference_search(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("scale", [1, 2**28 + 1])
def test_search_with_many_ties_over_a_deep_merge_tree(spark, scale):
    vectors = (
        np.random.default_rng(0).integers(-2, 3, (200, 3)) * scale + [0, 0, 1]
    ).tolist()
    rows = list(enumerate([*vectors, [], [scale], [0, 0, 0], [1, 1, 1, 1]], -50))
    schema = "vec_id bigint, embedding array<bigint>"
    invalid_rows = [(900, None), (901, [1, None, 1]), (None, [9, 9, 9])]
    queries_df = with_clashing_columns(
        create_df(spark, rows[::7] + rows[:1] + invalid_rows, schema),
        "shard",
        "block",
        "score",
    )
    result_df = top_k_search(
        queries_df,
        create_df(spark, rows + rows[:20] + invalid_rows, schema),
        k=5,
        tile_rows=16,
        fan_in=2,
    )
    assert sorted(collect_sorted_tuples(result_df)) == reference_search(
        rows[::7], rows, 5
    )


def test_dot_product_is_exact_when_terms_overflow_int64(spark):
    rows = [
        (0, [2**40, 2**40, 1]),
        (1, [2**40, -(2**40), 5]),
        (2, [-(2**40), 2**40, 6]),
    ]
    vectors_df = create_df(spark, rows, "vec_id bigint, embedding array<bigint>")
    assert collect_sorted_tuples(
        top_k_search(vectors_df.filter("vec_id = 0"), vectors_df)
    ) == [(0, 1, 2, 6), (0, 2, 1, 5)]


def test_search_with_float_vectors_and_self_matches(spark):
    vectors_df = create_df(
        spark, [(1, [0.5, 0.0], 0), (2, [0.25, 1.0], 0)], EMBEDDING_SCHEMA
    )
    result_df = top_k_search(vectors_df, vectors_df, k=1, exclude_own_id=False)
    assert collect_sorted_tuples(result_df) == [(1, 1, 1, 0.25), (2, 1, 2, 1.0625)]


def test_search_query_matches_reference_sql(spark, tmp_path):
    assert (
        assert_matches_sql(
            nearest_embeddings(spark, sample_dir()),
            sample_dir(),
            NEAREST_EMBEDDINGS_SQL,
        )
        == 50
    )
    vectors = [
        *INVALID_EMBEDDINGS,
        *INVALID_EMBEDDINGS,
        *make_random_vectors(5, 4, 3),
        [0.0] * 4,
        [-1e-9] * 4,
    ]
    rows = [(50 * i, vector, None) for i, vector in enumerate(vectors)]
    create_df(spark, rows, EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert (
        assert_matches_sql(
            nearest_embeddings(spark, str(tmp_path)), tmp_path, NEAREST_EMBEDDINGS_SQL
        )
        == 4 * 6
    )


def test_empty_input_or_no_candidates_returns_no_rows(spark):
    empty_df = create_df(spark, [], EMBEDDING_SCHEMA)
    single_df = create_df(spark, [(0, [1.0], 0)], EMBEDDING_SCHEMA)
    assert embedding_components(empty_df).isEmpty()
    assert all(
        top_k_search(*inputs).isEmpty()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )

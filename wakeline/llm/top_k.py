"""Exact top-k inner product search using tiled matrix multiplication."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wakeline.llm.batches import to_list_array, to_padded_matrix
from wakeline.llm.vectors import is_finite

# Limits the number of scores a task holds in memory at once.
MAX_SCORES_PER_BLOCK = 1_000_000


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    tile_rows: int = 16_384,
    fan_in: int = 64,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Neither is broadcast, so
    both can be any size. Queries are hash-partitioned into blocks and candidates into shards of about ``tile_rows``
    rows. Each task multiplies one block by one shard and keeps the top ``k`` per query. These partial results are
    merged ``fan_in`` at a time. Ties go to the smaller id.

    Integer vectors produce exact 64-bit scores, and overflow fails the job; other types produce doubles. Shorter
    vectors are zero-padded. Rows with a null id, a null vector, or a null or non-finite component are dropped.
    Duplicate ids keep their greatest vector. A query with no candidates produces no rows.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    blocks = max(1, math.ceil(queries.count() / tile_rows))
    cores = queries.sparkSession.sparkContext.defaultParallelism
    shards = math.ceil(max(candidates.count() / tile_rows, cores / blocks))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, exclude_own_id)

    tiled_queries = _get_valid_vectors(queries, score_type).withColumns(
        {"block": _hash_partition_id(blocks), "shard": _explode_partition_ids(shards)}
    )
    tiled_candidates = _get_valid_vectors(candidates, score_type).withColumns(
        {"block": _explode_partition_ids(blocks), "shard": _hash_partition_id(shards)}
    )
    partial_top_k = (
        tiled_queries.withColumn("is_query", F.lit(True))
        .unionByName(tiled_candidates.withColumn("is_query", F.lit(False)))
        .groupBy("block", "shard")
        .applyInArrow(
            search,
            f"query_id bigint, shard bigint, best array<struct<score: {score_type}, not_id: bigint>>",
        )
    )
    ranked = _merge(partial_top_k, shards, k, fan_in).select(
        "query_id", F.posexplode("best").alias("place", "hit")
    )
    return ranked.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.bitwise_not("hit.not_id").alias("vec_id"),
        "hit.score",
    )


def _get_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{element_type}>"),
    )
    valid_df = typed_df.filter(F.isnotnull("vec_id") & is_finite("embedding"))
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_partitions)


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1).cast("bigint")))


def _merge(partial_top_k: DataFrame, shards: int, k: int, fan_in: int) -> DataFrame:
    """Tree-merge each query's partial top-k lists. Ids are bitwise-inverted, so one descending sort breaks ties."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best")), asc=False), 1, k)
    while shards > 1:
        partial_top_k = partial_top_k.groupBy(
            "query_id", F.expr(f"shard div {fan_in}").alias("shard")
        ).agg(top_k.alias("best"))
        shards = math.ceil(shards / fan_in)
    return partial_top_k


def _search_tile(tile: pa.Table, k: int, exclude_own_id: bool) -> pa.Table:
    max_dim = pc.max(pc.list_value_length(tile["embedding"])).as_py()
    query_table = tile.filter(tile["is_query"])
    candidate_table = tile.filter(pc.invert(tile["is_query"]))
    queries = to_padded_matrix(query_table["embedding"], max_dim)
    candidates = to_padded_matrix(candidate_table["embedding"], max_dim)
    query_ids = query_table["vec_id"].to_numpy()
    candidate_ids = candidate_table["vec_id"].to_numpy()
    score_dtype = queries.dtype
    matmul_dtype = _select_matmul_dtype(queries, candidates)
    queries = queries.astype(matmul_dtype)
    candidates = candidates.astype(matmul_dtype)

    hits = [(candidate_ids[:0], candidate_ids[:0], np.empty(0, score_dtype))]
    batch_size = max(1, MAX_SCORES_PER_BLOCK // max(1, len(candidate_ids)))
    for start in range(0, len(queries) if len(candidate_ids) else 0, batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        # Keep k + 1 candidates in case the query matches itself.
        cutoff_index = max(0, len(candidate_ids) - k - 1)
        row, column = np.nonzero(
            scores >= np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
        )
        if exclude_own_id:
            non_self_mask = query_ids[start + row] != candidate_ids[column]
            row = row[non_self_mask]
            column = column[non_self_mask]
        order = np.lexsort((candidate_ids[column], -scores[row, column], row))
        top_k_indices = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
        row = row[top_k_indices]
        column = column[top_k_indices]
        hits.append(
            (
                start + row,
                candidate_ids[column],
                scores[row, column].astype(score_dtype),
            )
        )

    query_indices, hit_ids, hit_scores = map(np.concatenate, zip(*hits))
    entries = pa.StructArray.from_arrays([hit_scores, ~hit_ids], ["score", "not_id"])
    top_k = to_list_array(entries, np.bincount(query_indices, minlength=len(queries)))
    return pa.table(
        {
            "query_id": query_table["vec_id"],
            "shard": query_table["shard"],
            "best": top_k,
        }
    )


def _select_matmul_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that avoids rounding and overflow in the partial sums of an integer product."""
    if queries.dtype.kind == "f":
        return np.float64
    max_l1_norm = np.abs(queries.astype(float)).sum(axis=1).max(initial=0)
    bound = max_l1_norm * np.abs(candidates.astype(float)).max(initial=0)
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object

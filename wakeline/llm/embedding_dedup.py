"""Near-duplicate detection for embeddings, using an exact metric range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance, the radius. A vector's home cell is
the Voronoi cell of its nearest pivot. Its *gap* to another cell is how much farther away that cell's pivot is. By the
triangle inequality, the gaps of two vectors to each other's cells sum to at most twice their distance, so one vector in
every matching pair has a gap within the radius. Replicating that vector to the other's cell is enough to let each cell
be joined independently.

Applying the same inequality at the point where the segment between the two vectors crosses the cell boundary shows that
one of them is within half the radius of that boundary. This bound implies the gap bound and is much tighter, so it
determines which vectors are replicated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import groups, to_list_array, to_padded_matrix
from wakeline.llm.components import connected_components, contract_to_stars
from wakeline.llm.vectors import is_finite
from wakeline.operators.joins import skew_aware_join
from wakeline.storage import materialize

# Number of vectors a task compares at a time against all pivots, or against the other side of a tile.
CHUNK_ROWS = 256
# Margin added to the replication radius, far larger than any rounding error.
TOLERANCE = 1e-6

_VECTOR_SPACE_KEYS = ["label", "width"]
_CELL_KEYS = [*_VECTOR_SPACE_KEYS, "cell"]


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    cell_rows: int = 256,
    max_pivots: int = 4096,
    tile_rows: int = 4096,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Reads ``vec_id``, ``embedding`` and ``label``, and returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``min_cosine``. Each component is identified by its smallest id, which is the row marked as kept. Links are counted
    per tile and never emitted as rows, and identical vectors are compared once, so a large group of exact duplicates
    produces no more rows than it has members.

    The other parameters only affect performance. Each label gets one cell per ``cell_rows`` distinct vectors, up to
    ``max_pivots``, which caps the broadcast size. Cells are joined in tiles of about ``tile_rows`` rows per side.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or non-finite element.
    Duplicate ids are reduced to one row, keeping the greatest label and vector. Rows with a null id are dropped. Other
    columns are ignored.
    """
    deduplicated = materialize(_deduplicate_and_hash(embeddings))
    distinct_vectors = materialize(
        deduplicated.filter(F.isnotnull("content"))
        .groupBy("content", "label", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("width", F.size("vector"))
    )
    radius = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + TOLERANCE
    assignments = materialize(
        _place(distinct_vectors.drop("content"), radius, cell_rows, max_pivots)
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    tiles = _build_tiles(assignments, tile_rows).groupBy(
        *_CELL_KEYS, "host_part", "member_part"
    )
    tile_results = materialize(
        tiles.applyInArrow(join_tile, "node bigint, links bigint, root bigint")
    )
    results = (
        distinct_vectors.select("content", "node", "copies")
        .join(
            tile_results.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(tile_results.filter("root < node")), "node", "left")
    )
    component_id = F.coalesce("root", "node", "vec_id")
    return skew_aware_join(
        deduplicated.select("vec_id", "content"),
        results,
        ["content"],
        ["vec_id"],
        "left",
    ).select(
        "vec_id",
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _deduplicate_and_hash(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add ``content``, a hash of the label and vector that is null if either is invalid."""
    point = F.struct("label", F.col("embedding").alias("vector"))
    deduplicated = (
        embeddings.filter(F.isnotnull("vec_id"))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(point).alias("point"))
    )
    is_valid = (
        F.isnotnull("point.label")
        & is_finite("point.vector")
        & F.exists("point.vector", lambda x: x != 0)
    )
    digest = F.struct(
        *[F.xxhash64(F.lit(half), "point").alias(half) for half in ("high", "low")]
    )
    return deduplicated.select(
        "vec_id", "point.*", F.when(is_valid, digest).alias("content")
    )


def _place(
    vectors: DataFrame, radius: float, cell_rows: int, max_pivots: int
) -> DataFrame:
    """Add each vector's ``home`` cell and ``visits``, the other cells it is replicated to.

    All labels share one pivot list, with small labels using only a prefix, so it doesn't grow with the label count.
    """
    num_cells = F.least(F.ceil(F.count("*") / cell_rows), F.lit(max_pivots))
    cell_counts = materialize(
        vectors.groupBy(*_VECTOR_SPACE_KEYS).agg(num_cells.alias("cells"))
    )
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(
        cell_counts.agg(F.max("cells")).first()[0] or 0
    )
    pivots = _prune_close_pivots(
        _normalize_vectors(sample.select("vector").toArrow()["vector"]), radius
    )
    joined = skew_aware_join(vectors, cell_counts, _VECTOR_SPACE_KEYS, ["node"])
    schema = joined.selectExpr(
        "*", "0L AS home", "array(0L) AS visits"
    ).schema.toNullable()
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)
    return joined.mapInArrow(
        partial(_assign_batches_to_cells, pivots=pivots_bc, radius=radius), schema
    ).drop("cells")


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_padded_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is exact, and keeps the squares within the range of a double.
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0, keepdims=True))[1]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _prune_close_pivots(pivots: np.ndarray, radius: float) -> np.ndarray:
    """Drop pivots close to an earlier one, since a cell boundary through a dense cluster would replicate all of it."""
    keep_mask = np.ones(len(pivots), bool)
    for i, pivot in enumerate(pivots):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= pivots[i + 1 :] @ pivot < 1 - 2 * radius**2
    return pivots[keep_mask]


def _assign_batches_to_cells(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast, radius: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width, indices in groups(batch["width"].to_numpy()):
            # Any point is a valid pivot, so pivots of a different dimension are truncated or padded.
            resized_pivots = np.pad(
                pivots.value, [(0, 0), (0, max(0, width - pivots.value.shape[1]))]
            )[:, :width]
            for start in range(0, len(indices), CHUNK_ROWS):
                chunk = batch.take(indices[start : start + CHUNK_ROWS])
                num_cells = chunk["cells"].to_numpy()
                home, replica_mask = _assign_cells(
                    _normalize_vectors(chunk["vector"]),
                    resized_pivots[: num_cells.max()],
                    num_cells,
                    radius,
                )
                replica_cells = to_list_array(
                    np.nonzero(replica_mask)[1], replica_mask.sum(axis=1)
                )
                yield chunk.append_column("home", pa.array(home)).append_column(
                    "visits", replica_cells
                )


def _assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, num_cells: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and replication mask, considering only its first ``num_cells`` pivots."""
    rows = np.arange(len(vectors))
    sq_norms = (pivots**2).sum(axis=1)
    sq_distances = np.where(
        np.arange(len(pivots)) < num_cells[:, None],
        1 + sq_norms - 2 * vectors @ pivots.T,
        np.inf,
    )
    home = sq_distances.argmin(axis=1)
    pivot_distances = np.sqrt(
        np.maximum(0, sq_norms[home, None] + sq_norms - 2 * pivots[home] @ pivots.T)
    )
    # The distance to a boundary is the difference in squared distances divided by twice the distance between pivots.
    replica_mask = sq_distances - sq_distances[rows, home, None] <= radius * (
        pivot_distances + TOLERANCE
    )
    replica_mask[rows, home] = False
    return home, replica_mask


def _build_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Split each cell into tiles by pairing every host partition with every member partition.

    Hosts are the vectors that have the cell as their home cell. Members are all its vectors, including replicas.
    """
    members = assignments.withColumn(
        "cell", F.explode(F.array_prepend("visits", F.col("home")))
    )
    is_home_cell = F.col("cell") == F.col("home")
    partition_counts = members.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count_if(is_home_cell) / tile_rows).alias("host_parts"),
        F.ceil(F.count("*") / tile_rows).alias("member_parts"),
    )
    large_cells = materialize(partition_counts.filter("member_parts > 1"))
    members = skew_aware_join(members, large_cells, _CELL_KEYS, ["node"], "left")

    def assign_tiles(is_host: bool, own_count_col: str, other_count_col: str) -> Column:
        own_partition = F.pmod(F.xxhash64("node"), F.greatest(own_count_col, F.lit(1)))
        return F.transform(
            F.sequence(F.lit(0), F.greatest(other_count_col, F.lit(1)) - 1),
            lambda other_partition: F.struct(
                F.lit(is_host).alias("is_host"),
                (own_partition if is_host else other_partition).alias("host_part"),
                (other_partition if is_host else own_partition).alias("member_part"),
            ),
        )

    member_tiles = assign_tiles(False, "member_parts", "host_parts")
    host_tiles = assign_tiles(True, "host_parts", "member_parts")
    tiled = members.select(
        "*",
        F.inline(
            F.when(is_home_cell, F.concat(member_tiles, host_tiles)).otherwise(
                member_tiles
            )
        ),
    )
    return tiled.withColumn("visits", F.when(F.col("is_host"), F.col("visits"))).drop(
        "host_parts", "member_parts"
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked vector's count of linked rows and the smallest id in its component, within one tile."""
    hosts = tile.filter(tile["is_host"])
    members = tile.filter(pc.invert(tile["is_host"]))
    nodes = np.unique(tile["node"].to_numpy())
    member_node_idx = np.searchsorted(nodes, members["node"].to_numpy())
    member_vectors = _normalize_vectors(members["vector"])
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    leaves = centres = roots[:0]
    for start in range(0, len(hosts), CHUNK_ROWS):
        chunk = hosts.slice(start, CHUNK_ROWS)
        host_idx, member_idx = np.nonzero(
            _normalize_vectors(chunk["vector"]) @ member_vectors.T >= min_cosine
        )
        keep_mask = _deduplicate_pairs_mask(chunk, members, host_idx, member_idx)
        host_idx = host_idx[keep_mask]
        member_idx = member_idx[keep_mask]
        left = np.searchsorted(nodes, chunk["node"].to_numpy())[host_idx]
        right = member_node_idx[member_idx]
        np.add.at(link_counts, left, members["copies"].to_numpy()[member_idx])
        np.add.at(link_counts, right, chunk["copies"].to_numpy()[host_idx])
        leaves, centres = contract_to_stars(np.r_[leaves, left], np.r_[centres, right])
    roots[leaves] = centres
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _deduplicate_pairs_mask(
    hosts: pa.Table, members: pa.Table, host_idx: np.ndarray, member_idx: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs this tile should count, so that every pair is counted exactly once.

    A pair that shares a home cell appears twice, and is counted with the smaller id as host. A pair replicated to each
    other's cells is counted in the lower-numbered cell.
    """
    cell = hosts["cell"][0].as_py()
    member_home = members["home"].to_numpy()[member_idx]
    replica_lists = hosts["visits"].combine_chunks()
    replica_cells = replica_lists.flatten().to_numpy()
    replica_mask = np.zeros(
        (len(hosts), max(replica_cells.max(initial=0), member_home.max(initial=0)) + 1),
        bool,
    )
    replica_mask[pc.list_parent_indices(replica_lists).to_numpy(), replica_cells] = True
    host_is_smaller = (
        hosts["node"].to_numpy()[host_idx] < members["node"].to_numpy()[member_idx]
    )
    return np.where(
        member_home == cell,
        host_is_smaller,
        (cell < member_home) | ~replica_mask[host_idx, member_home],
    )

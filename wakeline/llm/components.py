"""Connected components of the near-duplicate graph."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.joins import skew_aware_join
from wakeline.storage import materialize

EDGE_SCHEMA = "node bigint, root bigint"


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract an in-memory edge list into stars, linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.r_[src, dst], return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def connected_components(
    links: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    ``links`` holds edges from a ``node`` to a smaller ``root``. Each iteration partitions them by node into groups of
    about ``edges_per_task``, contracts each group into stars, then redirects each edge to its root's root. This is the
    alternating small-star/large-star algorithm (Kiveris et al., 2014), which shortens paths geometrically.
    """
    links = links.select("node", "root")
    while True:
        num_tasks = max(1, math.ceil(links.count() / edges_per_task))
        partitioned = links.withColumn("task", F.pmod(F.xxhash64("node"), num_tasks))
        links = materialize(
            partitioned.groupBy("task").applyInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if num_tasks == 1:
            return links
        parents = materialize(
            links.groupBy(F.col("node").alias("via")).agg(
                F.min("root").alias("beyond"), F.count("*").alias("roots")
            )
        )
        joined = materialize(
            skew_aware_join(
                links.withColumnRenamed("root", "via"),
                parents,
                ["via"],
                ["node"],
                "left",
            )
        )
        if (
            parents.filter("roots > 1").isEmpty()
            and joined.filter("beyond IS NOT NULL").isEmpty()
        ):
            return links
        links = joined.select("node", F.coalesce("beyond", "via").alias("root"))


def _contract_edges(links: pa.Table) -> pa.Table:
    return pa.table(
        list(contract_to_stars(links["node"].to_numpy(), links["root"].to_numpy())),
        ["node", "root"],
    )

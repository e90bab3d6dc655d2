"""Traverse parent-child hierarchies of any depth, including those with cycles.

``links`` has one row per ``id``, with a ``parent_id`` that may be null or reference a missing id. Both operators use
pointer jumping, which doubles the distance covered in each iteration, so a depth of d takes about log2(d) iterations
and the transitive closure is never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import widen_to_decimal
from wakeline.operators.frequent import find_hot_values
from wakeline.operators.joins import salted_join
from wakeline.session import get_min_split_rows
from wakeline.storage import checkpoint

PASSES_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class _Pointers:
    """Checkpointed pointers from ``id`` to ``target``. Targets may be heavily skewed, for example towards a root."""

    rows: DataFrame
    count: int
    targets: int
    hot_targets: list

    @classmethod
    def of(cls, df: DataFrame) -> _Pointers:
        target_counts = df.groupBy("target").count()
        num_rows, num_targets, max_count = target_counts.agg(
            F.sum("count"), F.count("*"), F.max("count")
        ).first()
        is_skewed = (max_count or 0) >= get_min_split_rows(df.sparkSession)
        return cls(
            df,
            num_rows or 0,
            num_targets,
            find_hot_values(df, "target") if is_skewed else [],
        )

    def follow(self, nodes: DataFrame, how: str = "inner") -> DataFrame:
        """Join each pointer to its target's row in ``nodes``, added as the struct column ``next``."""
        nodes_by_id = nodes.select(
            F.col("id").alias("target"), F.struct("*").alias("next")
        )
        return salted_join(
            self.rows, nodes_by_id, "target", self.hot_targets, ["id"], how
        )


def find_roots(links: DataFrame) -> DataFrame:
    """Add ``root_id``, ``depth`` and ``status`` (rooted, unknown_root, or cycle if the traversal never terminates)."""
    paths = checkpoint(
        links.selectExpr(
            "id",
            "parent_id",
            "coalesce(parent_id, id) AS target",
            "IF(parent_id IS NULL, 0L, 1L) AS depth",
            "IF(parent_id IS NULL, 'rooted', NULL) AS status",
        )
    )
    resolved = paths.filter("status IS NOT NULL")
    pending = _Pointers.of(paths.filter("status IS NULL"))
    while pending.count:
        paths = checkpoint(
            pending.follow(resolved.unionByName(pending.rows), "left").selectExpr(
                "id",
                "parent_id",
                "coalesce(next.target, target) AS target",
                "depth + coalesce(next.depth, 0) AS depth",
                "IF(next.target IS NULL, 'unknown_root', next.status) AS status",
            )
        )
        resolved = resolved.unionByName(paths.filter("status IS NOT NULL"))
        prev_pending = pending
        pending = _Pointers.of(paths.filter("status IS NULL"))
        # Each iteration resolves at least the shortest finite path. If none was resolved, the rest all lead to cycles.
        if pending.count == prev_pending.count:
            break
    return resolved.unionByName(pending.rows).selectExpr(
        "id",
        "parent_id",
        "IF(status IS NULL, NULL, target) AS root_id",
        "CAST(IF(status IS NULL, NULL, depth) AS int) AS depth",
        "coalesce(status, 'cycle') AS status",
    )


def compute_subtree_totals(
    links: DataFrame, values: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``members``, ``total`` and ``max_value`` over each node's subtree, grouped by ``id`` and ``by``.

    ``values`` has one ``value`` per ``id`` and ``by``, and should be materialized. After iteration k, each node has
    aggregated the values fewer than 2**k levels below it; the next iteration propagates them to its ancestor 2**k
    levels up. This would never terminate on a cycle, so nodes on a cycle instead get the total of all nodes that
    reach the cycle.
    """
    node_totals = values.select(
        "id",
        *by,
        F.expr("1L AS members"),
        widen_to_decimal("value").alias("total"),
        F.col("value").alias("max_value"),
    )
    pointers = _Pointers.of(
        checkpoint(
            links.filter("parent_id IS NOT NULL").selectExpr(
                "id", "parent_id AS target"
            )
        )
    )
    parents = pointers.rows
    totals = node_totals
    iterations = 0
    while pointers.count:
        next_pointers = _Pointers.of(
            checkpoint(pointers.follow(pointers.rows).select("id", "next.target"))
        )
        # The number of distinct targets shrinks with each iteration, until every remaining target is on a cycle.
        if next_pointers.targets == pointers.targets:
            break
        dest_id = F.explode(F.expr("IF(target IS NULL, array(id), array(id, target))"))
        totals = _merge_totals(
            totals.join(pointers.rows, "id", "left").withColumn("id", dest_id),
            ["id", *by],
        )
        pointers = next_pointers
        iterations = iterations + 1
        if iterations % PASSES_PER_CHECKPOINT == 0:
            totals = checkpoint(totals)
    if not pointers.count:
        return totals

    cycles = _label_cycles(
        parents.join(pointers.rows.selectExpr("target AS id").distinct(), "id")
    )
    incoming = _merge_totals(
        node_totals.join(pointers.rows, "id"), ["target", *by]
    ).withColumnRenamed("target", "id")
    cycle_totals = _merge_totals(incoming.join(cycles.rows, "id"), ["target", *by])
    cycle_node_totals = salted_join(
        cycles.rows, cycle_totals, "target", cycles.hot_targets, ["id"]
    ).drop("target")
    return totals.join(cycles.rows, "id", "left_anti").unionByName(cycle_node_totals)


def _merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("members").alias("members"),
        F.sum("total").alias("total"),
        F.max("max_value").alias("max_value"),
    )


def _label_cycles(cycle_links: DataFrame) -> _Pointers:
    """Map each node on a cycle to the minimum id in that cycle."""
    paths = checkpoint(
        cycle_links.selectExpr(
            "id", "target", "id AS least", "id != target AS improved"
        )
    )
    while not paths.filter("improved").isEmpty():
        # On a cycle, exactly one id points at each target, so this join can't be skewed.
        successors = paths.selectExpr(
            "id AS target", "target AS next_target", "least AS next_least"
        )
        paths = checkpoint(
            paths.join(successors, "target").selectExpr(
                "id",
                "next_target AS target",
                "least(least, next_least) AS least",
                "next_least < least AS improved",
            )
        )
    return _Pointers.of(paths.selectExpr("id", "least AS target"))

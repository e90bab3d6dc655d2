"""Compute every revision of a count over a join of two changing tables, in bulk rather than one change at a time.

Two kinds of event affect a count. A *child delta* (a "move" in column names) adds a child to a group or removes it, and
applies only if the parent exists at that time. A *parent existence change* (a "switch") creates or deletes a parent,
which adds or retracts all of its current children. Numbering each parent's changes with ``switch_no`` handles both: the
parent exists when the number is odd, and a child belongs to the parent over a range of numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.changelog import (
    sum_signed_measures,
    to_signed_rows,
    build_transitions,
)
from wakeline.operators.frequent import find_hot_values
from wakeline.operators.joins import salted_join
from wakeline.operators.ordered import OrderedGroups, lead_value, running_sum
from wakeline.storage import materialize

SWITCHES_PER_BLOCK = 256


def build_child_deltas(
    snapshot: DataFrame, log: DataFrame, foreign_key: str, group_col: str
) -> DataFrame:
    """Return deltas as ``seq``, ``parent``, ``group`` and a signed ``weight``. Snapshot rows have a null ``seq``."""
    fields = [foreign_key, group_col]
    initial_counts = snapshot.groupBy(*fields).agg(F.count("*").alias("weight"))
    log_deltas = to_signed_rows(
        build_transitions(snapshot, log, fields),
        F.col("before"),
        F.col("after"),
        keep=["seq"],
    )
    deltas = log_deltas.unionByName(initial_counts, allowMissingColumns=True)
    return deltas.withColumnsRenamed(
        {foreign_key: "parent", group_col: "group"}
    ).filter("parent IS NOT NULL")


def build_parent_existence_changes(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Return ``seq`` and ``parent`` for each row creation or deletion. Snapshot rows are created at a null ``seq``."""
    changes = (
        build_transitions(snapshot, log, [])
        .filter("(before IS NULL) != (after IS NULL)")
        .select("id", "seq")
    )
    return changes.unionByName(
        snapshot.select("id"), allowMissingColumns=True
    ).withColumnRenamed("id", "parent")


def compute_count_revisions(
    child_deltas: DataFrame, parent_changes: DataFrame
) -> DataFrame:
    """Return ``seq``, ``group``, the non-zero ``delta`` and the new ``count`` of children whose parent exists."""
    events = child_deltas.unionByName(
        parent_changes, allowMissingColumns=True
    ).withColumn("is_move", F.isnotnull("weight"))
    # Within a seq the parent change sorts first: it applies to the previous children, and child deltas see its result.
    by_parent = OrderedGroups.of(materialize(events), ["parent"], ["seq", "is_move"])
    timeline = materialize(
        by_parent.scan(switch_no=running_sum(F.expr("IF(is_move, 0, 1)"))).rows
    )

    matched_deltas = timeline.filter("is_move AND switch_no % 2 = 1").selectExpr(
        "seq", "group", "weight AS delta"
    )
    deltas = materialize(
        sum_signed_measures(
            matched_deltas.unionByName(_compute_parent_deltas(timeline)),
            ["seq", "group"],
            ["delta"],
        )
    )
    counts = OrderedGroups.of(deltas, ["group"], ["seq"]).scan(
        count=running_sum("delta")
    )
    return counts.rows.filter("seq IS NOT NULL")


def _compute_parent_deltas(timeline: DataFrame) -> DataFrame:
    """Compute the per-group count deltas caused by each parent creation or deletion in the changelog."""
    child_deltas = timeline.filter("is_move")
    parent_changes = timeline.filter("NOT is_move AND seq IS NOT NULL").select(
        "parent", "seq", "switch_no"
    )
    last_changes = parent_changes.groupBy("parent").agg(
        F.max("switch_no").alias("last_no")
    )
    net_deltas = sum_signed_measures(
        child_deltas, ["parent", "group", "switch_no"], ["weight"]
    )
    joined = salted_join(
        net_deltas,
        last_changes,
        "parent",
        find_hot_values(child_deltas, "parent"),
        ["group", "switch_no"],
    )

    by_group = OrderedGroups.of(
        joined.filter("switch_no < last_no"),
        ["parent", "group"],
        ["switch_no"],
        child_deltas,
    )
    child_counts = by_group.scan(
        held=running_sum("weight"), next_no=lead_value("switch_no")
    ).rows.filter("held != 0")
    bounds = ["switch_no + 1 AS low", "coalesce(next_no, last_no) AS high"]
    ranges = child_counts.selectExpr("parent", "group", "held", *bounds)

    # Bin the range join into blocks, so its cost scales with the output size rather than the number of possible pairs.
    blocks_expr = (
        f"sequence(low div {SWITCHES_PER_BLOCK}, high div {SWITCHES_PER_BLOCK})"
    )
    pairs = ranges.withColumn("block", F.explode(F.expr(blocks_expr))).join(
        parent_changes.withColumn(
            "block", F.expr(f"switch_no div {SWITCHES_PER_BLOCK}")
        ),
        ["parent", "block"],
    )
    return pairs.filter("switch_no BETWEEN low AND high").selectExpr(
        "seq", "group", "IF(switch_no % 2 = 1, held, -held) AS delta"
    )

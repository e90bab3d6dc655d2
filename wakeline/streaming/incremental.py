"""Incremental view maintenance for joins and sums under inserts, updates and deletes.

Spark's stream-stream join is append-only, so each batch is instead converted to *deltas*: rows weighted -1 for a
retraction and 1 for an insertion. Joins and sums are linear in deltas, so a batch shuffles and writes only what changed.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.frequent import find_hot_values
from wakeline.operators.joins import salted_join
from wakeline.operators.spend import apply_weights
from wakeline.session import run_concurrently
from wakeline.sinks.index import DocumentIndex
from wakeline.sinks.keyed import Ledger
from wakeline.sinks.tracked import SNAPSHOT, TrackedTable
from wakeline.sources.schemas import Columns, SourceTable
from wakeline.storage import cached
from wakeline.streaming.handover import TableJob

TableDeltas = Mapping[SourceTable, DataFrame]


@dataclass(kw_only=True)
class IncrementalViewJob(TableJob):
    """Maintains a materialized view of CDC tables in an index. The snapshots provide the initial deltas."""

    inputs: ClassVar[Mapping[SourceTable, tuple[str, ...]]]
    """The fields the view reads from each table. Changes to other fields are not propagated."""

    index_name: str | None = None

    def __post_init__(self) -> None:
        self.index: DocumentIndex
        self.tracked = {
            table: TrackedTable(self.spark, f"{self.state}/{table.name}", table, fields)
            for table, fields in self.inputs.items()
        }

    @abstractmethod
    def revise(self, deltas: TableDeltas, tag: str) -> None:
        """Compute the view updates from the input deltas and ``publish`` them."""

    def ledger(self, name: str, keys: Columns, measures: Columns) -> Ledger:
        """Create a state table of summed deltas, sorted for lookups by its first key."""
        return Ledger(
            self.spark,
            f"{self.state}/{name}",
            {**keys, **measures},
            keys,
            sorted_by=next(iter(keys)),
        )

    def new_index(self, keys: Columns, values: Columns) -> DocumentIndex:
        """Create the output index, named after the job by default."""
        name = self.index_name or f"{self.name}_sink"
        return DocumentIndex(
            self.spark, self.output, name, keys, {**keys, **values}, sender=self.sender
        )

    def publish(self, df: DataFrame, tag: str) -> None:
        if tag == SNAPSHOT:
            self.index.replace(df)
        else:
            self.index.write(df, tag)

    def prepare(self) -> None:
        self.load(
            {
                table: self.first_records(table, fields)
                for table, fields in self.inputs.items()
            }
        )

    def load(self, records: Mapping[SourceTable, DataFrame]) -> None:
        tasks = [
            partial(state.load, records[table]) for table, state in self.tracked.items()
        ]
        self.revise(
            dict(zip(self.tracked, run_concurrently(self.spark, tasks))), SNAPSHOT
        )

    def stream(self) -> DataFrame:
        return union_change_logs(
            {
                table: self.later_records(table, fields)
                for table, fields in self.inputs.items()
            }
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            # Populate the cache first, or each concurrent task would read the changelogs itself.
            batch_df.count()
            self.follow(batch_df, tag)

    def follow(self, batch_df: DataFrame, tag: str) -> None:
        """Apply a cached batch that includes at least the view's input tables."""
        tasks = [
            partial(state.apply, extract_table_changes(batch_df, table), tag)
            for table, state in self.tracked.items()
        ]
        self.revise(dict(zip(self.tracked, run_concurrently(self.spark, tasks))), tag)

    def result(self) -> DataFrame:
        return self.index.read()


def union_change_logs(changelogs: Mapping[SourceTable, DataFrame]) -> DataFrame:
    """Union changelogs into one stream with a struct column per table, so that they share batches and a checkpoint."""
    struct_dfs = [
        records.select(F.struct("*").alias(table.name))
        for table, records in changelogs.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


def extract_table_changes(batch_df: DataFrame, table: SourceTable) -> DataFrame:
    return batch_df.filter(F.isnotnull(table.name)).select(f"{table.name}.*")


class IncrementalJoin:
    """An incremental inner join of child rows to parent rows, with no time bound.

    Child rows are stored in a ledger by foreign key, pre-aggregated over the columns the view doesn't group by.
    """

    def __init__(self, children: Ledger, parents: TrackedTable, foreign_key: str):
        self.children = children
        self.parents = parents
        self.foreign_key = foreign_key

    def revise(self, children: DataFrame, parents: DataFrame, tag: str) -> DataFrame:
        """Compute the join's measure deltas from the child measure deltas and the parent row deltas.

        Child deltas join the previous parent state and parent deltas join the updated child state, so a pair that
        changed on both sides is counted once. A pair's measures may span several rows, which the caller must sum.
        """
        join_key = self.foreign_key
        child_deltas = self.children.append(children, tag, batch=children)
        parent_deltas = parents.withColumnRenamed("id", join_key)
        parent_ids = child_deltas.selectExpr(f"{join_key} AS id")
        old_parents, old_children = run_concurrently(
            children.sparkSession,
            [
                lambda: self.parents.candidates(parent_ids, before=tag, to_join=True),
                lambda: self.children.amounts_to_join(
                    parent_deltas, [join_key], before=tag
                ),
            ],
        )
        # Include stored children in skew detection: they alone can make a changed parent a hot key.
        all_children = old_children.unionByName(child_deltas)
        hot_keys = (
            find_hot_values(all_children, join_key)
            if self.children.keys != [join_key]
            else []
        )
        join = partial(
            salted_join, on=join_key, hot=hot_keys, spread_by=self.children.keys
        )
        joined_child_deltas = join(
            child_deltas, old_parents.withColumnRenamed("id", join_key)
        )
        joined_parent_deltas = join(all_children, parent_deltas)
        return joined_child_deltas.unionByName(
            apply_weights(joined_parent_deltas, self.children.measures)
        )


def apply_deltas_to_totals(totals: Ledger, deltas: DataFrame, tag: str) -> DataFrame:
    """Apply measure deltas and return each changed key with its new totals (including zeros) and their ``change``."""
    changes = totals.append(deltas, tag).withColumn(
        "change", F.struct(*totals.measures)
    )
    if tag == SNAPSHOT:
        return changes
    partial_sums = changes.unionByName(
        totals.versions(changes, before=tag), allowMissingColumns=True
    )
    new_totals = partial_sums.groupBy(*totals.keys).agg(
        *[F.sum(name).alias(name) for name in totals.measures],
        F.struct(
            *[F.sum(f"change.{name}").alias(name) for name in totals.measures]
        ).alias("change"),
    )
    return new_totals.filter(F.isnotnull(f"change.{totals.measures[0]}"))

"""A replica of a source table that reports the net effect of each batch of changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.changelog import to_write_rows, to_signed_rows
from wakeline.sinks.keyed import KeyedTable
from wakeline.sources.schemas import SourceTable, pick_columns, to_struct_ddl

SNAPSHOT = "snapshot"

_KEY = ["id", "has_id"]


class TrackedTable:
    """The current rows of a source table, limited to the fields in ``projections`` (one field list per reader).

    A change's before image is looked up here rather than taken from its ``old_row``, so late, duplicate and missing
    changes are tolerated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: SourceTable,
        *projections: Sequence[str],
    ):
        schema = pick_columns(
            table.fields, [name for fields in projections for name in fields]
        )
        self.fields = list(schema)
        self._readers = projections
        columns = {
            "id": "string",
            "seq": "bigint",
            **schema,
            "replaced": to_struct_ddl({"seq": "bigint", **schema}),
        }
        self._rows = KeyedTable(
            spark, path, columns, ["id"], rank=["seq"], sorted_by="id"
        )

    def exists(self) -> bool:
        return self._rows.exists()

    def newest_tag(self) -> str | None:
        return self._rows.newest_tag()

    def read(self, before: str | None = None) -> DataFrame:
        return self._rows.read(before).select("id", *self.fields)

    def candidates(
        self, ids_df: DataFrame, before: str | None = None, to_join: bool = False
    ) -> DataFrame:
        return self._rows.candidates(ids_df, ["id"], before, to_join=to_join).select(
            "id", *self.fields
        )

    def lookup(self, ids_df: DataFrame, before: str | None = None) -> DataFrame:
        return self._rows.lookup(ids_df, ["id"], before).select("id", *self.fields)

    def load(self, records_df: DataFrame) -> DataFrame:
        """Initialize the table from one record per id, without a shuffle. Return its rows, each with ``weight`` 1."""
        stored_df = self._rows.append(
            to_write_rows(records_df).withColumn("replaced", F.lit(None)), SNAPSHOT
        )
        return stored_df.filter("NOT deleted").selectExpr(
            "id", *self.fields, "1 AS weight"
        )

    def merge(self, changes_df: DataFrame, tag: str) -> DataFrame:
        """Upsert the latest change record for each id, skipping those that are no newer than the stored version.

        Return the written records, each with a ``deleted`` flag and its before image, if any, in ``replaced``.
        """
        incoming_df = (
            _with_non_null_key(to_write_rows(changes_df))
            .groupBy(*_KEY)
            .agg(self._newest().alias("new"))
        )
        stored_df = _with_non_null_key(
            self._rows.versions(changes_df, before=tag, to_join=True)
        )
        # Sort-merge join: the changes are already sorted by key, and stored rows are far larger broadcast than on disk.
        joined_df = incoming_df.join(stored_df.hint("merge"), _KEY, "left")
        latest_df = joined_df.groupBy(*_KEY).agg(
            F.first("new").alias("new"), self._newest().alias("old")
        )
        before_image = F.when(~F.col("old.deleted"), F.col("old").dropFields("deleted"))
        newer_df = latest_df.filter(
            "new IS NOT NULL AND (old.seq IS NULL OR old.seq < new.seq)"
        )
        records_df = newer_df.select(
            F.expr("IF(has_id, id, NULL) AS id"),
            "new.*",
            before_image.alias("replaced"),
        )
        return self._rows.append(records_df, tag, batch=changes_df)

    def apply(self, changes_df: DataFrame, tag: str) -> DataFrame:
        """``merge`` the changes and return before images with ``weight`` -1 and after images with ``weight`` 1."""
        before_image = F.when(
            F.isnotnull("replaced"),
            F.struct("id", *[f"replaced.{name}" for name in self.fields]),
        )
        after_image = F.when(~F.col("deleted"), F.struct("id", *self.fields))
        return to_signed_rows(
            self.merge(changes_df, tag), before_image, after_image, keep=[]
        )

    def _newest(self) -> Column:
        """Aggregate to the version with the highest ``seq``. Each projection breaks ties on its own fields."""
        aggregates = {}
        for fields in self._readers:
            names = ["seq", "deleted", *fields]
            aggregates |= {
                name: F.max(F.struct(*names))[name].alias(name) for name in names
            }
        return F.struct(*aggregates.values())


def _with_non_null_key(df: DataFrame) -> DataFrame:
    """Encode ``id`` as a non-null join key. Unlike a null-safe join, this lets joins and aggregates share a shuffle."""
    return df.withColumns(
        {"id": F.coalesce("id", F.lit("")), "has_id": F.isnotnull("id")}
    )

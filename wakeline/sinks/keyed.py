"""Keyed merge-on-read tables. Writes store only the changes, and reads merge the commits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.changelog import get_latest_per_key, sum_signed_measures
from wakeline.operators.joins import join_null_safe, split_by_keys
from wakeline.sinks.table import UNTAGGED, Commit, Table
from wakeline.sources.schemas import Columns


class _MergeOnReadTable(Table):
    """A table whose keys are unique within each commit and whose rows are merged by key on read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        **layout: str | None,
    ):
        super().__init__(spark, path, columns, **layout)
        self.keys = list(keys)

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current rows. Rows in the base commit are shuffled only if later commits may have updated them."""
        commits = self._commits(before)
        if len(commits) < 2:
            return self._visible(self._scan(commits))
        affected_df, unchanged_df = split_by_keys(
            self._scan(commits[:1]), self._scan(commits[1:]), self.keys
        )
        return self._visible(unchanged_df).unionByName(
            self._visible(self._revised_by(affected_df, commits[1:]))
        )

    def versions(
        self, probe: DataFrame, before: str | None = None, to_join: bool = False
    ) -> DataFrame:
        """Return each commit's unmerged ``candidates`` for the full key, including tombstones and ``_version``."""
        return self._narrowed(self._commits(before), probe, self.keys, to_join=to_join)

    def _revised_by(
        self, base_df: DataFrame, later_commits: Sequence[Commit]
    ) -> DataFrame:
        """Merge rows from one commit with the rows in ``later_commits``."""
        return self._merge(base_df.unionByName(self._scan(later_commits)))

    def _may_be_hot(self, on: Sequence[str]) -> bool:
        return not set(self.keys) <= set(on)


class KeyedTable(_MergeOnReadTable):
    """An upsert table with one row per key, using null-safe key equality. Lookups must be on key columns.

    Keys must be unique within a write. A row deletes its key if the optional ``deleted`` column is true. The row with
    the highest ``rank`` values takes precedence, with ties going to the latest write. Tombstones are retained so that
    an older, late-arriving change can't restore a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        *,
        rank: Sequence[str] = (),
        **layout: str | None,
    ):
        super().__init__(spark, path, {**columns, "deleted": "boolean"}, keys, **layout)
        self.rank = list(rank)

    def replace_groups(
        self, groups: DataFrame, on: Sequence[str], df: DataFrame, tag: str = UNTAGGED
    ) -> DataFrame:
        """Overwrite the given groups with ``df``, leaving other groups unchanged."""
        existing_df = self.lookup(groups, on, before=tag)
        return self.append(with_deletes(df, existing_df, self.keys), tag)

    def winners_of_newest_write(self) -> DataFrame:
        """Return the current row or tombstone for each key in the latest write. Requires ``rank`` columns.

        Only rows at or above the write's minimum rank can take precedence. Parquet statistics prune files with no such
        rows, so a write without late-arriving data needs no lookup, regardless of table size.
        """
        commits = self._commits()
        rank_column = self.rank[0]
        written_df = self._scan(commits[-1:])
        # Cast to string to avoid time zone conversion when a timestamp is collected to Python.
        null_rank_count, min_rank = written_df.agg(
            F.count_if(F.isnull(rank_column)), F.min(rank_column).cast("string")
        ).first()
        rank_filter = (
            F.lit(True)
            if null_rank_count
            else F.col(rank_column) >= F.lit(min_rank).cast(self.columns[rank_column])
        )
        if self._scan(commits[:-1]).filter(rank_filter).isEmpty():
            return written_df
        candidates = self._narrowed(commits, written_df, self.keys, rank_filter)
        return self._merge(
            join_null_safe(
                candidates, written_df.select(*self.keys), self.keys, "left_semi"
            )
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return super()._stamped(with_deleted_flag(df), version)

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, [*self.rank, "_version"])

    def _revised_by(
        self, base_df: DataFrame, later_commits: Sequence[Commit]
    ) -> DataFrame:
        if self.rank:
            return super()._revised_by(base_df, later_commits)
        # Without rank columns the last write wins, so an anti join on the keys finds the unchanged rows.
        updates = self._scan(later_commits)
        unchanged_df = join_null_safe(
            base_df, updates.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            self._merge(updates) if len(later_commits) > 1 else updates
        )

    def _visible(self, merged_df: DataFrame) -> DataFrame:
        return super()._visible(merged_df).filter("NOT deleted").drop("deleted")


class Ledger(_MergeOnReadTable):
    """A table of per-key totals, stored as signed deltas. All non-key columns are summed.

    Appends don't need to read existing rows. Keys whose totals are all zero are omitted. Lookups must be on key columns.
    """

    @property
    def measures(self) -> list[str]:
        return [name for name in self.columns if name not in self.keys]

    def amounts_to_join(
        self, probe: DataFrame, on: Sequence[str], before: str | None = None
    ) -> DataFrame:
        """Return ``candidates`` as unmerged per-commit deltas, for a join with ``probe`` that is summed downstream."""
        return self._visible(
            self._narrowed(self._commits(before), probe, on, to_join=True)
        )

    def append(
        self, df: DataFrame, tag: str = UNTAGGED, batch: DataFrame | None = None
    ) -> DataFrame:
        return super().append(self._merge(df), tag, batch)

    def append_netted(self, df: DataFrame, tag: str = UNTAGGED) -> DataFrame:
        """Append pre-aggregated rows without a shuffle. Each must have a unique key and at least one nonzero measure."""
        return super().append(df, tag)

    def replace(self, df: DataFrame, tag: str = UNTAGGED) -> DataFrame:
        return super().replace(self._merge(df), tag)

    def _merge(self, df: DataFrame) -> DataFrame:
        return sum_signed_measures(df, self.keys, self.measures)


def with_deleted_flag(df: DataFrame) -> DataFrame:
    return df if "deleted" in df.columns else df.withColumn("deleted", F.lit(False))


def with_deletes(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    kept: DataFrame | None = None,
) -> DataFrame:
    """Return ``df`` as upserts, plus a tombstone for each key found only in ``existing_df``.

    ``df`` is scanned twice unless ``kept`` provides a cheaper source for its keys.
    """
    deleted_keys = join_null_safe(
        existing_df.select(*keys),
        (df if kept is None else kept).select(*keys),
        keys,
        "left_anti",
    )
    return with_deleted_flag(df).unionByName(
        deleted_keys.withColumn("deleted", F.lit(True)), allowMissingColumns=True
    )

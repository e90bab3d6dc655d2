"""Parquet tables with atomic, idempotent writes.

Plain Parquet has no ``MERGE`` and its overwrite isn't atomic, so every write goes to a new folder named
``<first>-<last>-<tag>-<attempt>``, which is committed once Spark writes its ``_SUCCESS`` marker. The folder holds the
rows of versions ``first`` to ``last``: one version for an append, several after a compaction, and all from zero for
an overwrite. Files are never modified or deleted, so readers never see a partial write, and an interrupted write
leaves the previous version current. A table supports one writer at a time. The name of a bucketed folder ends with
its bucket count.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import MICROS_PER_SECOND, epoch_micros, floor_div
from wakeline.operators.joins import join_null_safe, prefilter_by_keys
from wakeline.sinks.buckets import (
    SATURATING_KEYS,
    compute_bucket_count,
    find_bucket_ids,
    read_buckets,
    build_sorted_writer,
)
from wakeline.sources.schemas import Columns, conform_to_schema, to_ddl
from wakeline.storage import Folder

UNTAGGED = "untagged"

_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(\d+)-([\w.]+)-[0-9a-f]+(?:-(\d+))?")

# Hours are stored modulo this number, which bounds the list of hours that a lookup filters on.
_HOUR_CYCLE = 4096
# A Parquet page is the smallest unit that a lookup reads from a sorted file.
_SORTED_PAGE_ROWS = 1000


class LoadTarget(Protocol):
    """Interface for the target table of a bulk load."""

    def read(self) -> DataFrame:
        """Return the stored rows, or an empty DataFrame if the table doesn't exist."""

    def append(self, df: DataFrame) -> object:
        """Append rows, creating the table if it doesn't exist."""


@dataclass(frozen=True)
class Commit:
    first: int
    last: int
    tag: str
    name: str
    buckets: int = 1


class Table:
    """An append-only table. It reads as empty until the first write creates it.

    A ``tag`` identifies a unit of work, such as a micro-batch. Writing the latest tag again is a no-op, and passing it
    as ``before`` excludes its commit from a read, so interrupted work can be retried safely.

    With a ``time_column``, a lookup skips files that contain none of the requested hours. With ``sorted_by``, each
    write task sorts its rows by that column, and Parquet statistics let a lookup skip row groups and pages.
    A large commit is also bucketed by that column on the next write, so a lookup reads only the buckets for its keys.
    A table that is written just once, or only in large batches, avoids that shuffle.
    """

    max_commits = 24

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        *,
        time_column: str | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)
        self.time_column = time_column
        self.sorted_by = sorted_by
        self._folder = Folder(spark, path)

    def version(self) -> int:
        """Return the latest version number, starting at zero, or -1 before the first write."""
        commits = self._commits()
        return commits[-1].last if commits else -1

    def exists(self) -> bool:
        return self.version() >= 0

    def newest_tag(self) -> str | None:
        return next((commit.tag for commit in reversed(self._commits())), None)

    def read(self, before: str | None = None) -> DataFrame:
        return self._visible(self._scan(self._commits(before)))

    def candidates(
        self,
        keys_df: DataFrame,
        on: Sequence[str],
        before: str | None = None,
        where: Column | None = None,
        to_join: bool = False,
    ) -> DataFrame:
        """Return a superset of the rows that match a materialized or cached ``keys_df`` on the join keys ``on``.

        ``where`` is applied in the scan. If it holds for a version of a row, it must hold for all later versions.
        ``to_join`` is as in ``prefilter_by_keys``, but rows that need merging are always prefiltered.
        """
        commits = self._commits(before)
        stored_df = self._narrowed(
            commits, keys_df, on, where, to_join and len(commits) == 1
        )
        return self._visible(self._merge(stored_df) if len(commits) > 1 else stored_df)

    def lookup(
        self, keys_df: DataFrame, on: Sequence[str], before: str | None = None
    ) -> DataFrame:
        """Return exactly the rows that match a materialized or cached ``keys_df``, using null-safe equality."""
        return join_null_safe(
            self.candidates(keys_df, on, before),
            keys_df.select(*on).distinct(),
            on,
            "left_semi",
        )

    def append(
        self, df: DataFrame, tag: str = UNTAGGED, batch: DataFrame | None = None
    ) -> DataFrame:
        """Append rows and return them read back from storage, which truncates their lineage.

        ``batch`` holds the materialized or cached changes that produced the rows. If it is so large that its lookups
        would read every bucket anyway, bucketing of earlier commits is deferred until a smaller batch arrives.
        """
        commits = self._commits()
        if commits and commits[-1].tag == tag != UNTAGGED:
            return self._scan(commits[-1:]).select(*self.columns)
        if len(commits) >= self.max_commits:
            self._compact(commits)
        elif commits and self.sorted_by:
            self._partition_large(commits, batch)
        version = commits[-1].last + 1 if commits else 0
        return self._write(self._stamped(df, version), version, version, tag)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], tag: str = UNTAGGED
    ) -> DataFrame:
        """Deduplicate by ``keys``, then append and return the rows whose key isn't in the table yet."""
        existing_keys_df = self.candidates(df, keys, before=tag).select(*keys)
        deduplicated_df = df.dropDuplicates(list(keys))
        return self.append(
            join_null_safe(deduplicated_df, existing_keys_df, keys, "left_anti"), tag
        )

    def replace(self, df: DataFrame, tag: str = UNTAGGED) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        commits = self._commits()
        if commits and commits[-1].tag == tag != UNTAGGED:
            return self._scan(commits[-1:]).select(*self.columns)
        version = commits[-1].last + 1 if commits else 0
        return self._write(self._stamped(df, version), 0, version, tag)

    def obsolete_folders(self) -> list[str]:
        """List folders unused by the current and previous versions. They can be deleted once older readers finish."""
        commits = self._commits()
        if not commits:
            return []
        latest_version = commits[-1].last
        all_commits = self._listed()
        retained = {*commits, *self._chain(all_commits, latest_version - 1)}
        return sorted(
            f"{self.path}/{c.name}"
            for c in all_commits
            if c.last < latest_version and c not in retained
        )

    def _merge(self, stored_df: DataFrame) -> DataFrame:
        """Merge rows from several commits into the equivalent of a single commit."""
        return stored_df

    def _visible(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.select(*self.columns)

    def _listed(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        return [
            Commit(int(match[1]), int(match[2]), match[3], match[0], int(match[4] or 1))
            for match in matches
        ]

    def _chain(self, all_commits: Sequence[Commit], version: float) -> list[Commit]:
        """Return the fewest completed commits that make up the table as of ``version``, oldest first."""
        chain = []
        for commit in sorted(
            all_commits, key=lambda c: (-c.last, c.first, -c.buckets, c.name)
        ):
            if commit.last <= version and self._folder.has(f"{commit.name}/_SUCCESS"):
                chain.append(commit)
                version = commit.first - 1
        return chain[::-1]

    def _commits(self, before: str | None = None) -> list[Commit]:
        all_commits = self._listed()
        chain = self._chain(all_commits, float("inf"))
        if chain and chain[-1].tag == before != UNTAGGED:
            return self._chain(all_commits, chain[-1].last - 1)
        return chain

    def _scan(
        self, commits: Sequence[Commit], bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        columns = {
            **self.columns,
            "_version": "bigint",
            **({"_hour": "int"} if self.time_column else {}),
        }
        if not commits:
            null_exprs = [
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in columns.items()
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        paths, scans = [], []
        for commit in commits:
            path = f"{self.path}/{commit.name}"
            if bucket_ids is None or commit.buckets == 1:
                paths.append(path)
            else:
                scans.append(
                    read_buckets(
                        self.spark, path, to_ddl(columns), commit.buckets, bucket_ids
                    )
                )
        if paths:
            scans.append(
                self.spark.read.schema(to_ddl(columns)).parquet(
                    *paths, recursiveFileLookup=True
                )
            )
        return reduce(DataFrame.unionByName, scans)

    def _narrowed(
        self,
        commits: Sequence[Commit],
        keys_df: DataFrame,
        on: Sequence[str],
        where: Column | None = None,
        to_join: bool = False,
    ) -> DataFrame:
        bucket_ids = None
        if self.sorted_by in on and any(commit.buckets > 1 for commit in commits):
            bucket_ids = find_bucket_ids(
                keys_df, F.col(self.sorted_by).cast(self.columns[self.sorted_by])
            )
        stored_df = (
            self._scan(commits, bucket_ids)
            if where is None
            else self._scan(commits, bucket_ids).filter(where)
        )
        if not commits:
            return stored_df
        if self.time_column in on:
            (hours,) = keys_df.agg(F.collect_set(self._hour())).first()
            stored_df = stored_df.filter(F.col("_hour").isin(hours))
        return prefilter_by_keys(
            stored_df, keys_df, list(on), self.sorted_by, self._may_be_hot(on), to_join
        )

    def _may_be_hot(self, on: Sequence[str]) -> bool:
        """Return whether the columns ``on`` can have hot keys, i.e. an unbounded number of stored rows per key."""
        return True

    def _hour(self) -> Column:
        return F.pmod(
            floor_div(epoch_micros(self.time_column), 3600 * MICROS_PER_SECOND),
            _HOUR_CYCLE,
        ).cast("int")

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        metadata = {
            "_version": F.lit(version).cast("bigint"),
            **({"_hour": self._hour()} if self.time_column else {}),
        }
        return conform_to_schema(df, self.columns).withColumns(metadata)

    def _write(
        self,
        versioned_df: DataFrame,
        first: int,
        last: int,
        tag: str,
        num_buckets: int = 1,
    ) -> DataFrame:
        if not re.fullmatch(r"[\w.]+", tag):
            raise ValueError(
                f"a tag may hold only letters, digits, dots and underscores, not {tag!r}"
            )
        name = f"{first:010d}-{last:010d}-{tag}-{uuid.uuid4().hex[:12]}"
        commit = Commit(
            first,
            last,
            tag,
            f"{name}-{num_buckets}" if num_buckets > 1 else name,
            num_buckets,
        )
        writer = versioned_df.write
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self.sorted_by:
            writer = build_sorted_writer(versioned_df, self.sorted_by, num_buckets)
            options["parquet.page.row.count.limit"] = str(_SORTED_PAGE_ROWS)
        writer.options(**options).parquet(f"{self.path}/{commit.name}")
        return self._scan([commit]).select(*self.columns)

    def _partition_large(
        self, commits: Sequence[Commit], batch: DataFrame | None
    ) -> None:
        counts = {
            c: compute_bucket_count(self.spark, self._folder.size_of(c.name))
            for c in commits
            if c.buckets == 1
        }
        large_commits = {
            commit: num_buckets
            for commit, num_buckets in counts.items()
            if num_buckets > 1
        }
        num_changes = batch.count() if large_commits and batch is not None else 0
        for commit, num_buckets in large_commits.items():
            if num_changes < SATURATING_KEYS * num_buckets:
                self._write(
                    self._scan([commit]),
                    commit.first,
                    commit.last,
                    commit.tag,
                    num_buckets,
                )

    def _compact(self, commits: Sequence[Commit]) -> None:
        """Compact the newer half of the commits, plus older ones as long as they are of comparable size.

        A large base commit is therefore rewritten only once the later commits add up to half its size.
        """
        sizes = [self._folder.size_of(commit.name) for commit in commits]
        start = min(len(commits) // 2, len(commits) - 2)
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        merged_df = self._stamped(
            self._merge(self._scan(commits[start:])), commits[-1].last
        )
        if self.time_column:
            merged_df = merged_df.sortWithinPartitions("_hour")
        num_buckets = (
            compute_bucket_count(self.spark, sum(sizes[start:]))
            if self.sorted_by
            else 1
        )
        self._write(
            merged_df, commits[start].first, commits[-1].last, UNTAGGED, num_buckets
        )


def find_obsolete_folders(spark: SparkSession, root: str) -> list[str]:
    """Recursively collect the ``obsolete_folders`` of every table at or under ``root``."""
    names = Folder(spark, root).subfolders()
    if any(map(_COMMIT_FOLDER_PATTERN.fullmatch, names)):
        return Table(spark, root, {}).obsolete_folders()
    return [
        folder
        for name in sorted(names)
        for folder in find_obsolete_folders(spark, f"{root}/{name}")
    ]

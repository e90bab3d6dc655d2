"""Parallel reads of database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.schemas import SourceTable, conform_to_schema


@dataclass(frozen=True)
class Database:
    """A database, with its credentials and other JDBC options in ``properties``.

    Reads are partitioned into primary key ranges of about ``chunk_rows`` rows, one per task. ``position_query`` is a
    scalar query that returns the database's current log position.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    chunk_rows: int = 1_000_000
    position_query: str | None = None

    @property
    def options(self) -> dict[str, str]:
        return {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.properties,
        }

    def query(self, sql: str) -> DataFrame:
        """Read the result of a SQL query in a single task."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=self.options
        )

    def snapshot(self, table: SourceTable) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            predicates=self.key_ranges(table),
            properties=self.options,
        )
        return conform_to_schema(df, table.columns)

    def key_ranges(self, table: SourceTable) -> list[str]:
        """Return non-overlapping partition predicates that cover every possible id, including ids inserted later.

        Spark can't partition a JDBC read on string ids. The database ranks them, so its collation determines the order.
        """
        key = (
            "`id`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"id"'
        )
        if self.url.startswith("jdbc:derby:"):
            rank_sql = f"SELECT {key}, ROW_NUMBER() OVER () AS n FROM (SELECT {key} FROM {table.name} ORDER BY 1) ids"
        else:
            rank_sql = f"SELECT {key}, ROW_NUMBER() OVER (ORDER BY {key}) AS n FROM {table.name}"
        splits = self.query(
            f"SELECT n, {key} FROM ({rank_sql}) numbered WHERE MOD(n, {self.chunk_rows}) = 0"
        ).collect()
        # Backslash escaping in literals varies by database. Skipping a bound only merges two adjacent ranges.
        bounds = [
            "'" + split_key.replace("'", "''") + "'"
            for _, split_key in sorted(splits)
            if "\\" not in split_key
        ]
        if not bounds:
            return ["1 = 1"]
        inner_ranges = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [f"{key} < {bounds[0]}", *inner_ranges, f"{key} >= {bounds[-1]}"]

"""JDBC sink for bulk loading a database table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wakeline.sources.jdbc import Database
from wakeline.sources.schemas import SourceTable, conform_to_schema, to_ddl


@dataclass(frozen=True)
class DatabaseTable:
    """Inserts rows in batches using at most ``connections`` connections, with one transaction per task.

    Tables created by this sink have no primary key. Create the table with one beforehand to prevent duplicate inserts
    when a task fails just after committing and is retried.
    """

    database: Database
    table: SourceTable
    connections: int = 16

    def read(self) -> DataFrame:
        self._write(
            self.database.spark.createDataFrame([], to_ddl(self.table.columns)),
            "ignore",
        )
        return self.database.snapshot(self.table)

    def append(self, df: DataFrame) -> None:
        self._write(conform_to_schema(df, self.table.columns), "append")

    def _write(self, df: DataFrame, mode: str) -> None:
        column_types = to_ddl(
            {
                name: f"varchar({length})"
                for name, length in self.table.max_lengths.items()
            }
        )
        options = {
            "createTableColumnTypes": column_types,
            "numPartitions": str(self.connections),
            **self.database.options,
        }
        df.write.jdbc(self.database.url, self.table.name, mode, options)

"""Parquet source for snapshots, change logs and topics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.changelog import get_current_rows
from wakeline.operators.decode import repartition_for_parsing
from wakeline.sources.schemas import (
    MESSAGE_SCHEMA,
    Columns,
    SourceTable,
    conform_to_schema,
    to_ddl,
)
from wakeline.storage import Folder


@dataclass(frozen=True)
class ParquetSource:
    """Reads each input from ``<name>.parquet`` in ``folder``: a single file, or a folder that receives new files.

    ``batch_bytes`` limits how much of a stream's backlog one micro-batch processes.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int = 256 * 1024**3

    def table(self, name: str, columns: Columns) -> DataFrame:
        """Read a table and conform it to the declared schema. Fail if the files lack a declared column."""
        return conform_to_schema(self.spark.read.parquet(self._path(name)), columns)

    def snapshot(self, table: SourceTable) -> DataFrame:
        return self.table(table.snapshot, table.columns)

    def changes(self, table: SourceTable) -> DataFrame:
        return self.spark.read.schema(to_ddl(table.log_columns)).parquet(
            self._path(table.log)
        )

    def current(self, table: SourceTable, fields: Sequence[str]) -> DataFrame:
        """Return ``id`` and ``fields`` of the current rows, after applying the change log to the snapshot."""
        return get_current_rows(self.snapshot(table), self.changes(table), fields)

    def topic(self, topic: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self._path(topic))

    def to_decode(self, topic: str) -> DataFrame:
        """Read a topic with enough partitions to parse it in parallel on all cores."""
        return repartition_for_parsing(self.topic(topic))

    def change_stream(self, table: SourceTable) -> DataFrame:
        return self._stream(table.log, table.log_columns)

    def topic_stream(self, topic: str) -> DataFrame:
        return self._stream(topic, MESSAGE_SCHEMA)

    def rejected_changes(self) -> None:
        """Return None, since Parquet change logs are already typed."""

    def position(self, table: SourceTable) -> int | None:
        return self.changes(table).agg(F.max("seq")).first()[0]

    def partitions(self, topic: str) -> list[int]:
        return sorted(
            self.topic(topic).agg(F.collect_set("topic_partition")).first()[0]
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _stream(self, name: str, columns: Columns) -> DataFrame:
        if not Folder(self.spark, self.folder).has(f"{name}.parquet"):
            raise FileNotFoundError(
                f"{self._path(name)} doesn't exist; an input without rows yet is an empty folder"
            )
        reader = self.spark.readStream.schema(to_ddl(columns)).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        # A literal path must be a folder, whereas a glob pattern can also match a single file.
        return reader.parquet(self._path(f"{{{name}}}"))

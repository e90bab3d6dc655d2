"""The source interface used by streaming jobs."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.schemas import SourceTable


class Source(Protocol):
    spark: SparkSession

    def snapshot(self, table: SourceTable) -> DataFrame:
        """Return the table's existing rows, with schema ``table.columns``."""

    def changes(self, table: SourceTable) -> DataFrame:
        """Return the changes captured so far, with schema ``table.log_columns``."""

    def change_stream(self, table: SourceTable) -> DataFrame:
        """Stream changes after the snapshot, with schema ``table.log_columns``, possibly out of order or duplicated."""

    def rejected_changes(self) -> DataFrame | None:
        """Return the stream of malformed change messages, or None if changes arrive already typed."""

    def position(self, table: SourceTable) -> int | None:
        """Return a log position that the table has reached, as recent as possible, or None before any change."""

    def partitions(self, topic: str) -> list[int]:
        """Return the topic's non-empty partitions."""

    def topic_stream(self, topic: str) -> DataFrame:
        """Stream a topic's messages, conforming to ``MESSAGE_SCHEMA``, possibly out of order or duplicated."""

"""Dead-letter table that stores unparseable messages for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.sinks.keyed import KeyedTable
from wakeline.sinks.table import UNTAGGED
from wakeline.sources.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_ID,
    MESSAGE_ORDER,
    pick_columns,
)

_QUARANTINE_COLUMNS = [*MESSAGE_ORDER, "payload"]


class Quarantine(KeyedTable):
    """Stores a job's rejected messages under ``<output>/quarantine``, deduplicated by message ID."""

    def __init__(self, spark: SparkSession, output: str, job: str):
        super().__init__(
            spark,
            f"{output}/quarantine/{job}",
            pick_columns(MESSAGE_SCHEMA, _QUARANTINE_COLUMNS),
            MESSAGE_ID,
        )

    def add(self, messages: DataFrame, tag: str = UNTAGGED) -> None:
        self.append(messages.select(*_QUARANTINE_COLUMNS).distinct(), tag)

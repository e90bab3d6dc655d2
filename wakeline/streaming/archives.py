"""Append-only topic archives.

The output table also serves as the deduplication state. Duplicates share the original message's timestamp, so a batch
is checked only against the stored hours it overlaps, however late a duplicate arrives.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import time_literal
from wakeline.operators.decode import (
    parse_messages,
    repartition_for_parsing,
    drop_parsed_payloads,
)
from wakeline.operators.frequent import find_hot_values
from wakeline.operators.joins import salted_join
from wakeline.operators.schemaless import to_timestamped_documents
from wakeline.sinks.index import DocumentIndex
from wakeline.sinks.quarantine import Quarantine
from wakeline.sinks.table import Table
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import (
    COUNTER_TOPIC,
    GAUGE_TOPIC,
    MESSAGE_SCHEMA,
    MESSAGE_ID,
    MESSAGE_ORDER,
    to_ddl,
    pick_columns,
)
from wakeline.storage import cached
from wakeline.streaming.job import TopicJob

ARCHIVE_SINCE = datetime(2025, 3, 2)
REPLAY_TIME = datetime(2025, 3, 8, tzinfo=timezone.utc)

_START_OFFSETS_SCHEMA = {"topic_partition": "bigint", "start_offset": "bigint"}


@dataclass(kw_only=True)
class TopicArchive(TopicJob):
    """Archives each message in a topic exactly once.

    ``starting_offsets`` sets each partition's first offset, as a mapping or a DataFrame of ``topic_partition`` and
    ``start_offset``; unlisted partitions are skipped. If omitted, the whole topic is archived. The first run persists
    the offsets, and values passed to later runs are ignored.
    """

    name = "topic_archive"

    topic: str = COUNTER_TOPIC
    starting_offsets: dict[int, int] | DataFrame | None = None

    def __post_init__(self) -> None:
        self.starts = Table(
            self.spark, f"{self.state}/starting_offsets", _START_OFFSETS_SCHEMA
        )
        self.archive = Table(
            self.spark,
            f"{self.output}/{self.name}",
            MESSAGE_SCHEMA,
            time_column="msg_time",
        )

    def prepare(self) -> None:
        offsets = self.starting_offsets
        if isinstance(offsets, Mapping):
            offsets = self.spark.createDataFrame(
                list(offsets.items()), to_ddl(_START_OFFSETS_SCHEMA)
            )
        if offsets is not None:
            self.starts.replace(offsets)

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            self.archive.append_new(
                self._from_start(batch_df) if self.starts.exists() else batch_df,
                MESSAGE_ORDER,
                tag,
            )

    def result(self) -> DataFrame:
        return self.archive.read()

    def _from_start(self, messages: DataFrame) -> DataFrame:
        hot_partitions = find_hot_values(messages, "topic_partition")
        joined = salted_join(
            messages,
            self.starts.read(),
            "topic_partition",
            hot_partitions,
            ["msg_offset"],
        )
        return joined.filter("msg_offset >= start_offset").drop("start_offset")


def get_offsets_for_time(messages: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each partition's earliest offset with a message time at or after ``timestamp``."""
    filtered = messages.filter(F.col("msg_time") >= time_literal(timestamp))
    return filtered.groupBy("topic_partition").agg(
        F.min("msg_offset").alias("start_offset")
    )


@dataclass(kw_only=True)
class MessageDeduplicator(TopicJob):
    """Deduplicates producer retries, which have a new offset but the same timestamp and payload."""

    name = "message_dedupe"

    topic: str = COUNTER_TOPIC

    def __post_init__(self) -> None:
        schema = pick_columns(MESSAGE_SCHEMA, ["msg_time", "payload", *MESSAGE_ID])
        self.sends = Table(
            self.spark, f"{self.output}/{self.name}", schema, time_column="msg_time"
        )

    def stream(self) -> DataFrame:
        return (
            super().stream().filter("payload IS NOT NULL").select(*self.sends.columns)
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            self.sends.append_new(batch_df, ["msg_time", "payload"], tag)

    def result(self) -> DataFrame:
        return self.sends.read()


@dataclass(kw_only=True)
class AppendDocuments(TopicJob):
    """Indexes each JSON object in a topic, setting ``time`` to the write time and preserving all other fields.

    Documents are keyed by partition and offset, so redelivery can't create duplicates.
    """

    name = "append_documents"

    topic: str = GAUGE_TOPIC
    clock: Callable[[], float] = time.time

    def __post_init__(self) -> None:
        self.index = DocumentIndex(
            self.spark,
            self.output,
            f"{self.topic}_index",
            pick_columns(MESSAGE_SCHEMA, MESSAGE_ID),
            extra={
                "msg_time": "timestamp_ntz",
                "time": "bigint",
                "field_count": "int",
                "replaced_time": "boolean",
            },
            time_column="msg_time",
            sender=self.sender,
        )
        self.quarantine = Quarantine(self.spark, self.output, self.name)

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        with cached(
            drop_parsed_payloads(parse_messages(repartition_for_parsing(batch_df)))
        ) as messages:
            self.quarantine.add(messages.filter("NOT is_object"), tag)
            self.index.write_new(
                to_timestamped_documents(messages.filter("is_object"), self.clock()),
                tag,
            )

    def result(self) -> DataFrame:
        return self.index.read().drop("msg_time")


def topic_resume_stream(
    spark: SparkSession, data_dir: str, *, since: datetime = ARCHIVE_SINCE
) -> DataFrame:
    """Archive the counter topic, starting each partition from its first message at or after ``since``."""
    offsets = get_offsets_for_time(
        ParquetSource(spark, data_dir).topic(COUNTER_TOPIC), since
    )
    return TopicArchive.run_once(spark, data_dir, starting_offsets=offsets)


def message_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counter topic with producer retries deduplicated."""
    return MessageDeduplicator.run_once(spark, data_dir)


def append_documents_stream(
    spark: SparkSession, data_dir: str, *, write_time: datetime = REPLAY_TIME
) -> DataFrame:
    """Index the gauge topic as documents, with the clock fixed at ``write_time`` so that replays are deterministic."""
    return AppendDocuments.run_once(spark, data_dir, clock=write_time.timestamp)


TOPIC_ARCHIVE_SQL = f"""
    SELECT DISTINCT * FROM {COUNTER_TOPIC}
    QUALIFY msg_offset >= min(msg_offset) FILTER (msg_time >= '{ARCHIVE_SINCE}') OVER (PARTITION BY topic_partition)"""

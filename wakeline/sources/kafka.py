"""Kafka source for topics and CDC events. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import TIME_FORMATS, from_epoch_micros
from wakeline.operators.decode import typed
from wakeline.operators.envelopes import IMAGES, get_invalid_envelopes, parse_envelopes
from wakeline.sources.jdbc import Database
from wakeline.sources.schemas import (
    CHANGE_TOPIC,
    MESSAGE_ORDER,
    SourceTable,
    conform_to_schema,
)


@dataclass(frozen=True)
class KafkaSource:
    """Reads topics from Kafka, snapshots from ``database``, and changes from the CDC envelopes on ``change_topic``.

    ``starting_offsets`` is ``earliest``, ``latest`` or an offset per partition. It applies to a job's first run; later
    runs resume from the job's checkpoint, not from a consumer group. ``batch_messages`` caps the micro-batch size.
    ``consumer`` holds Kafka consumer properties, such as authentication settings, and ``options`` holds additional
    options for Spark's connector.
    """

    spark: SparkSession
    servers: str
    database: Database | None = None
    change_topic: str = CHANGE_TOPIC
    starting_offsets: str | Mapping[int, int] = "earliest"
    batch_messages: int = 10_000_000
    consumer: Mapping[str, str] = field(default_factory=dict, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def snapshot(self, table: SourceTable) -> DataFrame:
        if self.database is None:
            raise ValueError(f"the snapshot of {table.name} needs a database")
        return self.database.snapshot(table)

    def changes(self, table: SourceTable) -> DataFrame:
        return to_change_log(self.topic(self.change_topic), table)

    def topic(self, topic: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.reader_options(topic))
        return to_messages(reader.option("startingOffsets", "earliest").load())

    def change_stream(self, table: SourceTable) -> DataFrame:
        return to_change_log(self.topic_stream(self.change_topic), table)

    def topic_stream(self, topic: str) -> DataFrame:
        return to_messages(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(topic))
            .load()
        )

    def rejected_changes(self) -> DataFrame:
        return get_invalid_envelopes(
            parse_envelopes(self.topic_stream(self.change_topic))
        ).select(*MESSAGE_ORDER, "payload")

    def position(self, table: SourceTable) -> int | None:
        """Return the result of the database's ``position_query`` if set, otherwise the highest captured position."""
        if self.database and self.database.position_query:
            return self.database.query(self.database.position_query).first()[0]
        return self.changes(table).agg(F.max("seq")).first()[0]

    def partitions(self, topic: str) -> list[int]:
        return sorted(
            self.topic(topic).agg(F.collect_set("topic_partition")).first()[0]
        )

    def reader_options(self, topic: str) -> dict[str, str]:
        offsets = self.starting_offsets
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": (
                offsets
                if isinstance(offsets, str)
                else json.dumps({topic: dict(offsets)})
            ),
            # Split a high-volume Kafka partition across several tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            "maxOffsetsPerTrigger": str(self.batch_messages),
            **{f"kafka.{name}": value for name, value in self.consumer.items()},
            **self.options,
        }


def to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to ``MESSAGE_SCHEMA``, with timestamps in UTC."""
    return records_df.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        from_epoch_micros(F.unix_micros("timestamp")).alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def to_change_log(messages_df: DataFrame, table: SourceTable) -> DataFrame:
    """Build a table's change log from its valid envelopes, using the message time as both commit and arrival time."""

    def get_formats(sql_type: str) -> list[str]:
        return list(TIME_FORMATS) if sql_type == "timestamp_ntz" else ["SQL"]

    paths = [f"{image}.{name}" for image in IMAGES for name in table.fields]
    envelopes_df = parse_envelopes(messages_df, also=paths).filter(
        F.col("table_name") == table.name
    )
    images = {}
    for column, image in (("old_row", "before"), ("new_row", "after")):
        values = [
            F.coalesce(
                *[
                    typed(f"texts.`{image}.{name}`", sql_type, fmt)
                    for fmt in get_formats(sql_type)
                ]
            ).alias(name)
            for name, sql_type in table.fields.items()
        ]
        images[column] = F.when(
            F.col(f"texts.{image}").startswith("{"), F.struct(*values)
        )
    changes_df = envelopes_df.withColumns(images).selectExpr(
        "pos", "msg_time", "old_row", "new_row", "inline(events)"
    )
    change_log_df = changes_df.selectExpr(
        "pos AS seq",
        "IF(op = 'r', 'c', op) AS op",
        "id",
        "msg_time AS commit_ts",
        "msg_time AS landed_ts",
        "IF(op IN ('u', 'd'), old_row, NULL) AS old_row",
        "IF(op = 'd', NULL, new_row) AS new_row",
    )
    return conform_to_schema(change_log_df, table.log_columns)

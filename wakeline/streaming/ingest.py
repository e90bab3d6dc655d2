"""Ingest metric topics as typed records with strict schema validation."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.decode import (
    JsonFormat,
    validate_messages,
    assert_messages,
    repartition_for_parsing,
)
from wakeline.session import run_concurrently
from wakeline.sinks.table import Table
from wakeline.sources.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_ID,
    METRIC_EVENT_SCHEMA,
    METRIC_TOPICS,
    pick_columns,
)
from wakeline.sql_fragments import VALUE_SQL, messages_sql
from wakeline.storage import cached
from wakeline.streaming.job import StreamJob

_MESSAGE_METADATA_FIELDS = {
    "topic": "string",
    **pick_columns(MESSAGE_SCHEMA, [*MESSAGE_ID, "msg_time"]),
}


@dataclass(kw_only=True)
class StrictIngest(StreamJob):
    """Deduplicates topic messages and either stores each as a typed record or quarantines it with a rejection reason.

    A message is rejected if it isn't a single JSON object, has an unparseable value or, with ``fail_on_missing``, lacks
    a declared field. With ``ignore_errors``, only the first check applies. With ``stop_at_refused``, a rejected message
    instead fails the batch before any of its rows are written. Batch size is limited by the source.
    """

    name = "strict_ingest"
    adjustable = ("stop_at_refused",)

    topics: tuple[str, ...] = METRIC_TOPICS
    ignore_errors: bool = False
    fail_on_missing: bool = False
    stop_at_refused: bool = False

    def __post_init__(self) -> None:
        self.json_format = JsonFormat(self.ignore_errors, self.fail_on_missing)
        record_schema = {**_MESSAGE_METADATA_FIELDS, **METRIC_EVENT_SCHEMA}
        quarantine_schema = {
            **_MESSAGE_METADATA_FIELDS,
            "outcome": "string",
            "payload": "string",
        }
        self.accepted = Table(
            self.spark,
            f"{self.output}/{self.name}",
            record_schema,
            time_column="msg_time",
        )
        self.refused = Table(
            self.spark,
            f"{self.output}/quarantine/{self.name}",
            quarantine_schema,
            time_column="msg_time",
        )

    def stream(self) -> DataFrame:
        streams = [
            self.source.topic_stream(topic).withColumn("topic", F.lit(topic))
            for topic in self.topics
        ]
        return reduce(DataFrame.unionByName, streams)

    def rejected(self) -> None:
        """Return None: the source passes topic messages through unfiltered."""

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        validated = validate_messages(
            repartition_for_parsing(batch_df), METRIC_EVENT_SCHEMA
        )
        is_valid = self.json_format.passes(F.col("verdict"))
        if self.stop_at_refused:
            validated = assert_messages(
                validated, is_valid, F.concat_ws(": ", "topic", "verdict")
            )
        payload = F.when(~is_valid, F.col("payload")).alias("payload")
        with cached(
            validated.select(
                *_MESSAGE_METADATA_FIELDS, *METRIC_EVENT_SCHEMA, "verdict", payload
            )
        ) as messages:
            rejected = messages.filter(~is_valid).withColumnRenamed(
                "verdict", "outcome"
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self.accepted.append_new(
                        messages.filter(is_valid), _MESSAGE_METADATA_FIELDS, tag
                    ),
                    lambda: self.refused.append_new(
                        rejected, _MESSAGE_METADATA_FIELDS, tag
                    ),
                ],
            )

    def result(self) -> DataFrame:
        accepted = self.accepted.read().select(
            *_MESSAGE_METADATA_FIELDS,
            F.lit("accepted").alias("outcome"),
            *METRIC_EVENT_SCHEMA,
        )
        return accepted.unionByName(self.refused.read(), allowMissingColumns=True)


def strict_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both metric topics with all declared fields required, and return the accepted and rejected messages."""
    return StrictIngest.run_once(spark, data_dir, fail_on_missing=True)


_ACCEPTED_FIELDS_SQL = ", ".join(
    f"CASE WHEN outcome = 'accepted' THEN {VALUE_SQL if name == 'value' else f"body ->> '$.{name}'"} END AS {name}"
    for name in METRIC_EVENT_SCHEMA
)

STRICT_INGEST_SQL = " UNION ALL ".join(f"""
    SELECT '{topic}' AS topic, topic_partition, msg_offset, msg_time, outcome, {_ACCEPTED_FIELDS_SQL},
           CASE WHEN outcome <> 'accepted' THEN payload END AS payload
    FROM (SELECT *, CASE WHEN body IS NULL THEN 'malformed'
                         WHEN json_type(body, '$.value') <> 'NULL' AND ({VALUE_SQL}) IS NULL THEN 'bad_value'
                         WHEN NOT list_has_all(json_keys(body), {list(METRIC_EVENT_SCHEMA)}) THEN 'missing_field'
                         ELSE 'accepted' END AS outcome
          FROM {messages_sql(topic)})""" for topic in METRIC_TOPICS)

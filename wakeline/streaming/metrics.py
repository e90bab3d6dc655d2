"""Streaming jobs that maintain the latest metric events in keyed indexes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.documents import MICROSECOND_TIMESTAMP_FORMAT, document_id
from wakeline.operators.changelog import get_latest_per_key
from wakeline.operators.decode import repartition_for_parsing
from wakeline.sinks.index import DocumentIndex
from wakeline.sources.schemas import (
    GAUGE_TOPIC,
    MESSAGE_SCHEMA,
    MESSAGE_ORDER,
    METRIC_EVENT_SCHEMA,
    SERIES_KEY,
    pick_columns,
    to_struct_ddl,
)
from wakeline.sql_fragments import MESSAGE_ORDER_SQL, readings_sql
from wakeline.storage import cached
from wakeline.streaming.job import MetricJob

_POSITION_FIELDS = pick_columns(MESSAGE_SCHEMA, MESSAGE_ORDER)
_READING_FIELDS = {
    **_POSITION_FIELDS,
    **pick_columns(METRIC_EVENT_SCHEMA, ["value", "resource", "parent_id"]),
}


@dataclass(kw_only=True)
class LatestMetric(MetricJob):
    """Maintains the latest event per resource, across all metrics."""

    name = "test"

    topic: str = GAUGE_TOPIC
    index_name: str = "test_sink"

    def __post_init__(self) -> None:
        key_schema = {"doc_id": "string"}
        self.index = DocumentIndex(
            self.spark,
            self.output,
            self.index_name,
            key_schema,
            METRIC_EVENT_SCHEMA,
            rank=_POSITION_FIELDS,
            sender=self.sender,
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        events_df = self.events(
            repartition_for_parsing(batch_df), METRIC_EVENT_SCHEMA
        ).withColumn("doc_id", document_id(["resource_id"]))
        self.index.write(get_latest_per_key(events_df, ["doc_id"], MESSAGE_ORDER), tag)

    def result(self) -> DataFrame:
        return self.index.read()


@dataclass(kw_only=True)
class ResourceMetrics(MetricJob):
    """Maintains the latest and previous value of every series.

    Both readings are stored alongside the document, since a late-arriving reading may fall between them.
    """

    name = "resource_metrics"

    topic: str = GAUGE_TOPIC
    index_name: str = "resource_metrics_sink"

    def __post_init__(self) -> None:
        key_schema = pick_columns(METRIC_EVENT_SCHEMA, SERIES_KEY)
        value_schema = {"value": "bigint", "previous_value": "bigint"}
        self.index = DocumentIndex(
            self.spark,
            self.output,
            self.index_name,
            key_schema,
            {
                **key_schema,
                **value_schema,
                **pick_columns(_READING_FIELDS, ["msg_time", "resource", "parent_id"]),
            },
            extra={"newest_two": f"array<{to_struct_ddl(_READING_FIELDS)}>"},
            times=MICROSECOND_TIMESTAMP_FORMAT,
            looked_up=True,
            sender=self.sender,
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        with cached(
            self.events(
                repartition_for_parsing(batch_df), METRIC_EVENT_SCHEMA, not_null="value"
            )
        ) as events_df:
            stored_df = self.index.lookup(events_df, SERIES_KEY, before=tag).select(
                *SERIES_KEY, F.inline("newest_two")
            )
            # Spark also applies the rank limit before the shuffle, so each task shuffles only two readings per series.
            latest_first = Window.partitionBy(*SERIES_KEY).orderBy(
                *map(F.desc, MESSAGE_ORDER)
            )
            ranked_df = events_df.unionByName(stored_df).withColumn(
                "age", F.dense_rank().over(latest_first)
            )
            latest_two = F.sort_array(
                F.collect_set(F.struct(*_READING_FIELDS)), asc=False
            )
            series_df = (
                ranked_df.filter("age <= 2")
                .groupBy(*SERIES_KEY)
                .agg(latest_two.alias("newest_two"))
            )
            docs_df = series_df.selectExpr(
                "*",
                "newest_two[0] AS last",
                "get(newest_two, 1).value AS previous_value",
            )
            self.index.write(docs_df.select("*", "last.*"), tag)

    def result(self) -> DataFrame:
        return self.index.read().drop("newest_two")


def latest_metric_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole topic and return the latest event per resource."""
    return LatestMetric.run_once(spark, data_dir)


def resource_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole topic and return the latest and previous value per series."""
    return ResourceMetrics.run_once(spark, data_dir)


LATEST_METRIC_SQL = f"""
    SELECT coalesce(resource_id, 'n/a') AS doc_id, {", ".join(METRIC_EVENT_SCHEMA)} FROM {readings_sql(GAUGE_TOPIC)}
    QUALIFY lead(msg_offset) OVER (PARTITION BY doc_id ORDER BY {MESSAGE_ORDER_SQL}) IS NULL"""

RESOURCE_METRICS_SQL = f"""
    SELECT resource_id, metric, value, lag(value) OVER series AS previous_value, msg_time, resource, parent_id
    FROM {readings_sql(GAUGE_TOPIC, "value IS NOT NULL")}
    WINDOW series AS (PARTITION BY resource_id, metric ORDER BY {MESSAGE_ORDER_SQL})
    QUALIFY lead(msg_offset) OVER series IS NULL"""

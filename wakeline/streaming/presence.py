"""Streaming jobs that track reporting sessions and active resource counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import add_seconds, time_literal
from wakeline.operators.decode import repartition_for_parsing
from wakeline.operators.series import build_partial_sessions, merge_sessions
from wakeline.sinks.keyed import KeyedTable, with_deleted_flag
from wakeline.sinks.table import Table
from wakeline.sources.schemas import (
    COUNTER_TOPIC,
    GAUGE_TOPIC,
    MESSAGE_SCHEMA,
    MESSAGE_ORDER,
    pick_columns,
)
from wakeline.sql_fragments import readings_sql
from wakeline.storage import cached
from wakeline.streaming.job import MetricJob, StateStoreJob

SESSION_GAP_SECONDS = 300

# 2**14 HyperLogLog registers give a standard error of 0.8%.
RESOURCE_SKETCH_BITS = 14


@dataclass(kw_only=True)
class ReportingSessions(MetricJob):
    """Sessionizes each resource's readings, starting a new session after a gap of more than ``gap_seconds``.

    A late reading may merge two sessions, but Spark's session window can't update a session it has already emitted.
    Instead, each batch is merged with its resources' stored sessions that lie within the gap of its time range, and
    only the changed sessions are written.
    """

    name = "reporting_sessions"

    topic: str = COUNTER_TOPIC
    gap_seconds: int = SESSION_GAP_SECONDS

    def __post_init__(self) -> None:
        reading_schema = {
            **pick_columns(MESSAGE_SCHEMA, MESSAGE_ORDER),
            "resource_id": "string",
        }
        self.seen = Table(
            self.spark, f"{self.state}/readings", reading_schema, time_column="msg_time"
        )
        key_schema = {"resource_id": "string", "session_start": "timestamp_ntz"}
        schema = {**key_schema, "session_end": "timestamp_ntz", "readings": "bigint"}
        self.sessions = KeyedTable(
            self.spark,
            f"{self.output}/{self.name}",
            schema,
            key_schema,
            sorted_by="resource_id",
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        keys = ["resource_id"]
        with cached(
            self.events(repartition_for_parsing(batch_df), keys, not_null="resource_id")
        ) as events_df:
            new_events_df = self.seen.append_new(events_df, MESSAGE_ORDER, tag)
        with (
            cached(
                build_partial_sessions(
                    new_events_df, keys, "msg_time", self.gap_seconds
                )
            ) as incoming_df,
            cached(self._sessions_near(incoming_df, tag)) as stored_df,
            cached(
                merge_sessions(
                    stored_df.unionByName(incoming_df), keys, self.gap_seconds
                )
            ) as merged_df,
        ):
            deletes_df = stored_df.join(
                merged_df, self.sessions.keys, "left_anti"
            ).withColumn("deleted", F.lit(True))
            self.sessions.append(
                with_deleted_flag(merged_df.subtract(stored_df)).unionByName(
                    deletes_df
                ),
                tag,
            )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _sessions_near(self, incoming_df: DataFrame, tag: str) -> DataFrame:
        """Return stored sessions that may merge with the incoming ones, skipping files of much older sessions.

        Sessions only grow and tombstones retain ``session_end``, so the filter can't expose a stale version.
        """

        def is_within_gap(start: Column, end: Column) -> Column:
            meets_lower_bound = F.col("session_end") >= add_seconds(
                start, -self.gap_seconds
            )
            return meets_lower_bound & (
                F.col("session_start") <= add_seconds(end, self.gap_seconds)
            )

        bounds = [
            F.min("session_start").alias("first"),
            F.max("session_end").alias("last"),
        ]
        start, end = incoming_df.agg(*bounds).first()
        if start is None:
            return incoming_df
        stored_df = self.sessions.candidates(
            incoming_df,
            ["resource_id"],
            tag,
            is_within_gap(time_literal(start), time_literal(end)),
        )
        bounds_df = incoming_df.groupBy("resource_id").agg(*bounds)
        return (
            stored_df.join(bounds_df, "resource_id")
            .filter(is_within_gap(F.col("first"), F.col("last")))
            .drop("first", "last")
        )


@dataclass(kw_only=True)
class ActiveResources(StateStoreJob):
    """Estimates the number of distinct reporting resources per resource type and sliding window.

    Spark's state store holds one HyperLogLog sketch per type and window. Sketches are unaffected by duplicates and
    small enough to retain for late readings.
    """

    name = "active_resources"
    output_mode = "update"

    topic: str = GAUGE_TOPIC
    window: str = "15 minutes"
    slide: str = "5 minutes"

    def __post_init__(self) -> None:
        key_schema = {"resource": "string", "window_start": "timestamp_ntz"}
        schema = {**key_schema, "last_seen": "timestamp_ntz", "active": "bigint"}
        self.windows = KeyedTable(
            self.spark, f"{self.output}/{self.name}", schema, key_schema
        )

    def stream(self) -> DataFrame:
        events_df = self.events(
            super().stream(), ["resource", "resource_id"], not_null="resource_id"
        )
        # Hash the ID first, because the sketch ignores the empty string, which is a valid ID.
        sketch = F.hll_sketch_agg(F.xxhash64("resource_id"), RESOURCE_SKETCH_BITS)
        windows_df = events_df.groupBy(
            "resource", F.window("msg_time", self.window, self.slide)
        ).agg(
            F.max("msg_time").alias("last_seen"),
            F.hll_sketch_estimate(sketch).alias("active"),
        )
        return windows_df.withColumn("window_start", F.col("window.start"))


def reporting_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole topic and return each resource's reporting sessions."""
    return ReportingSessions.run_once(spark, data_dir)


def active_resources_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole topic and return the approximate active resource count per type and 15-minute window."""
    return ActiveResources.run_once(spark, data_dir)


REPORTING_SESSIONS_SQL = f"""
    WITH gaps AS (
        SELECT *, msg_time - lag(msg_time) OVER (PARTITION BY resource_id ORDER BY msg_time) AS gap
        FROM {readings_sql(COUNTER_TOPIC, "resource_id IS NOT NULL")}),
    numbered AS (
        SELECT *, count(*) FILTER (gap > to_seconds({SESSION_GAP_SECONDS}))
                  OVER (PARTITION BY resource_id ORDER BY msg_time) AS session_no
        FROM gaps)
    SELECT resource_id, min(msg_time) AS session_start, max(msg_time) AS session_end, count(*) AS readings
    FROM numbered GROUP BY resource_id, session_no"""

"""Streaming window aggregations over metric topics.

Watermarking drops late readings and delays output for the most recent windows. These jobs instead emit each window
on its first reading and update the result as more readings arrive.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import json
from wakeline.functions.columns import widen_to_decimal
from wakeline.functions.times import add_seconds
from wakeline.operators.changelog import to_signed_rows
from wakeline.operators.decode import (
    parse_messages,
    decode_messages,
    repartition_for_parsing,
)
from wakeline.operators.folds import (
    WINDOW_KEY,
    WINDOW_SECONDS,
    first_reading,
    compute_fold_steps,
    with_window_start,
    last_reading,
    find_zero_steps,
)
from wakeline.operators.schemaless import to_timestamped_documents
from wakeline.session import run_concurrently
from wakeline.sinks.index import DocumentIndex
from wakeline.sinks.keyed import KeyedTable, Ledger
from wakeline.sinks.quarantine import Quarantine
from wakeline.sinks.table import Table
from wakeline.sources.schemas import (
    COUNTER_TOPIC,
    MESSAGE_SCHEMA,
    MESSAGE_ID,
    MESSAGE_ORDER,
    METRIC_EVENT_SCHEMA,
    SERIES_KEY,
    conform_to_schema,
    pick_columns,
    to_struct_ddl,
)
from wakeline.sql_fragments import series_windows_sql
from wakeline.storage import cached
from wakeline.streaming.job import MetricJob

_WINDOW_KEY_FIELDS = {
    "resource_id": "string",
    "metric": "string",
    "window_start": "timestamp_ntz",
}
_PARENT_WINDOW_KEY_FIELDS = {
    "parent_id": "string",
    "metric": "string",
    "window_start": "timestamp_ntz",
}
_POSITION_FIELDS = pick_columns(MESSAGE_SCHEMA, MESSAGE_ORDER)
_FIRST_MESSAGE_FIELDS = {
    "resource": "string",
    "parent_id": "string",
    "payload": "string",
}


@dataclass(kw_only=True)
class WindowFold(MetricJob):
    """Folds each series' values per window, and indexes the window's first message with the result as its value.

    The fold is order-dependent, so each batch recomputes the affected windows from their stored readings.
    Steps that bring the accumulator to zero are written to the ``zero_steps`` table.
    """

    name = "window_fold"

    topic: str = COUNTER_TOPIC
    window_seconds: int = WINDOW_SECONDS
    index_name: str = "test_index"
    clock: Callable[[], float] = time.time

    def __post_init__(self) -> None:
        table_options = {"time_column": "window_start"}
        reading_fields = {**_WINDOW_KEY_FIELDS, **_POSITION_FIELDS, "value": "bigint"}
        self.readings = Table(
            self.spark, f"{self.state}/readings", reading_fields, **table_options
        )
        self.openers = Table(
            self.spark,
            f"{self.state}/openers",
            {**_WINDOW_KEY_FIELDS, **_POSITION_FIELDS, **_FIRST_MESSAGE_FIELDS},
            **table_options,
        )
        step_key_fields = {
            **pick_columns(MESSAGE_SCHEMA, MESSAGE_ID),
            **_WINDOW_KEY_FIELDS,
        }
        self.zero_steps = KeyedTable(
            self.spark,
            f"{self.output}/zero_steps",
            {**step_key_fields, "step_no": "bigint", "value": "bigint"},
            step_key_fields,
            **table_options,
        )
        extra_fields = {
            "window_end": "timestamp_ntz",
            **pick_columns(METRIC_EVENT_SCHEMA, ["value", "resource", "parent_id"]),
            "time": "bigint",
        }
        self.index = DocumentIndex(
            self.spark,
            self.output,
            self.index_name,
            _WINDOW_KEY_FIELDS,
            extra=extra_fields,
            sender=self.sender,
        )
        self.quarantine = Quarantine(self.spark, self.output, self.name)

    def apply(self, batch_df: DataFrame, batch_tag: str) -> None:
        decoded = decode_messages(
            repartition_for_parsing(batch_df), METRIC_EVENT_SCHEMA, self.json_format
        ).drop("msg_key")
        with cached(with_window_start(decoded, self.window_seconds)) as messages:
            events = messages.filter("is_object AND value IS NOT NULL")
            # Run this write first to materialize the cache. Otherwise, concurrent writes would decode the messages again.
            self.readings.append(events, batch_tag)
            affected_windows, _ = run_concurrently(
                self.spark,
                [
                    lambda: self.openers.append(
                        _get_first_message_per_window(events), batch_tag
                    ),
                    lambda: self.quarantine.add(
                        messages.filter("NOT is_object"), batch_tag
                    ),
                ],
            )
            # Recomputing a few unaffected windows is cheaper than an exact join, which a hot window key would skew.
            stored_readings = self.readings.candidates(
                affected_windows, WINDOW_KEY, before=batch_tag
            )
            readings = stored_readings.unionByName(
                conform_to_schema(events, self.readings.columns)
            ).distinct()
            with cached(readings), cached(compute_fold_steps(readings)) as fold_steps:
                # Planning the fold materialized the readings cache, so unpersist messages to free memory for fold_steps.
                messages.unpersist()
                self.zero_steps.replace_groups(
                    affected_windows, WINDOW_KEY, find_zero_steps(fold_steps), batch_tag
                )
                self.index.write(
                    self._documents(fold_steps, affected_windows, batch_tag), batch_tag
                )

    def result(self) -> DataFrame:
        return self.index.read()

    def _documents(
        self, fold_steps: DataFrame, affected_windows: DataFrame, batch_tag: str
    ) -> DataFrame:
        fold_results = fold_steps.groupBy(*WINDOW_KEY).agg(
            F.max_by("accumulator", "step_no").cast("bigint").alias("value")
        )
        candidate_messages = affected_windows.unionByName(
            self.openers.lookup(affected_windows, WINDOW_KEY, before=batch_tag)
        )
        candidate_structs = candidate_messages.select(
            *WINDOW_KEY, F.struct(*MESSAGE_ORDER, *_FIRST_MESSAGE_FIELDS).alias("first")
        )
        # Select each window's first message and fold result in a single aggregation, so payloads are shuffled once.
        # Each window has about one row per batch here, so map-side aggregation would only add a sort.
        combined = candidate_structs.unionByName(
            fold_results, allowMissingColumns=True
        ).repartition(*WINDOW_KEY)
        windows = combined.groupBy(*WINDOW_KEY).agg(
            F.min("first").alias("first"), F.max("value").alias("value")
        )
        first_messages = windows.filter(F.isnotnull("first")).select(
            *WINDOW_KEY, "first.*", "value"
        )
        updated_messages = parse_messages(first_messages).withColumns(
            {
                "members": json.set_integer_field("members", "value", F.col("value")),
                "window_end": add_seconds("window_start", self.window_seconds),
            }
        )
        return to_timestamped_documents(updated_messages, self.clock())


def _get_first_message_per_window(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(*WINDOW_KEY)
        .agg(first_reading(*_FIRST_MESSAGE_FIELDS).alias("first"))
        .select(*WINDOW_KEY, "first.*")
    )


@dataclass(kw_only=True)
class ParentWindowTotals(MetricJob):
    """Aggregates each series' per-window delta by parent resource.

    The first aggregation stores each series' first and last reading per window and emits changes as signed rows.
    The second counts each parent's series by delta, so that even the maximum supports retractions.
    """

    name = "parent_window_totals"

    topic: str = COUNTER_TOPIC
    window_seconds: int = WINDOW_SECONDS

    def __post_init__(self) -> None:
        table_options = {"time_column": "window_start"}
        reading_ddl = to_struct_ddl(
            {**_POSITION_FIELDS, "value": "bigint", "parent_id": "string"}
        )
        endpoint_fields = dict.fromkeys(
            ["first", "last", "old_first", "old_last"], reading_ddl
        )
        self.ends = KeyedTable(
            self.spark,
            f"{self.state}/ends",
            {**_WINDOW_KEY_FIELDS, **endpoint_fields},
            _WINDOW_KEY_FIELDS,
            **table_options,
        )
        delta_key_fields = {**_PARENT_WINDOW_KEY_FIELDS, "delta": "decimal(38,0)"}
        self.deltas = Ledger(
            self.spark,
            f"{self.state}/deltas",
            {**delta_key_fields, "weight": "bigint"},
            delta_key_fields,
            **table_options,
        )
        totals_fields = {
            **_PARENT_WINDOW_KEY_FIELDS,
            "series": "bigint",
            "total_delta": "bigint",
            "max_delta": "bigint",
        }
        self.totals = KeyedTable(
            self.spark,
            f"{self.output}/{self.name}",
            totals_fields,
            _PARENT_WINDOW_KEY_FIELDS,
            **table_options,
        )

    def apply(self, batch_df: DataFrame, batch_tag: str) -> None:
        changed_deltas = self.deltas.append(
            self._revised_series(batch_df, batch_tag), batch_tag
        )
        # Flag each changed window with a zero-weight marker row, so windows that are now empty still reach the aggregation.
        change_markers = changed_deltas.selectExpr(
            *_PARENT_WINDOW_KEY_FIELDS, "0L AS weight", "true AS changed"
        )
        deltas = self.deltas.candidates(
            changed_deltas, _PARENT_WINDOW_KEY_FIELDS
        ).unionByName(change_markers, allowMissingColumns=True)
        totals = deltas.groupBy(*_PARENT_WINDOW_KEY_FIELDS).agg(
            F.sum("weight").alias("series"),
            F.sum(F.col("delta") * F.col("weight")).alias("total_delta"),
            F.max("delta").alias("max_delta"),
            F.bool_or("changed").alias("changed"),
        )
        self.totals.append(
            totals.filter("changed").withColumn("deleted", F.col("series") == 0),
            batch_tag,
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _revised_series(self, batch_df: DataFrame, batch_tag: str) -> DataFrame:
        """Upsert each window's first and last readings, and return its old and new ``delta`` as signed rows."""
        reading_columns = ["value", "parent_id"]
        events = with_window_start(
            self.events(
                repartition_for_parsing(batch_df),
                [*SERIES_KEY, *reading_columns],
                not_null="value",
            ),
            self.window_seconds,
        )
        batch_endpoints = events.groupBy(*WINDOW_KEY).agg(
            first_reading(*reading_columns).alias("first"),
            last_reading(*reading_columns).alias("last"),
        )
        with cached(batch_endpoints):
            stored_endpoints = self.ends.lookup(
                batch_endpoints, WINDOW_KEY, before=batch_tag
            )
            previous_endpoints = stored_endpoints.withColumns(
                {"old_first": F.col("first"), "old_last": F.col("last")}
            )
            combined = previous_endpoints.unionByName(
                batch_endpoints, allowMissingColumns=True
            )
            max_exprs = [
                F.max(column).alias(column)
                for column in ("last", "old_first", "old_last")
            ]
            merged_endpoints = self.ends.append(
                combined.groupBy(*WINDOW_KEY).agg(
                    F.min("first").alias("first"), *max_exprs
                ),
                batch_tag,
            )
        old_delta = _compute_window_delta("old_first", "old_last")
        new_delta = _compute_window_delta("first", "last")
        return to_signed_rows(
            merged_endpoints, old_delta, new_delta, keep=["metric", "window_start"]
        )


def _compute_window_delta(first_column: str, last_column: str) -> Column:
    delta = widen_to_decimal(f"{last_column}.value") - widen_to_decimal(
        f"{first_column}.value"
    )
    return F.when(
        F.isnotnull(first_column),
        F.struct(f"{first_column}.parent_id", delta.alias("delta")),
    )


def window_fold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire topic and return each series' fold result and document per 5-minute window."""
    return WindowFold.run_once(spark, data_dir)


def parent_window_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire topic and return series count, total and max delta per parent, metric and 5-minute window."""
    return ParentWindowTotals.run_once(spark, data_dir)


PARENT_WINDOW_TOTALS_SQL = f"""
    SELECT parent_id, metric, window_start, count(*) AS series, sum(vals[-1] - vals[1])::BIGINT AS total_delta,
           max(vals[-1] - vals[1]) AS max_delta
    FROM {series_windows_sql(WINDOW_SECONDS)} GROUP BY ALL"""

"""Append-only window aggregations for consumers that can't handle updates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import add_seconds, time_literal
from wakeline.operators.decode import decode_messages, repartition_for_parsing
from wakeline.operators.folds import (
    WINDOW_KEY,
    WINDOW_SECONDS,
    first_reading,
    with_window_start,
    last_reading,
)
from wakeline.operators.ordered import OrderedGroups, running_max
from wakeline.sinks.index import DocumentIndex
from wakeline.sinks.table import Table
from wakeline.sources.schemas import (
    COUNTER_TOPIC,
    MESSAGE_SCHEMA,
    MESSAGE_ID,
    MESSAGE_ORDER,
    METRIC_EVENT_SCHEMA,
    SERIES_KEY,
    pick_columns,
    to_struct_ddl,
)
from wakeline.sql_fragments import MESSAGE_ORDER_SQL, readings_sql, window_sql
from wakeline.storage import cached
from wakeline.streaming.job import MetricJob

DELAY_SECONDS = 300

_WINDOW_KEY_SCHEMA = {
    **pick_columns(METRIC_EVENT_SCHEMA, SERIES_KEY),
    "window_start": "timestamp_ntz",
}
_PROGRESS_SCHEMA = {
    "topic_partition": "bigint",
    "last_offset": "bigint",
    "high_mark": "timestamp_ntz",
}


@dataclass(kw_only=True)
class ClosedWindowDeltas(MetricJob):
    """Emits each series' delta (last value minus first) once per window, when the window closes.

    A reading is late if its window ended at least ``delay_seconds`` before the maximum event time already seen in its
    partition. Late readings go to the ``late`` table. Unlike Spark's watermark, which advances only between batches,
    this rule is independent of batch boundaries. Each partition must be delivered in offset order, as Kafka
    guarantees; an offset at or below the highest one from earlier batches is treated as a duplicate.

    A window closes once every partition's event time reaches the window end plus the delay. The job tracks
    ``range(partitions)`` (by default, the partitions that had messages on the first run) and any partitions seen since.
    Readings for closed windows are also late. With ``input_ends``, ``catch_up`` closes all remaining windows.

    The state holds one row per partition, plus a count and the first and last readings per series and open window.
    """

    name = "closed_window_deltas"
    adjustable = (*MetricJob.adjustable, "input_ends")

    topic: str = COUNTER_TOPIC
    window_seconds: int = WINDOW_SECONDS
    delay_seconds: int = DELAY_SECONDS
    partitions: int | None = None
    input_ends: bool = False
    index_name: str = "closed_window_deltas"

    def __post_init__(self) -> None:
        if self.delay_seconds < 0:
            raise ValueError("the delay can't be negative")
        first_last_cols = dict.fromkeys(
            ["first", "last"],
            to_struct_ddl(
                {**pick_columns(MESSAGE_SCHEMA, MESSAGE_ORDER), "value": "bigint"}
            ),
        )
        self.open_windows = Table(
            self.spark,
            f"{self.state}/open",
            {**_WINDOW_KEY_SCHEMA, "readings": "bigint", **first_last_cols},
        )
        self.progress = Table(self.spark, f"{self.state}/progress", _PROGRESS_SCHEMA)
        self.closed = Table(
            self.spark, f"{self.state}/closed", {"until": "timestamp_ntz"}
        )
        self.late = Table(
            self.spark,
            f"{self.output}/{self.name}_late",
            pick_columns(MESSAGE_SCHEMA, [*MESSAGE_ORDER, "payload"]),
        )
        fields = {**_WINDOW_KEY_SCHEMA, "readings": "bigint", "delta": "bigint"}
        self.index = DocumentIndex(
            self.spark,
            self.output,
            self.index_name,
            _WINDOW_KEY_SCHEMA,
            fields,
            sender=self.sender,
        )

    def prepare(self) -> None:
        partition_ids = (
            list(range(self.partitions))
            if self.partitions
            else self.source.partitions(self.topic)
        )
        initial_progress = self.spark.range(1).select(
            F.explode(F.lit(partition_ids)), F.lit(None), F.lit(None)
        )
        self.progress.replace(initial_progress.toDF(*_PROGRESS_SCHEMA))

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        # The progress table has one row per topic partition, so it is small enough to broadcast.
        old_progress = self.progress.read(before=tag)
        closed_until = self._closed_until(before=tag)
        joined = repartition_for_parsing(batch_df).join(
            F.broadcast(old_progress), "topic_partition", "left"
        )
        new_messages = joined.filter("last_offset IS NULL OR msg_offset > last_offset")
        decoded = decode_messages(new_messages, METRIC_EVENT_SCHEMA, self.json_format)
        with cached(
            decoded.select(*MESSAGE_ORDER, *SERIES_KEY, "value", "high_mark").distinct()
        ) as messages:
            positions = (
                messages.select(*MESSAGE_ID, "msg_time")
                .toDF(*_PROGRESS_SCHEMA)
                .unionByName(old_progress)
            )
            new_progress = (
                positions.groupBy("topic_partition")
                .agg(F.max("last_offset"), F.max("high_mark"))
                .toDF(*_PROGRESS_SCHEMA)
            )
            watermark = self._horizon(self.progress.replace(new_progress, tag))
            with cached(self._judged(messages, closed_until)) as readings:
                late_messages = batch_df.join(
                    readings.filter("is_late"), MESSAGE_ID, "left_semi"
                )
                self.late.append(late_messages.dropDuplicates(MESSAGE_ID), tag)
                with cached(
                    self._merged(
                        readings.filter("NOT is_late"),
                        self.open_windows.read(before=tag),
                    )
                ) as windows:
                    self._close(windows, max(closed_until, watermark), tag)

    def finish(self) -> None:
        """Close all open windows at the end of the input."""
        tag = f"end.{self.progress.version()}"
        windows = self.open_windows.read(before=tag)
        (max_window_end,) = windows.agg(
            F.max(add_seconds("window_start", self.window_seconds))
        ).first()
        if max_window_end is not None:
            self._close(windows, max_window_end, tag)

    def catch_up(self) -> DataFrame:
        super().catch_up()
        if self.input_ends:
            self.finish()
        return self.result()

    def result(self) -> DataFrame:
        return self.index.read()

    def _closed_until(self, before: str) -> datetime:
        return next(
            (row.until for row in self.closed.read(before).collect()), datetime.min
        )

    def _horizon(self, progress: DataFrame) -> datetime:
        """Return the global watermark. No partition can update a window that ends at or before it."""
        watermark = add_seconds(F.min("high_mark"), -self.delay_seconds)
        return (
            progress.agg(F.when(F.every(F.isnotnull("high_mark")), watermark)).first()[
                0
            ]
            or datetime.min
        )

    def _judged(self, messages: DataFrame, closed_until: datetime) -> DataFrame:
        """Assign each reading a window and an ``is_late`` flag. A message's own timestamp can't make it late."""
        with_max_time = OrderedGroups.of(
            messages, ["topic_partition"], ["msg_offset"]
        ).scan(reached=running_max("msg_time"))
        partition_watermark = add_seconds(
            F.greatest("reached", "high_mark"), -self.delay_seconds
        )
        cutoff = F.greatest(partition_watermark, time_literal(closed_until))
        readings = with_window_start(
            with_max_time.rows.filter("value IS NOT NULL"), self.window_seconds
        )
        return readings.withColumn(
            "is_late", add_seconds("window_start", self.window_seconds) <= cutoff
        )

    def _merged(self, readings: DataFrame, open_windows: DataFrame) -> DataFrame:
        batch_windows = readings.groupBy(*WINDOW_KEY).agg(
            F.count("*"), first_reading("value"), last_reading("value")
        )
        agg_exprs = [
            F.sum("readings").alias("readings"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        ]
        return open_windows.union(batch_windows).groupBy(*WINDOW_KEY).agg(*agg_exprs)

    def _close(self, windows: DataFrame, watermark: datetime, tag: str) -> None:
        is_closed = add_seconds("window_start", self.window_seconds) <= time_literal(
            watermark
        )
        self.index.write(
            windows.filter(is_closed).withColumn(
                "delta", F.expr("last.value - first.value")
            ),
            tag,
        )
        self.open_windows.replace(windows.filter(~is_closed), tag)
        self.closed.replace(
            self.spark.range(1, numPartitions=1).select(
                time_literal(watermark).alias("until")
            ),
            tag,
        )


def closed_window_deltas_stream(
    spark: SparkSession, data_dir: str, *, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Process the whole topic and return each series' delta per 5-minute window, excluding late readings."""
    return ClosedWindowDeltas.run_once(
        spark, data_dir, delay_seconds=delay_seconds, input_ends=True
    )


_READINGS_WITH_LATE_FLAG_SQL = f"""(
    SELECT *, {window_sql("msg_time", WINDOW_SECONDS)} AS window_start,
           coalesce(window_start + to_seconds({WINDOW_SECONDS + DELAY_SECONDS}) <= high_mark, false) AS is_late
    FROM {readings_sql(COUNTER_TOPIC, "value IS NOT NULL")}
    JOIN (SELECT topic_partition, msg_offset, max(msg_time) OVER (
              PARTITION BY topic_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
          ) AS high_mark FROM (SELECT DISTINCT {MESSAGE_ORDER_SQL} FROM {COUNTER_TOPIC}))
    USING (topic_partition, msg_offset))"""

CLOSED_WINDOW_DELTAS_SQL = f"""
    SELECT resource_id, metric, window_start, count(*) AS readings,
           last(value ORDER BY {MESSAGE_ORDER_SQL}) - first(value ORDER BY {MESSAGE_ORDER_SQL}) AS delta
    FROM {_READINGS_WITH_LATE_FLAG_SQL} WHERE NOT is_late GROUP BY 1, 2, 3"""

LATE_READINGS_SQL = f"SELECT {MESSAGE_ORDER_SQL}, body AS payload FROM {_READINGS_WITH_LATE_FLAG_SQL} WHERE is_late"

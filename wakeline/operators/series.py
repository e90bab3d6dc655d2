"""Ordering, run numbering and sessionization for metric time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.times import add_seconds, window_start
from wakeline.operators.ordered import OrderedGroups, Scan, running_sum
from wakeline.sources.schemas import MESSAGE_ORDER, SERIES_KEY
from wakeline.storage import materialize


def group_by_series(readings: DataFrame) -> OrderedGroups:
    """Group readings by series in message order, materializing them first so the topic is decoded only once."""
    return OrderedGroups.of(materialize(readings), SERIES_KEY, MESSAGE_ORDER)


def run_number(is_run_start: Column) -> Scan:
    """Build a scan that numbers runs from 1, given a condition that is true on the first row of each run."""
    return running_sum(is_run_start.cast("int"))


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Pre-aggregate events per key and tumbling window of ``gap_seconds``, which is too short to span a session gap."""
    windows = events.groupBy(
        *keys, window_start(time_col, gap_seconds).alias("window_start")
    ).agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        F.count("*").alias("readings"),
    )
    return windows.drop("window_start")


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most ``gap_seconds`` apart.

    Sessions from ``build_partial_sessions`` and merged sessions each start at most once per gap interval, so the row
    count per key is bounded by the time range rather than by event volume.
    """
    window = Window.partitionBy(*keys).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "opens", F.col("session_start") > add_seconds(prev_max_end, gap_seconds)
    )
    numbered = flagged.withColumn("session_no", F.count_if("opens").over(window))
    merged = numbered.groupBy(*keys, "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("readings").alias("readings"),
    )
    return merged.drop("session_no")

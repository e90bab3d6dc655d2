"""Operational reports on the inputs: offsets, lateness and hot keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import MICROS_PER_SECOND, micros_between
from wakeline.operators.folds import WINDOW_SECONDS, with_window_start
from wakeline.operators.frequent import find_frequent_values
from wakeline.operators.ordered import OrderedGroups, lag_value, running_max
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import (
    CHANGE_TOPIC,
    COUNTER_TOPIC,
    GAUGE_TOPIC,
    ITEMS,
    MESSAGE_ID,
    MESSAGE_ORDER,
    ORDERS,
)
from wakeline.sql_fragments import MESSAGE_ORDER_SQL, window_sql
from wakeline.storage import materialize

TOPICS = (CHANGE_TOPIC, GAUGE_TOPIC, COUNTER_TOPIC)
DELAY_SECONDS = (0, 60, 300, 1800, 3600)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next offset to consume, redelivery count and offset gaps for each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle, which deduplicates them and greatly reduces the row count.
    """
    source = ParquetSource(spark, data_dir)
    topic_dfs = [
        source.topic(topic).select(F.lit(topic).alias("topic"), *MESSAGE_ID)
        for topic in TOPICS
    ]
    partition_cols = ["topic", "topic_partition"]
    bitmaps_df = (
        reduce(DataFrame.unionByName, topic_dfs)
        .groupBy(*partition_cols, F.shiftright("msg_offset", 6).alias("word"))
        .agg(
            F.expr("bit_or(shiftleft(1L, CAST(msg_offset & 63 AS int))) AS bits"),
            F.count("*").alias("deliveries"),
            F.min("msg_offset").alias("lowest"),
            F.max("msg_offset").alias("highest"),
        )
    )
    ordered_groups = OrderedGroups.of(
        materialize(bitmaps_df), partition_cols, ["word"]
    ).scan(earlier=lag_value("highest"))
    bitmap_gaps_expr = (
        "transform(regexp_extract_all(bin(bits), '(0+)1'), zeros -> length(zeros))"
    )
    gaps_df = ordered_groups.rows.withColumn(
        "gaps",
        F.expr(
            f"filter(array(lowest - earlier - 1) || {bitmap_gaps_expr}, n -> n > 0)"
        ),
    )
    first_offset = F.min("lowest")
    next_offset = F.max("highest") + 1
    message_count = F.sum(F.bit_count("bits"))
    return gaps_df.groupBy(*partition_cols).agg(
        first_offset.alias("first_offset"),
        next_offset.alias("next_offset"),
        message_count.alias("messages"),
        (F.sum("deliveries") - message_count).alias("redelivered"),
        (next_offset - first_offset - message_count).alias("missing"),
        F.sum(F.size("gaps")).alias("gaps"),
        F.coalesce(F.max(F.array_max("gaps")), F.lit(0)).alias("longest_gap"),
    )


def late_message_report(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = COUNTER_TOPIC,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count the messages that would be late or dropped, for each partition and watermark delay."""
    deliveries_df = ParquetSource(spark, data_dir).topic(topic).select(*MESSAGE_ORDER)
    ordered_groups = OrderedGroups.of(
        deliveries_df.distinct(),
        ["topic_partition"],
        ["msg_offset"],
        sample_from=deliveries_df,
    )
    # The running max can safely include the current row: a message's own timestamp never makes it late.
    lateness_df = with_window_start(
        ordered_groups.scan(high_mark=running_max("msg_time")).rows, window_seconds
    ).select(
        "topic_partition",
        micros_between("msg_time", "high_mark").alias("behind"),
        (
            micros_between("window_start", "high_mark")
            - window_seconds * MICROS_PER_SECOND
        ).alias("window_over_for"),
    )
    delay_stats_exprs = [
        F.struct(
            F.lit(delay).alias("delay_s"),
            F.count("*").alias("messages"),
            F.count_if(F.col("behind") > delay * MICROS_PER_SECOND).alias("late"),
            F.count_if(F.col("window_over_for") >= delay * MICROS_PER_SECOND).alias(
                "lost"
            ),
        )
        for delay in DELAY_SECONDS
    ]
    counts_df = lateness_df.groupBy("topic_partition").agg(
        F.array(*delay_stats_exprs).alias("delays")
    )
    return counts_df.select("topic_partition", F.inline("delays"))


def hot_keys_approx(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Return the grouping keys that account for at least ``min_share`` of their column, with approximate counts."""
    source = ParquetSource(spark, data_dir)
    key_columns = [
        (ITEMS.snapshot, "product_id", source.snapshot(ITEMS)),
        (ORDERS.snapshot, "user_id", source.snapshot(ORDERS)),
        (COUNTER_TOPIC, "msg_key", source.topic(COUNTER_TOPIC)),
    ]
    hot_key_dfs = [
        find_frequent_values(
            df, column, min_share, error_share=min_share / 25
        ).selectExpr(
            f"'{table}.{column}' AS key_column",
            "value AS key_value",
            "estimate",
            "total_rows",
        )
        for table, column, df in key_columns
    ]
    return reduce(DataFrame.unionByName, hot_key_dfs)


TOPIC_OFFSET_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{topic}' AS topic, topic_partition, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
           count(DISTINCT msg_offset) AS messages, count(*) - messages AS redelivered,
           next_offset - first_offset - messages AS missing, count(*) FILTER (step > 1) AS gaps,
           greatest(max(step) - 1, 0) AS longest_gap
    FROM (SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS step
          FROM {topic})
    GROUP BY topic_partition""" for topic in TOPICS)

LATE_MESSAGE_REPORT_SQL = f"""
    WITH marked AS (
        SELECT *, {window_sql("msg_time", WINDOW_SECONDS)} + to_seconds({WINDOW_SECONDS}) AS window_end,
               max(msg_time) OVER (PARTITION BY topic_partition ORDER BY msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
        FROM (SELECT DISTINCT {MESSAGE_ORDER_SQL} FROM {COUNTER_TOPIC}))
    SELECT topic_partition, delay_s, count(*) AS messages,
           count(*) FILTER (msg_time < high_mark - to_seconds(delay_s)) AS late,
           count(*) FILTER (window_end <= high_mark - to_seconds(delay_s)) AS lost
    FROM (SELECT *, unnest({list(DELAY_SECONDS)}) AS delay_s FROM marked) GROUP BY ALL"""

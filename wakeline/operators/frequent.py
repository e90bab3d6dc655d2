"""Find the frequent values (heavy hitters) in a column."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import get_min_split_rows, get_shuffle_parallelism

MAX_HOT_VALUES = 1000
MERGE_GROUPS = 256

# For a frequent-items sketch tracking m values, the error in each count is at most _SKETCH_ERROR * total_rows / m.
_SKETCH_ERROR = 3.5


def find_frequent_values(
    df: DataFrame, column: str, min_share: float, error_share: float
) -> DataFrame:
    """Return ``value``, ``estimate`` and the exact ``total_rows`` for values in at least ``min_share`` of non-null rows.

    The estimation error is at most ``error_share`` of the rows, so values up to ``2 * error_share`` below ``min_share``
    may also be returned. This makes a single pass and shuffles only sketches, which are merged in two stages so that
    no task receives a sketch from every input split.
    """
    max_items_tracked = math.ceil(_SKETCH_ERROR / error_share)
    threshold = min_share - error_share
    max_results = math.ceil(1 / (threshold - error_share))
    sketches = (
        df.filter(F.isnotnull(column))
        .select(
            F.col(column).alias("value"),
            (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            F.count("*").alias("row_count"),
        )
    )
    # Spark fails when combining zero sketches. Grouping by a constant avoids this, as empty input produces no groups.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("row_count").alias("total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS (value, estimate)",
            "total_rows",
        )
        .filter(F.col("estimate") >= F.col("total_rows") * threshold)
    )


def find_hot_values(df: DataFrame, column: str) -> list:
    """Return the values frequent enough to skew a shuffle, up to roughly ``MAX_HOT_VALUES`` of them."""
    spark = df.sparkSession
    min_share = 1 / min(2 * get_shuffle_parallelism(spark), MAX_HOT_VALUES)
    frequent = find_frequent_values(df, column, min_share, min_share / 10).filter(
        F.col("estimate") >= get_min_split_rows(spark)
    )
    return [row.value for row in frequent.collect()]

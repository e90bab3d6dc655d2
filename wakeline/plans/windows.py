"""Windowed aggregations over stored metric topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import widen_to_decimal
from wakeline.functions.times import window_start
from wakeline.operators.decode import readings
from wakeline.operators.folds import (
    WINDOW_KEY,
    WINDOW_SECONDS,
    first_reading,
    compute_fold_steps,
    fold_windows,
    with_window_start,
    last_reading,
    find_zero_steps,
)
from wakeline.sinks.keyed import KeyedTable
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import (
    COUNTER_TOPIC,
    GAUGE_TOPIC,
    METRIC_EVENT_SCHEMA,
    SERIES_KEY,
)
from wakeline.sql_fragments import (
    MESSAGE_ORDER_SQL,
    readings_sql,
    series_windows_sql,
    window_sql,
)
from wakeline.storage import materialize, make_unique_path

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Coarser grains are aggregated from the first, so each must be a multiple of it.
ROLLUP_GRAINS = (300, HOUR_SECONDS, DAY_SECONDS)

# This sketch size gives a maximum rank error of about 0.13%.
QUANTILE_SKETCH_SIZE = 2000

FOLD_SCHEMA = {
    "resource_id": "string",
    "metric": "string",
    "window_start": "timestamp_ntz",
    "readings": "bigint",
    "value": "bigint",
    "resource": "string",
    "parent_id": "string",
}
ROLLUP_KEY_SCHEMA = {
    "grain_s": "int",
    "resource": "string",
    "metric": "string",
    "window_start": "timestamp_ntz",
}
ROLLUP_SCHEMA = {
    **ROLLUP_KEY_SCHEMA,
    "readings": "bigint",
    "min_value": "bigint",
    "max_value": "bigint",
    "total": "decimal(38,0)",
    "mean_value": "double",
}


def window_delta(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = COUNTER_TOPIC,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute the last value minus the first for each series and window."""
    events = readings(
        ParquetSource(spark, data_dir).to_decode(topic),
        METRIC_EVENT_SCHEMA,
        not_null="value",
    )
    windows = with_window_start(events, window_seconds).groupBy(*WINDOW_KEY)
    boundary_readings = windows.agg(
        F.count("*").alias("readings"),
        first_reading("value", "resource", "parent_id").alias("first"),
        last_reading("value").alias("last"),
    )
    return boundary_readings.selectExpr(
        *WINDOW_KEY,
        "readings",
        "first.value AS start_value",
        "last.value AS end_value",
        "last.value - first.value AS delta",
        "first.resource",
        "first.parent_id",
    )


def zero_steps(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = COUNTER_TOPIC,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return the window fold steps where the next value equals the accumulator."""
    events = readings(
        ParquetSource(spark, data_dir).to_decode(topic),
        [*SERIES_KEY, "value"],
        not_null="value",
    )
    return find_zero_steps(
        compute_fold_steps(materialize(with_window_start(events, window_seconds)))
    )


def window_fold_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = COUNTER_TOPIC,
    window_seconds: int = DAY_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Backfill window folds from a stored topic, overwrite the affected windows, and return the full table."""
    events = readings(
        ParquetSource(spark, data_dir).to_decode(topic),
        METRIC_EVENT_SCHEMA,
        not_null="value",
    )
    folds = fold_windows(
        materialize(with_window_start(events, window_seconds)),
        carry=["resource", "parent_id"],
    )
    path = (
        f"{output or make_unique_path(spark, 'folds')}/window_folds_{window_seconds}s"
    )
    table = KeyedTable(spark, path, FOLD_SCHEMA, WINDOW_KEY, time_column="window_start")
    return _replace_windows(table, folds, ["window_start"])


def metric_rollups(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = GAUGE_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Aggregate gauges by resource type and metric at three time grains, overwriting the affected windows."""
    messages = ParquetSource(spark, data_dir).to_decode(topic)
    events = readings(messages, ["resource", "metric", "value"], not_null="value")
    windows = with_window_start(events, ROLLUP_GRAINS[0]).groupBy(
        "resource", "metric", "window_start"
    )
    base_rollup = windows.agg(
        F.count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(widen_to_decimal("value")).alias("total"),
    )
    grains = [
        F.struct(
            F.lit(grain).alias("grain_s"),
            window_start("window_start", grain).alias("start"),
        )
        for grain in ROLLUP_GRAINS
    ]
    rollups = (
        base_rollup.select("*", F.inline(F.array(*grains)))
        .groupBy("grain_s", "resource", "metric", F.col("start").alias("window_start"))
        .agg(
            F.sum("readings").alias("readings"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("total").alias("total"),
        )
        .withColumn("mean_value", F.col("total").cast("double") / F.col("readings"))
    )
    path = f"{output or make_unique_path(spark, 'rollups')}/metric_rollups"
    table = KeyedTable(
        spark, path, ROLLUP_SCHEMA, ROLLUP_KEY_SCHEMA, time_column="window_start"
    )
    return _replace_windows(table, rollups, ["grain_s", "window_start"])


def metric_quantiles_approx(
    spark: SparkSession, data_dir: str, *, topic: str = GAUGE_TOPIC
) -> DataFrame:
    """Estimate the hourly p50, p95 and p99 of each metric using mergeable KLL sketches."""
    events = readings(
        ParquetSource(spark, data_dir).to_decode(topic),
        ["metric", "value"],
        not_null="value",
    )
    hourly_groups = events.groupBy(
        "metric", window_start("msg_time", HOUR_SECONDS).alias("hour_start")
    )
    # The KLL sketch preserves 64-bit integer precision, whereas percentile_approx converts values to doubles.
    sketches = hourly_groups.agg(
        F.count("*").alias("readings"),
        F.kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = sketches.withColumn(
        "found", F.kll_sketch_get_quantile_bigint("sketch", F.lit([0.5, 0.95, 0.99]))
    )
    return quantiles.selectExpr(
        "metric",
        "hour_start",
        "readings",
        "found[0] AS p50",
        "found[1] AS p95",
        "found[2] AS p99",
    )


def _replace_windows(
    table: KeyedTable, df: DataFrame, window_columns: list[str]
) -> DataFrame:
    if table.exists():
        df = materialize(df)
        table.replace_groups(df.select(*window_columns).distinct(), window_columns, df)
    else:
        table.append(df)
    return table.read()


_FOLD_SQL = "list_reduce({}::HUGEINT[], lambda accumulator, next: next - accumulator)"

WINDOW_DELTA_SQL = f"""
    SELECT resource_id, metric, window_start, len(vals) AS readings, vals[1] AS start_value, vals[-1] AS end_value,
           vals[-1] - vals[1] AS delta, resource, parent_id
    FROM {series_windows_sql(WINDOW_SECONDS)}"""

WINDOW_FOLD_BACKFILL_SQL = f"""
    SELECT resource_id, metric, window_start, len(vals) AS readings, {_FOLD_SQL.format("vals")}::BIGINT AS value,
           resource, parent_id
    FROM {series_windows_sql(DAY_SECONDS)}"""

ZERO_STEPS_SQL = f"""
    SELECT topic_partition, msg_offset, resource_id, metric, window_start, len(so_far) AS step_no, value
    FROM (SELECT *, {window_sql("msg_time", WINDOW_SECONDS)} AS window_start,
                 list(value) OVER (PARTITION BY resource_id, metric, window_start
                                   ORDER BY {MESSAGE_ORDER_SQL}) AS so_far
          FROM {readings_sql(COUNTER_TOPIC, "value IS NOT NULL")})
    WHERE len(so_far) > 1 AND {_FOLD_SQL.format("so_far")} = 0"""

METRIC_ROLLUPS_SQL = f"""
    SELECT grain_s, resource, metric, {window_sql("msg_time", "grain_s")} AS window_start, count(*) AS readings,
           min(value) AS min_value, max(value) AS max_value, sum(value)::DECIMAL(38, 0) AS total,
           sum(value)::DOUBLE / count(*) AS mean_value
    FROM (SELECT *, unnest({list(ROLLUP_GRAINS)}) AS grain_s FROM {readings_sql(GAUGE_TOPIC, "value IS NOT NULL")})
    GROUP BY ALL"""

"""Counter increases, stall detection and trend fitting, computed over each counter's full time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import widen_to_decimal
from wakeline.functions.times import MICROS_PER_SECOND, micros_between, add_seconds
from wakeline.operators.decode import readings
from wakeline.operators.folds import WINDOW_KEY, WINDOW_SECONDS, with_window_start
from wakeline.operators.ordered import lead_value, forward_fill, lag_value
from wakeline.operators.series import group_by_series, run_number
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import COUNTER_TOPIC, SERIES_KEY
from wakeline.sql_fragments import MESSAGE_ORDER_SQL, readings_sql, window_sql


def counter_increase(
    spark: SparkSession, data_dir: str, *, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute each counter's increase per window. A decrease is treated as a reset, so the new value counts in full."""
    series = group_by_series(_read_counters(spark, data_dir).filter("value >= 0")).scan(
        earlier=lag_value("value")
    )
    windows = with_window_start(series.rows, window_seconds).groupBy(*WINDOW_KEY)
    return windows.agg(
        F.count("*").alias("readings"),
        F.expr("count_if(value < earlier) AS resets"),
        F.expr(
            "sum(IF(value < earlier, value, coalesce(value - earlier, 0))) AS increase"
        ),
    )


def stalled_counters(
    spark: SparkSession, data_dir: str, *, min_seconds: int = 300
) -> DataFrame:
    """Find periods of at least ``min_seconds`` in which a counter was constant, and flag those still ``ongoing``."""
    series = group_by_series(_read_counters(spark, data_dir)).scan(
        earlier=lag_value("value"), later=lead_value("value")
    )
    numbered_readings = series.scan(
        run_no=run_number(F.expr("NOT value <=> earlier"))
    ).rows
    runs = numbered_readings.groupBy(*SERIES_KEY, "run_no").agg(
        F.min("msg_time").alias("stall_start"),
        F.max("msg_time").alias("stall_end"),
        F.min("value").alias("value"),
        F.count("*").alias("readings"),
        F.bool_or(F.isnull("later")).alias("ongoing"),
    )
    return runs.filter(
        F.col("stall_end") >= add_seconds("stall_start", min_seconds)
    ).drop("run_no")


def counter_trend_fit(
    spark: SparkSession, data_dir: str, *, horizon_seconds: int = 300
) -> DataFrame:
    """Fit a least-squares line to each run between counter resets and forecast ``horizon_seconds`` ahead.

    Times and values are offset by the run's first reading in exact arithmetic before being cast to double, so a
    counter exceeding 53 bits is fitted as precisely as a small one.
    """
    is_run_start = F.expr("earlier IS NULL OR value < earlier")
    series = group_by_series(_read_counters(spark, data_dir)).scan(
        earlier=lag_value("value")
    )
    runs = series.scan(
        run_no=run_number(is_run_start),
        origin=forward_fill(F.when(is_run_start, F.struct("msg_time", "value"))),
    )
    points = runs.rows.withColumns(
        {
            "x": micros_between("origin.msg_time", "msg_time") / MICROS_PER_SECOND,
            "y": (widen_to_decimal("value") - widen_to_decimal("origin.value")).cast(
                "double"
            ),
        }
    )
    has_increase = F.max("y") > 0
    slope = F.when(has_increase, F.regr_slope("y", "x")).otherwise(0.0)
    forecast_increase = F.avg("y") + slope * (F.max("x") + horizon_seconds - F.avg("x"))
    fits = points.groupBy(*SERIES_KEY, "run_no").agg(
        F.count("*").alias("readings"),
        slope.alias("slope"),
        (F.min("value") + forecast_increase).alias("forecast"),
        F.when(has_increase, F.least(F.regr_r2("y", "x"), F.lit(1.0))).alias(
            "r_squared"
        ),
        F.max("x").alias("seconds"),
    )
    return fits.filter("readings >= 3 AND seconds > 0").drop("seconds")


def _read_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(
        ParquetSource(spark, data_dir).to_decode(COUNTER_TOPIC),
        [*SERIES_KEY, "value"],
        not_null="value",
    )


_SERIES_WINDOW_SPEC_SQL = (
    f"(PARTITION BY resource_id, metric ORDER BY {MESSAGE_ORDER_SQL})"
)


def _runs_sql(run_start_sql: str) -> str:
    return f"""(
        SELECT *, count(*) FILTER (earlier IS NULL OR {run_start_sql}) OVER {_SERIES_WINDOW_SPEC_SQL} AS run_no
        FROM (SELECT *, lag(value) OVER {_SERIES_WINDOW_SPEC_SQL} AS earlier, lead(value) OVER {_SERIES_WINDOW_SPEC_SQL} AS later
              FROM {readings_sql(COUNTER_TOPIC, "value IS NOT NULL")}))"""


COUNTER_INCREASE_SQL = f"""
    SELECT resource_id, metric, {window_sql("msg_time", WINDOW_SECONDS)} AS window_start, count(*) AS readings,
           count(*) FILTER (step < 0) AS resets, sum(CASE WHEN step < 0 THEN value ELSE step END)::BIGINT AS increase
    FROM (SELECT *, value - lag(value, 1, value) OVER {_SERIES_WINDOW_SPEC_SQL} AS step
          FROM {readings_sql(COUNTER_TOPIC, "value >= 0")})
    GROUP BY ALL"""

STALLED_COUNTERS_SQL = f"""
    SELECT resource_id, metric, min(msg_time) AS stall_start, max(msg_time) AS stall_end, value,
           count(*) AS readings, bool_or(later IS NULL) AS ongoing
    FROM {_runs_sql("value <> earlier")} GROUP BY resource_id, metric, run_no, value
    HAVING stall_end >= stall_start + INTERVAL 300 SECOND"""

COUNTER_TREND_FIT_SQL = f"""
    SELECT resource_id, metric, run_no, count(*) AS readings, regr_slope(y, x) AS slope,
           min(value) + (regr_intercept(y, x) + slope * 300) AS forecast,
           CASE WHEN max(y) > 0 THEN regr_r2(y, x) END AS r_squared
    FROM (SELECT *, (epoch_us(msg_time) - max(epoch_us(msg_time)) OVER run) / 1e6 AS x,
                 (value::HUGEINT - min(value) OVER run)::DOUBLE AS y
          FROM {_runs_sql("value < earlier")} WINDOW run AS (PARTITION BY resource_id, metric, run_no))
    GROUP BY 1, 2, 3 HAVING readings >= 3 AND min(x) < 0"""

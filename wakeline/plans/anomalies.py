"""Anomaly scoring for metric readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import MICROS_PER_SECOND, micros_between
from wakeline.operators import baselines
from wakeline.operators.decode import readings
from wakeline.operators.ordered import lag_value
from wakeline.operators.series import group_by_series
from wakeline.sinks.table import Table
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import COUNTER_TOPIC, GAUGE_TOPIC, MESSAGE_ID, SERIES_KEY
from wakeline.storage import materialize, make_unique_path

# How far a sender's timestamp may be from when it read its counter. This limits rate precision over short intervals.
CLOCK_JITTER_SECONDS = 0.1

_FIELDS = ["resource", *SERIES_KEY, "value"]


def metric_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 4.0,
    output: str | None = None,
) -> DataFrame:
    """Score each reading against all earlier readings, and save the model fitted on the full dataset.

    Gauges are scored by value and counters by per-second rate of increase. Peers are series with the same metric and
    resource type. ``history`` counts the series' earlier observations. A reading is an anomaly if it is at least
    ``threshold`` standard deviations from ``expected``. Readings that can't be scored have a null ``score``.
    """
    observations = materialize(_read_observations(ParquetSource(spark, data_dir)))
    series_contribs = baselines.with_series_contributions(
        observations.filter("observed IS NOT NULL")
    )
    peer_contribs = baselines.compute_peer_contributions(series_contribs)

    output = output or make_unique_path(spark, "anomalies")
    Table(
        spark, f"{output}/series_baselines", baselines.SERIES_BASELINE_SCHEMA
    ).replace(baselines.fit_series_baselines(series_contribs))
    Table(spark, f"{output}/peer_baselines", baselines.PEER_BASELINE_SCHEMA).replace(
        baselines.fit_peer_baselines(peer_contribs)
    )

    scored = baselines.score(series_contribs, peer_contribs).select(
        *observations.columns, "history", "expected", "score"
    )
    all_readings = scored.unionByName(
        observations.filter("observed IS NULL"), allowMissingColumns=True
    )
    is_anomaly = (F.abs("score") >= threshold).eqNullSafe(True)
    return all_readings.withColumn("is_anomaly", is_anomaly).drop(
        "resolution", "series", "peers"
    )


def _read_observations(source: ParquetSource) -> DataFrame:
    gauges = readings(
        source.to_decode(GAUGE_TOPIC), _FIELDS, not_null="value"
    ).withColumns(
        {
            "topic": F.lit(GAUGE_TOPIC),
            "observed": F.col("value").cast("double"),
            "resolution": F.lit(0.5),
        }
    )
    lagged = group_by_series(
        readings(source.to_decode(COUNTER_TOPIC), _FIELDS).filter("value >= 0")
    ).scan(earlier=lag_value(F.struct("msg_time", "value")))
    increase = F.expr("IF(value < earlier.value, value, value - earlier.value)")
    elapsed_seconds = micros_between("earlier.msg_time", "msg_time") / MICROS_PER_SECOND
    rate = F.try_divide(increase, elapsed_seconds)
    resolution = F.try_divide(1 + rate * CLOCK_JITTER_SECONDS, elapsed_seconds)
    counters = lagged.rows.withColumns(
        {"topic": F.lit(COUNTER_TOPIC), "observed": rate, "resolution": resolution}
    )
    return gauges.unionByName(counters.drop("earlier")).select(
        "topic",
        *MESSAGE_ID,
        "msg_time",
        *_FIELDS,
        "observed",
        "resolution",
        F.to_json(F.array("topic", *SERIES_KEY)).alias("series"),
        F.to_json(F.array("topic", "resource", "metric")).alias("peers"),
    )

"""Anomaly detection baselines, learned from the history of each series and its peer group.

Observations have a ``series``, a ``peers`` group, a message time and position, an ``observed`` value and its
measurement ``resolution``. Each is scored against prior data only: the earlier observations of its series, and those
of its peers in earlier windows. The model consists of sums, so it updates incrementally.

*Noise* is the variation of a series around its own level, and *spread* is the variation of levels within a peer group.
The fewer observations a series has, the more its level and noise estimates shrink toward those of its peers. Levels
are estimated from three-point rolling medians, and noise from the logarithms of step sizes (differences between
consecutive observations), so past anomalies don't distort the baseline.

Noise may be constant (temperatures) or grow with the level (counts and sizes). The sums are therefore kept on three
scales, and each peer group is scored on the scale where its log step sizes have the lowest variance.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.folds import with_window_start
from wakeline.operators.joins import skew_aware_join
from wakeline.operators.ordered import (
    OrderedGroups,
    lag_value,
    running_count,
    running_sum,
)
from wakeline.sources.schemas import MESSAGE_ORDER
from wakeline.storage import materialize


class ScaleTransform(NamedTuple):
    onto: Callable[[Column], Column]
    back: Callable[[Column], Column]


SCALE_TRANSFORMS = {
    # Spark's asinh is infinite for large negative numbers.
    "log": ScaleTransform(lambda x: F.signum(x) * F.asinh(F.abs(x)), F.sinh),
    "root": ScaleTransform(
        lambda x: F.signum(x) * F.sqrt(F.abs(x)), lambda y: y * F.abs(y)
    ),
    "plain": ScaleTransform(lambda x: x, lambda y: y),
}

_SERIES_SUM_COLUMNS = [
    f"{scale}_{name}" for scale in SCALE_TRANSFORMS for name in ("level", "step")
]
_PEER_SUM_COLUMNS = [
    "votes",
    "step_votes",
    *[
        f"peer_{name}{suffix}"
        for name in _SERIES_SUM_COLUMNS
        for suffix in ("", "_square")
    ],
]

SERIES_BASELINE_SCHEMA = {
    "series": "string",
    "history": "bigint",
    **dict.fromkeys(_SERIES_SUM_COLUMNS, "double"),
}
PEER_BASELINE_SCHEMA = {"peers": "string", **dict.fromkeys(_PEER_SUM_COLUMNS, "double")}

# Minimum number of steps, from a series or its peers, required to compute a score.
MIN_EVIDENCE = 5
# Weight of the peer noise prior, as an equivalent number of the series' own steps.
PEER_NOISE_WEIGHT = 10
MIN_RELATIVE_NOISE = 0.02

# Mean and variance of the log step size under standard normal noise.
_LOG_STEP_MEAN = -0.2886
_LOG_STEP_VARIANCE = math.pi**2 / 8


def with_series_contributions(observations: DataFrame) -> DataFrame:
    """Add each observation's window and its contributions to the series sums, then materialize the result."""
    by_series = OrderedGroups.of(observations, ["series"], MESSAGE_ORDER).scan(
        last=lag_value("observed")
    )
    recent_values = F.array("observed", "last", "last_but_one")
    median = F.when(
        F.isnotnull("last_but_one"), F.array_sort(recent_values)[1]
    ).otherwise(F.col("observed"))
    contributions = {}
    for name, scale in SCALE_TRANSFORMS.items():
        step = scale.onto(F.col("observed")) - scale.onto(F.col("last"))
        contributions |= {
            f"{name}_level": scale.onto(median),
            f"{name}_step": F.log(F.hypot(step, _noise_floor(scale) / 2)),
        }
    return materialize(
        with_window_start(
            by_series.scan(last_but_one=lag_value("last")).rows.withColumns(
                contributions
            )
        )
    )


def fit_series_baselines(series_contributions: DataFrame) -> DataFrame:
    """Aggregate all observations into one ``SERIES_BASELINE_SCHEMA`` row per series."""
    return series_contributions.groupBy("series").agg(
        F.count("*").alias("history"), *_sum_columns(_SERIES_SUM_COLUMNS)
    )


def fit_peer_baselines(peer_contributions: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_peer_contributions`` into one ``PEER_BASELINE_SCHEMA`` row per group."""
    return peer_contributions.groupBy("peers").agg(*_sum_columns(_PEER_SUM_COLUMNS))


def compute_peer_contributions(series_contributions: DataFrame) -> DataFrame:
    """Materialize each window's contribution to its group's sums, using only its latest observation per series."""
    latest = F.max_by(F.struct(*_SERIES_SUM_COLUMNS), F.struct(*MESSAGE_ORDER)).alias(
        "vote"
    )
    latest_df = (
        series_contributions.groupBy("peers", "window_start", "series")
        .agg(latest)
        .select("peers", "window_start", "vote.*")
    )
    moments = [
        F.sum(F.pow(name, power)) for name in _SERIES_SUM_COLUMNS for power in (1, 2)
    ]
    sums = latest_df.groupBy("peers", "window_start").agg(
        F.count("*"), F.count("log_step"), *moments
    )
    return materialize(sums.toDF("peers", "window_start", *_PEER_SUM_COLUMNS))


def score(series_contributions: DataFrame, peer_contributions: DataFrame) -> DataFrame:
    """Add ``history`` (the number of prior observations), the ``expected`` value and a signed ``score``.

    The score is a z-score. It is null when neither the series nor its peers have enough data.
    """
    totals = {f"total_{name}": running_sum(name) for name in _SERIES_SUM_COLUMNS}
    running_stats = OrderedGroups.of(
        series_contributions, ["series"], MESSAGE_ORDER
    ).scan(seen=running_count(), **totals)
    # Lag the totals, because subtracting a very large observation from its own running total loses precision.
    running_stats = running_stats.scan(
        earlier=lag_value(F.struct(*totals))
    ).rows.withColumn("history", F.col("seen") - 1)
    joined = skew_aware_join(
        materialize(running_stats),
        _compute_prior_peer_stats(peer_contributions),
        ["peers", "window_start"],
        MESSAGE_ORDER,
    )
    scaled_df = joined.withColumns(
        {
            "position": _select_by_scale(
                lambda _, scale: scale.onto(F.col("observed"))
            ),
            "least_noise": _select_by_scale(lambda _, scale: _noise_floor(scale)),
            "own_level": _select_by_scale(
                lambda name, _: F.try_divide(f"earlier.total_{name}_level", "history")
            ),
            "own_steps": _select_by_scale(
                lambda name, _: F.col(f"earlier.total_{name}_step")
            ),
        }
    )

    prior_weight = F.when(F.isnull("peer_step"), 0).otherwise(PEER_NOISE_WEIGHT)
    effective_steps = F.greatest(F.col("history") - 1, F.lit(0)) + prior_weight
    mean_log_step = F.try_divide(
        F.nvl("own_steps", F.lit(0)) + prior_weight * F.nvl("peer_step", F.lit(0)),
        effective_steps,
    )
    # Correct for small samples, which may underestimate noise, and add a floor: a flat history doesn't imply precision.
    log_noise = (
        mean_log_step
        - _LOG_STEP_MEAN
        + F.try_divide(F.lit(_LOG_STEP_VARIANCE), effective_steps)
    )
    variance = F.when(
        effective_steps >= MIN_EVIDENCE, F.exp(2 * log_noise) + F.pow("least_noise", 2)
    )
    variance_df = scaled_df.withColumn("noise_variance", variance)

    level_variance = F.try_divide("noise_variance", "history")
    series_weight = F.nvl(
        F.try_divide("spread_variance", F.col("spread_variance") + level_variance),
        F.lit(1.0),
    )
    level = F.coalesce(
        series_weight * F.col("own_level") + (1 - series_weight) * F.col("peer_level"),
        "own_level",
        "peer_level",
    )
    posterior_variance = F.when(
        F.col("history") == 0, F.col("spread_variance")
    ).otherwise(series_weight * level_variance)
    return variance_df.withColumn("level", level).withColumns(
        {
            "expected": _select_by_scale(lambda _, scale: scale.back(F.col("level"))),
            "score": (F.col("position") - F.col("level"))
            / F.sqrt(F.col("noise_variance") + posterior_variance),
        }
    )


def _compute_prior_peer_stats(peer_contributions: DataFrame) -> DataFrame:
    """Select the ``scale`` and compute its peer statistics from earlier windows. Expects one row per group and window."""
    preceding_rows = (
        Window.partitionBy("peers")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = peer_contributions.withColumns(
        {name: F.sum(name).over(preceding_rows) for name in _PEER_SUM_COLUMNS}
    )

    def mean(name: str) -> Column:
        count = F.col("step_votes" if "step" in name else "votes")
        return F.when(count >= MIN_EVIDENCE, F.col(f"peer_{name}") / count)

    def variance(name: str) -> Column:
        return F.abs(mean(f"{name}_square") - mean(name) ** 2)

    scale_variances = [
        F.struct(variance(f"{name}_step").alias("misfit"), F.lit(name).alias("name"))
        for name in SCALE_TRANSFORMS
    ]
    return sums.withColumn("scale", F.least(*scale_variances)["name"]).select(
        "peers",
        "window_start",
        "scale",
        _select_by_scale(lambda name, _: mean(f"{name}_level")).alias("peer_level"),
        _select_by_scale(lambda name, _: variance(f"{name}_level")).alias(
            "spread_variance"
        ),
        _select_by_scale(lambda name, _: mean(f"{name}_step")).alias("peer_step"),
    )


def _select_by_scale(build_expr: Callable[[str, ScaleTransform], Column]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("scale") == name, build_expr(name, scale))
            for name, scale in SCALE_TRANSFORMS.items()
        ]
    )


def _noise_floor(scale: ScaleTransform) -> Column:
    """Combine the measurement resolution and minimum relative noise into a distance on the given scale."""
    observed = F.col("observed")
    measurement_error = F.hypot("resolution", MIN_RELATIVE_NOISE * observed)
    return (
        scale.onto(observed + measurement_error)
        - scale.onto(observed - measurement_error)
    ) / 2


def _sum_columns(names: list[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]

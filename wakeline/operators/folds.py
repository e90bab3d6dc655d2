"""Order-dependent aggregations per series and tumbling window.

The fold initialises the accumulator to a window's first value, then updates it to ``value - accumulator`` for each
subsequent value. This isn't associative, but it has a closed form: after step n the accumulator is
v(n) - v(n-1) + v(n-2) - ... Once the readings are numbered, this is an ordinary sum, so no window has to be collected
into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import widen_to_decimal
from wakeline.functions.times import window_start
from wakeline.operators.ordered import OrderedGroups, running_count, running_sum
from wakeline.sources.schemas import MESSAGE_ID, MESSAGE_ORDER, SERIES_KEY

WINDOW_SECONDS = 300
WINDOW_KEY = [*SERIES_KEY, "window_start"]


def with_window_start(readings: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    return readings.withColumn("window_start", window_start("msg_time", seconds))


def first_reading(*columns: str) -> Column:
    """Aggregate to a struct of the first reading's position and ``columns``. Partial results merge with ``min``."""
    return F.min(F.struct(*MESSAGE_ORDER, *columns))


def last_reading(*columns: str) -> Column:
    return F.max(F.struct(*MESSAGE_ORDER, *columns))


def fold_windows(readings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return each window's reading count, folded ``value`` and the ``carry`` columns of its first reading.

    ``readings`` must be materialized or cached.
    """
    sums = (
        _number_readings(readings)
        .rows.groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.sum(_alternate_sign(widen_to_decimal("value"), "step_no")).alias(
                "signed_sum"
            ),
            first_reading(*carry).alias("first"),
        )
    )
    value = _alternate_sign(F.col("signed_sum"), "readings").cast("bigint")
    return sums.select(
        *WINDOW_KEY,
        "readings",
        value.alias("value"),
        *[f"first.{name}" for name in carry],
    )


def compute_fold_steps(readings: DataFrame) -> DataFrame:
    """Add the per-window ``step_no`` and the ``accumulator`` after that step to materialized or cached readings."""
    sums = _number_readings(readings).scan(
        accumulator=running_sum(_alternate_sign(widen_to_decimal("value"), "step_no"))
    )
    return sums.rows.withColumn(
        "accumulator", _alternate_sign(F.col("accumulator"), "step_no")
    )


def find_zero_steps(steps: DataFrame) -> DataFrame:
    """Return the steps after the first where the value equals the previous accumulator."""
    return steps.filter("step_no > 1 AND accumulator = 0").select(
        *MESSAGE_ID, *WINDOW_KEY, "step_no", "value"
    )


def _number_readings(readings: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(readings, WINDOW_KEY, MESSAGE_ORDER).scan(
        step_no=running_count()
    )


def _alternate_sign(value: Column, step_column: str) -> Column:
    return F.when(F.col(step_column) % 2 == 0, value).otherwise(-value)

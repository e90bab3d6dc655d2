"""Arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert these columns through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. The functions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000

# The separator between date and time for each timestamp format.
TIME_FORMATS = {"SQL": " ", "ISO-8601": "T"}


def time_literal(timestamp: datetime | str) -> Column:
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL '0.000001' SECOND")
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), timestamp)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def _floor_time(timestamp: ColumnOrName, interval_micros: int) -> Column:
    return F.timestamp_add(
        "MICROSECOND", -F.pmod(epoch_micros(timestamp), interval_micros), timestamp
    )


def window_start(timestamp: ColumnOrName, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    if window_seconds < 1:
        raise ValueError(
            f"a window must last at least one second, not {window_seconds}"
        )
    return _floor_time(timestamp, window_seconds * MICROS_PER_SECOND)


def truncate_to_millis(timestamp: ColumnOrName) -> Column:
    return _floor_time(timestamp, 1000)


def check_time_format(time_format: str) -> None:
    if time_format not in TIME_FORMATS:
        raise ValueError(
            f"unknown timestamp format {time_format!r}; use one of {', '.join(TIME_FORMATS)}"
        )


def parse_time(text: ColumnOrName, time_format: str) -> Column:
    """Strictly parse a timestamp in the given format, truncating to milliseconds. Return null if it is invalid."""
    check_time_format(time_format)
    text = as_column(text)
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{TIME_FORMATS[time_format]}([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,9}})?\z"
    return F.when(
        text.rlike(pattern),
        F.substring(text, 1, len("yyyy-MM-dd HH:mm:ss.SSS")).try_cast("timestamp_ntz"),
    )

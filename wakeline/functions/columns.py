"""Helpers for referencing, combining and casting columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def widen_to_decimal(column: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38,0)`` so intermediate sums and differences of 64-bit values can't overflow."""
    return as_column(column).cast("decimal(38,0)")


def narrow_to_bigint(column: ColumnOrName) -> Column:
    """Cast a ``widen_to_decimal`` result back to ``bigint``. Overflow fails the job."""
    return as_column(column).cast("bigint")

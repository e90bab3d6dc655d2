"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in a single task, which creates a straggler when one key has a large share of the
rows. This module samples the data to find oversized groups and range-partitions them into slices of roughly equal size.
Windows are evaluated per slice. Each slice is also aggregated to one summary row, and a window over those few rows
computes the carry from neighbouring slices. The result is identical to a standard window for any slice boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wakeline.functions.columns import ColumnOrName, as_column
from wakeline.operators.joins import join_null_safe
from wakeline.session import get_min_split_rows, get_shuffle_parallelism

MAX_SLICES = 8192
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16

_GROUP = "_group"
_POSITION = "_position"
_LARGE = "_large"
_SLICE = "_slice"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into steps that can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function within a single slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice to one summary value, given each row's sort position."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from its group's slice summaries."""
    merge: Callable[[Column, Column], Column] = F.coalesce
    finish: Callable[[Column], Column] = as_column


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _offset_scan(
    value: ColumnOrName,
    offset_fn: Callable[..., Column],
    boundary_fn: Callable[..., Column],
) -> Scan:
    # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row in this slice.
    wrapped = F.struct(as_column(value).alias("value"))
    return Scan(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda position: boundary_fn(wrapped, position),
        carry=lambda summary, window: offset_fn(summary).over(window),
        finish=lambda result: result["value"],
    )


def _cumulative_scan(
    value: ColumnOrName, agg_fn: Callable[..., Column], merge_fn: Callable[..., Column]
) -> Scan:
    return Scan(
        within=lambda window: agg_fn(value).over(_cumulative_frame(window)),
        summary=lambda _: agg_fn(value),
        carry=lambda summary, window: agg_fn(summary).over(_preceding_frame(window)),
        merge=merge_fn,
    )


def lag_value(value: ColumnOrName) -> Scan:
    return _offset_scan(value, F.lag, F.max_by)


def lead_value(value: ColumnOrName) -> Scan:
    return _offset_scan(value, F.lead, F.min_by)


def running_sum(value: ColumnOrName) -> Scan:
    return _cumulative_scan(
        value, F.sum, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def running_count() -> Scan:
    return running_sum(F.lit(1))


def running_max(value: ColumnOrName) -> Scan:
    return _cumulative_scan(value, F.max, F.greatest)


def running_min(value: ColumnOrName) -> Scan:
    return _cumulative_scan(value, F.min, F.least)


def forward_fill(value: ColumnOrName) -> Scan:
    """Build a scan that returns the last non-null value up to and including the current row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda position: F.max_by(value, F.when(F.isnotnull(value), position)),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Null is a valid key, and the order of ties is undefined."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> OrderedGroups:
        """Detect oversized groups and split them into slices.

        This counts and samples ``df``, so it should be materialized or cached. Otherwise, set ``sample_from`` to a
        DataFrame that is cheap to scan and has a similar distribution of key and order columns.
        """
        group_hash = F.xxhash64(*keys)
        position = F.struct(_GROUP, *order).alias(_POSITION)
        boundaries = _find_slice_boundaries(
            (df if sample_from is None else sample_from)
            .withColumn(_GROUP, group_hash)
            .select(position)
        )
        if boundaries:
            df = _with_slice_ids(
                df.withColumn(_GROUP, group_hash).select("*", position), boundaries
            ).drop(_GROUP, _POSITION)
        return cls(df, keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_LARGE, _SLICE)

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one new column per scan. Chained calls can reference these columns and reuse this call's shuffle."""
        if _SLICE not in self.sliced.columns:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            columns = {
                name: scan.finish(scan.within(group_window))
                for name, scan in scans.items()
            }
            return replace(self, sliced=self.sliced.withColumns(columns))

        slice_key = [*self.keys, _SLICE]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        partials = self.sliced.withColumns(
            {name: scan.within(slice_window) for name, scan in scans.items()}
        )
        # Safe to broadcast: each boundary borders at most two slices, so there are at most 2 * MAX_SLICES carry rows.
        joined = join_null_safe(
            partials, F.broadcast(self._carries(scans)), slice_key, "left"
        )
        merged = {
            name: scan.finish(scan.merge(F.col(name), F.col(f"_carry_{name}")))
            for name, scan in scans.items()
        }
        return replace(
            self, sliced=joined.withColumns(merged).select(*partials.columns)
        )

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        position = F.struct(*self.order)
        summaries = (
            self.sliced.filter(_LARGE)
            .groupBy(*self.keys, _SLICE)
            .agg(*[scan.summary(position).alias(name) for name, scan in scans.items()])
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_cols = [
            scan.carry(F.col(name), summary_window).alias(f"_carry_{name}")
            for name, scan in scans.items()
        ]
        return summaries.select(*self.keys, _SLICE, *carry_cols)


def _find_slice_boundaries(positions: DataFrame) -> list[dict]:
    """Return ascending slice boundaries for the oversized groups, estimated from a sample of bounded size."""
    spark = positions.sparkSession
    num_rows = positions.count()
    num_slices = min(
        SLICES_PER_TASK * get_shuffle_parallelism(spark),
        MAX_SLICES,
        num_rows // get_min_split_rows(spark),
    )
    if num_slices < 2:
        return []
    sample_size = min(num_rows, num_slices * SAMPLES_PER_SLICE)
    stride = sample_size // num_slices
    sample = positions.sample(fraction=sample_size / num_rows, seed=0)
    sorted_sample = json.loads(
        sample.agg(
            F.to_json(
                F.sort_array(F.collect_list(_POSITION)), _MICROSECOND_TIMESTAMP_OPTIONS
            )
        ).first()[0]
    )
    quantiles = sorted_sample[::stride][:MAX_SLICES]
    return [
        current
        for previous, current in pairwise(quantiles)
        if current[_GROUP] == previous[_GROUP]
    ]


def _with_slice_ids(df: DataFrame, boundaries: Sequence[dict]) -> DataFrame:
    """Add a slice id: the number of boundaries at or before the row's position, or null outside oversized groups.

    The binary search is unrolled into one projection per step, as Spark compiles projections but interprets loops.
    """
    boundary_schema = ArrayType(df.schema[_POSITION].dataType)
    large_groups = ", ".join(
        f"{group_hash}L" for group_hash in {boundary[_GROUP] for boundary in boundaries}
    )
    df = df.withColumn(_LARGE, F.expr(f"{_GROUP} IN ({large_groups})")).withColumn(
        _SLICE, F.when(F.col(_LARGE), 0)
    )
    for power in reversed(range(len(boundaries).bit_length())):
        candidates = F.from_json(
            F.lit(json.dumps(boundaries[2**power - 1 :: 2 ** (power + 1)])),
            boundary_schema,
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        next_bit = F.when(F.get(candidates, _SLICE) <= F.col(_POSITION), 1).otherwise(0)
        df = df.withColumn(_SLICE, 2 * F.col(_SLICE) + next_bit)
    return df

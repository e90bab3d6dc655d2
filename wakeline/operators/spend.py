"""Item counts and price sums as additive measures that support retraction.

A sum of prices is null when every price is null, and absent when there are no items. A running sum alone can't detect
either case, so the item count and priced item count are tracked alongside it. Prices are summed as decimal(38,0), since
an intermediate sum may overflow 64 bits even when the final result does not.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, as_column, narrow_to_bigint

SPEND_MEASURES = {
    "item_count": "bigint",
    "priced_count": "bigint",
    "price_sum": "decimal(38,0)",
}


def with_spend(items: DataFrame) -> DataFrame:
    """Add the ``SPEND_MEASURES`` columns for each item, based on its ``price``."""
    return items.selectExpr(
        "*",
        "1L AS item_count",
        "IF(price IS NULL, 0L, 1L) AS priced_count",
        "CAST(coalesce(price, 0L) AS decimal(38,0)) AS price_sum",
    )


def apply_weights(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Multiply each measure by the ``weight`` column, then drop that column."""
    return df.withColumns(
        {name: F.col(name) * F.col("weight") for name in measures}
    ).drop("weight")


def total_price(
    priced_count: ColumnOrName = "priced_count", price_sum: ColumnOrName = "price_sum"
) -> Column:
    """Return the equivalent of ``sum(price)`` over the items, which is null if no item has a price."""
    return F.when(as_column(priced_count) > 0, narrow_to_bigint(price_sum))

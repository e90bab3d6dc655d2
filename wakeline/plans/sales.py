"""Batch aggregations of user spend and product sales.

Items are always pre-aggregated by order before the join with orders, to avoid skew from large orders and from hot
users or products. Partial price sums use a wide decimal type, so only the final result can overflow.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import narrow_to_bigint, widen_to_decimal
from wakeline.functions.hashing import stable_salt
from wakeline.functions.times import time_literal
from wakeline.operators.changelog import get_current_rows
from wakeline.sinks.indexes import sales_index, spend_index
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import ITEMS, ORDERS
from wakeline.sql_fragments import current_sql, order_lines_sql
from wakeline.storage import make_unique_path

SALTS = 256
AS_OF_TIME = datetime(2025, 3, 4)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
BUYER_SKETCH_BITS = 14


def user_spend_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite the user spend index with totals computed from the snapshots and return its contents."""
    source = ParquetSource(spark, data_dir)
    order_totals_df = (
        source.snapshot(ITEMS)
        .groupBy("order_id")
        .agg(F.sum(widen_to_decimal("price")).alias("price"))
    )
    order_buyers_df = source.snapshot(ORDERS).selectExpr(
        "id AS order_id", "user_id AS id"
    )
    index = spend_index(spark, output or make_unique_path(spark, "spend"))
    index.replace(
        order_totals_df.join(order_buyers_df, "order_id")
        .groupBy("id")
        .agg(narrow_to_bigint(F.sum("price")).alias("price1"))
    )
    return index.read()


def product_sales_backfill(
    spark: SparkSession, data_dir: str, *, salts: int = SALTS, output: str | None = None
) -> DataFrame:
    """Overwrite the product sales index with counts computed from the snapshots and return its contents.

    Items are heavily skewed toward a few products, so they are aggregated in two stages: first into ``salts`` buckets
    per product to distribute the load, then by product. With ``salts=0`` there is a single stage.
    """
    source = ParquetSource(spark, data_dir)
    index = sales_index(spark, output or make_unique_path(spark, "sales"))
    index.replace(
        _aggregate_product_sales(source.snapshot(ITEMS), source.snapshot(ORDERS), salts)
    )
    return index.read()


def user_spend_salted_partials(
    spark: SparkSession, data_dir: str, *, salts: int = SALTS
) -> DataFrame:
    """Return partial spend totals by user and salt. An item's salt depends only on its id, so its bucket is stable."""
    source = ParquetSource(spark, data_dir)
    order_partials_df = (
        source.snapshot(ITEMS)
        .groupBy("order_id", stable_salt("id", salts).alias("salt"))
        .agg(
            F.count("*").alias("item_count"),
            F.sum(widen_to_decimal("price")).alias("price"),
        )
    )
    order_buyers_df = source.snapshot(ORDERS).selectExpr(
        "id AS order_id", "user_id AS id"
    )
    return (
        order_partials_df.join(order_buyers_df, "order_id")
        .groupBy("id", "salt")
        .agg(
            F.sum("item_count").alias("item_count"),
            narrow_to_bigint(F.sum("price")).alias("partial_price"),
        )
    )


def product_sales_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = AS_OF_TIME
) -> DataFrame:
    """Return each product's sold item count, applying only the changes committed before ``moment``."""
    source = ParquetSource(spark, data_dir)
    is_before_cutoff = F.col("commit_ts") < time_literal(moment)
    items_df = get_current_rows(
        source.snapshot(ITEMS),
        source.changes(ITEMS).filter(is_before_cutoff),
        ["order_id", "product_id"],
    )
    orders_df = get_current_rows(
        source.snapshot(ORDERS), source.changes(ORDERS).filter(is_before_cutoff), []
    )
    return _aggregate_product_sales(items_df, orders_df)


def product_sales_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sales as counted by a cross join of items and orders, to validate indexes populated that way.

    Row counts are multiplied to avoid executing the cross join.
    """
    source = ParquetSource(spark, data_dir)
    order_count = source.current(ORDERS, []).agg(F.count("*")).scalar()
    items_df = source.current(ITEMS, ["order_id", "product_id"]).filter(
        "order_id IS NOT NULL"
    )
    product_counts_df = items_df.groupBy(F.col("product_id").alias("id")).count()
    return product_counts_df.select(
        "id", (F.col("count") * order_count).alias("quantity")
    ).filter("quantity > 0")


def product_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items sold and approximate distinct buyers by product and month. All-time totals have a null month."""
    source = ParquetSource(spark, data_dir)
    item_counts_df = source.snapshot(ITEMS).groupBy("order_id", "product_id").count()
    # Hash the user id because HLL sketches ignore the empty string, which is a valid id.
    orders_df = source.snapshot(ORDERS).selectExpr(
        "id AS order_id",
        "xxhash64(user_id) AS buyer",
        "trunc(CAST(ctime AS date), 'month') AS order_month",
    )
    monthly_df = (
        item_counts_df.join(orders_df, "order_id")
        .groupBy("product_id", "order_month")
        .agg(
            F.sum("count").alias("quantity"),
            F.hll_sketch_agg("buyer", BUYER_SKETCH_BITS).alias("buyers"),
        )
    )
    grouping_sets = monthly_df.groupingSets(
        [["product_id", "order_month"], ["product_id"]], "product_id", "order_month"
    )
    return grouping_sets.agg(
        F.sum("quantity").alias("quantity"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
    )


def _aggregate_product_sales(
    items_df: DataFrame, orders_df: DataFrame, salts: int = 0
) -> DataFrame:
    item_counts_df = items_df.groupBy("order_id", "product_id").count()
    sales_df = item_counts_df.join(
        orders_df.selectExpr("id AS order_id"), "order_id", "left_semi"
    )
    if salts:
        sales_df = sales_df.groupBy("product_id", stable_salt("order_id", salts)).agg(
            F.sum("count").alias("count")
        )
    return sales_df.groupBy(F.col("product_id").alias("id")).agg(
        F.sum("count").alias("quantity")
    )


_SNAPSHOT_LINES_SQL = "shop_order_items i JOIN shop_orders o ON i.order_id = o.id"

USER_SPEND_BACKFILL_SQL = f"SELECT user_id AS id, sum(price)::BIGINT AS price1 FROM {_SNAPSHOT_LINES_SQL} GROUP BY 1"

PRODUCT_SALES_BACKFILL_SQL = f"SELECT product_id AS id, count(*) AS quantity FROM {_SNAPSHOT_LINES_SQL} GROUP BY 1"

USER_SPEND_SALTED_PARTIALS_SQL = f"""
    SELECT user_id AS id, (('0x' || md5(i.id)[:8])::BIGINT % {SALTS})::INT AS salt,
           count(*) AS item_count, sum(price)::BIGINT AS partial_price
    FROM {_SNAPSHOT_LINES_SQL} GROUP BY 1, 2"""

PRODUCT_SALES_AS_OF_SQL = f"""
    SELECT product_id AS id, count(*) AS quantity FROM {order_lines_sql(f"commit_ts < '{AS_OF_TIME}'")} GROUP BY 1"""

PRODUCT_SALES_CROSS_SQL = f"""
    SELECT * FROM (
        SELECT product_id AS id, count(*) * (SELECT count(*) FROM {current_sql(ORDERS)}) AS quantity
        FROM {current_sql(ITEMS)} WHERE order_id IS NOT NULL GROUP BY 1)
    WHERE quantity > 0"""

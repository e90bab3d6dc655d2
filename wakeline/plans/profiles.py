"""Per-user and per-product summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import narrow_to_bigint, widen_to_decimal
from wakeline.functions.times import truncate_to_millis
from wakeline.operators.clustering import assign_segments
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import ITEMS, ORDERS, PRODUCTS, USERS
from wakeline.sql_fragments import current_sql, millis_sql, order_lines_sql
from wakeline.storage import materialize


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, item count and spend for each current user, including users with no orders."""
    source = ParquetSource(spark, data_dir)
    order_totals_df = (
        source.current(ITEMS, ["order_id", "price"])
        .groupBy(F.col("order_id").alias("id"))
        .agg(
            F.count("*").alias("item_count"),
            F.sum(widen_to_decimal("price")).alias("price"),
        )
    )
    user_totals_df = (
        source.current(ORDERS, ["user_id", "ctime"])
        .join(order_totals_df, "id", "left")
        .groupBy(F.col("user_id").alias("id"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("item_count").alias("item_count"),
            F.sum("price").alias("price1"),
            truncate_to_millis(F.max("ctime")).alias("last_order_time"),
        )
    )
    users_df = source.current(USERS, ["name", "age"])
    profiles_df = users_df.join(user_totals_df, "id", "left").withColumn(
        "price1", narrow_to_bigint("price1")
    )
    return profiles_df.fillna(0, ["order_count", "item_count", "price1"])


def product_catalog_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and the exact distinct buyer count for each current product, including products with no sales."""
    source = ParquetSource(spark, data_dir)
    items_df = source.current(
        ITEMS, ["order_id", "product_id", "price", "quantity"]
    ).selectExpr(
        "order_id",
        "product_id AS id",
        "1L AS sold",
        "quantity AS units",
        "CAST(price AS decimal(38,0)) AS price_total",
        "price AS min_price",
        "price AS max_price",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("sold", "units", "price_total")]
    min_max_exprs = [
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]
    orders_df = source.current(ORDERS, ["user_id"]).withColumnRenamed("id", "order_id")
    sales_df = (
        items_df.groupBy("order_id", "id")
        .agg(*sum_exprs, *min_max_exprs)
        .join(orders_df, "order_id")
        .groupBy("id")
        .agg(*sum_exprs, F.count_distinct("user_id").alias("buyers"), *min_max_exprs)
    )
    catalog_df = source.current(PRODUCTS, ["title", "price"]).join(
        sales_df, "id", "left"
    )
    renamed_df = catalog_df.withColumnsRenamed(
        {"price": "list_price", "sold": "quantity"}
    )
    renamed_df = renamed_df.withColumn("price_total", narrow_to_bigint("price_total"))
    return renamed_df.fillna(0, ["quantity", "units", "price_total", "buyers"])


def user_spend_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster buyers by log-transformed order count and spend. Segment 1 has the lowest spend."""
    source = ParquetSource(spark, data_dir)
    order_totals_df = (
        source.snapshot(ITEMS)
        .groupBy("order_id")
        .agg(F.sum(widen_to_decimal("price")).alias("price"))
    )
    buyers_df = (
        order_totals_df.join(
            source.snapshot(ORDERS).selectExpr("id AS order_id", "user_id AS id"),
            "order_id",
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("order_count"),
            narrow_to_bigint(F.sum("price")).alias("price1"),
        )
    )
    features = [F.log1p("order_count"), F.log1p(F.greatest("price1", F.lit(0)))]
    return assign_segments(materialize(buyers_df), features, segments, seed)


USER_PROFILES_SQL = f"""
    SELECT u.id, u.name, u.age, count(DISTINCT o.id) AS order_count, count(i.id) AS item_count,
           coalesce(sum(i.price), 0)::BIGINT AS price1, {millis_sql("max(o.ctime)")} AS last_order_time
    FROM {current_sql(USERS)} u
    LEFT JOIN {current_sql(ORDERS)} o ON o.user_id = u.id
    LEFT JOIN {current_sql(ITEMS)} i ON i.order_id = o.id
    GROUP BY 1, 2, 3"""

PRODUCT_CATALOG_SALES_SQL = f"""
    SELECT p.id, p.title, p.price AS list_price, count(l.item_id) AS quantity,
           coalesce(sum(l.quantity), 0)::BIGINT AS units, coalesce(sum(l.price), 0)::BIGINT AS price_total,
           count(DISTINCT l.user_id) AS buyers, min(l.price) AS min_price, max(l.price) AS max_price
    FROM {current_sql(PRODUCTS)} p LEFT JOIN {order_lines_sql()} l ON l.product_id = p.id
    GROUP BY 1, 2, 3"""

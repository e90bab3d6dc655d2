"""Generate synthetic shop tables of any size.

Each random value is a hash of the seed, the column name and the row id, so the output is independent of
partitioning and any id range can be generated separately.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.hashing import draw_uniform_int
from wakeline.functions.times import time_literal
from wakeline.session import run_concurrently
from wakeline.sinks.table import LoadTarget, Table
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    ROW_TIMESTAMPS_SCHEMA,
    USERS,
    SourceTable,
    conform_to_schema,
)
from wakeline.storage import make_unique_path

ROWS_PER_TASK = 4_000_000

# Generator settings: user ids and name prefixes, the catalog (id, title, price), and inclusive random value ranges.
FIRST_USER_ID = 1_000_000_000
NAME_PREFIXES = {"male": "男性用户", "female": "女性用户"}
CATALOG = [
    (1, "测试帽子", 99),
    (2, "测试袜子", 288),
    (3, "测试上衣", 1888),
    (4, "测试外套", 599),
]
RANGES = {
    "age": (15, 45),
    "amount": (1, 50),
    "user_id": (1_000_000_000, 1_000_010_000),
    "product_id": (1, 3),
    "quantity": (1, 30),
    "discount": (10, 100),
}

TargetFactory = Callable[[SourceTable], LoadTarget]


def make_users(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate users that alternate between male and female, with names numbered from 1 within each gender."""
    users = _generate_random_rows(
        spark, range(FIRST_USER_ID, FIRST_USER_ID + count), seed, "age"
    )
    prefixes = F.create_map(
        *[F.lit(text) for entry in NAME_PREFIXES.items() for text in entry]
    )
    name_suffix = F.expr(f"CAST((id - {FIRST_USER_ID}) div 2 + 1 AS string)")
    users_with_gender = users.withColumn(
        "gender", F.expr("IF(id % 2 = 0, 'male', 'female')")
    )
    return users_with_gender.withColumn(
        "name", F.concat(prefixes[F.col("gender")], name_suffix)
    )


def make_products(spark: SparkSession) -> DataFrame:
    product_structs = [F.struct(*map(F.lit, product)) for product in CATALOG]
    return spark.tvf.inline(F.array(*product_structs)).toDF("id", "title", "price")


def make_orders(spark: SparkSession, ids: range, seed: int) -> DataFrame:
    return _generate_random_rows(spark, ids, seed, "amount", "user_id")


def make_order_items(spark: SparkSession, ids: range, seed: int) -> DataFrame:
    """Generate one item per order, at its product's list price."""
    prices = F.create_map(
        *[
            F.lit(value)
            for product_id, _, price in CATALOG
            for value in (product_id, price)
        ]
    )
    items = _generate_random_rows(
        spark, ids, seed, "product_id", "quantity", "discount"
    )
    return items.withColumns(
        {"order_id": F.col("id"), "price": prices[F.col("product_id").cast("int")]}
    )


def load_missing(
    rows: DataFrame,
    table: SourceTable,
    targets: TargetFactory,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append rows whose id isn't in the target yet, timestamped with the load time, and return the full table."""
    load_ts = time_literal(
        load_time or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    )
    timestamped_rows = conform_to_schema(
        rows.withColumns(dict.fromkeys(ROW_TIMESTAMPS_SCHEMA, load_ts)), table.columns
    )
    target = targets(table)
    target.append(timestamped_rows.join(target.read(), "id", "left_anti"))
    return target.read()


def load_shop(
    spark: SparkSession,
    ids: range,
    seed: int,
    targets: TargetFactory,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the catalog plus one order and one item per id, and return the stored items joined to their orders.

    Items are loaded last so that a database's foreign key constraints are never violated.
    """
    load = partial(load_missing, targets=targets, load_time=load_time)
    _, orders = run_concurrently(
        spark,
        [
            partial(load, make_products(spark), PRODUCTS),
            partial(load, make_orders(spark, ids, seed), ORDERS),
        ],
    )
    items = load(make_order_items(spark, ids, seed), ITEMS)
    order_lines = items.join(
        orders.selectExpr("id AS order_id", "amount", "user_id"), "order_id"
    )
    return order_lines.select(
        "id",
        "order_id",
        "product_id",
        "price",
        "quantity",
        "discount",
        "amount",
        "user_id",
    )


def make_target_factory(spark: SparkSession, base_dir: str) -> TargetFactory:
    return lambda table: Table(spark, f"{base_dir}/{table.name}", table.columns)


def users_generate(
    spark: SparkSession, data_dir: str, *, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Generate and load as many synthetic users as there are users in the snapshot."""
    users = make_users(
        spark, ParquetSource(spark, data_dir).snapshot(USERS).count(), seed
    )
    return load_missing(
        users,
        USERS,
        make_target_factory(spark, output or make_unique_path(spark, "shop")),
    ).drop(*ROW_TIMESTAMPS_SCHEMA)


def shop_dataset_generate(
    spark: SparkSession, data_dir: str, *, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Generate and load a synthetic shop dataset with one order and one item per row of the item snapshot."""
    num_items = ParquetSource(spark, data_dir).snapshot(ITEMS).count()
    return load_shop(
        spark,
        range(1, num_items + 1),
        seed,
        make_target_factory(spark, output or make_unique_path(spark, "shop")),
    )


def _generate_random_rows(
    spark: SparkSession, ids: range, seed: int, *column_names: str
) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, len(ids) // ROWS_PER_TASK
    )
    random_columns = {
        name: draw_uniform_int("id", *RANGES[name], seed=seed, stream=name)
        for name in column_names
    }
    return spark.range(ids.start, ids.stop, ids.step, num_partitions).withColumns(
        random_columns
    )

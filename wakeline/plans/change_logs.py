"""Datasets derived from a snapshot and its change log: a flat feed, retractions, a compacted log and a history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.changelog import (
    to_change_records,
    to_signed_rows,
    to_snapshot_records,
    with_millisecond_times,
)
from wakeline.operators.joins import split_by_keys
from wakeline.operators.ordered import OrderedGroups, lead_value, running_sum
from wakeline.sinks.table import Table
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import (
    ITEMS,
    ROW_TIMESTAMPS_SCHEMA,
    USERS,
    conform_to_schema,
)
from wakeline.sql_fragments import millis_sql, records_sql
from wakeline.storage import make_unique_path

ITEM_FEED_SCHEMA = {
    "id": "string",
    "seq": "bigint",
    "op": "string",
    "order_id": "string",
    "product_id": "string",
    "price": "bigint",
    "discount": "bigint",
    "quantity": "decimal(10,0)",
    **ROW_TIMESTAMPS_SCHEMA,
}
COMPACTED_ITEMS_SCHEMA = {
    "id": "string",
    "op": "string",
    "seq": "bigint",
    **ITEMS.fields,
    "superseded": "bigint",
}


def item_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the item snapshot and deduplicated changes into one flat feed. Deletes carry the before image."""
    source = ParquetSource(spark, data_dir)
    images = source.changes(ITEMS).selectExpr(
        "id", "seq", "op", "IF(op = 'd', old_row, new_row) AS image"
    )
    changes = images.select("id", "seq", "op", "image.*").distinct()
    feed = to_snapshot_records(source.snapshot(ITEMS), ITEMS.fields).unionByName(
        changes
    )
    return with_millisecond_times(conform_to_schema(feed, ITEM_FEED_SCHEMA))


def item_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert item changes to signed rows for aggregation. Skip updates that don't change product, order or price."""
    fields = ["product_id", "order_id", "price"]
    before, after = (
        F.when(
            (F.col("op") != excluded_op) & F.isnotnull(image),
            F.struct(*[f"{image}.{name}" for name in fields]),
        )
        for image, excluded_op in (("old_row", "c"), ("new_row", "d"))
    )
    signed_rows = to_signed_rows(
        ParquetSource(spark, data_dir).changes(ITEMS),
        before,
        after,
        keep=["seq", "op", "id"],
    )
    row_kind = (
        F.when(F.col("op") == "c", "insert")
        .when(F.col("op") == "d", "delete")
        .when(F.col("weight") < 0, "update_before")
        .otherwise("update_after")
    )
    return signed_rows.select(
        "seq", row_kind.alias("row_kind"), "id", "weight", *fields
    ).distinct()


def item_log_compaction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the latest record per item. Deletes are kept as tombstones so a late change can't recreate the item."""
    source = ParquetSource(spark, data_dir)
    log = source.changes(ITEMS)
    changed, unchanged = split_by_keys(
        to_snapshot_records(source.snapshot(ITEMS), ITEMS.fields), log, ["id"]
    )
    records = changed.unionByName(to_change_records(log, ITEMS.fields).distinct())
    latest_records = records.groupBy("id").agg(
        F.max_by(F.struct("op", "seq", *ITEMS.fields), F.struct("seq")).alias("record"),
        (F.count("*") - 1).alias("superseded"),
    )
    table = Table(
        spark,
        f"{output or make_unique_path(spark, 'compaction')}/item_log",
        COMPACTED_ITEMS_SCHEMA,
    )
    unchanged_records = unchanged.withColumn("superseded", F.lit(0))
    return table.replace(
        latest_records.select("id", "record.*", "superseded").unionByName(
            unchanged_records
        )
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of users. Each version is valid from its commit until the user's next change."""
    source = ParquetSource(spark, data_dir)
    fields = ["name", "age", "gender"]
    log = source.changes(USERS)
    changes = to_change_records(log, fields, keep=["commit_ts"]).distinct()
    records = changes.unionByName(
        to_snapshot_records(source.snapshot(USERS), fields), allowMissingColumns=True
    )
    versions = OrderedGroups.of(records, ["id"], ["seq"], sample_from=log).scan(
        version_no=running_sum(F.expr("IF(op = 'd', 0, 1)")),
        valid_to=lead_value("commit_ts"),
    )
    return versions.rows.filter("op != 'd'").select(
        "id",
        F.col("version_no").cast("int"),
        *fields,
        F.col("commit_ts").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


ITEM_CHANGE_FEED_SQL = f"""
    SELECT id, seq, op, order_id, product_id, price, discount, quantity::DECIMAL(10, 0) AS quantity,
           {millis_sql("ctime")} AS ctime, {millis_sql("utime")} AS utime
    FROM (SELECT *, 'r' AS op FROM shop_order_items
          UNION ALL BY NAME
          SELECT DISTINCT id, seq, op, unnest(CASE WHEN op = 'd' THEN old_row ELSE new_row END) FROM item_changes)"""

ITEM_RETRACTIONS_SQL = """
    WITH changes AS (
        SELECT DISTINCT * FROM item_changes
        WHERE op <> 'u' OR old_row IS NULL OR new_row IS NULL
           OR old_row.product_id IS DISTINCT FROM new_row.product_id
           OR old_row.order_id IS DISTINCT FROM new_row.order_id OR old_row.price IS DISTINCT FROM new_row.price)
    SELECT seq, CASE op WHEN 'c' THEN 'insert' ELSE 'update_after' END AS row_kind, id, 1 AS weight,
           new_row.product_id, new_row.order_id, new_row.price
    FROM changes WHERE op <> 'd' AND new_row IS NOT NULL
    UNION ALL
    SELECT seq, CASE op WHEN 'd' THEN 'delete' ELSE 'update_before' END, id, -1,
           old_row.product_id, old_row.order_id, old_row.price
    FROM changes WHERE op <> 'c' AND old_row IS NOT NULL"""

ITEM_LOG_COMPACTION_SQL = f"""
    SELECT id, op, seq, {", ".join(ITEMS.fields)}, count(*) OVER (PARTITION BY id) - 1 AS superseded
    FROM {records_sql(ITEMS)}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1"""

USER_HISTORY_SQL = f"""
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY seq NULLS FIRST))::INT AS version_no, name, age, gender,
           commit_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
    FROM (SELECT *, lead(commit_ts) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS valid_to
          FROM {records_sql(USERS)})
    WHERE op <> 'd'"""

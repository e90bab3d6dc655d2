"""Data quality checks on CDC logs and the resulting table state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import any_of
from wakeline.functions.times import floor_div, micros_between, window_start
from wakeline.operators.changelog import (
    to_change_records,
    to_snapshot_records,
    build_transitions,
)
from wakeline.operators.frequent import find_hot_values
from wakeline.operators.joins import salted_join
from wakeline.operators.ordered import (
    OrderedGroups,
    forward_fill,
    running_min,
    running_sum,
)
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    USERS,
    SourceTable,
)
from wakeline.sql_fragments import current_sql, records_sql, window_sql
from wakeline.storage import materialize

# Relation name -> (child table, foreign key, parent table).
RELATIONS = {
    "order_user": (ORDERS, "user_id", USERS),
    "item_order": (ITEMS, "order_id", ORDERS),
    "item_product": (ITEMS, "product_id", PRODUCTS),
}


def change_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item changes that are inconsistent with the item's previous version, a sign of lost CDC events."""
    source = ParquetSource(spark, data_dir)
    transitions = build_transitions(
        source.snapshot(ITEMS), source.changes(ITEMS), ITEMS.fields, keep=["old_row"]
    )
    row_existed = F.isnotnull("before")
    image_mismatch = any_of(
        F.expr(f"NOT old_row.{name} <=> before.{name}") for name in ITEMS.fields
    )
    finding = (
        F.when(F.col("op") == "c", F.when(row_existed, "insert_exists"))
        .when(~row_existed, "missing_row")
        .when(image_mismatch, "image_mismatch")
    )
    return transitions.select(
        "seq", "id", "op", finding.alias("finding"), "previous_seq"
    ).filter("finding IS NOT NULL")


def change_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, duplicate deliveries, out-of-order changes and lag since commit, per log and arrival hour."""
    source = ParquetSource(spark, data_dir)
    logs = [
        source.changes(table).withColumn("log_name", F.lit(table.log))
        for table in SHOP_TABLES
    ]
    deliveries = reduce(
        DataFrame.unionByName, [log.drop("old_row", "new_row") for log in logs]
    )
    derived_columns = {
        "newest_first": F.bitwise_not("seq"),
        "landed_hour": window_start("landed_ts", 3600),
        "lag_ms": floor_div(micros_between("commit_ts", "landed_ts"), 1000),
    }
    changes = materialize(
        deliveries.groupBy(*deliveries.columns).count().withColumns(derived_columns)
    )

    group_keys = ["log_name", "landed_hour"]
    by_id = OrderedGroups.of(changes, ["log_name", "id"], ["newest_first"]).scan(
        soonest=running_min("landed_ts")
    )
    totals = by_id.rows.groupBy(*group_keys).agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("changes"),
        F.count_if(F.col("op") == "d").alias("deletes"),
        F.count_if(F.col("soonest") < F.col("landed_ts")).alias("overtaken"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    report = totals.join(_compute_median_lags(changes, group_keys), group_keys)
    return report.select(
        *group_keys,
        "deliveries",
        "changes",
        "deletes",
        "overtaken",
        "median_lag_ms",
        "max_lag_ms",
    )


def _compute_median_lags(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the exact lower median lag per group.

    For n rows, a running sum starts at -n and adds 2 per row. The median is the first lag where it is non-negative.
    """
    deltas = changes.select(
        *keys, F.expr("stack(2, lag_ms, 2, CAST(NULL AS bigint), -1) AS (lag_ms, gain)")
    )
    per_lag = deltas.groupBy(*keys, "lag_ms").agg(F.sum("gain").alias("gain"))
    running_sums = OrderedGroups.of(
        per_lag, keys, ["lag_ms"], sample_from=changes
    ).scan(balance=running_sum("gain"))
    return (
        running_sums.rows.filter("balance >= 0")
        .groupBy(*keys)
        .agg(F.min("lag_ms").alias("median_lag_ms"))
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows whose referenced user, order or product is missing, along with the cause."""
    source = ParquetSource(spark, data_dir)
    children = {
        ORDERS: materialize(source.current(ORDERS, ["user_id"])),
        ITEMS: materialize(source.current(ITEMS, ["order_id", "product_id"])),
    }
    orphan_dfs = []
    for relation, (child, foreign_key, parent) in RELATIONS.items():
        refs = children[child].selectExpr(
            f"'{relation}' AS relation", "id AS child_id", f"{foreign_key} AS parent_id"
        )
        orphan_dfs.append(_find_orphans(refs, _get_known_parent_ids(source, parent)))
    return reduce(DataFrame.unionByName, orphan_dfs)


def _get_known_parent_ids(source: ParquetSource, table: SourceTable) -> DataFrame:
    """Return every ``parent_id`` in the table's snapshot or change log, and whether it is currently ``deleted``."""
    records = to_snapshot_records(source.snapshot(table), []).unionByName(
        to_change_records(source.changes(table), [])
    )
    is_deleted = F.expr("coalesce(max(IF(op = 'd', seq, NULL)) = max(seq), false)")
    return records.groupBy(F.col("id").alias("parent_id")).agg(
        is_deleted.alias("deleted")
    )


def _find_orphans(children: DataFrame, parents: DataFrame) -> DataFrame:
    joined = salted_join(
        children,
        parents,
        "parent_id",
        find_hot_values(children, "parent_id"),
        ["child_id"],
        "left",
    )
    cause = (
        F.when(F.isnull("parent_id"), "null_reference")
        .when(F.isnull("deleted"), "unknown")
        .when(F.col("deleted"), "deleted")
    )
    return joined.select(*children.columns, cause.alias("cause")).filter(
        "cause IS NOT NULL"
    )


def item_list_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each inserted item's price with its product's list price as of that log position.

    Sales and product versions are unioned into one timeline per product to avoid joining each sale to every version.
    """
    source = ParquetSource(spark, data_dir)
    inserts = source.changes(ITEMS).filter("op = 'c'")
    sales = inserts.selectExpr(
        "seq",
        "id AS item_id",
        "new_row.product_id",
        "new_row.price",
        "false AS is_version",
    )
    products = to_snapshot_records(source.snapshot(PRODUCTS), ["price"]).unionByName(
        to_change_records(source.changes(PRODUCTS), ["price"]).distinct()
    )
    versions = products.selectExpr(
        "seq", "id AS product_id", "struct(op, price) AS version", "true AS is_version"
    )
    timeline = OrderedGroups.of(
        sales.distinct().unionByName(versions, allowMissingColumns=True),
        ["product_id"],
        ["seq", "is_version"],
        sample_from=sales.unionByName(versions, allowMissingColumns=True),
    )
    priced_sales = timeline.scan(listed=forward_fill("version")).rows.filter(
        "NOT is_version"
    )
    verdict = """
        CASE WHEN listed IS NULL OR listed.op = 'd' THEN 'no_product'
             WHEN price IS NULL OR listed.price IS NULL THEN 'no_price'
             WHEN price = listed.price THEN 'equal'
             WHEN price < listed.price THEN 'below'
             ELSE 'above' END AS verdict"""
    return priced_sales.selectExpr(
        "seq", "item_id", "product_id", "price", "listed.price AS list_price", verdict
    )


CHANGE_CHAIN_AUDIT_SQL = f"""
    WITH chain AS (
        SELECT seq, lag(r) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS earlier FROM {records_sql(ITEMS)} r)
    SELECT DISTINCT seq, id, op,
           CASE WHEN coalesce(earlier.op, 'd') = 'd' THEN CASE WHEN op <> 'c' THEN 'missing_row' END
                WHEN op = 'c' THEN 'insert_exists'
                WHEN {" OR ".join(f"old_row.{name} IS DISTINCT FROM earlier.{name}" for name in ITEMS.fields)}
                THEN 'image_mismatch' END AS finding,
           earlier.seq AS previous_seq
    FROM item_changes JOIN chain USING (seq) WHERE finding IS NOT NULL"""

_ALL_LOGS_SQL = " UNION ALL ".join(
    f"SELECT '{table.log}' AS log_name, seq, op, id, commit_ts, landed_ts FROM {table.log}"
    for table in SHOP_TABLES
)

CHANGE_LAG_REPORT_SQL = f"""
    WITH changes AS (SELECT *, count(*) AS copies FROM ({_ALL_LOGS_SQL}) GROUP BY ALL),
    judged AS (
        SELECT *, floor((epoch_us(landed_ts) - epoch_us(commit_ts)) / 1000)::BIGINT AS lag_ms,
               EXISTS (FROM changes n WHERE n.log_name = c.log_name AND n.id = c.id
                                        AND n.seq > c.seq AND n.landed_ts < c.landed_ts) AS is_overtaken
        FROM changes c)
    SELECT log_name, {window_sql("landed_ts", 3600)} AS landed_hour, sum(copies)::BIGINT AS deliveries,
           count(*) AS changes, count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (is_overtaken) AS overtaken,
           list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS median_lag_ms, max(lag_ms) AS max_lag_ms
    FROM judged GROUP BY 1, 2"""

ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, id AS child_id, {key} AS parent_id,
           CASE WHEN {key} IS NULL THEN 'null_reference'
                WHEN {key} IN (SELECT id FROM {records_sql(parent)}) THEN 'deleted' ELSE 'unknown' END AS cause
    FROM {current_sql(child)} c WHERE NOT EXISTS (FROM {current_sql(parent)} p WHERE p.id = c.{key})"""
    for relation, (child, key, parent) in RELATIONS.items()
)

ITEM_LIST_PRICE_CHECK_SQL = f"""
    SELECT i.seq, i.id AS item_id, i.product_id, i.price, p.price AS list_price,
           CASE WHEN coalesce(p.op, 'd') = 'd' THEN 'no_product'
                WHEN i.price = p.price THEN 'equal' WHEN i.price < p.price THEN 'below'
                WHEN i.price > p.price THEN 'above' ELSE 'no_price' END AS verdict
    FROM {records_sql(ITEMS)} i
    LEFT JOIN {records_sql(PRODUCTS)} p ON p.id = i.product_id AND coalesce(p.seq < i.seq, true)
    WHERE i.op = 'c'
    QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY p.seq DESC NULLS LAST) = 1"""

"""Snapshot export and bulk loading for the shop tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import time_literal
from wakeline.operators.changelog import with_millisecond_times
from wakeline.operators.constraints import check_constraints
from wakeline.session import run_concurrently
from wakeline.sinks.table import LoadTarget, Table
from wakeline.sources.base import Source
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    ROW_TIMESTAMPS_SCHEMA,
    SHOP_TABLES,
    SourceTable,
)
from wakeline.sql_fragments import millis_sql
from wakeline.storage import materialize, make_unique_path

SNAPSHOT_TIME = datetime(2025, 3, 1)


def export_snapshots(source: Source, output: str) -> DataFrame:
    """Overwrite the exported shop table snapshots and return a manifest by table and creation month."""
    spark = source.spark
    snapshots = {table: source.snapshot(table) for table in SHOP_TABLES}

    def export_table(table: SourceTable) -> DataFrame:
        target = Table(
            spark, f"{output}/{table.name}", {**table.columns, "op": "string"}
        )
        written_df = target.replace(
            with_millisecond_times(snapshots[table]).withColumn("op", F.lit("r"))
        )
        return written_df.select(
            F.lit(table.name).alias("table_name"), "id", "ctime", "utime"
        )

    exported_df = reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(export_table, table) for table in SHOP_TABLES]
        ),
    )
    return exported_df.groupBy(
        "table_name", F.trunc(F.col("ctime").cast("date"), "month").alias("ctime_month")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.max("utime").alias("last_utime"),
    )


def snapshot_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the four snapshots and return a manifest for validating the export against the source."""
    return export_snapshots(
        ParquetSource(spark, data_dir), output or make_unique_path(spark, "snapshots")
    )


def bulk_load(
    upload_df: DataFrame,
    table: SourceTable,
    target: LoadTarget,
    parent_dfs: Mapping[str, DataFrame],
    load_time: datetime,
    quarantine_path: str,
) -> DataFrame:
    """Append rows that pass the table's constraints, quarantine the rest, and return each row's outcome.

    Null timestamps default to ``load_time``. Existing ids are skipped, so rerunning an interrupted load completes it.
    """
    checked_df = check_constraints(upload_df, table, target.read(), parent_dfs)
    is_loaded = F.col("outcome") == "loaded"
    timestamp_exprs = {
        name: F.coalesce(name, F.when(is_loaded, time_literal(load_time)))
        for name in ROW_TIMESTAMPS_SCHEMA
    }
    outcomes_df = materialize(checked_df.withColumns(timestamp_exprs))
    quarantine_table = Table(
        upload_df.sparkSession,
        quarantine_path,
        {"line_no": "bigint", **table.columns, "outcome": "string"},
    )
    quarantine_table.replace(outcomes_df.filter(~is_loaded))
    target.append(outcomes_df.filter(is_loaded).select(*table.columns))
    return outcomes_df.select(
        "line_no",
        "id",
        "outcome",
        *[F.when(is_loaded, F.col(name)).alias(name) for name in ROW_TIMESTAMPS_SCHEMA],
    )


def order_items_bulk_load(
    spark: SparkSession,
    data_dir: str,
    *,
    upload: str = "item_uploads",
    upload_dir: str | None = None,
    load_time: datetime = SNAPSHOT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Load ``<upload_dir>/<upload>.parquet`` into ``<output>/order_items`` and return each row's outcome.

    If the target table does not exist, it is initialized from the snapshot. ``upload_dir`` defaults to ``data_dir``.
    """
    source = ParquetSource(spark, data_dir)
    upload_df = ParquetSource(spark, upload_dir or data_dir).table(
        upload, {"line_no": "bigint", **ITEMS.columns}
    )
    output = output or make_unique_path(spark, "load")
    target = Table(spark, f"{output}/{ITEMS.name}", ITEMS.columns)
    if not target.exists():
        target.replace(source.snapshot(ITEMS))
    parent_dfs = {
        "order_id": source.snapshot(ORDERS),
        "product_id": source.snapshot(PRODUCTS),
    }
    return bulk_load(
        upload_df, ITEMS, target, parent_dfs, load_time, f"{output}/quarantine/{upload}"
    )


SNAPSHOT_EXPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, date_trunc('month', ctime)::DATE AS ctime_month, count(*) AS row_count,
           min(id) AS min_id, max(id) AS max_id, {millis_sql("max(utime)")} AS last_utime
    FROM {table.snapshot} GROUP BY 2""" for table in SHOP_TABLES)

ORDER_ITEMS_BULK_LOAD_SQL = f"""
    WITH checked AS (
        SELECT *, CASE WHEN {" OR ".join(f"{name} IS NULL" for name in ITEMS.required)}
                            OR greatest(length(id), length(product_id), length(order_id)) > 40 THEN 'invalid'
                       WHEN order_id NOT IN (SELECT id FROM shop_orders)
                            OR product_id NOT IN (SELECT id FROM shop_products) THEN 'orphan'
                       WHEN id IN (SELECT id FROM shop_order_items) THEN 'duplicate' END AS fault
        FROM item_uploads),
    judged AS (
        SELECT *, coalesce(fault, CASE WHEN line_no = min(line_no) OVER (PARTITION BY id, fault)
                                       THEN 'loaded' ELSE 'duplicate' END) AS outcome
        FROM checked)
    SELECT line_no, id, outcome,
           CASE WHEN outcome = 'loaded' THEN coalesce(ctime, TIMESTAMP '{SNAPSHOT_TIME}') END AS ctime,
           CASE WHEN outcome = 'loaded' THEN coalesce(utime, TIMESTAMP '{SNAPSHOT_TIME}') END AS utime
    FROM judged"""

"""Reconciliation of a chunked table scan, taken during concurrent writes, with the changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.changelog import to_change_records
from wakeline.operators.ordered import OrderedGroups, forward_fill
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import ITEMS, SourceTable
from wakeline.storage import materialize

CHUNK_SCHEMA = {
    "chunk_no": "bigint",
    "from_id": "string",
    "low_seq": "bigint",
    "high_seq": "bigint",
}


def reconcile_scan(
    chunks_df: DataFrame,
    scan_rows_df: DataFrame,
    changelog_df: DataFrame,
    table: SourceTable,
) -> DataFrame:
    """Return the current rows, each with its ``chunk_no`` and ``origin`` (``scan``, ``replay`` or ``stream``).

    A chunk covers the ids from its ``from_id`` up to the next chunk's, and was read between the log positions
    ``low_seq`` and ``high_seq``. Its rows already reflect all changes up to ``low_seq``, including uncaptured ones, so
    those changes are ignored. An id's latest change after ``low_seq`` takes precedence, with origin ``replay`` if it
    occurred during the chunk's scan and ``stream`` otherwise. If there is no such change, the scanned row with the
    highest ``read_no`` is used, and ids missing from the scan are omitted.
    """
    fields = list(table.fields)
    scanned_df = scan_rows_df.select("id", F.struct("read_no", *fields).alias("read"))
    changes_df = to_change_records(changelog_df, fields).select(
        "id", F.struct("seq", "op", *fields).alias("change")
    )
    combined_df = scanned_df.unionByName(changes_df, allowMissingColumns=True)
    latest_df = combined_df.groupBy("id").agg(
        F.max("read").alias("read"), F.max("change").alias("change")
    )

    # As-of join: sort chunk starts together with ids and forward-fill the chunk, so neither side needs to be small.
    chunk_starts_df = chunks_df.select(
        F.col("from_id").alias("id"),
        F.struct("chunk_no", "low_seq", "high_seq").alias("start"),
    )
    starts_and_ids_df = chunk_starts_df.unionByName(
        latest_df, allowMissingColumns=True
    ).selectExpr("*", "start IS NULL AS is_id", "0 AS scan")
    with_chunk_df = (
        OrderedGroups.of(materialize(starts_and_ids_df), ["scan"], ["id", "is_id"])
        .scan(chunk=forward_fill("start"))
        .rows
    )
    seq, chunk = F.col("change.seq"), F.col("chunk")
    origin = (
        F.when(seq > chunk["high_seq"], "stream")
        .when(seq > chunk["low_seq"], "replay")
        .otherwise("scan")
    )
    field_exprs = [
        F.expr(f"IF(origin = 'scan', read.{name}, change.{name})").alias(name)
        for name in fields
    ]
    reconciled_df = with_chunk_df.withColumn("origin", origin).filter(
        "IF(origin = 'scan', read IS NOT NULL, change.op != 'd')"
    )
    return reconciled_df.select("id", *field_exprs, "chunk.chunk_no", "origin")


def item_scan_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current order items and their origin by reconciling a lock-free chunked scan with the changelog."""
    source = ParquetSource(spark, data_dir)
    scan_rows_df = source.table(
        "item_scan_rows", {"read_no": "bigint", **ITEMS.columns}
    )
    return reconcile_scan(
        source.table("item_scan_chunks", CHUNK_SCHEMA),
        scan_rows_df,
        source.changes(ITEMS),
        ITEMS,
    )


_RECONCILED_FIELDS_SQL = ", ".join(
    f"if(origin = 'scan', {name}, new_row.{name}) AS {name}" for name in ITEMS.fields
)

ITEM_SCAN_SETTLEMENT_SQL = f"""
    WITH ids AS (
        FROM (FROM item_scan_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY read_no DESC) = 1)
        FULL JOIN (FROM item_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) USING (id)),
    placed AS (
        SELECT *, CASE WHEN seq > high_seq THEN 'stream' WHEN seq > low_seq THEN 'replay' ELSE 'scan' END AS origin
        FROM ids ASOF JOIN item_scan_chunks ON id >= from_id)
    SELECT id, {_RECONCILED_FIELDS_SQL}, chunk_no, origin
    FROM placed WHERE if(origin = 'scan', read_no IS NOT NULL, op <> 'd')"""

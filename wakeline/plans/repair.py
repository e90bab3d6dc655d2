"""Reconciliation of an out-of-sync index with its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import concat_matching_names
from wakeline.operators.changelog import get_latest_records, with_millisecond_times
from wakeline.sinks.index import DocumentIndex
from wakeline.sinks.indexes import ITEMS_MIRROR, USERS_MIRROR
from wakeline.sources.parquet import ParquetSource
from wakeline.storage import materialize


def repair_index(
    index: DocumentIndex, snapshot_df: DataFrame, changelog_df: DataFrame
) -> DataFrame:
    """Upsert missing and outdated documents in a mirror index, delete extra ones, and return the discrepancies.

    ``differing`` lists the mismatched fields of an outdated document. The mirror job must be stopped during the repair.
    """
    fields = [name for name in index.fields if name != "id"]
    source_df = with_millisecond_times(
        get_latest_records(snapshot_df, changelog_df, fields)
    )
    indexed_df = index.read_ranked().select(
        "id", F.struct("seq", *fields).alias("indexed")
    )
    comparison_df = source_df.join(indexed_df, "id", "full").withColumns(
        {
            "deleted": F.expr("op IS NULL OR op = 'd'"),
            "differing": concat_matching_names(
                {name: F.expr(f"NOT {name} <=> indexed.{name}") for name in fields}
            ),
        }
    )
    finding_expr = """
        CASE WHEN indexed IS NULL THEN IF(deleted, NULL, 'missing')
             WHEN deleted THEN 'extra'
             WHEN differing != '' THEN 'outdated' END AS finding"""
    # Use a seq at least as high as the indexed document's, so the repair overwrites even a corrupt document.
    findings_df = comparison_df.selectExpr(
        "id",
        "greatest(seq, indexed.seq) AS seq",
        *fields,
        "deleted",
        "differing",
        finding_expr,
    )
    repairs_df = materialize(findings_df.filter("finding IS NOT NULL"))
    index.write(repairs_df)
    return repairs_df.selectExpr(
        "id",
        "finding",
        "IF(deleted, 'delete', 'upsert') AS action",
        "IF(finding = 'outdated', differing, NULL) AS differing",
    )


def repair_mirror(
    spark: SparkSession, data_dir: str, *, output: str, table: str = "order_items"
) -> DataFrame:
    """Repair the ``users`` or ``order_items`` index in ``output`` using the table's snapshot and changelog."""
    mirrors = {mirror.table.name: mirror for mirror in (USERS_MIRROR, ITEMS_MIRROR)}
    if table not in mirrors:
        raise ValueError(f"no index mirrors {table!r}; use one of {', '.join(mirrors)}")
    mirror = mirrors[table]
    source = ParquetSource(spark, data_dir)
    return repair_index(
        mirror.index(spark, output),
        source.snapshot(mirror.table),
        source.changes(mirror.table),
    )

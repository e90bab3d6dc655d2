"""Test reconciliation of a chunked table scan with concurrent changes."""

from __future__ import annotations

from tests.odd_shop import make_change_event
from tests.support import assert_matches_sql, create_df, collect_sorted_tuples
from wakeline.plans.scans import (
    CHUNK_SCHEMA,
    ITEM_SCAN_SETTLEMENT_SQL,
    item_scan_settlement,
    reconcile_scan,
)
from wakeline.sources.schemas import ITEMS, to_ddl


def test_scan_reconciliation_matches_reference_sql(spark, data_dir):
    assert (
        assert_matches_sql(
            item_scan_settlement(spark, data_dir), data_dir, ITEM_SCAN_SETTLEMENT_SQL
        )
        > 0
    )


def test_reconciles_each_id_using_its_chunk_watermarks(spark, as_if_large):
    chunks_df = create_df(
        spark, [(1, "", 10, 20), (2, "m", 30, 30), (3, "z", 0, 0)], to_ddl(CHUNK_SCHEMA)
    )
    prices = [("a", 1), ("a", 2), ("b", 1), ("c", 1), ("m", 1)]
    rows = [
        {"read_no": read_no, "id": key, "price": price}
        for read_no, (key, price) in enumerate(prices)
    ]
    change_log = [
        make_change_event(10, "u", "a", price=9),
        make_change_event(20, "u", "b", price=9),
        make_change_event(11, "d", "c"),
        make_change_event(9, "c", "deleted unseen", price=9),
        make_change_event(30, "d", "m"),
        make_change_event(31, "c", "n", price=9),
    ]
    scan_df = create_df(spark, rows, to_ddl({"read_no": "bigint", **ITEMS.columns}))
    reconciled_df = reconcile_scan(
        chunks_df,
        scan_df,
        create_df(spark, change_log * 2, to_ddl(ITEMS.log_columns)),
        ITEMS,
    )
    assert collect_sorted_tuples(
        reconciled_df, "id", "price", "chunk_no", "origin"
    ) == [
        ("a", 2, 1, "scan"),
        ("b", 9, 1, "replay"),
        ("m", 1, 2, "scan"),
        ("n", 9, 2, "stream"),
    ]

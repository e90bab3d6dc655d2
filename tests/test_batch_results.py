"""Check that each deterministic batch job matches its reference SQL."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from tests.odd_shop import make_tables, make_topic_messages, write_tables
from tests.support import assert_matches_sql, sort_rows, collect_sorted_tuples
from wakeline.catalog import BATCH_JOBS
from wakeline.operators import replay
from wakeline.plans import (
    audits,
    change_logs,
    counters,
    decoding,
    delivery,
    documents,
    drift,
    loading,
    merging,
    profiles,
    repair,
    resources,
    revisions,
    sales,
    topics,
    windows,
)
from wakeline.sources.schemas import COUNTER_TOPIC, ITEMS, ORDERS

REFERENCE_SQL = {
    sales.user_spend_backfill: sales.USER_SPEND_BACKFILL_SQL,
    sales.product_sales_backfill: sales.PRODUCT_SALES_BACKFILL_SQL,
    sales.user_spend_salted_partials: sales.USER_SPEND_SALTED_PARTIALS_SQL,
    sales.product_sales_as_of: sales.PRODUCT_SALES_AS_OF_SQL,
    sales.product_sales_cross: sales.PRODUCT_SALES_CROSS_SQL,
    profiles.user_profiles: profiles.USER_PROFILES_SQL,
    profiles.product_catalog_sales: profiles.PRODUCT_CATALOG_SALES_SQL,
    revisions.order_lines_daily_delta: revisions.ORDER_LINES_DAILY_DELTA_SQL,
    revisions.user_spend_daily_changes: revisions.USER_SPEND_DAILY_CHANGES_SQL,
    revisions.product_sales_revisions: revisions.PRODUCT_SALES_REVISIONS_SQL,
    change_logs.item_change_feed: change_logs.ITEM_CHANGE_FEED_SQL,
    change_logs.item_retractions: change_logs.ITEM_RETRACTIONS_SQL,
    change_logs.item_log_compaction: change_logs.ITEM_LOG_COMPACTION_SQL,
    change_logs.user_history: change_logs.USER_HISTORY_SQL,
    audits.change_chain_audit: audits.CHANGE_CHAIN_AUDIT_SQL,
    audits.change_lag_report: audits.CHANGE_LAG_REPORT_SQL,
    audits.orphan_rows: audits.ORPHAN_ROWS_SQL,
    audits.item_list_price_check: audits.ITEM_LIST_PRICE_CHECK_SQL,
    drift.change_schema_drift: drift.CHANGE_SCHEMA_DRIFT_SQL,
    drift.update_column_profile: drift.UPDATE_COLUMN_PROFILE_SQL,
    loading.snapshot_export: loading.SNAPSHOT_EXPORT_SQL,
    loading.order_items_bulk_load: loading.ORDER_ITEMS_BULK_LOAD_SQL,
    merging.orders_daily_merge: merging.ORDERS_DAILY_MERGE_SQL,
    documents.document_ids: documents.DOCUMENT_IDS_SQL,
    documents.user_documents: documents.USER_DOCUMENTS_SQL,
    documents.upsert_actions: documents.UPSERT_ACTIONS_SQL,
    delivery.bulk_retry: delivery.BULK_RETRY_SQL,
    decoding.json_lenient_decode: decoding.JSON_LENIENT_DECODE_SQL,
    decoding.json_strict_check: decoding.JSON_STRICT_CHECK_SQL,
    decoding.json_timestamp_decode: decoding.JSON_TIMESTAMP_DECODE_SQL,
    decoding.json_schemaless_decode: decoding.JSON_SCHEMALESS_DECODE_SQL,
    decoding.json_field_profile: decoding.JSON_FIELD_PROFILE_SQL,
    topics.topic_offset_audit: topics.TOPIC_OFFSET_AUDIT_SQL,
    topics.late_message_report: topics.LATE_MESSAGE_REPORT_SQL,
    windows.window_delta: windows.WINDOW_DELTA_SQL,
    windows.zero_steps: windows.ZERO_STEPS_SQL,
    windows.window_fold_backfill: windows.WINDOW_FOLD_BACKFILL_SQL,
    windows.metric_rollups: windows.METRIC_ROLLUPS_SQL,
    counters.counter_increase: counters.COUNTER_INCREASE_SQL,
    counters.stalled_counters: counters.STALLED_COUNTERS_SQL,
    counters.counter_trend_fit: counters.COUNTER_TREND_FIT_SQL,
    resources.resource_roots: resources.RESOURCE_ROOTS_SQL,
    resources.resource_subtree_totals: resources.RESOURCE_SUBTREE_TOTALS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_result_matches_reference_sql(spark, data_dir, job, capsys):
    result_df = job(spark, data_dir)
    assert assert_matches_sql(result_df, data_dir, REFERENCE_SQL[job]) > 0
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


def test_revisions_match_sequential_replay(spark, odd_dir, as_if_large, monkeypatch):
    monkeypatch.setattr(replay, "SWITCHES_PER_BLOCK", 2)
    tables = make_tables()
    rows = {
        table: {row["id"]: row for row in tables[table.snapshot]}
        for table in (ORDERS, ITEMS)
    }

    def count_sales_by_product() -> Counter:
        return Counter(
            item.get("product_id")
            for item in rows[ITEMS].values()
            if item.get("order_id") in rows[ORDERS]
        )

    changes_by_seq = defaultdict(dict)
    for table in rows:
        for change in tables[table.log]:
            changes_by_seq[change["seq"]][table] = change
    expected, after = [], count_sales_by_product()
    for seq in sorted(changes_by_seq):
        for table, change in changes_by_seq[seq].items():
            rows[table][change["id"]] = change["new_row"] or {}
            if change["op"] == "d":
                del rows[table][change["id"]]
        before, after = after, count_sales_by_product()
        changed_products = [
            product
            for product in {*before, *after}
            if before[product] != after[product]
        ]
        expected += [
            (seq, product, after[product] - before[product], after[product])
            for product in changed_products
        ]
    assert collect_sorted_tuples(
        revisions.product_sales_revisions(spark, odd_dir)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("values", "folded"),
    [
        ([10, 15, 22, 30], 13),
        ([-1, 2**31 - 1], 2**31),
        ([2**63 - 1] * 5, 2**63 - 1),
        ([-1, 2**63 - 1], None),
    ],
)
def test_window_fold_is_exact_in_64_bits_and_raises_on_overflow(
    spark, tmp_path, values, folded
):
    data_dir = write_tables(
        tmp_path,
        {COUNTER_TOPIC: make_topic_messages({"value": value} for value in values)},
    )
    if folded is None:
        with pytest.raises(PySparkException, match="OVERFLOW"):
            windows.window_fold_backfill(spark, data_dir)
    else:
        assert collect_sorted_tuples(
            windows.window_fold_backfill(spark, data_dir), "value"
        ) == [(folded,)]


def test_offset_audit_finds_gaps_within_and_across_bitmap_words(spark, tmp_path):
    offsets = [-2, 0, 0, 1, 63, 64, 127, 2**40]
    messages = [
        {**message, "msg_offset": offset}
        for offset in offsets
        for message in make_topic_messages([None])
    ]
    audit_df = topics.topic_offset_audit(
        spark, write_tables(tmp_path, {COUNTER_TOPIC: messages})
    )
    assert collect_sorted_tuples(audit_df) == [
        (COUNTER_TOPIC, 0, -2, 2**40 + 1, 7, 1, 2**40 - 4, 4, 2**40 - 128)
    ]


def test_salting_preserves_counts(spark, odd_dir):
    assert_matches_sql(
        sales.product_sales_backfill(spark, odd_dir, salts=4),
        odd_dir,
        sales.PRODUCT_SALES_BACKFILL_SQL,
    )


def test_scans_prune_unused_columns(spark, odd_dir, capsys):
    sales.product_sales_as_of(spark, odd_dir).explain("formatted")
    schemas = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert schemas and not any(
        name in line
        for line in schemas
        for name in ("old_row", "price", "user_id", "utime")
    )


@pytest.mark.parametrize(
    "job", [job for job in BATCH_JOBS if job is not repair.repair_mirror]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

"""Test shuffle and write volumes when building and reading nested order documents."""

from __future__ import annotations

from tests.odd_shop import make_change_event, write_tables
from tests.support import (
    assert_matches_sql,
    count_rows_shuffled_and_written,
    count_rows_read,
    collect_sorted_tuples,
)
from tests.test_sync_at_scale import NO_BROADCAST_CONF
from tests.test_views_at_scale import create_job, make_large_shop_tables
from wakeline.session import configured
from wakeline.sources.schemas import USERS
from wakeline.streaming.orders import ORDER_DOCUMENTS_SQL, OrderDocuments

ITEMS, ORDERS = 9000, 3000


def make_shop_tables() -> dict[str, list[dict]]:
    return {
        **make_large_shop_tables(ITEMS, lambda item: item // 3),
        "shop_users": [{"id": "u1", "name": "one"}],
        "order_changes": [
            make_change_event(
                n, "u" if n % 3 else "d", f"o{2 * n}", user_id="u1", amount=n
            )
            for n in range(2000)
        ],
        "user_changes": [make_change_event(2000, "u", "u1", name="renamed")],
        "item_changes": [
            make_change_event(2001, "u", "i7", order_id="o5", product_id="p1", price=1)
        ],
    }


def test_snapshots_are_shuffled_only_for_nesting(spark, tmp_path):
    write_tables(tmp_path, make_shop_tables())
    job = create_job(spark, tmp_path, OrderDocuments)
    min_rows = 2 * ITEMS + 3 * ORDERS
    assert (
        min_rows
        <= count_rows_shuffled_and_written(spark, job.prepare)
        < min_rows + ITEMS
    )
    assert_matches_sql(job.catch_up(), tmp_path, ORDER_DOCUMENTS_SQL)


def test_reads_updated_documents_without_aggregating_index(spark, tmp_path):
    write_tables(tmp_path, make_shop_tables())
    with configured(spark, NO_BROADCAST_CONF):
        result_df = create_job(spark, tmp_path, OrderDocuments).catch_up()
        assert_matches_sql(result_df, tmp_path, ORDER_DOCUMENTS_SQL)
    assert "Aggregate" not in result_df._jdf.queryExecution().optimizedPlan().toString()


def test_order_lookup_for_renamed_users_uses_single_scan_and_skew_join(spark, tmp_path):
    job = create_job(spark, tmp_path, OrderDocuments)
    order_count = 40_000
    orders_df = spark.range(0, order_count, 1, 8).selectExpr(
        "md5(string(id)) AS id", "IF(id % 4 = 0, id, 0) AS user_id"
    )
    job.orders_by_user.append_netted(orders_df.selectExpr("*", "1 AS weight"))
    deltas = {
        table: tracked_table.read() for table, tracked_table in job.tracked.items()
    }
    deltas[USERS] = job.tracked[USERS].load(
        spark.range(1000).selectExpr("id", "1 AS seq", "'u' AS op", "'x' AS name")
    )
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }

    def check_affected_orders() -> None:
        affected_df = job._touched_orders(deltas, "next")
        assert len(affected_df.collect()) == 30_250
        assert (
            "skew=true" in affected_df._jdf.queryExecution().executedPlan().toString()
        )

    with configured(spark, {**NO_BROADCAST_CONF, **skew_join_conf}):
        assert count_rows_read(spark, check_affected_orders) < 1.2 * order_count


def test_user_rename_respects_reassigned_and_deleted_orders(spark, tmp_path):
    user_by_order = {"kept": "a", "moved": "a", "gone": "a", "unowned": None}
    snapshots = {
        "shop_users": [{"id": "a", "name": "first"}],
        "shop_orders": [
            {"id": key, "user_id": user} for key, user in user_by_order.items()
        ],
        "shop_order_items": [],
    }
    order_changes = [
        make_change_event(1, "u", "moved", user_id="b"),
        make_change_event(2, "d", "gone"),
        make_change_event(3, "c", "new", user_id="a"),
    ]
    write_tables(
        tmp_path,
        {
            **snapshots,
            "order_changes": order_changes * 2,
            "user_changes": [make_change_event(4, "c", "b", name="b")],
        },
    )
    job = create_job(spark, tmp_path, OrderDocuments)
    job.catch_up()
    user_changes = [
        make_change_event(5, "u", "a", name="second"),
        make_change_event(6, "c", None, name="nobody"),
    ]
    write_tables(tmp_path, {"user_changes": user_changes * 2}, part=1)
    user_names = dict(collect_sorted_tuples(job.catch_up(), "id", "user_name"))
    assert user_names == {
        "kept": "second",
        "moved": "b",
        "new": "second",
        "unowned": None,
    }

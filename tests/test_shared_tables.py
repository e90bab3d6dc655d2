"""Test that both search sync aggregates share state tables and lookups for orders and order items."""

from __future__ import annotations

from tests.odd_shop import make_change_event, write_tables
from tests.support import (
    assert_matches_sql,
    create_df,
    count_rows_read,
    collect_sorted_tuples,
)
from tests.test_sync_at_scale import NO_BROADCAST_CONF
from tests.test_views_at_scale import create_job, make_large_shop_tables
from wakeline.session import configured
from wakeline.sinks.tracked import TrackedTable
from wakeline.sources.schemas import ORDERS
from wakeline.streaming.search_sync import SHOP_DOCUMENTS_SQL, ShopSearchSync


def make_shop_tables(item_count: int) -> dict[str, list[dict]]:
    return {
        **make_large_shop_tables(item_count, lambda item: item // 3),
        "shop_users": [{"id": "u1", "name": "one"}],
        "user_changes": [make_change_event(1, "u", "u1", name="renamed")],
        "item_changes": [
            make_change_event(
                n, "u", f"i{100 * n}", order_id=f"o{n}", product_id="p1", price=1
            )
            for n in range(300)
        ],
        "order_changes": [make_change_event(n, "d", f"o{33 * n}") for n in range(300)],
    }


def test_items_and_orders_are_read_once_for_both_aggregates(spark, tmp_path):
    item_count, order_count = 30_000, 10_000
    write_tables(tmp_path, make_shop_tables(item_count))
    job = create_job(spark, tmp_path, ShopSearchSync)
    with configured(spark, NO_BROADCAST_CONF):
        initial_rows_read = count_rows_read(spark, job._prepare_once)
        streaming_rows_read = count_rows_read(
            spark, lambda: job._start(availableNow=True).awaitTermination()
        )
    assert (
        initial_rows_read < 7 * item_count + 3 * order_count
        and streaming_rows_read < 4 * item_count + 5 * order_count
    )
    assert_matches_sql(job.result(), tmp_path, SHOP_DOCUMENTS_SQL)


def test_each_aggregate_resolves_duplicate_ids_by_its_own_columns(spark, tmp_path):
    # Synthetic rows that violate the table's primary key.
    duplicates = [
        {"id": "i", "order_id": "o", "product_id": key, "price": price}
        for key, price in [("a", 9), ("b", 2)]
    ]
    tables = {
        "shop_users": [],
        "shop_orders": [{"id": "o", "user_id": "u"}],
        "shop_order_items": duplicates,
        "item_changes": [
            make_change_event(1, "d", "i"),
            make_change_event(2, "c", None, order_id="o", price=100),
        ]
        * 2,
        "order_changes": [make_change_event(3, "u", "o", user_id=None)],
    }
    write_tables(tmp_path, tables)
    job = create_job(spark, tmp_path, ShopSearchSync)
    job.catch_up()
    assert [collect_sorted_tuples(view.result()) for view in job.views] == [
        [(None, 102)],
        [("a", 1), (None, 1)],
    ]


def test_aggregates_resume_from_unshared_state_tables(spark, tmp_path):
    write_tables(tmp_path, make_shop_tables(30))
    unshared_job = create_job(spark, tmp_path, ShopSearchSync)
    unshared_job.trackers = [
        type(view)(
            view.source, view.output, view.checkpoint, index_name=view.index_name
        )
        for view in unshared_job.views
    ]
    unshared_job._prepare_once()
    assert_matches_sql(
        create_job(spark, tmp_path, ShopSearchSync).catch_up(),
        tmp_path,
        SHOP_DOCUMENTS_SQL,
    )


def test_null_and_empty_ids_are_tracked_separately(spark, output):
    def make_changes_df(*rows):
        return create_df(
            spark, rows, "id string, seq bigint, op string, user_id string"
        )

    orders = TrackedTable(spark, output, ORDERS, ["user_id"])
    orders.load(
        make_changes_df(
            (None, None, "r", "a"), ("", None, "r", "b"), ("late", 5, "u", "c")
        )
    )
    with configured(spark, NO_BROADCAST_CONF):
        deltas_df = orders.apply(
            make_changes_df(
                (None, 1, "u", "d"), ("", 2, None, "e"), ("late", 3, "d", None)
            ),
            "first",
        )
        assert set(collect_sorted_tuples(deltas_df)) == {
            (None, "a", -1),
            (None, "d", 1),
            ("", "b", -1),
        }
        assert collect_sorted_tuples(orders.apply(make_changes_df(), "second")) == []

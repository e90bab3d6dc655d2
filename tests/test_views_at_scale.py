"""Test incremental views at scale: state reads per batch, skewed orders and sum overflow."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.odd_shop import (
    MIDNIGHT,
    make_change_event,
    make_topic_messages,
    write_tables,
)
from tests.support import assert_matches_sql, count_rows_read, collect_sorted_tuples
from wakeline.plans import profiles, revisions, sales
from wakeline.session import configured
from wakeline.sources.parquet import ParquetSource
from wakeline.streaming import orders, totals
from wakeline.streaming.presence import REPORTING_SESSIONS_SQL, ReportingSessions


def create_job(spark, data_dir: Path, job_type):
    return job_type(
        ParquetSource(spark, str(data_dir)),
        str(data_dir / "output"),
        str(data_dir / "checkpoints"),
    )


def make_large_shop_tables(item_count: int, get_order_index) -> dict[str, list[dict]]:
    return {
        "shop_orders": [
            {"id": f"o{n}", "user_id": f"u{n // 2}"} for n in range(item_count // 3)
        ],
        "shop_order_items": [
            {
                "id": f"i{n}",
                "order_id": f"o{get_order_index(n)}",
                "product_id": f"p{n % 50}",
                "price": n,
            }
            for n in range(item_count)
        ],
    }


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (totals.UserSpend, totals.USER_SPEND_SQL),
        (totals.ProductSales, totals.PRODUCT_SALES_SQL),
    ],
    ids=["spend", "sales"],
)
def test_small_batch_reads_small_fraction_of_state(spark, tmp_path, job_type, sql):
    write_tables(tmp_path, make_large_shop_tables(150_000, lambda item: item // 3))
    job = create_job(spark, tmp_path, job_type)
    job.catch_up()
    item_update = make_change_event(
        1, "u", "i77777", order_id="o5", product_id="p1", price=1
    )
    write_tables(
        tmp_path,
        {
            "item_changes": [item_update],
            "order_changes": [make_change_event(2, "d", "o40000")],
        },
        part=1,
    )
    assert (
        0
        < count_rows_read(
            spark, lambda: job._start(availableNow=True).awaitTermination()
        )
        < 0.1 * 200_000
    )
    assert_matches_sql(job.result(), tmp_path, sql)


def test_session_lookup_skips_old_sessions(spark, tmp_path):
    seconds = [1000 * step for step in range(5000)]
    messages = make_topic_messages(
        [{"resource_id": "r"}] * 5001, seconds=[*seconds, seconds[-1] + 300]
    )
    write_tables(tmp_path, {"counter_messages": messages[:-1]})
    job = create_job(spark, tmp_path, ReportingSessions)
    job.catch_up()
    write_tables(tmp_path, {"counter_messages": messages[-1:]}, part=1)
    assert_matches_sql(job.catch_up(), tmp_path, REPORTING_SESSIONS_SQL)
    latest_session_df = job.sessions.read().filter("readings = 2")
    assert collect_sorted_tuples(
        job._sessions_near(latest_session_df, "next"), "session_start"
    ) == [(MIDNIGHT + timedelta(seconds=seconds[-1]),)]


def test_skewed_order_items_are_distributed_across_tasks(spark, tmp_path):
    write_tables(
        tmp_path,
        make_large_shop_tables(9000, lambda item: item // 3 if item % 3 else 0),
    )
    job = create_job(spark, tmp_path, orders.OrderLines)
    job.catch_up()
    order_update_df = spark.sql(
        "SELECT 'o0' AS id, 'other' AS user_id, 1L AS amount, 1 AS weight"
    )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        job.lines.revise(
            job.lines.children.read().limit(0), order_update_df, "next"
        ).write.parquet(str(tmp_path / "lines"))
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "lines").glob("*.parquet")
    ]
    assert sum(rows_per_task) == 3002 and max(rows_per_task) < 1300


# Maps each job that sums the prices of items with a matching order to the column holding that sum.
PRICE_SUMS = {
    sales.user_spend_backfill: "price1",
    sales.user_spend_salted_partials: "partial_price",
    profiles.user_profiles: "price1",
    profiles.product_catalog_sales: "price_total",
    profiles.user_spend_segments: "price1",
    revisions.user_spend_daily_changes: "old_price1",
    totals.user_spend_stream: "price1",
    totals.user_product_spend_stream: "price1",
    totals.segment_spend_stream: "price1",
    totals.top_spenders_stream: "price1",
    orders.order_documents_stream: "total_price",
}


def write_shop_with_huge_prices(data_dir: Path, order_id: str) -> str:
    # Item IDs 5 and 15 have the same salt.
    item_rows = [("cheap", "o", 5), ("5", order_id, 2**62), ("15", order_id, 2**62)]
    items = [
        {"id": item_id, "order_id": order, "product_id": "p", "price": price}
        for item_id, order, price in item_rows
    ]
    tables = {
        "shop_users": [{"id": "v"}],
        "shop_products": [{"id": "p"}],
        "shop_orders": [{"id": "o", "user_id": "u"}],
        "shop_order_items": items,
        "order_changes": [make_change_event(1, "u", "o", user_id="v")],
    }
    return write_tables(data_dir, tables)


@pytest.mark.parametrize("job", PRICE_SUMS)
def test_orphan_items_do_not_overflow_sum(spark, tmp_path, job):
    assert collect_sorted_tuples(
        job(spark, write_shop_with_huge_prices(tmp_path, "missing"))
        .select(PRICE_SUMS[job])
        .dropna()
    ) == [(5,)]


@pytest.mark.parametrize("job", [sales.user_spend_backfill, totals.user_spend_stream])
def test_sum_overflow_fails_job(spark, tmp_path, job):
    with pytest.raises(PySparkException, match="OVERFLOW"):
        job(spark, write_shop_with_huge_prices(tmp_path, "o")).collect()

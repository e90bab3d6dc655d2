"""Test streaming job results under out-of-order arrival, different batch boundaries and failures."""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from datetime import timedelta
from functools import reduce

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_shop import make_tables, write_tables
from tests.support import (
    assert_matches_sql,
    fail_after_writes,
    sort_rows,
    collect_records,
    sample_dir,
    fetch_sql_records,
    collect_sorted_tuples,
)
from wakeline.catalog import STREAM_JOBS
from wakeline.plans.windows import ZERO_STEPS_SQL
from wakeline.sinks.table import Table
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import ITEMS, SHOP_TABLES
from wakeline.sql_fragments import (
    CHANGE_EVENTS_SQL,
    current_sql,
    messages_sql,
    readings_sql,
    series_windows_sql,
    window_sql,
)
from wakeline.streaming import (
    activity,
    archives,
    closing,
    ingest,
    metrics,
    mirrors,
    orders,
    presence,
    totals,
    windows,
)
from wakeline.streaming.handover import MIN_SEQ, SnapshotHandover
from wakeline.streaming.job import StreamJob
from wakeline.streaming.search_sync import (
    SHOP_DOCUMENTS_SQL,
    ShopSearchSync,
    shop_search_sync_stream,
)

Check = Callable[[StreamJob, str], object]

# Maps each deterministic job to its run-once function and the SQL for its expected result.
REFERENCE_SQL = {
    mirrors.UsersMirror: (mirrors.users_mirror_stream, mirrors.USERS_MIRROR_SQL),
    mirrors.OrderItemsMirror: (
        mirrors.order_items_mirror_stream,
        mirrors.ORDER_ITEMS_MIRROR_SQL,
    ),
    totals.UserSpend: (totals.user_spend_stream, totals.USER_SPEND_SQL),
    totals.ProductSales: (totals.product_sales_stream, totals.PRODUCT_SALES_SQL),
    totals.UserProductSpend: (
        totals.user_product_spend_stream,
        totals.USER_PRODUCT_SPEND_SQL,
    ),
    totals.SegmentSpend: (totals.segment_spend_stream, totals.SEGMENT_SPEND_SQL),
    totals.TopSpenders: (totals.top_spenders_stream, totals.TOP_SPENDERS_SQL),
    orders.OrderLines: (orders.order_lines_stream, orders.ORDER_LINES_SQL),
    orders.OrderDocuments: (orders.order_documents_stream, orders.ORDER_DOCUMENTS_SQL),
    activity.ProductNetSales: (
        activity.product_net_sales_stream,
        activity.PRODUCT_NET_SALES_SQL,
    ),
    activity.OrdersWithoutItems: (
        activity.orders_without_items_stream,
        activity.ORDERS_WITHOUT_ITEMS_SQL,
    ),
    metrics.LatestMetric: (metrics.latest_metric_stream, metrics.LATEST_METRIC_SQL),
    metrics.ResourceMetrics: (
        metrics.resource_metrics_stream,
        metrics.RESOURCE_METRICS_SQL,
    ),
    windows.ParentWindowTotals: (
        windows.parent_window_totals_stream,
        windows.PARENT_WINDOW_TOTALS_SQL,
    ),
    presence.ReportingSessions: (
        presence.reporting_sessions_stream,
        presence.REPORTING_SESSIONS_SQL,
    ),
    mirrors.ChangeTopicMirror: (
        mirrors.change_topic_mirror_stream,
        mirrors.CHANGE_TOPIC_MIRROR_SQL,
    ),
}


def make_sql_check(sql: str) -> Check:
    return lambda job, data_dir: assert_matches_sql(job.result(), data_dir, sql)


def check_quarantine(job, data_dir, condition: str = "body IS NULL") -> None:
    rejected_sql = f"SELECT msg_time, topic_partition, msg_offset, payload FROM {messages_sql(job.topic)} WHERE {condition}"
    assert_matches_sql(job.quarantine.read(), data_dir, rejected_sql)


def check_change_topic_mirror(job, data_dir) -> None:
    assert_matches_sql(job.result(), data_dir, mirrors.CHANGE_TOPIC_MIRROR_SQL)
    valid_offsets_sql = f"SELECT (topic_partition, msg_offset) FROM {CHANGE_EVENTS_SQL}"
    check_quarantine(
        job,
        data_dir,
        f"payload IS NOT NULL AND (topic_partition, msg_offset) NOT IN ({valid_offsets_sql})",
    )


def check_window_fold(job, data_dir) -> None:
    expected = fetch_sql_records(data_dir, f"FROM {series_windows_sql(300)}")
    actual = collect_records(job.result())
    rows_by_window = {
        (row["resource_id"], row["metric"], row["window_start"]): row for row in actual
    }
    assert len(actual) == len(expected)
    for window in expected:
        row = rows_by_window[
            window["resource_id"], window["metric"], window["window_start"]
        ]
        assert row["value"] == reduce(lambda acc, value: value - acc, window["vals"])
        assert (row["resource"], row["parent_id"]) == (
            window["resource"],
            window["parent_id"],
        )
        assert row["window_end"] - row["window_start"] == timedelta(minutes=5)
        assert 0 <= time.time() - row["time"] < 3600
        assert json.loads(row["doc"]) == {
            **json.loads(window["body"]),
            "value": row["value"],
            "time": row["time"],
        }
    assert_matches_sql(job.zero_steps.read(), data_dir, ZERO_STEPS_SQL)
    check_quarantine(job, data_dir)


def check_appended_documents(job, data_dir) -> None:
    valid_messages = fetch_sql_records(
        data_dir, f"FROM {messages_sql(job.topic)} WHERE body IS NOT NULL"
    )
    source_bodies = {
        (row["topic_partition"], row["msg_offset"]): json.loads(row["body"])
        for row in valid_messages
    }
    for row in collect_records(job.result()):
        body = source_bodies.pop((row["topic_partition"], row["msg_offset"]))
        document = json.loads(row["doc"])
        assert document == {**body, "time": row["time"]}
        assert (row["field_count"], row["replaced_time"]) == (
            len(document),
            "time" in body,
        )
    assert not source_bodies
    check_quarantine(job, data_dir)


def check_sends(job, data_dir) -> None:
    deduplicated_sql = (
        f"SELECT DISTINCT msg_time, payload FROM {job.topic} WHERE payload IS NOT NULL"
    )
    assert_matches_sql(
        job.result().select("msg_time", "payload"), data_dir, deduplicated_sql
    )
    source_rows = fetch_sql_records(
        data_dir,
        f"SELECT msg_time, payload, topic_partition, msg_offset FROM {job.topic}",
    )
    assert set(collect_sorted_tuples(job.result())) <= {
        tuple(row.values()) for row in source_rows
    }


def check_active_resources(job, data_dir) -> None:
    exact_counts_sql = f"""
        SELECT resource, {window_sql("msg_time", 300)} - to_minutes(back), max(msg_time), count(DISTINCT resource_id)
        FROM (SELECT *, unnest([0, 5, 10]) AS back FROM {readings_sql(job.topic, "resource_id IS NOT NULL")})
        GROUP BY 1, 2"""
    expected = sort_rows(
        tuple(row.values()) for row in fetch_sql_records(data_dir, exact_counts_sql)
    )
    for (*window, approx_count), (*expected_window, exact_count) in zip(
        collect_sorted_tuples(job.result()), expected, strict=True
    ):
        assert window == expected_window
        assert abs(approx_count - exact_count) <= 0.03 * exact_count


def check_handover(job, data_dir) -> None:
    expected_sql = f"SELECT {', '.join(ITEMS.columns)} FROM {current_sql(ITEMS)}"
    assert_matches_sql(job.result().select(*ITEMS.columns), data_dir, expected_sql)


OPTIONS = {ingest.StrictIngest: {"fail_on_missing": True}}

CHECKS: dict[type[StreamJob], Check] = {
    **{job_type: make_sql_check(sql) for job_type, (_, sql) in REFERENCE_SQL.items()},
    mirrors.ChangeTopicMirror: check_change_topic_mirror,
    windows.WindowFold: check_window_fold,
    presence.ActiveResources: check_active_resources,
    archives.TopicArchive: make_sql_check("SELECT DISTINCT * FROM counter_messages"),
    archives.MessageDeduplicator: check_sends,
    archives.AppendDocuments: check_appended_documents,
    ingest.StrictIngest: make_sql_check(ingest.STRICT_INGEST_SQL),
    ShopSearchSync: make_sql_check(SHOP_DOCUMENTS_SQL),
    SnapshotHandover: check_handover,
}


def test_checks_cover_all_jobs_except_order_dependent_closed_window_deltas():
    assert set(STREAM_JOBS) - set(CHECKS) == {closing.ClosedWindowDeltas}


def test_closed_windows_match_reference_sql(spark, data_dir):
    result_df = closing.closed_window_deltas_stream(spark, data_dir)
    assert assert_matches_sql(result_df, data_dir, closing.CLOSED_WINDOW_DELTAS_SQL) > 0


def test_search_sync_indexes_all_documents_despite_rejected_actions(spark, data_dir):
    actual = collect_sorted_tuples(shop_search_sync_stream(spark, data_dir))
    expected = {
        tuple(row.values()) for row in fetch_sql_records(data_dir, SHOP_DOCUMENTS_SQL)
    }
    assert set(actual) <= expected and sorted(row[:2] for row in actual) == sorted(
        {row[:2] for row in expected}
    )


@pytest.mark.parametrize("job_type", REFERENCE_SQL)
def test_sample_results_match_reference_sql(spark, job_type):
    run_once, sql = REFERENCE_SQL[job_type]
    assert assert_matches_sql(run_once(spark, sample_dir()), sample_dir(), sql) > 0


@pytest.mark.parametrize(
    "job_type", [job_type for job_type in CHECKS if job_type not in REFERENCE_SQL]
)
def test_sample_results_match_brute_force(spark, tmp_path, output, job_type):
    # The sample snapshots were taken before their change logs began, not at the current log position.
    options = {**OPTIONS, SnapshotHandover: {"position": lambda: MIN_SEQ}}.get(
        job_type, {}
    )
    job = job_type(
        ParquetSource(spark, sample_dir()),
        output,
        str(tmp_path / "checkpoints"),
        **options,
    )
    assert not job.catch_up().isEmpty()
    CHECKS[job_type](job, sample_dir())


@pytest.mark.parametrize("job_type", CHECKS)
def test_recovers_from_failure_with_out_of_order_edge_case_batches(
    spark, as_if_large, tmp_path, output, monkeypatch, job_type
):
    stream_tables = make_tables()
    options = OPTIONS.get(job_type, {})
    data_dir = write_tables(
        tmp_path,
        {table.snapshot: stream_tables.pop(table.snapshot) for table in SHOP_TABLES},
    )
    monkeypatch.setattr(Table, "max_commits", 3)

    def write_input_batch(part: int) -> None:
        write_tables(
            tmp_path,
            {name: rows[part::3] for name, rows in stream_tables.items()},
            part,
        )

    def restart_job() -> StreamJob:
        job = job_type(
            ParquetSource(spark, data_dir),
            output,
            str(tmp_path / "checkpoints"),
            **options,
        )
        job.catch_up()
        return job

    def count_commits() -> int:
        return len(list((tmp_path / "output").rglob("_SUCCESS")))

    restart_job()
    initial_commits = count_commits()
    write_input_batch(0)
    restart_job()
    writes_per_batch = count_commits() - initial_commits

    write_input_batch(1)
    fail_after_writes(monkeypatch, max(1, writes_per_batch - 1))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        restart_job()
    write_input_batch(2)
    CHECKS[job_type](restart_job(), data_dir)

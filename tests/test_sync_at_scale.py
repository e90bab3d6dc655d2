"""Test shuffle and write volumes when syncing documents and processing large batches."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_shop import make_change_event, write_tables
from tests.support import (
    assert_matches_sql,
    create_df,
    count_rows_shuffled_and_written,
    collect_sorted_tuples,
)
from tests.test_views_at_scale import create_job, make_large_shop_tables
from wakeline.session import BUCKET_BYTES, configured
from wakeline.sinks.bulk import BulkSender
from wakeline.sinks.index import DocumentIndex
from wakeline.sinks.keyed import KeyedTable, Ledger
from wakeline.sinks.transports import create_recording_transport
from wakeline.streaming import totals

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def documents(spark, count, seq):
    return spark.range(count).selectExpr(
        "string(id) AS id",
        f"bigint({seq}) AS seq",
        f"to_json(named_struct('id', id, 'made', '{seq}')) AS doc",
    )


def test_request_log_is_complete_and_much_smaller_than_requests(spark, output):
    transport = create_recording_transport(spark, output)
    sent_df = documents(spark, 60_000, 1).withColumnRenamed("id", "doc_id")
    BulkSender(transport, writers=1).deliver(sent_df, "lines")
    assert collect_sorted_tuples(
        transport.documents(spark), "doc_id", "doc"
    ) == collect_sorted_tuples(sent_df, "doc_id", "doc")
    (log_file,) = Path(output).glob("[!_.]*")
    attempt_count, sent_bytes = (
        transport.attempts(spark).selectExpr("count(*)", "sum(action_bytes)").first()
    )
    assert attempt_count == 60_000 and log_file.stat().st_size < sent_bytes / 5
    assert pq.read_metadata(log_file).num_row_groups > 1


@pytest.mark.parametrize(("seq", "winner"), [(9, 9), (3, 5)], ids=["in order", "late"])
def test_syncing_changes_does_not_shuffle_or_rewrite_snapshot(
    spark, tmp_path, output, seq, winner
):
    transport = create_recording_transport(spark, str(tmp_path / "remote"))
    index = DocumentIndex(
        spark,
        output,
        "lines",
        {"id": "string"},
        rank={"seq": "bigint"},
        sender=BulkSender(transport),
    )
    index.replace(documents(spark, 10_000, "NULL"))
    with configured(spark, {**NO_BROADCAST_CONF, BUCKET_BYTES: "8192"}):
        assert (
            0
            < count_rows_shuffled_and_written(
                spark,
                lambda: [
                    index.write(documents(spark, 300, batch_seq))
                    for batch_seq in (5, seq)
                ],
            )
            < 5000
        )
    assert collect_sorted_tuples(
        transport.documents(spark).filter("int(doc_id) < 300"), "doc"
    ) == collect_sorted_tuples(documents(spark, 300, winner), "doc")


@pytest.mark.parametrize(
    ("written", "winners"),
    [
        ([("a", 6), ("c", 6)], [("a", "new"), ("c", "new")]),
        ([("a", 5), ("b", 1)], [("a", "new"), ("b", "new")]),
        ([("a", 4), ("c", 9)], [("a", "old"), ("c", "new")]),
        (
            [("a", None), ("b", None), ("c", 9)],
            [("a", "old"), ("b", "new"), ("c", "new")],
        ),
        ([], []),
    ],
)
def test_upsert_keeps_highest_rank_and_breaks_ties_by_latest_write(
    spark, output, written, winners
):
    schema = "id string, seq bigint, age string"
    table = KeyedTable(
        spark,
        output,
        {"id": "string", "seq": "bigint", "age": "string"},
        ["id"],
        rank=["seq"],
    )
    table.append(
        create_df(
            spark, [("a", 5, "old"), ("b", None, "old"), ("other", 5, "old")], schema
        )
    )
    table.append(create_df(spark, [(*row, "new") for row in written], schema))
    assert (
        collect_sorted_tuples(table.winners_of_newest_write(), "id", "age") == winners
    )


def test_non_broadcast_lookup_shuffles_stored_rows_once(spark, output):
    ledger = Ledger(
        spark,
        output,
        {"parent": "bigint", "id": "bigint", "weight": "bigint"},
        ["parent", "id"],
    )
    for weight in (1, 2):
        ledger.append(
            spark.range(5000).selectExpr(
                "id div 50 AS parent", "id", f"{weight} AS weight"
            )
        )
    with configured(spark, NO_BROADCAST_CONF):
        candidates_df = ledger.candidates(spark.range(100).toDF("parent"), ["parent"])
        assert (
            10_000
            <= count_rows_shuffled_and_written(spark, candidates_df.collect)
            < 11_000
        )
        assert collect_sorted_tuples(candidates_df) == collect_sorted_tuples(
            spark.range(5000).selectExpr("id div 50", "id", "3")
        )


def test_state_is_partitioned_only_when_batch_can_prune_buckets(spark, tmp_path):
    def make_updates(start_seq, count):
        seqs = range(start_seq, start_seq + count)
        return {
            "item_changes": [
                make_change_event(
                    n, "u", f"i{7 * n}", order_id=f"o{n}", product_id="p1", price=1
                )
                for n in seqs
            ],
            "order_changes": [
                make_change_event(n, "u", f"o{3 * n}", user_id="u1") for n in seqs
            ],
        }

    write_tables(
        tmp_path,
        {
            **make_large_shop_tables(15_000, lambda item: item // 3),
            **make_updates(1, 1000),
        },
    )
    job = create_job(spark, tmp_path, totals.UserSpend)
    with configured(spark, {BUCKET_BYTES: "8192"}):
        assert_matches_sql(job.catch_up(), tmp_path, totals.USER_SPEND_SQL)
        assert not list(tmp_path.rglob("_bucket=*"))
        write_tables(tmp_path, make_updates(1001, 1), part=1)
        assert_matches_sql(job.catch_up(), tmp_path, totals.USER_SPEND_SQL)
        assert list(tmp_path.rglob("order_items/*-snapshot-*/_bucket=*"))

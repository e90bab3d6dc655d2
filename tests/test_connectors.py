"""Tests for JDBC using Spark's embedded Derby, and for the Kafka record format without a broker."""

from __future__ import annotations

import json
import random
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from functools import partial
from types import SimpleNamespace

import pytest

from tests.odd_shop import make_change_event, make_topic_messages, write_tables
from tests.support import create_df, create_messages_df, collect_sorted_tuples
from wakeline.plans.generate import load_shop, make_target_factory
from wakeline.sinks.jdbc import DatabaseTable
from wakeline.sinks.quarantine import Quarantine
from wakeline.sources.jdbc import Database
from wakeline.sources.kafka import KafkaSource, to_change_log, to_messages
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import (
    CHANGE_TOPIC,
    ITEMS,
    ORDERS,
    PRODUCTS,
    USERS,
    to_ddl,
)
from wakeline.streaming.handover import SnapshotHandover
from wakeline.streaming.mirrors import OrderItemsMirror
from wakeline.streaming.totals import UserSpend

STATEMENTS = {
    "c": """INSERT INTO products ("id", "price") VALUES ('{key}', {price})""",
    "u": """UPDATE products SET "price" = {price} WHERE "id" = '{key}'""",
    "d": """DELETE FROM products WHERE "id" = '{key}'""",
}


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", chunk_rows=3
    )


def test_snapshot_reads_key_ranges_without_gaps_or_duplicates(spark, database):
    ids = [
        "",
        "10",
        "9",
        "A",
        "a",
        "it's",
        "it's'",
        "it'x",
        "o\\",
        "o\\1",
        "o\\2",
        "z",
        "用户",
    ]
    created_at = datetime(2025, 1, 1, 1, 1, 1, 1000)
    users_df = create_df(
        spark,
        [{"id": key, "name": "Ana", "ctime": created_at} for key in ids],
        to_ddl(USERS.columns),
    )
    DatabaseTable(database, USERS).append(users_df)
    snapshot_df = database.snapshot(USERS)
    # Every third ID is a partition boundary, except the one with a backslash. Three boundaries give four ranges.
    assert snapshot_df.rdd.getNumPartitions() == 4
    assert collect_sorted_tuples(snapshot_df) == collect_sorted_tuples(users_df)


def test_loads_shop_into_database_incrementally(spark, database, output):
    load_shop(spark, range(1, 5), 0, partial(DatabaseTable, database))
    loaded_df = load_shop(spark, range(1, 12), 0, partial(DatabaseTable, database))
    assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(
        load_shop(spark, range(1, 12), 0, make_target_factory(spark, output))
    )


def test_snapshot_handover_has_no_gap_or_overlap(spark, tmp_path, output):
    before_scan = [make_change_event(5, "u", "quiet", price=1)]
    during_scan = [
        make_change_event(11, "u", "seen", price=2),
        make_change_event(12, "u", "unseen", price=2),
        make_change_event(13, "d", "gone"),
    ]
    late_changes = [make_change_event(14, "c", "straggler", price=2)]
    after_scan = [make_change_event(21, "c", "later", price=3)]
    snapshot_rows = [
        {"id": key, "price": price}
        for key, price in {"quiet": 1, "seen": 2, "unseen": 1, "gone": 1}.items()
    ]

    parquet_source = ParquetSource(
        spark,
        write_tables(
            tmp_path,
            {ITEMS.log: before_scan + during_scan, ITEMS.snapshot: snapshot_rows},
        ),
    )
    job = SnapshotHandover(
        parquet_source,
        output,
        str(tmp_path / "checkpoints"),
        position=iter([10, 20]).__next__,
    )
    replayed_rows = [
        ("quiet", 1, "scan"),
        ("seen", 2, "replay"),
        ("unseen", 2, "replay"),
    ]
    assert (
        collect_sorted_tuples(job.catch_up(), "id", "price", "origin") == replayed_rows
    )

    write_tables(tmp_path, {ITEMS.log: late_changes + after_scan + during_scan}, part=1)
    streamed_rows = [("later", 3, "stream"), ("straggler", 2, "stream")]
    assert collect_sorted_tuples(job.catch_up(), "id", "price", "origin") == sorted(
        replayed_rows + streamed_rows
    )


def test_snapshot_handover_with_concurrent_database_writes(
    spark, database, tmp_path, output
):
    prices = {f"p{i}": 0 for i in range(30)}
    products = [
        {"id": key, "title": "hat", "price": price} for key, price in prices.items()
    ]
    DatabaseTable(database, PRODUCTS).append(
        create_df(spark, products, to_ddl(PRODUCTS.columns))
    )
    statement = spark._jvm.java.sql.DriverManager.getConnection(
        database.url
    ).createStatement()
    change_log = []
    commit_lock = threading.Lock()
    stop_event = threading.Event()
    rng = random.Random(7)

    def write_random_changes() -> None:
        while not stop_event.wait(0.02):
            key = f"p{rng.randrange(60)}"
            seq = len(change_log) + 1
            op = rng.choice("uud") if key in prices else "c"
            with commit_lock:
                statement.executeUpdate(STATEMENTS[op].format(key=key, price=seq))
                change_log.append(make_change_event(seq, op, key, price=seq))
            prices[key] = seq
            if op == "d":
                del prices[key]

    def flush_log_and_get_position() -> int:
        with commit_lock:
            write_tables(tmp_path, {PRODUCTS.log: change_log}, part=len(change_log))
            return len(change_log)

    parquet_source = ParquetSource(spark, str(tmp_path))
    source = SimpleNamespace(
        spark=spark,
        snapshot=database.snapshot,
        changes=parquet_source.changes,
        change_stream=parquet_source.change_stream,
        rejected_changes=parquet_source.rejected_changes,
    )
    job = SnapshotHandover(
        source,
        output,
        str(tmp_path / "checkpoints"),
        position=flush_log_and_get_position,
        table=PRODUCTS,
    )
    with ThreadPoolExecutor() as pool:
        writer_future = pool.submit(write_random_changes)
        try:
            job.catch_up()
        finally:
            stop_event.set()
    writer_future.result()
    low_watermark, high_watermark = job.marks.read().first()
    assert low_watermark < high_watermark < flush_log_and_get_position()
    assert dict(collect_sorted_tuples(job.catch_up(), "id", "price")) == prices


def test_kafka_options(spark):
    options = KafkaSource(
        spark, "broker.example:9092", starting_offsets={0: 7, 1: 2**33}
    ).reader_options("events")
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "broker.example:9092",
        "events",
    )
    assert json.loads(options["startingOffsets"]) == {"events": {"0": 7, "1": 2**33}}
    with pytest.raises(ValueError, match="needs a database"):
        KafkaSource(spark, "broker.example:9092").snapshot(USERS)


def test_converts_kafka_records_to_messages_in_utc(spark):
    record_df = spark.sql(
        "SELECT 3 AS partition, 7L AS offset, TIMESTAMP '2025-03-09 02:30:00Z' AS timestamp, "
        "CAST(NULL AS binary) AS key, CAST('节点' AS binary) AS value"
    )
    assert collect_sorted_tuples(to_messages(record_df)) == [
        (3, 7, datetime(2025, 3, 9, 2, 30), None, "节点")
    ]


def test_converts_envelopes_to_typed_change_log(spark):
    def make_envelope(pos, op, before=None, after=None, table="users"):
        return {
            "before": before,
            "after": after,
            "source": {"table": table, "pos": pos},
            "op": op,
        }

    old_row = {"id": "1", "age": 30, "utime": "2025-03-01 08:00:00"}
    new_row = {"id": "2", "utime": "2025-03-01T09:00:00"}
    ignored_payloads = [make_envelope(3, "c", after=old_row, table="coupons"), None]
    payloads = [
        make_envelope(1, "r", after=old_row),
        make_envelope(2, "u", old_row, new_row),
        *ignored_payloads,
    ]
    change_log_df = to_change_log(create_messages_df(spark, payloads), USERS)
    assert collect_sorted_tuples(
        change_log_df, "seq", "op", "id", "old_row.age", "new_row.utime"
    ) == [
        (1, "c", "1", None, datetime(2025, 3, 1, 8)),
        (2, "c", "2", None, datetime(2025, 3, 1, 9)),
        (2, "d", "1", 30, None),
    ]


@pytest.mark.parametrize("job_type", [OrderItemsMirror, UserSpend])
def test_invalid_envelopes_are_quarantined(
    spark, tmp_path, output, monkeypatch, job_type
):
    valid_envelope = {
        "after": {"id": "i", "order_id": "o", "price": 5},
        "source": {"table": "order_items", "pos": 1},
        "op": "c",
    }
    messages = make_topic_messages(
        [valid_envelope, None, '{"after":', {**valid_envelope, "op": "x"}]
    )
    tables = {
        CHANGE_TOPIC: messages * 2,
        ORDERS.snapshot: [{"id": "o", "user_id": "i"}],
        ITEMS.snapshot: [],
    }
    parquet_source = ParquetSource(spark, write_tables(tmp_path, tables))
    monkeypatch.setattr(
        KafkaSource, "topic_stream", lambda _, topic: parquet_source.topic_stream(topic)
    )
    job = job_type(
        KafkaSource(spark, "broker.example:9092", database=parquet_source),
        output,
        str(tmp_path / "checkpoints"),
    )
    assert collect_sorted_tuples(job.catch_up(), "id") == [("i",)]
    assert collect_sorted_tuples(
        Quarantine(spark, output, job.name).read(), "msg_offset"
    ) == [(2,), (3,)]


def test_reads_log_position_from_database(spark, database):
    database_with_query = replace(
        database, position_query="SELECT 42 AS reached FROM SYSIBM.SYSDUMMY1"
    )
    assert (
        KafkaSource(spark, "broker.example:9092", database_with_query).position(USERS)
        == 42
    )

"""Test streaming job results between micro-batches, and startup and shutdown behaviour."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_shop import (
    MIDNIGHT,
    make_change_event,
    make_tables,
    make_topic_messages,
    write_tables,
)
from tests.support import assert_matches_sql, fail_after_writes, collect_sorted_tuples
from wakeline.plans.sales import user_spend_backfill
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import COUNTER_TOPIC
from wakeline.streaming.activity import (
    PRODUCT_NET_SALES_SQL,
    OrdersWithoutItems,
    ProductNetSales,
)
from wakeline.streaming.archives import (
    TOPIC_ARCHIVE_SQL,
    TopicArchive,
    append_documents_stream,
    topic_resume_stream,
)
from wakeline.streaming.closing import (
    CLOSED_WINDOW_DELTAS_SQL,
    LATE_READINGS_SQL,
    ClosedWindowDeltas,
)
from wakeline.streaming.ingest import StrictIngest
from wakeline.streaming.mirrors import USERS_MIRROR_SQL, OrderItemsMirror, UsersMirror
from wakeline.streaming.presence import ReportingSessions
from wakeline.streaming.totals import USER_SPEND_SQL, TopSpenders, UserSpend
from wakeline.streaming.windows import WindowFold


class MicroBatchRunner:
    """Run a streaming job one input batch at a time, restarting it for each batch."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.parts = 0

    def job(self, job_class, **options):
        source = ParquetSource(self.spark, str(self.folder))
        return job_class(
            source,
            str(self.folder / "output"),
            str(self.folder / "checkpoints"),
            **options,
        )

    def send(self, job, **tables) -> list[tuple]:
        self.parts += 1
        write_tables(self.folder, tables, self.parts)
        return collect_sorted_tuples(job.catch_up())


@pytest.fixture
def feed(spark, tmp_path):
    return MicroBatchRunner(spark, tmp_path)


def make_snapshots(
    orders: dict[str, str], items: dict[str, tuple[str, int]]
) -> dict[str, list[dict]]:
    return {
        "shop_orders": [{"id": key, "user_id": user} for key, user in orders.items()],
        "shop_order_items": [
            {"id": key, "order_id": order, "price": price}
            for key, (order, price) in items.items()
        ],
    }


def test_user_spend_is_correct_after_each_batch(feed):
    job = feed.job(UserSpend)
    orders = {"o1": "u1", "o2": "u1", "o3": "u2", "o4": "u3"}
    items = {
        "i1": ("o1", 99),
        "i2": ("o1", 288),
        "i3": ("o2", 99),
        "i4": ("o3", 1888),
        "i5": ("o9", 288),
    }
    assert feed.send(job, **make_snapshots(orders, items)) == [
        ("u1", 486),
        ("u2", 1888),
    ]
    assert feed.send(
        job, order_changes=[make_change_event(10, "c", "o9", user_id="u2")]
    ) == [("u1", 486), ("u2", 2176)]
    order_and_item_changes = {
        "order_changes": [make_change_event(20, "u", "o1", user_id="u3")],
        "item_changes": [
            make_change_event(21, "u", "i1", order_id="o1", price=100),
            make_change_event(22, "d", "i3"),
        ],
    }
    assert feed.send(job, **order_and_item_changes) == [("u2", 2176), ("u3", 388)]
    late_batch = {
        "order_changes": [make_change_event(30, "d", "o3")],
        "item_changes": [make_change_event(5, "u", "i3", order_id="o2", price=1)],
    }
    assert feed.send(job, **late_batch) == [("u2", 288), ("u3", 388)]


def test_unranked_user_is_promoted_when_top_spender_drops_out(feed):
    job = feed.job(TopSpenders, size=2)
    snapshots = make_snapshots(
        {user: user for user in "abcd"},
        {user: (user, 40 - 10 * n) for n, user in enumerate("abcd")},
    )
    assert feed.send(job, **snapshots) == [(1, "a", 40), (2, "b", 30)]
    assert feed.send(
        job, item_changes=[make_change_event(1, "u", "d", order_id="d", price=40)]
    ) == [(1, "a", 40), (2, "d", 40)]
    assert feed.send(
        job, item_changes=[make_change_event(2, "u", "a", order_id="a", price=5)]
    ) == [(1, "d", 40), (2, "b", 30)]
    assert feed.send(
        job,
        order_changes=[
            make_change_event(3 + n, "d", user) for n, user in enumerate("abd")
        ],
    ) == [(1, "c", 20)]


def documents(job) -> list[str]:
    return [row.doc for row in job.result().orderBy("window_start").collect()]


def test_late_reading_updates_window_fold_and_zero_steps(feed):
    job = feed.job(WindowFold, clock=lambda: 1000.9)
    events = [
        {"value": 7, "unit": "kB"},
        {"value": 7},
        {"value": 1},
        {"value": 3, "time": "boot"},
    ]
    messages = make_topic_messages(events, seconds=[10, 20, 300, 0])
    feed.send(job, counter_messages=messages[:3])
    assert documents(job) == [
        '{"unit":"kB","value":0,"time":1000}',
        '{"value":1,"time":1000}',
    ]
    assert collect_sorted_tuples(job.zero_steps.read(), "msg_offset", "step_no") == [
        (1, 2)
    ]
    feed.send(job, counter_messages=messages[3:])
    assert documents(job) == ['{"value":3,"time":1000}', '{"value":1,"time":1000}']
    assert collect_sorted_tuples(job.zero_steps.read()) == []


def test_window_closes_after_watermark_delay_and_stays_closed(feed):
    job = feed.job(ClosedWindowDeltas, delay_seconds=60)
    messages = make_topic_messages(
        [{"value": value} for value in (10, 0, 25, 7, 99)],
        seconds=[0, 359, 200, 360, 299],
    )
    assert feed.send(job, counter_messages=messages[:2]) == []
    assert feed.send(job, counter_messages=messages[:4]) == [
        (None, None, MIDNIGHT, 2, 15)
    ]
    assert feed.send(job, counter_messages=messages[4:] * 2) == [
        (None, None, MIDNIGHT, 2, 15)
    ]
    assert collect_sorted_tuples(job.late.read(), "msg_offset", "payload") == [
        (4, '{"value": 99}')
    ]
    assert collect_sorted_tuples(job.open_windows.read(), "window_start") == [
        (MIDNIGHT + timedelta(minutes=5),)
    ]
    job.finish()
    assert (
        collect_sorted_tuples(job.result(), "readings", "delta") == [(2, 15), (2, 7)]
        and job.open_windows.read().isEmpty()
    )


def test_window_closes_only_after_all_partitions_advance(feed):
    job = feed.job(ClosedWindowDeltas, partitions=2)
    leading_messages = make_topic_messages(
        [{"value": 1}, "no reading"], seconds=[0, 900]
    )
    lagging_messages = [
        {**message, "topic_partition": 1}
        for message in make_topic_messages([{"value": 5}, None], seconds=[1, 600])
    ]
    assert feed.send(job, counter_messages=leading_messages) == []
    assert feed.send(job, counter_messages=lagging_messages) == [
        (None, None, MIDNIGHT, 2, 4)
    ]


def test_closed_windows_do_not_depend_on_batches_or_failures(
    feed, as_if_large, monkeypatch
):
    messages = sorted(
        make_tables()[COUNTER_TOPIC], key=lambda message: message["msg_offset"]
    )
    job = feed.job(ClosedWindowDeltas)
    feed.send(job, counter_messages=messages[:30])
    fail_after_writes(monkeypatch, 4)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        feed.send(job, counter_messages=messages[10:300])
    feed.send(
        feed.job(ClosedWindowDeltas, input_ends=True), counter_messages=messages[200:]
    )
    assert assert_matches_sql(job.result(), feed.folder, CLOSED_WINDOW_DELTAS_SQL) > 0
    assert assert_matches_sql(job.late.read(), feed.folder, LATE_READINGS_SQL) > 0


def test_strict_ingest_can_fail_fast_on_rejected_message(feed):
    with pytest.raises(ValueError, match="exclude each other"):
        feed.job(StrictIngest, ignore_errors=True, fail_on_missing=True)
    job = feed.job(StrictIngest, stop_at_refused=True)
    with pytest.raises(
        StreamingQueryException,
        match="counter_messages: bad_value message at partition 0, offset 1",
    ):
        feed.send(
            job, counter_messages=make_topic_messages([{"value": 1}, {"value": "junk"}])
        )
    assert job.result().isEmpty()
    outcomes = collect_sorted_tuples(
        feed.job(StrictIngest).catch_up(), "outcome", "value", "payload"
    )
    assert outcomes == [("accepted", 1, None), ("bad_value", None, '{"value": "junk"}')]


def test_live_scan_is_not_overwritten_by_earlier_changes(feed):
    # The scanned price is newer than the last one in the change log because its update was never captured.
    tables = {
        **make_snapshots({"o": "u"}, {"i": ("o", 7)}),
        "item_changes": [make_change_event(1, "u", "i", order_id="o", price=1)],
    }
    job = feed.job(UserSpend, live=True)
    assert feed.send(job, **tables) == [("u", 7)]
    assert collect_sorted_tuples(
        feed.job(OrderItemsMirror, live=True).catch_up(), "price"
    ) == [(7,)]
    assert feed.send(
        job, order_changes=[make_change_event(2, "u", "o", user_id="v")]
    ) == [("v", 7)]


def test_late_reading_merges_two_sessions(feed):
    job = feed.job(ReportingSessions)
    messages = make_topic_messages([{"resource_id": "r"}] * 3, seconds=[0, 600, 300])
    assert len(feed.send(job, counter_messages=messages[:2])) == 2
    assert feed.send(job, counter_messages=messages) == [
        ("r", MIDNIGHT, MIDNIGHT + timedelta(seconds=600), 3)
    ]


def test_late_item_retracts_alert_only_if_created_within_window(feed):
    job = feed.job(OrdersWithoutItems)
    assert (
        len(
            feed.send(
                job,
                order_changes=[
                    make_change_event(100 + n, "c", f"o{n}") for n in range(3)
                ],
            )
        )
        == 3
    )
    item_changes = [
        make_change_event(seq, "c", "item", order_id=order)
        for seq, order in [(400, "o0"), (402, "o1"), (101, "o2")]
    ]
    assert [alert[1] for alert in feed.send(job, item_changes=item_changes)] == [
        "o1",
        "o2",
    ]


def test_starting_offsets_apply_to_the_first_run_only(feed):
    messages = make_topic_messages(["text"] * 6)
    feed.send(
        feed.job(TopicArchive, starting_offsets={0: 2}),
        **{COUNTER_TOPIC: messages[1:4]},
    )
    archived = feed.send(
        feed.job(TopicArchive, starting_offsets={0: 5}), **{COUNTER_TOPIC: messages}
    )
    assert [message[1] for message in archived] == [2, 3, 4, 5]


def test_archive_can_start_from_timestamp(spark, data_dir):
    assert (
        assert_matches_sql(
            topic_resume_stream(spark, data_dir), data_dir, TOPIC_ARCHIVE_SQL
        )
        > 0
    )


def test_append_documents_supports_fixed_clock(spark, odd_dir):
    assert set(
        collect_sorted_tuples(append_documents_stream(spark, odd_dir), "time")
    ) == {(1_741_392_000,)}


def test_rejects_state_created_with_different_options(feed):
    feed.send(feed.job(WindowFold, window_seconds=60))
    with pytest.raises(
        ValueError, match="other options: .*topic=counter_messages&window_seconds=60"
    ):
        feed.job(WindowFold).catch_up()


def test_missing_input_raises_file_not_found(feed):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        feed.job(TopicArchive, topic="mistyped").catch_up()


def test_continuous_job_retains_checkpoint_after_stop(spark, odd_dir, tmp_path, output):
    job = UsersMirror(ParquetSource(spark, odd_dir), output, str(tmp_path))
    query = job.start("100 milliseconds")
    query.processAllAvailable()
    query.stop()
    version = job.index.table.version()
    assert (tmp_path / "users" / "commits" / "0").exists()
    assert_matches_sql(job.catch_up(), odd_dir, USERS_MIRROR_SQL)
    assert job.index.table.version() == version


def test_replay_with_new_checkpoint_is_idempotent(spark, odd_dir, tmp_path, output):
    for checkpoint in ("first", "second"):
        job = ProductNetSales(
            ParquetSource(spark, odd_dir), output, str(tmp_path / checkpoint)
        )
        assert_matches_sql(job.catch_up(), odd_dir, PRODUCT_NET_SALES_SQL)


def test_stream_supersedes_backfilled_index(spark, odd_dir, tmp_path, output):
    backfill_dir = write_tables(
        tmp_path / "old", make_snapshots({"o": "former"}, {"i": ("o", 1)})
    )
    user_spend_backfill(spark, backfill_dir, output=output)
    job = UserSpend(
        ParquetSource(spark, odd_dir), output, str(tmp_path / "checkpoints")
    )
    assert_matches_sql(job.catch_up(), odd_dir, USER_SPEND_SQL)


@pytest.mark.parametrize(("options", "files"), [({}, 5), ({"write_parallelism": 2}, 2)])
def test_write_parallelism(spark, odd_dir, tmp_path, output, options, files):
    OrderItemsMirror(
        ParquetSource(spark, odd_dir), output, str(tmp_path), **options
    ).catch_up()
    latest_commit_dir = max(Path(output, "order_items_view").iterdir())
    assert len(list(latest_commit_dir.glob("*.parquet"))) == files

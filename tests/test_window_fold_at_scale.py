"""Test WindowFold's read and shuffle volumes and its handling of edge-case messages."""

from __future__ import annotations

from tests.odd_shop import make_topic_messages, write_tables
from tests.support import (
    count_rows_shuffled_and_written,
    count_rows_read,
    collect_sorted_tuples,
)
from tests.test_sync_at_scale import NO_BROADCAST_CONF
from tests.test_views_at_scale import create_job
from wakeline.session import configured
from wakeline.streaming.windows import WindowFold


def test_reads_batch_once_and_avoids_shuffle_join_for_first_messages(spark, tmp_path):
    event_count, window_count = 8000, 2000
    events = [
        {"resource_id": f"r{n % window_count}", "value": n // window_count}
        for n in range(event_count)
    ]
    write_tables(
        tmp_path,
        {"counter_messages": make_topic_messages(events, seconds=[0] * event_count)},
    )
    job = create_job(spark, tmp_path, WindowFold)

    def run_and_check_shuffle() -> None:
        assert (
            count_rows_shuffled_and_written(spark, job.catch_up)
            <= 4 * event_count + 6 * window_count
        )

    with configured(spark, NO_BROADCAST_CONF):
        assert (
            event_count
            <= count_rows_read(spark, run_and_check_shuffle)
            < event_count + 1.2 * window_count
        )
    assert collect_sorted_tuples(job.result().groupBy("value").count()) == [
        (2, window_count)
    ]


def test_handles_null_keys_duplicates_and_batch_without_readings(spark, tmp_path):
    # Synthetic messages; the last three intentionally contain no valid reading.
    payloads = [
        {"value": 10},
        {"value": 15},
        {"resource_id": "", "value": 1},
        {"value": 5},
        {"value": None},
        "{",
        None,
    ]
    messages = make_topic_messages(payloads, seconds=range(len(payloads)))
    job = create_job(spark, tmp_path, WindowFold)
    job.clock = lambda: 7
    for part, batch in enumerate([messages[4:], messages[1:] * 2, messages[:2]]):
        write_tables(tmp_path, {"counter_messages": batch}, part)
        job.catch_up()
    assert dict(collect_sorted_tuples(job.result(), "resource_id", "doc")) == {
        "": '{"resource_id":"","value":1,"time":7}',
        None: '{"value":0,"time":7}',
    }
    assert collect_sorted_tuples(job.zero_steps.read(), "msg_offset", "step_no") == [
        (3, 3)
    ]
    assert collect_sorted_tuples(job.quarantine.read(), "msg_offset") == [(5,), (6,)]

"""Tests for bulk requests, retries and transports. No external requests are made."""

from __future__ import annotations

import http.client
import itertools
import json
from collections import defaultdict
from contextlib import nullcontext
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from tests.odd_shop import make_tables, write_tables
from tests.support import (
    create_df,
    collect_records,
    fetch_sql_records,
    collect_sorted_tuples,
)
from wakeline.plans.delivery import bulk_delivery, bulk_retry
from wakeline.sinks.bulk import (
    ACCEPTED,
    OUTDATED,
    REFUSED,
    BulkAction,
    BulkLimits,
    BulkSender,
    DeliveryError,
    Retry,
    batch_actions,
    send_until_accepted,
)
from wakeline.sinks.indexes import spend_index
from wakeline.sinks.transports import (
    HttpTransport,
    RecordingTransport,
    create_recording_transport,
)
from wakeline.sources.parquet import ParquetSource
from wakeline.streaming.mirrors import UsersMirror

ACTION_SCHEMA = "doc_id string, seq bigint, doc string"
IMMEDIATE_RETRY = Retry(timeout=5, first_pause=0)


def get_request_sizes(actions, limits=BulkLimits(), isolate=False, **options):
    return [
        len(request) for request in batch_actions(actions, limits, isolate, **options)
    ]


def test_requests_are_limited_by_count_size_and_age():
    small_actions = [BulkAction(str(i), b"x") for i in range(100)]
    assert get_request_sizes(small_actions) == [42, 42, 16]
    assert get_request_sizes(
        [BulkAction("a", b"x" * size) for size in (4, 6, 1, 30, 1)],
        BulkLimits(size_bytes=10),
    ) == [2, 1, 1, 1]
    assert get_request_sizes(
        small_actions[:7], clock=itertools.count(0, 25).__next__
    ) == [3, 3, 1]
    assert get_request_sizes(
        [BulkAction(doc_id, b"x") for doc_id in "abaac"], isolate=True
    ) == [2, 1, 2]
    assert get_request_sizes([]) == []


def capture_request_bodies(
    doc_ids: str, responses: list[list[str]], retry_policy: Retry = IMMEDIATE_RETRY
) -> list[bytes]:
    bodies = []

    def send(body: bytes) -> list[str]:
        bodies.append(body)
        return responses[min(len(bodies), len(responses)) - 1]

    send_until_accepted(
        [
            BulkAction(doc_id, f"{doc_id}{i}".encode())
            for i, doc_id in enumerate(doc_ids)
        ],
        send,
        retry_policy,
    )
    return bodies


def test_retries_only_rejected_actions():
    assert capture_request_bodies(
        "abc", [[REFUSED, ACCEPTED, REFUSED], [ACCEPTED, REFUSED], [ACCEPTED]]
    ) == [b"a0b1c2", b"a0c2", b"c2"]


def test_does_not_retry_superseded_actions():
    assert capture_request_bodies(
        "aaa", [[REFUSED, ACCEPTED, REFUSED], [ACCEPTED]]
    ) == [b"a0a1a2", b"a2"]


def test_raises_on_non_retryable_error_or_retry_timeout():
    with pytest.raises(DeliveryError, match="'b': bad mapping"):
        capture_request_bodies("ab", [[REFUSED, "bad mapping"]])
    with pytest.raises(DeliveryError, match="still refused"):
        capture_request_bodies("a", [[REFUSED]], Retry(timeout=0.05, first_pause=0.01))


def test_retry_timeout_fails_job(spark, odd_dir):
    with pytest.raises(PythonException, match="still refused"):
        bulk_retry(spark, odd_dir, retry_timeout=0)


@pytest.mark.parametrize("max_bytes", [BulkLimits.size_bytes, 1000])
def test_change_log_is_delivered_once_in_order_and_in_full_batches(
    spark, data_dir, max_bytes
):
    delivered_df = bulk_delivery(spark, data_dir, writers=3, max_bytes=max_bytes)
    sent_actions = collect_records(
        delivered_df.orderBy("writer", "request_no", "action_no")
    )
    expected = fetch_sql_records(
        data_dir,
        "SELECT DISTINCT seq, id, if(op = 'd', 'delete', 'upsert') FROM item_changes",
    )
    assert sorted((a["seq"], a["doc_id"], a["action"]) for a in sent_actions) == sorted(
        tuple(e.values()) for e in expected
    )

    writes_by_doc = defaultdict(list)
    requests_by_writer = defaultdict(lambda: defaultdict(list))
    for action in sent_actions:
        writes_by_doc[action["doc_id"]].append((action["writer"], action["seq"]))
        requests_by_writer[action["writer"]][action["request_no"]].append(action)
    assert all(
        writes == sorted(writes) and writes[0][0] == writes[-1][0]
        for writes in writes_by_doc.values()
    )
    assert list(requests_by_writer) == [0, 1, 2]
    for requests in requests_by_writer.values():
        assert list(requests) == list(range(1, len(requests) + 1))
        for request_no, request in requests.items():
            request_bytes = sum(action["action_bytes"] for action in request)
            assert [action["action_no"] for action in request] == list(
                range(1, len(request) + 1)
            )
            assert len(request) <= 42 and request_bytes <= max_bytes
            if len(request) < 42 and request_no < len(requests):
                assert (
                    request_bytes + requests[request_no + 1][0]["action_bytes"]
                    > max_bytes
                )


def test_sizes_are_utf8_bytes_and_retries_preserve_order(spark, output):
    transport = create_recording_transport(
        spark, f"{output}/with space", refusals={2: 3}
    )
    actions_df = create_df(
        spark,
        [("a", seq, '{"n":"男"}' if seq else '{"n":"m"}') for seq in range(6)],
        ACTION_SCHEMA,
    )
    assert (
        BulkSender(transport, writers=2, retry=IMMEDIATE_RETRY).deliver(
            actions_df, "people"
        )
        == 6
    )
    accepted_actions = collect_records(
        transport.attempts(spark).filter(f"answer = '{ACCEPTED}'").orderBy("request_no")
    )
    assert [action["seq"] for action in accepted_actions] == list(range(6))
    assert (
        accepted_actions[1]["action_bytes"] - accepted_actions[0]["action_bytes"] == 2
    )


def read_indexed_documents(spark, transport: RecordingTransport) -> list[tuple]:
    latest_docs = {
        action["doc_id"]: action["doc"]
        for action in collect_records(transport.attempts(spark).orderBy("seq"))
    }
    return sorted(
        (doc_id, doc) for doc_id, doc in latest_docs.items() if doc is not None
    )


def test_mirror_keeps_remote_index_in_sync(spark, tmp_path, output):
    tables = make_tables()
    transport = create_recording_transport(spark, str(tmp_path / "remote"))
    source = ParquetSource(
        spark, write_tables(tmp_path, {"shop_users": tables["shop_users"]})
    )
    job = UsersMirror(
        source,
        output,
        str(tmp_path / "checkpoints"),
        sender=BulkSender(transport, writers=2),
    )
    changes_desc = sorted(tables["user_changes"], key=lambda change: -change["seq"])
    for part, changes in enumerate([changes_desc[:20], changes_desc[20:]]):
        write_tables(tmp_path, {"user_changes": changes}, part)
        job.catch_up()
    assert read_indexed_documents(spark, transport) == sorted(
        collect_sorted_tuples(job.index.documents(), "doc_id", "doc")
    )


def test_index_replace_deletes_stale_remote_documents(spark, tmp_path, output):
    transport = create_recording_transport(spark, str(tmp_path / "remote"))
    index = spend_index(spark, output, BulkSender(transport, writers=1))
    for rows in ([("a", 1), ("b", 2)], [("b", None)]):
        index.replace(create_df(spark, rows, "id string, price1 bigint"))
    assert read_indexed_documents(spark, transport) == [
        ("b", '{"id":"b","price1":null}')
    ]


def test_clock_rollback_does_not_lose_updates(spark, tmp_path, output, monkeypatch):
    transport = create_recording_transport(spark, str(tmp_path / "remote"))
    for price, now_ns in [(1, 5000), (2, 9000), (3, 1000)]:
        monkeypatch.setattr(
            "wakeline.sinks.index.time", SimpleNamespace(time_ns=lambda: now_ns)
        )
        restarted_index = spend_index(spark, output, BulkSender(transport, writers=1))
        restarted_index.write(
            create_df(spark, [("a", price)], "id string, price1 bigint")
        )
    assert collect_sorted_tuples(transport.documents(spark), "doc") == [
        ('{"id":"a","price1":3}',)
    ]


def test_doc_id_collision_keeps_document_until_both_keys_are_deleted(
    spark, tmp_path, output
):
    transport = create_recording_transport(spark, str(tmp_path / "remote"))
    index = spend_index(spark, output, BulkSender(transport, writers=1))
    schema = "id string, price1 bigint, deleted boolean"
    index.write(create_df(spark, [(None, 1, False), ("n/a", 2, False)], schema))
    index.write(create_df(spark, [("n/a", None, True)], schema))
    assert read_indexed_documents(spark, transport) == [
        ("n/a", '{"id":null,"price1":1}')
    ]
    index.write(create_df(spark, [(None, None, True)], schema))
    assert read_indexed_documents(spark, transport) == []


def test_version_conflict_fails_index_write_but_not_log_replay(spark, output):
    conflict_transport = SimpleNamespace(
        connect=lambda *_: nullcontext(lambda body: [OUTDATED])
    )
    sender = BulkSender(conflict_transport, writers=1)
    assert (
        sender.deliver(create_df(spark, [("a", 1, "{}")], ACTION_SCHEMA), "people") == 1
    )
    with pytest.raises(PythonException, match=OUTDATED):
        spend_index(spark, output, sender).write(
            create_df(spark, [("a", 1)], "id string, price1 bigint")
        )


@pytest.fixture
def post(monkeypatch):
    """Return a function that sends one delete through ``HttpTransport`` to a stub connection with a fixed response."""

    def send(status: int, response_body: dict) -> tuple[list[str], list]:
        calls = []
        connection = SimpleNamespace(
            request=lambda *args: calls.append(args),
            getresponse=lambda: SimpleNamespace(
                status=status, read=json.dumps(response_body).encode
            ),
            close=lambda: None,
        )
        monkeypatch.setattr(http.client, "HTTPSConnection", lambda *_, **__: connection)
        with HttpTransport("https://search.example/prefix/").connect(
            "delivery", 0
        ) as send_body:
            return (
                send_body(b'{"delete":{"_index":"i","_id":"a","version":1}}\n'),
                calls,
            )

    return send


def test_maps_http_statuses_to_action_results(post):
    statuses = [
        ("index", 201),
        ("index", 409),
        ("delete", 404),
        ("index", 429),
        ("index", 404),
    ]
    results, calls = post(
        200,
        {
            "items": [
                {op_type: {"status": status, "error": "why"}}
                for op_type, status in statuses
            ]
        },
    )
    assert results == [ACCEPTED, OUTDATED, ACCEPTED, REFUSED, "status 404: why"]
    assert [call[:2] for call in calls] == [("POST", "/prefix/_bulk")]
    assert post(429, {})[0] == [REFUSED]
    with pytest.raises(DeliveryError, match="401"):
        post(401, {})

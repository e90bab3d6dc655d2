"""Test batch jobs on small synthetic boundary cases with hand-calculated expected results.

Every change log and topic is reversed and duplicated, since input order and duplicates must not affect correctness.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.odd_shop import (
    MIDNIGHT,
    make_change_event,
    make_topic_messages,
    write_tables,
)
from tests.support import sort_rows, collect_sorted_tuples
from wakeline.plans import (
    audits,
    change_logs,
    counters,
    documents,
    drift,
    revisions,
    topics,
)
from wakeline.sources.schemas import SHOP_TABLES

SECONDS_PER_DAY = 86_400
FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (2, 3, 4))


def timestamp_at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables: list[dict]) -> list[tuple]:
        input_tables = {
            name: rows if name.startswith("shop_") else rows[::-1] * 2
            for name, rows in tables.items()
        }
        empty_snapshots = {table.snapshot: [] for table in SHOP_TABLES}
        return collect_sorted_tuples(
            job(spark, write_tables(tmp_path, empty_snapshots | input_tables))
        )

    return run_job


def make_reading_messages(**readings: list[tuple[float, object]]) -> list[dict]:
    events = [
        ({"metric": metric, "value": value}, second)
        for metric in readings
        for second, value in readings[metric]
    ]
    return make_topic_messages(*zip(*events))


def test_counter_increase(run):
    readings = [
        (0, 10),
        (299.999, 15),
        (300, 22),
        (301, -4),
        (302, None),
        (310, 3),
        (310, 3),
        (3000, 8),
    ]
    messages = make_reading_messages(m=readings, n=[(5, 9)])
    assert run(counters.counter_increase, counter_messages=messages) == [
        (None, "m", timestamp_at(0), 2, 0, 5),
        (None, "m", timestamp_at(300), 3, 1, 7 + 3),
        (None, "m", timestamp_at(3000), 1, 0, 5),
        (None, "n", timestamp_at(0), 1, 0, 0),
    ]


def test_stalled_counters(run):
    messages = make_reading_messages(
        m=[
            (0, 5),
            (100, None),
            (300, 5),
            (301, 6),
            (600.999, 6),
            (700, 5),
            (800, 5),
            (9000, 5),
        ],
        n=[(0, 5)],
    )
    assert run(counters.stalled_counters, counter_messages=messages) == [
        (None, "m", timestamp_at(0), timestamp_at(300), 5, 2, False),
        (None, "m", timestamp_at(700), timestamp_at(9000), 5, 3, True),
    ]


def test_counter_trend_fit(run):
    nonlinear_readings = [(0, 0), (1, 0), (2, 3)]
    messages = make_reading_messages(
        bent=nonlinear_readings,
        flat=[(0, 4), (0.5, 4), (9, 4)],
        instant=[(0, 1), (0, 2), (0, 3)],
        reset=[(0, 50), (1, 60), (10, 1), (10.5, 2), (11, 3)],
        shifted=[(second, 2**60 + value) for second, value in nonlinear_readings],
    )
    assert [
        row[1:] for row in run(counters.counter_trend_fit, counter_messages=messages)
    ] == [
        pytest.approx(("bent", 1, 3, 1.5, 1 + 1.5 * 301, 0.75)),
        ("flat", 1, 3, 0.0, 4.0, None),
        pytest.approx(("reset", 2, 3, 2.0, 603.0, 1.0)),
        pytest.approx(("shifted", 1, 3, 1.5, 2.0**60, 0.75)),
    ]


def test_late_message_report(run):
    # The max event time is 660 from the third message on. A 60 s watermark delay just closes the window ending at 600.
    messages = make_topic_messages(
        [None] * 6, seconds=[10, 660, 660, 600, 599.999, 299]
    )
    assert sorted(run(topics.late_message_report, counter_messages=messages)) == [
        (0, 0, 6, 3, 2),
        (0, 60, 6, 2, 2),
        (0, 300, 6, 1, 1),
        (0, 1800, 6, 0, 0),
        (0, 3600, 6, 0, 0),
    ]


def with_landed_ts(seconds: float, row: dict) -> dict:
    return {**row, "landed_ts": timestamp_at(seconds)}


def test_change_lag_report(run):
    changes = [
        with_landed_ts(0.9995, make_change_event(1, "c", "a")),
        with_landed_ts(3700, make_change_event(2, "u", "a")),
        with_landed_ts(5.0019, make_change_event(3, "u", "a")),
        with_landed_ts(5.0019, make_change_event(4, "d", "a")),
        with_landed_ts(15, make_change_event(5, "c", "A")),
    ]
    assert run(audits.change_lag_report, user_changes=changes) == [
        ("user_changes", timestamp_at(0), 8, 4, 1, 0, 1001, 10_000),
        ("user_changes", timestamp_at(3600), 2, 1, 0, 1, 3_698_000, 3_698_000),
    ]


def with_old_row(row: dict, **old_row: object) -> dict:
    return {**row, "old_row": old_row}


def test_change_chain_audit(run):
    changes = [
        with_old_row(make_change_event(1, "u", "a", price=2), price=1),
        with_old_row(
            make_change_event(2, "u", "a", price=3), price=2, utime=timestamp_at(0)
        ),
        make_change_event(3, "c", "a", price=4),
        with_old_row(make_change_event(4, "d", "a"), price=4),
        make_change_event(5, "u", "a"),
        make_change_event(6, "d", "a"),
        make_change_event(7, "d", "b"),
        make_change_event(8, "c", "b", price=1),
    ]
    assert run(
        audits.change_chain_audit,
        shop_order_items=[{"id": "a", "price": 1}],
        item_changes=changes,
    ) == [
        (2, "a", "u", "image_mismatch", 1),
        (3, "a", "c", "insert_exists", 2),
        (5, "a", "u", "missing_row", 4),
        (7, "b", "d", "missing_row", None),
    ]


def test_upsert_actions(run):
    changes = [
        make_change_event(1, "c", "a", amount=1),
        with_landed_ts(
            3599.999,
            make_change_event(
                3, "u", "a", amount=3, user_id="u", ctime=timestamp_at(0.0019)
            ),
        ),
        with_landed_ts(3600, make_change_event(2, "u", "a", amount=2)),
        with_landed_ts(3600, make_change_event(4, "d", "never stored")),
        with_landed_ts(7200, make_change_event(5, "u", "a")),
    ]
    assert run(documents.upsert_actions, order_changes=changes) == [
        (
            timestamp_at(0),
            "a",
            "orders_sink",
            3,
            "upsert",
            3,
            "u",
            timestamp_at(0.001),
            None,
        ),
        (
            timestamp_at(3600),
            "never stored",
            "orders_sink",
            4,
            "delete",
            None,
            None,
            None,
            None,
        ),
        (timestamp_at(7200), "a", "orders_sink", 5, "upsert", None, None, None, None),
    ]


def test_user_history(run):
    same_ts_update = {**make_change_event(31, "u", "a"), "commit_ts": timestamp_at(30)}
    changes = [
        make_change_event(10, "u", "a", name="Ana"),
        make_change_event(20, "d", "a"),
        make_change_event(30, "c", "a", age=3),
        same_ts_update,
    ]
    changes.append(make_change_event(9, "d", "b"))
    users = [{"id": "a", "name": "Ana"}, {"id": "b", "name": "Bo"}]
    assert run(change_logs.user_history, shop_users=users, user_changes=changes) == [
        ("a", 1, "Ana", None, None, None, timestamp_at(10), False),
        ("a", 2, "Ana", None, None, timestamp_at(10), timestamp_at(20), False),
        ("a", 3, None, 3, None, timestamp_at(30), timestamp_at(30), False),
        ("a", 4, None, None, None, timestamp_at(30), None, True),
        ("b", 1, "Bo", None, None, None, timestamp_at(9), False),
    ]


def test_item_list_price_check(run):
    product_changes = [
        make_change_event(10, "u", "p", price=20),
        make_change_event(20, "d", "p"),
        make_change_event(30, "c", "p"),
    ]
    sales_by_seq = {
        1: ("p", 10),
        10: ("p", 11),
        11: ("p", 11),
        12: ("p", None),
        13: ("P", 1),
        21: ("p", 1),
        31: ("p", 1),
    }
    item_changes = [
        make_change_event(seq, "c", "i", product_id=product_id, price=price)
        for seq, (product_id, price) in sales_by_seq.items()
    ]
    item_changes += [
        make_change_event(40, "c", "i"),
        make_change_event(41, "u", "i", product_id="p", price=1),
    ]
    tables = {
        "shop_products": [{"id": "p", "price": 10}],
        "product_changes": product_changes,
        "item_changes": item_changes,
    }
    assert sorted(
        (seq, *rest)
        for seq, _, _, _, *rest in run(audits.item_list_price_check, **tables)
    ) == [
        (1, 10, "equal"),
        (10, 10, "above"),
        (11, 20, "below"),
        (12, 20, "no_price"),
        (13, None, "no_product"),
        (21, None, "no_product"),
        (31, None, "no_price"),
        (40, None, "no_product"),
    ]


def test_orphan_rows(run):
    actual = run(
        audits.orphan_rows,
        shop_users=[{"id": "u"}, {"id": "back"}],
        user_changes=[
            make_change_event(1, "d", "back"),
            make_change_event(2, "c", "back"),
        ],
        product_changes=[make_change_event(3, "d", "only logged")],
        shop_orders=[
            {"id": order_id, "user_id": user_id}
            for order_id, user_id in [("o", "back"), ("padded", "u "), ("gone", "none")]
        ],
        order_changes=[make_change_event(4, "d", "gone")],
        shop_order_items=[{"id": "i", "order_id": "gone", "product_id": "only logged"}],
        item_changes=[make_change_event(5, "c", "j", order_id="o")],
    )
    assert actual == [
        ("item_order", "i", "gone", "deleted"),
        ("item_product", "i", "only logged", "deleted"),
        ("item_product", "j", None, "null_reference"),
        ("order_user", "padded", "u ", "unknown"),
    ]


# Day 1: a price is updated and reverted, and an orphan item's order is inserted. Day 2: an order's user_id and its
# item's price are set to null. Day 3: a price is set to zero.
THREE_DAY_TABLES = {
    "shop_orders": [{"id": "o", "user_id": "u"}],
    "shop_order_items": [
        {"id": "i", "order_id": "o", "price": 5},
        {"id": "j", "order_id": "later", "price": 7},
    ],
    "order_changes": [
        make_change_event(SECONDS_PER_DAY - 1, "c", "later", user_id="v"),
        make_change_event(SECONDS_PER_DAY, "u", "o"),
    ],
    "item_changes": [
        make_change_event(1, "u", "i", order_id="o", price=6),
        make_change_event(2, "u", "i", order_id="o", price=5),
        make_change_event(SECONDS_PER_DAY + 1, "u", "i", order_id="o"),
        make_change_event(2 * SECONDS_PER_DAY, "u", "j", order_id="later", price=0),
    ],
}


def test_order_lines_daily_delta(run):
    assert run(revisions.order_lines_daily_delta, **THREE_DAY_TABLES) == [
        (FIRST, "j", 1, "later", None, 7, "v"),
        (SECOND, "i", -1, "o", None, 5, "u"),
        (SECOND, "i", 1, "o", None, None, None),
        (THIRD, "j", -1, "later", None, 7, "v"),
        (THIRD, "j", 1, "later", None, 0, "v"),
    ]


def test_user_spend_daily_changes(run):
    assert run(revisions.user_spend_daily_changes, **THREE_DAY_TABLES) == [
        (FIRST, "v", "insert", None, 7),
        (SECOND, "u", "delete", 5, None),
        (SECOND, None, "insert", None, None),
        (THIRD, "v", "update", 7, 0),
    ]


def test_change_schema_drift(run):
    def make_envelope(pos: int, op: str, **images: dict) -> dict:
        return {**images, "source": {"table": "users", "pos": pos}, "op": op}

    messages = make_topic_messages(
        [
            make_envelope(5, "c", after={"id": "a", "age": 1}),
            make_envelope(
                7,
                "u",
                before={"id": "a", "age": 1},
                after={"id": "b", "age": "1", "tags": []},
            ),
            make_envelope(
                3, "d", before={"id": "c", "age": None}, after={"id": "c", "unread": 1}
            ),
            make_envelope(9, "x", after={"id": "d", "unread": 1}),
        ]
    )
    assert run(drift.change_schema_drift, change_messages=messages) == [
        ("users", "age", "null", 1, 3, 3, True),
        ("users", "age", "number", 2, 5, 7, True),
        ("users", "age", "string", 1, 7, 7, True),
        ("users", "id", "string", 4, 3, 7, True),
        ("users", "tags", "array", 1, 7, 7, False),
    ]


def test_update_column_profile(run):
    changes = [
        with_old_row(make_change_event(1, "u", "p", title="hat"), title="hat", price=5),
        with_old_row(make_change_event(2, "u", "p", title="Hat", price=6), title="hat"),
        make_change_event(3, "u", "p", title="no old image"),
        with_old_row(make_change_event(4, "d", "p"), title="Hat"),
    ]
    counts_by_column = {
        "title": (1, 0),
        "price": (2, 1),
        "ctime": (0, 0),
        "utime": (0, 0),
    }
    expected = sort_rows(
        ("products", column, 2, *counts) for column, counts in counts_by_column.items()
    )
    assert run(drift.update_column_profile, product_changes=changes) == expected

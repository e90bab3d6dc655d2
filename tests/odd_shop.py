"""Generate small synthetic source tables that concentrate edge cases on a few keys.

The data is skewed: one key holds about a third of each table. Change events arrive out of order and duplicated,
lack before or after images, conflict with each other, share sequence numbers across logs and have non-monotonic
commit timestamps. Some payloads are deliberately malformed.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wakeline.plans.scans import CHUNK_SCHEMA
from wakeline.sources.schemas import (
    CHANGE_TOPIC,
    COUNTER_TOPIC,
    GAUGE_TOPIC,
    ITEMS,
    MESSAGE_SCHEMA,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    USERS,
    Columns,
    SourceTable,
)

Tables = dict[str, list[dict]]

MIDNIGHT = datetime(2025, 3, 2)
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)

IDS = {
    USERS: [
        "7",
        "07",
        " 7",
        "",
        "n/a",
        "guest",
        "用户",
        "😀",
        "￮",
        *map(str, range(20, 26)),
    ],
    PRODUCTS: ["1", "2", "10", "n/a", "a$b", "P"],
    ORDERS: [f"o{number}" for number in range(24)],
    ITEMS: [str(number) for number in range(70)],
}
COLUMN_VALUES = {
    "name": ["Ana", "", " padded ", '男性"用户\\', "tab\tline\nbell\x07\x1f/", "é"],
    "age": [None, -1, 0, 9, 10, 45, 999, -(2**31)],
    "gender": [None, "male", "female"],
    "title": ["帽子", "", "coat"],
    "price": [0, 0, 99, -99, 288, 3_000_000_000],
    "amount": [None, 1, 50],
    "quantity": [1, 30, 2**31 - 1],
    "discount": [10, 100],
    "ctime": [
        datetime(2024, 12, 31, 23, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 58, 500_700),
        DST_GAP_TIME,
    ],
    "utime": [
        datetime(2025, 1, 1, 0, 0, 0, 1_100),
        datetime(2025, 1, 1, 0, 0, 0, 1_900),
        DST_GAP_TIME,
    ],
}
FOREIGN_KEYS = {"user_id": USERS, "product_id": PRODUCTS, "order_id": ORDERS}
MALFORMED_PAYLOADS = [
    None,
    "",
    "{",
    "plain",
    "[{}]",
    "7",
    "null",
    "{'metric':'m'}",
    '{"value":1} x',
    '{"value":1}{}',
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_tables(seed: int = 0) -> Tables:
    rng = random.Random(seed)
    tables = {"item_uploads": _generate_uploads(rng)}
    for table in SHOP_TABLES:
        snapshot_keys = [
            key
            for index, key in enumerate(IDS[table])
            if index == 0 or rng.random() < 0.7
        ]
        tables[table.snapshot] = [
            {"id": key, **_generate_row(rng, table)} for key in snapshot_keys
        ]
        tables[table.log] = _generate_changes(rng, table)
    tables[GAUGE_TOPIC] = _generate_messages(rng, _generate_metric_event)
    tables[COUNTER_TOPIC] = _generate_messages(rng, _generate_metric_event)
    tables[CHANGE_TOPIC] = _generate_messages(rng, _generate_cdc_envelope)
    return tables | _scan(rng)


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[dict]], part: int = 0
) -> str:
    """Write one Parquet part file per given table. Logs and topics with no files yet get an empty directory."""
    for name in (
        *[table.log for table in SHOP_TABLES],
        GAUGE_TOPIC,
        COUNTER_TOPIC,
        CHANGE_TOPIC,
        *tables,
    ):
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), _get_arrow_schema(name)),
            data_dir / f"{name}.parquet" / f"{part}.parquet",
        )
    return str(data_dir)


def make_topic_messages(
    payloads: Iterable[str | dict | None], seconds: Sequence[float] | None = None
) -> list[dict]:
    """Build messages for a single partition, by default one second apart starting at ``MIDNIGHT``."""
    return [
        {
            "topic_partition": 0,
            "msg_offset": offset,
            "msg_time": MIDNIGHT
            + timedelta(seconds=offset if seconds is None else seconds[offset]),
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for offset, payload in enumerate(payloads)
    ]


def make_change_event(seq: int, op: str, key: str, **new_row: object) -> dict:
    timestamp = MIDNIGHT + timedelta(seconds=seq)
    return {
        "seq": seq,
        "op": op,
        "id": key,
        "commit_ts": timestamp,
        "landed_ts": timestamp,
        "new_row": new_row or None,
    }


def _to_arrow_fields(columns: Columns) -> list[tuple[str, pa.DataType]]:
    return [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in columns.items()
        if sql_type in _ARROW_TYPES
    ]


def _get_arrow_schema(table_name: str) -> pa.Schema:
    for table in SHOP_TABLES:
        row_image_type = pa.struct(_to_arrow_fields(table.fields))
        if table_name == table.snapshot:
            return pa.schema(_to_arrow_fields(table.columns))
        if table_name == table.log:
            return pa.schema(
                [
                    *_to_arrow_fields(table.log_columns),
                    ("old_row", row_image_type),
                    ("new_row", row_image_type),
                ]
            )
    other_schemas = {
        "item_uploads": {"line_no": "bigint", **ITEMS.columns},
        "item_scan_rows": {"read_no": "bigint", **ITEMS.columns},
        "item_scan_chunks": CHUNK_SCHEMA,
    }
    return pa.schema(_to_arrow_fields(other_schemas.get(table_name, MESSAGE_SCHEMA)))


def _choose_skewed(rng: random.Random, choices: Sequence) -> object:
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _generate_row(rng: random.Random, table: SourceTable, nulls: float = 0.0) -> dict:
    def generate_value(column: str) -> object:
        return (
            _choose_skewed(rng, [*IDS[FOREIGN_KEYS[column]], "unknown"])
            if column in FOREIGN_KEYS
            else rng.choice(COLUMN_VALUES[column])
        )

    return {
        column: None if rng.random() < nulls else generate_value(column)
        for column in table.fields
    }


def _simulate_delivery(rng: random.Random, rows: list[dict]) -> list[dict]:
    deliveries = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(deliveries)
    return deliveries


def _generate_changes(rng: random.Random, table: SourceTable) -> list[dict]:
    changes, latest_by_key = [], {}
    for seq in sorted(rng.sample(range(-20, 500), 3 * len(IDS[table]))):
        key = _choose_skewed(rng, IDS[table])
        op = rng.choice("ccuuud")
        day = seq // 130 + rng.choice([0, 0, 0, 1, -1])
        commit_ts = MIDNIGHT + timedelta(
            days=day, seconds=rng.choice([0, 1, 299, 300, 301, 600, 601, 86_399])
        )
        old_row = (
            latest_by_key.get(key)
            if rng.random() < 0.7
            else _generate_row(rng, table, nulls=0.1)
        )
        new_row = rng.choice(
            [None, old_row, *[_generate_row(rng, table, nulls=0.1)] * 10]
        )
        latest_by_key[key] = None if op == "d" else new_row
        lag = timedelta(
            microseconds=rng.choice(
                [-1_500, 0, 999, 2_000_700, 3_600_000_000, 90_000_000_000]
            )
        )
        changes.append(
            {
                "seq": seq,
                "op": op,
                "id": key,
                "commit_ts": commit_ts,
                "landed_ts": DST_GAP_TIME if rng.random() < 0.05 else commit_ts + lag,
                "old_row": None if op == "c" else old_row,
                "new_row": latest_by_key[key],
            }
        )
    return _simulate_delivery(rng, changes)


def _generate_uploads(rng: random.Random) -> list[dict]:
    ids = ["new", None, "😀" * 40, "x" * 41, *IDS[ITEMS][:20]]
    return [
        {
            "line_no": n,
            "id": _choose_skewed(rng, ids),
            **_generate_row(rng, ITEMS, 0.07),
        }
        for n in rng.sample(range(500), 90)
    ]


def _scan(rng: random.Random) -> Tables:
    chunks = [
        (index, start_key, *sorted(rng.sample(range(500), 2)))
        for index, start_key in enumerate(["", "2", "45", "😀"])
    ]
    return {
        "item_scan_chunks": [dict(zip(CHUNK_SCHEMA, chunk)) for chunk in chunks],
        "item_scan_rows": [
            {
                "read_no": n,
                "id": _choose_skewed(rng, IDS[ITEMS]),
                **_generate_row(rng, ITEMS),
            }
            for n in range(120)
        ],
    }


def _generate_messages(
    rng: random.Random, make_payload: Callable[[random.Random], dict]
) -> list[dict]:
    messages = []
    for offset in rng.sample(range(450), 400):
        payload = json.dumps(
            make_payload(rng),
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, None, 1]),
        )
        base_time = rng.choice([MIDNIGHT] * 8 + [DST_GAP_TIME, datetime(1970, 1, 1)])
        seconds = rng.choice(
            [
                -900,
                -600,
                -300,
                -1e-6,
                0,
                0,
                0,
                1,
                1,
                17.25,
                150,
                299.999999,
                300,
                600.000001,
                4000,
            ]
        )
        record = {
            "msg_time": base_time + timedelta(seconds=seconds),
            "payload": (
                rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.08 else payload
            ),
        }
        if messages and rng.random() < 0.05:
            record = {name: messages[-1][name] for name in record}
        partition = _choose_skewed(rng, [5, 0, 1])
        key = _choose_skewed(rng, ["hub", None, "", "r1"])
        messages.append(
            {
                "topic_partition": partition,
                "msg_offset": 2**33 + offset,
                "msg_key": key,
                **record,
            }
        )
    return _simulate_delivery(rng, messages)


def _generate_metric_event(rng: random.Random) -> dict:
    resource_ids = [
        "hub",
        None,
        "n/a",
        "",
        "a$b",
        "a",
        7,
        "7",
        "节点",
        *[f"r{number}" for number in range(8)],
    ]
    edge_case_values = [
        None,
        "5",
        " -5 ",
        "3.5",
        "junk",
        True,
        [1],
        5.75,
        -0.5,
        1e3,
        2**53 + 1,
        2**63,
        "9" * 20,
    ]
    event = {
        "resource": rng.choice(["host", "vm", None, True]),
        "resource_id": _choose_skewed(rng, resource_ids),
        "metric": rng.choice(["load"] * 6 + [None, "c", "b$c"]),
        "value": (
            rng.choice([0, 5, 5, 5, 10, 15])
            if rng.random() < 0.8
            else rng.choice(edge_case_values)
        ),
        "parent_id": rng.choice([*resource_ids, None, "silent"]),
        **rng.choice(
            [
                {},
                {},
                {"time": "boot"},
                {"Value": 0.1234565},
                {"a/b~": {"": [[], {}, None, [False]]}},
            ]
        ),
    }
    return (
        {}
        if rng.random() < 0.02
        else {name: value for name, value in event.items() if rng.random() < 0.96}
    )


def _generate_cdc_envelope(rng: random.Random) -> dict:
    timestamps = [
        "2025-03-09 02:30:00",
        "2025-03-01T10:00:00.123999999",
        "2025-02-30 00:00:00",
        "2025-03-01",
        7,
        None,
    ]

    def generate_row_image() -> object:
        row = {
            "id": _choose_skewed(rng, ["1", "2", "3", "", "4", "5", "6", 7, None]),
            "name": rng.choice(["Ana", 7, None]),
            "age": rng.choice([30, "30", 30.5, 2**31]),
            "price": rng.choice([-5, 2**53 + 1, 2**63]),
            "utime": rng.choice(timestamps),
        }
        return rng.choice([row] * 10 + [None, "text"])

    table = rng.choice(["users", "orders", "order_items"] * 3 + ["coupons", 7, None])
    source = {"table": table, "pos": rng.choice([*range(12), "3", 1.5, 2**63, None])}
    return {
        "before": generate_row_image(),
        "after": generate_row_image(),
        "source": source,
        "op": rng.choice("rcuudU"),
    }

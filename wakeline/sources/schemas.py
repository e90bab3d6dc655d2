"""Schemas for the shop's tables, their change logs and the message topics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

ROW_TIMESTAMPS_SCHEMA = {"ctime": "timestamp_ntz", "utime": "timestamp_ntz"}

MESSAGE_SCHEMA = {
    "topic_partition": "bigint",
    "msg_offset": "bigint",
    "msg_time": "timestamp_ntz",
    "msg_key": "string",
    "payload": "string",
}
MESSAGE_ID = ["topic_partition", "msg_offset"]
MESSAGE_ORDER = ["msg_time", "topic_partition", "msg_offset"]

METRIC_EVENT_SCHEMA = {
    "resource": "string",
    "resource_id": "string",
    "metric": "string",
    "value": "bigint",
    "parent_id": "string",
}
SERIES_KEY = ["resource_id", "metric"]

GAUGE_TOPIC = "resource_messages"
COUNTER_TOPIC = "counter_messages"
CHANGE_TOPIC = "change_messages"
METRIC_TOPICS = (GAUGE_TOPIC, COUNTER_TOPIC)


def pick_columns(columns: Columns, names: Iterable[str]) -> dict[str, str]:
    return {name: columns[name] for name in names}


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def to_struct_ddl(columns: Columns) -> str:
    return f"struct<{to_ddl(columns)}>"


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast the declared columns by name, dropping the rest. Raise ``ValueError`` if any are missing."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in existing_columns]
    if missing_columns:
        raise ValueError(f"declared columns are missing: {', '.join(missing_columns)}")
    return df.selectExpr(
        *[
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        ]
    )


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A database table with the string primary key ``id``, and the names of its snapshot and change log."""

    name: str
    snapshot: str
    log: str
    fields: Columns
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        return {"id": "string", **self.fields}

    @property
    def log_columns(self) -> dict[str, str]:
        return {
            "seq": "bigint",
            "op": "string",
            "id": "string",
            "commit_ts": "timestamp_ntz",
            "landed_ts": "timestamp_ntz",
            "old_row": to_struct_ddl(self.fields),
            "new_row": to_struct_ddl(self.fields),
        }


USERS = SourceTable(
    name="users",
    snapshot="shop_users",
    log="user_changes",
    fields={
        "name": "string",
        "age": "int",
        "gender": "string",
        **ROW_TIMESTAMPS_SCHEMA,
    },
    required=("id", "name"),
    max_lengths={"id": 40, "name": 256},
)
PRODUCTS = SourceTable(
    name="products",
    snapshot="shop_products",
    log="product_changes",
    fields={"title": "string", "price": "bigint", **ROW_TIMESTAMPS_SCHEMA},
    required=("id", "title"),
    max_lengths={"id": 40, "title": 256},
)
ORDERS = SourceTable(
    name="orders",
    snapshot="shop_orders",
    log="order_changes",
    fields={"amount": "bigint", "user_id": "string", **ROW_TIMESTAMPS_SCHEMA},
    required=("id", "user_id"),
    max_lengths={"id": 40, "user_id": 256},
)
ITEMS = SourceTable(
    name="order_items",
    snapshot="shop_order_items",
    log="item_changes",
    fields={
        "product_id": "string",
        "order_id": "string",
        "price": "bigint",
        "quantity": "int",
        "discount": "bigint",
        **ROW_TIMESTAMPS_SCHEMA,
    },
    required=("id", "product_id", "order_id", "price", "quantity", "discount"),
    max_lengths={"id": 40, "product_id": 40, "order_id": 40},
)
SHOP_TABLES = (USERS, PRODUCTS, ORDERS, ITEMS)

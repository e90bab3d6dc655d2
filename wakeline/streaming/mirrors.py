"""Table mirrors that maintain the current row per key from a CDC stream.

Each batch is deduplicated to the latest change per key, which is stored with its log position. Versions are resolved
by position at read time (merge-on-read), so a batch never reads or rewrites stored data, and changes may arrive out
of order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import json
from wakeline.operators.changelog import to_write_rows, get_latest_per_key
from wakeline.operators.decode import repartition_for_parsing, with_raw_json_fields
from wakeline.operators.envelopes import (
    explode_change_events,
    get_invalid_envelopes,
    parse_envelopes,
)
from wakeline.session import run_concurrently
from wakeline.sinks.indexes import ITEMS_MIRROR, USERS_MIRROR, MirrorIndex
from wakeline.sinks.keyed import KeyedTable
from wakeline.sinks.quarantine import Quarantine
from wakeline.sources.schemas import (
    CHANGE_TOPIC,
    ITEMS,
    MESSAGE_SCHEMA,
    MESSAGE_ORDER,
    ORDERS,
    USERS,
    pick_columns,
)
from wakeline.sql_fragments import (
    CHANGE_EVENTS_SQL,
    current_sql,
    json_integer_sql,
    json_string_sql,
    millis_sql,
)
from wakeline.storage import cached
from wakeline.streaming.handover import TableJob
from wakeline.streaming.job import TopicJob

ROUTED_TABLES = (USERS.name, ORDERS.name, ITEMS.name)
ROUTED_FIELDS = {
    **pick_columns(USERS.fields, ["name", "age"]),
    **pick_columns(ORDERS.fields, ["amount", "user_id"]),
    **pick_columns(ITEMS.fields, ["product_id", "order_id", "price"]),
}


@dataclass(kw_only=True)
class TableMirror(TableJob):
    """Replicates a table to a document index by loading its snapshot and then applying its changes.

    ``write_parallelism`` is the number of tasks that write each batch of changes; ``None`` lets Spark decide. The
    snapshot is written by the tasks that read it, without a shuffle.
    """

    mirror: ClassVar[MirrorIndex]
    adjustable = ("write_parallelism",)

    write_parallelism: int | None = None
    index_name: str | None = None

    def __post_init__(self) -> None:
        self.index = self.mirror.index(
            self.spark, self.output, self.sender, self.index_name
        )

    def prepare(self) -> None:
        self.load(self.first_records(self.mirror.table, self.mirror.fields))

    def load(self, snapshot_df: DataFrame) -> None:
        self.index.replace(to_write_rows(snapshot_df))

    def stream(self) -> DataFrame:
        return self.later_records(self.mirror.table, self.mirror.fields)

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.index.write(
            to_write_rows(get_latest_per_key(batch_df, ["id"], ["seq"])),
            tag,
            self.write_parallelism,
        )

    def result(self) -> DataFrame:
        return self.index.read()


class UsersMirror(TableMirror):
    """Maintains the users index."""

    name = "users"
    mirror = USERS_MIRROR


@dataclass(kw_only=True)
class OrderItemsMirror(TableMirror):
    """Maintains the order items index."""

    name = "order_items"
    mirror = ITEMS_MIRROR

    write_parallelism: int | None = 5


@dataclass(kw_only=True)
class ChangeTopicMirror(TopicJob):
    """Routes a topic of raw CDC envelopes to one keyed table per source table.

    Rows are stored as full JSON row images, so adding a column to a source table requires no migration.
    """

    name = "change_topic"

    topic: str = CHANGE_TOPIC

    def __post_init__(self) -> None:
        rank_schema = {"pos": "bigint", **pick_columns(MESSAGE_SCHEMA, MESSAGE_ORDER)}
        schema = {"id": "string", **rank_schema, "row_json": "string"}
        self.tables = {
            name: KeyedTable(
                self.spark,
                f"{self.output}/{self.name}/{name}",
                schema,
                ["id"],
                rank=rank_schema,
            )
            for name in ROUTED_TABLES
        }
        self.quarantine = Quarantine(self.spark, self.output, self.name)

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        def write_table_changes(table_name: str) -> None:
            table = self.tables[table_name]
            events_df = explode_change_events(
                envelopes_df.filter(F.col("table_name") == table_name)
            )
            table.append(
                to_write_rows(get_latest_per_key(events_df, table.keys, table.rank)),
                tag,
            )

        with cached(parse_envelopes(repartition_for_parsing(batch_df))) as envelopes_df:
            self.quarantine.add(get_invalid_envelopes(envelopes_df), tag)
            run_concurrently(
                self.spark, [partial(write_table_changes, name) for name in self.tables]
            )

    def result(self) -> DataFrame:
        table_dfs = [
            table.read().withColumn("table_name", F.lit(name))
            for name, table in self.tables.items()
        ]
        rows_df = with_raw_json_fields(
            reduce(DataFrame.unionByName, table_dfs).withColumnRenamed(
                "row_json", "payload"
            ),
            ROUTED_FIELDS,
        )
        return rows_df.select(
            "table_name",
            "id",
            "pos",
            *[_parse_integer_field(*field) for field in ROUTED_FIELDS.items()],
        )


def _parse_integer_field(name: str, sql_type: str) -> Column:
    if sql_type == "string":
        return json.parse_string_strict(f"texts.{name}").alias(name)
    return json.parse_integer_strict(f"texts.{name}", sql_type).alias(name)


def users_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the snapshot and all changes, and return the users index."""
    return UsersMirror.run_once(spark, data_dir)


def order_items_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the snapshot and all changes, and return the order items index."""
    return OrderItemsMirror.run_once(spark, data_dir)


def change_topic_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole CDC topic and return the current users, orders and order items."""
    return ChangeTopicMirror.run_once(spark, data_dir)


_TIMES_SQL = f"{millis_sql('ctime')} AS ctime, {millis_sql('utime')} AS utime"

USERS_MIRROR_SQL = f"SELECT id, name, age, {_TIMES_SQL} FROM {current_sql(USERS)}"

ORDER_ITEMS_MIRROR_SQL = (
    f"SELECT id, product_id, order_id, price, {_TIMES_SQL} FROM {current_sql(ITEMS)}"
)

CHANGE_TOPIC_MIRROR_SQL = f"""
    SELECT table_name, id, pos, {json_string_sql("row_json", "name")} AS name,
           {json_integer_sql("row_json", "age", "INT")} AS age, {json_integer_sql("row_json", "amount")} AS amount,
           {json_string_sql("row_json", "user_id")} AS user_id,
           {json_string_sql("row_json", "product_id")} AS product_id,
           {json_string_sql("row_json", "order_id")} AS order_id, {json_integer_sql("row_json", "price")} AS price
    FROM {CHANGE_EVENTS_SQL} WHERE table_name IN {ROUTED_TABLES}
    QUALIFY op <> 'd' AND 1 = row_number() OVER (
        PARTITION BY table_name, id ORDER BY pos DESC, msg_time DESC, topic_partition DESC, msg_offset DESC)"""

"""The shop's document indexes, updated by streaming jobs and backfilled or repaired by batch jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from wakeline.sinks.bulk import BulkSender
from wakeline.sinks.index import DocumentIndex
from wakeline.sources.schemas import ITEMS, ORDERS, USERS, SourceTable, pick_columns

_ID_SCHEMA = {"id": "string"}


@dataclass(frozen=True)
class MirrorIndex:
    """An index with one document per source table row, containing its ``id`` and ``fields``."""

    table: SourceTable
    index_name: str
    fields: tuple[str, ...]

    def index(
        self,
        spark: SparkSession,
        root: str,
        sender: BulkSender | None = None,
        name: str | None = None,
    ) -> DocumentIndex:
        """Return the index, with document versions ranked by the ``seq`` of their change events."""
        fields = pick_columns(self.table.columns, ["id", *self.fields])
        return DocumentIndex(
            spark,
            root,
            name or self.index_name,
            _ID_SCHEMA,
            fields,
            rank={"seq": "bigint"},
            sender=sender,
        )


USERS_MIRROR = MirrorIndex(USERS, "users_sink", ("name", "age", "ctime", "utime"))
ORDERS_MIRROR = MirrorIndex(
    ORDERS, "orders_sink", ("amount", "user_id", "ctime", "utime")
)
ITEMS_MIRROR = MirrorIndex(
    ITEMS, "order_items_view", ("product_id", "order_id", "price", "ctime", "utime")
)


def spend_index(
    spark: SparkSession,
    root: str,
    sender: BulkSender | None = None,
    name: str | None = None,
) -> DocumentIndex:
    return DocumentIndex(
        spark,
        root,
        name or "user_prices_sink",
        _ID_SCHEMA,
        {**_ID_SCHEMA, "price1": "bigint"},
        sender=sender,
    )


def sales_index(
    spark: SparkSession,
    root: str,
    sender: BulkSender | None = None,
    name: str | None = None,
) -> DocumentIndex:
    return DocumentIndex(
        spark,
        root,
        name or "products_sale_sink",
        _ID_SCHEMA,
        {**_ID_SCHEMA, "quantity": "bigint"},
        sender=sender,
    )

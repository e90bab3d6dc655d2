"""Incrementally maintained row-level views of orders and their items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import narrow_to_bigint, widen_to_decimal
from wakeline.operators.changelog import get_latest_per_key, sum_signed_measures
from wakeline.operators.frequent import find_hot_values
from wakeline.operators.joins import salted_join
from wakeline.session import run_concurrently
from wakeline.sinks.keyed import with_deletes
from wakeline.sinks.tracked import SNAPSHOT
from wakeline.sources.schemas import ITEMS, ORDERS, USERS, pick_columns, to_struct_ddl
from wakeline.sql_fragments import current_sql, order_lines_sql
from wakeline.storage import cached
from wakeline.streaming.incremental import (
    IncrementalJoin,
    TableDeltas,
    IncrementalViewJob,
)

NESTED_ITEM_FIELDS = pick_columns(
    ITEMS.columns, ["id", "product_id", "price", "quantity"]
)


class OrderLines(IncrementalViewJob):
    """Maintains one document per order item with a matching order, enriched with the order's user and amount."""

    name = "order_lines"
    inputs = {ITEMS: ("order_id", "product_id", "price"), ORDERS: ("user_id", "amount")}

    def __post_init__(self) -> None:
        super().__post_init__()
        key_schema = {"item_id": "string"}
        item_schema = pick_columns(ITEMS.fields, self.inputs[ITEMS])
        items_ledger = self.ledger(
            "items_by_order", {**item_schema, **key_schema}, {"copies": "bigint"}
        )
        self.lines = IncrementalJoin(items_ledger, self.tracked[ORDERS], "order_id")
        self.index = self.new_index(
            key_schema,
            {**item_schema, **pick_columns(ORDERS.fields, self.inputs[ORDERS])},
        )

    def revise(self, deltas: TableDeltas, tag: str) -> None:
        items_df = deltas[ITEMS].withColumnsRenamed(
            {"id": "item_id", "weight": "copies"}
        )
        lines_df = self.lines.revise(items_df, deltas[ORDERS], tag)
        if tag != SNAPSHOT:
            # After netting, an item has at most one retraction and one insert. A retraction alone is a delete.
            lines_df = get_latest_per_key(
                sum_signed_measures(lines_df, list(self.index.fields), ["copies"]),
                ["item_id"],
                ["copies"],
            )
        self.publish(lines_df.withColumn("deleted", F.col("copies") < 0), tag)


class OrderDocuments(IncrementalViewJob):
    """Maintains one nested document per order, with its buyer's name and its items.

    Each batch rebuilds the documents affected by a change to the order, its items or its user's name.
    """

    name = "order_documents"
    inputs = {
        ITEMS: ("order_id", "product_id", "price", "quantity"),
        ORDERS: ("amount", "user_id"),
        USERS: ("name",),
    }

    def __post_init__(self) -> None:
        super().__post_init__()
        measures = {"weight": "bigint"}
        self.items_by_order = self.ledger(
            "items_by_order", {"order_id": "string", **NESTED_ITEM_FIELDS}, measures
        )
        self.orders_by_user = self.ledger(
            "orders_by_user", pick_columns(ORDERS.columns, ["user_id", "id"]), measures
        )
        document_schema = {
            **pick_columns(ORDERS.fields, self.inputs[ORDERS]),
            "user_name": "string",
            "item_count": "bigint",
            "total_price": "bigint",
            "order_lines": f"array<{to_struct_ddl(NESTED_ITEM_FIELDS)}>",
        }
        self.index = self.new_index({"id": "string"}, document_schema)

    def revise(self, deltas: TableDeltas, tag: str) -> None:
        if tag == SNAPSHOT:
            self._start_from(deltas)
            return
        run_concurrently(
            self.spark,
            [
                lambda: self.items_by_order.append(
                    deltas[ITEMS], tag, batch=deltas[ITEMS]
                ),
                lambda: self.orders_by_user.append(
                    deltas[ORDERS], tag, batch=deltas[ORDERS]
                ),
            ],
        )
        # Extra candidates are harmless, since rebuilding an unchanged order produces the same document.
        with cached(self._touched_orders(deltas, tag)) as ids_df, cached(
            self.tracked[ORDERS].candidates(ids_df)
        ) as orders_df:
            # The first lookup populates the cache. If run concurrently, both lookups would compute the orders.
            users_df = self.tracked[USERS].candidates(
                orders_df.selectExpr("user_id AS id")
            )
            items_df = self.items_by_order.candidates(
                orders_df.selectExpr("id AS order_id"), ["order_id"]
            )
            self.publish(
                with_deletes(
                    build_order_documents(orders_df, items_df, users_df),
                    ids_df,
                    ["id"],
                    kept=orders_df,
                ),
                tag,
            )

    def _start_from(self, snapshots: TableDeltas) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self.items_by_order.append_netted(snapshots[ITEMS], SNAPSHOT),
                lambda: self.orders_by_user.append_netted(snapshots[ORDERS], SNAPSHOT),
                lambda: self.publish(
                    build_order_documents(
                        snapshots[ORDERS], snapshots[ITEMS], snapshots[USERS]
                    ),
                    SNAPSHOT,
                ),
            ],
        )

    def _touched_orders(self, deltas: TableDeltas, tag: str) -> DataFrame:
        """Return the IDs of the orders to rebuild.

        An order reassigned to another user is already in the deltas, so looking up users' pre-batch orders is enough.
        """
        changed_users_df = deltas[USERS].selectExpr("id AS user_id")
        prior_orders_df = self.orders_by_user.amounts_to_join(
            changed_users_df, ["user_id"], before=tag
        )
        # No aggregation by user follows this join, so AQE can split a hot user's skewed partition.
        user_orders_df = prior_orders_df.join(changed_users_df, "user_id", "left_semi")
        item_orders_df = (
            deltas[ITEMS].filter("order_id IS NOT NULL").selectExpr("order_id AS id")
        )
        return (
            deltas[ORDERS]
            .select("id")
            .union(item_orders_df)
            .union(user_orders_df.select("id"))
            .distinct()
        )


def build_order_documents(
    orders_df: DataFrame, items_df: DataFrame, users_df: DataFrame
) -> DataFrame:
    """Enrich each order with its user's name and its items sorted by ID. ``orders_df`` should be stored or cached."""
    lines_df = (
        items_df.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sum(widen_to_decimal("price")).alias("total_price"),
            F.sort_array(F.collect_list(F.struct(*NESTED_ITEM_FIELDS))).alias(
                "order_lines"
            ),
        )
    )
    user_names_df = users_df.selectExpr("id AS user_id", "name AS user_name")
    enriched_df = salted_join(
        orders_df,
        user_names_df,
        "user_id",
        find_hot_values(orders_df, "user_id"),
        ["id"],
        "left",
    )
    nested_df = enriched_df.join(
        lines_df.withColumnRenamed("order_id", "id"), "id", "left"
    )
    output_columns = {
        "total_price": narrow_to_bigint("total_price"),
        "order_lines": F.nvl("order_lines", F.array()),
    }
    return nested_df.withColumns(output_columns).fillna(
        0, ["item_count", "total_price"]
    )


def order_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the snapshots and all changes, and return order items joined to their orders."""
    return OrderLines.run_once(spark, data_dir)


def order_documents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the snapshots and all changes, and return the nested order documents."""
    return OrderDocuments.run_once(spark, data_dir)


ORDER_LINES_SQL = f"SELECT item_id, order_id, product_id, price, user_id, amount FROM {order_lines_sql()}"

ORDER_DOCUMENTS_SQL = f"""
    SELECT o.id, o.amount, o.user_id, u.name AS user_name, count(i.id) AS item_count,
           coalesce(sum(i.price), 0)::BIGINT AS total_price,
           coalesce(list({{id: i.id, product_id: i.product_id, price: i.price, quantity: i.quantity}} ORDER BY i.id)
                    FILTER (i.id IS NOT NULL), []) AS order_lines
    FROM {current_sql(ORDERS)} o
    LEFT JOIN {current_sql(USERS)} u ON u.id = o.user_id
    LEFT JOIN {current_sql(ITEMS)} i ON i.order_id = o.id
    GROUP BY 1, 2, 3, 4"""

"""Near-real-time sales metrics and order alerts computed directly from the CDC streams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import narrow_to_bigint
from wakeline.functions.times import add_seconds, window_start
from wakeline.operators.folds import WINDOW_SECONDS
from wakeline.operators.joins import join_null_safe
from wakeline.session import run_concurrently
from wakeline.sinks.keyed import KeyedTable, Ledger
from wakeline.sinks.table import Table
from wakeline.sources.schemas import ITEMS, ORDERS
from wakeline.sql_fragments import window_sql
from wakeline.storage import cached
from wakeline.streaming.job import StreamJob

ITEM_TIMEOUT_SECONDS = 300


@dataclass(kw_only=True)
class ProductNetSales(StreamJob):
    """Maintains added and withdrawn item counts and net price per product and commit-time window.

    Changes are appended to a ledger as deltas, so the only state lookup in a batch is for deduplication.
    """

    name = "product_net_sales"

    window_seconds: int = WINDOW_SECONDS

    def __post_init__(self) -> None:
        image_type = "struct<product_id string, price bigint>"
        schema = {
            "seq": "bigint",
            "id": "string",
            "commit_ts": "timestamp_ntz",
            "withdrawn": image_type,
            "added": image_type,
        }
        self.seen = Table(
            self.spark, f"{self.state}/changes", schema, time_column="commit_ts"
        )
        keys = {"product_id": "string", "window_start": "timestamp_ntz"}
        measures = {
            "added": "bigint",
            "withdrawn": "bigint",
            "net_price": "decimal(38,0)",
        }
        self.windows = Ledger(
            self.spark, f"{self.output}/{self.name}", {**keys, **measures}, keys
        )

    def stream(self) -> DataFrame:
        return self.source.change_stream(ITEMS).selectExpr(
            "seq",
            "id",
            "commit_ts",
            "IF(op = 'c' OR old_row IS NULL, NULL, struct(old_row.product_id, old_row.price)) AS withdrawn",
            "IF(op = 'd' OR new_row IS NULL, NULL, struct(new_row.product_id, new_row.price)) AS added",
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            changes = self.seen.append_new(batch_df, ["seq", "id", "commit_ts"], tag)
        row_images = changes.select(
            window_start("commit_ts", self.window_seconds).alias("window_start"),
            F.expr("stack(2, added, 1, withdrawn, -1) AS (image, sign)"),
        )
        deltas = row_images.filter("image IS NOT NULL").selectExpr(
            "image.product_id",
            "window_start",
            "IF(sign > 0, 1, 0) AS added",
            "IF(sign < 0, 1, 0) AS withdrawn",
            "sign * CAST(coalesce(image.price, 0) AS decimal(38,0)) AS net_price",
        )
        self.windows.append(deltas, tag)

    def result(self) -> DataFrame:
        return self.windows.read().withColumn(
            "net_price", narrow_to_bigint("net_price")
        )


@dataclass(kw_only=True)
class OrdersWithoutItems(StreamJob):
    """Tracks order inserts with no matching item insert within the ``patience_seconds`` timeout.

    An alert is written as soon as an unmatched order arrives and retracted when a matching item arrives. Consumers
    that need only overdue orders should filter on the stored ``due_ts``.

    Time is bucketed into slots the length of the timeout. If an order has any match, the last item in its own slot or
    the first in the next slot is one, so the state needs only two item timestamps per order and slot.
    """

    name = "orders_without_items"

    patience_seconds: int = ITEM_TIMEOUT_SECONDS

    def __post_init__(self) -> None:
        self.slot = {"order_id": "string", "slot": "timestamp_ntz"}
        time_cols = {"last_in_slot": "timestamp_ntz", "first_in_next": "timestamp_ntz"}
        self.item_times = Table(
            self.spark,
            f"{self.state}/item_times",
            {**self.slot, **time_cols},
            time_column="slot",
        )
        order_cols = {
            "seq": "bigint",
            "commit_ts": "timestamp_ntz",
            "due_ts": "timestamp_ntz",
            "user_id": "string",
        }
        self.alerts = KeyedTable(
            self.spark,
            f"{self.output}/{self.name}",
            {**self.slot, **order_cols},
            [*self.slot, "seq"],
            time_column="slot",
        )

    def stream(self) -> DataFrame:
        orders, items = (
            self.source.change_stream(table).filter("op = 'c'")
            for table in (ORDERS, ITEMS)
        )
        inserts = orders.selectExpr(
            "seq", "id AS order_id", "commit_ts", "new_row.user_id"
        ).unionByName(
            items.select("new_row.order_id", "commit_ts").filter(
                "order_id IS NOT NULL"
            ),
            allowMissingColumns=True,
        )
        return inserts.withColumn(
            "slot", window_start("commit_ts", self.patience_seconds)
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            new_orders = batch_df.filter("seq IS NOT NULL")
            new_items = self.item_times.append(
                self._summarised(batch_df.filter("seq IS NULL")), tag
            )
            old_alerts, old_items = run_concurrently(
                self.spark,
                [
                    lambda: self.alerts.lookup(new_items, self.slot, before=tag),
                    lambda: self.item_times.candidates(
                        new_orders, self.slot, before=tag
                    ),
                ],
            )
            orders_with_deadline = new_orders.withColumn(
                "due_ts", add_seconds("commit_ts", self.patience_seconds)
            )
            candidates = old_alerts.withColumn("listed", F.lit(True)).unionByName(
                orders_with_deadline, allowMissingColumns=True
            )
            orders = candidates.groupBy(*orders_with_deadline.columns).agg(
                F.max("listed").alias("listed")
            )
            joined = join_null_safe(
                orders,
                self._merged(new_items.unionByName(old_items)),
                self.slot,
                "left",
            )
            has_item = F.expr(
                "coalesce(last_in_slot >= commit_ts OR first_in_next <= due_ts, false)"
            )
            self.alerts.append(
                joined.withColumn("deleted", has_item).filter("listed OR NOT deleted"),
                tag,
            )

    def result(self) -> DataFrame:
        return self.alerts.read().select("seq", "order_id", "commit_ts", "user_id")

    def _summarised(self, items: DataFrame) -> DataFrame:
        with_previous_slot = items.withColumn(
            "slot_before", add_seconds("slot", -self.patience_seconds)
        )
        unpivot = "stack(2, slot, commit_ts, NULL, slot_before, NULL, commit_ts) AS (slot, last_in_slot, first_in_next)"
        return self._merged(with_previous_slot.selectExpr("order_id", unpivot))

    def _merged(self, item_times: DataFrame) -> DataFrame:
        return item_times.groupBy(*self.slot).agg(
            F.max("last_in_slot").alias("last_in_slot"),
            F.min("first_in_next").alias("first_in_next"),
        )


def product_net_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all changes and return net sales per product and 5-minute window."""
    return ProductNetSales.run_once(spark, data_dir)


def orders_without_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all changes and return the order inserts with no matching item within five minutes."""
    return OrdersWithoutItems.run_once(spark, data_dir)


PRODUCT_NET_SALES_SQL = f"""
    WITH changes AS (SELECT DISTINCT * FROM item_changes)
    SELECT image.product_id, {window_sql("commit_ts", WINDOW_SECONDS)} AS window_start,
           count(*) FILTER (sign = 1) AS added, count(*) FILTER (sign = -1) AS withdrawn,
           coalesce(sum(sign * image.price), 0)::BIGINT AS net_price
    FROM (SELECT commit_ts, new_row AS image, 1 AS sign FROM changes WHERE op <> 'd'
          UNION ALL SELECT commit_ts, old_row, -1 FROM changes WHERE op <> 'c')
    WHERE image IS NOT NULL GROUP BY 1, 2"""

ORDERS_WITHOUT_ITEMS_SQL = f"""
    SELECT DISTINCT seq, id AS order_id, commit_ts, new_row.user_id
    FROM order_changes o
    WHERE op = 'c' AND NOT EXISTS (
        FROM item_changes i
        WHERE i.op = 'c' AND i.new_row.order_id = o.id
          AND i.commit_ts BETWEEN o.commit_ts AND o.commit_ts + to_seconds({ITEM_TIMEOUT_SECONDS}))"""

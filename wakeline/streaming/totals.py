"""Incrementally maintained sums and counts over the join of order items and orders."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.documents import document_id
from wakeline.operators.spend import (
    SPEND_MEASURES,
    total_price,
    apply_weights,
    with_spend,
)
from wakeline.sinks.indexes import sales_index, spend_index
from wakeline.sinks.keyed import with_deletes
from wakeline.sinks.tracked import SNAPSHOT
from wakeline.sources.schemas import ITEMS, ORDERS, USERS, Columns, pick_columns
from wakeline.sql_fragments import current_sql, order_lines_sql
from wakeline.storage import cached
from wakeline.streaming.incremental import (
    IncrementalJoin,
    TableDeltas,
    IncrementalViewJob,
    apply_deltas_to_totals,
)

LEADERBOARD_SIZE = 100


class OrderLineTotals(IncrementalViewJob):
    """Aggregates order items that have a matching order, grouped by fields from either table."""

    inputs = {ITEMS: ("order_id", "price"), ORDERS: ("user_id",)}
    group: ClassVar[Columns] = {"user_id": "string"}
    measures: ClassVar[Columns] = SPEND_MEASURES

    def __post_init__(self) -> None:
        super().__post_init__()
        item_keys = pick_columns(
            ITEMS.fields,
            ["order_id", *[name for name in self.group if name in ITEMS.fields]],
        )
        self.lines = IncrementalJoin(
            self.ledger("per_order", item_keys, self.measures),
            self.tracked[ORDERS],
            "order_id",
        )
        self.totals = self.ledger("totals", self.group, self.measures)

    def measure(self, items_df: DataFrame) -> DataFrame:
        """Compute signed measures from each item's ``weight``."""
        return apply_weights(with_spend(items_df), SPEND_MEASURES)

    def revised_totals(self, deltas: TableDeltas, tag: str) -> DataFrame:
        """Apply the deltas and return the changed groups' new totals, flagging empty groups as ``deleted``."""
        lines_df = self.lines.revise(self.measure(deltas[ITEMS]), deltas[ORDERS], tag)
        return apply_deltas_to_totals(self.totals, lines_df, tag).withColumn(
            "deleted", F.col("item_count") == 0
        )


class UserSpend(OrderLineTotals):
    """Maintains total spend per user."""

    name = "user_prices"

    def __post_init__(self) -> None:
        super().__post_init__()
        self.index = spend_index(self.spark, self.output, self.sender, self.index_name)

    def revise(self, deltas: TableDeltas, tag: str) -> None:
        totals_df = self.revised_totals(deltas, tag)
        self.publish(
            totals_df.withColumns({"id": F.col("user_id"), "price1": total_price()}),
            tag,
        )


class ProductSales(OrderLineTotals):
    """Maintains the count of order items sold per product."""

    name = "product_sales"
    inputs = {ITEMS: ("order_id", "product_id"), ORDERS: ()}
    group = {"product_id": "string"}
    measures = {"item_count": "bigint"}

    def __post_init__(self) -> None:
        super().__post_init__()
        self.index = sales_index(self.spark, self.output, self.sender, self.index_name)

    def measure(self, items_df: DataFrame) -> DataFrame:
        return items_df.withColumnRenamed("weight", "item_count")

    def revise(self, deltas: TableDeltas, tag: str) -> None:
        totals_df = self.revised_totals(deltas, tag)
        self.publish(
            totals_df.withColumnsRenamed(
                {"product_id": "id", "item_count": "quantity"}
            ),
            tag,
        )


class UserProductSpend(OrderLineTotals):
    """Maintains item count and spend under a composite key of user and product."""

    name = "user_product_spend"
    inputs = {ITEMS: ("order_id", "product_id", "price"), ORDERS: ("user_id",)}
    group = {"user_id": "string", "product_id": "string"}

    def __post_init__(self) -> None:
        super().__post_init__()
        self.index = self.new_index(
            self.group, {"quantity": "bigint", "price1": "bigint"}
        )

    def revise(self, deltas: TableDeltas, tag: str) -> None:
        totals_df = self.revised_totals(deltas, tag)
        self.publish(
            totals_df.withColumns(
                {"quantity": F.col("item_count"), "price1": total_price()}
            ),
            tag,
        )

    def result(self) -> DataFrame:
        return self.index.read().select(
            *self.group, document_id(self.group).alias("doc_id"), "quantity", "price1"
        )


class SegmentSpend(OrderLineTotals):
    """Maintains spend by gender and 10-year age band. Per-user totals are the child side of a second join, to users."""

    name = "segment_spend"
    inputs = {**OrderLineTotals.inputs, USERS: ("gender", "age")}

    def __post_init__(self) -> None:
        super().__post_init__()
        key_schema = {"gender": "string", "age_band": "bigint"}
        measures = {"buyers": "bigint", **SPEND_MEASURES}
        self.buyers = IncrementalJoin(
            self.ledger("buyers", self.group, measures), self.tracked[USERS], "user_id"
        )
        self.segments = self.ledger("segments", key_schema, measures)
        self.index = self.new_index(
            key_schema, {"buyers": "bigint", "item_count": "bigint", "price1": "bigint"}
        )

    def revise(self, deltas: TableDeltas, tag: str) -> None:
        buyer_delta_sql = "IF(item_count > 0, 1, 0) - IF(item_count - change.item_count > 0, 1, 0) AS buyers"
        per_user_df = self.revised_totals(deltas, tag).selectExpr(
            "user_id", "change.*", buyer_delta_sql
        )
        age = F.col("age").cast("bigint")
        banded_df = self.buyers.revise(per_user_df, deltas[USERS], tag).withColumn(
            "age_band", age - F.pmod(age, 10)
        )
        segments_df = apply_deltas_to_totals(self.segments, banded_df, tag)
        self.publish(
            segments_df.withColumns(
                {"price1": total_price(), "deleted": F.col("item_count") == 0}
            ),
            tag,
        )


@dataclass(kw_only=True)
class TopSpenders(OrderLineTotals):
    """Maintains a leaderboard of the top N users by spend.

    Most batches rank only the previous top N and the users whose totals changed. All other users ranked below the
    previous cutoff, so all totals are rescanned only if the cutoff drops or can't be determined.
    """

    name = "top_spenders"

    size: int = LEADERBOARD_SIZE

    def __post_init__(self) -> None:
        super().__post_init__()
        self.index = self.new_index(
            {"place": "int"}, {"id": "string", "price1": "bigint"}
        )

    def revise(self, deltas: TableDeltas, tag: str) -> None:
        changed_df = self.revised_totals(deltas, tag)
        if tag == SNAPSHOT:
            self.publish(self._ranked(_select_user_spend(changed_df)), tag)
            return
        prev_top_df = self.index.read(before=tag)
        unchanged_df = prev_top_df.join(
            changed_df.selectExpr("user_id AS id"), "id", "left_anti"
        ).select("id", "price1")
        with cached(
            self._ranked(unchanged_df.unionByName(_select_user_spend(changed_df)))
        ) as top_df:
            if not self._is_complete(top_df, prev_top_df):
                top_df = self._ranked(_select_user_spend(self.totals.read()))
            self.publish(with_deletes(top_df, prev_top_df, ["place"]), tag)

    def _ranked(self, spend_df: DataFrame) -> DataFrame:
        top_df = spend_df.orderBy(F.desc("price1"), "id").limit(self.size)
        sorted_users = F.sort_array(
            F.collect_list(
                F.struct(F.bitwise_not("price1").alias("rank"), "id", "price1")
            )
        )
        ranked_df = top_df.agg(sorted_users.alias("board")).select(
            F.posexplode("board").alias("position", "leader")
        )
        return ranked_df.selectExpr(
            "position + 1 AS place", "leader.id", "leader.price1"
        )

    def _is_complete(self, top_df: DataFrame, prev_top_df: DataFrame) -> bool:
        """Return True if no unchanged user outside the previous top N can qualify for the new top N."""
        prev_cutoff, new_cutoff = (
            df.orderBy(F.desc("place")).first() for df in (prev_top_df, top_df)
        )
        if prev_cutoff is None or new_cutoff is None or new_cutoff.place < self.size:
            return False
        return (-new_cutoff.price1, new_cutoff.id) <= (
            -prev_cutoff.price1,
            prev_cutoff.id,
        )


def _select_user_spend(totals_df: DataFrame) -> DataFrame:
    eligible_df = totals_df.filter("user_id IS NOT NULL AND priced_count > 0")
    return eligible_df.select(
        F.col("user_id").alias("id"), total_price().alias("price1")
    )


def user_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the snapshots and all changes, and return total spend per user."""
    return UserSpend.run_once(spark, data_dir)


def product_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the snapshots and all changes, and return the count of items sold per product."""
    return ProductSales.run_once(spark, data_dir)


def user_product_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the snapshots and all changes, and return item count and spend per user and product."""
    return UserProductSpend.run_once(spark, data_dir)


def segment_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the snapshots and all changes, and return buyer count, item count and spend per gender and age band."""
    return SegmentSpend.run_once(spark, data_dir)


def top_spenders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the snapshots and all changes, and return the leaderboard."""
    return TopSpenders.run_once(spark, data_dir)


USER_SPEND_SQL = f"SELECT user_id AS id, sum(price)::BIGINT AS price1 FROM {order_lines_sql()} GROUP BY 1"

PRODUCT_SALES_SQL = (
    f"SELECT product_id AS id, count(*) AS quantity FROM {order_lines_sql()} GROUP BY 1"
)

USER_PRODUCT_SPEND_SQL = f"""
    SELECT user_id, product_id, coalesce(user_id, 'n/a') || '$' || coalesce(product_id, 'n/a') AS doc_id,
           count(*) AS quantity, sum(price)::BIGINT AS price1
    FROM {order_lines_sql()} GROUP BY 1, 2"""

SEGMENT_SPEND_SQL = f"""
    SELECT gender, (floor(age / 10) * 10)::BIGINT AS age_band, count(DISTINCT u.id) AS buyers,
           count(*) AS item_count, sum(price)::BIGINT AS price1
    FROM {order_lines_sql()} l JOIN {current_sql(USERS)} u ON u.id = l.user_id GROUP BY 1, 2"""

TOP_SPENDERS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY price1 DESC, id))::INT AS place, id, price1
    FROM ({USER_SPEND_SQL}) WHERE id IS NOT NULL AND price1 IS NOT NULL QUALIFY place <= {LEADERBOARD_SIZE}"""

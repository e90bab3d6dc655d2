"""Daily and per-change deltas for the views over orders and items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.operators.changelog import sum_signed_measures
from wakeline.operators.frequent import find_hot_values
from wakeline.operators.replay import (
    build_child_deltas,
    compute_count_revisions,
    build_parent_existence_changes,
)
from wakeline.operators.spans import build_daily_spans, join_spans, spans_to_deltas
from wakeline.operators.spend import (
    SPEND_MEASURES,
    total_price,
    apply_weights,
    with_spend,
)
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import ITEMS, ORDERS, SourceTable
from wakeline.sql_fragments import records_sql


def order_lines_daily_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added to (``weight`` 1) or removed from (-1) the item-order join as of the end of each day."""
    source = ParquetSource(spark, data_dir)
    snapshot_df = source.snapshot(ITEMS)
    changelog_df = source.changes(ITEMS)
    hot_order_ids = find_hot_values(
        snapshot_df.select("order_id").union(changelog_df.select("new_row.order_id")),
        "order_id",
    )
    item_spans_df = build_daily_spans(
        snapshot_df, changelog_df, ["order_id", "product_id", "price"]
    ).withColumnRenamed("id", "item_id")
    deltas_df = spans_to_deltas(
        join_spans(item_spans_df, _build_buyer_spans(source), "order_id", hot_order_ids)
    )
    line_cols = ["order_id", "product_id", "price", "user_id"]
    net_deltas_df = sum_signed_measures(
        deltas_df.filter("change_day IS NOT NULL"),
        ["change_day", "item_id", *line_cols],
        ["weight"],
    )
    return net_deltas_df.select(
        "change_day", "item_id", F.col("weight").cast("int"), *line_cols
    )


def user_spend_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserts, updates and deletes of end-of-day user spend totals, with the old and new values."""
    source = ParquetSource(spark, data_dir)
    item_spans_df = build_daily_spans(
        source.snapshot(ITEMS), source.changes(ITEMS), ["order_id", "price"]
    )
    order_totals_df = sum_signed_measures(
        with_spend(item_spans_df), ["order_id", "from_day", "to_day"], SPEND_MEASURES
    )
    deltas_df = apply_weights(
        spans_to_deltas(
            join_spans(order_totals_df, _build_buyer_spans(source), "order_id")
        ),
        SPEND_MEASURES,
    )

    # Skew is not a concern for this window: its input has at most one row per user per day.
    user_window = Window.partitionBy("user_id").orderBy("change_day")
    new_totals = {name: F.sum(name).over(user_window) for name in SPEND_MEASURES}
    old_totals = {name: new_totals[name] - F.col(name) for name in SPEND_MEASURES}
    action = (
        F.when(old_totals["item_count"] == 0, "insert")
        .when(new_totals["item_count"] == 0, "delete")
        .otherwise("update")
    )
    revisions_df = sum_signed_measures(
        deltas_df, ["user_id", "change_day"], SPEND_MEASURES
    ).select(
        "change_day",
        F.col("user_id").alias("id"),
        action.alias("action"),
        total_price(old_totals["priced_count"], old_totals["price_sum"]).alias(
            "old_price1"
        ),
        total_price(new_totals["priced_count"], new_totals["price_sum"]).alias(
            "new_price1"
        ),
    )
    return revisions_df.filter(
        "change_day IS NOT NULL AND NOT (action = 'update' AND old_price1 <=> new_price1)"
    )


def product_sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a product's sold item count, with the delta and the resulting count."""
    source = ParquetSource(spark, data_dir)
    item_deltas_df = build_child_deltas(
        source.snapshot(ITEMS), source.changes(ITEMS), "order_id", "product_id"
    )
    existence_changes_df = build_parent_existence_changes(
        source.snapshot(ORDERS), source.changes(ORDERS)
    )
    return compute_count_revisions(item_deltas_df, existence_changes_df).selectExpr(
        "seq", "group AS id", "delta", "count AS quantity"
    )


def _build_buyer_spans(source: ParquetSource) -> DataFrame:
    order_spans_df = build_daily_spans(
        source.snapshot(ORDERS), source.changes(ORDERS), ["user_id"]
    )
    return order_spans_df.withColumnRenamed("id", "order_id")


def _end_of_day_rows_sql(table: SourceTable) -> str:
    return f"""(
        SELECT day_no, r.* FROM days JOIN {records_sql(table)} r ON coalesce(commit_ts::DATE, '-infinity') <= change_day
        QUALIFY row_number() OVER (PARTITION BY day_no, id ORDER BY seq DESC NULLS LAST) = 1 AND op <> 'd')"""


_DAILY_LINES_SQL = f"""
    days AS (
        SELECT change_day, row_number() OVER (ORDER BY change_day) AS day_no
        FROM (SELECT commit_ts::DATE AS change_day FROM order_changes UNION SELECT commit_ts::DATE FROM item_changes
              UNION SELECT '-infinity'::DATE)),
    lines AS (
        SELECT i.day_no, i.id AS item_id, i.order_id, i.product_id, i.price, o.user_id
        FROM {_end_of_day_rows_sql(ITEMS)} i JOIN {_end_of_day_rows_sql(ORDERS)} o ON i.order_id = o.id AND i.day_no = o.day_no)"""

ORDER_LINES_DAILY_DELTA_SQL = f"""
    WITH {_DAILY_LINES_SQL}, earlier AS (SELECT * REPLACE (day_no + 1 AS day_no) FROM lines)
    SELECT change_day, item_id, weight, order_id, product_id, price, user_id
    FROM (SELECT *, 1 AS weight FROM (FROM lines EXCEPT FROM earlier)
          UNION ALL SELECT *, -1 FROM (FROM earlier EXCEPT FROM lines))
    JOIN days USING (day_no) WHERE day_no > 1"""

USER_SPEND_DAILY_CHANGES_SQL = f"""
    WITH {_DAILY_LINES_SQL}, totals AS (SELECT day_no, user_id, sum(price)::BIGINT AS price1 FROM lines GROUP BY ALL)
    SELECT change_day, coalesce(a.user_id, b.user_id) AS id,
           CASE WHEN a.day_no IS NULL THEN 'insert' WHEN b.day_no IS NULL THEN 'delete' ELSE 'update' END AS action,
           a.price1 AS old_price1, b.price1 AS new_price1
    FROM totals a FULL JOIN totals b ON a.day_no + 1 = b.day_no AND a.user_id IS NOT DISTINCT FROM b.user_id
    JOIN days d ON d.day_no = coalesce(b.day_no, a.day_no + 1)
    WHERE d.day_no > 1 AND (a.day_no IS NULL OR b.day_no IS NULL OR a.price1 IS DISTINCT FROM b.price1)"""


def _versions_sql(table: SourceTable) -> str:
    return f"""(
        SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS next_seq
        FROM {records_sql(table)} QUALIFY op <> 'd')"""


PRODUCT_SALES_REVISIONS_SQL = f"""
    WITH matched AS (
        SELECT i.product_id AS id, greatest(i.seq, o.seq) AS since, least(i.next_seq, o.next_seq) AS until
        FROM {_versions_sql(ITEMS)} i JOIN {_versions_sql(ORDERS)} o ON i.order_id = o.id
        WHERE coalesce(since < until, true)),
    deltas AS (
        SELECT seq, id, sum(weight)::BIGINT AS delta
        FROM (SELECT since AS seq, id, 1 AS weight FROM matched
              UNION ALL SELECT until, id, -1 FROM matched WHERE until IS NOT NULL)
        GROUP BY ALL)
    SELECT *, (sum(delta) OVER (PARTITION BY id ORDER BY seq NULLS FIRST))::BIGINT AS quantity
    FROM deltas QUALIFY seq IS NOT NULL AND delta <> 0"""

"""Resource hierarchy queries based on each resource's latest metric events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.changelog import get_latest_per_key
from wakeline.operators.decode import decode_metric_events
from wakeline.operators.folds import last_reading
from wakeline.operators.hierarchy import find_roots, compute_subtree_totals
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import GAUGE_TOPIC, MESSAGE_ORDER, SERIES_KEY
from wakeline.sql_fragments import MESSAGE_ORDER_SQL, readings_sql
from wakeline.storage import materialize


def resource_roots(
    spark: SparkSession, data_dir: str, *, topic: str = GAUGE_TOPIC
) -> DataFrame:
    """Return each resource's root and depth, flagging cycles and unknown roots (ids with no events)."""
    messages_df = ParquetSource(spark, data_dir).to_decode(topic)
    events_df = decode_metric_events(
        messages_df, ["resource_id", "parent_id"], not_null="resource_id"
    )
    return find_roots(_get_latest_parent_links(events_df)).withColumnRenamed(
        "id", "resource_id"
    )


def resource_subtree_totals(
    spark: SparkSession, data_dir: str, *, topic: str = GAUGE_TOPIC
) -> DataFrame:
    """Return the count, sum and maximum of the latest values per metric for each subtree, including its root."""
    messages_df = ParquetSource(spark, data_dir).to_decode(topic)
    events_df = decode_metric_events(
        messages_df, [*SERIES_KEY, "value", "parent_id"], not_null="resource_id"
    )
    series_agg_df = events_df.groupBy(*SERIES_KEY).agg(
        last_reading("parent_id").alias("last"),
        F.max_by("value", F.when(F.isnotnull("value"), F.struct(*MESSAGE_ORDER))).alias(
            "value"
        ),
    )
    latest_df = materialize(series_agg_df.select(*SERIES_KEY, "value", "last.*"))
    values_df = latest_df.filter(
        "metric IS NOT NULL AND value IS NOT NULL"
    ).withColumnRenamed("resource_id", "id")
    return compute_subtree_totals(
        _get_latest_parent_links(latest_df), values_df, by=["metric"]
    ).withColumnRenamed("id", "ancestor_id")


def _get_latest_parent_links(events_df: DataFrame) -> DataFrame:
    parent_links_df = events_df.selectExpr(
        "resource_id AS id", "parent_id", *MESSAGE_ORDER
    )
    return get_latest_per_key(parent_links_df, ["id"], MESSAGE_ORDER).select(
        "id", "parent_id"
    )


_ANCESTORS_SQL = f"""
    events AS (FROM {readings_sql(GAUGE_TOPIC, "resource_id IS NOT NULL")}),
    links AS (SELECT resource_id, last(parent_id ORDER BY {MESSAGE_ORDER_SQL}) AS parent_id FROM events GROUP BY 1),
    ancestors AS (
        SELECT resource_id, resource_id AS ancestor_id FROM links
        UNION
        SELECT a.resource_id, l.parent_id FROM ancestors a JOIN links l ON l.resource_id = a.ancestor_id
        WHERE l.parent_id IS NOT NULL)"""

RESOURCE_ROOTS_SQL = f"""
    WITH RECURSIVE {_ANCESTORS_SQL},
    walks AS (
        SELECT a.resource_id, max(ancestor_id) FILTER (l.parent_id IS NULL) AS root_id, count(*) - 1 AS steps,
               bool_or(l.resource_id IS NULL) AS unknown
        FROM ancestors a LEFT JOIN links l ON l.resource_id = a.ancestor_id GROUP BY 1)
    SELECT resource_id, parent_id, root_id, CASE WHEN root_id IS NOT NULL THEN steps::INT END AS depth,
           CASE WHEN root_id IS NULL THEN 'cycle' WHEN unknown THEN 'unknown_root' ELSE 'rooted' END AS status
    FROM links JOIN walks USING (resource_id)"""

RESOURCE_SUBTREE_TOTALS_SQL = f"""
    WITH RECURSIVE {_ANCESTORS_SQL},
    latest AS (
        SELECT resource_id, metric, last(value ORDER BY {MESSAGE_ORDER_SQL}) AS value
        FROM events WHERE metric IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2)
    SELECT ancestor_id, metric, count(*) AS members, sum(value)::DECIMAL(38, 0) AS total, max(value) AS max_value
    FROM ancestors JOIN latest USING (resource_id) GROUP BY ALL"""

"""Document ids, JSON documents and per-batch actions for index sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.documents import document_id, to_document
from wakeline.functions.times import window_start
from wakeline.operators.changelog import (
    to_change_records,
    get_latest_per_key,
    with_millisecond_times,
)
from wakeline.operators.decode import readings
from wakeline.sinks.indexes import ORDERS_MIRROR, USERS_MIRROR
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import GAUGE_TOPIC, ORDERS, SERIES_KEY, USERS
from wakeline.sql_fragments import millis_sql, readings_sql, records_sql, window_sql


def document_ids(
    spark: SparkSession, data_dir: str, *, topic: str = GAUGE_TOPIC
) -> DataFrame:
    """Return each series' document id and the number of series that share it.

    Series with colliding ids would overwrite each other in an index.
    """
    events = readings(ParquetSource(spark, data_dir).to_decode(topic), SERIES_KEY)
    series = events.groupBy(*SERIES_KEY).agg(
        document_id(SERIES_KEY).alias("doc_id"), F.count("*").alias("readings")
    )
    # An id is shared by at most four keys per delimiter it contains, so the window partitions are tiny.
    return series.withColumn(
        "keys_sharing", F.count("*").over(Window.partitionBy("doc_id"))
    )


def user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each user in the snapshot as a JSON document for the users index."""
    users = ParquetSource(spark, data_dir).snapshot(USERS)
    documents = users.select(
        document_id(["id"]).alias("doc_id"),
        F.lit(USERS_MIRROR.index_name).alias("index_name"),
        F.lit(USERS.name).alias("doc_type"),
        to_document(F.struct("id", *USERS_MIRROR.fields)).alias("doc"),
    )
    return documents.withColumn("doc_bytes", F.octet_length("doc"))


def upsert_actions(
    spark: SparkSession, data_dir: str, *, batch_seconds: int = 3600
) -> DataFrame:
    """Return one upsert or delete per order and arrival batch, unless an earlier batch had a newer change."""
    log = ParquetSource(spark, data_dir).changes(ORDERS)
    batches = log.withColumn("batch_start", window_start("landed_ts", batch_seconds))
    changes = to_change_records(batches, ORDERS_MIRROR.fields, keep=["batch_start"])
    latest_per_batch = get_latest_per_key(changes, ["id", "batch_start"], ["seq"])
    # Each window partition has at most one row per batch, however often the order changes.
    order_window = Window.partitionBy("id").orderBy("batch_start")
    changes_to_apply = latest_per_batch.withColumn(
        "highest", F.max("seq").over(order_window)
    ).filter("seq = highest")
    return with_millisecond_times(changes_to_apply).select(
        "batch_start",
        document_id(["id"]).alias("doc_id"),
        F.lit(ORDERS_MIRROR.index_name).alias("index_name"),
        "seq",
        F.expr("IF(op = 'd', 'delete', 'upsert') AS action"),
        *ORDERS_MIRROR.fields,
    )


DOCUMENT_IDS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS keys_sharing
    FROM (SELECT resource_id, metric, coalesce(resource_id, 'n/a') || '$' || coalesce(metric, 'n/a') AS doc_id,
                 count(*) AS readings
          FROM {readings_sql(GAUGE_TOPIC)} GROUP BY ALL)"""

USER_DOCUMENTS_SQL = """
    SELECT id AS doc_id, 'users_sink' AS index_name, 'users' AS doc_type,
           json_object('id', id, 'name', name, 'age', age, 'ctime', strftime(ctime, '%Y-%m-%d %H:%M:%S.%g'),
                       'utime', strftime(utime, '%Y-%m-%d %H:%M:%S.%g'))::VARCHAR AS doc,
           strlen(doc)::INT AS doc_bytes
    FROM shop_users"""

UPSERT_ACTIONS_SQL = f"""
    WITH changes AS (
        SELECT *, {window_sql("landed_ts", 3600)} AS batch_start FROM {records_sql(ORDERS)} WHERE seq IS NOT NULL)
    SELECT batch_start, id AS doc_id, 'orders_sink' AS index_name, seq,
           CASE op WHEN 'd' THEN 'delete' ELSE 'upsert' END AS action, amount, user_id,
           {millis_sql("ctime")} AS ctime, {millis_sql("utime")} AS utime
    FROM changes c
    WHERE NOT EXISTS (FROM changes n WHERE n.id = c.id AND n.seq > c.seq AND n.batch_start <= c.batch_start)"""

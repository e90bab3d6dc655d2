"""Dry runs of bulk delivery: send a full change log to the recording transport and read back the recorded attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.documents import document_id, to_document
from wakeline.operators.changelog import to_change_records
from wakeline.sinks.bulk import ACCEPTED, BulkLimits, BulkSender, Retry
from wakeline.sinks.indexes import ITEMS_MIRROR, ORDERS_MIRROR
from wakeline.sinks.transports import create_recording_transport
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import ITEMS, ORDERS, SourceTable
from wakeline.storage import make_unique_path

# Simulate overload by rejecting every 7th log position once and every 21st twice.
SIMULATED_REFUSALS = {7: 1, 21: 2}


def build_change_actions(log: DataFrame, table: SourceTable) -> DataFrame:
    """Build one bulk action per distinct change, in the format ``BulkSender.deliver`` expects."""
    document = F.when(F.col("op") != "d", to_document(F.struct(*table.fields)))
    changes = to_change_records(log, table.fields).distinct()
    return changes.select(
        document_id(["id"]).alias("doc_id"), "seq", document.alias("doc")
    )


def bulk_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    writers: int | None = None,
    max_actions: int = BulkLimits.actions,
    max_bytes: int = BulkLimits.size_bytes,
    max_seconds: float = BulkLimits.seconds,
    output: str | None = None,
) -> DataFrame:
    """Send all item changes in bulk requests filled to the limits, and return each action's writer and request.

    Defaults to one writer per core.
    """
    transport = create_recording_transport(
        spark, make_unique_path(spark, "requests", parent=output)
    )
    limits = BulkLimits(max_actions, max_bytes, max_seconds)
    sender = BulkSender(transport, writers, limits, isolate_documents=False)
    sender.deliver(
        build_change_actions(ParquetSource(spark, data_dir).changes(ITEMS), ITEMS),
        ITEMS_MIRROR.index_name,
    )
    return transport.attempts(spark).select(
        "seq", "doc_id", "action", "writer", "request_no", "action_no", "action_bytes"
    )


def bulk_retry(
    spark: SparkSession,
    data_dir: str,
    *,
    writers: int | None = None,
    retry_timeout: float = Retry.timeout,
    output: str | None = None,
) -> DataFrame:
    """Send all order changes to a simulated overloaded index, and summarize total and accepted attempts per document."""
    transport = create_recording_transport(
        spark, make_unique_path(spark, "requests", parent=output), SIMULATED_REFUSALS
    )
    # Simulated rejections depend on the attempt count rather than elapsed time, so no backoff is needed.
    sender = BulkSender(transport, writers, retry=Retry(retry_timeout, first_pause=0.0))
    sender.deliver(
        build_change_actions(ParquetSource(spark, data_dir).changes(ORDERS), ORDERS),
        ORDERS_MIRROR.index_name,
    )

    is_accepted = F.col("answer") == ACCEPTED
    accepted_position = F.when(is_accepted, F.struct("request_no", "action_no"))
    attempts = transport.attempts(spark)
    return attempts.groupBy("doc_id").agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count("*").alias("attempts"),
        F.max_by("seq", accepted_position).alias("last_seq"),
        F.max_by(F.col("action") == "upsert", accepted_position).alias("present"),
    )


BULK_RETRY_SQL = """
    SELECT id AS doc_id, count(*) AS accepted,
           sum(CASE WHEN seq % 21 = 0 THEN 3 WHEN seq % 7 = 0 THEN 2 ELSE 1 END)::BIGINT AS attempts,
           max(seq) AS last_seq, arg_max(op, seq) <> 'd' AS present
    FROM (SELECT DISTINCT seq, op, id FROM order_changes) GROUP BY id"""

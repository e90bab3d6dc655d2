"""Subqueries shared by the jobs' reference SQL queries, in the DuckDB dialect."""

from __future__ import annotations

from wakeline.sources.schemas import (
    CHANGE_TOPIC,
    COUNTER_TOPIC,
    ITEMS,
    ORDERS,
    SourceTable,
)

MESSAGE_ORDER_SQL = "msg_time, topic_partition, msg_offset"


def records_sql(table: SourceTable) -> str:
    """Return SQL for the union of the snapshot rows and the deduplicated changes with their after images."""
    after_image_sql = ", ".join(
        f"CASE WHEN op <> 'd' THEN new_row.{name} END" for name in table.fields
    )
    return f"""(
        SELECT id, NULL::BIGINT AS seq, 'r' AS op, NULL::TIMESTAMP AS commit_ts, NULL::TIMESTAMP AS landed_ts,
               {", ".join(table.fields)}
        FROM {table.snapshot}
        UNION ALL
        SELECT DISTINCT id, seq, op, commit_ts, landed_ts, {after_image_sql} FROM {table.log})"""


def current_sql(table: SourceTable, condition: str = "true") -> str:
    """Return SQL for the table's rows after applying the changes that match ``condition``."""
    return f"""(
        SELECT * FROM {records_sql(table)} WHERE seq IS NULL OR {condition}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1 AND op <> 'd')"""


def order_lines_sql(condition: str = "true") -> str:
    """Return SQL that joins current order items to their current orders."""
    return f"""(
        SELECT i.id AS item_id, i.order_id, i.product_id, i.price, i.quantity, o.user_id, o.amount
        FROM {current_sql(ITEMS, condition)} i JOIN {current_sql(ORDERS, condition)} o ON i.order_id = o.id)"""


def window_sql(time_expr: str, seconds: int | str) -> str:
    return f"time_bucket(to_seconds({seconds}), {time_expr}, TIMESTAMP '1970-01-01')"


def millis_sql(time_expr: str) -> str:
    return f"time_bucket(INTERVAL 1 MILLISECOND, {time_expr})"


def messages_sql(topic: str) -> str:
    """Return SQL for deduplicated messages, with ``body`` set where the payload is a JSON object."""
    return f"""(
        SELECT *, CASE WHEN json_valid(payload)
                       THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
        FROM (SELECT DISTINCT * FROM {topic}))"""


VALUE_SQL = """
    CASE WHEN json_type(body, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(trunc(TRY_CAST(body ->> '$.value' AS DECIMAL(38, 18))) AS BIGINT)
         WHEN json_type(body, '$.value') = 'VARCHAR' AND regexp_full_match(body ->> '$.value', ' *[+-]?[0-9]+ *')
         THEN TRY_CAST(trim(body ->> '$.value') AS BIGINT) END"""


def readings_sql(topic: str, condition: str = "true") -> str:
    """Return SQL for the topic's deduplicated metric events that match ``condition``."""
    return f"""(
        SELECT * FROM (
            SELECT {MESSAGE_ORDER_SQL}, body ->> '$.resource' AS resource, body ->> '$.resource_id' AS resource_id,
                   body ->> '$.metric' AS metric, {VALUE_SQL} AS value, body ->> '$.parent_id' AS parent_id, body
            FROM {messages_sql(topic)} WHERE body IS NOT NULL)
        WHERE {condition})"""


def series_windows_sql(seconds: int) -> str:
    """Return SQL for each counter's windows, with ordered values in ``vals`` and the first reading's other fields."""
    return f"""(
        SELECT resource_id, metric, {window_sql("msg_time", seconds)} AS window_start,
               list(value ORDER BY {MESSAGE_ORDER_SQL}) AS vals,
               first(resource ORDER BY {MESSAGE_ORDER_SQL}) AS resource,
               first(parent_id ORDER BY {MESSAGE_ORDER_SQL}) AS parent_id,
               first(body ORDER BY {MESSAGE_ORDER_SQL}) AS body
        FROM {readings_sql(COUNTER_TOPIC, "value IS NOT NULL")} GROUP BY 1, 2, 3)"""


def json_kind_sql(node: str) -> str:
    return f"""CASE WHEN json_type({node}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    WHEN json_type({node}) = 'VARCHAR' THEN 'string' ELSE lower(json_type({node})) END"""


def json_string_sql(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR' THEN {document} ->> '$.{path}' END"


def json_integer_sql(document: str, path: str, sql_type: str = "BIGINT") -> str:
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST({document} ->> '$.{path}' AS {sql_type}) END"""


CHANGE_EVENTS_SQL = f"""(
    WITH envelopes AS (
        SELECT {MESSAGE_ORDER_SQL}, {json_string_sql("body", "op")} AS op,
               {json_string_sql("body", "source.table")} AS table_name, {json_integer_sql("body", "source.pos")} AS pos,
               {json_string_sql("body", "before.id")} AS old_id, (body -> '$.before')::VARCHAR AS old_json,
               {json_string_sql("body", "after.id")} AS new_id, (body -> '$.after')::VARCHAR AS new_json
        FROM {messages_sql(CHANGE_TOPIC)}),
    placed AS (SELECT *, op = 'u' AND old_id <> new_id AS rekeyed FROM envelopes
               WHERE table_name IS NOT NULL AND pos IS NOT NULL)
    SELECT {MESSAGE_ORDER_SQL}, 'd' AS op, table_name, pos, old_id AS id, old_json AS row_json
    FROM placed WHERE old_id IS NOT NULL AND (op = 'd' OR rekeyed)
    UNION ALL
    SELECT {MESSAGE_ORDER_SQL}, CASE WHEN rekeyed THEN 'c' ELSE op END, table_name, pos, new_id, new_json
    FROM placed WHERE new_id IS NOT NULL AND op IN ('r', 'c', 'u'))"""

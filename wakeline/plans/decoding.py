"""Decoding, validation and profiling of JSON messages in stored topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import json
from wakeline.functions.times import parse_time
from wakeline.operators.decode import (
    JsonFormat,
    validate_messages,
    decode,
    parse_messages,
    readings,
    assert_messages,
    with_raw_json_fields,
    drop_parsed_payloads,
)
from wakeline.operators.envelopes import (
    explode_change_events,
    get_invalid_envelopes,
    parse_envelopes,
)
from wakeline.operators.schemaless import (
    extract_leaves,
    flatten_objects,
    explode_top_level_fields,
)
from wakeline.sinks.quarantine import Quarantine
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import (
    CHANGE_TOPIC,
    COUNTER_TOPIC,
    GAUGE_TOPIC,
    MESSAGE_ID,
    MESSAGE_ORDER,
    METRIC_EVENT_SCHEMA,
    METRIC_TOPICS,
)
from wakeline.sql_fragments import (
    VALUE_SQL,
    json_kind_sql,
    json_string_sql,
    messages_sql,
    readings_sql,
)
from wakeline.storage import materialize, make_unique_path


def json_lenient_decode(
    spark: SparkSession, data_dir: str, *, topic: str = GAUGE_TOPIC
) -> DataFrame:
    """Decode metric events with the declared schema, skipping malformed messages and setting invalid fields to null."""
    return readings(
        ParquetSource(spark, data_dir).to_decode(topic), METRIC_EVENT_SCHEMA
    ).select(*MESSAGE_ID, *METRIC_EVENT_SCHEMA)


def json_strict_decode(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = GAUGE_TOPIC,
    fail_on_missing: bool = False,
) -> DataFrame:
    """Decode metric events with the declared schema, failing the job on the first message that violates it."""
    json_format = JsonFormat(fail_on_missing=fail_on_missing)
    events = decode(
        ParquetSource(spark, data_dir).to_decode(topic),
        METRIC_EVENT_SCHEMA,
        json_format,
    )
    return events.select(*MESSAGE_ID, *METRIC_EVENT_SCHEMA).distinct()


def json_strict_check(
    spark: SparkSession, data_dir: str, *, topic: str = GAUGE_TOPIC
) -> DataFrame:
    """Validate each message and report whether it passes ``json_strict_decode`` without and with ``fail_on_missing``."""
    validated = validate_messages(
        ParquetSource(spark, data_dir).to_decode(topic), METRIC_EVENT_SCHEMA
    )
    verdicts = validated.select(*MESSAGE_ID, "verdict", "missing_fields").distinct()
    return verdicts.selectExpr(
        "*",
        "verdict IN ('ok', 'missing_field') AS passes_strict",
        "verdict = 'ok' AS passes_complete",
    )


def json_timestamp_decode(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = CHANGE_TOPIC,
    path: str = "after.utime",
) -> DataFrame:
    """Parse the string at ``path`` as both a SQL and an ISO-8601 timestamp, skipping messages with no string there."""
    objects = with_raw_json_fields(
        ParquetSource(spark, data_dir).to_decode(topic), [path]
    )
    raw_strings = objects.select(
        *MESSAGE_ID, json.parse_string_strict(F.col("texts")[path]).alias("raw_text")
    )
    timestamp_columns = {
        "sql_time": parse_time("raw_text", "SQL"),
        "iso_time": parse_time("raw_text", "ISO-8601"),
    }
    return (
        raw_strings.filter("raw_text IS NOT NULL")
        .distinct()
        .withColumns(timestamp_columns)
    )


def json_schemaless_decode(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = COUNTER_TOPIC,
    fail_on_malformed: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Flatten each message into one row per JSON leaf, with its path and type.

    Messages that aren't JSON objects are quarantined, or fail the job if ``fail_on_malformed`` is set.
    """
    parsed = parse_messages(ParquetSource(spark, data_dir).to_decode(topic))
    if fail_on_malformed:
        parsed = assert_messages(parsed, F.col("is_object"), F.lit("malformed"))
    deliveries = drop_parsed_payloads(parsed).withColumn(
        "delivery", F.monotonically_increasing_id()
    )
    nodes = materialize(
        flatten_objects(
            deliveries, [*MESSAGE_ORDER, "delivery", "is_object", "payload"]
        )
    )
    if not fail_on_malformed:
        quarantine = Quarantine(
            spark, output or make_unique_path(spark, "schemaless"), "schemaless_decode"
        )
        quarantine.add(nodes.filter("NOT is_object"))
    return _deduplicate_deliveries(
        extract_leaves(nodes, [*MESSAGE_ID, "delivery"]), nodes
    )


def _deduplicate_deliveries(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Drop rows from duplicate deliveries.

    Only ids are shuffled to find the duplicates, and Spark broadcasts the result if it is small enough.
    """
    id_ranges = deliveries.groupBy(*MESSAGE_ID).agg(
        F.min("delivery").alias("first"), F.max("delivery").alias("last")
    )
    joined = df.join(materialize(id_ranges.filter("first < last")), MESSAGE_ID, "left")
    return joined.filter("first IS NULL OR delivery = first").drop(
        "delivery", "first", "last"
    )


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and first and last occurrence of each top-level field, per metric topic and JSON type."""
    source = ParquetSource(spark, data_dir)
    topic_dfs = [
        source.topic(topic).withColumn("topic", F.lit(topic)) for topic in METRIC_TOPICS
    ]
    objects = parse_messages(reduce(DataFrame.unionByName, topic_dfs)).filter(
        "is_object"
    )
    profile = materialize(
        explode_top_level_fields(objects, ["topic", *MESSAGE_ORDER])
        .groupBy("topic", "field_name", "kind")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("is_first").alias("objects"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    topic_totals = profile.groupBy("topic").agg(F.sum("objects").alias("topic_objects"))
    # Safe to broadcast: there is only one row for each of the two topics.
    field_stats = profile.filter("field_name IS NOT NULL").join(
        F.broadcast(topic_totals), "topic"
    )
    return field_stats.select(
        "topic",
        "field_name",
        "kind",
        "messages",
        (F.col("messages") / F.col("topic_objects")).alias("share"),
        "first_seen",
        "last_seen",
        F.col("field_name").isin(*METRIC_EVENT_SCHEMA).alias("declared"),
    )


def change_envelope_decode(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = CHANGE_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Decode raw CDC envelopes into change events, ignoring null payloads and quarantining other invalid messages."""
    envelopes = parse_envelopes(
        ParquetSource(spark, data_dir).topic(topic).drop("msg_key").distinct()
    )
    envelopes = materialize(
        envelopes.withColumn("payload", F.when(F.isnull("events"), F.col("payload")))
    )
    Quarantine(
        spark, output or make_unique_path(spark, "envelopes"), "envelope_decode"
    ).add(get_invalid_envelopes(envelopes))
    return explode_change_events(envelopes).select(
        *MESSAGE_ID, "op", "table_name", "pos", "id", "row_json"
    )


JSON_LENIENT_DECODE_SQL = (
    f"SELECT * EXCLUDE (msg_time, body) FROM {readings_sql(GAUGE_TOPIC)}"
)

JSON_STRICT_CHECK_SQL = f"""
    SELECT topic_partition, msg_offset,
           CASE WHEN body IS NULL THEN 'malformed'
                WHEN json_type(body, '$.value') <> 'NULL' AND ({VALUE_SQL}) IS NULL THEN 'bad_value'
                WHEN len(absent) > 0 THEN 'missing_field' ELSE 'ok' END AS verdict,
           CASE WHEN body IS NOT NULL THEN coalesce(array_to_string(absent, ','), '') END AS missing_fields,
           verdict IN ('ok', 'missing_field') AS passes_strict, verdict = 'ok' AS passes_complete
    FROM (SELECT *, [name FOR name IN {list(METRIC_EVENT_SCHEMA)} IF NOT list_contains(json_keys(body), name)] AS absent
          FROM {messages_sql(GAUGE_TOPIC)})"""


def _time_sql(separator: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match(raw_text, '\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(\.\d{{1,9}})?')
                  AND raw_text[:4] <> '0000' AND raw_text[12:13] < '24'
             THEN TRY_CAST(raw_text[:23] AS TIMESTAMP) END"""


JSON_TIMESTAMP_DECODE_SQL = f"""
    SELECT topic_partition, msg_offset, raw_text, {_time_sql(" ")} AS sql_time, {_time_sql("T")} AS iso_time
    FROM (SELECT *, {json_string_sql("body", "after.utime")} AS raw_text FROM {messages_sql(CHANGE_TOPIC)})
    WHERE raw_text IS NOT NULL"""

JSON_SCHEMALESS_DECODE_SQL = f"""
    WITH RECURSIVE nodes AS (
        SELECT topic_partition, msg_offset, '' AS field_path, body::JSON AS node
        FROM {messages_sql(COUNTER_TOPIC)} WHERE body IS NOT NULL
        UNION ALL
        SELECT topic_partition, msg_offset,
               field_path || '/' || unnest([replace(replace(name, '~', '~0'), '/', '~1') FOR name IN json_keys(node)]
                                           || range(json_array_length(node)::BIGINT)::VARCHAR[]),
               unnest((node -> '$.*') || (node -> '$[*]'))
        FROM nodes)
    SELECT topic_partition, msg_offset, field_path, {json_kind_sql("node")} AS kind,
           CASE WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
           CASE WHEN kind = 'number' THEN TRY_CAST(node::VARCHAR AS DECIMAL(38, 6)) END AS number_value
    FROM nodes WHERE field_path <> '' AND len(json_keys(node)) = 0 AND json_array_length(node) = 0"""

JSON_FIELD_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{topic}' AS topic, field_name, {json_kind_sql("node")} AS kind, count(*) AS messages,
           count(*) / (SELECT count(body) FROM {messages_sql(topic)}) AS share,
           min(msg_time) AS first_seen, max(msg_time) AS last_seen, field_name IN {tuple(METRIC_EVENT_SCHEMA)} AS declared
    FROM (SELECT msg_time, unnest(json_keys(body)) AS field_name, unnest(body -> '$.*') AS node
          FROM {messages_sql(topic)})
    GROUP BY 2, 3""" for topic in METRIC_TOPICS)

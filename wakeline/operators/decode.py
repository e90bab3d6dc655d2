"""Decode JSON messages against a declared schema in lenient or strict mode."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import json
from wakeline.functions.columns import any_of, concat_matching_names
from wakeline.functions.times import check_time_format, parse_time
from wakeline.sources.schemas import (
    MESSAGE_ID,
    MESSAGE_ORDER,
    METRIC_EVENT_SCHEMA,
    Columns,
    pick_columns,
)

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class JsonFormat:
    """Options for handling messages that don't match the schema. By default, such messages fail the job.

    ``ignore_errors`` skips messages that aren't JSON objects and sets unparseable fields to null. ``fail_on_missing``
    also fails on a missing field, but not on an explicit null.
    """

    ignore_errors: bool = False
    fail_on_missing: bool = False
    time_format: str = "SQL"

    def __post_init__(self) -> None:
        check_time_format(self.time_format)
        if self.ignore_errors and self.fail_on_missing:
            raise ValueError("ignore_errors and fail_on_missing exclude each other")

    def passes(self, status: Column) -> Column:
        """Check whether a message with this status from ``validate_messages`` produces a record."""
        if self.ignore_errors:
            return status != "malformed"
        return status.isin(["ok"] if self.fail_on_missing else ["ok", "missing_field"])


LENIENT = JsonFormat(ignore_errors=True)


def repartition_for_parsing(messages: DataFrame) -> DataFrame:
    """Repartition raw messages across all cores if there are too few splits. Parsing costs more than the shuffle."""
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return (
        messages.repartition(cores)
        if 2 * messages.rdd.getNumPartitions() <= cores
        else messages
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and each payload's ``members``, for use with ``wakeline.functions.json``."""
    return messages.withColumn("members", json.members("payload")).withColumn(
        "is_object", F.isnotnull("members")
    )


def drop_parsed_payloads(parsed: DataFrame) -> DataFrame:
    """Null out object payloads, which ``members`` fully captures. Other payloads are kept for quarantine."""
    return parsed.drop("msg_key").withColumn(
        "payload", F.when(~F.col("is_object"), F.col("payload"))
    )


def with_raw_json_fields(messages: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Add ``is_object`` and a ``texts`` struct with the raw JSON at each dotted path of the payload."""
    extracted = messages.withColumn("texts", json.fields("payload", list(paths)))
    return extracted.withColumn("is_object", F.isnotnull("texts"))


@cache
def typed(value: str, sql_type: str, time_format: str = "SQL") -> Column:
    """Parse raw JSON as ``sql_type``; null if missing, null or invalid. The expression is cached across batches."""
    if sql_type == "string":
        return json.parse_string_lenient(value)
    if sql_type in INTEGER_TYPES:
        return json.parse_integer_lenient(value).try_cast(sql_type)
    if sql_type == "timestamp_ntz":
        return parse_time(json.parse_string_strict(value), time_format)
    return json.parse_string_lenient(value).try_cast(sql_type)


def with_typed_fields(
    messages: DataFrame, schema: Columns, time_format: str = "SQL"
) -> DataFrame:
    """Extract the schema's top-level fields using ``with_raw_json_fields`` and add a typed column for each."""
    typed_columns = {
        name: typed(f"texts.`{name}`", sql_type, time_format)
        for name, sql_type in schema.items()
    }
    return with_raw_json_fields(messages, schema).withColumns(typed_columns)


def validate_messages(
    messages: DataFrame, schema: Columns, time_format: str = "SQL"
) -> DataFrame:
    """Add the schema fields, ``missing_fields`` and a ``verdict``: malformed, bad_value, missing_field or ok."""
    raw_fields = F.col("texts")
    has_bad_value = any_of(
        F.isnull(name) & (raw_fields[name] != "null")
        for name in schema
        if schema[name] != "string"
    )
    missing_fields = concat_matching_names(
        {name: raw_fields[name].isNull() for name in schema}
    )
    status = (
        F.when(~F.col("is_object"), "malformed")
        .when(has_bad_value, "bad_value")
        .when(F.col("missing_fields") != "", "missing_field")
        .otherwise("ok")
    )
    decoded = with_typed_fields(messages, schema, time_format)
    return decoded.withColumn(
        "missing_fields", F.when(F.col("is_object"), missing_fields)
    ).withColumn("verdict", status)


def decode_messages(
    messages: DataFrame, schema: Columns, json_format: JsonFormat
) -> DataFrame:
    """Add ``is_object`` and the schema fields to every message. In strict mode, a rejected message fails the job."""
    if json_format.ignore_errors:
        return with_typed_fields(messages, schema, json_format.time_format).drop(
            "texts"
        )
    validated = validate_messages(messages, schema, json_format.time_format).drop(
        "texts", "missing_fields"
    )
    return assert_messages(
        validated, json_format.passes(F.col("verdict")), F.col("verdict")
    ).drop("verdict")


def decode(messages: DataFrame, schema: Columns, json_format: JsonFormat) -> DataFrame:
    """Return each JSON object's time, partition, offset and schema fields. Supports batch and streaming input."""
    return (
        decode_messages(messages, schema, json_format)
        .filter("is_object")
        .select(*MESSAGE_ORDER, *schema)
    )


def assert_messages(
    messages: DataFrame, condition: Column, reason: Column
) -> DataFrame:
    """Fail the job on the first message that violates ``condition``, reporting its partition and offset."""
    error_message = F.format_string(
        "%s message at partition %d, offset %d", reason, *MESSAGE_ID
    )
    # Route every column through the generator so predicate pushdown can't drop a message before it is checked.
    return messages.select(
        F.inline(
            F.array(
                F.when(condition, F.struct("*")).otherwise(F.raise_error(error_message))
            )
        )
    )


def decode_metric_events(
    messages: DataFrame,
    fields: Sequence[str],
    not_null: str | None = None,
    json_format: JsonFormat = LENIENT,
) -> DataFrame:
    """Decode the given ``fields`` of each metric event, dropping events where the ``not_null`` column is null.

    A strict format validates all schema fields, including those not selected.
    """
    schema = (
        pick_columns(METRIC_EVENT_SCHEMA, fields)
        if json_format.ignore_errors
        else METRIC_EVENT_SCHEMA
    )
    events = decode(messages, schema, json_format).select(*MESSAGE_ORDER, *fields)
    return events if not_null is None else events.filter(F.isnotnull(not_null))


def readings(
    messages: DataFrame, fields: Sequence[str], not_null: str | None = None
) -> DataFrame:
    """Deduplicate the output of ``decode_metric_events``. Decoding first avoids shuffling payloads."""
    return decode_metric_events(messages, fields, not_null).distinct()

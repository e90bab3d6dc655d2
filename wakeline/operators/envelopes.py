"""Decode CDC envelopes: ``{"before": row, "after": row, "source": {"table", "pos"}, "op"}``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import json
from wakeline.operators.decode import with_raw_json_fields
from wakeline.sources.schemas import MESSAGE_ORDER

OPS = ("r", "c", "u", "d")
IMAGES = ("before", "after")


def parse_envelopes(messages: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Parse each non-null payload into ``table_name``, ``pos`` and ``events`` (null if the envelope is invalid).

    Each event has an ``op``, an ``id`` and the row image as ``row_json``. An update that changes the id produces two
    events: a delete of the old id and an insert of the new one. If ``also`` lists extra paths to extract, their raw
    JSON is returned in ``texts``.
    """
    string_paths = {
        "op": "op",
        "table_name": "source.table",
        "before_id": "before.id",
        "after_id": "after.id",
    }
    extracted = with_raw_json_fields(
        messages.filter("payload IS NOT NULL"),
        [*string_paths.values(), "source.pos", *IMAGES, *also],
    )
    parsed = extracted.select(
        "*",
        *[
            json.parse_string_strict(F.col("texts")[path]).alias(name)
            for name, path in string_paths.items()
        ],
        json.parse_integer_strict(F.col("texts")["source.pos"]).alias("pos"),
    )
    op = F.col("op")
    image_id = F.when(op == "d", F.col("before_id")).when(
        op.isin(*OPS), F.col("after_id")
    )
    is_valid = (
        F.col("is_object")
        & F.isnotnull("table_name")
        & F.isnotnull("pos")
        & image_id.isNotNull()
    )
    is_key_change = (op == "u") & (F.col("before_id") != F.col("after_id"))
    events = (
        F.when(op == "d", F.array(_event_struct(op, "before")))
        .when(
            is_key_change,
            F.array(
                _event_struct(F.lit("d"), "before"), _event_struct(F.lit("c"), "after")
            ),
        )
        .otherwise(F.array(_event_struct(op, "after")))
    )
    output_columns = [
        *MESSAGE_ORDER,
        "payload",
        "table_name",
        "pos",
        *(["texts"] if also else []),
    ]
    return parsed.select(*output_columns, F.when(is_valid, events).alias("events"))


def explode_change_events(envelopes: DataFrame) -> DataFrame:
    """Explode valid envelopes into one row per change event."""
    return envelopes.select(*MESSAGE_ORDER, "table_name", "pos", F.inline("events"))


def get_invalid_envelopes(envelopes: DataFrame) -> DataFrame:
    return envelopes.filter("events IS NULL")


def _event_struct(op: Column, image: str) -> Column:
    return F.struct(
        op.alias("op"),
        F.col(f"{image}_id").alias("id"),
        F.col(f"texts.{image}").alias("row_json"),
    )

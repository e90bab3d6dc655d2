"""Operators for JSON objects without a declared schema. Each object is represented by its ``members`` column."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from json import loads

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import json

# Pickle this module by value so executors can run ``_walk_leaves`` without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECIMAL_PLACES = 6

_HAS_CHILDREN = rf"\A[{{\[]{json.WHITESPACE}+[^}}\]]"
_TOKEN_PATTERN = re.compile(
    rf"({json.STRING}){json.WHITESPACE}:|({json.SCALAR}|[{{\[]{json.WHITESPACE}[}}\]])|([{{}}\[\],])"
)


def to_timestamped_documents(objects: DataFrame, epoch_seconds: float) -> DataFrame:
    """Serialize each object to ``doc`` with its ``time`` field set to ``epoch_seconds``, and add ``field_count``."""
    timestamp = F.lit(int(epoch_seconds))
    timestamp_cols = {
        "time": timestamp,
        "replaced_time": json.get_field("members", "time").isNotNull(),
        "members": json.set_integer_field("members", "time", timestamp),
    }
    document_cols = {
        "doc": json.to_json_object("members"),
        "field_count": json.field_count("members"),
    }
    return objects.withColumns(timestamp_cols).withColumns(document_cols)


def explode_top_level_fields(objects: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per ``field_name`` with its JSON type in ``kind``. An empty object yields one row with both null.

    Objects with the same ``keep`` columns are duplicates and count once; deduplication shuffles only field names and
    types. ``is_first`` flags one row per object, so objects can be counted in the same pass.
    """
    deduplicated = objects.select(
        *keep, json.truncate_values("members").alias("outline")
    ).distinct()
    fields = deduplicated.select(
        *keep,
        F.posexplode_outer(json.get_entries("outline")).alias("position", "entry"),
    )
    return fields.select(
        *keep,
        json.parse_string_strict("entry.name").alias("field_name"),
        json.get_json_type("entry.value").alias("kind"),
        (F.coalesce("position", F.lit(0)) == 0).alias("is_first"),
    )


def flatten_objects(messages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Flatten messages to one row per JSON ``node``, with its JSON Pointer in ``field_path``, without a shuffle.

    A node is either a leaf or a field nested too deeply for the regex, which is left intact and flagged ``is_deep``.
    A message with no fields yields one row in which these columns are null.
    """
    fields = messages.select(
        *keep, F.inline_outer(json.get_entries("members")).alias("name", "node")
    )
    is_deep = F.col("node").rlike(_HAS_CHILDREN) & ~F.col("node").rlike(
        rf"\A{json.build_value_pattern()}"
    )
    nodes = fields.select(
        *keep,
        _pointer_segment("name").alias("field_path"),
        "node",
        is_deep.alias("is_deep"),
    )
    for depth in reversed(range(json.PATTERN_DEPTH)):
        nodes = _flatten_one_level(nodes, keep, depth)
    return nodes


def extract_leaves(nodes: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per scalar or empty container at any depth, given materialized ``flatten_objects`` output."""
    leaves = nodes.filter("NOT is_deep").select(*keep, "field_path", "node")
    deep_nodes = nodes.filter("is_deep")
    if not deep_nodes.isEmpty():
        leaves = leaves.union(
            deep_nodes.select(*leaves.columns).mapInArrow(_walk_batches, leaves.schema)
        )
    json_type = json.get_json_type("node")
    return leaves.select(
        *keep,
        "field_path",
        json_type.alias("kind"),
        F.when(json_type == "boolean", F.col("node"))
        .otherwise(json.parse_string_strict("node"))
        .alias("text_value"),
        F.when(json_type == "number", _parse_number("node")).alias("number_value"),
    )


def _parse_number(value_col: str) -> Column:
    return F.coalesce(
        json.parse_integer_strict(value_col),
        json.parse_rounded_decimal(value_col, DECIMAL_PLACES),
    )


def _pointer_segment(name_col: str) -> Column:
    """Convert a JSON field name to an escaped JSON Pointer segment, including the leading slash."""
    escaped = F.replace(
        F.replace(json.parse_string_strict(name_col), F.lit("~"), F.lit("~0")),
        F.lit("/"),
        F.lit("~1"),
    )
    return F.concat(F.lit("/"), escaped)


def _flatten_one_level(nodes: DataFrame, keep: Sequence[str], depth: int) -> DataFrame:
    """Explode each container into its children, which nest at most ``depth`` levels. Other nodes are unchanged."""
    ws = json.WHITESPACE
    pattern = F.lit(
        rf"\G[{{\[,]{ws}(?:({json.STRING}){ws}:{ws}|)({json.build_value_pattern(depth)}){ws}"
    )
    children = F.arrays_zip(
        *[
            F.regexp_extract_all("node", pattern, idx).alias(alias)
            for idx, alias in [(1, "name"), (2, "value")]
        ]
    )
    should_explode = (
        (F.col("node") >= "[") & ~F.col("is_deep") & F.col("node").rlike(_HAS_CHILDREN)
    )
    exploded = nodes.select(
        *keep,
        "field_path",
        "is_deep",
        F.when(~should_explode, F.col("node")).alias("closed"),
        F.when(should_explode, children).alias("children"),
    ).select(
        *keep,
        "field_path",
        "is_deep",
        "closed",
        F.posexplode_outer("children").alias("position", "child"),
    )
    segment = F.coalesce(
        _pointer_segment("child.name"), F.concat(F.lit("/"), "position"), F.lit("")
    )
    path = F.concat("field_path", segment)
    node = F.coalesce("child.value", "closed")
    return exploded.select(
        *keep, path.alias("field_path"), node.alias("node"), "is_deep"
    )


def _walk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            leaves = [
                {**row, "field_path": row["field_path"] + path, "node": leaf}
                for path, leaf in _walk_leaves(row["node"])
            ]
            yield pa.RecordBatch.from_pylist(leaves, batch.schema)


def _walk_leaves(json_text: str) -> Iterator[tuple[str, str]]:
    """Yield the JSON Pointer and raw text of each leaf in valid JSON. Iterative, so nesting depth is unlimited."""
    path: list[int | str] = []
    for name, leaf, delimiter in _TOKEN_PATTERN.findall(json_text):
        if name:
            path[-1] = (
                loads(name)
                .encode(errors="replace")
                .decode()
                .replace("~", "~0")
                .replace("/", "~1")
            )
        elif leaf:
            yield "".join(f"/{segment}" for segment in path), leaf
        elif delimiter in "{[":
            path.append(0)
        elif delimiter in "}]":
            path.pop()
        elif isinstance(path[-1], int):
            path[-1] += 1

"""Validate uploaded lines against a table's constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import any_of
from wakeline.operators.frequent import find_hot_values
from wakeline.operators.joins import salted_join
from wakeline.sources.schemas import SourceTable
from wakeline.storage import materialize


def check_constraints(
    lines: DataFrame,
    table: SourceTable,
    existing_df: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Add each line's ``outcome``: invalid, orphan, duplicate or loaded, in that order of precedence.

    ``existing_df`` holds the table's current rows, and ``parents`` maps each foreign key to the table it references.
    If several otherwise valid lines share a new id, the one with the lowest ``line_no`` is loaded.
    """
    is_invalid = any_of(
        [F.isnull(name) for name in table.required]
        + [
            (F.length(name) > limit).eqNullSafe(True)
            for name, limit in table.max_lengths.items()
        ]
    )
    valid_df = lines.filter(~is_invalid).select("line_no", "id", *parents)
    candidates = valid_df
    for key, parent_df in parents.items():
        candidates = salted_join(
            candidates,
            parent_df.selectExpr(f"id AS {key}"),
            key,
            find_hot_values(valid_df, key),
            ["line_no"],
        )
    candidates = materialize(candidates.select("line_no", "id"))
    inserts = (
        candidates.groupBy("id")
        .agg(F.min("line_no").alias("line_no"))
        .join(existing_df, "id", "left_anti")
    )

    # Join the results back on the unique line number so duplicate ids can't cause skew.
    flagged_df = lines.join(
        candidates.selectExpr("line_no", "true AS acceptable"), "line_no", "left"
    ).join(inserts.selectExpr("line_no", "true AS wins"), "line_no", "left")
    outcome = (
        F.when(is_invalid, "invalid")
        .when(F.isnull("acceptable"), "orphan")
        .when(F.isnull("wins"), "duplicate")
        .otherwise("loaded")
    )
    return flagged_df.select(*lines.columns, outcome.alias("outcome"))

"""Daily history (SCD Type 2) of changing tables and their joins, without materializing daily snapshots.

A *span* is a row version with a validity interval: it is the end-of-day state from ``from_day`` (inclusive) to
``to_day`` (exclusive). A null ``from_day`` means valid since the snapshot; a null ``to_day`` means still current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.changelog import (
    to_change_records,
    get_latest_per_key,
    to_snapshot_records,
)
from wakeline.operators.joins import salted_join, split_by_keys


def build_daily_spans(
    snapshot: DataFrame, log: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Build a table's spans. A row's end-of-day version has the highest ``seq`` committed on or before that day."""
    changes = to_change_records(
        log.withColumn("from_day", F.col("commit_ts").cast("date")),
        fields,
        keep=["from_day"],
    )
    affected, unchanged = split_by_keys(snapshot.select("id", *fields), log, ["id"])
    versions = to_snapshot_records(affected, fields).unionByName(
        get_latest_per_key(changes, ["id", "from_day"], ["seq"]),
        allowMissingColumns=True,
    )
    # Changes are already deduplicated to one row per id and day, so frequently updated ids can't skew this window.
    window = Window.partitionBy("id").orderBy("from_day")
    effective_versions = versions.withColumn(
        "highest", F.max("seq").over(window)
    ).filter("seq <=> highest")
    spans = effective_versions.withColumn(
        "to_day", F.lead("from_day").over(window)
    ).filter("op != 'd'")
    return spans.select("id", *fields, "from_day", "to_day").unionByName(
        unchanged, allowMissingColumns=True
    )


def join_spans(
    many: DataFrame, one: DataFrame, on: str, hot: Sequence = ()
) -> DataFrame:
    """Perform a temporal inner join, returning each matching pair with the overlap of its validity intervals."""
    right = one.withColumnsRenamed({"from_day": "other_from", "to_day": "other_to"})
    overlap = {
        "from_day": F.greatest("from_day", "other_from"),
        "to_day": F.least("to_day", "other_to"),
    }
    joined = (
        salted_join(many, right, on, hot, many.columns)
        .withColumns(overlap)
        .drop("other_from", "other_to")
    )
    return joined.filter("from_day IS NULL OR to_day IS NULL OR from_day < to_day")


def spans_to_deltas(spans: DataFrame) -> DataFrame:
    """Emit ``weight`` 1 on the ``change_day`` each span starts (null for the snapshot) and -1 on the day it ends."""
    deltas = spans.selectExpr(
        "* EXCEPT (from_day, to_day)",
        "stack(2, from_day, 1, to_day, -1) AS (change_day, weight)",
    )
    return deltas.filter("change_day IS NOT NULL OR weight = 1")

"""Derive current rows, signed rows and transitions from a snapshot and its change log.

A *log* has one row per change: ``seq``, ``op``, ``id``, two timestamps and the row images ``old_row`` and ``new_row``.
*Records* are the flat schema shared by snapshots and logs: ``id``, ``seq``, ``op`` and the row's fields. Snapshot
records have op ``r`` and a null ``seq``, which sorts before every change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import any_of
from wakeline.functions.times import truncate_to_millis
from wakeline.operators.ordered import OrderedGroups, lag_value
from wakeline.sources.schemas import ROW_TIMESTAMPS_SCHEMA
from wakeline.storage import materialize


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Partial aggregation before the shuffle avoids skew from hot keys."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def to_snapshot_records(snapshot: DataFrame, fields: Sequence[str]) -> DataFrame:
    return snapshot.selectExpr(
        "id", "CAST(NULL AS bigint) AS seq", "'r' AS op", *fields
    )


def to_change_records(
    log: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten each change to its after-image fields (null for deletes), retaining the log columns in ``keep``."""
    after_fields = [f"IF(op = 'd', NULL, new_row.{name}) AS {name}" for name in fields]
    return log.selectExpr("id", "seq", "op", *after_fields, *keep)


def to_write_rows(records: DataFrame) -> DataFrame:
    """Add the ``deleted`` flag to change records for writing to a keyed table or an index."""
    return records.withColumn("deleted", F.col("op") == "d")


def with_millisecond_times(df: DataFrame) -> DataFrame:
    """Truncate ``ctime`` and ``utime`` to milliseconds to match the precision of documents."""
    return df.withColumns(
        {name: truncate_to_millis(name) for name in ROW_TIMESTAMPS_SCHEMA}
    )


def get_latest_records(
    snapshot: DataFrame, log: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the latest record for each id, including deletes. Only the log is aggregated."""
    unchanged = to_snapshot_records(snapshot, fields).join(
        log.select("id").distinct(), "id", "left_anti"
    )
    return unchanged.unionByName(
        get_latest_per_key(to_change_records(log, fields), ["id"], ["seq"])
    )


def get_current_rows(
    snapshot: DataFrame, log: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return ``id`` and ``fields`` for the rows that exist after applying the entire log."""
    return (
        get_latest_records(snapshot, log, fields)
        .filter("op != 'd'")
        .select("id", *fields)
    )


def build_transitions(
    snapshot: DataFrame, log: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct change with its ``before`` and ``after`` rows (null if absent) and ``previous_seq``.

    ``before`` is the id's previous version, not the change's ``old_row``, so it is correct even if changes were lost.
    """
    affected_rows = snapshot.join(log.select("id").distinct(), "id", "left_semi")
    changes = to_change_records(log, fields, keep).distinct()
    row = F.struct(*fields) if fields else F.lit(True)
    versions = changes.unionByName(
        to_snapshot_records(affected_rows, fields), allowMissingColumns=True
    ).select("id", "seq", "op", *keep, F.when(F.col("op") != "d", row).alias("after"))
    by_id = OrderedGroups.of(materialize(versions), ["id"], ["seq"])
    return by_id.scan(
        before=lag_value("after"), previous_seq=lag_value("seq")
    ).rows.filter("seq IS NOT NULL")


def to_signed_rows(
    df: DataFrame, before: Column, after: Column, keep: Sequence[str]
) -> DataFrame:
    """Emit the struct ``before`` with ``weight`` -1 and ``after`` with 1, skipping null structs and no-op changes."""
    weighted_images = F.array(
        F.struct(before.alias("row"), F.lit(-1).alias("weight")),
        F.struct(after.alias("row"), F.lit(1).alias("weight")),
    )
    signed = df.filter(~before.eqNullSafe(after)).select(
        *keep, F.inline(weighted_images)
    )
    return signed.filter("row IS NOT NULL").select(*keep, "row.*", "weight")


def sum_signed_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum signed measures per key, dropping keys whose sums are all zero."""
    sums = df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])
    return sums.filter(any_of(F.col(name) != 0 for name in measures))

"""Snapshot a table under concurrent writes, then switch to its CDC stream without gaps or duplicates.

Each task of a parallel scan reads the table at a different point between log positions ``low`` (before the scan) and
``high`` (after it). Replaying the changes in that range yields a consistent snapshot as of ``high``, and only that
snapshot is published. The stream then applies the remaining changes: everything above ``high``, plus any change above
``low`` that was captured too late for the replay. No table lock is required.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.changelog import (
    to_write_rows,
    to_change_records,
    get_latest_per_key,
    get_latest_records,
    to_snapshot_records,
)
from wakeline.sinks.keyed import KeyedTable
from wakeline.sinks.table import Table
from wakeline.sources.schemas import ITEMS, SourceTable
from wakeline.storage import cached, materialize
from wakeline.streaming.job import StreamJob

MIN_SEQ = -(2**63)


@dataclass(kw_only=True)
class TableJob(StreamJob):
    """A job that bootstraps from table snapshots and then consumes their CDC streams.

    With ``live``, the tables may receive writes during the scan, and their changelogs may include pre-scan changes.
    """

    live: bool = False

    def log_position(self, table: SourceTable) -> int:
        position = self.source.position(table)
        return MIN_SEQ if position is None else position

    def first_records(self, table: SourceTable, fields: Sequence[str]) -> DataFrame:
        """Return the initial record for each id. Only records from replayed changes have a ``seq``."""
        if not self.live:
            return to_snapshot_records(self.source.snapshot(table), fields)
        low = self.log_position(table)
        snapshot = materialize(self.source.snapshot(table).select("id", *fields))
        high = self.log_position(table)
        self.scan_marks(table).replace(
            self.spark.sql(
                "SELECT :low AS low, :high AS high", {"low": low, "high": high}
            )
        )
        concurrent_changes = materialize(
            self.source.changes(table).filter(F.col("seq").between(low + 1, high))
        )
        return get_latest_records(snapshot, concurrent_changes, fields)

    def later_records(self, table: SourceTable, fields: Sequence[str]) -> DataFrame:
        """Return the stream of change records that the snapshot scan may have missed."""
        records = to_change_records(self.source.change_stream(table), fields)
        return (
            records.filter(F.col("seq") > self.scan_marks(table).read().first().low)
            if self.live
            else records
        )

    def scan_marks(self, table: SourceTable) -> Table:
        return Table(
            self.spark,
            f"{self.state}/{table.name}_marks",
            {"low": "bigint", "high": "bigint"},
        )


@dataclass(kw_only=True)
class SnapshotHandover(TableJob):
    """Maintains a typed replica of a live table. Each row's ``origin`` records its source: scan, replay or stream.

    ``position`` is an optional callback that returns the database's current log position, overriding the source's.
    """

    name = "handover"

    live: bool = field(default=True, init=False)
    position: Callable[[], int] | None = None
    table: SourceTable = ITEMS

    def __post_init__(self) -> None:
        self.name = f"{self.table.name}_handover"
        schema = {**self.table.columns, "seq": "bigint", "origin": "string"}
        path = f"{self.output}/{self.table.name}"
        self.rows = KeyedTable(
            self.spark, path, schema, ["id"], rank=["seq"], sorted_by="id"
        )
        self.marks = self.scan_marks(self.table)

    def log_position(self, table: SourceTable) -> int:
        return self.position() if self.position else super().log_position(table)

    def prepare(self) -> None:
        records = self.first_records(self.table, self.table.fields)
        origin = F.expr("IF(seq IS NULL, 'scan', 'replay')")
        low = self.marks.read().first().low
        self.rows.replace(
            to_write_rows(
                records.withColumns(
                    {"origin": origin, "seq": F.coalesce("seq", F.lit(low))}
                )
            )
        )

    def stream(self) -> DataFrame:
        metadata_cols = {
            "origin": F.lit("stream"),
            "during_scan": F.col("seq") <= self.marks.read().first().high,
        }
        return self.later_records(self.table, self.table.fields).withColumns(
            metadata_cols
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        with cached(get_latest_per_key(batch_df, ["id"], ["seq"])) as latest_changes:
            during_scan = latest_changes.filter("during_scan")
            late_changes = during_scan.join(
                self.rows.versions(during_scan, before=tag), ["id", "seq"], "left_anti"
            )
            self.rows.append(
                to_write_rows(
                    latest_changes.filter("NOT during_scan").unionByName(late_changes)
                ),
                tag,
            )

    def result(self) -> DataFrame:
        return self.rows.read()

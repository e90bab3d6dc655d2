"""Incremental merges of a changelog into a target table, with one scheduled batch run per day."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import widen_to_decimal
from wakeline.operators.changelog import (
    to_change_records,
    get_latest_per_key,
    to_snapshot_records,
)
from wakeline.sinks.table import Table
from wakeline.sinks.tracked import TrackedTable
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import ORDERS, SourceTable
from wakeline.sql_fragments import records_sql
from wakeline.storage import materialize, make_unique_path

# Merge outcomes for each id's latest change of the day, excluding stale changes.
OUTCOMES = {
    "inserted": "NOT deleted AND replaced IS NULL",
    "updated": "NOT deleted AND replaced IS NOT NULL",
    "deleted": "deleted AND replaced IS NOT NULL",
    "already_absent": "deleted AND replaced IS NULL",
}

_RUN_SCHEMA = {
    "merge_day": "date",
    "digest": "string",
    **dict.fromkeys(["ids", *OUTCOMES, "first_rows"], "bigint"),
}


class DailyMerge:
    """Merge daily changes into ``<output>/<name>`` and log each run in ``<output>/<name>_runs``.

    Each run makes one commit to the table, then appends a run log entry with a digest of the changes that landed on
    that day. A run interrupted between the two writes is recovered from the table commit. If more changes land on an
    already merged day, e.g. one still in progress, the next merge adds another run for that day. The report sums each
    day's runs, so an id written by two runs is counted twice.
    """

    def __init__(self, spark: SparkSession, output: str, table: SourceTable):
        self.rows = TrackedTable(
            spark, f"{output}/{table.name}", table, list(table.fields)
        )
        self.runs = Table(spark, f"{output}/{table.name}_runs", _RUN_SCHEMA)

    def merge(
        self,
        snapshot_df: DataFrame,
        changelog_df: DataFrame,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Merge ``days`` (all by default) and any already merged days with new changes, then return the report."""
        if not self.rows.exists():
            self.rows.load(to_snapshot_records(snapshot_df, self.rows.fields))
        changelog_df = changelog_df.withColumn("day", F.col("landed_ts").cast("date"))
        changes_df = to_change_records(changelog_df, self.rows.fields, keep=["day"])
        if unfinished_run := re.fullmatch(
            rf"run{self.runs.version() + 1}\.(\d+)", self.rows.newest_tag()
        ):
            self._run(
                date.fromordinal(int(unfinished_run[1])),
                changes_df,
                id_count=0,
                digest=None,
            )

        completed_runs = {
            tuple(run)
            for run in self.runs.read().select("merge_day", "digest").collect()
        }
        merged_days = {day for day, _ in completed_runs}
        digests = dict(
            changelog_df.groupBy("day")
            .agg(F.sum(widen_to_decimal(F.xxhash64("seq"))).cast("string"))
            .collect()
        )
        pending_days = [
            day
            for day, _ in digests.items() - completed_runs
            if days is None or day in days or day in merged_days
        ]
        daily_changes_df = materialize(
            get_latest_per_key(
                changes_df.filter(F.col("day").isin(pending_days)),
                ["day", "id"],
                ["seq"],
            ),
            "day",
        )
        for day, id_count in sorted(daily_changes_df.groupBy("day").count().collect()):
            self._run(
                day,
                daily_changes_df.filter(F.col("day") == day),
                id_count,
                digests[day],
            )
        return self.report()

    def report(self) -> DataFrame:
        """Return outcome counts for the latest change per id, and the resulting row count, for each merged day."""
        daily_stats_df = (
            self.runs.read()
            .groupBy("merge_day")
            .agg(
                F.max("ids").alias("ids"),
                *[F.sum(name).alias(name) for name in (*OUTCOMES, "first_rows")],
            )
        )
        # An unpartitioned window is safe here because there is only one row per day.
        rows_after = F.sum(F.expr("first_rows + inserted - deleted")).over(
            Window.orderBy("merge_day")
        )
        stale_count = F.greatest(F.col("ids") - sum(map(F.col, OUTCOMES)), F.lit(0))
        return daily_stats_df.select(
            "merge_day",
            *OUTCOMES,
            stale_count.alias("stale"),
            rows_after.alias("rows_after"),
        )

    def _run(
        self, day: date, changes_df: DataFrame, id_count: int, digest: str | None
    ) -> None:
        """Merge one day's latest changes and log the run. The first run also records the initial row count."""
        run_number = self.runs.version() + 1
        tag = f"run{run_number}.{day.toordinal()}"
        initial_row_count = 0 if run_number else self.rows.read(before=tag).count()
        outcome_exprs = [
            f"count_if({condition}) AS {name}" for name, condition in OUTCOMES.items()
        ]
        run_metadata = {
            "merge_day": day,
            "digest": digest,
            "ids": id_count,
            "first_rows": initial_row_count,
        }
        counts_df = self.rows.merge(changes_df, tag).selectExpr(*outcome_exprs)
        self.runs.append(
            counts_df.withColumns(
                {name: F.lit(value) for name, value in run_metadata.items()}
            ),
            tag,
        )


def orders_daily_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    days: list[date] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge order changes into the target table one day at a time and return the merge report."""
    source = ParquetSource(spark, data_dir)
    orders_merge = DailyMerge(spark, output or make_unique_path(spark, "merge"), ORDERS)
    return orders_merge.merge(source.snapshot(ORDERS), source.changes(ORDERS), days)


ORDERS_DAILY_MERGE_SQL = f"""
    WITH daily AS (
        SELECT id, landed_ts::DATE AS merge_day, max(seq) AS seq, coalesce(arg_max(op, seq), 'r') AS op
        FROM {records_sql(ORDERS)} GROUP BY ALL),
    judged AS (
        SELECT d.merge_day, coalesce(e.seq > d.seq, false) AS is_stale, d.op = 'd' AS removes,
               coalesce(e.op <> 'd', false) AS existed
        FROM daily d LEFT JOIN daily e ON e.id = d.id AND coalesce(e.merge_day < d.merge_day, true)
        WHERE d.merge_day IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY d.id, d.merge_day ORDER BY e.seq DESC NULLS LAST) = 1),
    runs AS (
        SELECT merge_day, count(*) FILTER (NOT is_stale AND NOT removes AND NOT existed) AS inserted,
               count(*) FILTER (NOT is_stale AND NOT removes AND existed) AS updated,
               count(*) FILTER (NOT is_stale AND removes AND existed) AS deleted,
               count(*) FILTER (NOT is_stale AND removes AND NOT existed) AS already_absent,
               count(*) FILTER (is_stale) AS stale
        FROM judged GROUP BY merge_day)
    SELECT *, ((SELECT count(*) FROM shop_orders) + sum(inserted - deleted) OVER (ORDER BY merge_day))::BIGINT
              AS rows_after
    FROM runs"""

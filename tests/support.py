"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.odd_shop import make_topic_messages
from wakeline.sinks.table import Table
from wakeline.sources.schemas import MESSAGE_SCHEMA, to_ddl


def sample_dir(scale: str = "sf0.01") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def get_stage_metrics(spark: SparkSession) -> dict[int, object]:
    """Return metrics for recent Spark stages, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, jvm.java.util.ArrayList())
        .take(300)
    )
    return {
        stage.stageId(): stage
        for stage in jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    }


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input rows it scans."""
    last_stage_id = max(get_stage_metrics(spark), default=-1)
    action()
    return sum(
        stage.inputRecords()
        for stage_id, stage in get_stage_metrics(spark).items()
        if stage_id > last_stage_id
    )


def count_rows_shuffled_and_written(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the total number of rows it shuffles and writes."""
    last_stage_id = max(get_stage_metrics(spark), default=-1)
    action()
    stages = [
        stage
        for stage_id, stage in get_stage_metrics(spark).items()
        if stage_id > last_stage_id
    ]
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


def fail_after_writes(monkeypatch: pytest.MonkeyPatch, num_writes: int) -> None:
    """Inject a one-time failure immediately after ``num_writes`` table writes have been committed."""
    original_write = Table._write
    remaining = iter(reversed(range(num_writes)))

    def failing_write(*args):
        result = original_write(*args)
        if next(remaining, None) == 0:
            raise ConnectionError("made-up failure")
        return result

    monkeypatch.setattr(Table, "_write", failing_write)


def create_messages_df(
    spark: SparkSession, payloads: Iterable[str | dict | None]
) -> DataFrame:
    return create_df(spark, make_topic_messages(payloads), to_ddl(MESSAGE_SCHEMA))


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if files := [
            str(file) for file in (path.glob("*.parquet") if path.is_dir() else [path])
        ]:
            connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet({files})")
    return pa.table(connection.sql(sql))


def fetch_sql_records(data_dir: str | Path, sql: str) -> list[dict]:
    return run_sql(data_dir, sql).to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return sort_rows(
        tuple(record.values())
        for record in collect_records(df.select(*columns) if columns else df)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count.

    Doubles are compared with a small tolerance.
    """
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names, actual.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
    actual_rows, expected_rows = (
        sort_rows(tuple(r.values()) for r in table.to_pylist())
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    return len(actual_rows)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs

"""Test table storage: atomic and idempotent writes, merging by key, and compaction."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_tuples
from wakeline.session import configured
from wakeline.sinks.keyed import KeyedTable, Ledger
from wakeline.sinks.table import Table
from wakeline.storage import materialize, get_shared_folder

COLUMNS = {"key": "string", "number": "bigint"}


@pytest.fixture
def rows(spark):
    def make_df(*values):
        return create_df(
            spark,
            [(*row, False)[:3] for row in values],
            "key string, number bigint, deleted boolean",
        )

    return make_df


def test_tagged_append_is_idempotent_and_supports_time_travel(spark, output, rows):
    table = Table(spark, output, COLUMNS)
    assert not table.exists() and collect_sorted_tuples(table.read()) == []
    table.append(rows(("a", 1)), "first")
    table.append(rows(("b", 2)), "second")
    assert collect_sorted_tuples(table.append(rows(("other", 3)), "second")) == [
        ("b", 2)
    ]
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(table.read(before="second")) == [("a", 1)]
    with pytest.raises(ValueError, match="tag"):
        table.append(rows(("c", 3)), "../elsewhere")


def test_failed_write_preserves_previous_version(spark, output, rows):
    table = Table(spark, output, COLUMNS)
    previous_df = table.replace(rows(("a", 1)))
    failing_df = spark.range(0, 4, 1, 4).select(
        F.lit("x").alias("key"), F.expr("6 div (3 - id) AS number")
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.replace(rows(("b", 2)))
    assert (
        collect_sorted_tuples(previous_df),
        collect_sorted_tuples(table.read()),
    ) == ([("a", 1)], [("b", 2)])


def test_delete_supersedes_only_older_changes(spark, output, rows):
    table = KeyedTable(spark, output, COLUMNS, ["key"], rank=["number"])
    table.append(rows(("a", None), (None, 1), ("b", 5, True), ("c", 5, True)))
    table.append(rows(("a", -1), (None, 0, True), ("b", 4), ("c", 6)))
    assert collect_sorted_tuples(table.read()) == [("a", -1), ("c", 6), (None, 1)]
    assert collect_sorted_tuples(table.lookup(rows((None, 0), ("b", 0)), ["key"])) == [
        (None, 1)
    ]


@pytest.mark.parametrize("kind", ["keyed", "ledger"])
def test_compaction_preserves_data_without_rewriting_large_base(
    spark, output, rows, kind
):
    table = (KeyedTable if kind == "keyed" else Ledger)(spark, output, COLUMNS, ["key"])
    table.max_commits = 4
    base_df = table.append(
        spark.range(50_000).selectExpr("md5(string(id)) AS key", "1 AS number"), "base"
    )
    for step in range(1, 8):
        table.append(
            rows(("kept", step), ("gone", (-1) ** step * (step > 1), step == 7)),
            f"step{step}",
        )

    files = table.read().inputFiles()
    assert len({Path(file).parent for file in files}) <= 4 and set(
        base_df.inputFiles()
    ) <= set(files)
    assert collect_sorted_tuples(table.read().filter("length(key) = 4")) == [
        ("kept", 7 if kind == "keyed" else 28)
    ]
    active_files = files + table.read(before="step7").inputFiles()
    assert table.obsolete_folders() and not any(
        folder in file for folder in table.obsolete_folders() for file in active_files
    )


def test_time_lookup_pushes_down_hour_filter(spark, output):
    times_df = create_df(
        spark,
        [(datetime(2025, 3, 1, hour, 30),) for hour in range(3)],
        "time timestamp_ntz",
    )
    table = Table(spark, output, {"time": "timestamp_ntz"}, time_column="time")
    table.append(times_df)
    result_df = table.lookup(times_df.filter("hour(time) = 1"), ["time"])
    assert "EqualTo(_hour" in result_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_tuples(result_df) == [(datetime(2025, 3, 1, 1, 30),)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_tuning_does_not_override_explicit_config(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "64m"


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert all(
                str(tmp_path) in file
                for file in materialize(spark.range(3)).inputFiles()
            )

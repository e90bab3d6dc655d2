"""Check that large tables are bucketed by key and that lookups scan only the matching buckets."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_shop import make_change_event, write_tables
from tests.support import (
    assert_matches_sql,
    fail_after_writes,
    create_df,
    count_rows_read,
    collect_sorted_tuples,
)
from tests.test_views_at_scale import create_job, make_large_shop_tables
from wakeline.session import BUCKET_BYTES, configured
from wakeline.sinks.buckets import MAX_BUCKETS, compute_bucket_count
from wakeline.sinks.keyed import KeyedTable, Ledger
from wakeline.streaming import totals

COLUMNS = {"key": "bigint", "number": "bigint"}


@pytest.fixture(autouse=True)
def small_buckets(spark):
    with configured(spark, {BUCKET_BYTES: "8192"}):
        yield


def create_numbers_df(spark, start, end, key_expr="id"):
    return spark.range(start, end).selectExpr(
        f"{key_expr} AS key", "xxhash64(id) AS number"
    )


def keys(spark, *values):
    return create_df(spark, [(value,) for value in values], "key int")


def get_file_scans(df):
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]


def get_scanned_files(df):
    """Return the files assigned to scan tasks. ``inputFiles`` would also include pruned partitions."""
    partitions = [
        partition
        for scan in get_file_scans(df)
        for partition in scan.inputRDD().partitions()
    ]
    return {
        file.toPath().toString()
        for partition in partitions
        for file in partition.files()
    }


@pytest.fixture
def table(spark, output):
    keyed_table = KeyedTable(spark, output, COLUMNS, ["key"], sorted_by="key")
    keyed_table.append(create_numbers_df(spark, 0, 20_000, "nullif(id, 0)"), "first")
    return keyed_table


def test_bucket_count_scales_with_size(spark):
    assert [
        compute_bucket_count(spark, 8192 * size) for size in (0, 3, 4, 100, 10**9)
    ] == [1, 1, 8, 128, MAX_BUCKETS]


def test_lookup_scans_one_file_per_key(spark, output, table):
    assert not list(Path(output).glob("*/_bucket=*"))
    table.append(spark.sql("SELECT 7L AS key, 0L AS number"), "second")
    keys_df = keys(spark, 7, None, 19_999, -1)
    assert (
        len(table.read().inputFiles()) > 30
        and len(get_scanned_files(table.versions(keys_df))) <= 4 + 1
    )
    expected_df = table.read().filter("key IS NULL OR key IN (7, 19999)")
    assert collect_sorted_tuples(
        table.lookup(keys_df, ["key"])
    ) == collect_sorted_tuples(expected_df) and (7, 0) in collect_sorted_tuples(
        expected_df
    )
    assert collect_sorted_tuples(table.read(before="second")) == collect_sorted_tuples(
        create_numbers_df(spark, 0, 20_000, "nullif(id, 0)")
    )
    assert (
        collect_sorted_tuples(table.lookup(keys(spark), ["key"], before="second")) == []
    )
    assert table.lookup(keys(spark, *range(0, 20_000, 20)), ["key"]).count() == 999


def test_lookup_uses_partition_pruning(spark, table):
    table.append(create_numbers_df(spark, -1, 0), "second")
    versions_df = table.versions(keys(spark, 7))
    assert any(
        "_bucket" in scan.partitionFilters().toString()
        for scan in get_file_scans(versions_df)
    )
    assert sum("_bucket=" in file for file in get_scanned_files(versions_df)) == 1
    assert collect_sorted_tuples(versions_df, "key", "number") == collect_sorted_tuples(
        create_numbers_df(spark, 7, 8)
    )


def test_failure_after_partitioning_leaves_table_unchanged(spark, table, monkeypatch):
    fail_after_writes(monkeypatch, 1)
    with pytest.raises(ConnectionError):
        table.append(create_numbers_df(spark, -1, 0), "second")
    assert (table.version(), table.newest_tag(), table.read().count()) == (
        0,
        "first",
        20_000,
    )
    table.append(create_numbers_df(spark, -1, 0), "second")
    (obsolete_dir,) = table.obsolete_folders()
    assert table.read().count() == 20_001 and not list(
        Path(obsolete_dir).glob("_bucket=*")
    )


def test_compaction_output_is_partitioned(spark, table):
    table.max_commits = 2
    table.append(create_numbers_df(spark, 20_000, 40_000))
    table.append(create_numbers_df(spark, -1, 0))
    versions_df = table.versions(keys(spark, 30_000))
    assert sum("_bucket=" in file for file in get_scanned_files(versions_df)) == 1
    assert versions_df.count() == 1 and table.read().count() == 40_001


def test_hot_key_is_split_across_tasks_and_lookup_handles_empty_buckets(spark, output):
    ledger = Ledger(
        spark, output, {**COLUMNS, "weight": "bigint"}, COLUMNS, sorted_by="key"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            ledger.append(
                create_numbers_df(spark, 0, 20_000, "1").selectExpr("*", "1 AS weight")
            )
        ledger.append(ledger.read().limit(0), "second")
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in Path(output).glob("*/_bucket=*/*.parquet")
    ]
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 15_000
    assert [
        ledger.lookup(keys(spark, key), ["key"], before="second").count()
        for key in (1, 2)
    ] == [20_000, 0]


def test_view_over_partitioned_state_is_correct_and_avoids_full_scan(spark, tmp_path):
    write_tables(tmp_path, make_large_shop_tables(30_000, lambda item: item // 3))
    job = create_job(spark, tmp_path, totals.UserSpend)
    job.catch_up()
    for part in (1, 2):
        item_update = make_change_event(
            2 * part, "u", f"i777{part}", order_id="o5", product_id="p1", price=1
        )
        changes = {
            "item_changes": [item_update],
            "order_changes": [make_change_event(2 * part + 1, "d", f"o400{part}")],
        }
        write_tables(tmp_path, changes, part=part)
        rows_read = count_rows_read(
            spark, lambda: job._start(availableNow=True).awaitTermination()
        )
    assert list(tmp_path.rglob("_bucket=*")) and 0 < rows_read < 0.2 * 40_000
    assert_matches_sql(job.result(), tmp_path, totals.USER_SPEND_SQL)

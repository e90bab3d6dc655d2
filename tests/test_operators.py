"""Test that skew-handling operators split hot keys and match native window and join results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.odd_shop import DST_GAP_TIME
from tests.support import create_df, sort_rows, collect_sorted_tuples
from wakeline.functions.documents import document_id
from wakeline.functions.times import truncate_to_millis, window_start
from wakeline.operators import ordered as scans
from wakeline.operators.frequent import find_frequent_values, find_hot_values
from wakeline.operators.joins import salted_join, split_by_keys
from wakeline.operators.ordered import OrderedGroups
from wakeline.session import get_broadcast_threshold, configured
from wakeline.sinks.table import Table


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None] * 6 + list("abcdefghij")
    rows = [
        (rng.choice(keys), position, rng.choice([None, None, None, rng.randint(-9, 9)]))
        for position in range(900)
    ]
    return create_df(
        spark,
        [*rows, ("hot", None, 4), ("lone", 0, None)],
        "key string, position bigint, value bigint",
    )


def test_scans_match_native_window_functions(skewed, as_if_large):
    groups = OrderedGroups.of(skewed, ["key"], ["position"])
    scanned = groups.scan(
        before=scans.lag_value("value"),
        after=scans.lead_value("value"),
        number=scans.running_count(),
        total=scans.running_sum("value"),
        high=scans.running_max("value"),
        low=scans.running_min("value"),
        known=scans.forward_fill("value"),
    ).scan(chained=scans.running_sum("before"))

    window = Window.partitionBy("key").orderBy("position")
    functions = [
        F.lag,
        F.lead,
        lambda _: F.row_number(),
        F.sum,
        F.max,
        F.min,
        lambda name: F.last(name, True),
    ]
    expected_df = skewed.select(
        "*",
        *[
            function("value").over(window).alias(f"f{n}")
            for n, function in enumerate(functions)
        ],
    )
    assert groups.sliced.select("_slice").distinct().count() > 10
    assert collect_sorted_tuples(scanned.rows) == collect_sorted_tuples(
        expected_df.withColumn("chained", F.sum("f0").over(window))
    )


def test_hot_key_is_sliced_evenly_with_identical_timestamps(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -1, id div 30) AS key",
        "TIMESTAMP_NTZ '2025-03-01 00:00:00.000123' AS time",
        "id",
    )
    slice_counts_df = (
        OrderedGroups.of(df, ["key"], ["time", "id"])
        .sliced.groupBy("key", "_slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 300_000 / 10
    assert collect_sorted_tuples(
        slice_counts_df.filter("_slice IS NOT NULL").select("key").distinct()
    ) == [(-1,)]


def test_uniform_groups_are_not_sliced(spark):
    df = spark.range(100_000).selectExpr("id div 10 AS key", "id")
    assert OrderedGroups.of(df, ["key"], ["id"]).sliced.columns == df.columns


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    labels_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, label int",
    )
    hot_keys = find_hot_values(skewed, "key")
    assert "hot" in hot_keys and "lone" not in hot_keys
    assert collect_sorted_tuples(
        salted_join(skewed, labels_df, "key", hot_keys, ["position"], how)
    ) == collect_sorted_tuples(skewed.join(labels_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(60_000).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_join(
            skewed_df,
            spark.range(60_000).toDF("key"),
            "key",
            find_hot_values(skewed_df, "key"),
            ["id"],
        )
        max_partition_rows = (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_rows < 60_000 / 4


@pytest.mark.parametrize("limit", ["10MB", "4k", "64b", "-1"])
def test_lookup_is_exact_for_any_broadcast_threshold(spark, skewed, output, limit):
    table = Table(spark, output, dict(skewed.dtypes))
    table.append(skewed)
    probe_df = skewed.filter("position % 7 = 0 OR position IS NULL").withColumn(
        "position", F.col("position").cast("int")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            get_broadcast_threshold(spark)
            == {"10MB": 10 * 2**20, "4k": 4096, "64b": 64, "-1": -1}[limit]
        )
        assert collect_sorted_tuples(
            table.lookup(probe_df.union(probe_df), ["key", "position"])
        ) == collect_sorted_tuples(probe_df)


@pytest.mark.parametrize(("limit", "untouched"), [("32k", 98_000), ("16k", 0)])
def test_splits_by_keys_only_within_broadcast_threshold(spark, limit, untouched):
    df = spark.range(100_000).selectExpr("string(id) AS key", "id % 50 = 0 AS wanted")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        candidates_df, unmatched_df = split_by_keys(df, df.filter("wanted"), ["key"])
    assert unmatched_df.filter("wanted").isEmpty()
    assert (candidates_df.count(), unmatched_df.count()) == (
        100_000 - untouched,
        untouched,
    )


@pytest.mark.parametrize(
    ("step", "limit"),
    [(10**6, "1m"), (7000, "1m"), (201, "-1"), (20, "1m"), (20, "-1")],
)
def test_sorted_table_finds_candidates_for_small_and_large_key_sets(
    spark, output, step, limit
):
    df = spark.range(50_000).selectExpr("string(nullif(id, 0)) AS key", "id AS number")
    table = Table(spark, output, dict(df.dtypes), sorted_by="key")
    table.append(df)
    probe_df = df.filter(f"number % {step} = 0")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert collect_sorted_tuples(
            table.candidates(probe_df, ["key"])
        ) == collect_sorted_tuples(probe_df)
        assert table.candidates(probe_df.limit(0), ["key"]).isEmpty()


def test_frequent_value_counts_within_error_bounds(spark):
    rng = random.Random(2)
    values = (
        [f"rare{n}" for n in range(60_000)]
        + ["a"] * 38_101
        + ["b"] * 1000
        + ["c"] * 899
        + [None] * 5000
    )
    rng.shuffle(values)
    df = create_df(spark, [(value,) for value in values], "key string").repartition(3)
    actual = collect_sorted_tuples(find_frequent_values(df, "key", 0.01, 0.0004))
    exact_counts = Counter(values)
    assert [(value, total) for value, _, total in actual] == [
        ("a", 100_000),
        ("b", 100_000),
    ]
    assert all(
        abs(estimate - exact_counts[value]) <= 40 for value, estimate, _ in actual
    )


def test_timestamp_flooring_is_timezone_independent(spark):
    cases = [
        (
            datetime(2025, 3, 9, 2, 34, 59, 999_999),
            DST_GAP_TIME,
            datetime(2025, 3, 9, 2, 34, 59, 999_000),
        ),
        (
            datetime(2025, 3, 1, 0, 5),
            datetime(2025, 3, 1, 0, 5),
            datetime(2025, 3, 1, 0, 5),
        ),
        (
            datetime(1969, 12, 31, 23, 59, 0, 1),
            datetime(1969, 12, 31, 23, 55),
            datetime(1969, 12, 31, 23, 59),
        ),
    ]
    timestamps_df = create_df(spark, [case[:1] for case in cases], "time timestamp_ntz")
    assert collect_sorted_tuples(
        timestamps_df.select(
            "time", window_start("time", 300), truncate_to_millis("time")
        )
    ) == sort_rows(cases)


def test_document_ids(spark):
    keys_df = create_df(
        spark, [("a", "b"), (None, "b"), ("", None)], "x string, y string"
    )
    assert collect_sorted_tuples(
        keys_df.select(document_id(["x"]), document_id(["x", "y"]))
    ) == [
        ("", "$n/a"),
        ("a", "a$b"),
        ("n/a", "n/a$b"),
    ]

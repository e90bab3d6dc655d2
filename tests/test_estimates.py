"""Test the error bounds of approximate aggregations and model accuracy on held-out data."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.odd_shop import make_topic_messages, write_tables
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_records,
    fetch_sql_records,
    collect_sorted_tuples,
)
from wakeline.operators.baselines import SERIES_BASELINE_SCHEMA
from wakeline.operators.clustering import assign_segments
from wakeline.plans.anomalies import metric_anomaly_model
from wakeline.plans.profiles import user_spend_segments
from wakeline.plans.sales import product_buyers_approx
from wakeline.plans.topics import hot_keys_approx
from wakeline.plans.windows import metric_quantiles_approx
from wakeline.sinks.table import Table
from wakeline.sources.schemas import COUNTER_TOPIC, GAUGE_TOPIC
from wakeline.sql_fragments import readings_sql, window_sql

ORDER_ITEMS_JOIN = "shop_order_items i JOIN shop_orders o ON i.order_id = o.id"


def test_hot_key_counts_within_error_bounds(spark, data_dir):
    actual = {
        (column, value): rest
        for column, value, *rest in collect_sorted_tuples(
            hot_keys_approx(spark, data_dir)
        )
    }
    for key_column in (
        "shop_order_items.product_id",
        "shop_orders.user_id",
        "counter_messages.msg_key",
    ):
        table, column = key_column.split(".")
        counts = fetch_sql_records(
            data_dir,
            f"SELECT {column} AS v, count(*) AS n FROM {table} WHERE v NOTNULL GROUP BY v",
        )
        total = sum(row["n"] for row in counts)
        for row in counts:
            if (key_column, row["v"]) in actual:
                estimate, total_rows = actual.pop((key_column, row["v"]))
                assert (
                    row["n"] >= 0.009 * total
                    and abs(estimate - row["n"]) <= 0.001 * total
                    and total_rows == total
                )
            else:
                assert row["n"] < 0.01 * total
    assert not actual


def test_product_buyer_counts_within_error_bounds(spark, data_dir):
    exact_sql = f"""
        SELECT product_id, date_trunc('month', o.ctime)::DATE AS month, count(*) AS sold, count(DISTINCT user_id) AS n
        FROM {ORDER_ITEMS_JOIN} GROUP BY GROUPING SETS ((product_id, month), (product_id))"""
    expected = {
        (row["product_id"], row["month"], row["sold"]): row["n"]
        for row in fetch_sql_records(data_dir, exact_sql)
    }
    for *key, buyers in collect_sorted_tuples(product_buyers_approx(spark, data_dir)):
        assert buyers == pytest.approx(expected.pop(tuple(key)), rel=0.03)
    assert not expected


def check_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT metric, {window_sql("msg_time", 3600)} AS hour, list(value ORDER BY value) AS vals
        FROM {readings_sql(GAUGE_TOPIC, "value IS NOT NULL")} GROUP BY ALL"""
    groups = {
        (row["metric"], row["hour"]): row["vals"]
        for row in fetch_sql_records(data_dir, exact_sql)
    }
    for metric, hour, count, *estimates in collect_sorted_tuples(
        metric_quantiles_approx(spark, data_dir)
    ):
        values = groups.pop((metric, hour))
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 1 + 0.005 * count
            )
    assert not groups


def test_quantiles_within_error_bounds(spark, data_dir):
    check_quantiles(spark, data_dir)


def test_quantiles_of_many_values_beyond_53_bits(spark, tmp_path):
    rng = random.Random(5)
    events = [{"value": 2**62 + rng.randrange(10**6)} for _ in range(50_000)]
    check_quantiles(
        spark,
        write_tables(
            tmp_path, {GAUGE_TOPIC: make_topic_messages(events, [0] * len(events))}
        ),
    )


def test_spend_segments(spark, data_dir):
    result_df = user_spend_segments(spark, data_dir)
    buyers_sql = f"""SELECT user_id AS id, count(DISTINCT o.id) AS order_count, sum(price)::BIGINT AS price1
                 FROM {ORDER_ITEMS_JOIN} GROUP BY 1"""
    assert_matches_sql(result_df.drop("segment"), data_dir, buyers_sql)

    users_pdf = result_df.toPandas()
    features = np.log1p(
        users_pdf[["order_count", "price1"]].clip(lower=0).to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = users_pdf["segment"].to_numpy() - 1
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 0.5 * (features**2).sum()


@pytest.mark.parametrize(
    ("values", "segments"), [([3, 3, 3], [1, 1, 1]), ([1, 1, 5, 9], [1, 1, 2, 3])]
)
def test_one_segment_per_distinct_point_when_fewer_than_k(spark, values, segments):
    df = create_df(spark, [(value,) for value in values], "value int")
    assert collect_sorted_tuples(
        assign_segments(df, [F.lit(0.1), F.col("value")], 5)
    ) == list(zip(values, segments))


def test_anomaly_model_scores_every_valid_reading(spark, data_dir):
    scored_df = metric_anomaly_model(spark, data_dir)
    valid_readings_sql = " UNION ALL ".join(
        f"SELECT '{topic}' AS topic, topic_partition, msg_offset, value FROM {readings_sql(topic, condition)}"
        for topic, condition in (
            (GAUGE_TOPIC, "value IS NOT NULL"),
            (COUNTER_TOPIC, "value >= 0"),
        )
    )
    assert_matches_sql(
        scored_df.select("topic", "topic_partition", "msg_offset", "value"),
        data_dir,
        valid_readings_sql,
    )
    assert scored_df.where("isnan(score) OR is_anomaly IS NULL").isEmpty()


def test_detects_injected_anomalies_in_held_out_readings(spark, tmp_path):
    rng = random.Random(6)
    events = {GAUGE_TOPIC: [], COUNTER_TOPIC: []}
    injected_anomalies = set()

    def add_reading(
        topic: str, resource_id: str, step: int, value: float, is_anomaly: bool
    ) -> None:
        if is_anomaly:
            injected_anomalies.add((topic, len(events[topic])))
        events[topic].append(
            (
                {"resource": "vm", "resource_id": resource_id, "value": int(value)},
                300 * step,
            )
        )

    for series_index in range(150):
        level, total = rng.lognormvariate(8, 1), 0.0
        for step in range(30):
            is_spike = step > 0 and rng.random() < 0.03
            value = (
                level
                * rng.lognormvariate(0, 0.1)
                * (rng.choice([4, 1 / 4]) if is_spike else 1)
            )
            total = 300 * value + (
                0 if rng.random() < 0.02 and total > 300 * value else total
            )
            add_reading(COUNTER_TOPIC, f"busy{series_index}", step, total, is_spike)
            # Most gauges have only three training readings.
            if series_index < 30 or step < 3 or step >= 27:
                add_reading(GAUGE_TOPIC, f"vm{series_index}", step, value, is_spike)
    add_reading(GAUGE_TOPIC, "usual newcomer", 29, 3000, False)
    add_reading(GAUGE_TOPIC, "wild newcomer", 29, 10**7, True)

    data_dir = write_tables(
        tmp_path,
        {topic: make_topic_messages(*zip(*rows)) for topic, rows in events.items()},
    )
    held_out = collect_records(
        metric_anomaly_model(spark, data_dir).where(
            "msg_time >= TIMESTAMP_NTZ '2025-03-02 01:40:00'"
        )
    )
    labels = np.array(
        [(row["topic"], row["msg_offset"]) in injected_anomalies for row in held_out]
    )
    predictions = np.array([row["is_anomaly"] for row in held_out])
    assert (
        labels.sum() > 30
        and predictions[labels].mean() >= 0.95
        and predictions[~labels].mean() <= 0.01
    )
    cold_start_predictions = {
        row["resource_id"]: row["is_anomaly"] for row in held_out if row["history"] == 0
    }
    assert cold_start_predictions == {"usual newcomer": False, "wild newcomer": True}


def write_gauge_readings(tmp_path, readings: list[tuple[str, int, int]]) -> str:
    events = [
        ({"resource_id": resource_id, "value": value}, 60 * minute)
        for resource_id, minute, value in readings
    ]
    return write_tables(tmp_path, {GAUGE_TOPIC: make_topic_messages(*zip(*events))})


def test_new_series_builds_baseline_without_lookahead(
    spark, as_if_large, tmp_path, output
):
    rng = random.Random(1)
    levels = {f"old{series_index}": 1000 * 2**series_index for series_index in range(8)}
    existing_series = [
        (key, minute, int(level * rng.gauss(1, 0.05)))
        for minute in range(90)
        for key, level in levels.items()
    ]
    new_series = [
        ("late", minute, 16_000 if minute == 85 else int(rng.gauss(8000, 400)))
        for minute in range(70, 90)
    ]
    scored_df = metric_anomaly_model(
        spark,
        write_gauge_readings(tmp_path / "all", existing_series + new_series),
        output=output,
    )
    actual = sorted(
        collect_sorted_tuples(
            scored_df.where("resource_id = 'late'"), "history", "is_anomaly"
        )
    )
    assert actual == [(history, history == 15) for history in range(20)]
    assert sorted(
        collect_sorted_tuples(
            Table(spark, f"{output}/series_baselines", SERIES_BASELINE_SCHEMA).read(),
            "history",
        )
    ) == [
        (20,),
        *[(90,)] * 8,
    ]

    def collect_scores(df) -> dict:
        return {
            (key, time): score
            for key, time, score in collect_sorted_tuples(
                df, "resource_id", "msg_time", "score"
            )
        }

    earlier_readings = [
        reading for reading in existing_series + new_series if reading[1] < 78
    ]
    earlier_scores = collect_scores(
        metric_anomaly_model(
            spark, write_gauge_readings(tmp_path / "earlier", earlier_readings)
        )
    )
    all_scores = collect_scores(scored_df)
    assert earlier_scores == pytest.approx(
        {key: all_scores[key] for key in earlier_scores}
    )


def test_anomaly_model_handles_additive_noise(spark, tmp_path):
    rng = random.Random(2)
    levels = {f"room{series_index}": rng.gauss(15, 15) for series_index in range(400)}
    normal_readings = [
        (key, minute, round(rng.gauss(levels[key], 3)))
        for key in levels
        for minute in rng.sample(range(99), 4)
    ]
    readings_with_spike = [
        ("cold", minute, value)
        for minute, value in [(50, 1), (60, -2), (70, 2), (80, 30)]
    ]
    scored = collect_records(
        metric_anomaly_model(
            spark, write_gauge_readings(tmp_path, normal_readings + readings_with_spike)
        )
    )
    anomalies = [
        (row["resource_id"], row["value"]) for row in scored if row["is_anomaly"]
    ]
    assert ("cold", 30) in anomalies and len(anomalies) <= 0.005 * len(scored)

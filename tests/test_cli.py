"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_shop import make_change_event, make_topic_messages, write_tables
from tests.support import assert_matches_sql, collect_sorted_tuples
from wakeline.cli import main
from wakeline.plans.generate import make_target_factory
from wakeline.sinks.bulk import BulkLimits
from wakeline.sinks.indexes import ITEMS_MIRROR
from wakeline.sinks.table import Table
from wakeline.sinks.transports import create_recording_transport
from wakeline.sources.schemas import GAUGE_TOPIC, SHOP_TABLES
from wakeline.streaming.job import StreamJob
from wakeline.streaming.mirrors import ORDER_ITEMS_MIRROR_SQL
from wakeline.streaming.totals import PRODUCT_SALES_SQL


def test_runs_streaming_job(spark, odd_dir, tmp_path, output):
    result_path = str(tmp_path / "result")
    path_args = ["--source", odd_dir, "--output", output, "--checkpoint", str(tmp_path)]
    main(
        [
            "stream",
            "order_items",
            *path_args,
            "--write-parallelism",
            "2",
            "--once",
            "--result",
            result_path,
        ],
        spark,
    )
    assert_matches_sql(spark.read.parquet(result_path), odd_dir, ORDER_ITEMS_MIRROR_SQL)
    assert_matches_sql(
        ITEMS_MIRROR.index(spark, output).read(), odd_dir, ORDER_ITEMS_MIRROR_SQL
    )


def stream(spark, job_name: str, base_dir: Path, *flags: str) -> None:
    path_args = [
        "--output",
        str(base_dir / "output"),
        "--checkpoint",
        str(base_dir / "checkpoints"),
    ]
    main(
        [
            "stream",
            job_name,
            *path_args,
            *([] if "--kafka" in flags else ["--source", str(base_dir)]),
            "--once",
            *flags,
        ],
        spark,
    )


def test_passes_kafka_and_delivery_options_to_job(spark, tmp_path, monkeypatch):
    started_jobs = []
    monkeypatch.setattr(StreamJob, "catch_up", lambda job: started_jobs.append(job))
    # These are dummy credentials.
    (tmp_path / "client").write_text(
        '# comment\n\nsecurity.protocol = SASL_SSL\nsasl.jaas.config=module user="u";\n'
    )
    kafka_args = ["--kafka", "broker.example:9092"]
    delivery_args = [
        "--search-url",
        "https://search.example",
        "--search-bytes",
        "9000",
        "--search-seconds",
        "1.5",
    ]
    stream(spark, "test", tmp_path, *kafka_args)
    stream(
        spark,
        "test",
        tmp_path,
        *kafka_args,
        "--kafka-properties",
        str(tmp_path / "client"),
        "--batch-messages",
        "500",
    )
    stream(
        spark,
        "test",
        tmp_path,
        *kafka_args,
        *delivery_args,
        "--search-retry-seconds",
        "7",
    )
    default_options, custom_options = (
        job.source.reader_options("events") for job in started_jobs[:2]
    )
    assert (
        default_options["maxOffsetsPerTrigger"],
        custom_options["maxOffsetsPerTrigger"],
    ) == ("10000000", "500")
    assert (
        custom_options["kafka.security.protocol"],
        custom_options["kafka.sasl.jaas.config"],
    ) == ("SASL_SSL", 'module user="u";')
    assert (started_jobs[2].sender.limits, started_jobs[2].sender.retry.timeout) == (
        BulkLimits(42, 9000, 1.5),
        7,
    )


def test_streams_live_table_to_named_index_and_typed_copy(spark, tmp_path):
    write_tables(
        tmp_path,
        {
            "shop_users": [{"id": "1", "age": 30}],
            "user_changes": [make_change_event(1, "u", "1", age=29)],
        },
    )
    stream(
        spark,
        "users",
        tmp_path,
        "--live",
        "--index-name",
        "people",
        "--search-record",
        str(tmp_path / "remote"),
    )
    ((index_name, doc),) = collect_sorted_tuples(
        create_recording_transport(spark, str(tmp_path / "remote")).documents(spark),
        "index_name",
        "doc",
    )
    assert index_name == "people" and '"age":30' in doc
    stream(
        spark,
        "handover",
        tmp_path,
        "--table",
        "users",
        "--result",
        str(tmp_path / "copy"),
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "copy")), "age", "origin"
    ) == [(30, "scan")]


def test_strict_decoding_in_bounded_batches(spark, tmp_path):
    for part, message in enumerate(make_topic_messages([{"value": 1}, {"value": 2}])):
        write_tables(tmp_path, {GAUGE_TOPIC: [message]}, part)
    with pytest.raises(ValueError, match="needs strict"):
        stream(spark, "test", tmp_path, "--fail-on-missing")
    with pytest.raises(
        StreamingQueryException, match="missing_field message at partition 0"
    ):
        stream(
            spark,
            "test",
            tmp_path,
            "--strict",
            "--fail-on-missing",
            "--batch-bytes",
            "1",
        )
    stream(spark, "test", tmp_path, "--strict", "--batch-bytes", "1")
    assert (tmp_path / "checkpoints" / "test" / "commits" / "1").exists()


def test_runs_batch_job_with_parameter(spark, odd_dir, output):
    main(
        [
            "batch",
            "product_sales_as_of",
            "--source",
            odd_dir,
            "--moment",
            "2030-01-01",
            "--result",
            output,
        ],
        spark,
    )
    assert_matches_sql(spark.read.parquet(output), odd_dir, PRODUCT_SALES_SQL)


def test_generates_shop_tables(spark, output):
    main(
        [
            "generate",
            "--target",
            output,
            "--users",
            "3",
            "--first-order",
            "5",
            "--last-order",
            "9",
        ],
        spark,
    )
    assert [
        make_target_factory(spark, output)(table).read().count()
        for table in SHOP_TABLES
    ] == [3, 4, 5, 5]


def test_only_directories_older_than_previous_version_are_obsolete(
    spark, output, capsys
):
    table = Table(spark, f"{output}/_state/job/numbers", {"id": "bigint"})
    oldest_dir, *_ = [
        Path(table.replace(spark.range(1)).inputFiles()[0]).parent.name
        for _ in range(3)
    ]
    main(["obsolete", "--output", output], spark)
    assert capsys.readouterr().out.split() == [f"{table.path}/{oldest_dir}"]


@pytest.mark.parametrize(
    "arguments", [[], ["stream", "users"], ["batch", "unknown", "--source", "x"]]
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)

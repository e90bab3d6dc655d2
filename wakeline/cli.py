"""Command-line interface: ``python -m wakeline <command> ...``. A job's keyword-only parameters become its flags."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_type_hints

from pyspark.sql import SparkSession

from wakeline.catalog import BATCH_JOBS, STREAM_JOBS
from wakeline.plans.generate import (
    load_missing,
    load_shop,
    make_users,
    make_target_factory,
)
from wakeline.session import build_session
from wakeline.sinks.bulk import BulkLimits, BulkSender, Retry
from wakeline.sinks.jdbc import DatabaseTable
from wakeline.sinks.table import find_obsolete_folders
from wakeline.sinks.transports import HttpTransport, create_recording_transport
from wakeline.sources.base import Source
from wakeline.sources.jdbc import Database
from wakeline.sources.kafka import KafkaSource
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import CHANGE_TOPIC, SHOP_TABLES, USERS, SourceTable
from wakeline.streaming.job import CHECKPOINT_INTERVAL

# Read credentials from environment variables to keep them out of process listings.
DATABASE_CREDENTIALS = {
    "user": "WAKELINE_DATABASE_USER",
    "password": "WAKELINE_DATABASE_PASSWORD",
}
SEARCH_CREDENTIALS = {"Authorization": "WAKELINE_SEARCH_AUTHORIZATION"}


def days(text: str) -> list[date]:
    return [date.fromisoformat(day) for day in text.split(",")]


def offsets(text: str) -> dict[int, int]:
    return {
        int(partition): int(offset)
        for partition, offset in (pair.split("=") for pair in text.split(","))
    }


def names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def shop_table(name: str) -> SourceTable:
    (table,) = (table for table in SHOP_TABLES if table.name == name)
    return table


def properties(path: str) -> dict[str, str]:
    """Parse a properties file of ``name=value`` lines, skipping blank lines and comments."""
    lines = (line.strip() for line in Path(path).read_text().splitlines())
    pairs = (line.split("=", 1) for line in lines if line and not line.startswith("#"))
    return {name.strip(): value.strip() for name, value in pairs}


# Maps each supported parameter type to the argparse options that parse its flag and display it in the help.
FLAG_TYPES: dict[Any, dict[str, Any]] = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    str: {},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    list[date]: {"type": days, "metavar": "DAY,..."},
    dict[int, int]: {"type": offsets, "metavar": "PARTITION=OFFSET,..."},
    tuple[str, ...]: {"type": names, "metavar": "NAME,..."},
    SourceTable: {
        "type": shop_table,
        "metavar": "|".join(table.name for table in SHOP_TABLES),
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parsed = _build_parser().parse_args(argv)
    parsed.run(spark or build_session(), parsed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Change-data and event-stream jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    stream_subparsers = subparsers.add_parser(
        "stream", help="run a streaming job"
    ).add_subparsers(required=True, metavar="JOB")
    for job in STREAM_JOBS:
        subparser = _add_job_parser(stream_subparsers, job.name, job, _run_stream)
        subparser.add_argument(
            "--output", required=True, help="folder of the indexes and tables"
        )
        subparser.add_argument(
            "--checkpoint", required=True, help="folder of the checkpoints"
        )
        _add_source_flags(subparser)
        _add_search_flags(subparser)
        trigger_group = subparser.add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--interval",
            default=CHECKPOINT_INTERVAL,
            help="time between batches; default: %(default)s",
        )
        trigger_group.add_argument(
            "--once", action="store_true", help="stop after what has arrived so far"
        )
        subparser.add_argument(
            "--result",
            help="with --once: new folder for a plain Parquet copy of the job's result",
        )

    batch_parser = subparsers.add_parser("batch", help="run a batch job")
    add_batch_jobs(
        batch_parser, BATCH_JOBS, "folder of Parquet snapshots, change logs and topics"
    )

    subparser = subparsers.add_parser("generate", help="make and load a synthetic shop")
    subparser.set_defaults(run=_run_generate)
    subparser.add_argument(
        "--target", required=True, help="folder or JDBC URL of the tables"
    )
    subparser.add_argument(
        "--users", type=int, default=10_000, help="default: %(default)s"
    )
    subparser.add_argument(
        "--first-order", type=int, default=1, help="default: %(default)s"
    )
    subparser.add_argument("--last-order", type=int, required=True)
    subparser.add_argument("--seed", type=int, default=0, help="default: %(default)s")

    subparser = subparsers.add_parser(
        "obsolete",
        help="list the superseded folders of stored tables, for a retention job",
    )
    subparser.set_defaults(run=_run_obsolete)
    subparser.add_argument(
        "--output", required=True, help="folder of the indexes and tables"
    )
    return parser


def add_batch_jobs(
    parser: argparse.ArgumentParser, jobs: Sequence[Callable], source_help: str
) -> None:
    """Add a subcommand for each ``job(spark, source)`` function, with its handler as the parsed arguments' ``run``."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        subparser = _add_job_parser(subparsers, job.__name__, job, _run_batch)
        subparser.add_argument("--source", required=True, help=source_help)
        subparser.add_argument(
            "--result",
            help="new folder for the result as Parquet; default: show its first rows",
        )


def _add_source_flags(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder of Parquet snapshots, change logs and topics"
    )
    source_group.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="Kafka cluster of the topics and change envelopes",
    )
    _add_limit_flag(
        parser,
        "--batch-bytes",
        ParquetSource.batch_bytes,
        "with --source: most bytes per input and batch",
    )
    kafka_group = parser.add_argument_group("with --kafka")
    kafka_group.add_argument(
        "--kafka-properties",
        type=properties,
        default={},
        metavar="FILE",
        help="consumer properties",
    )
    kafka_group.add_argument(
        "--kafka-offsets",
        help="where to begin; default: earliest",
        **FLAG_TYPES[dict[int, int]],
    )
    _add_limit_flag(
        kafka_group,
        "--batch-messages",
        KafkaSource.batch_messages,
        "most messages per input and batch",
    )
    kafka_group.add_argument(
        "--change-topic", default=CHANGE_TOPIC, help="the topic of change envelopes"
    )
    kafka_group.add_argument(
        "--database", metavar="JDBC_URL", help="where the snapshots are read"
    )
    kafka_group.add_argument(
        "--position-query",
        metavar="SQL",
        help="for live tables: gives the database's log position",
    )


def _add_search_flags(parser: argparse.ArgumentParser) -> None:
    search_group = parser.add_argument_group("delivery to a search cluster")
    target_group = search_group.add_mutually_exclusive_group()
    target_group.add_argument(
        "--search-url", help="also deliver documents to this cluster"
    )
    target_group.add_argument(
        "--search-record",
        metavar="FOLDER",
        help="record the requests here instead, as a dry run",
    )
    search_group.add_argument(
        "--search-writers",
        type=int,
        metavar="N",
        help="parallel senders; default: one per core",
    )
    _add_limit_flag(
        search_group, "--search-actions", BulkLimits.actions, "most actions per request"
    )
    _add_limit_flag(
        search_group, "--search-bytes", BulkLimits.size_bytes, "most bytes per request"
    )
    _add_limit_flag(
        search_group,
        "--search-seconds",
        BulkLimits.seconds,
        "longest that a request waits to fill",
    )
    _add_limit_flag(
        search_group,
        "--search-retry-seconds",
        Retry.timeout,
        "how long refused actions are resent",
    )


def _add_limit_flag(parser: Any, name: str, default: float, help_text: str) -> None:
    parser.add_argument(
        name,
        default=default,
        help=f"{help_text}; default: %(default)s",
        **FLAG_TYPES[type(default)],
    )


def _add_job_parser(
    subparsers: Any, name: str, job: Callable, handler: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand with a flag for each of the job's keyword-only parameters whose type is in ``FLAG_TYPES``."""
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    hints, option_names = get_type_hints(job), []
    for parameter in inspect.signature(job).parameters.values():
        hint = hints[parameter.name]
        supported_types = [
            t
            for t in (get_args(hint) if isinstance(hint, UnionType) else [hint])
            if t in FLAG_TYPES
        ]
        if parameter.kind is parameter.KEYWORD_ONLY and supported_types:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=(
                    None
                    if required or isinstance(parameter.default, SourceTable | None)
                    else "default: %(default)s"
                ),
                **FLAG_TYPES[supported_types[0]],
            )
            option_names.append(parameter.name)
    subparser.set_defaults(run=handler, job=job, options=option_names)
    return subparser


def _get_job_options(parsed: argparse.Namespace) -> dict[str, Any]:
    return {name: getattr(parsed, name) for name in parsed.options}


def _read_credentials(env_vars: dict[str, str]) -> dict[str, str]:
    return {
        name: os.environ[env_var]
        for name, env_var in env_vars.items()
        if env_var in os.environ
    }


def _create_source(spark: SparkSession, parsed: argparse.Namespace) -> Source:
    if parsed.source:
        return ParquetSource(spark, parsed.source, parsed.batch_bytes)
    credentials = _read_credentials(DATABASE_CREDENTIALS)
    return KafkaSource(
        spark,
        parsed.kafka,
        database=parsed.database
        and Database(
            spark, parsed.database, credentials, position_query=parsed.position_query
        ),
        change_topic=parsed.change_topic,
        starting_offsets=parsed.kafka_offsets or "earliest",
        batch_messages=parsed.batch_messages,
        consumer=parsed.kafka_properties,
    )


def _create_sender(
    spark: SparkSession, parsed: argparse.Namespace
) -> BulkSender | None:
    if parsed.search_url:
        transport = HttpTransport(
            parsed.search_url, _read_credentials(SEARCH_CREDENTIALS)
        )
    elif parsed.search_record:
        transport = create_recording_transport(spark, parsed.search_record)
    else:
        return None
    limits = BulkLimits(
        parsed.search_actions, parsed.search_bytes, parsed.search_seconds
    )
    return BulkSender(
        transport, parsed.search_writers, limits, Retry(parsed.search_retry_seconds)
    )


def _run_stream(spark: SparkSession, parsed: argparse.Namespace) -> None:
    source = _create_source(spark, parsed)
    sender = _create_sender(spark, parsed)
    job = parsed.job(
        source,
        parsed.output,
        parsed.checkpoint,
        sender=sender,
        **_get_job_options(parsed),
    )
    if not parsed.once:
        job.start(parsed.interval).awaitTermination()
    elif parsed.result:
        job.catch_up().write.parquet(parsed.result)
    else:
        job.catch_up()


def _run_batch(spark: SparkSession, parsed: argparse.Namespace) -> None:
    result = parsed.job(spark, parsed.source, **_get_job_options(parsed))
    if parsed.result:
        result.write.parquet(parsed.result)
    else:
        result.show(truncate=False)


def _run_generate(spark: SparkSession, parsed: argparse.Namespace) -> None:
    if parsed.target.startswith("jdbc:"):
        target_factory = partial(
            DatabaseTable,
            Database(spark, parsed.target, _read_credentials(DATABASE_CREDENTIALS)),
        )
    else:
        target_factory = make_target_factory(spark, parsed.target)
    load_missing(make_users(spark, parsed.users, parsed.seed), USERS, target_factory)
    load_shop(
        spark,
        range(parsed.first_order, parsed.last_order + 1),
        parsed.seed,
        target_factory,
    )


def _run_obsolete(spark: SparkSession, parsed: argparse.Namespace) -> None:
    for folder in find_obsolete_folders(spark, parsed.output):
        print(folder)

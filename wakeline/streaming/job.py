"""Base classes that define the lifecycle shared by all streaming jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, fields
from typing import Any, ClassVar
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators.decode import JsonFormat, decode_metric_events
from wakeline.session import UNCOMPRESSED_CACHE, configured
from wakeline.sinks.bulk import BulkSender
from wakeline.sinks.keyed import KeyedTable
from wakeline.sinks.quarantine import Quarantine
from wakeline.sources.base import Source
from wakeline.sources.parquet import ParquetSource
from wakeline.storage import Folder, make_unique_path

CHECKPOINT_INTERVAL = "5 minutes"

_RUN_PREFIX = "run-"
_PREPARED_PREFIX = "prepared-"
_REJECTED_DIR = "_rejected"


@dataclass
class StreamJob(ABC):
    """A named streaming job that reads ``source`` and maintains tables or indexes under ``output``.

    Progress is checkpointed after every batch in ``<checkpoint>/<name>``, which persists across restarts. State tables
    are stored in ``<output>/_state/<name>``. Every write carries its batch's tag, which makes replays idempotent: when
    Spark retries a failed batch, only the missing writes are applied.

    If ``sender`` is set, document index writes are also sent to a search cluster. Messages that the source can't
    parse into change records go to ``<output>/quarantine/<name>``.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    settings: ClassVar[dict[str, str]] = UNCOMPRESSED_CACHE
    adjustable: ClassVar[tuple[str, ...]] = ()
    """Integer, boolean and string options that may change between runs without invalidating state."""

    source: Source
    output: str
    checkpoint: str
    sender: BulkSender | None = field(default=None, kw_only=True)

    @abstractmethod
    def __post_init__(self) -> None:
        """Declare the job's tables and indexes."""

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    @property
    def state(self) -> str:
        """The directory that holds the job's state tables."""
        return f"{self.output}/_state/{self.name}"

    def prepare(self) -> None:
        """Run setup before the first batch, such as loading snapshots. Retried on each start until it succeeds."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming input."""

    def rejected(self) -> DataFrame | None:
        """Return the stream of messages the source excludes from ``stream``, or ``None`` if it never rejects any."""
        return self.source.rejected_changes()

    @abstractmethod
    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Process one micro-batch and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, interval: str = CHECKPOINT_INTERVAL) -> StreamingQuery:
        """Start a query that runs until stopped, with one micro-batch and checkpoint per interval."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last checkpoint, stop, and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    @classmethod
    def run_once(cls, spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
        """Run the job from scratch on a directory of Parquet inputs, writing to a unique path in shared storage."""
        run_dir = make_unique_path(spark, cls.name)
        return cls(
            ParquetSource(spark, data_dir),
            f"{run_dir}/output",
            f"{run_dir}/checkpoints",
            **options,
        ).catch_up()

    def _prepare_once(self) -> None:
        """Run ``prepare`` if it hasn't completed. Reject state built with different options, e.g. topic or window."""
        options = {f.name: getattr(self, f.name) for f in fields(self) if f.kw_only}
        fixed = {
            name: value
            for name, value in options.items()
            if name not in self.adjustable and value is not False
        }
        marker = _PREPARED_PREFIX + urlencode(
            sorted(item for item in fixed.items() if isinstance(item[1], int | str))
        )
        state_dir = Folder(self.spark, self.state)
        markers = [
            name for name in state_dir.names() if name.startswith(_PREPARED_PREFIX)
        ]
        if not markers:
            self.prepare()
            state_dir.touch(marker)
        elif markers != [marker]:
            raise ValueError(
                f"{self.state} was made with other options: {markers[0].removeprefix(_PREPARED_PREFIX)}"
            )

    def _start(self, **trigger: Any) -> StreamingQuery:
        self._prepare_once()
        checkpoint_dir = f"{self.checkpoint}/{self.name}"
        # Batch IDs restart with a new checkpoint, so each checkpoint gets a run ID to keep tags unique.
        run_id = Folder(self.spark, checkpoint_dir).remember(
            _RUN_PREFIX, uuid.uuid4().hex[:8]
        )
        with configured(self.spark, self.settings):
            return (
                self._input()
                .writeStream.queryName(f"{self.name}-{run_id}")
                .outputMode(self.output_mode)
                .option("checkpointLocation", checkpoint_dir)
                .foreachBatch(
                    lambda batch_df, batch_id: self._process(
                        batch_df, f"{run_id}.{batch_id}"
                    )
                )
                .trigger(**trigger)
                .start()
            )

    def _input(self) -> DataFrame:
        """Union the input stream with the rejected messages so that they share micro-batches and a checkpoint."""
        stream_df = self.stream()
        rejected_df = self.rejected()
        if rejected_df is None:
            return stream_df
        return stream_df.unionByName(
            rejected_df.select(F.struct("*").alias(_REJECTED_DIR)),
            allowMissingColumns=True,
        )

    def _process(self, batch_df: DataFrame, tag: str) -> None:
        if _REJECTED_DIR in batch_df.columns:
            rejected_df = batch_df.filter(F.isnotnull(_REJECTED_DIR)).select(
                f"{_REJECTED_DIR}.*"
            )
            Quarantine(self.spark, self.output, self.name).add(rejected_df, tag)
            batch_df = batch_df.filter(F.isnull(_REJECTED_DIR)).drop(_REJECTED_DIR)
        self.apply(batch_df, tag)


@dataclass(kw_only=True)
class TopicJob(StreamJob):
    """A job that reads one topic."""

    topic: str

    def stream(self) -> DataFrame:
        return self.source.topic_stream(self.topic)

    def rejected(self) -> None:
        """Return ``None``, since the source passes topic messages through unfiltered."""


@dataclass(kw_only=True)
class MetricJob(TopicJob):
    """A job that reads a topic of metric events.

    By default, messages that aren't JSON objects are skipped and unparseable fields become null. With ``strict``,
    either case fails the job. If ``fail_on_missing`` is also set, a missing declared field fails it too.
    """

    adjustable = ("strict", "fail_on_missing")

    strict: bool = False
    fail_on_missing: bool = False

    @property
    def json_format(self) -> JsonFormat:
        return JsonFormat(
            ignore_errors=not self.strict, fail_on_missing=self.fail_on_missing
        )

    def events(
        self,
        messages_df: DataFrame,
        field_names: Sequence[str],
        not_null: str | None = None,
    ) -> DataFrame:
        return decode_metric_events(
            messages_df, field_names, not_null, self.json_format
        )

    def stream(self) -> DataFrame:
        if self.fail_on_missing and not self.strict:
            raise ValueError("fail_on_missing needs strict")
        return super().stream()


class StateStoreJob(MetricJob):
    """A job that runs a windowed aggregation in Spark's state store and upserts the output into ``windows``."""

    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    windows: KeyedTable

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        # Omit the tag: a replay would skip computing the batch, so state wouldn't commit. Upserts are idempotent.
        self.windows.append(batch_df)

    def result(self) -> DataFrame:
        return self.windows.read()

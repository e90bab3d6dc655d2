"""Parallel delivery of index actions in bulk requests."""

from __future__ import annotations

import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# This module runs inside tasks. Pickle it by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCEPTED = "accepted"
REFUSED = "refused"
OUTDATED = "the index holds a higher version"

SendFn = Callable[[bytes], list[str]]
"""Send a request body and return each action's status: ``ACCEPTED``, ``REFUSED`` (throttled), ``OUTDATED`` or an error."""


class Transport(Protocol):
    def connect(
        self, delivery_id: str, writer_id: int
    ) -> AbstractContextManager[SendFn]:
        """Open a connection for one writer. A retried task reconnects with the same arguments."""


class DeliveryError(RuntimeError):
    """Raised when an action fails with a non-retryable error or its retries time out."""


class BulkAction(NamedTuple):
    doc_id: str
    lines: bytes


@dataclass(frozen=True)
class BulkLimits:
    """Flush thresholds for a bulk request: maximum action count, size in bytes and age in seconds."""

    actions: int = 42
    size_bytes: int = 42 * 1024 * 1024
    seconds: float = 60.0

    def __post_init__(self) -> None:
        if min(self.actions, self.size_bytes, self.seconds) <= 0:
            raise ValueError("bulk limits must be positive")


@dataclass(frozen=True)
class Retry:
    """Exponential backoff settings for retrying throttled actions for up to ``timeout`` seconds."""

    timeout: float = 300.0
    first_pause: float = 0.05
    longest_pause: float = 10.0


@dataclass(frozen=True)
class BulkSender:
    """Sends actions from ``writers`` tasks (default: one per core), partitioned by document and ordered by ``seq``.

    A bulk request can partially succeed. With ``isolate_documents``, each request therefore contains at most one action
    per document, so all of a document's actions are applied in order. Otherwise, requests are filled to the limits,
    and a throttled action is dropped if a later action for the same document was accepted.

    Actions use ``seq`` as an external version, so resending them after an executor failure is idempotent.
    """

    transport: Transport
    writers: int | None = None
    limits: BulkLimits = field(default_factory=BulkLimits)
    retry: Retry = field(default_factory=Retry)
    isolate_documents: bool = True

    def deliver(
        self, actions: DataFrame, index_name: str, must_apply: bool = False
    ) -> int:
        """Send rows of ``doc_id``, ``seq`` and ``doc`` (null for a delete), and return the count once all are delivered.

        Version conflicts count as delivered because a retried task replays a document's earlier changes. If every
        action is the latest for its document, set ``must_apply`` to treat conflicts as errors and skip sorting.
        """
        delivery_id = uuid.uuid4().hex

        def send_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = (
                BulkAction(*row)
                for batch in batches
                for row in zip(*batch.to_pydict().values())
            )
            sent_count = 0
            with self.transport.connect(
                delivery_id, TaskContext.get().partitionId()
            ) as send:
                for request in batch_actions(
                    pending, self.limits, self.isolate_documents
                ):
                    send_until_accepted(
                        request,
                        send if must_apply else _ignore_version_conflicts(send),
                        self.retry,
                    )
                    sent_count += len(request)
            yield pa.record_batch({"sent": [sent_count]})

        partitioned_df = actions.repartition(
            self.writers or actions.sparkSession.sparkContext.defaultParallelism,
            "doc_id",
        )
        ordered_df = (
            partitioned_df
            if must_apply
            else partitioned_df.sortWithinPartitions("seq", "doc_id")
        )
        serialized_df = ordered_df.select(
            "doc_id", _serialize_action(index_name).cast("binary")
        )
        return (
            serialized_df.mapInArrow(send_partition, "sent bigint")
            .agg(F.sum("sent"))
            .first()[0]
            or 0
        )


def _ignore_version_conflicts(send: SendFn) -> SendFn:
    return lambda body: [
        ACCEPTED if status == OUTDATED else status for status in send(body)
    ]


def _serialize_action(index_name: str) -> Column:
    """Serialize an action as bulk API NDJSON: a header line, followed by the document for upserts."""
    metadata = F.struct(
        F.lit(index_name).alias("_index"),
        F.col("doc_id").alias("_id"),
        F.col("seq").alias("version"),
        F.lit("external_gte").alias("version_type"),
    )
    header = F.to_json(
        F.create_map(F.when(F.isnull("doc"), "delete").otherwise("index"), metadata)
    )
    return F.concat_ws("\n", header, "doc", F.lit(""))


def batch_actions(
    actions: Iterable[BulkAction],
    limits: BulkLimits,
    isolate_documents: bool,
    clock: Callable[[], float] = time.monotonic,
) -> Iterator[list[BulkAction]]:
    """Batch actions into requests, preserving order. An action over the size limit gets its own request."""
    request: list[BulkAction] = []
    doc_ids: set[str] = set()
    size_bytes, started_at = 0, 0.0
    for action in actions:
        if request and (
            len(request) == limits.actions
            or size_bytes + len(action.lines) > limits.size_bytes
            or clock() - started_at >= limits.seconds
            or (isolate_documents and action.doc_id in doc_ids)
        ):
            yield request
            request, doc_ids, size_bytes = [], set(), 0
        if not request:
            started_at = clock()
        request.append(action)
        doc_ids.add(action.doc_id)
        size_bytes += len(action.lines)
    if request:
        yield request


def send_until_accepted(request: list[BulkAction], send: SendFn, retry: Retry) -> None:
    """Send a request and retry its throttled actions with exponential backoff until none remain or retries time out."""
    deadline = time.monotonic() + retry.timeout
    backoff = retry.first_pause
    while request := _get_actions_to_retry(
        request, send(b"".join(action.lines for action in request))
    ):
        remaining = deadline - time.monotonic()
        if remaining <= 0:
            raise DeliveryError(
                f"document {request[0].doc_id!r} was still refused after {retry.timeout} seconds"
            )
        time.sleep(min(backoff, remaining))
        backoff = min(2 * backoff, retry.longest_pause)


def _get_actions_to_retry(
    request: list[BulkAction], statuses: list[str]
) -> list[BulkAction]:
    """Return the throttled actions that are not superseded by a later accepted action for the same document."""
    last_accepted = {}
    for position, (action, status) in enumerate(zip(request, statuses, strict=True)):
        if status == ACCEPTED:
            last_accepted[action.doc_id] = position
        elif status != REFUSED:
            raise DeliveryError(
                f"the index rejected document {action.doc_id!r}: {status}"
            )
    return [
        action
        for position, action in enumerate(request)
        if position > last_accepted.get(action.doc_id, -1)
    ]

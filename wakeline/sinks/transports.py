"""Bulk request transports: an HTTP client for a search cluster, and a fake index that records requests."""

from __future__ import annotations

import http.client
import itertools
import json
import sys
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.sinks.bulk import ACCEPTED, OUTDATED, REFUSED, DeliveryError, SendFn
from wakeline.storage import Folder

# Tasks run this module's code, so pickle it by value to avoid having to install the package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ATTEMPT_SCHEMA = pa.schema(
    {
        "writer": pa.int32(),
        "request_no": pa.int64(),
        "action_no": pa.int32(),
        "index_name": pa.string(),
        "doc_id": pa.string(),
        "seq": pa.int64(),
        "action": pa.string(),
        "doc": pa.string(),
        "action_bytes": pa.int64(),
        "answer": pa.string(),
    }
)
# A writer buffers about this many bytes of actions before flushing them as a row group.
_ROW_GROUP_BYTES = 4 * 1024**2


def parse_bulk_body(body: bytes) -> Iterator[dict]:
    """Parse a bulk request body into the actions that the index receives."""
    lines = iter(body.splitlines(keepends=True))
    for header in lines:
        ((operation, metadata),) = json.loads(header).items()
        document = b"" if operation == "delete" else next(lines)
        yield {
            "index_name": metadata["_index"],
            "doc_id": metadata["_id"],
            "seq": metadata["version"],
            "action": "delete" if operation == "delete" else "upsert",
            "doc": document.decode().rstrip("\n") or None,
            "action_bytes": len(header) + len(document),
        }


@dataclass(frozen=True)
class HttpTransport:
    """Posts to the ``_bulk`` endpoint of an Elasticsearch-compatible cluster, over one connection per writer."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 120.0

    @contextmanager
    def connect(self, delivery_id: str, writer_id: int) -> Iterator[SendFn]:
        parsed_url = urlsplit(self.url)
        connection_type = (
            http.client.HTTPSConnection
            if parsed_url.scheme == "https"
            else http.client.HTTPConnection
        )
        with closing(
            connection_type(parsed_url.hostname, parsed_url.port, timeout=self.timeout)
        ) as connection:
            yield lambda body: self._post(
                connection, f"{parsed_url.path.rstrip('/')}/_bulk", body
            )

    def _post(
        self, connection: http.client.HTTPConnection, path: str, body: bytes
    ) -> list[str]:
        connection.request(
            "POST", path, body, {"Content-Type": "application/x-ndjson", **self.headers}
        )
        response = connection.getresponse()
        response_body = response.read()
        if response.status == http.HTTPStatus.TOO_MANY_REQUESTS:
            return [REFUSED for _ in parse_bulk_body(body)]
        if response.status != http.HTTPStatus.OK:
            raise DeliveryError(
                f"the index answered {response.status}: {response_body.decode(errors='replace')}"
            )
        return [
            _answer(*result)
            for item in json.loads(response_body)["items"]
            for result in item.items()
        ]


def _answer(operation: str, result: dict) -> str:
    status = result["status"]
    already_deleted = status == http.HTTPStatus.NOT_FOUND and operation == "delete"
    if 200 <= status < 300 or already_deleted:
        return ACCEPTED
    known_statuses = {
        http.HTTPStatus.TOO_MANY_REQUESTS: REFUSED,
        http.HTTPStatus.CONFLICT: OUTDATED,
    }
    return known_statuses.get(status, f"status {status}: {result.get('error')}")


@dataclass(frozen=True)
class RecordingTransport:
    """A fake index for dry runs and backpressure tests that records every request and its per-action responses.

    ``refusals`` maps a divisor to the number of times an action is rejected if its ``seq`` is divisible by it; the
    highest matching count applies. With ``refuse_one_in`` set to N, about one in N actions is rejected once. A
    writer's request log is committed only when the writer finishes, so a retried task leaves a single log.
    """

    uri: str
    refusals: Mapping[int, int] = field(default_factory=dict)
    refuse_one_in: int | None = None

    @contextmanager
    def connect(self, delivery_id: str, writer_id: int) -> Iterator[SendFn]:
        filesystem, folder = FileSystem.from_uri(self.uri.replace("s3a://", "s3://", 1))
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        request_numbers = itertools.count(1)
        rejection_counts: Counter = Counter()

        with filesystem.open_output_stream(temp_path) as file, _open_recorder(
            file
        ) as record:

            def send(body: bytes) -> list[str]:
                request = {"writer": writer_id, "request_no": next(request_numbers)}
                actions = [
                    {
                        **request,
                        "action_no": action_no,
                        **action,
                        "answer": self._answer(action, rejection_counts),
                    }
                    for action_no, action in enumerate(parse_bulk_body(body), 1)
                ]
                record(actions)
                return [action["answer"] for action in actions]

            yield send
        filesystem.move(temp_path, f"{folder}/{delivery_id}-{writer_id}.parquet")

    def attempts(self, spark: SparkSession) -> DataFrame:
        """Return one row per action in each recorded request, numbered by ``action_no``."""
        return spark.read.schema(from_arrow_schema(_ATTEMPT_SCHEMA)).parquet(
            unquote(self.uri)
        )

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return the simulated index contents: ``index_name``, ``doc_id`` and the latest accepted ``doc``."""
        accepted_df = self.attempts(spark).where(F.col("answer") == ACCEPTED)
        # A writer's log rarely repeats a document, so partial aggregation before the shuffle would only add a sort.
        by_document = accepted_df.repartition("index_name", "doc_id").groupBy(
            "index_name", "doc_id"
        )
        latest_df = by_document.agg(F.max_by("doc", "seq").alias("doc"))
        return latest_df.where("doc IS NOT NULL")

    def _answer(self, action: dict, rejection_counts: Counter) -> str:
        key = action["doc_id"], action["seq"]
        max_rejections = max(
            (n for divisor, n in self.refusals.items() if action["seq"] % divisor == 0),
            default=0,
        )
        if (
            self.refuse_one_in
            and zlib.crc32(repr(key).encode()) % self.refuse_one_in == 0
        ):
            max_rejections = max(max_rejections, 1)
        if rejection_counts[key] < max_rejections:
            rejection_counts[key] += 1
            return REFUSED
        del rejection_counts[key]
        return ACCEPTED


@contextmanager
def _open_recorder(file: pa.NativeFile) -> Iterator[Callable[[list[dict]], None]]:
    """Yield a function that appends actions and their responses to a compressed Parquet file, finalized on exit."""
    buffer: list[dict] = []
    buffered_bytes = 0
    with pq.ParquetWriter(
        file, _ATTEMPT_SCHEMA, compression="zstd", use_dictionary=False
    ) as parquet_writer:

        def record(actions: list[dict]) -> None:
            nonlocal buffer, buffered_bytes
            buffer += actions
            buffered_bytes += sum(action["action_bytes"] for action in actions)
            if buffered_bytes >= _ROW_GROUP_BYTES:
                parquet_writer.write_table(
                    pa.Table.from_pylist(buffer, _ATTEMPT_SCHEMA)
                )
                buffer, buffered_bytes = [], 0

        yield record
        if buffer:
            parquet_writer.write_table(pa.Table.from_pylist(buffer, _ATTEMPT_SCHEMA))


def create_recording_transport(
    spark: SparkSession,
    folder: str,
    refusals: Mapping[int, int] | None = None,
    refuse_one_in: int | None = None,
) -> RecordingTransport:
    """Create a fake index that records requests in ``folder``, which must be accessible from every executor."""
    location = Folder(spark, folder)
    location.touch("_requests")
    return RecordingTransport(location.uri(), refusals or {}, refuse_one_in)

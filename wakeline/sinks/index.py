"""Document indexes: one JSON document per key, stored as a table and optionally forwarded to a search cluster."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.documents import (
    MILLISECOND_TIMESTAMP_FORMAT,
    NULL_KEY,
    document_id,
    from_document,
    to_document,
)
from wakeline.sinks.bulk import BulkSender
from wakeline.sinks.keyed import KeyedTable, with_deleted_flag, with_deletes
from wakeline.sinks.table import UNTAGGED
from wakeline.sources.schemas import Columns, to_ddl
from wakeline.storage import Folder

_EPOCH_PREFIX = "_epoch-"


class DocumentIndex:
    """A document index stored at ``<root>/<name>``.

    Documents are serialized from the ``fields`` columns of the input rows. If ``fields`` is omitted, rows must provide
    JSON in a ``doc`` column. Rows may include a ``deleted`` flag and must include the ``rank`` columns, which determine
    version precedence as in ``KeyedTable``. The ``extra`` columns are stored alongside the document. Set ``looked_up``
    to store the index sorted by its first key column.

    Documents are stored by their exact ``keys``, so keys with colliding ``doc_id`` values remain distinct in the table
    but overwrite each other in a search cluster.

    A forwarded document's external version is the table version plus an epoch, the timestamp of the index's first
    delivery. Both are persisted, so versions increase monotonically even if the clock changes. An index rebuilt in a
    new directory starts above the old versions; if it doesn't, the cluster reports a conflict and the job fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        keys: Columns,
        fields: Columns | None = None,
        *,
        rank: Columns | None = None,
        extra: Columns | None = None,
        times: str = MILLISECOND_TIMESTAMP_FORMAT,
        time_column: str | None = None,
        looked_up: bool = False,
        sender: BulkSender | None = None,
    ):
        self.name = name
        self.keys = list(keys)
        self.fields = fields
        self.extra = list(extra or ())
        self.times = times
        self.sender = sender
        columns = {
            **keys,
            **(rank or {}),
            **(extra or {}),
            "doc_id": "string",
            "doc": "string",
        }
        layout = {
            "time_column": time_column,
            "sorted_by": self.keys[0] if looked_up else None,
        }
        self.table = KeyedTable(
            spark, f"{root}/{name}", columns, keys, rank=rank or (), **layout
        )

    def documents(self) -> DataFrame:
        """Return all documents as stored, including ``doc_id`` and ``doc``."""
        return self.table.read()

    def read(self, before: str | None = None) -> DataFrame:
        """Return the documents with their fields decoded into columns."""
        return self._decoded(self.table.read(before))

    def read_ranked(self) -> DataFrame:
        """Return the decoded documents along with their ``rank`` columns."""
        return self._decoded(self.table.read(), *self.table.rank)

    def lookup(
        self, probe: DataFrame, on: Sequence[str], before: str | None = None
    ) -> DataFrame:
        return self._decoded(self.table.lookup(probe, on, before))

    def write(
        self, df: DataFrame, tag: str = UNTAGGED, num_partitions: int | None = None
    ) -> None:
        """Upsert or delete one document per row. If ``num_partitions`` is set, repartition after encoding."""
        documents = self._encoded(df)
        written_df = self.table.append(
            (
                documents.repartition(num_partitions, "doc_id")
                if num_partitions
                else documents
            ),
            tag,
        )
        if self.sender is None:
            return
        if self.table.rank:
            # A stored version may outrank a late-arriving change, so send the current version of each key.
            written_df = self.table.winners_of_newest_write()
        elif [self.table.columns[key] for key in self.keys] == ["string"]:
            written_df = self._with_shared_id_settled(written_df)
        self._send(written_df)

    def write_new(self, df: DataFrame, tag: str = UNTAGGED) -> None:
        """Insert one document per key not already in the index. Rows with the same key must have the same timestamp."""
        dedup_columns = dict.fromkeys(
            filter(None, [*self.keys, self.table.time_column])
        )
        written_df = self.table.append_new(self._encoded(df), dedup_columns, tag)
        if self.sender is not None:
            self._send(written_df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire index with ``df``."""
        documents = self._encoded(df)
        if self.sender is None:
            self.table.replace(documents)
            return
        if self.table.exists():
            self._send(
                with_deletes(documents, self.documents(), ["doc_id"]).filter("deleted"),
                ahead=1,
            )
        self._send(self.table.replace(documents))

    def _encoded(self, df: DataFrame) -> DataFrame:
        document = (
            F.col("doc")
            if self.fields is None
            else to_document(F.struct(*self.fields), self.times)
        )
        encoded_columns = {
            "doc_id": document_id(self.keys),
            "doc": F.when(~F.col("deleted"), document),
        }
        return with_deleted_flag(df).withColumns(encoded_columns)

    def _decoded(self, documents: DataFrame, *additional_columns: str) -> DataFrame:
        passthrough_columns = [
            name
            for name in (*self.keys, *self.extra, *additional_columns)
            if name not in (self.fields or ())
        ]
        if self.fields is None:
            return documents.select(*passthrough_columns, "doc")
        return documents.select(
            *passthrough_columns,
            F.inline(F.array(from_document("doc", to_ddl(self.fields), self.times))),
        )

    def _with_shared_id_settled(self, written_df: DataFrame) -> DataFrame:
        """Resolve the ID collision between a null key and ``NULL_KEY``, keeping the document while either key exists."""
        has_shared_id = F.col("doc_id") == NULL_KEY
        if written_df.filter(has_shared_id & F.col("deleted")).isEmpty():
            return written_df
        colliding_keys = written_df.sparkSession.sql(
            "SELECT explode(array(NULL, ?))", [NULL_KEY]
        ).toDF(*self.keys)
        resolved_df = self.table.lookup(colliding_keys, self.keys).agg(
            F.lit(NULL_KEY), F.max("doc")
        )
        return (
            written_df.filter(~has_shared_id).select("doc_id", "doc").union(resolved_df)
        )

    def _send(self, documents: DataFrame, ahead: int = 0) -> None:
        """Send documents with the external version of the latest write, incremented by ``ahead``."""
        epoch = Folder(self.table.spark, self.table.path).remember(
            _EPOCH_PREFIX, str(time.time_ns())
        )
        version = F.lit(int(epoch) + self.table.version() + ahead).alias("seq")
        self.sender.deliver(
            documents.select("doc_id", "doc", version), self.name, must_apply=True
        )

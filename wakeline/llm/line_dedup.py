"""Cross-document line deduplication, backed by an index that supports incremental inserts and deletes.

The index has three parts:

- *References* record which documents contain which line keys.
- *Counts* record each key's document frequency and its ``keeper``, the document that retains the line.
- Sharded *cuckoo filters* contain the keys that meet the duplicate threshold. Workers memory-map the filters and probe
  them during the scan, so only the few candidate lines are verified against the exact counts.

An insert or delete reads and writes only the affected keys. It is committed once its last table is written, and an
interrupted operation is completed by the next one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.batches import get_bytes_and_offsets, groups, slice_batches_by_text
from wakeline.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from wakeline.llm.decisions import join_decisions
from wakeline.llm.mapped import memory_map_arrays, store_arrays
from wakeline.operators.joins import skew_aware_join
from wakeline.session import get_shuffle_parallelism
from wakeline.sinks.keyed import KeyedTable, Ledger
from wakeline.sources.schemas import to_ddl
from wakeline.storage import Folder, materialize, create_scratch_folder

KEY_BYTES = 16
MAX_SHARDS = 4096

_DOCUMENT_KEY_COLUMNS = {"doc_id": "bigint", "key": "binary"}
_COUNT_COLUMNS = {
    "key": "binary",
    "documents": "bigint",
    "keeper": "bigint",
    "was_repeated": "boolean",
}
_FILTER_COLUMNS = {
    "shard": "int",
    "file": "string",
    "members": "bigint",
    "room": "bigint",
}


def dedup_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Deduplicate lines across ``documents`` with ``LineIndex.scrub``.

    Builds a temporary index of only these documents, which lasts until the application ends.
    """
    spark = documents.sparkSession
    shards = min(get_shuffle_parallelism(spark), MAX_SHARDS)
    index = LineIndex(
        spark, create_scratch_folder(spark, "lines"), min_chars, min_documents, shards
    )
    index.insert(documents)
    return index.scrub(documents)


@dataclass
class LineIndex:
    """A line index stored in ``folder``. It supports one writer at a time, and its settings are fixed at creation.

    Texts are split on line feeds. A line's key is its 128-bit digest after stripping ASCII whitespace and lowercasing
    A-Z; lines shorter than ``min_chars`` code points after normalization are not indexed. A key is repeated if at least
    ``min_documents`` documents contain it, and its ``keeper`` is the one with the largest id. Each shard's filter is
    built by a single task, so choose ``shards`` to give at most a few million repeated keys per shard.
    """

    spark: SparkSession
    folder: str
    min_chars: int = 20
    min_documents: int = 3
    shards: int = 256

    def __post_init__(self) -> None:
        spark, folder = self.spark, self.folder
        settings = (
            f"chars{self.min_chars}-documents{self.min_documents}-shards{self.shards}"
        )
        if (
            stored := Folder(spark, folder).remember("_settings-", settings)
        ) != settings:
            raise ValueError(
                f"the index in {folder} was made with other settings: {stored}"
            )
        ref_columns = {**_DOCUMENT_KEY_COLUMNS, "weight": "bigint"}
        self._references = Ledger(
            spark,
            f"{folder}/references",
            ref_columns,
            _DOCUMENT_KEY_COLUMNS,
            sorted_by="doc_id",
        )
        self._counts = KeyedTable(
            spark, f"{folder}/counts", _COUNT_COLUMNS, ["key"], sorted_by="key"
        )
        self._repeated = KeyedTable(
            spark, f"{folder}/repeated", _COUNT_COLUMNS, ["key"]
        )
        self._filters = KeyedTable(
            spark, f"{folder}/filters", _FILTER_COLUMNS, ["shard"]
        )
        self._arrays = Folder(spark, f"{folder}/arrays").uri()

    def insert(self, documents: DataFrame) -> None:
        """Upsert (``doc_id``, ``text``) rows into the index, replacing any lines previously indexed for those ids.

        Rows that share an id count as one document, and rows with a null id are ignored.
        """
        self._complete_last_change()
        new_refs = self._keys_of(documents).distinct().withColumn("weight", F.lit(1))
        self._apply(
            new_refs.unionByName(self._withdrawn(documents))
            if self._filters.exists()
            else new_refs
        )

    def delete(self, documents: DataFrame) -> None:
        """Delete the given ``doc_id``s from the index, as if they had never been inserted. Unknown ids are ignored."""
        self._complete_last_change()
        self._apply(self._withdrawn(documents))

    def repeated_lines(self) -> DataFrame:
        """Return ``key``, ``documents`` and ``keeper`` for every repeated key."""
        return self._repeated.read(before=self._next_tag()).drop("was_repeated")

    def filter_files(self) -> dict[int, str]:
        """Return the URI of the current filter file for each shard that has one."""
        return {
            row.shard: f"{self._arrays}/{row.file}"
            for row in self._filters.read().collect()
        }

    def scrub(self, documents: DataFrame) -> DataFrame:
        """Remove repeated lines from ``text``, except in each line's ``keeper``. The rows need not be in the index.

        All rows and other columns are preserved. Adds or overwrites ``n_lines`` (the original line count) and
        ``n_dropped``. A null or empty text counts as one empty line and is left unchanged, and no lines are removed
        from rows with a null id. The index stores no text; to restore lines after a delete, rerun on the originals.
        """
        candidates = materialize(self._keys_of(documents, self.filter_files()))
        duplicates = skew_aware_join(
            candidates, self.repeated_lines(), ["key"], ["doc_id"]
        ).filter("doc_id != keeper")
        drop_keys = materialize(
            duplicates.groupBy("doc_id").agg(F.collect_set("key").alias("lost"))
        )
        joined = join_decisions(documents, drop_keys, "left")
        deduped = joined.select(
            "document",
            _remove_lines("document.text", "lost", self.min_chars).alias("outcome"),
        )
        document = F.col("document")
        for name in ("text", "n_lines", "n_dropped"):
            document = document.withField(name, F.col("outcome")[name])
        return deduped.select(document.alias("document")).select("document.*")

    def _keys_of(
        self, documents: DataFrame, filter_files: Mapping[int, str] | None = None
    ) -> DataFrame:
        texts = documents.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
        ).dropna()
        extract_keys = partial(
            _extract_line_keys,
            min_chars=self.min_chars,
            shards=self.shards,
            files=filter_files,
        )
        return texts.mapInArrow(extract_keys, to_ddl(_DOCUMENT_KEY_COLUMNS))

    def _withdrawn(self, documents: DataFrame) -> DataFrame:
        """Return retractions for the given documents: their existing references with negated weights."""
        existing_refs = self._references.lookup(
            materialize(documents.select("doc_id")), ["doc_id"]
        )
        return existing_refs.withColumn("weight", -F.col("weight"))

    def _next_tag(self) -> str:
        return f"change{self._filters.version() + 1}"

    def _complete_last_change(self) -> None:
        if self._references.newest_tag() == self._next_tag():
            self._apply(self._references.read())

    def _apply(self, references: DataFrame) -> None:
        """Apply reference changes with a ``weight`` of 1 or -1 to all index tables.

        Appends are idempotent: a table that already contains this change returns the rows it stored.
        """
        tag = self._next_tag()
        is_repeated = F.col("documents") >= self.min_documents
        counts = self._recounted(self._references.append(references, tag), tag)
        counts = self._counts.append(
            counts.withColumn("deleted", F.col("documents") == 0), tag
        )
        repeated = counts.filter(is_repeated | F.col("was_repeated")).withColumn(
            "deleted", ~is_repeated
        )
        threshold_crossings = self._repeated.append(repeated, tag).filter(
            "deleted OR NOT was_repeated"
        )
        self._filters.append(self._refiltered(threshold_crossings), tag)

    def _recounted(self, references: DataFrame, tag: str) -> DataFrame:
        """Compute updated counts for the keys whose references changed."""
        max_added, max_removed = (
            F.max(F.when(F.col("weight") == weight, F.col("doc_id")))
            for weight in (1, -1)
        )
        deltas = references.groupBy("key").agg(
            F.sum("weight").alias("moved"),
            max_added.alias("came"),
            max_removed.alias("went"),
        )
        if not self._filters.exists():
            return deltas.selectExpr(
                "key", "moved AS documents", "came AS keeper", "false AS was_repeated"
            )
        deltas = materialize(deltas)
        previous_counts = self._counts.candidates(deltas, ["key"], before=tag)
        deltas = materialize(
            deltas.join(previous_counts, "key", "left").fillna({"documents": 0})
        )
        # Read references only for keys whose keeper was removed but that still occur in other documents.
        remaining_refs = self._references.candidates(
            deltas.filter("went = keeper AND documents + moved > 0"), ["key"]
        )
        return deltas.join(
            remaining_refs.groupBy("key").agg(F.max("doc_id").alias("heir")),
            "key",
            "left",
        ).select(
            "key",
            F.expr("documents + moved AS documents"),
            F.expr("IF(went = keeper, heir, greatest(keeper, came)) AS keeper"),
            (F.col("documents") >= self.min_documents).alias("was_repeated"),
        )

    def _refiltered(self, threshold_crossings: DataFrame) -> DataFrame:
        """Update the filters for keys that crossed the threshold, rebuilding any filter that would exceed capacity."""
        shard = F.pmod(
            F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("bigint"), self.shards
        ).cast("int")
        changes = threshold_crossings.select(
            "key", shard.alias("shard"), F.expr("IF(deleted, -1, 1) AS change")
        )
        filters = self._filters.read().collect()
        arrays_uri = self._arrays
        size_deltas = (
            dict(changes.groupBy("shard").sum("change").collect()) if filters else {}
        )
        overfull_shards = {
            row.shard
            for row in filters
            if row.members + size_deltas.get(row.shard, 0) > row.room
        }
        if overfull_shards:
            # Filters store only key fingerprints, so a larger one must be rebuilt from the full keys in the counts.
            all_keys = self._repeated.read().select(
                "key", shard.alias("shard"), F.lit(1).alias("change")
            )
            needs_rebuild = F.col("shard").isin(overfull_shards)
            changes = changes.filter(~needs_rebuild).unionByName(
                all_keys.filter(needs_rebuild)
            )
        reusable = {
            row.shard: (f"{arrays_uri}/{row.file}", row.members)
            for row in filters
            if row.shard not in overfull_shards
        }

        def update_filter(rows: pa.Table) -> pa.Table:
            change = rows["change"].to_numpy()
            hashes = _filter_hashes(rows["key"].combine_chunks())
            file_uri, num_keys = reusable.get(rows["shard"][0].as_py(), (None, 0))
            cuckoo = (
                _open_filter(file_uri, writable=True)
                if file_uri
                else CuckooFilter.with_room_for(len(rows))
            )
            cuckoo.remove(hashes[change < 0])
            cuckoo.insert(hashes[change > 0])
            name = store_arrays(
                arrays_uri, {"table": cuckoo.table.ravel(), "stash": cuckoo.stash}
            )
            return pa.table(
                [rows["shard"][:1], [name], [num_keys + change.sum()], [cuckoo.room]],
                list(_FILTER_COLUMNS),
            )

        return changes.groupBy("shard").applyInArrow(
            update_filter, to_ddl(_FILTER_COLUMNS)
        )


def _line_key(line: bytes, min_chars: int) -> bytes | None:
    line = line.strip().lower()
    # A UTF-8 code point is at most four bytes, so long lines pass the length check without being decoded.
    if len(line) < 4 * min_chars and len(line.decode(errors="replace")) < min_chars:
        return None
    return blake2b(line, digest_size=KEY_BYTES).digest()


def _filter_hashes(keys: pa.Array) -> np.ndarray:
    """Return the last eight bytes of each key as its filter hash. The first four bytes determine the shard."""
    return get_bytes_and_offsets(keys)[0].view("<u8")[1::2]


def _open_filter(file_uri: str, writable: bool = False) -> CuckooFilter:
    arrays = memory_map_arrays(file_uri)
    table = arrays["table"].reshape(-1, SLOTS_PER_BUCKET)
    return CuckooFilter(table.copy() if writable else table, arrays["stash"])


def _extract_line_keys(
    batches: Iterator[pa.RecordBatch],
    min_chars: int,
    shards: int,
    files: Mapping[int, str] | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct line keys of each text. If filter ``files`` are given, yield only the keys that match."""
    filters = {
        shard: _open_filter(file_uri) for shard, file_uri in (files or {}).items()
    }
    for batch in slice_batches_by_text(batches):
        texts = batch["text"].to_pylist()
        doc_keys = [
            sorted({_line_key(line, min_chars) for line in text.split(b"\n")} - {None})
            for text in texts
        ]
        keys = pa.array(doc_keys, pa.list_(pa.binary())).flatten()
        rows = pa.record_batch(
            [np.repeat(batch["doc_id"].to_numpy(), list(map(len, doc_keys))), keys],
            ["doc_id", "key"],
        )
        if files is not None:
            is_candidate = np.zeros(len(keys), bool)
            hashes = _filter_hashes(keys)
            for shard, indices in groups(
                get_bytes_and_offsets(keys)[0].view(">u4")[::4] % shards
            ):
                if shard in filters:
                    is_candidate[indices] = filters[shard].contains(hashes[indices])
            rows = rows.filter(is_candidate)
        yield rows


def _remove_lines(text_col: str, drop_keys_col: str, min_chars: int) -> Column:
    def drop_lines(
        text: bytes | None, drop_keys: set[bytes]
    ) -> tuple[bytes | None, int, int]:
        if not text or not drop_keys:
            return text, (text or b"").count(b"\n") + 1, 0
        lines = text.split(b"\n")
        retained_lines = [
            line for line in lines if _line_key(line, min_chars) not in drop_keys
        ]
        return b"\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)

    @F.arrow_udf("text string, n_lines bigint, n_dropped bigint")
    def drop_lines_udf(texts: pa.Array, drop_keys: pa.Array) -> pa.Array:
        results = (
            drop_lines(text.as_py(), set(keys.as_py() or ()))
            for text, keys in zip(texts.cast(pa.binary()), drop_keys)
        )
        fields = {"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
        deduped_texts, *counts = pa.array(
            results, pa.struct(fields), size=len(texts)
        ).flatten()
        return pa.StructArray.from_arrays(
            [deduped_texts.view(pa.string()), *counts], list(fields)
        )

    return drop_lines_udf(text_col, drop_keys_col)

"""Count n-grams and their contexts in Spark, with one shuffle per order, from the highest order to the lowest.

Each shuffle is keyed by a hash of the full n-gram and follows a map-side aggregation, so neither frequent words nor
frequent n-grams cause skew. The task that aggregates a shard also writes it, and derives the continuation counts and
context statistics for the next lower order. The corpus is read only for the highest order.

Most n-grams occur once, so there are nearly as many rows as tokens. They are shuffled as compressed columnar payloads,
which are about a quarter of the size of the equivalent Spark rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.llm.batches import hash_columns, find_run_starts, runs
from wakeline.llm.hash_arrays import assign_shards, store_shard

# The n-gram's count, followed by four statistics of its one-word extensions: their total count, and how many have a
# count of one, two and more than two. N-grams of the highest order have only their own count.
NUM_STATISTICS = 5

# A payload holds either serialized n-grams (``rows``, ``widths``, ``data``) or a stored shard's metadata (``receipt``).
SHARD_PAYLOAD_SCHEMA = """shard int, rows int, widths binary, data binary,
    receipt struct<ngram_order: int, file: string, total: bigint, by_count: array<bigint>>"""
_SHARD_METADATA_TYPE = pa.struct(
    {
        "ngram_order": "int32",
        "file": "string",
        "total": "int64",
        "by_count": pa.list_(pa.int64()),
    }
)
_SHARD_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {
        "shard": "int32",
        "rows": "int32",
        "widths": "binary",
        "data": "binary",
        "receipt": _SHARD_METADATA_TYPE,
    }
)
# The last bin of the count histogram in the shard metadata. Higher counts are clipped to this value.
HIGHEST_COUNT = 5


def store_counts(
    payloads: DataFrame, order: int, shards: int, folder_uri: str, drop_singletons: bool
) -> DataFrame:
    """Aggregate highest-order ``Ngrams.parcels``, write all orders, and return one metadata row per order and shard."""
    for length in range(order, 0, -1):
        payloads = _store_order(
            payloads, length, shards, folder_uri, drop_singletons and length > 1
        )
    return payloads.select("shard", "receipt.*")


def summarize_counts(counts: np.ndarray) -> dict:
    """Return the sum (``total``) and histogram (``by_count``) of the counts."""
    counts = counts.astype(np.int64)
    return {
        "total": counts.sum(),
        "by_count": np.bincount(
            counts.clip(max=HIGHEST_COUNT), minlength=HIGHEST_COUNT + 1
        ),
    }


@dataclass(frozen=True)
class Ngrams:
    """A columnar batch of word ids and statistics, with one row per n-gram."""

    words: list[np.ndarray]
    statistics: list[np.ndarray]

    def summed(self) -> tuple[Ngrams, np.ndarray]:
        """Sum the statistics per n-gram, and return the distinct n-grams and their hashes, sorted by hash."""
        hashes = hash_columns(self.words)
        order = np.argsort(hashes)
        starts = find_run_starts(hashes[order])
        first_indices = order[starts]
        sums = [
            np.add.reduceat(column[order], starts, dtype=np.uint64)
            for column in self.statistics
        ]
        return (
            Ngrams([column[first_indices] for column in self.words], sums),
            hashes[first_indices],
        )

    def parcels(self, shards: int) -> pa.RecordBatch:
        """Aggregate the n-grams and serialize them into one compressed payload per shard.

        Rows are sorted by their first word, which is delta-encoded. Each column is split into byte planes, which
        compress well because frequent words have small ids.
        """
        ngrams, hashes = self.summed()
        shard_ids, word_bits = (
            assign_shards(hashes, shards),
            int(ngrams.words[0].max(initial=0)).bit_length(),
        )
        order = np.argsort(shard_ids << word_bits | ngrams.words[0])
        shard_ids, first_word = shard_ids[order], ngrams.words[0][order]
        deltas = np.ediff1d(first_word, to_begin=first_word[:1])
        starts = find_run_starts(shard_ids)
        deltas[starts] = first_word[starts]
        planes = [
            _to_byte_planes(deltas),
            *(
                _to_byte_planes(c[order])
                for c in (*ngrams.words[1:], *ngrams.statistics)
            ),
        ]
        widths, planes, codec = (
            bytes(map(len, planes)),
            np.vstack(planes),
            pa.Codec("zstd"),
        )
        payloads = [
            {
                "shard": int(shard_ids[run.start]),
                "rows": run.stop - run.start,
                "widths": widths,
                "data": b"".join(
                    codec.compress(plane[run], asbytes=True) for plane in planes
                ),
            }
            for run in runs(shard_ids)
        ]
        return pa.RecordBatch.from_pylist(payloads, _SHARD_PAYLOAD_ARROW_SCHEMA)

    @classmethod
    def unpack(cls, payloads: pa.Table, length: int) -> Ngrams:
        sizes = payloads["rows"].to_pylist()
        widths = payloads["widths"].to_pylist()
        item_sizes = [
            8,
            *(
                1 << max(0, max(column) - 1).bit_length()
                for column in list(zip(*widths))[1:]
            ),
        ]
        columns = [np.zeros(sum(sizes), f"<u{width}") for width in item_sizes]
        byte_views = [_bytes_by_significance(column) for column in columns]
        codec = pa.Codec("zstd")
        start = 0
        for size, width, data in zip(sizes, widths, payloads["data"]):
            rows = slice(start, start := start + size)
            planes = iter(
                np.frombuffer(
                    codec.decompress(data.as_buffer(), size * sum(width)), "u1"
                ).reshape(-1, size)
            )
            for byte_view, num_planes in zip(byte_views, width):
                for plane_index in range(num_planes):
                    byte_view[plane_index, rows] = next(planes)
            np.cumsum(columns[0][rows], out=columns[0][rows])
        return cls(columns[:length], columns[length:])

    def is_singleton(self) -> np.ndarray:
        """Return a mask of the rows where neither the n-gram nor any of its extensions has a count above one."""
        count, *context_stats = self.statistics
        return (count <= 1) & (
            context_stats[0] == context_stats[1] if context_stats else True
        )

    def shorter(self) -> Iterator[Ngrams]:
        """Yield lower-order increments: each distinct n-gram adds one to its suffix and its count to its context."""
        is_observed = self.statistics[0] > 0
        words = [column[is_observed] for column in self.words]
        counts = self.statistics[0][is_observed]
        zeros = np.zeros(len(counts), bool)
        yield Ngrams(words[1:], [~zeros, *[zeros] * (NUM_STATISTICS - 1)])
        yield Ngrams(words[:-1], [zeros, counts, counts == 1, counts == 2, counts > 2])


def _store_order(
    payloads: DataFrame,
    length: int,
    shards: int,
    folder_uri: str,
    drop_singletons: bool,
) -> DataFrame:
    """Aggregate and write one shard per task. Higher-order metadata is passed through so one job covers all orders."""

    def process_shard(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        output = (
            rows.filter(rows["receipt"].is_valid())
            .cast(_SHARD_PAYLOAD_ARROW_SCHEMA)
            .to_batches()
        )
        if len(data_rows := rows.filter(rows["data"].is_valid())):
            ngrams, hashes = Ngrams.unpack(data_rows, length).summed()
            selection = ~ngrams.is_singleton() if drop_singletons else slice(None)
            file = store_shard(
                folder_uri,
                hashes[selection],
                [column[selection] for column in ngrams.statistics],
            )
            metadata = {
                "ngram_order": length,
                "file": file,
                **summarize_counts(ngrams.statistics[0]),
            }
            output.append(
                pa.RecordBatch.from_pylist(
                    [{"shard": shard, "receipt": metadata}], _SHARD_PAYLOAD_ARROW_SCHEMA
                )
            )
            if length > 1:
                output.extend(
                    lower_order.parcels(shards) for lower_order in ngrams.shorter()
                )
        return pa.Table.from_batches(output, _SHARD_PAYLOAD_ARROW_SCHEMA)

    return (
        payloads.repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, SHARD_PAYLOAD_SCHEMA)
    )


def _bytes_by_significance(column: np.ndarray) -> np.ndarray:
    return column.view(np.uint8).reshape(-1, column.itemsize).T


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    """Split a column into byte planes, least significant first, omitting high-order planes that are all zero."""
    return np.ascontiguousarray(
        _bytes_by_significance(column)[
            : (int(column.max(initial=0)).bit_length() + 7) // 8
        ]
    )

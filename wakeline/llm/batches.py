"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of bytes per byte of text, so this bounds a task's memory.
SLICE_BYTES = 3 * 1024**2


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of whole texts or lists, of about ``SLICE_BYTES`` bytes or elements each."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return runs(np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES)


def slice_batches_by_text(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Batches with a column ``text``, cut into ``slices``."""
    for batch in batches:
        for part in iter_slices(batch["text"]):
            yield batch[part]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def runs(values: np.ndarray) -> Iterator[slice]:
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(values).tolist(), len(values)])
    )


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each of the small non-negative labels that occurs, with its positions."""
    order = np.argsort(downcast_integers(labels), kind="stable")
    for run in runs(labels[order]):
        yield int(labels[order[run.start]]), order[run]


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Non-negative integers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive ranges of these lengths begin, followed by where the last one ends."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, and the offsets of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, padded with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=0) if width is None else width), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of unsigned 64-bit integers that looks random. The constants are those of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each row of integer columns."""
    digest = np.uint64(0)
    for column in columns:
        digest = splitmix64(digest + column.astype(np.uint64, copy=False))
    return digest


@dataclass(frozen=True)
class TextSegments:
    """The non-empty words or lines of some texts, in order. Work on their spelling is done once per distinct one."""

    distinct: pa.Array
    codes: np.ndarray
    """For each part, its position in ``distinct``."""
    owners: np.ndarray
    """For each part, the position of its text."""

    @classmethod
    def words(cls, texts: pa.Array) -> TextSegments:
        """Runs of anything but ASCII white space, with A-Z in lower case."""
        return cls._of(pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(""))))

    @classmethod
    def lines(cls, texts: pa.Array) -> TextSegments:
        return cls._of(pc.split_pattern(texts.fill_null(""), "\n"))

    @classmethod
    def _of(cls, lists: pa.ListArray) -> TextSegments:
        parts = lists.flatten()
        filled = pc.binary_length(parts).to_numpy() > 0
        coded = parts.filter(filled).dictionary_encode()
        return cls(
            coded.dictionary,
            coded.indices.to_numpy(),
            pc.list_parent_indices(lists).to_numpy()[filled],
        )

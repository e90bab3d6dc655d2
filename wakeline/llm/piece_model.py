"""A SentencePiece BPE model stored as flat arrays for vectorised batch encoding and decoding."""

from __future__ import annotations

import heapq
import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.batches import (
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
)

SPACE_MARK = "▁"
# Piece types in a SentencePiece model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# Vectorised encoding takes one pass per merge, so the rare longer words use a heap instead, with identical results.
LONGEST_VECTORISED_WORD = 96

_NO_MERGE = np.iinfo(np.int32).max
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class _SortedArrayMap:
    """A map of non-negative integers, backed by sorted arrays."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, mapping: dict[int, int]) -> _SortedArrayMap:
        keys, values = zip(*sorted(mapping.items()), (np.iinfo(np.int64).max, -1))
        return cls(np.array(keys, np.int64), np.array(values, np.int32))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.values[indices], -1)


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback and no text normalisation, as used by most open language models."""

    characters: _SortedArrayMap
    """Maps each code point to its piece id."""
    merges: _SortedArrayMap
    """Maps each mergeable pair of piece ids to the id of the merged piece."""
    neighbours: _SortedArrayMap
    """The character pairs that are adjacent in at least one piece."""
    ranks: np.ndarray
    """The dense rank of each piece by descending score, followed by the ``_NO_MERGE`` sentinel for piece id -1."""
    byte_ids: np.ndarray
    surfaces: pa.Array
    """The surface form of every piece, followed by the forms used at the start of a text."""
    is_control: np.ndarray
    adds_space: bool
    begin_id: int
    end_id: int

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse the protobuf contents of a ``.model`` file. Raise ``ValueError`` if the model is unsupported."""
        model = _parse_protobuf_fields(model_bytes)
        trainer, normalizer = (
            _parse_settings(b"".join(model[field_number])) for field_number in (2, 3)
        )
        entries = [_parse_settings(entry) for entry in model[1]]
        names = [entry[1].decode() for entry in entries]
        types = np.array([entry.get(3, NORMAL) for entry in entries])
        requirements = {
            "be a BPE model": trainer.get(3) == 2,
            "fall back on bytes": trainer.get(35),
            "put spaces before words": not trainer.get(24),
            "leave characters and white space as they are": not (
                normalizer.get(2) or normalizer.get(4, 1) or model[5]
            ),
            "mark spaces": normalizer.get(5, 1) and SPACE_MARK in names,
            "have no user-defined or unused pieces": np.isin(
                types, [NORMAL, UNKNOWN, CONTROL, BYTE]
            ).all(),
        }
        vocab = {
            name.replace(SPACE_MARK, " "): i
            for i, name in enumerate(names)
            if types[i] == NORMAL
        }
        requirements["have a piece for each character of its pieces"] = (
            set("".join(vocab)) <= vocab.keys()
        )
        requirements["keep words apart"] = not any(
            " " in piece.lstrip(" ") for piece in vocab
        )
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model must {' and '.join(unmet)}")

        merges = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        scores = np.array(
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        )
        ids = {name: piece_id for piece_id, name in enumerate(names)}
        adds_space = bool(normalizer.get(3, 1))
        unk_surface = trainer.get(44, " ⁇ ".encode())
        start_names = [
            name.removeprefix(SPACE_MARK) if adds_space else name for name in names
        ]
        return cls(
            characters=_SortedArrayMap.of(
                {
                    ord(piece): piece_id
                    for piece, piece_id in vocab.items()
                    if len(piece) == 1
                }
            ),
            merges=_SortedArrayMap.of(merges),
            neighbours=_SortedArrayMap.of(
                {
                    vocab[a] << 32 | vocab[b]: 1
                    for piece in vocab
                    for a, b in pairwise(piece)
                }
            ),
            ranks=np.r_[np.unique(-scores, return_inverse=True)[1], _NO_MERGE],
            byte_ids=np.array(
                [ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
            ),
            surfaces=pa.array(
                [
                    _get_surface_bytes(*piece, unk_surface)
                    for form in (names, start_names)
                    for piece in zip(form, types)
                ]
            ),
            is_control=types == CONTROL,
            adds_space=adds_space,
            begin_id=ids.get(trainer.get(46, b"<s>").decode(), -1),
            end_id=ids.get(trainer.get(47, b"</s>").decode(), -1),
        )

    def encode(
        self, texts: pa.Array, add_begin: bool = False, add_end: bool = False
    ) -> pa.ListArray:
        """Encode each text as piece ids, treating null as empty. Each distinct word is encoded only once."""
        words, word_offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        ids, id_offsets = self._encode_words(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        lengths = np.diff(id_offsets)[codes]
        ids = ids[expand_ranges(id_offsets[codes], lengths)]
        offsets = lengths_to_offsets(lengths)[word_offsets]
        add_special = np.array([add_begin, add_end])
        positions = np.column_stack([offsets[:-1], offsets[1:]])[:, add_special]
        ids = np.insert(
            ids,
            positions.ravel(),
            np.tile(np.array([self.begin_id, self.end_id])[add_special], len(texts)),
        )
        return to_list_array(ids, np.diff(offsets) + add_special.sum())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list. Null lists and ids are treated as empty, and each invalid UTF-8 byte becomes U+FFFD."""
        flat = id_lists.flatten()
        ids = flat.drop_null().to_numpy()
        row_indices = (
            pc.list_parent_indices(id_lists).filter(flat.is_valid()).to_numpy()
        )
        vocab_size = len(self.is_control)
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"piece ids must be from 0 to {vocab_size - 1}")
        non_control = ~self.is_control[ids]
        ids = ids[non_control]
        lengths = np.bincount(row_indices[non_control], minlength=len(id_lists))
        ids[lengths_to_offsets(lengths)[:-1][lengths > 0]] += vocab_size
        texts = pc.binary_join(to_list_array(self.surfaces.take(ids), lengths), b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_UNDECODED_BYTE.sub("�", text) for text in escaped], pa.string()
            )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, keeping leading spaces. Return the flattened words and per-text offsets."""
        texts = pc.replace_substring(
            texts.fill_null("").cast(pa.string()), SPACE_MARK, " "
        )
        if self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        data, offsets = get_bytes_and_offsets(texts)
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        bounds = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ), np.searchsorted(bounds, offsets)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids and per-word offsets. Each piece is tracked by its first byte's position."""
        data, offsets = get_bytes_and_offsets(words)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        symbols = self.characters.get(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        )
        is_unknown = np.repeat(symbols < 0, np.diff(np.r_[char_starts, len(data)]))
        ids_by_offset = np.where(is_unknown, self.byte_ids[data], -1)

        # Characters that are never adjacent in a piece can't merge, so even scripts without spaces split into short words.
        is_word_start = np.zeros(len(symbols) + 1, bool)
        is_word_start[1:-1] = (
            self.neighbours.get(_pack_pairs(symbols[:-1], symbols[1:])) < 0
        )
        is_word_start[np.searchsorted(char_starts, offsets)] = True
        bounds = np.flatnonzero(is_word_start)
        lengths = np.diff(bounds)
        is_long = lengths > LONGEST_VECTORISED_WORD
        merged = np.empty_like(symbols)
        in_short_word = np.repeat(~is_long, lengths)
        merged[in_short_word] = self._merge_together(
            symbols[in_short_word], lengths[~is_long]
        )
        if is_long.any():
            merges = dict(zip(self.merges.keys.tolist(), self.merges.values.tolist()))
            for start, end in zip(bounds[:-1][is_long], bounds[1:][is_long]):
                merged[start:end] = _merge_by_heap(
                    symbols[start:end].tolist(), merges, self.ranks
                )
        ids_by_offset[char_starts[merged >= 0]] = merged[merged >= 0]
        return (
            ids_by_offset[ids_by_offset >= 0],
            lengths_to_offsets(ids_by_offset >= 0)[offsets],
        )

    def _merge_together(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to concatenated words. Return the id of the piece starting at each position, or -1.

        Each pass merges the leftmost best-ranked pair in every word. Consumed symbols and finished words are then
        removed, and only the pairs adjacent to a merge are looked up again.
        """
        result = np.full_like(symbols, -1)
        positions = np.arange(len(symbols), dtype=np.int32)
        merge_ids = self.merges.get(_pack_pairs(symbols, np.roll(symbols, -1)))
        while len(symbols):
            offsets = lengths_to_offsets(lengths)
            merge_ids[offsets[1:] - 1] = -1
            best = np.minimum.reduceat(
                self.ranks[merge_ids] << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE
            is_active = np.repeat(has_merge, lengths)
            left = best[has_merge] & 0xFFFFFFFF
            result[positions[~is_active]] = symbols[~is_active]
            symbols[left], is_active[left + 1] = merge_ids[left], False

            lengths = lengths[has_merge] - 1
            left += lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
            symbols = symbols[is_active]
            positions = positions[is_active]
            merge_ids = merge_ids[is_active]
            changed = np.r_[left - 1, left]
            merge_ids[changed] = self.merges.get(
                _pack_pairs(symbols[changed], symbols.take(changed + 1, mode="wrap"))
            )
        return result


def _pack_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _merge_by_heap(
    symbols: list[int], merges: dict[int, int], ranks: np.ndarray
) -> list[int]:
    """Apply BPE merges to one word in O(n log n) time, with the same result as ``PieceModel._merge_together``."""
    end = len(symbols)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 1))
    heap = []

    def get_merge_id(left: int) -> int | None:
        return (
            merges.get(symbols[left] << 32 | symbols[next_pos[left]])
            if left >= 0 and next_pos[left] < end
            else None
        )

    def push_candidate(left: int) -> None:
        if (piece := get_merge_id(left)) is not None:
            heapq.heappush(heap, int(ranks[piece]) << 32 | left)

    for left in range(end):
        push_candidate(left)
    while heap:
        rank, left = divmod(heapq.heappop(heap), 1 << 32)
        if (piece := get_merge_id(left)) is not None and ranks[piece] == rank:
            right = next_pos[left]
            symbols[left], symbols[right], next_pos[left], prev_pos[next_pos[right]] = (
                piece,
                -1,
                next_pos[right],
                left,
            )
            push_candidate(prev_pos[left])
            push_candidate(left)
    return symbols


def _get_surface_bytes(name: str, piece_type: int, unk_surface: bytes) -> bytes:
    if piece_type == BYTE:
        return bytes.fromhex(name[3:5])
    return {
        NORMAL: name.replace(SPACE_MARK, " ").encode(),
        UNKNOWN: unk_surface,
        CONTROL: b"",
    }[piece_type]


def _parse_settings(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into value lists keyed by field number: integers for varints, otherwise bytes."""
    fields, position = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[position : position + size])
            position += size
    return fields

"""A text quality classifier based on surface features, for any language with whitespace-delimited words."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName
from wakeline.llm.additive_model import AdditiveModel
from wakeline.llm.batches import (
    TextSegments,
    get_bytes_and_offsets,
    hash_columns,
    to_list_array,
    to_padded_matrix,
    iter_slices,
)

# Character classes whose ratios are used as features. Characters are classified by their first UTF-8 byte.
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}


@dataclass(frozen=True)
class QualityClassifier:
    """An ``AdditiveModel`` over the output of ``extract_text_features``. Scores depend only on the text."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_training_rows: int = 100_000
    ) -> QualityClassifier:
        """Train on the documents (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

        At most ``max_training_rows`` documents are sampled, by a hash of the id. This bounds both the broadcast size
        and the feature rows held in memory. Null ids and null labels are ignored, rows are deduplicated by id, and
        conflicting labels resolve to the lower one. If there are no labelled rows, every text scores 0.5.
        """
        valid_labels = (
            labels.filter(F.col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"))
        )
        matched_labels = valid_labels.join(
            documents.select("doc_id").distinct(), "doc_id"
        )
        sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_training_rows
        )
        examples = (
            documents.select("doc_id", "text")
            .join(F.broadcast(sample), "doc_id")
            .select(
                "doc_id",
                "label",
                F.arrow_udf(_build_feature_lists, "array<double>")("text").alias(
                    "features"
                ),
            )
            .groupBy("doc_id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        return cls(
            AdditiveModel.fit(
                to_padded_matrix(examples["features"]),
                examples["label"].to_numpy().astype(float),
            )
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1 for the full text, without a shuffle. Null is treated as empty."""
        model = self.model

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(_build_feature_matrix(texts)))

        return quality(text)

    def keep(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Filter to the rows whose ``text`` scores at least ``min_score``, preserving all columns."""
        return documents.filter(self.score("text") >= min_score)


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Extract length, character class, word shape and repetition features. Ratios with a zero denominator are zero."""
    texts = texts.fill_null("")
    char_counts = pc.utf8_length(texts).to_numpy()
    return {
        "characters": char_counts,
        **{
            name: _safe_ratio(count, char_counts)
            for name, count in zip(CHARACTER_CLASSES, _count_character_classes(texts))
        },
        **_extract_word_features(TextSegments.words(texts), len(texts)),
        **_extract_line_features(TextSegments.lines(texts), len(texts)),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            np.column_stack(list(extract_text_features(texts[chunk]).values()))
            for chunk in iter_slices(texts)
        ]
    )


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    matrix = _build_feature_matrix(texts)
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    num_classes = len(CHARACTER_CLASSES) + 1
    class_by_byte = np.full(256, num_classes - 1, np.uint8)
    for class_index, members in enumerate(CHARACTER_CLASSES.values()):
        class_by_byte[list(members)] = class_index
    data, offsets = get_bytes_and_offsets(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
    bin_indices += class_by_byte[data]
    return (
        np.bincount(bin_indices, minlength=len(texts) * num_classes)
        .reshape(-1, num_classes)
        .T
    )


def _mean_per_text(
    segments: TextSegments, values_by_code: pa.Array, num_texts: int
) -> np.ndarray:
    values = values_by_code.to_numpy(zero_copy_only=False)[segments.codes]
    return _safe_ratio(
        np.bincount(segments.owners, values, num_texts),
        np.bincount(segments.owners, minlength=num_texts),
    )


def _compute_repetition_ratios(
    row_indices: np.ndarray, codes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate 32-bit codes and the relative frequency of its most common code."""
    distinct, counts = np.unique(row_indices << 32 | codes, return_counts=True)
    sizes = np.bincount(row_indices, minlength=num_texts)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, distinct >> 32, counts)
    return _safe_ratio(
        sizes - np.bincount(distinct >> 32, minlength=num_texts), sizes
    ), _safe_ratio(max_counts, sizes)


def _extract_word_features(
    words: TextSegments, num_texts: int
) -> dict[str, np.ndarray]:
    row_indices = words.owners
    codes = words.codes
    lengths = pc.utf8_length(words.distinct)
    counts = np.bincount(row_indices, minlength=num_texts)
    duplicate_ratio, top_word_ratio = _compute_repetition_ratios(
        row_indices, codes, num_texts
    )
    repeats_previous = (row_indices[1:] == row_indices[:-1]) & (codes[1:] == codes[:-1])
    in_same_text = row_indices[2:] == row_indices[:-2]
    trigrams = hash_columns([codes[:-2], codes[1:-1], codes[2:]]).astype(np.uint32)
    return {
        "words": counts,
        "word_length": _mean_per_text(words, lengths, num_texts),
        "short_words": _mean_per_text(words, pc.less_equal(lengths, 3), num_texts),
        "long_words": _mean_per_text(words, pc.greater(lengths, 20), num_texts),
        "plain_words": _mean_per_text(
            words,
            pc.match_substring_regex(words.distinct, r"^\pL+[.,;:!?]?$"),
            num_texts,
        ),
        "words_with_letters": _mean_per_text(
            words, pc.match_substring_regex(words.distinct, r"\pL"), num_texts
        ),
        "repeated_words": duplicate_ratio,
        "commonest_word": top_word_ratio,
        "stutters": _safe_ratio(
            np.bincount(row_indices[1:][repeats_previous], minlength=num_texts), counts
        ),
        "repeated_phrases": _compute_repetition_ratios(
            row_indices[2:][in_same_text], trigrams[in_same_text], num_texts
        )[0],
    }


def _extract_line_features(
    lines: TextSegments, num_texts: int
) -> dict[str, np.ndarray]:
    suffixes = pc.binary_slice(lines.distinct.cast(pa.large_binary()), -3)
    return {
        "line_length": _mean_per_text(lines, pc.utf8_length(lines.distinct), num_texts),
        "finished_lines": _mean_per_text(
            lines, pc.match_substring_regex(suffixes, r"[.!?][\"')]?\s*$"), num_texts
        ),
        "repeated_lines": _compute_repetition_ratios(
            lines.owners, lines.codes, num_texts
        )[0],
    }

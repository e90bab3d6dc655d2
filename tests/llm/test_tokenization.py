"""Test encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import create_df, sample_dir, collect_sorted_tuples
from wakeline.llm.piece_model import PieceModel
from wakeline.llm.queries import piece_round_trip
from wakeline.llm.tokenization import (
    DEFAULT_MODEL,
    decode_ids,
    encode_texts,
    load_model,
)

# Text fragments whose BPE merges overlap or have equal priority.
FRAGMENTS = [" ", "  ", " " * 15, "aa", "th", "the", "ing", "==", *"▁ae=-.\né漢😀𐍈0"]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return load_model()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        max_size=8,
    )
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 280) | st.integers(0, 31_999) | st.just(28_705), max_size=12
        ),
        max_size=8,
    )
)
def test_decode_matches_sentencepiece(model, library, id_lists):
    expected = [library.decode(ids) if ids else "" for ids in id_lists]
    assert (
        model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected
    )


def test_encode_long_words_matches_sentencepiece(model, library):
    rng = random.Random(0)
    texts = [
        fragment * count
        for fragment in (" ", "a", "=", "the")
        for count in (*range(90, 100), 50_000)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=100_000))
        for alphabet in ("etaoin", "漢字的一是かなカナ", "ab ")
    ]
    assert model.encode(pa.array(texts), add_begin=True).to_pylist() == library.encode(
        texts, add_bos=True
    )


def test_sample_documents_match_sentencepiece(spark, library):
    expected = []
    for row in read_sample_rows("documents"):
        ids = library.encode(row["text"], add_eos=True)
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = piece_round_trip(spark, sample_dir())
    assert sorted(collect_sorted_tuples(result_df)) == sorted(expected)


def test_edge_case_rows(spark, model, library):
    documents = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "ids", "pieces"
    )
    result_df = decode_ids(
        encode_texts(documents.union(documents), model, add_begin=True), model
    )
    assert result_df.columns == [*documents.columns, "decoded"]
    id_lists = [
        library.encode(text or "", add_bos=True, add_eos=True)
        for text in EDGE_CASE_TEXTS
    ]
    expected = [
        (doc_id, ids, library.decode(ids)) for doc_id, ids in enumerate(id_lists)
    ]
    assert sorted(
        collect_sorted_tuples(result_df, "doc_id", "ids", "decoded")
    ) == sorted(expected * 2)
    assert encode_texts(create_documents_df(spark, []), model).isEmpty()


def test_null_and_unknown_ids(spark, model):
    ids_df = create_df(spark, [(None,), ([],), ([None, 272],)], "ids array<bigint>")
    assert collect_sorted_tuples(decode_ids(ids_df, model), "decoded") == [
        ("",),
        ("",),
        ("the",),
    ]
    with pytest.raises(ValueError, match="piece ids"):
        model.decode(pa.array([[32_000]]))


def test_rejects_non_bpe_models():
    # An appended protobuf field overrides the earlier value. Set trainer spec field 3 (model type) to 1 (unigram).
    unigram_proto = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
        + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="BPE"):
        PieceModel.parse(unigram_proto)

"""SentencePiece encoding and decoding for DataFrames. Both are narrow transformations and require no shuffle."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import iter_slices
from wakeline.llm.piece_model import PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. Executors don't need the file."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    return PieceModel.parse(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def encode_texts(
    documents: DataFrame,
    model: PieceModel,
    add_begin: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each full ``text`` into an ``ids`` column. With ``round_trip``, also add the ``decoded`` text.

    The ids match those of the sentencepiece library. Null text is treated as empty and produces no pieces. All rows,
    including duplicates, and all other columns are preserved. New columns overwrite existing ones of the same name.
    """
    if add_begin and model.begin_id < 0 or add_end and model.end_id < 0:
        raise ValueError("the model has no such begin or end piece")

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts, add_begin, add_end)
        return [ids, model.decode(ids)] if round_trip else [ids]

    column_types = {
        "ids": "array<int>",
        **({"decoded": "string"} if round_trip else {}),
    }
    return _with_computed_columns(
        documents, F.make_valid_utf8("text"), encode_batch, column_types
    )


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column. Nulls are treated as empty; an unknown id fails the job."""
    return _with_computed_columns(
        df, F.col("ids"), lambda ids: [model.decode(ids)], {"decoded": "string"}
    )


def _with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], list[pa.Array]],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Apply ``compute`` to ``input_col`` in chunks, and add its outputs as the columns in ``column_types``."""
    names = list(column_types)

    @F.arrow_udf(
        ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
    )
    def compute_columns(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(compute(values[chunk]), names)
                for chunk in iter_slices(values)
            ]
        )

    computed = compute_columns(input_col)
    return df.withColumns({name: computed[name] for name in names})

"""Small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, sample_dir

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vé", "or", "the", "ß"]


def prose(seed: int, words: int = 60) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\xa0WORDS ÉÉ",
    "\n\n  spaced \t out  \n",
    "nul\x00byte \U0001f600 漢字かな交じり ▁marked▁ <s> </s>",
    "same text twice over",
    "same text twice over",
    "x" * 30_000,
    prose(-1, 40_000),
]


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None] | dict[int, str | None]
) -> DataFrame:
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in id_text_pairs
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in (*names, "odd.name")]
    )


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(sample_dir(scale), f"{table}.parquet")).to_pylist()


def compute_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}

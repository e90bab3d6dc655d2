"""Join per-document decisions back to the document rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_decisions(
    documents: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``doc_id``, nesting each document's columns in the ``document`` struct to avoid name collisions.

    Decisions are never broadcast: they grow with the corpus and compress so well that file size is a poor estimate of
    memory use. A shuffle hash join avoids sorting the document text.
    """
    nested_documents = documents.select("doc_id", F.struct("*").alias("document"))
    return nested_documents.join(decisions.hint("shuffle_hash"), "doc_id", how)

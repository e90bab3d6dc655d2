"""Command-line interface for the corpus jobs: ``python -m wakeline.llm <job> --source <folder> ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wakeline.cli import add_batch_jobs
from wakeline.llm import queries
from wakeline.session import build_session

JOBS = (
    queries.page_texts,
    queries.document_quality,
    queries.document_perplexity,
    queries.repeated_line_removal,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.piece_round_trip,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wakeline.llm", description="Jobs that prepare a training corpus."
    )
    add_batch_jobs(parser, JOBS, "folder of the corpus tables")
    parsed = parser.parse_args(argv)
    parsed.run(spark or build_session(), parsed)


if __name__ == "__main__":
    main()

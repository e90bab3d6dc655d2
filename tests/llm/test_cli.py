"""Tests for the corpus job CLI."""

from __future__ import annotations

from tests.support import sample_dir, collect_sorted_tuples
from wakeline.llm.__main__ import main


def test_passes_parameter_to_job(spark, output):
    main(
        [
            "nearest_embeddings",
            "--source",
            sample_dir(),
            "--k",
            "2",
            "--result",
            output,
        ],
        spark,
    )
    assert set(collect_sorted_tuples(spark.read.parquet(output), "rank")) == {
        (1,),
        (2,),
    }

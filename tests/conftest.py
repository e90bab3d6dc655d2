"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import make_tables, write_tables
from tests.support import sample_dir
from wakeline.session import MIN_SPLIT_ROWS, build_session, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "wakeline-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone. This one has a DST gap on 9 March 2025.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small inputs: group splitting, key salting and a low broadcast threshold."""
    with configured(
        spark, {MIN_SPLIT_ROWS: "3", "spark.sql.autoBroadcastJoinThreshold": "128"}
    ):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in make_tables()}
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the sample data directory, or the edge-case directory with large-input code paths enabled."""
    if request.param == "sample":
        return sample_dir()
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")

"""Hadoop file system helpers and durable storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it doesn't exist."""
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def subfolders(self) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path)
            if status.isDirectory()
        ]

    def has(self, name: str) -> bool:
        return self._system.exists(self._path.suffix(f"/{name}"))

    def size_of(self, name: str) -> int:
        return self._system.getContentSummary(self._path.suffix(f"/{name}")).getLength()

    def touch(self, name: str) -> None:
        self._system.createNewFile(self._path.suffix(f"/{name}"))

    def remember(self, prefix: str, value: str) -> str:
        """Return the value after ``prefix`` in a marker file's name, creating the marker with ``value`` if absent."""
        marker = min(
            (name for name in self.names() if name.startswith(prefix)), default=None
        )
        if marker is None:
            self.touch(marker := prefix + value)
        return marker.removeprefix(prefix)

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toUri().toString()

    def _create_for_this_run(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wakeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, or under the shared checkpoint directory by default."""
    parent = parent or f"{get_shared_folder(spark)}/wakeline"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory on shared storage that is deleted when the application exits."""
    path = make_unique_path(spark, prefix)
    Folder(spark, path)._create_for_this_run()
    return path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Stage a DataFrame as Parquet and read it back, so that later scans benefit from column pruning."""
    path = f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of an iterative computation with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so executor loss only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

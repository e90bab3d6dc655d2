"""SparkSession setup, tuning defaults and configuration helpers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MIN_SPLIT_ROWS = "spark.wakeline.minSplitRows"
BUCKET_BYTES = "spark.wakeline.bucketBytes"

# Data is only cached for one batch, so compression isn't worth the overhead.
UNCOMPRESSED_CACHE = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

STARTUP_SETTINGS = {
    # A micro-batch overflows the default codegen cache, which would force every batch to recompile its classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
TUNING_DEFAULTS = {
    **UNCOMPRESSED_CACHE,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    app_name: str = "wakeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config take precedence over ``TUNING_DEFAULTS``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for setting, value in TUNING_DEFAULTS.items():
        if not spark_conf.contains(setting):
            spark.conf.set(setting, value)
    return spark


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, or a negative value if auto-broadcast is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the minimum row count for splitting a group, regardless of skew."""
    return int(spark.conf.get(MIN_SPLIT_ROWS, "1000"))


def get_bucket_bytes(spark: SparkSession) -> int:
    """Return the approximate maximum on-disk bucket size for large tables, in bytes."""
    return int(spark.conf.get(BUCKET_BYTES, str(32 * 1024**2)))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps as concurrent Spark jobs so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

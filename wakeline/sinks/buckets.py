"""Hash bucketing for large Parquet directories, so that lookups can prune files by key.

The bucket count grows with the data, so a lookup reads at most its number of keys times the bucket size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName
from wakeline.session import get_bucket_bytes

# Below this count, bucketing isn't worth the shuffle.
MIN_BUCKETS = 8
# Limits the bucket IDs a lookup collects to the driver. Every bucket count must divide this value.
MAX_BUCKETS = 65_536
# A lookup with this many keys per bucket reads 98% of the buckets.
SATURATING_KEYS = 4


def compute_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return a power-of-two bucket count for ``size_bytes`` of data, or 1 for no bucketing."""
    num_buckets = min(
        1 << (size_bytes // get_bucket_bytes(spark)).bit_length(), MAX_BUCKETS
    )
    return num_buckets if num_buckets >= MIN_BUCKETS else 1


def build_sorted_writer(df: DataFrame, key: str, num_buckets: int) -> DataFrameWriter:
    """Build a writer that sorts each file by ``key``. The rebalance hint splits skewed buckets across tasks."""
    if num_buckets == 1:
        return df.sortWithinPartitions(key).write
    bucketed_df = df.withColumn("_bucket", _bucket_id(key, num_buckets)).hint(
        "rebalance", "_bucket"
    )
    return bucketed_df.sortWithinPartitions("_bucket", key).write.partitionBy("_bucket")


def find_bucket_ids(probe: DataFrame, key: Column) -> list[int]:
    """Return the bucket IDs of the probe keys, modulo ``MAX_BUCKETS``. ``key`` must match the stored key's type."""
    return probe.agg(F.collect_set(_bucket_id(key, MAX_BUCKETS))).first()[0]


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: str,
    num_buckets: int,
    bucket_ids: Iterable[int],
) -> DataFrame:
    """Read the buckets matching ``bucket_ids`` (from ``find_bucket_ids``) modulo the directory's ``num_buckets``."""
    bucket_ids_sql = ", ".join(
        map(str, sorted({bucket_id % num_buckets for bucket_id in bucket_ids}))
    )
    df = spark.read.schema(f"{schema}, _bucket int").parquet(path)
    return df.filter(
        f"_bucket IN ({bucket_ids_sql})" if bucket_ids_sql else "false"
    ).drop("_bucket")


def _bucket_id(key: ColumnOrName, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), num_buckets)

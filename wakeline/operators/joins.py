"""Join helpers that handle key skew and avoid shuffling large stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, any_of
from wakeline.operators.frequent import find_hot_values
from wakeline.session import get_broadcast_threshold, get_shuffle_parallelism

MAX_SALTS = 4096

# Maximum number of keys to push down to Parquet as a filter. Parquet prunes pages by individual value for IN lists of
# up to ten values, but only by min/max range for longer lists.
MAX_PUSHDOWN_KEYS = 250
_KEYS_PER_IN_LIST = 10
# Size of one key as a broadcast row.
_BYTES_PER_KEY = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    many: DataFrame,
    one: DataFrame,
    on: str,
    hot: Sequence,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the ``hot`` keys to distribute their rows across tasks.

    The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries. ``one`` should have
    few rows per key; its hot-key rows are replicated for every salt. Null keys never match and are always salted.
    """
    if not hot and how == "inner":
        return many.join(one, on, how)
    return _join_salted(many, one, [on], F.col(on).isin(list(hot)), spread_by, how)


def skew_aware_join(
    many: DataFrame,
    one: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[ColumnOrName],
    how: str = "inner",
) -> DataFrame:
    """Join like ``salted_join``, detecting hot keys with a pass over the key columns of ``many``."""
    key_hash = F.xxhash64(
        *[F.col(name).cast(many.schema[name].dataType) for name in on]
    )
    hot = find_hot_values(many.select(key_hash.alias("digest")), "digest")
    return (
        _join_salted(many, one, on, key_hash.isin(hot), spread_by, how)
        if hot
        else many.join(one, list(on), how)
    )


def _join_salted(
    many: DataFrame,
    one: DataFrame,
    on: Sequence[str],
    is_hot: Column,
    spread_by: Sequence[ColumnOrName],
    how: str,
) -> DataFrame:
    num_salts = min(get_shuffle_parallelism(many.sparkSession), MAX_SALTS)
    needs_salt = is_hot | any_of(map(F.isnull, on))
    salted = many.withColumn(
        "_salt",
        F.when(needs_salt, F.pmod(F.xxhash64(*spread_by), num_salts)).otherwise(0),
    )
    replicated = one.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    df: DataFrame,
    probe: DataFrame,
    on: Sequence[str],
    sorted_by: str | None = None,
    check_skew: bool = True,
    for_join: bool = False,
) -> DataFrame:
    """Return a superset of the rows whose key occurs in ``probe``. Rows sharing a key are kept or dropped together.

    If the underlying files are ``sorted_by`` one of the key columns, a small probe reads only the pages that may
    contain its keys, and a larger one reads those within its min/max range. The probe's key hashes are broadcast if
    they fit the session's broadcast threshold; only otherwise is ``df`` shuffled. Unless a key is null or hot, that
    shuffle partitions by the key itself, so a later aggregation or join on it needs no second shuffle. Hot keys are
    detected only if ``check_skew`` is set.

    Set ``for_join`` if the result will be joined with the probe. That join drops unmatched rows anyway, so ``df`` is
    then never shuffled here.
    """

    def filter_by_probe(
        candidates: DataFrame, probe_size: int, null_key_count: int
    ) -> DataFrame:
        if for_join and not _can_broadcast(df, probe_size):
            return candidates
        return _semi_join(candidates, probe, on, probe_size, null_key_count, check_skew)

    counts = F.count("*"), F.count_if(any_of(map(F.isnull, on)))
    if sorted_by not in on:
        return filter_by_probe(df, *probe.agg(*counts).first())
    key = F.col(sorted_by)
    probe_size, null_key_count, non_null_count, min_key, max_key = probe.agg(
        *counts, F.count(key), F.min(key), F.max(key)
    ).first()
    null_filters = [key.isNull()] if non_null_count < probe_size else []
    if probe_size > MAX_PUSHDOWN_KEYS:
        in_range = df.filter(any_of([key.between(min_key, max_key), *null_filters]))
        return filter_by_probe(in_range, probe_size, null_key_count)
    keys = (
        sorted({value for (value,) in probe.select(key).dropna().collect()})
        if non_null_count
        else []
    )
    in_filters = [
        key.isin(keys[start : start + _KEYS_PER_IN_LIST])
        for start in range(0, len(keys), _KEYS_PER_IN_LIST)
    ]
    filtered = df.filter(any_of([*in_filters, *null_filters]))
    return (
        filter_by_probe(filtered, probe_size, null_key_count)
        if probe_size and len(on) > 1
        else filtered
    )


def split_by_keys(
    df: DataFrame, probe: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` map-side into rows whose key may occur in ``probe`` and rows whose key definitely does not.

    This lets the second DataFrame skip a shuffle. If the probe is too large to broadcast, the first contains all rows.
    """
    if not _can_broadcast(df, probe.count()):
        return df, df.limit(0)
    hashes = F.broadcast(_hash_probe_keys(df, probe, on))
    condition = F.xxhash64(*on) == F.col("_key")
    return df.join(hashes, condition, "left_semi"), df.join(
        hashes, condition, "left_anti"
    )


def _can_broadcast(df: DataFrame, num_keys: int) -> bool:
    return num_keys * _BYTES_PER_KEY <= get_broadcast_threshold(df.sparkSession)


def _cast_probe_keys(df: DataFrame, probe: DataFrame, on: Sequence[str]) -> DataFrame:
    return probe.select(
        *[F.col(name).cast(df.schema[name].dataType).alias(name) for name in on]
    )


def _hash_probe_keys(df: DataFrame, probe: DataFrame, on: Sequence[str]) -> DataFrame:
    # Cast first, because equal values of different types hash differently.
    return _cast_probe_keys(df, probe, on).select(F.xxhash64(*on).alias("_key"))


def _semi_join(
    df: DataFrame,
    probe: DataFrame,
    on: Sequence[str],
    probe_size: int,
    null_key_count: int,
    check_skew: bool,
) -> DataFrame:
    hashes = _hash_probe_keys(df, probe, on)
    if _can_broadcast(df, probe_size):
        return df.join(
            F.broadcast(hashes), F.xxhash64(*on) == F.col("_key"), "left_semi"
        )
    if null_key_count:
        many = df.withColumn("_key", F.xxhash64(*on))
        keys = hashes.distinct()
    else:
        many = df
        keys = _cast_probe_keys(df, probe, on).distinct()
    joined = (
        skew_aware_join(many, keys, keys.columns, df.columns)
        if check_skew
        else many.join(keys, keys.columns)
    )
    return joined.select(*df.columns)

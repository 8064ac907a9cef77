"""Join helpers that handle unexpectedly large or skewed inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedgauge.sources.storage import materialize

MAX_BROADCAST_ROWS = 500_000
# A key with more than 1 / SALTS of the rows is hot, unless it has too few rows to be worth salting.
SALTS = 2_048
MIN_ROWS_PER_SALT = 256


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough; otherwise the join will shuffle.

    If ``row_count`` is not given, ``rows`` is materialized and counted. Choosing the strategy
    before the join starts avoids an unnecessary shuffle write of the large side.
    If the other side may have hot keys, use :func:`lookup_join` instead.
    """
    rows, row_count = _ensure_row_count(rows, row_count)
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_count: int | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a narrow ``lookup`` table, with a broadcast join if it is small and a salted join otherwise.

    ``lookup_count`` is an upper bound on its row count; if omitted, the table is materialized and counted.
    """
    lookup, lookup_count = _ensure_row_count(lookup, lookup_count)
    if lookup_count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def full_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two narrow DataFrames. Both are read several times, so materialize them first.

    Spark's built-in full join shuffles each side only once, but cannot broadcast a side or split a
    skewed key. Lookup joins are therefore used instead for a small ``right`` and for hot keys.
    """
    left_count = left.count()
    right_count = right.count()
    if right_count <= MAX_BROADCAST_ROWS:
        return _full_outer_lookup_join(left, right, keys, left_count, right_count)
    is_hot_left = has_hot_key(left, keys, left_count + right_count)
    is_hot_right = has_hot_key(right, keys, left_count + right_count) & ~is_hot_left
    is_unskewed = ~(is_hot_left | is_hot_right)
    return union_by_name(
        left.filter(is_unskewed).join(right.filter(is_unskewed), list(keys), "full"),
        _full_outer_lookup_join(
            left.filter(is_hot_left), right.filter(is_hot_left), keys
        ),
        _full_outer_lookup_join(
            right.filter(is_hot_right), left.filter(is_hot_right), keys
        ),
    )


def _full_outer_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
    lookup_count: int | None = None,
) -> DataFrame:
    """Union a left :func:`lookup_join` with the unmatched rows of ``lookup``."""
    rows, row_count = _ensure_row_count(rows, row_count)
    lookup, lookup_count = _ensure_row_count(lookup, lookup_count)
    unmatched = lookup_join(
        lookup, rows.select(*keys).distinct(), keys, row_count, "left_anti"
    )
    return union_by_name(lookup_join(rows, lookup, keys, lookup_count), unmatched)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``rows`` to avoid skew.

    Each hot key gets a number of salts proportional to its row count, and its ``lookup`` rows are
    replicated per salt. The salt includes the partition ID, since nothing else distinguishes exact
    duplicates. The join keys of ``rows`` are scanned up front to detect hot keys.
    """
    key_hash = F.xxhash64(*keys)
    tiers = _find_hot_key_tiers(rows.select(key_hash.alias("key")))
    if not tiers:
        return rows.join(lookup, list(keys), how)
    num_salts = F.coalesce(
        *[F.when(key_hash.isin(hashes), 2**tier) for tier, hashes in tiers], F.lit(1)
    )
    salted = rows.withColumn(
        "salt", F.pmod(F.hash(*rows.columns, F.spark_partition_id()), num_salts)
    )
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def has_hot_key(rows: DataFrame, keys: Sequence[str], row_count: int) -> Column:
    """Return a non-null predicate that is true where ``keys`` match a hot key of ``rows``."""
    key_hash = F.xxhash64(*keys)
    return key_hash.isin(
        [
            h
            for _, hashes in _find_hot_key_tiers(
                rows.select(key_hash.alias("key")), row_count
            )
            for h in hashes
        ]
    )


def _find_hot_key_tiers(keys: DataFrame, row_count: int | None = None) -> list[Row]:
    """Collect hot key hashes, at most about :data:`SALTS`, grouped by tier; tier t needs up to 2**t salts.

    Key frequencies are estimated from a sample, which affects partitioning but never the join result.
    """
    total_rows = keys.count() if row_count is None else row_count
    if total_rows <= MIN_ROWS_PER_SALT:
        return []
    rows_per_salt = max(total_rows / SALTS, MIN_ROWS_PER_SALT)
    fraction = MIN_ROWS_PER_SALT / rows_per_salt
    salt_estimates = (
        keys.sample(fraction, seed=0)
        .groupBy("key")
        .agg((F.count("*") / (fraction * rows_per_salt)).alias("shares"))
    )
    return (
        salt_estimates.filter("shares > 1")
        .groupBy(F.ceil(F.log2("shares")))
        .agg(F.collect_list("key"))
        .collect()
    )


def _ensure_row_count(rows: DataFrame, row_count: int | None) -> tuple[DataFrame, int]:
    if row_count is not None:
        return rows, row_count
    materialized = materialize(rows)
    return materialized, materialized.count()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def complete(
    results: DataFrame, keys: DataFrame | Column, count_cols: Sequence[str]
) -> DataFrame:
    """Left join ``keys`` to ``results``, giving unmatched keys 0 in ``count_cols`` and null elsewhere.

    ``keys`` is a DataFrame, or a generator expression that produces the keys.
    """
    if isinstance(keys, Column):
        keys = results.sparkSession.range(1, numPartitions=1).select(keys)
    return keys.join(results, keys.columns, "left").fillna(0, list(count_cols))

"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

Row ``i`` of ``n`` maps to ``position = permute_index(i)``, which is slot ``position div shards`` of shard
``position mod shards``. Shard sizes therefore differ by at most one row and slots are contiguous,
without sorting or counting any shard. Everything is implemented with native Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedgauge.llm.scratch import keep
from feedgauge.operators.ordering import running_sums

# Number of hash buckets used for row numbering. Only the bucket offsets are broadcast.
BUCKETS = 16_384
# A bucket above both this row count and this multiple of the mean size has a hot key and is split across tasks.
CROWDED_ROWS, CROWDED_SHARES = 1_024, 8

_FEISTEL_STEPS = 6
_CONTENT_BLOCK_BITS = 12


def assign_shards(
    rows: DataFrame, shards: int, *, keys: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add or replace the ``shard`` (int) and ``slot`` (long, zero-based) columns of ``rows``.

    The assignment depends only on ``keys`` and ``seed``, not on input order or partitioning. Null
    keys are treated as regular values. Ties on the keys are broken by a hash of the other columns,
    and duplicate rows get distinct slots. All other columns pass through unchanged, regardless of
    length or name, and empty input returns an empty result.

    The input is scanned twice (keys only on the first pass) and shuffled once. If a hot key or a
    duplicated row dominates the table, its rows are materialized separately and spread across tasks.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    numbered, total = _assign_row_numbers(rows, keys)
    permuted = numbered.select(
        "row", permute_index(F.col("number"), total, seed).alias("position")
    )
    data_cols = [
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    shard = (F.col("position") % shards).cast("int")
    slot = _integer_divide(F.col("position"), shards)
    return permuted.select(*data_cols, shard.alias("shard"), slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new folder, as one Parquet file per shard in slot order."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def permute_index(
    number: Column, total: int, seed: int, inverse: bool = False
) -> Column:
    """Apply a pseudo-random permutation of 0 to ``total - 1``, or its ``inverse``, to ``number``.

    The Feistel network's domain size is the smallest perfect square that is at least ``total``. Cycle
    walking re-encrypts an out-of-range result until it is in range, taking at most one iteration per
    out-of-range value. See Black and Rogaway, "Ciphers with arbitrary finite domains" (2002).
    """
    radix = math.isqrt(max(total, 1) - 1) + 1

    def apply_round(halves: Column, round_index: Column) -> Column:
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_index, halves[1]), radix
        )
        return F.array(
            halves[1],
            F.pmod(
                halves[0] - round_hash if inverse else halves[0] + round_hash, radix
            ),
        )

    def encrypt(index: Column) -> Column:
        direction = -1 if inverse else 1
        halves = F.array(*[_integer_divide(index, radix), index % radix][::direction])
        rounds = F.lit(list(range(_FEISTEL_STEPS))[::direction])
        high, low = [0, 1][::direction]
        return F.aggregate(
            rounds, halves, apply_round, lambda acc: acc[high] * radix + acc[low]
        )

    def cycle_walk(index: Column) -> Column:
        iterations = F.array_repeat(
            F.lit(0), F.when(index < total, 0).otherwise(radix * radix - total)
        )
        return F.aggregate(
            iterations,
            index,
            lambda acc, _: F.when(acc < total, acc).otherwise(encrypt(acc)),
        )

    return F.transform(F.array(encrypt(number.cast("long"))), cycle_walk)[0]


def _assign_row_numbers(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``row`` structs, each with a zero-based global ``number``, and the row count."""
    row = F.col("row")
    key = F.struct(*[row[name] for name in keys])
    # Spark cannot hash maps, so serialize columns that contain them to JSON first.
    hash_cols = [
        F.to_json(row[name]) if "map<" in dtype else row[name]
        for name, dtype in rows.dtypes
    ]
    bucketed = rows.select(F.struct("*").alias("row")).select(
        row,
        F.pmod(F.xxhash64(key), BUCKETS).alias("bucket"),
        key.alias("key"),
        F.xxhash64(*hash_cols, *[column.isNull() for column in hash_cols]).alias(
            "content"
        ),
    )
    cumulative_window = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, 0
    )
    bucket_sizes = bucketed.groupBy("bucket").count()
    offsets = keep(
        bucket_sizes.withColumn(
            "offset", F.sum("count").over(cumulative_window) - F.col("count")
        )
    )
    total, max_bucket_size = (
        value or 0 for value in offsets.agg(F.sum("count"), F.max("count")).first()
    )
    skew_threshold = max(CROWDED_ROWS, CROWDED_SHARES * total // BUCKETS)

    with_offsets = bucketed.join(F.broadcast(offsets), "bucket")
    numbered = _number_from_offset(
        with_offsets.filter(F.col("count") <= skew_threshold),
        Window.partitionBy("bucket"),
    )
    if max_bucket_size > skew_threshold:
        numbered = numbered.union(
            _number_skewed_rows(with_offsets.filter(F.col("count") > skew_threshold))
        )
    return numbered, total


def _number_skewed_rows(skewed: DataFrame) -> DataFrame:
    """Number the rows of skewed buckets across many tasks, with the same result as one task per bucket.

    Identical rows are grouped per input partition, and a running sum of group sizes gives each group's
    offset. Groups of identical rows sort adjacently, so the result is independent of input partitioning.
    """
    key_cols = ["bucket", "key", "content", "origin"]
    df = keep(skewed.withColumn("origin", F.spark_partition_id()))
    group_sizes = keep(df.groupBy(*key_cols, "offset").agg(F.count("*").alias("size")))
    block_key = F.struct("key", F.shiftright("content", 64 - _CONTENT_BLOCK_BITS))
    cumulative = running_sums(
        group_sizes, ["bucket"], F.struct(*key_cols), ["size"], block_key
    )
    offsets = cumulative.select(
        *key_cols,
        (F.col("offset") + F.col("size_so_far") - F.col("size")).alias("offset"),
    )
    return _number_from_offset(
        df.drop("offset").join(offsets.hint("merge"), key_cols),
        Window.partitionBy(*key_cols),
    )


def _number_from_offset(rows: DataFrame, group: WindowSpec) -> DataFrame:
    """Return ``row, number``, numbering each partition of the ``group`` window from its ``offset``."""
    number = F.col("offset") + F.row_number().over(group.orderBy("key", "content")) - 1
    return rows.select("row", number.alias("number"))


def _integer_divide(number: Column, divisor: int) -> Column:
    return F.call_function("div", number, F.lit(divisor))

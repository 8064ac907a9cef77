"""Stable hashes for assigning users to buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and uses each argument's hash as the next one's seed.
# This is the only 64-bit value that hashes to 0, so the argument after it is hashed with seed 0.
_ZERO_HASH_INPUT = -365884300664092260


def xxh64(column: Column | str) -> Column:
    """Return the standard XXH64 hash (seed 0) of a bigint's eight little-endian bytes, as a signed bigint."""
    value = F.col(column) if isinstance(column, str) else column
    return F.when(
        value.isNotNull(), F.xxhash64(F.lit(_ZERO_HASH_INPUT), value.cast("long"))
    )


def hash_bucket(column: Column | str, num_buckets: int) -> Column:
    """Return the unsigned :func:`xxh64` hash modulo ``num_buckets``, matching how other systems compute it."""
    signed_hash = xxh64(column)
    unsigned_offset = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return (
        (F.pmod(signed_hash, F.lit(num_buckets)) + unsigned_offset) % num_buckets
    ).cast("int")

"""Fixed-size sketches and bitmasks that support partial aggregation before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct items in a HyperLogLog sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the result depend only on the set of items.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def day_bitmask(day_number: Column) -> Column:
    """Aggregate day numbers from 0 to 62 into a bigint bitmask, ignoring out-of-range values."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day_number)
    return F.bit_or(F.when(day_number.between(0, 62), bit).otherwise(0))


def count_days_below(mask: Column, limit: int) -> Column:
    """Count the day numbers in a :func:`day_bitmask` that are less than ``limit``."""
    return F.bit_count(mask.bitwiseAND(2**limit - 1))


def min_day_in_mask(mask: Column) -> Column:
    """Return the smallest day number in a :func:`day_bitmask`, or 64 if the mask is empty."""
    return F.bit_count(mask.bitwiseAND(-mask) - 1)

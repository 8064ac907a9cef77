"""Running sums and minima over groups too large for one task.

An ordered window shuffles each entire group to one task. This parallel prefix scan first splits a
group into order-preserving blocks. Each block is scanned independently and combined with a carry,
the aggregate of all preceding blocks, so the per-group window only processes one row per block.

Blocks are a deterministic function of the value, not sampled ranges, so results are reproducible
across task retries. Inputs are read twice, so pass materialized DataFrames. Keys must not
be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCKS_PER_LOG_UNIT = 1024
_NULL_BLOCK = -(2**62)


def value_block(value: Column | str) -> Column:
    """Return an order-preserving block number: about 700 blocks from 0 to 1, and 2,400 per power of 10."""
    magnitude = F.ceil(F.log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)
    return F.coalesce(F.signum(value).cast("long") * magnitude, F.lit(_NULL_BLOCK))


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    columns: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add the running sum ``<column>_so_far`` (including ties in ``order``) and the total ``<column>_overall``.

    ``block`` must be non-decreasing in ``order``; the default assumes a numeric sort key.
    """
    return _prefix_scan(
        df, keys, order, block, columns, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + b
    )


def running_min(
    df: DataFrame, keys: Sequence[str], order: Column | str, value_col: str
) -> DataFrame:
    """Add the running minimum ``<value_col>_so_far``, including ties in ``order``."""
    return _prefix_scan(df, keys, order, None, [value_col], F.min, F.least).drop(
        f"{value_col}_overall"
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    block: Column | None,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    with_block = df.withColumn("block", value_block(order) if block is None else block)
    group_window = Window.partitionBy(*keys).orderBy("block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carries = (
        with_block.groupBy(*keys, "block")
        .agg(*[agg_func(name).alias(name) for name in columns])
        .select(
            *keys,
            "block",
            *[
                agg_func(name).over(preceding_window).alias(f"{name}_carry")
                for name in columns
            ],
            *[
                agg_func(name).over(full_window).alias(f"{name}_overall")
                for name in columns
            ],
        )
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(order)
    running_cols = {
        f"{name}_so_far": combine_func(
            F.col(f"{name}_carry"), agg_func(name).over(block_window)
        )
        for name in columns
    }
    return (
        with_block.join(carries, [*keys, "block"])
        .withColumns(running_cols)
        .drop("block", *[f"{name}_carry" for name in columns])
    )

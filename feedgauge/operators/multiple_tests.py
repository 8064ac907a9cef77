"""Multiple testing correction for p-values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.ordering import running_min, running_sums
from feedgauge.sources.storage import materialize


def benjamini_hochberg(tests: DataFrame, family_keys: Sequence[str] = ()) -> DataFrame:
    """Add ``p_adjusted``, which controls the false discovery rate within each ``family_keys`` group.

    Every row must have a ``p_value``. Tied p-values get the same adjusted value.
    """
    p_value = F.col("p_value")
    ranked = running_sums(
        materialize(tests.withColumn("rank", F.lit(1))), family_keys, p_value, ["rank"]
    )
    scaled = ranked.withColumn(
        "scaled", p_value * F.col("rank_overall") / F.col("rank_so_far")
    )
    with_running_min = running_min(materialize(scaled), family_keys, -p_value, "scaled")
    return with_running_min.select(
        *tests.columns, F.least("scaled_so_far", F.lit(1.0)).alias("p_adjusted")
    )

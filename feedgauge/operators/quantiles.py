"""Exact quantiles and histograms for samples of any size.

Spark's built-in exact percentiles hold all values of a group in one task's memory. This module
instead counts each distinct value, computes cumulative counts in blocks, and derives quantiles
with a plain aggregation over the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.counters import total
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.ordering import running_sums
from feedgauge.sources.storage import materialize


def count_values(
    samples: DataFrame, value_col: str, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Materialize the frequency ``n`` of each value per ``keys`` (0 for null), plus any ``extra_aggs``."""
    return materialize(
        samples.groupBy(*keys, value_col).agg(
            F.count(value_col).alias("n"), *extra_aggs
        )
    )


def rank_values(counts: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Add cumulative counts to :func:`count_values` output. Group by the same ``keys`` for the aggregates below."""
    return running_sums(counts, keys, value_col, ["n"])


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate for the value at zero-based ``position`` of the sample in ascending order."""
    return F.min(F.when(F.col("n_so_far") > position, F.col(value_col)))


def element_quantile(value_col: str, percent: Column | int) -> Column:
    """Return an aggregate for the element at ``floor(percent * n / 100)``: for 1 to 10, percent 90 gives 10."""
    sample_size = F.col("n_overall")
    return value_at(
        value_col, F.least(F.floor(sample_size * percent / 100), sample_size - 1)
    )


def interpolated_quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile at position ``probability * (n - 1)``."""
    position = (F.col("n_overall") - 1) * probability
    lower = value_at(value_col, F.floor(position))
    upper = value_at(value_col, F.ceil(position))
    return lower + (upper - lower) * F.max(position % 1)


def histograms(
    samples: DataFrame, metrics: Sequence[str], series_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute a histogram for each metric column: ``metric, *series_cols, bin, bin_low, bin_high, n``.

    All series of a metric share the same bins. The bin count is the larger of the Sturges and
    Freedman-Diaconis estimates. Nulls and empty bins are omitted.
    """
    unpivoted = samples.unpivot(
        list(series_cols), list(metrics), "metric", "value"
    ).dropna(subset="value")
    counts = count_values(unpivoted, "value", ["metric", *series_cols])
    bin_layout = _bin_layout(rank_values(counts, "value", ["metric"]))
    low, width = F.col("low"), F.col("width")
    bin_index = F.floor(F.coalesce(F.try_divide(F.col("value") - low, width), F.lit(0)))
    return (
        # Safe to broadcast: the bin layout has one row per metric.
        counts.join(F.broadcast(bin_layout), "metric")
        .groupBy(
            "metric",
            *series_cols,
            F.least(bin_index, F.col("bins") - 1).alias("bin"),
            "low",
            "width",
        )
        .agg(F.sum("n").alias("n"))
        .select(
            "metric",
            *series_cols,
            F.col("bin").cast("int"),
            (low + F.col("bin") * width).alias("bin_low"),
            (low + (F.col("bin") + 1) * width).alias("bin_high"),
            "n",
        )
    )


def histograms_by_key(
    samples: DataFrame, value_col: str, keys: Sequence[str], max_bins: int = 50
) -> DataFrame:
    """Compute a separately binned histogram per ``keys``: ``*keys, bin, bin_low, bin_high, n``.

    The bin count follows the Freedman-Diaconis rule, capped at ``max_bins``, and empty bins are
    included. Bins include their lower edge; only the last bin also includes its upper edge.
    """
    counts = count_values(samples.dropna(subset=value_col), value_col, keys)
    value_range = F.col("extent")
    bin_layout = _summarize_distribution(
        rank_values(counts, value_col, keys), value_col, keys
    ).withColumn(
        "bins",
        F.when(value_range == 0, 1)
        .otherwise(F.least(_freedman_diaconis_bins(), F.lit(max_bins)))
        .cast("int"),
    )

    def get_bin_edge(index: Column) -> Column:
        return F.when(
            index < F.col("bins"), F.col("low") + value_range * index / F.col("bins")
        ).otherwise(F.col("high"))

    is_last_bin = F.col("bin") == F.col("bins") - 1
    is_in_bin = (F.col(value_col) >= F.col("bin_low")) & (
        (F.col(value_col) < F.col("bin_high")) | is_last_bin
    )
    return (
        lookup_join(counts, bin_layout, keys)
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
        .withColumns(
            {
                "bin_low": get_bin_edge(F.col("bin")),
                "bin_high": get_bin_edge(F.col("bin") + 1),
            }
        )
        .groupBy(*keys, "bin", "bin_low", "bin_high")
        .agg(total(F.when(is_in_bin, F.col("n"))).alias("n"))
    )


def _bin_layout(ranked: DataFrame) -> DataFrame:
    # Compute ceil(log2(size)) + 1 from the bit length, because log2 is inexact at some powers of two.
    sturges_bins = F.length(F.bin(2 * F.col("size") - 1))
    num_bins = F.greatest(sturges_bins, _freedman_diaconis_bins())
    width = F.col("extent") / num_bins
    return _summarize_distribution(ranked, "value", ["metric"]).select(
        "metric", "low", num_bins.alias("bins"), width.alias("width")
    )


def _summarize_distribution(
    ranked: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("size"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        (F.max(value_col) - F.min(value_col)).alias("extent"),
        (
            interpolated_quantile(value_col, 0.75)
            - interpolated_quantile(value_col, 0.25)
        ).alias("iqr"),
    )


def _freedman_diaconis_bins() -> Column:
    return F.ceil(F.try_divide(F.col("extent") * F.cbrt("size"), 2 * F.col("iqr")))

"""Time series anomaly detection with a rolling interquartile range (IQR) band.

A row's raw band runs from ``q25 - width * iqr`` to ``q75 + width * iqr``, computed over the
preceding ``history`` values. The final band is the moving average of the raw bands around the row.
Series are DataFrames with a ``value`` column; windows are row-based, not time-based.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HIGH = "high"
LOW = "low"


@dataclass(frozen=True)
class AlertRule:
    """Alert band settings: the IQR multiplier ``width`` and the lookback ``history`` in rows."""

    width: float = 4
    history: int = 5

    def __post_init__(self) -> None:
        if self.width < 0 or self.history < 1:
            raise ValueError(
                "an alert rule needs a width of at least 0 and a history of at least 1"
            )

    @classmethod
    def parse(cls, text: str) -> AlertRule:
        """Parse a ``width,history`` string such as ``4,5``."""
        width, history = text.split(",")
        return cls(float(width), int(history))

    def __str__(self) -> str:
        return f"{self.width:g},{self.history}"

    @property
    def reach(self) -> int:
        """The number of preceding rows that can affect a row's alert status."""
        return self.history + self.history // 2

    def chart(
        self, series: DataFrame, keys: Sequence[str], order: str = "ts"
    ) -> DataFrame:
        """Add ``q25``, ``q75`` and the centred band ``low``, ``up``, which also uses following rows."""
        quartile_sums = sum_quartiles(
            series, keys, order, self.history, ahead=(self.history - 1) // 2
        )
        return with_alert_band(quartile_sums, F.lit(self.width))

    def judge(
        self, series: DataFrame, keys: Sequence[str], order: str = "ts"
    ) -> DataFrame:
        """Evaluate each row against a trailing band, so later rows never change its alert status.

        Adds the band, ``direction`` (null inside the band or without one), ``is_alert`` and
        ``change``, the absolute relative change from the previous value.
        """
        previous_value = F.lag("value").over(Window.partitionBy(*keys).orderBy(order))
        with_change = series.withColumn(
            "change", F.abs(1 - F.try_divide("value", previous_value))
        )
        with_band = with_alert_band(
            sum_quartiles(with_change, keys, order, self.history), F.lit(self.width)
        )
        return with_band.withColumns(
            {"direction": direction(), "is_alert": direction().isNotNull()}
        )

    def alerts(
        self, series: DataFrame, keys: Sequence[str], order: str = "ts"
    ) -> DataFrame:
        """Return the rows that :meth:`judge` flags as outside their band."""
        return self.judge(series, keys, order).filter("is_alert")


def sum_quartiles(
    series: DataFrame, keys: Sequence[str], order: str, history: int, ahead: int = 0
) -> DataFrame:
    """Add each row's rolling quartiles and their sums over the band's smoothing window."""
    window = Window.partitionBy(*keys).orderBy(order)
    lagged_values = [
        F.lag("value", offset).over(window) for offset in range(1, history + 1)
    ]
    smoothing_window = window.rowsBetween(-(history // 2), ahead)
    return (
        series.withColumn(
            "recent",
            F.when(
                lagged_values[-1].isNotNull(), F.sort_array(F.array(*lagged_values))
            ),
        )
        .withColumns(
            {
                "q25": _quantile("recent", history, 0.25),
                "q75": _quantile("recent", history, 0.75),
            }
        )
        .withColumns(
            {
                "q25_sum": F.sum("q25").over(smoothing_window),
                "q75_sum": F.sum("q75").over(smoothing_window),
                "bands": F.count("q25").over(smoothing_window),
            }
        )
        .drop("recent")
    )


def with_alert_band(quartile_sums: DataFrame, width: Column) -> DataFrame:
    """Compute the band bounds ``low`` and ``up`` from the output of :func:`sum_quartiles`.

    Quartiles of counts are exact in floating point and the division comes last, so rounding
    error never triggers an alert for a value exactly on a bound.
    """
    margin = width * (F.col("q75_sum") - F.col("q25_sum"))
    bounds = {
        "low": F.try_divide(F.col("q25_sum") - margin, "bands"),
        "up": F.try_divide(F.col("q75_sum") + margin, "bands"),
    }
    return quartile_sums.withColumns(bounds).drop("q25_sum", "q75_sum", "bands")


def direction() -> Column:
    """Return ``high`` for a value above its band, ``low`` for one below it, and null otherwise."""
    value = F.col("value")
    return F.when(value > F.col("up"), HIGH).when(value < F.col("low"), LOW)


def merge_consecutive_alerts(
    evaluated: DataFrame, keys: Sequence[str], order: str = "ts"
) -> DataFrame:
    """Merge consecutive alerts in the same direction into one row with their start, end, count and peak."""
    window = Window.partitionBy(*keys).orderBy(order)
    is_episode_start = ~F.col("direction").eqNullSafe(F.lag("direction").over(window))
    peak = F.when(F.col("direction") == HIGH, F.max("value")).otherwise(F.min("value"))
    return (
        evaluated.withColumn("begins", is_episode_start)
        .withColumn("episode", F.count_if("begins").over(window))
        .filter("is_alert")
        .groupBy(*keys, "episode", "direction")
        .agg(
            F.min(order).alias(f"first_{order}"),
            F.max(order).alias(f"last_{order}"),
            F.count("*").alias("buckets"),
            peak.alias("peak"),
        )
        .select(
            *keys, f"first_{order}", f"last_{order}", "direction", "buckets", "peak"
        )
    )


def _quantile(sorted_array_col: str, size: int, probability: float) -> Column:
    position = probability * (size - 1)
    lower = F.get(sorted_array_col, math.floor(position))
    upper = F.get(sorted_array_col, math.ceil(position))
    return lower + (upper - lower) * (position % 1)

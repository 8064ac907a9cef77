"""Chi-square tests on frequency and contingency tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.distributions import chi_square_p_value
from feedgauge.sources.storage import materialize


def with_uniformity_test(
    groups: DataFrame, count_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``chi_square`` and ``p_value`` for the null hypothesis of equal group sizes.

    ``groups`` has one row per ``keys`` and experiment group; the results are repeated on each row.
    """
    window = Window.partitionBy(*keys)
    expected = F.col("expected")
    return (
        groups.withColumns(
            {
                "expected": F.avg(count_col).over(window),
                "df": F.count("*").over(window) - 1,
            }
        )
        .withColumn(
            "chi_square",
            F.sum((F.col(count_col) - expected) ** 2 / expected).over(window),
        )
        .withColumn("p_value", chi_square_p_value(F.col("chi_square"), F.col("df")))
        .drop("expected", "df")
    )


def independence_test(
    cells: DataFrame, row_key: str, column_key: str, count_col: str, keys: Sequence[str]
) -> DataFrame:
    """Run Pearson's test of independence per ``keys``, returning ``total, chi_square, df, p_value``.

    ``cells`` is a sparse contingency table of non-empty cells. An empty cell contributes its expected
    count to the statistic, which is summed per column from the marginals without generating those cells.
    """
    cells = materialize(cells)
    window = Window.partitionBy(*keys)
    row_marginals = (
        cells.groupBy(*keys, row_key)
        .agg(F.sum(count_col).alias("row_total"))
        .withColumns(
            {
                "total": F.sum("row_total").over(window),
                "row_count": F.count("*").over(window),
            }
        )
    )
    expected = F.col("row_total") / F.col("total") * F.col("column_total")
    empty_fraction = (F.col("total") - F.sum("row_total")) / F.col("total")
    column_contributions = (
        cells.join(row_marginals, [*keys, row_key])
        .withColumn(
            "column_total", F.sum(count_col).over(Window.partitionBy(*keys, column_key))
        )
        .groupBy(*keys, column_key, "total", "row_count", "column_total")
        .agg(
            (
                F.sum((F.col(count_col) - expected) ** 2 / expected)
                + empty_fraction * F.col("column_total")
            ).alias("part")
        )
    )
    dof = (F.col("row_count") - 1) * (F.count("*") - 1)
    return (
        column_contributions.groupBy(*keys, "total", "row_count")
        .agg(
            F.when(dof > 0, F.sum("part")).otherwise(0.0).alias("chi_square"),
            dof.alias("df"),
        )
        .withColumn("p_value", chi_square_p_value(F.col("chi_square"), F.col("df")))
        .drop("row_count")
    )

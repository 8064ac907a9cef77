"""Two-sample tests, computed for any number of groups in one pass.

Samples are rows with an ``arm`` and a value; null values are ignored. Each test returns one row
per ``keys``, or exactly one row if there are no keys. Undefined statistics are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.counters import total, sum_columns
from feedgauge.functions.distributions import (
    normal_two_sided_p_value,
    student_t_two_sided_p_value,
)
from feedgauge.operators.activity import count_users_by_likes_and_views
from feedgauge.operators.arms import ARMS, CONTROL, TEST, when_arm
from feedgauge.operators.ordering import running_sums, value_block
from feedgauge.sources.storage import materialize


def sample_mean(value: Column | str) -> Column:
    """Return the sample mean, with no floating-point error for a constant sample."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def sample_variance(value: Column | str) -> Column:
    """Return the sample variance: exactly 0 for a constant sample, null for fewer than two values."""
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.var_samp(value))


def moments(value: Column | str, suffix: str = "") -> list[Column]:
    """Return the ``n``, ``mean`` and ``var`` aggregates, with ``suffix`` appended to each name."""
    return [
        F.count(value).alias(f"n{suffix}"),
        sample_mean(value).alias(f"mean{suffix}"),
        sample_variance(value).alias(f"var{suffix}"),
    ]


def welch_test(
    samples: DataFrame, value: str, keys: Sequence[str] = (), *extra: Column
) -> DataFrame:
    """Run Welch's t-test and return the result with each arm's :func:`moments` and any ``extra`` aggregates."""
    arm_moments = [
        column for arm in ARMS for column in moments(when_arm(arm, value), f"_{arm}")
    ]
    return with_welch(samples.groupBy(*keys).agg(*arm_moments, *extra))


def pooled_welch_test(
    moments_df: DataFrame, keys: Sequence[str], *extra: Column
) -> DataFrame:
    """Compute :func:`welch_test` by pooling the :func:`moments` of a few disjoint subsets of each arm."""
    size, mean = F.col("n"), F.col("mean")
    arm_window = Window.partitionBy(*keys, "arm")
    min_mean = F.min(mean).over(arm_window)
    max_mean = F.max(mean).over(arm_window)
    pooled_mean = F.try_divide(
        F.sum(size * mean).over(arm_window), F.sum(size).over(arm_window)
    )
    with_mean_df = moments_df.withColumn(
        "centre", F.when(min_mean == max_mean, min_mean).otherwise(pooled_mean)
    )
    sum_of_squares = (
        F.zeroifnull("var") * (size - 1) + size * (mean - F.col("centre")) ** 2
    )

    def pool_moments(arm: str) -> list[Column]:
        count = total(when_arm(arm, size))
        return [
            count.alias(f"n_{arm}"),
            F.max(when_arm(arm, "centre")).alias(f"mean_{arm}"),
            F.try_divide(F.sum(when_arm(arm, sum_of_squares)), count - 1).alias(
                f"var_{arm}"
            ),
        ]

    return with_welch(
        with_mean_df.groupBy(*keys).agg(
            *pool_moments(CONTROL), *pool_moments(TEST), *extra
        )
    )


def with_welch(
    summary_df: DataFrame, first: str = CONTROL, second: str = TEST
) -> DataFrame:
    """Add ``t_stat`` (first minus second), ``df`` and the two-sided ``p_value`` to a summary of moments."""
    sizes = [F.col(f"n_{side}") for side in (first, second)]
    squared_std_errors = [
        F.try_divide(f"var_{side}", f"n_{side}") for side in (first, second)
    ]
    diff_variance = squared_std_errors[0] + squared_std_errors[1]
    dof_denominator = F.try_divide(
        squared_std_errors[0] ** 2, sizes[0] - 1
    ) + F.try_divide(squared_std_errors[1] ** 2, sizes[1] - 1)
    mean_diff = F.col(f"mean_{first}") - F.col(f"mean_{second}")
    return summary_df.withColumns(
        {
            "t_stat": F.try_divide(mean_diff, F.sqrt(diff_variance)),
            "df": F.try_divide(diff_variance**2, dof_denominator),
        }
    ).withColumn("p_value", student_t_two_sided_p_value(F.col("t_stat"), F.col("df")))


def count_by_arm(samples: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each distinct value per arm, as columns ``control`` and ``test``."""
    counts = [F.count_if(F.col("arm") == arm).alias(arm) for arm in ARMS]
    return samples.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(*counts)


def mann_whitney_test(
    samples: DataFrame, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Run the Mann-Whitney U test and return ``n_control, n_test``, control's ``u_stat``, ``z`` and ``p_value``.

    The p-value is the two-sided normal approximation with tie and continuity corrections.

    To avoid ranking a sample in a single partition, values are grouped into range blocks. U is the sum
    of within-block pairs, computed per block, and cross-block pairs, which need only the block sizes.
    """
    control_count = F.col(CONTROL).cast("double")
    test_count = F.col(TEST).cast("double")
    block_window = Window.partitionBy(*keys, "block").orderBy(value)
    blocks_df = (
        count_by_arm(samples, value, keys)
        .withColumn("block", value_block(value))
        .withColumn(
            "wins",
            control_count * (F.sum(test_count).over(block_window) - test_count / 2),
        )
        .groupBy(*keys, "block")
        .agg(
            *sum_columns(CONTROL, TEST, "wins"),
            F.sum(
                (control_count + test_count) ** 3 - (control_count + test_count)
            ).alias("ties"),
            F.count("*").alias("levels"),
        )
    )
    block_sizes = F.sort_array(F.collect_list(F.struct("block", CONTROL, TEST)))
    summary_df = blocks_df.groupBy(*keys).agg(
        total(CONTROL).alias("n_control"),
        total(TEST).alias("n_test"),
        (F.sum("wins") + _count_cross_block_wins(block_sizes)).alias("wins"),
        *sum_columns("ties", "levels"),
    )

    num_pairs = F.col("n_control").cast("double") * F.col("n_test")
    total_size = (F.col("n_control") + F.col("n_test")).cast("double")
    sigma = F.sqrt(
        num_pairs
        / 12
        * (total_size + 1 - F.try_divide("ties", total_size * (total_size - 1)))
    )
    z = F.when(
        F.col("levels") > 1,
        F.try_divide(F.abs(F.col("wins") - num_pairs / 2) - 0.5, sigma),
    )
    return summary_df.select(
        *keys,
        "n_control",
        "n_test",
        F.when(num_pairs > 0, F.col("wins")).alias("u_stat"),
        z.alias("z"),
    ).withColumn(
        "p_value",
        F.when(F.col("z") <= 0, 1.0).otherwise(normal_two_sided_p_value(F.col("z"))),
    )


def _count_cross_block_wins(block_sizes: Column) -> Column:
    def accumulate_wins(acc: Column, block: Column) -> Column:
        wins = acc["wins"] + block[CONTROL] * acc["below"]
        return F.struct(wins.alias("wins"), (acc["below"] + block[TEST]).alias("below"))

    initial_value = F.struct(F.lit(0.0).alias("wins"), F.lit(0.0).alias("below"))
    return F.aggregate(block_sizes, initial_value, accumulate_wins)["wins"]


def ks_distance(counts_df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the arms from counts in :func:`count_by_arm` format."""
    ecdfs = [F.try_divide(f"{arm}_so_far", f"{arm}_overall") for arm in ARMS]
    cumulative_df = running_sums(counts_df, keys, value, ARMS)
    return cumulative_df.groupBy(*keys).agg(
        F.max(F.abs(ecdfs[0] - ecdfs[1])).alias("ks_distance")
    )


def delta_method_ratio_test(members_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare the arms' ratios of total ``likes`` to total ``views``, with users as the independent units.

    The variance of the ratio is estimated with the delta method. It is computed from residuals rather
    than raw sums of squares, so that it is exactly 0 when all users have the same CTR.
    """
    arm_keys = [*keys, "arm"]
    histogram_df = materialize(count_users_by_likes_and_views(members_df, *arm_keys))
    arm_totals_df = histogram_df.groupBy(*arm_keys).agg(
        *[
            F.sum(F.col(name) * F.col("users")).cast("double").alias(f"all_{name}")
            for name in ("likes", "views")
        ]
    )
    total_likes = F.col("all_likes")
    total_views = F.col("all_views")
    residual = F.try_divide(
        F.col("likes") * total_views - F.col("views") * total_likes, total_views**2
    )

    def aggregate_arm(arm: str) -> list[Column]:
        size = total(when_arm(arm, "users"))
        sum_of_squares = F.sum(when_arm(arm, F.col("users") * residual**2))
        return [
            size.alias(f"n_{arm}"),
            F.max(when_arm(arm, F.try_divide(total_likes, total_views))).alias(
                f"ctr_{arm}"
            ),
            F.try_divide(size * sum_of_squares, size - 1).alias(f"var_{arm}"),
        ]

    return (
        histogram_df.join(arm_totals_df, arm_keys)
        .groupBy(*keys)
        .agg(*aggregate_arm(CONTROL), *aggregate_arm(TEST))
        .withColumn("std_error", F.sqrt(F.col("var_control") + F.col("var_test")))
        .withColumn(
            "z", F.try_divide(F.col("ctr_control") - F.col("ctr_test"), "std_error")
        )
        .withColumn("p_value", normal_two_sided_p_value(F.col("z")))
    )


def fit_covariate(
    samples: DataFrame, value: str, covariate: str
) -> tuple[float, float]:
    """Return the slope of ``value`` on ``covariate`` and the covariate's mean, ignoring rows missing either.

    Undefined results default to 0, so the covariate adjustment becomes a no-op.
    """
    slope = F.try_divide(F.covar_samp(covariate, value), sample_variance(covariate))
    fit_df = samples.dropna(subset=[value, covariate]).agg(
        F.zeroifnull(slope), F.zeroifnull(F.avg(covariate))
    )
    return tuple(fit_df.first())

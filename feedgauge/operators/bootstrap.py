"""Poisson bootstrap, in which each user gets an independent Poisson(1) weight.

Neither bootstrap builds a users-by-replicates table; both use cheaper methods that sample from
exactly the same distribution. Draws are seeded from the data, so results are reproducible.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.counters import ctr, sum_columns
from feedgauge.operators.arms import ARMS, ExperimentGroups
from feedgauge.operators.joins import broadcast_if_small
from feedgauge.operators.quantiles import (
    count_values,
    element_quantile,
    rank_values,
    value_at,
)
from feedgauge.operators.sampling import random_bits

INTERVAL = (0.025, 0.975)


def bootstrap_ctr(frequencies: DataFrame, num_replicates: int, seed: int) -> DataFrame:
    """Compute weighted ``likes``, ``views`` and ``ctr`` per ``exp_group`` and zero-based ``replicate``.

    The weights of k users with the same counts sum to one Poisson(k) draw, so the ``frequencies``
    from :func:`feedgauge.operators.activity.count_users_by_likes_and_views` are sufficient.
    """

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for group, likes, views, user_count, row_seed in batch.itertuples(
                index=False
            ):
                weights = np.random.default_rng(row_seed).poisson(
                    user_count, num_replicates
                )
                sums[group] = sums.get(group, 0) + np.outer((likes, views), weights)
        for group, (likes, views) in sums.items():
            yield pd.DataFrame(
                {
                    "exp_group": group,
                    "replicate": range(num_replicates),
                    "likes": likes,
                    "views": views,
                }
            )

    keys = ("exp_group", "likes", "views")
    return (
        frequencies.select(
            *keys, "users", random_bits(seed, "weights", *keys).alias("bits")
        )
        .repartition(frequencies.sparkSession.sparkContext.defaultParallelism, "bits")
        .mapInPandas(
            compute_partial_sums, "exp_group int, replicate int, likes long, views long"
        )
        .groupBy("exp_group", "replicate")
        .agg(*sum_columns("likes", "views"))
        .withColumn("ctr", ctr())
    )


def ctr_differences(replicates: DataFrame, groups: ExperimentGroups) -> DataFrame:
    """Compute control CTR minus test CTR for each replicate in which both arms have views."""
    arm_ctrs = [
        F.max(F.when(F.col("exp_group") == group, F.col("ctr"))).alias(f"ctr_{arm}")
        for arm, group in zip(ARMS, groups)
    ]
    pivoted = replicates.groupBy("replicate").agg(*arm_ctrs)
    return pivoted.withColumn(
        "difference", F.col("ctr_control") - F.col("ctr_test")
    ).dropna()


def observed_difference(frequencies: DataFrame, groups: ExperimentGroups) -> Column:
    """Return the point estimate for :func:`ctr_differences`, with every user given a weight of 1."""

    def compute_group_ctr(group: int) -> Column:
        user_count = F.when(F.col("exp_group") == group, F.col("users"))
        return F.try_divide(
            F.sum(user_count * F.col("likes")), F.sum(user_count * F.col("views"))
        )

    return frequencies.agg(
        compute_group_ctr(groups.control) - compute_group_ctr(groups.test)
    ).scalar()


def bootstrap_quantile_interval(
    samples: DataFrame,
    value_col: str,
    keys: Sequence[str],
    percent: int,
    num_replicates: int,
    seed: int,
) -> DataFrame:
    """Compute ``n``, the ``quantile`` (an element of the sample), ``ci_low`` and ``ci_high`` per ``keys``.

    A replicate is a Poisson(n) number of uniform draws from the sorted sample, and the k-th order
    statistic of m uniform draws follows Beta(k, m + 1 - k). Two random numbers therefore give a
    replicate's quantile as a position in the sample, and only two positions are looked up.
    """
    ci_probabilities = INTERVAL

    @F.pandas_udf("array<long>")
    def compute_ci_positions(
        sample_sizes: pd.Series, sample_seeds: pd.Series
    ) -> pd.Series:
        def bootstrap_sample(sample_size: int, sample_seed: int) -> np.ndarray | None:
            rng = np.random.default_rng(sample_seed)
            draw_counts = rng.poisson(sample_size, num_replicates)
            draw_counts = draw_counts[draw_counts > 0]
            ranks = np.minimum(draw_counts * percent // 100, draw_counts - 1)
            positions = np.minimum(
                sample_size * rng.beta(ranks + 1, draw_counts - ranks), sample_size - 1
            ).astype("int64")
            return (
                np.quantile(positions, ci_probabilities, method="inverted_cdf")
                if len(draw_counts)
                else None
            )

        return pd.Series(
            list(map(bootstrap_sample, sample_sizes, sample_seeds)), dtype=object
        )

    counts = count_values(samples.dropna(subset=value_col), value_col, keys)
    positions = compute_ci_positions(F.sum("n"), random_bits(seed, "quantile", *keys))
    ci_positions = broadcast_if_small(
        counts.groupBy(*keys).agg(positions.alias("positions"))
    )
    return (
        rank_values(counts, value_col, keys)
        .join(ci_positions, list(keys))
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            element_quantile(value_col, percent).alias("quantile"),
            value_at(value_col, F.get("positions", 0)).alias("ci_low"),
            value_at(value_col, F.get("positions", 1)).alias("ci_high"),
        )
    )

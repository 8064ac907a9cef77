"""Exact-size sampling from groups of users.

All randomness comes from hashing the seed and the data, so samples are deterministic
regardless of row order, partitioning or task retries.
``users_df`` has one row per ``keys`` and ``user_id``. It is read more than once and should be materialized.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.operators.joins import broadcast_if_small, lookup_join
from feedgauge.operators.ordering import running_sums

_BLOCK_BITS = 12


def random_bits(seed: int, purpose: str, *columns: Column | str) -> Column:
    """Return a reproducible, uniform, non-negative bigint for each combination of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(purpose), *columns), 1)


def shuffle_users(users_df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add ``population`` (the group size) and ``position`` (a random zero-based rank within the group)."""
    sort_key = _random_sort_key(keys, seed)
    order = F.struct(sort_key.alias("ticket"), "user_id")
    block = F.shiftright(sort_key, 63 - _BLOCK_BITS)
    ranked_df = running_sums(
        users_df.withColumn("one", F.lit(1)), keys, order, ["one"], block
    )
    return ranked_df.select(
        *users_df.columns,
        F.col("one_overall").alias("population"),
        (F.col("one_so_far") - 1).alias("position"),
    )


def sample_with_replacement(
    users_df: DataFrame, keys: Sequence[str], num_draws: int, seed: int
) -> DataFrame:
    """Return exactly ``num_draws`` independent, uniform draws per group, numbered by ``draw`` from 1.

    The sampled indices only determine which draws select the same user. Users are randomly ordered,
    so the distinct indices can be mapped to the first few users without sorting the rest.
    """
    sampled_index = random_bits(seed, "draw", *keys, "draw") % F.col("population")
    position = F.dense_rank().over(Window.partitionBy(*keys).orderBy(sampled_index)) - 1
    positions_df = _repeat_groups(users_df, keys, "draw", num_draws).select(
        *keys, "draw", position.alias("position")
    )
    return (
        _take_shuffled_users(users_df, keys, num_draws, seed)
        .join(positions_df, [*keys, "position"])
        .select("draw", *users_df.columns)
    )


def sample_half(
    users_df: DataFrame, keys: Sequence[str], most: int, seed: int
) -> DataFrame:
    """Sample half of each group without replacement, rounded up and capped at ``most`` users."""
    return (
        _take_shuffled_users(users_df, keys, most, seed)
        .where(F.col("position") < _half_sample_size(most))
        .select(*users_df.columns)
    )


def sample_half_per_trial(
    users_df: DataFrame, keys: Sequence[str], most: int, trials: int, seed: int
) -> DataFrame:
    """Draw an independent :func:`sample_half` sample per trial, numbered by ``trial`` from 1.

    Only the sampled positions are generated, so the work beyond ranking the users once is
    bounded by ``trials * most`` rows per group.
    """

    @F.pandas_udf("array<long>")
    def sample_positions(
        populations: pd.Series, sample_sizes: pd.Series, trial_seeds: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                np.random.default_rng(trial_seed).choice(
                    population, sample_size, replace=False, shuffle=False
                )
                for population, sample_size, trial_seed in zip(
                    populations, sample_sizes, trial_seeds
                )
            ],
            dtype=object,
        )

    num_partitions = users_df.sparkSession.sparkContext.defaultParallelism
    positions = sample_positions(
        "population",
        _half_sample_size(most),
        random_bits(seed, "trial", *keys, "trial"),
    )
    positions_df = (
        _repeat_groups(users_df, keys, "trial", trials)
        .repartition(num_partitions, "trial")
        .select(*keys, "trial", F.explode(positions).alias("position"))
    )
    shuffled_df = broadcast_if_small(
        shuffle_users(users_df, keys, seed), users_df.count()
    )
    return positions_df.join(shuffled_df, [*keys, "position"]).select(
        "trial", *users_df.columns
    )


def _take_shuffled_users(
    users_df: DataFrame, keys: Sequence[str], count: int, seed: int
) -> DataFrame:
    """Return at least the first ``count`` positions of :func:`shuffle_users` without a full sort.

    Only rows with a sort key below a threshold are ranked. The threshold has a margin of ten standard
    deviations, so the probability of keeping too few rows is below 1e-20.
    """
    sort_key = _random_sort_key(keys, seed)
    with_population_df = lookup_join(
        users_df, users_df.groupBy(*keys).agg(F.count("*").alias("population")), keys
    )
    candidates_df = with_population_df.where(
        sort_key / 2.0**63 <= (count + 10 * math.sqrt(count) + 50) / F.col("population")
    )
    return candidates_df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*keys).orderBy(sort_key, "user_id")) - 1,
    )


def _random_sort_key(keys: Sequence[str], seed: int) -> Column:
    return random_bits(seed, "order", *keys, "user_id")


def _half_sample_size(most: int) -> Column:
    return F.least(F.ceil(F.col("population") / 2), F.lit(most))


def _repeat_groups(
    users_df: DataFrame, keys: Sequence[str], index_col: str, num_repeats: int
) -> DataFrame:
    if num_repeats < 1:
        raise ValueError(f"at least one {index_col} is needed")
    group_sizes_df = users_df.groupBy(*keys).agg(F.count("*").alias("population"))
    return group_sizes_df.withColumn(
        index_col, F.explode(F.sequence(F.lit(1), F.lit(num_repeats)))
    )

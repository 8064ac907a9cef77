"""Sampling and bootstrap analyses of per-user CTR.

Results are deterministic for a given input and seed, regardless of row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import (
    AA_GROUPS,
    AA_WEEK,
    AB_GROUPS,
    AB_WEEK,
    REPLICATES,
    SAMPLE_SIZE,
    SEED,
    SIGNIFICANCE,
)
from feedgauge.functions.calendar import Period
from feedgauge.operators import bootstrap, sampling
from feedgauge.operators.activity import count_users_by_likes_and_views, filter_viewers
from feedgauge.operators.arms import ExperimentGroups, arm_column_names
from feedgauge.operators.joins import complete
from feedgauge.operators.quantiles import histograms
from feedgauge.operators.two_sample import welch_test
from feedgauge.plans.experiments.ctr import read_group_members
from feedgauge.sources.sinks import replace_table
from feedgauge.sources.storage import materialize, resolve_warehouse_dir


def ctr_sample_with_replacement(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
    draws: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``draws`` users with replacement from each group and return their CTR."""
    sample_df = sampling.sample_with_replacement(
        _read_viewers(spark, data_dir, period, groups), ["exp_group"], draws, seed
    )
    return sample_df.select("exp_group", "draw", "user_id", "ctr")


def ctr_resampled_welch_test(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
    draws: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Compare mean CTR with Welch's t-test on equal-sized samples drawn with replacement from each group.

    Each draw is treated as an independent user, which inflates the false positive rate unless the
    groups are much larger than the samples. ``ctr_welch_test`` uses every user exactly once.
    """
    sample_df = ctr_sample_with_replacement(
        spark, data_dir, period=period, groups=groups, draws=draws, seed=seed
    )
    result_df = welch_test(sample_df.withColumn("arm", groups.arm()), "ctr")
    return result_df.select(*groups.numbered("n", "mean"), "t_stat", "df", "p_value")


def ctr_sample_without_replacement(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    groups: ExperimentGroups = AA_GROUPS,
    most: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample half of each group's users without replacement, capped at ``most`` per group."""
    sample_df = sampling.sample_half(
        _read_viewers(spark, data_dir, period, groups), ["exp_group"], most, seed
    )
    return sample_df.select("exp_group", "user_id", "likes", "views", "ctr")


def aa_false_positive_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    groups: ExperimentGroups = AA_GROUPS,
    trials: int = 1_000,
    most: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the false positive rate by repeating the A/A test on many subsamples.

    Each trial samples like :func:`ctr_sample_without_replacement`. A rate well above the
    significance level indicates that the two untreated groups differ.
    """
    samples_df = sampling.sample_half_per_trial(
        _read_viewers(spark, data_dir, period, groups),
        ["exp_group"],
        most,
        trials,
        seed,
    )
    trial_ids = F.explode(F.sequence(F.lit(1), F.lit(trials))).alias("trial")
    results_df = materialize(
        complete(
            welch_test(samples_df, "ctr", ["trial"]), trial_ids, arm_column_names("n")
        )
    )
    false_positive_rate = results_df.agg(
        F.count_if(F.col("p_value") < SIGNIFICANCE) / trials
    ).scalar()
    return results_df.select(
        "trial",
        *groups.numbered("n", "mean"),
        "p_value",
        false_positive_rate.alias("false_positive_rate"),
    )


def poisson_bootstrap_replicates(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute Poisson bootstrap replicates of each group's global CTR."""
    frequencies_df = count_users_by_likes_and_views(
        read_group_members(spark, data_dir, period, groups), "exp_group"
    )
    return bootstrap.bootstrap_ctr(frequencies_df, replicates, seed)


def poisson_bootstrap_difference(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
    replicates: int = REPLICATES,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate the global CTR difference (control minus test) with a 95% Poisson bootstrap confidence interval.

    Writes each replicate's two CTRs and their difference to ``bootstrap_differences``, and
    histograms of all three to ``bootstrap_histogram``.
    """
    warehouse_dir = resolve_warehouse_dir(spark, out_dir)
    frequencies_df = materialize(
        count_users_by_likes_and_views(
            read_group_members(spark, data_dir, period, groups), "exp_group"
        )
    )
    differences_df = bootstrap.ctr_differences(
        bootstrap.bootstrap_ctr(frequencies_df, replicates, seed), groups
    )
    written_df = replace_table(differences_df, warehouse_dir, "bootstrap_differences")
    replace_table(
        histograms(written_df, [*arm_column_names("ctr"), "difference"]),
        warehouse_dir,
        "bootstrap_histogram",
    )
    ci_bounds = F.percentile("difference", list(bootstrap.INTERVAL))
    return written_df.agg(
        F.count("*").alias("replicates"),
        ci_bounds[0].alias("ci_low"),
        ci_bounds[1].alias("ci_high"),
        F.avg((F.col("difference") > 0).cast("double")).alias("share_positive"),
    ).select(
        bootstrap.observed_difference(frequencies_df, groups).alias("observed_diff"),
        "*",
    )


def ctr_quantile_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute a 95% Poisson bootstrap confidence interval for each group's 0.9 quantile of per-user CTR."""
    members_df = read_group_members(spark, data_dir, period, groups)
    intervals_df = bootstrap.bootstrap_quantile_interval(
        members_df, "ctr", ["exp_group"], 90, replicates, seed
    )
    return intervals_df.withColumnsRenamed({"n": "users", "quantile": "ctr9"})


def _read_viewers(
    spark: SparkSession, data_dir: str, period: Period, groups: ExperimentGroups
) -> DataFrame:
    return materialize(
        filter_viewers(read_group_members(spark, data_dir, period, groups))
    )

"""Significance tests for the difference in CTR between two groups.

All tests are two-sided, and differences are control minus test. Columns are suffixed with the group
number. Statistics that are undefined because a sample is too small or has no variance are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import AB_GROUPS, AB_WEEK
from feedgauge.functions.calendar import Period
from feedgauge.functions.counters import (
    ATTRIBUTE_COLUMNS,
    ctr_from_actions,
    global_ctr,
    has_user,
)
from feedgauge.functions.generators import SEGMENT_COLUMNS, explode_segments
from feedgauge.operators.activity import repartition_by_user, aggregate_group_members
from feedgauge.operators.arms import ARMS, ExperimentGroups
from feedgauge.operators.multiple_tests import benjamini_hochberg
from feedgauge.operators.two_sample import fit_covariate, mann_whitney_test, welch_test
from feedgauge.plans.experiments.ctr import read_group_members
from feedgauge.sources.storage import materialize
from feedgauge.sources.tables import FEED


def ctr_welch_test(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
) -> DataFrame:
    """Test whether mean per-user CTR differs, without assuming equal variances."""
    excluded_count = F.count_if(F.col("ctr").isNull()).alias("n_excluded")
    result = welch_test(
        read_group_members(spark, data_dir, period, groups), "ctr", [], excluded_count
    )
    return result.select(
        *groups.numbered("n"),
        "n_excluded",
        *groups.numbered("mean"),
        "t_stat",
        "df",
        "p_value",
    )


def ctr_mann_whitney(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
) -> DataFrame:
    """Run a Mann-Whitney U test of whether per-user CTR tends to be higher in one group, even with equal means."""
    result = mann_whitney_test(
        read_group_members(spark, data_dir, period, groups), "ctr"
    )
    return result.select(*groups.numbered("n"), "u_stat", "z", "p_value")


def experiment_segment_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
) -> DataFrame:
    """Test the effect in each gender, age, OS and source segment, with Benjamini-Hochberg correction."""
    users = (
        repartition_by_user(
            aggregate_group_members(
                FEED.read(spark, data_dir, period), groups, *ATTRIBUTE_COLUMNS
            )
        )
        .select(
            "arm", "user_id", "likes", "views", explode_segments(*ATTRIBUTE_COLUMNS)
        )
        .dropna(subset="dimension_value")
        .groupBy(*SEGMENT_COLUMNS, "arm", "user_id")
        .agg(global_ctr().alias("ctr"))
    )
    tests = benjamini_hochberg(
        welch_test(users, "ctr", SEGMENT_COLUMNS).filter(F.col("t_stat").isNotNull())
    )
    return tests.select(
        *SEGMENT_COLUMNS,
        *groups.numbered("n", "mean"),
        "t_stat",
        "p_value",
        "p_adjusted",
    )


def pre_period_adjusted_test(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
    history_days: int = 7,
) -> DataFrame:
    """Test mean CTR, using each user's pre-period CTR as a covariate to reduce variance.

    This is the CUPED method of Deng, Xu, Kohavi and Walker (WSDM 2013). ``theta`` is the regression
    slope on pre-period CTR; users without a pre-period CTR are not adjusted.
    """
    pre_period = Period.before(period.first, history_days)
    ctr_by_arm = [
        ctr_from_actions(period.holds_time() & (F.col("exp_group") == group)).alias(arm)
        for arm, group in zip(ARMS, groups)
    ]
    users = materialize(
        FEED.read(spark, data_dir, Period(pre_period.first, period.last))
        .filter(has_user() & (pre_period.holds_time() | groups.holds()))
        .groupBy("user_id")
        .agg(ctr_from_actions(pre_period.holds_time()).alias("earlier"), *ctr_by_arm)
        .unpivot("earlier", list(ARMS), "arm", "ctr")
        .dropna(subset="ctr")
    )
    theta, covariate_mean = fit_covariate(users, "ctr", "earlier")
    adjusted = users.withColumn(
        "adjusted",
        F.col("ctr") - theta * F.zeroifnull(F.col("earlier") - covariate_mean),
    )
    result = welch_test(
        adjusted,
        "adjusted",
        [],
        F.count("earlier").alias("n_with_history"),
        F.lit(theta).alias("theta"),
    )
    return result.select(
        *groups.numbered("n"),
        "n_with_history",
        "theta",
        *groups.numbered("mean"),
        "t_stat",
        "p_value",
    )

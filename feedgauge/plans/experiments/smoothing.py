"""Smoothed CTR, which keeps users with few views from distorting a comparison."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import AB_GROUPS, AB_WEEK, PRE_EXPERIMENT_PERIOD
from feedgauge.functions.calendar import Period
from feedgauge.functions.counters import smoothed_ctr
from feedgauge.functions.generators import explode_rows
from feedgauge.operators.activity import filter_viewers
from feedgauge.operators.arms import CONTROL, TEST, ExperimentGroups, arm_column_names
from feedgauge.operators.joins import complete
from feedgauge.operators.smoothing import (
    CONTROL_ALPHA,
    TEST_ALPHA,
    arm_ctr,
    fit_priors,
    with_smoothed_ctr,
)
from feedgauge.operators.two_sample import welch_test
from feedgauge.plans.experiments.ctr import read_group_members
from feedgauge.sources.storage import materialize


def smoothed_user_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
    control_alpha: int = CONTROL_ALPHA,
    test_alpha: int = TEST_ALPHA,
) -> DataFrame:
    """Shrink each user's CTR towards the control group's global CTR; users without views get that prior."""
    members = materialize(read_group_members(spark, data_dir, period, groups))
    return with_smoothed_ctr(members, control_alpha, test_alpha).select(
        "exp_group",
        "user_id",
        "likes",
        "views",
        "ctr",
        "global_ctr",
        "alpha",
        "smoothed_ctr",
    )


def smoothed_ctr_welch_test(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
) -> DataFrame:
    """Run Welch's t-test on smoothed CTR for each prior and alpha, using the same alpha for both groups.

    The prior is the global CTR of the control group (``control``) or of the user's group (``own``).
    """
    members = materialize(
        read_group_members(spark, data_dir, period, groups).select(
            "arm", "likes", "views"
        )
    )
    param_columns = ["prior", "alpha"]
    param_grid = explode_rows(
        param_columns, product([CONTROL, "own"], [TEST_ALPHA, CONTROL_ALPHA])
    )
    uses_test_prior = (F.col("prior") == "own") & (F.col("arm") == TEST)
    prior = F.when(uses_test_prior, arm_ctr(members, TEST)).otherwise(
        arm_ctr(members, CONTROL)
    )
    smoothed = members.select("*", param_grid).withColumn(
        "smoothed", smoothed_ctr(prior, F.col("alpha"))
    )
    tests = complete(
        welch_test(smoothed, "smoothed", param_columns),
        param_grid,
        arm_column_names("n"),
    )
    return tests.select(
        *param_columns, *groups.numbered("n", "mean"), "t_stat", "df", "p_value"
    )


def smoothing_prior_fit(
    spark: SparkSession, data_dir: str, *, period: Period = PRE_EXPERIMENT_PERIOD
) -> DataFrame:
    """Fit each group's prior CTR and smoothing strength to the data instead of choosing them by hand."""
    return fit_priors(filter_viewers(read_group_members(spark, data_dir, period, None)))

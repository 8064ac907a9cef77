"""Uplift model of per-user treatment effects on CTR, with out-of-sample validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import AB_GROUPS, AB_WEEK, SEED
from feedgauge.functions.calendar import Period
from feedgauge.functions.counters import (
    ctr_from_actions,
    global_ctr,
    has_user,
    is_view,
    smoothed_ctr,
    count_views_and_likes,
)
from feedgauge.operators.arms import (
    ARMS,
    CONTROL,
    TEST,
    ExperimentGroups,
    when_arm,
    arm_column_names,
)
from feedgauge.operators.cohorts import ADS
from feedgauge.operators.joins import union_by_name
from feedgauge.operators.sampling import random_bits
from feedgauge.operators.two_sample import welch_test
from feedgauge.operators.uplift import fit_r_learner, individual_effect_share
from feedgauge.plans.experiments.ctr import read_group_members
from feedgauge.sources.storage import materialize
from feedgauge.sources.tables import FEED

TRAINING = "training"
HOLDOUT = "holdout"
HOLDOUT_SHARE = 0.25

_PLAUSIBLE_AGES = (10, 100)
_HISTORY_ALPHA = 10


def treatment_uplift_model(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the treatment effect on each user's CTR and recommend whether to treat them.

    ``profile_uplift`` is predicted from user attributes and pre-period activity. It stays near the
    average effect unless these features explain more than chance would. ``uplift`` adds a treated
    user's individual response, weighted higher with more views, and determines ``recommended``.

    All users seen up to the end of ``period`` are scored. Those with views in exactly one arm have
    an ``arm``, an ``observed_ctr`` and a ``role``: training, or holdout for :func:`uplift_validation`.
    """
    users = _score_users_by_profile(spark, data_dir, period, groups, seed)
    uplift = F.coalesce(when_arm(TEST, _uplift_if_treated(users)), "profile_uplift")
    return users.select(
        "user_id",
        "arm",
        "role",
        "observed_ctr",
        "baseline_ctr",
        "profile_uplift",
        uplift.alias("uplift"),
    ).withColumn("recommended", F.col("uplift") > 0)


def uplift_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
    seed: int = SEED,
) -> DataFrame:
    """Compare predicted and observed uplift out of sample, split by whether the prediction is positive.

    The ``held_out_users`` check evaluates ``profile_uplift`` on the holdout set. The ``later_days``
    check evaluates the recommendations: the model is fitted on the first half of ``period``, and the
    arms are compared on CTR minus baseline over the remaining days. Control users are segmented as if
    they had been treated, as a placebo that measures the selection effect alone.
    """
    if period.days < 2:
        raise ValueError("the period needs days to fit on and days to check on")
    users = _score_users_by_profile(spark, data_dir, period, groups, seed)
    holdout_results = _compare_arms(
        users.filter(F.col("role") == HOLDOUT),
        F.col("profile_uplift"),
        F.col("observed_ctr"),
    )

    validation_period = Period.ending(period.last, period.days // 2)
    first_half_scores = _score_users_by_profile(
        spark,
        data_dir,
        Period.before(validation_period.first, period.days - validation_period.days),
        groups,
        seed,
    )
    outcomes = read_group_members(spark, data_dir, validation_period, groups).select(
        "user_id", "arm", "ctr"
    )
    scored_outcomes = first_half_scores.join(outcomes, ["user_id", "arm"])
    out_of_time_results = _compare_arms(
        scored_outcomes,
        _uplift_if_treated(first_half_scores),
        F.col("ctr") - F.col("baseline_ctr"),
    )

    checks = {"held_out_users": holdout_results, "later_days": out_of_time_results}
    return union_by_name(
        *[
            result.select(F.lit(name).alias("check"), "*")
            for name, result in checks.items()
        ]
    )


def _compare_arms(
    users: DataFrame, predicted_uplift: Column, outcome: Column
) -> DataFrame:
    predictions = users.select(
        "arm",
        predicted_uplift.alias("uplift"),
        (predicted_uplift > 0).alias("promising"),
        outcome.alias("value"),
    )
    tests = welch_test(
        predictions,
        "value",
        ["promising"],
        F.avg(when_arm(TEST, "uplift")).alias("predicted_uplift"),
    )
    observed_uplift = (F.col("mean_test") - F.col("mean_control")).alias(
        "observed_uplift"
    )
    return tests.select(
        "promising",
        *arm_column_names("n"),
        "predicted_uplift",
        observed_uplift,
        "p_value",
    )


def _uplift_if_treated(users: DataFrame) -> Column:
    """Return ``profile_uplift`` plus the individual effect estimated from observed CTR, assuming treatment."""
    ctr_change = F.col("observed_ctr") - F.col("baseline_ctr")
    residual = ctr_change - F.zeroifnull(when_arm(TEST, "profile_uplift"))
    # Sampling noise comes from both the observed CTR and the pre-period CTR used for the baseline.
    noise = F.try_divide(F.lit(1), "observed_views") + 1 / (
        F.col("views") + _HISTORY_ALPHA
    )
    individual_weight = individual_effect_share(
        users.filter(F.col("role") == TRAINING), residual, noise
    )
    return F.col("profile_uplift") + individual_weight * (
        ctr_change - F.col("profile_uplift")
    )


def _score_users_by_profile(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    groups: ExperimentGroups,
    seed: int,
) -> DataFrame:
    users = materialize(
        _users(
            FEED.read(spark, data_dir, Period(last=period.last)), period, groups, seed
        )
    )
    training = users.filter(F.col("role") == TRAINING)
    prior, mean_age = training.agg(
        F.zeroifnull(global_ctr()), F.zeroifnull(F.avg("age"))
    ).first()
    baseline, uplift = fit_r_learner(
        training, _build_features(prior, mean_age), F.col("observed_ctr")
    )
    return users.withColumns({"baseline_ctr": baseline, "profile_uplift": uplift})


def _users(
    feed: DataFrame, period: Period, groups: ExperimentGroups, seed: int
) -> DataFrame:
    """Aggregate each user's outcome, pre-period ``views`` and ``likes``, and averaged attributes."""
    is_exposed = period.holds_time() & groups.holds()
    seen_in_arm = {
        arm: F.count_if(is_exposed & (groups.arm() == arm)) > 0 for arm in ARMS
    }
    observed_ctr = F.when(
        seen_in_arm[CONTROL] != seen_in_arm[TEST], ctr_from_actions(is_exposed)
    )
    is_holdout = random_bits(seed, HOLDOUT, "user_id") < int(HOLDOUT_SHARE * 2**63)
    return (
        feed.filter(has_user())
        .groupBy("user_id")
        .agg(
            F.when(
                observed_ctr.isNotNull(),
                F.when(seen_in_arm[TEST], TEST).otherwise(CONTROL),
            ).alias("arm"),
            observed_ctr.alias("observed_ctr"),
            F.count_if(is_exposed & is_view()).alias("observed_views"),
            *count_views_and_likes(~period.holds_time()),
            F.avg(F.when(F.col("age").between(*_PLAUSIBLE_AGES), F.col("age"))).alias(
                "age"
            ),
            _encode_signed_indicator(F.col("gender") == 1).alias("gender"),
            _encode_signed_indicator(F.col("os") == "iOS").alias("ios"),
            _encode_signed_indicator(F.col("source") == ADS).alias("ads"),
        )
        .withColumn(
            "role",
            F.when(
                F.col("arm").isNotNull(),
                F.when(is_holdout, HOLDOUT).otherwise(TRAINING),
            ),
        )
    )


def _encode_signed_indicator(condition: Column) -> Column:
    """Average ``condition`` encoded as 1 (true) or -1 (false), returning 0 if it is always null."""
    return F.zeroifnull(F.avg(condition.cast("int") * 2 - 1))


def _build_features(prior: float, mean_age: float) -> list[Column]:
    """Build pre-period activity and attribute features, imputing missing CTR with the prior and age with the mean."""
    activity_features = [
        smoothed_ctr(prior, _HISTORY_ALPHA),
        F.log1p("views"),
        F.signum("views"),
    ]
    return [
        *activity_features,
        F.coalesce("age", F.lit(mean_age)),
        F.col("gender"),
        F.col("ios"),
        F.col("ads"),
    ]

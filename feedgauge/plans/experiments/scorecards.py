"""Compute results for all experiments in the ``experiments`` table in one batch.

The feed is read once and aggregated by user and day before the join with the experiments, so
adding experiments needs no extra scan and does not increase the user shuffle. Experiments without
data still get an output row.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.defaults import SIGNIFICANCE
from feedgauge.functions.calendar import date_sequence
from feedgauge.functions.counters import ctr, has_user, sum_columns
from feedgauge.operators.activity import (
    union_service_actions,
    repartition_by_user,
    aggregate_group_members,
    is_feed_action,
    with_event_date,
)
from feedgauge.operators.arms import (
    ARMS,
    ExperimentRegistry,
    when_arm,
    arm_column_names,
)
from feedgauge.operators.buckets import NUM_BUCKETS, bucket_stats
from feedgauge.operators.joins import lookup_join, union_by_name
from feedgauge.operators.two_sample import (
    mann_whitney_test,
    moments,
    pooled_welch_test,
    delta_method_ratio_test,
    welch_test,
)
from feedgauge.sources.sinks import replace_table
from feedgauge.sources.storage import materialize, resolve_warehouse_dir
from feedgauge.sources.tables import EXPERIMENTS, FEED, MESSAGES

_ID = "experiment_id"


def experiment_scorecard(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish ``experiment_scorecard``: Welch and Mann-Whitney tests on per-user CTR for each experiment."""
    registry = ExperimentRegistry(EXPERIMENTS.read(spark, data_dir))
    users = materialize(
        _read_member_ctr(spark, data_dir, registry).select(_ID, "arm", "ctr")
    )
    t_tests = welch_test(users, "ctr", [_ID]).select(
        _ID, *arm_column_names("n", "mean"), "t_stat", _p_value_as("t_p_value")
    )
    u_tests = mann_whitney_test(users, "ctr", [_ID]).select(
        _ID, "u_stat", _p_value_as("u_p_value")
    )
    scorecard = registry.complete(t_tests.join(u_tests, _ID), arm_column_names("n"))
    return replace_table(
        scorecard, resolve_warehouse_dir(spark, out_dir), "experiment_scorecard"
    )


def experiment_daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on cumulative per-user CTR for each experiment and day.

    A user's cumulative CTR is valid from one active day until their next. Users are aggregated by
    validity interval, and only these aggregates are exploded to one row per day. The p-values are
    not corrected for sequential testing.
    """
    registry = ExperimentRegistry(EXPERIMENTS.read(spark, data_dir))
    user_window = Window.partitionBy(_ID, "arm", "user_id").orderBy("event_date")
    running_totals = {
        name: F.sum(name).over(user_window) for name in ("likes", "views")
    }
    last_day = F.max("since").over(Window.partitionBy(_ID))
    partial_moments = (
        _read_daily_member_counts(spark, data_dir, registry)
        .withColumns(
            {
                **running_totals,
                "until": F.date_sub(F.lead("event_date").over(user_window), 1),
            }
        )
        .groupBy(_ID, "arm", F.col("event_date").alias("since"), "until")
        .agg(*moments(ctr()))
        .withColumn("until", F.coalesce("until", last_day))
        .withColumn("event_date", F.explode(date_sequence("since", "until")))
    )
    had_rows = F.bool_or(F.col("since") == F.col("event_date")).alias("had_rows")
    daily_tests = pooled_welch_test(
        partial_moments, [_ID, "event_date"], had_rows
    ).filter("had_rows")
    return daily_tests.select(
        _ID, "event_date", *arm_column_names("n", "mean"), "t_stat", "p_value"
    )


def experiment_bucket_tests(
    spark: SparkSession, data_dir: str, *, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Test each experiment on user hash buckets: Welch on bucket CTR, Mann-Whitney on bucket CTR and p90 CTR."""
    registry = ExperimentRegistry(EXPERIMENTS.read(spark, data_dir))
    stats = materialize(
        bucket_stats(_read_member_ctr(spark, data_dir, registry), [_ID, "arm"], buckets)
    )
    bucket_counts = [F.col(f"n_{arm}").alias(f"buckets_{arm}") for arm in ARMS]
    t_tests = welch_test(stats, "bucket_ctr", [_ID]).select(
        _ID, *bucket_counts, _p_value_as("welch_p")
    )
    p_value_columns = {"bucket_ctr": "rank_p", "ctr9": "rank_ctr9_p"}
    u_tests = (
        mann_whitney_test(
            stats.unpivot([_ID, "arm"], list(p_value_columns), "metric", "value"),
            "value",
            [_ID, "metric"],
        )
        .groupBy(_ID)
        .agg(
            *[
                F.max(F.when(F.col("metric") == metric, F.col("p_value"))).alias(name)
                for metric, name in p_value_columns.items()
            ]
        )
    )
    return registry.complete(t_tests.join(u_tests, _ID), arm_column_names("buckets"))


def global_ctr_ratio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment's global CTR difference with the delta method, a cheap alternative to the bootstrap."""
    registry = ExperimentRegistry(EXPERIMENTS.read(spark, data_dir))
    tests = delta_method_ratio_test(_read_member_ctr(spark, data_dir, registry), [_ID])
    return registry.complete(
        tests.select(_ID, *arm_column_names("n", "ctr"), "std_error", "z", "p_value"),
        arm_column_names("n"),
    )


def ctr_without_influential_accounts(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Recompute each arm's global CTR without its most influential accounts, removing one more per row.

    Accounts are ranked once by their leave-one-out effect on CTR, with ties broken by ascending user
    ID. An account with all of the arm's views is not ranked. Large differences between an arm's rows
    indicate that a few accounts dominate the result.
    """
    arm_keys = [_ID, "arm"]
    members = materialize(
        _read_member_ctr(
            spark, data_dir, ExperimentRegistry(EXPERIMENTS.read(spark, data_dir))
        ).drop("ctr")
    )
    arm_totals = materialize(
        members.groupBy(*arm_keys).agg(
            F.sum("likes").alias("all_likes"), F.sum("views").alias("all_views")
        )
    )
    # Cast to decimal because the product of two counts can overflow a bigint.
    likes, views = (F.col(name).cast("decimal(18)") for name in ("likes", "views"))
    influence_numerator = F.abs(
        likes * F.col("all_views") - views * F.col("all_likes")
    ).cast("double")
    rank_window = Window.partitionBy(*arm_keys).orderBy(
        (influence_numerator / (F.col("all_views") - F.col("views"))).desc(), "user_id"
    )
    top_accounts = (
        lookup_join(members, arm_totals, arm_keys, arm_totals.count())
        .filter(F.col("views") < F.col("all_views"))
        .withColumn("removed", F.row_number().over(rank_window))
        .filter(F.col("removed") <= places)
    )
    cumulative_window = Window.partitionBy(*arm_keys).orderBy("removed")
    remaining_counts = [
        (
            F.col(f"all_{name}") - F.zeroifnull(F.sum(name).over(cumulative_window))
        ).alias(name)
        for name in ("likes", "views")
    ]
    removal_steps = union_by_name(
        arm_totals.withColumn("removed", F.lit(0)), top_accounts
    )
    return removal_steps.select(
        *arm_keys, "removed", "user_id", *remaining_counts
    ).withColumn("global_ctr", ctr())


def experiment_sensitivity(
    spark: SparkSession, data_dir: str, *, power: float = 0.8
) -> DataFrame:
    """Compute each experiment's minimum detectable effect (MDE) on mean per-user CTR.

    This helps distinguish a test that found no effect from an underpowered one.
    """
    registry = ExperimentRegistry(EXPERIMENTS.read(spark, data_dir))
    mde_multiplier = NormalDist().inv_cdf(1 - SIGNIFICANCE / 2) + NormalDist().inv_cdf(
        power
    )
    std_error = F.sqrt(
        F.try_divide("var_control", "n_control") + F.try_divide("var_test", "n_test")
    )
    effects = welch_test(
        _read_member_ctr(spark, data_dir, registry), "ctr", [_ID]
    ).select(
        _ID,
        *arm_column_names("n"),
        "mean_control",
        (mde_multiplier * std_error).alias("detectable_change"),
        F.try_divide(mde_multiplier * std_error, "mean_control").alias(
            "detectable_share"
        ),
    )
    return registry.complete(effects, arm_column_names("n"))


def experiment_messenger_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that feed experiments do not harm the messenger, by comparing messages sent per user."""
    registry = ExperimentRegistry(EXPERIMENTS.read(spark, data_dir))
    daily_counts = (
        with_event_date(
            union_service_actions(
                *[
                    table.read(spark, data_dir, registry.period)
                    for table in (FEED, MESSAGES)
                ]
            )
        )
        .filter(has_user())
        .groupBy("event_date", "user_id", "exp_group")
        .agg(F.count_if(~is_feed_action()).alias("messages"))
    )
    messages_by_arm = [
        F.when(
            F.bool_or(F.col("exp_group") == F.col(f"{arm}_group")), F.sum("messages")
        ).alias(arm)
        for arm in ARMS
    ]
    users = (
        registry.by_experiment(repartition_by_user(daily_counts))
        .groupBy(_ID, "user_id")
        .agg(*messages_by_arm)
        .unpivot(_ID, list(ARMS), "arm", "messages")
    )
    sender_counts = [
        F.count_if(when_arm(arm, "messages") > 0).alias(f"senders_{arm}")
        for arm in ARMS
    ]
    tests = welch_test(users, "messages", [_ID], *sender_counts)
    results = tests.select(
        _ID, *arm_column_names("n", "senders", "mean"), "t_stat", "p_value"
    )
    return registry.complete(results, arm_column_names("n", "senders"))


def _read_daily_member_counts(
    spark: SparkSession, data_dir: str, registry: ExperimentRegistry
) -> DataFrame:
    feed = with_event_date(FEED.read(spark, data_dir, registry.period))
    return registry.by_arm(
        repartition_by_user(aggregate_group_members(feed, None, "event_date"))
    )


def _read_member_ctr(
    spark: SparkSession, data_dir: str, registry: ExperimentRegistry
) -> DataFrame:
    counts = (
        _read_daily_member_counts(spark, data_dir, registry)
        .groupBy(_ID, "arm", "user_id")
        .agg(*sum_columns("likes", "views"))
    )
    return counts.withColumn("ctr", ctr())


def _p_value_as(name: str) -> Column:
    return F.col("p_value").alias(name)

"""Validate the assignment of users to experiment groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.defaults import AA_WEEK, AB_WEEK
from feedgauge.functions.calendar import Period, utc_week
from feedgauge.functions.counters import ATTRIBUTE_COLUMNS, has_user
from feedgauge.operators.activity import aggregate_group_members, filter_viewers
from feedgauge.operators.contingency import independence_test, with_uniformity_test
from feedgauge.operators.cube import aggregate_user_segments
from feedgauge.operators.joins import union_by_name
from feedgauge.operators.two_sample import ks_distance, moments, with_welch
from feedgauge.sources.storage import materialize
from feedgauge.sources.tables import FEED


def group_assignments(
    spark: SparkSession, data_dir: str, *, period: Period = AB_WEEK
) -> DataFrame:
    """Return the first event time and row count for each user and group in a period."""
    feed = FEED.read(spark, data_dir, period).filter(_is_assigned())
    return feed.groupBy("user_id", "exp_group").agg(
        F.min("time").alias("first_time"), F.count("*").alias("row_count")
    )


def experiment_split_check(
    spark: SparkSession,
    data_dir: str,
    *,
    aa_period: Period = AA_WEEK,
    ab_period: Period = AB_WEEK,
) -> DataFrame:
    """Count users per group in the A/A and A/B periods and test for sample ratio mismatch against an even split.

    ``period_users`` also includes unassigned users.
    """
    periods = {"aa": aa_period, "ab": ab_period}
    feeds = [
        FEED.read(spark, data_dir, period).withColumn("period", F.lit(name))
        for name, period in periods.items()
    ]
    group_sizes = (
        union_by_name(*feeds)
        .filter(has_user())
        .select("period", "exp_group", "user_id")
        .distinct()
        .groupingSets([["period", "exp_group"], ["period"]], "period", "exp_group")
        .agg(F.count_distinct("user_id").alias("users"))
        # The maximum is the period total, since no group's count can exceed it.
        .withColumn("period_users", F.max("users").over(Window.partitionBy("period")))
        .filter(F.col("exp_group").isNotNull())
    )
    return with_uniformity_test(group_sizes, "users", ["period"])


def split_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who were seen in more than one group, and when the conflict began."""
    assignments = F.sort_array(
        F.collect_list(F.struct("first_time", "exp_group", "row_count"))
    )
    first_assignment = F.get("stays", 0)
    second_assignment = F.get("stays", 1)
    return (
        group_assignments(spark, data_dir, period=Period())
        .groupBy("user_id")
        .agg(assignments.alias("stays"), F.sum("row_count").alias("row_count"))
        .filter(F.array_size("stays") > 1)
        .select(
            "user_id",
            F.array_size("stays").alias("group_count"),
            F.array_join(
                F.sort_array("stays.exp_group").cast("array<string>"), ","
            ).alias("group_list"),
            first_assignment["exp_group"].alias("first_group"),
            second_assignment["first_time"].alias("conflict_time"),
            (F.col("row_count") - first_assignment["row_count"]).alias(
                "rows_elsewhere"
            ),
        )
    )


def split_balance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test weekly covariate balance across groups for gender, age, OS and source."""
    feed = (
        FEED.read(spark, data_dir)
        .filter(_is_assigned())
        .withColumn("week_start", utc_week())
    )
    segment_counts = (
        aggregate_user_segments(feed, ["week_start", "exp_group"], ATTRIBUTE_COLUMNS)
        .drop("views", "likes")
        .dropna()
    )
    return independence_test(
        segment_counts,
        "exp_group",
        "dimension_value",
        "users",
        ["week_start", "dimension"],
    )


def aa_all_group_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly per-user CTR for every pair of groups with Welch's t-test and the KS distance.

    Each group is first aggregated to its moments and CTR value counts to avoid a user-level self-join.
    """
    group_keys = ["week_start", "exp_group"]
    pair_keys = ["week_start", "group_a", "group_b"]
    feed = FEED.read(spark, data_dir).withColumn("week_start", utc_week())
    users = materialize(
        filter_viewers(aggregate_group_members(feed, None, "week_start")).select(
            *group_keys, "ctr"
        )
    )

    group_stats = users.groupBy(*group_keys).agg(*moments("ctr"))
    stats_a = group_stats.toDF("week_start", "group_a", "n_a", "mean_a", "var_a")
    stats_b = group_stats.toDF("week_start", "group_b", "n_b", "mean_b", "var_b")
    pairs = materialize(
        stats_a.join(stats_b, "week_start").filter(F.col("group_a") < F.col("group_b"))
    )

    def get_user_count(group_column: str) -> Column:
        return F.when(
            F.col("exp_group") == F.col(group_column), F.col("count")
        ).otherwise(0)

    exploded_pairs = pairs.select(
        *pair_keys, F.explode(F.array("group_a", "group_b")).alias("exp_group")
    )
    value_counts = (
        users.groupBy(*group_keys, "ctr").count().join(exploded_pairs, group_keys)
    )
    counts_by_arm = value_counts.select(
        *pair_keys,
        "ctr",
        get_user_count("group_a").alias("control"),
        get_user_count("group_b").alias("test"),
    )
    return (
        with_welch(pairs, "a", "b")
        .join(ks_distance(materialize(counts_by_arm), "ctr", pair_keys), pair_keys)
        .select(
            *pair_keys,
            "n_a",
            "n_b",
            "mean_a",
            "mean_b",
            "t_stat",
            "p_value",
            "ks_distance",
        )
    )


def _is_assigned() -> Column:
    return has_user() & F.col("exp_group").isNotNull()

"""Per-user CTR and its distribution within experiment groups.

A user who appears in two groups is counted in each, using that group's rows. Users with no views
have a null CTR and are excluded from means, quantiles and histograms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.defaults import AB_GROUPS, AB_WEEK
from feedgauge.functions.calendar import Period
from feedgauge.functions.counters import global_ctr, sum_columns
from feedgauge.operators.activity import (
    aggregate_group_members,
    filter_viewers,
    with_event_date,
)
from feedgauge.operators.arms import ExperimentGroups
from feedgauge.operators.buckets import NUM_BUCKETS, bucket_stats
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.quantiles import (
    count_values,
    element_quantile,
    histograms,
    rank_values,
)
from feedgauge.operators.two_sample import sample_variance
from feedgauge.sources.storage import materialize
from feedgauge.sources.tables import FEED

EXACT_PERCENTILES = (10, 25, 50, 75, 90, 99)
TRACKED_PERCENTILES = (25, 50, 75, 90)

# Accuracy for percentile_approx: the relative rank error is at most 1 / 1,000.
_RANK_ACCURACY = 1_000


def read_group_members(
    spark: SparkSession, data_dir: str, period: Period, groups: ExperimentGroups | None
) -> DataFrame:
    """Return per-user views, likes and CTR in ``period`` for the two ``groups``, or all groups if ``None``."""
    return aggregate_group_members(FEED.read(spark, data_dir, period), groups)


def summarise_group_ctr(members_df: DataFrame) -> DataFrame:
    """Aggregate ``members_df`` to one row per ``exp_group``, with the schema of :func:`group_ctr_summary`."""
    return members_df.groupBy("exp_group").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("views") == 0).alias("users_without_views"),
        *sum_columns("likes", "views"),
        global_ctr().alias("global_ctr"),
        F.avg("ctr").alias("mean_ctr"),
        sample_variance("ctr").alias("var_ctr"),
    )


def user_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
) -> DataFrame:
    """Compute per-user likes, views and CTR for the two groups, the input to every significance test."""
    return read_group_members(spark, data_dir, period, groups).select(
        "exp_group", "user_id", "likes", "views", "ctr"
    )


def group_ctr_summary(
    spark: SparkSession, data_dir: str, *, period: Period = AB_WEEK
) -> DataFrame:
    """Compute each group's global CTR and the mean and variance of its per-user CTR."""
    return summarise_group_ctr(read_group_members(spark, data_dir, period, None))


def ctr_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
) -> DataFrame:
    """Compute per-user CTR histograms for both groups using shared, automatically sized bins."""
    histogram_df = histograms(
        read_group_members(spark, data_dir, period, groups), ["ctr"], ["exp_group"]
    )
    return histogram_df.drop("metric").withColumnRenamed("n", "users")


def ctr_quantiles_exact(
    spark: SparkSession, data_dir: str, *, period: Period = AB_WEEK
) -> DataFrame:
    """Compute exact percentiles of per-user CTR for each group, without interpolation."""
    value_counts_df = count_values(
        filter_viewers(read_group_members(spark, data_dir, period, None)),
        "ctr",
        ["exp_group"],
    )
    return (
        rank_values(value_counts_df, "ctr", ["exp_group"])
        .withColumn("percentile", F.explode(F.lit(list(EXACT_PERCENTILES))))
        .groupBy("exp_group", "percentile")
        .agg(
            F.sum("n").alias("users"),
            element_quantile("ctr", F.col("percentile")).alias("ctr"),
        )
    )


def ctr_quantiles_approx(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Compute approximate percentiles of per-user CTR by day and group."""
    viewers_df = filter_viewers(
        aggregate_group_members(
            with_event_date(FEED.read(spark, data_dir, period)), None, "event_date"
        )
    )
    percentiles = F.percentile_approx(
        "ctr", [percent / 100 for percent in TRACKED_PERCENTILES], _RANK_ACCURACY
    )
    return viewers_df.groupBy("event_date", "exp_group").agg(
        F.count("*").alias("users"),
        *[
            percentiles[i].alias(f"p{percent}")
            for i, percent in enumerate(TRACKED_PERCENTILES)
        ],
    )


def hash_bucket_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Hash each group's users into buckets and compute each bucket's CTR and 0.9 quantile of per-user CTR."""
    return bucket_stats(
        read_group_members(spark, data_dir, period, groups), ["exp_group"], buckets
    )


def influential_accounts(
    spark: SparkSession, data_dir: str, *, period: Period = AB_WEEK, places: int = 3
) -> DataFrame:
    """Return the accounts with the most influence on each group's global CTR, with the leave-one-out CTR.

    Global and bucket CTR weight users by their views, so a single bot can change a test's outcome.
    """
    members_df = materialize(read_group_members(spark, data_dir, period, None))
    group_totals_df = members_df.groupBy("exp_group").agg(
        F.sum("likes").alias("all_likes"),
        F.sum("views").alias("all_views"),
        global_ctr().alias("global_ctr"),
    )
    leave_one_out_ctr = F.try_divide(
        F.col("all_likes") - F.col("likes"), F.col("all_views") - F.col("views")
    )
    rank_window = Window.partitionBy("exp_group").orderBy(
        F.abs("shift").desc(), "user_id"
    )
    return (
        lookup_join(members_df, group_totals_df, ["exp_group"])
        .withColumns(
            {
                "ctr_without": leave_one_out_ctr,
                "shift": F.col("global_ctr") - leave_one_out_ctr,
            }
        )
        .dropna(subset="shift")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .withColumn("view_share", F.col("views") / F.col("all_views"))
        .select(
            "exp_group",
            "place",
            "user_id",
            "ctr",
            "view_share",
            "global_ctr",
            "ctr_without",
            "shift",
        )
    )

"""End-to-end A/B and A/A test analyses.

Each analysis reads the feed once, aggregates it by user and group, and derives all its tables from that.
Tables are written to a directory named after the period and groups; a rerun overwrites them.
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
from feedgauge.functions.generators import explode_rows
from feedgauge.operators.activity import (
    count_users_by_likes_and_views,
    aggregate_user_metrics,
    filter_viewers,
)
from feedgauge.operators.arms import ARMS, ExperimentGroups, when_arm, arm_column_names
from feedgauge.operators.bootstrap import ctr_differences, bootstrap_ctr
from feedgauge.operators.buckets import bucket_stats
from feedgauge.operators.joins import complete, union_by_name
from feedgauge.operators.quantiles import histograms, histograms_by_key
from feedgauge.operators.sampling import sample_with_replacement
from feedgauge.operators.smoothing import CONTROL_ALPHA, TEST_ALPHA, with_smoothed_ctr
from feedgauge.operators.two_sample import mann_whitney_test, welch_test
from feedgauge.plans.experiments.ctr import read_group_members, summarise_group_ctr
from feedgauge.session import run_concurrently
from feedgauge.sources.sinks import replace_table
from feedgauge.sources.storage import join, materialize, resolve_warehouse_dir
from feedgauge.sources.tables import FEED

WELCH_METRICS = ("ctr", "smoothed", "bucket_ctr")
RANK_METRICS = ("ctr", "bucket_ctr", "ctr9")


def ab_test_run(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
    control_alpha: int = CONTROL_ALPHA,
    test_alpha: int = TEST_ALPHA,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare control and test on raw, smoothed and bucketed CTR, and compute bootstrap results.

    Returns the ``tests`` table. Also writes ``audience``, ``groups``, ``histograms``,
    ``resampled_test``, ``draw_histograms``, ``replicates`` and ``differences`` under ``ab_test``.
    """
    run_dir = _run_output_dir(spark, out_dir, "ab_test", period, groups)
    all_users, members = _read_user_counts(spark, data_dir, period, groups)

    def write_test_results() -> DataFrame:
        smoothed = with_smoothed_ctr(
            members, control_alpha, test_alpha
        ).withColumnRenamed("smoothed_ctr", "smoothed")
        observations = union_by_name(
            smoothed, materialize(bucket_stats(members, ["exp_group", "arm"]))
        )
        saved_results, _ = run_concurrently(
            spark,
            lambda: replace_table(
                _run_significance_tests(observations, groups), run_dir, "tests"
            ),
            lambda: replace_table(
                histograms(observations, [*RANK_METRICS, "smoothed"], ["exp_group"]),
                run_dir,
                "histograms",
            ),
        )
        return saved_results

    def write_sample_results() -> None:
        draws = materialize(_sample_ctr(members, seed))
        run_concurrently(
            spark,
            lambda: replace_table(
                welch_test(draws, "drawn_ctr"), run_dir, "resampled_test"
            ),
            lambda: _write_sample_histograms(draws, run_dir),
        )

    def write_bootstrap_results() -> None:
        replicates = replace_table(_bootstrap_ctr(members, seed), run_dir, "replicates")
        replace_table(ctr_differences(replicates, groups), run_dir, "differences")

    test_results, *_ = run_concurrently(
        spark,
        write_test_results,
        lambda: replace_table(_count_group_users(all_users), run_dir, "audience"),
        lambda: replace_table(summarise_group_ctr(members), run_dir, "groups"),
        write_sample_results,
        write_bootstrap_results,
    )
    return test_results


def ab_test_charts(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: ExperimentGroups = AB_GROUPS,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Build per-group histograms of samples, bootstrap replicates and buckets for the A/B test charts.

    Returns ``draw_histograms`` (the 10,000 sampled CTR values). Also writes ``replicate_histograms``
    (bootstrapped global CTR) and ``bucket_histograms`` (each hash bucket's CTR and 0.9 quantile of
    per-user CTR) under ``ab_test``.
    """
    run_dir = _run_output_dir(spark, out_dir, "ab_test", period, groups)
    members = materialize(read_group_members(spark, data_dir, period, groups))
    buckets = bucket_stats(members, ["exp_group"]).unpivot(
        "exp_group", ["bucket_ctr", "ctr9"], "metric", "value"
    )
    replicates = _bootstrap_ctr(members, seed)
    sample_histograms, *_ = run_concurrently(
        spark,
        lambda: _write_sample_histograms(_sample_ctr(members, seed), run_dir),
        lambda: replace_table(
            histograms_by_key(replicates, "ctr", ["exp_group"]),
            run_dir,
            "replicate_histograms",
        ),
        lambda: replace_table(
            histograms_by_key(buckets, "value", ["metric", "exp_group"]),
            run_dir,
            "bucket_histograms",
        ),
    )
    return sample_histograms


def aa_test_run(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    groups: ExperimentGroups = AA_GROUPS,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Check that two untreated groups do not differ, using Welch's t-test on resampled per-user CTR.

    Returns the ``verdict`` table. Also writes ``audience`` and ``histograms`` under ``aa_test``.

    The test treats every draw as an independent user, which inflates the false positive rate for groups
    that are not much larger than the sample. ``aa_false_positive_rate`` does not have this limitation.
    """
    run_dir = _run_output_dir(spark, out_dir, "aa_test", period, groups)
    all_users, members = _read_user_counts(spark, data_dir, period, groups)
    observations = union_by_name(members, materialize(_sample_ctr(members, seed)))

    user_counts = [
        F.count(when_arm(arm, "ctr")).alias(f"users_{group}")
        for arm, group in zip(ARMS, groups)
    ]
    means = [
        F.avg(when_arm(arm, "ctr")).alias(f"mean_{group}")
        for arm, group in zip(ARMS, groups)
    ]
    test_result = welch_test(
        observations, "drawn_ctr", [], *user_counts, *means
    ).select(
        *[
            f"{statistic}_{group}"
            for statistic in ("users", "mean")
            for group in groups
        ],
        *groups.numbered("mean", "var", pattern="draw_{stem}_{group}"),
        "t_stat",
        "p_value",
        (F.col("p_value") > SIGNIFICANCE).alias("passed"),
    )
    saved_result, *_ = run_concurrently(
        spark,
        lambda: replace_table(test_result, run_dir, "verdict"),
        lambda: replace_table(_count_group_users(all_users), run_dir, "audience"),
        lambda: replace_table(
            histograms(observations, ["ctr", "drawn_ctr"], ["exp_group"]),
            run_dir,
            "histograms",
        ),
    )
    return saved_result


def _run_output_dir(
    spark: SparkSession,
    out_dir: str | None,
    kind: str,
    period: Period,
    groups: ExperimentGroups,
) -> str:
    return join(
        resolve_warehouse_dir(spark, out_dir),
        kind,
        f"{period.first}_{period.last}_groups_{groups.control}_{groups.test}",
    )


def _read_user_counts(
    spark: SparkSession, data_dir: str, period: Period, groups: ExperimentGroups
) -> tuple[DataFrame, DataFrame]:
    """Return per-user counts for all users, including unassigned ones, and for the two groups' members."""
    all_users = materialize(
        aggregate_user_metrics(FEED.read(spark, data_dir, period), "exp_group")
    )
    return all_users, all_users.filter(groups.holds()).withColumn("arm", groups.arm())


def _count_group_users(all_users: DataFrame) -> DataFrame:
    """Count users per group and add the distinct user count for the whole period."""
    group_sizes = all_users.groupBy("exp_group").agg(F.count("*").alias("users"))
    return group_sizes.withColumn(
        "period_users", all_users.agg(F.count_distinct("user_id")).scalar()
    )


def _sample_ctr(members: DataFrame, seed: int) -> DataFrame:
    draws = sample_with_replacement(
        filter_viewers(members), ["exp_group"], SAMPLE_SIZE, seed
    )
    return draws.select("exp_group", "arm", F.col("ctr").alias("drawn_ctr"))


def _write_sample_histograms(draws: DataFrame, run_dir: str) -> DataFrame:
    bins = histograms_by_key(draws, "drawn_ctr", ["exp_group"])
    return replace_table(
        bins.withColumnRenamed("n", "draws"), run_dir, "draw_histograms"
    )


def _bootstrap_ctr(members: DataFrame, seed: int) -> DataFrame:
    return bootstrap_ctr(
        count_users_by_likes_and_views(members, "exp_group"), REPLICATES, seed
    )


def _run_significance_tests(
    observations: DataFrame, groups: ExperimentGroups
) -> DataFrame:
    """Run Welch and Mann-Whitney tests on user and bucket ``observations``, which have one column per metric."""
    test_specs = [
        ("welch", WELCH_METRICS, welch_test, "t_stat"),
        ("mann_whitney", RANK_METRICS, mann_whitney_test, "u_stat"),
    ]
    results = [
        test_fn(
            observations.unpivot("arm", list(metrics), "metric", "value"),
            "value",
            ["metric"],
        ).select(
            "metric",
            F.lit(name).alias("test"),
            *arm_column_names("n"),
            F.col(statistic).alias("statistic"),
            "p_value",
        )
        for name, metrics, test_fn, statistic in test_specs
    ]
    expected_keys = explode_rows(
        ["metric", "test"],
        [(metric, name) for name, metrics, *_ in test_specs for metric in metrics],
    )
    test_results = complete(
        union_by_name(*results), expected_keys, arm_column_names("n")
    )
    return test_results.select(
        "metric", "test", *groups.numbered("n"), "statistic", "p_value"
    )

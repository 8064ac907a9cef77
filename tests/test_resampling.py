"""Test sample sizes and distributions, and compare bootstraps with a reference using per-user Poisson weights."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.defaults import (
    AA_GROUPS,
    AA_WEEK,
    AB_GROUPS,
    AB_WEEK,
    REPLICATES,
    SAMPLE_SIZE,
)
from feedgauge.operators import sampling
from feedgauge.plans.experiments import resampling
from feedgauge.plans.experiments.runs import aa_test_run
from tests import formulas
from tests.compare import (
    assert_results_equal,
    to_pandas,
    to_sorted_rows,
    read_output_as_pandas,
)
from tests.tables import load, make_feed_rows, write

RANDOM_JOBS = [
    resampling.ctr_sample_with_replacement,
    resampling.ctr_sample_without_replacement,
    resampling.aa_false_positive_rate,
    resampling.poisson_bootstrap_replicates,
    resampling.ctr_quantile_bootstrap,
    aa_test_run,
]


def assert_mean_is_plausible(sample, population):
    assert abs(np.mean(sample) - np.mean(population)) <= 5 * np.std(
        population
    ) / math.sqrt(len(sample))


def assert_interval_is_plausible(low, high, replicates):
    bounds = np.quantile(replicates, [0.01, 0.05, 0.95, 0.99], method="inverted_cdf")
    assert bounds[0] <= low <= bounds[1]
    assert bounds[2] <= high <= bounds[3]


def make_users(spark, num_users):
    return spark.range(num_users).select(
        F.lit(1).alias("exp_group"), F.col("id").alias("user_id")
    )


def test_sample_with_replacement_draws_from_group_population(spark, data_dir):
    samples = to_pandas(resampling.ctr_sample_with_replacement(spark, data_dir))
    users = formulas.viewers_by_group(data_dir, AB_WEEK)
    assert set(samples.exp_group) == set(AB_GROUPS)
    for group, sample in samples.groupby("exp_group"):
        assert sorted(sample.draw) == list(range(1, SAMPLE_SIZE + 1))
        assert list(sample.ctr) == list(users[group].ctr[sample.user_id])
        assert_mean_is_plausible(sample.ctr, users[group].ctr)


def test_draws_from_large_group_are_uniform_and_independent(spark):
    num_users = 30_000
    sampled_ids = to_pandas(
        sampling.sample_with_replacement(
            make_users(spark, num_users), ["exp_group"], SAMPLE_SIZE, seed=3
        )
    ).user_id
    assert sampled_ids.nunique() == pytest.approx(
        num_users * (1 - (1 - 1 / num_users) ** SAMPLE_SIZE), rel=0.02
    )
    assert np.bincount(sampled_ids * 10 // num_users) == pytest.approx(
        SAMPLE_SIZE / 10, rel=0.15
    )


def test_resampled_welch_test_matches_reference(spark, data_dir):
    samples = to_pandas(
        resampling.ctr_sample_with_replacement(spark, data_dir, draws=300)
    )
    control, test = (samples.ctr[samples.exp_group == group] for group in AB_GROUPS)
    (result,) = to_sorted_rows(
        resampling.ctr_resampled_welch_test(spark, data_dir, draws=300)
    )
    assert result == pytest.approx(
        (300, 300, control.mean(), test.mean(), *formulas.welch(control, test))
    )


@pytest.mark.parametrize("most", [5, SAMPLE_SIZE])
def test_sample_without_replacement_selects_half_of_each_group_up_to_limit(
    spark, data_dir, most
):
    samples = to_pandas(
        resampling.ctr_sample_without_replacement(spark, data_dir, most=most)
    )
    users = formulas.viewers_by_group(data_dir, AA_WEEK)
    assert set(samples.exp_group) == set(AA_GROUPS)
    for group, sample in samples.groupby("exp_group"):
        assert (
            len(sample)
            == sample.user_id.nunique()
            == min(math.ceil(len(users[group]) / 2), most)
        )
        metric_columns = ["likes", "views", "ctr"]
        assert (
            sample[metric_columns].to_numpy()
            == users[group].loc[sample.user_id, metric_columns].to_numpy()
        ).all()
        assert_mean_is_plausible(sample.ctr, users[group].ctr)


def test_half_samples_are_uniform_over_subsets(spark):
    samples = to_pandas(
        sampling.sample_half_per_trial(
            make_users(spark, 5), ["exp_group"], most=100, trials=5_000, seed=1
        )
    )
    subset_counts = samples.groupby("trial").user_id.agg(frozenset).value_counts()
    assert set(map(len, subset_counts.index)) == {3}
    assert list(subset_counts) == pytest.approx([500] * math.comb(5, 3), rel=0.2)


def test_false_positive_rate_matches_simulation(spark, data_dir):
    trials = to_pandas(resampling.aa_false_positive_rate(spark, data_dir))
    users = formulas.viewers_by_group(data_dir, AA_WEEK)
    sample_sizes = {group: math.ceil(len(users[group]) / 2) for group in AA_GROUPS}
    assert sorted(trials.trial) == list(range(1, 1_001))
    for group, size in sample_sizes.items():
        assert set(trials[f"n{group}"]) == {size}
        means = trials[f"mean{group}"]
        assert means.mean() == pytest.approx(
            users[group].ctr.mean(), abs=5 * means.sem()
        )

    rng = np.random.default_rng(0)
    samples = [
        [
            rng.permutation(users[group].ctr)[:size]
            for group, size in sample_sizes.items()
        ]
        for _ in range(500)
    ]
    simulated_p_values = np.array([formulas.welch(*pair)[2] for pair in samples])
    assert set(trials.false_positive_rate) == {(trials.p_value < 0.05).mean()}
    for alpha, tolerance in [(0.05, 0.04), (0.5, 0.1)]:
        assert (trials.p_value < alpha).mean() == pytest.approx(
            (simulated_p_values < alpha).mean(), abs=tolerance
        )


def test_replicate_moments_match_poisson_weights(spark, data_dir):
    replicates = to_pandas(resampling.poisson_bootstrap_replicates(spark, data_dir))
    members = formulas.members_by_group(data_dir, AB_WEEK)
    assert set(replicates.exp_group) == set(AB_GROUPS)
    for group, group_replicates in replicates.groupby("exp_group"):
        users = members[group]
        assert sorted(group_replicates.replicate) == list(range(REPLICATES))
        assert list(group_replicates.ctr) == list(
            group_replicates.likes / group_replicates.views
        )
        for coefficients in (
            [1, 0],
            [0, 1],
            [1, -users.likes.sum() / users.views.sum()],
        ):
            user_values, replicate_sums = (
                df[["likes", "views"]].to_numpy() @ coefficients
                for df in (users, group_replicates)
            )
            variance = (user_values**2).sum()
            assert replicate_sums.mean() == pytest.approx(
                user_values.sum(), abs=5 * math.sqrt(variance / REPLICATES)
            )
            assert replicate_sums.var() == pytest.approx(variance, rel=0.2)


def test_difference_interval_matches_per_user_bootstrap(spark, data_dir, out_dir):
    result = resampling.poisson_bootstrap_difference(
        spark, data_dir, out_dir=out_dir
    ).first()
    members = formulas.members_by_group(data_dir, AB_WEEK)

    def weighted_ctr(group, weights):
        return (weights @ members[group].likes.to_numpy()) / (
            weights @ members[group].views.to_numpy()
        )

    observed = [
        weighted_ctr(group, np.ones(len(members[group]))) for group in AB_GROUPS
    ]
    control, test = (
        weighted_ctr(group, formulas.poisson_weights(members[group], 20_000, group))
        for group in AB_GROUPS
    )
    assert result.observed_diff == pytest.approx(observed[0] - observed[1])
    assert result.share_positive == pytest.approx((control > test).mean(), abs=0.05)
    assert_interval_is_plausible(result.ci_low, result.ci_high, control - test)

    assert (
        len(read_output_as_pandas(spark, out_dir, "bootstrap_differences"))
        == result.replicates
        == REPLICATES
    )
    histogram_totals = (
        read_output_as_pandas(spark, out_dir, "bootstrap_histogram")
        .groupby("metric")
        .n.sum()
    )
    assert dict(histogram_totals) == dict.fromkeys(
        ["ctr_control", "ctr_test", "difference"], REPLICATES
    )


def test_quantile_interval_matches_per_user_bootstrap(spark, data_dir):
    def p90(sorted_values):
        return sorted_values[9 * len(sorted_values) // 10]

    intervals = resampling.ctr_quantile_bootstrap(spark, data_dir).collect()
    assert {row.exp_group for row in intervals} == set(AB_GROUPS)
    for row in intervals:
        ctrs = np.sort(formulas.viewers_by_group(data_dir, AB_WEEK)[row.exp_group].ctr)
        replicates = [
            p90(ctrs.repeat(weights))
            for weights in formulas.poisson_weights(ctrs, 20_000, seed=0)
        ]
        assert (row.users, row.ctr9) == (len(ctrs), p90(ctrs))
        assert_interval_is_plausible(row.ci_low, row.ci_high, replicates)


def test_resampling_handles_single_user_and_zero_view_groups(spark, make_data):
    data_dir = make_data(
        feed_actions=make_feed_rows(1, "06-14 10:00", 4, 1)
        + make_feed_rows(2, "06-14 10:00", 0, 3, exp_group=2)
    )
    assert to_sorted_rows(resampling.ctr_quantile_bootstrap(spark, data_dir)) == [
        (1, 1, 0.25, 0.25, 0.25)
    ]
    assert to_sorted_rows(resampling.poisson_bootstrap_difference(spark, data_dir)) == [
        (None, 0, None, None, None)
    ]
    sample_df = resampling.ctr_sample_with_replacement(spark, data_dir, draws=2)
    assert to_sorted_rows(sample_df) == [(1, 1, 1, 0.25), (1, 2, 1, 0.25)]
    replicates = to_pandas(resampling.poisson_bootstrap_replicates(spark, data_dir))
    null_rates = replicates.ctr.isna().groupby(replicates.exp_group).mean()
    assert dict(null_rates) == {1: pytest.approx(1 / math.e, abs=0.05), 2: 1}


def test_empty_input_returns_null_statistics(spark, empty_dir):
    trials_df = resampling.aa_false_positive_rate(spark, empty_dir, trials=2)
    assert to_sorted_rows(trials_df) == [
        (trial, 0, 0, None, None, None, 0.0) for trial in (1, 2)
    ]
    assert to_sorted_rows(aa_test_run(spark, empty_dir)) == [(0, 0, *[None] * 9)]


@pytest.fixture(scope="module")
def reordered_dir(awkward_dir, tmp_path_factory):
    """Return a directory with the edge-case feed rows randomly reordered and split across five files."""
    rows = load(awkward_dir, "feed_actions")
    tmp_dir = tmp_path_factory.mktemp("reordered")
    random.Random(0).shuffle(rows)
    for part in range(5):
        write(tmp_dir, feed_actions=rows[part::5])
    return str(tmp_dir)


@pytest.mark.parametrize("job", RANDOM_JOBS)
def test_samples_do_not_depend_on_row_order_or_partitioning(
    spark, awkward_dir, reordered_dir, configure, job
):
    expected = job(spark, awkward_dir).toArrow()
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_results_equal(job(spark, reordered_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        resampling.ctr_sample_without_replacement,
        resampling.poisson_bootstrap_replicates,
    ],
)
def test_different_seeds_produce_different_samples(spark, awkward_dir, job):
    assert to_sorted_rows(job(spark, awkward_dir, seed=1)) != to_sorted_rows(
        job(spark, awkward_dir, seed=2)
    )

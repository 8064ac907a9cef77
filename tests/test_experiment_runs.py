"""Test that end-to-end A/B and A/A runs write every output table with consistent statistics."""

import math
from datetime import date

import numpy as np
import pytest

from feedgauge.defaults import AA_GROUPS, AA_WEEK, REPLICATES, SAMPLE_SIZE
from feedgauge.functions.calendar import Period
from feedgauge.operators.arms import ExperimentGroups
from feedgauge.plans.experiments.resampling import ctr_sample_with_replacement
from feedgauge.plans.experiments.runs import aa_test_run, ab_test_charts, ab_test_run
from tests import formulas
from tests.compare import to_pandas, to_sorted_rows, read_output_as_pandas
from tests.tables import make_feed_rows


def test_ab_run_supports_custom_period_and_groups(spark, data_dir, out_dir):
    period = Period(date(2022, 6, 8), date(2022, 6, 17))
    groups = ExperimentGroups(control=3, test=1)
    results = to_pandas(
        ab_test_run(spark, data_dir, period=period, groups=groups, out_dir=out_dir)
    )
    members = formulas.members_by_group(data_dir, period)
    control, test = (members[group].ctr.dropna() for group in groups)

    ctr_results = results[results.metric == "ctr"].set_index("test")
    assert tuple(ctr_results.loc["welch", ["n3", "n1"]]) == (len(control), len(test))
    assert ctr_results.statistic["welch"] == pytest.approx(
        formulas.welch(control, test)[0]
    )
    assert ctr_results.statistic["mann_whitney"] == formulas.mann_whitney_u(
        control, test
    )

    def read_table(name):
        return read_output_as_pandas(
            spark, out_dir, f"ab_test/2022-06-08_2022-06-17_groups_3_1/{name}"
        )

    feed = formulas.read_actions(data_dir)
    audience = read_table("audience").dropna().set_index("exp_group")
    assert dict(audience.users) == {
        group: len(users) for group, users in members.items()
    }
    assert set(audience.period_users) == {
        feed.user_id[feed.event_date.between(period.first, period.last)].nunique()
    }
    assert dict(read_table("groups").set_index("exp_group").mean_ctr) == pytest.approx(
        {3: control.mean(), 1: test.mean()}
    )
    assert dict(
        read_table("histograms").groupby(["metric", "exp_group"]).n.sum()["ctr"]
    ) == {3: len(control), 1: len(test)}
    assert tuple(read_table("resampled_test").loc[0, ["n_control", "n_test"]]) == (
        SAMPLE_SIZE,
        SAMPLE_SIZE,
    )
    assert dict(read_table("draw_histograms").groupby("exp_group").draws.sum()) == {
        3: SAMPLE_SIZE,
        1: SAMPLE_SIZE,
    }

    replicate_ctrs = read_table("replicates").pivot(
        index="replicate", columns="exp_group", values="ctr"
    )
    assert len(replicate_ctrs) == REPLICATES
    assert list(read_table("differences").sort_values("replicate").difference) == list(
        replicate_ctrs[3] - replicate_ctrs[1]
    )


def test_aa_result_is_consistent_with_sample_moments(spark, data_dir, out_dir):
    result = aa_test_run(spark, data_dir, out_dir=out_dir).first()
    users = formulas.viewers_by_group(data_dir, AA_WEEK)
    for group in AA_GROUPS:
        ctrs = users[group].ctr
        squared_deviations = (ctrs - ctrs.mean()) ** 2
        assert (result[f"users_{group}"], result[f"mean_{group}"]) == (
            len(ctrs),
            pytest.approx(ctrs.mean()),
        )
        for statistic, terms in (("draw_mean", ctrs), ("draw_var", squared_deviations)):
            tolerance = 5 * terms.std() / math.sqrt(SAMPLE_SIZE)
            assert result[f"{statistic}_{group}"] == pytest.approx(
                terms.mean(), abs=tolerance
            )

    moments = [
        (SAMPLE_SIZE, result[f"draw_mean_{group}"], result[f"draw_var_{group}"])
        for group in AA_GROUPS
    ]
    t_stat, _, p_value = formulas.welch_from_moments(*moments)
    assert (result.t_stat, result.p_value) == pytest.approx((t_stat, p_value), rel=1e-5)
    assert result.passed == (p_value > 0.05)

    bins = read_output_as_pandas(
        spark, out_dir, "aa_test/2022-06-06_2022-06-12_groups_2_3/histograms"
    )
    assert dict(bins.groupby("metric").n.sum()) == {
        "ctr": len(users[2]) + len(users[3]),
        "drawn_ctr": 2 * SAMPLE_SIZE,
    }


def test_aa_result_is_null_for_zero_variance_groups(spark, make_data):
    rows = [
        row
        for user in range(6)
        for row in make_feed_rows(
            user, "06-07 08:00", 10, 1 + user % 2, exp_group=2 + user % 2
        )
    ]
    result = aa_test_run(spark, make_data(feed_actions=rows)).first()
    assert (result.draw_var_2, result.draw_var_3) == (0, 0)
    assert (result.t_stat, result.p_value, result.passed) == (None, None, None)


def test_charts_compute_histogram_bins_per_group(spark, data_dir, out_dir):
    charts = to_pandas(ab_test_charts(spark, data_dir, out_dir=out_dir)).sort_values(
        "bin"
    )
    for group, sample in (
        to_pandas(ctr_sample_with_replacement(spark, data_dir)).groupby("exp_group").ctr
    ):
        bins = charts[charts.exp_group == group]
        edges = [*bins.bin_low, bins.bin_high.iloc[-1]]
        num_bins = min(len(np.histogram_bin_edges(sample, "fd")) - 1, 50)
        assert edges == pytest.approx(
            np.linspace(sample.min(), sample.max(), num_bins + 1)
        )
        assert (
            list(bins.draws) == list(np.histogram(sample, edges)[0])
            and bins.draws.sum() == SAMPLE_SIZE
        )

    run_dir = "ab_test/2022-06-13_2022-06-19_groups_1_2"
    replicate_bins = read_output_as_pandas(
        spark, out_dir, f"{run_dir}/replicate_histograms"
    )
    assert set(replicate_bins.groupby("exp_group").n.sum()) == {REPLICATES}
    assert set(
        read_output_as_pandas(spark, out_dir, f"{run_dir}/bucket_histograms").metric
    ) == {"bucket_ctr", "ctr9"}


def test_charts_use_one_bin_for_constant_and_fifty_for_near_constant_samples(
    spark, make_data
):
    rows = [
        row
        for user in range(20)
        for row in make_feed_rows(user, "06-14 08:00", 2, 1, exp_group=1 + user % 2)
    ]
    rows += make_feed_rows(1, "06-14 09:00", 0, 1, exp_group=2)
    constant_bin, *near_constant_bins = to_sorted_rows(
        ab_test_charts(spark, make_data(feed_actions=rows))
    )
    assert constant_bin == (1, 0, 0.5, 0.5, SAMPLE_SIZE)
    assert [row[-1] > 0 for row in near_constant_bins] == [True, *[False] * 48, True]

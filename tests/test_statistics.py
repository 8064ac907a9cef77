"""Check the statistical operators against hand-computed examples and brute-force implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedgauge.operators import quantiles, two_sample
from feedgauge.operators.multiple_tests import benjamini_hochberg
from feedgauge.operators.ordering import running_sums
from feedgauge.operators.regression import fit_linear, fit_logistic
from tests import formulas
from tests.compare import to_pandas, to_sorted_rows


def make_samples(spark, control, test):
    rows = [("control", value) for value in control] + [
        ("test", value) for value in test
    ]
    return spark.createDataFrame(rows, "arm string, value double")


def generate_values_with_ties(seed, size):
    """Generate positive and negative values across many orders of magnitude, about a third of them tied."""
    rng = np.random.default_rng(seed)
    values = np.round(rng.normal(size=size) * 10.0 ** rng.integers(-4, 6, size), 4)
    return np.where(rng.random(size) < 1 / 3, 0.25, values).tolist()


def test_welch_and_mann_whitney_match_worked_example(spark):
    samples_df = make_samples(spark, [0.1, 0.2, 0.3, 0.4, None], [0.2, 0.4, 0.6, 0.8])
    welch = two_sample.welch_test(samples_df, "value").first()
    mann_whitney = two_sample.mann_whitney_test(samples_df, "value").first()
    assert (welch.t_stat, welch.df, welch.p_value) == pytest.approx(
        (-1.7320508, 4.4117647, 0.1515805)
    )
    assert (mann_whitney.u_stat, mann_whitney.z, mann_whitney.p_value) == pytest.approx(
        (3, 1.3147846, 0.1885823)
    )


def test_mann_whitney_detects_bimodal_effect_that_welch_misses(spark):
    control = [likes / 1_000 for likes in range(150, 251) if likes != 200]
    test = [likes / 1_000 for likes in [*range(140, 150)] * 6 + [283] * 30 + [284] * 10]
    samples_df = make_samples(spark, control, test)
    assert two_sample.welch_test(samples_df, "value").first().p_value == pytest.approx(
        1
    )
    assert two_sample.mann_whitney_test(
        samples_df, "value"
    ).first().p_value == pytest.approx(0.014414, abs=1e-6)


def test_rank_statistics_match_brute_force(spark):
    control = generate_values_with_ties(1, 700)
    test = generate_values_with_ties(2, 400)
    samples_df = make_samples(spark, control, test)
    assert two_sample.mann_whitney_test(
        samples_df, "value"
    ).first().u_stat == formulas.mann_whitney_u(control, test)
    ecdf_diffs = [
        np.mean(np.array(control) <= x) - np.mean(np.array(test) <= x)
        for x in control + test
    ]
    distance_df = two_sample.ks_distance(
        two_sample.count_by_arm(samples_df, "value", []), "value", []
    )
    assert distance_df.first().ks_distance == pytest.approx(max(map(abs, ecdf_diffs)))


@pytest.mark.parametrize(
    "control, test", [([], [1.0, 2.0]), ([1.0], [1.0, 2.0]), ([0.1] * 30, [0.7] * 70)]
)
def test_welch_is_undefined_without_variance(spark, control, test):
    result = two_sample.welch_test(make_samples(spark, control, test), "value").first()
    assert (result.t_stat, result.df, result.p_value) == (None, None, None)


@pytest.mark.parametrize(
    "control, test, expected",
    [
        ([], [1.0, 2.0], (None, None)),
        ([3.0] * 2, [3.0] * 5, (5, None)),
        ([1.0, 2.0], [1.0, 2.0], (2, 1)),
    ],
)
def test_mann_whitney_edge_cases(spark, control, test, expected):
    result = two_sample.mann_whitney_test(
        make_samples(spark, control, test), "value"
    ).first()
    assert (result.u_stat, result.p_value) == expected


def test_running_sums_match_pandas_reference(spark):
    samples_df = make_samples(
        spark, generate_values_with_ties(3, 300), generate_values_with_ties(4, 300)
    ).withColumn("n", F.lit(2))
    sums_pdf = to_pandas(running_sums(samples_df, ["arm"], "value", ["n"]))
    assert list(sums_pdf.n_so_far) == list(
        2 * sums_pdf.groupby("arm").value.rank(method="max")
    )
    assert list(sums_pdf.n_overall) == [600] * 600


@pytest.mark.parametrize(
    "values",
    [
        [5.0],
        [float(value) for value in range(1, 11)],
        generate_values_with_ties(5, 501),
    ],
)
def test_quantiles_match_numpy_reference(spark, values):
    percents = (0, 25, 90, 100)
    ranked_df = quantiles.rank_values(
        quantiles.count_values(make_samples(spark, values, [None]), "value", []),
        "value",
        [],
    )
    discrete = ranked_df.agg(
        *[quantiles.element_quantile("value", percent) for percent in percents]
    ).first()
    interpolated = ranked_df.agg(
        *[
            quantiles.interpolated_quantile("value", percent / 100)
            for percent in percents
        ]
    ).first()
    indices = [
        min(percent * len(values) // 100, len(values) - 1) for percent in percents
    ]
    assert list(discrete) == list(np.sort(values)[indices])
    assert list(interpolated) == pytest.approx(np.percentile(values, percents))


def test_histograms_share_bin_edges_across_arms(spark):
    control, test = np.random.default_rng(6).beta([[2], [3]], 8, (2, 900))
    pooled = np.concatenate([control, test])
    bin_count = math.ceil(
        np.ptp(pooled)
        * np.cbrt(len(pooled))
        / (2 * np.subtract(*np.percentile(pooled, [75, 25])))
    )
    edges = np.histogram_bin_edges(pooled, bin_count)
    histogram_pdf = to_pandas(
        quantiles.histograms(
            make_samples(spark, control.tolist(), test.tolist()), ["value"], ["arm"]
        )
    )
    assert list(histogram_pdf.bin_low) == pytest.approx(edges[histogram_pdf.bin])
    for arm, values in (("control", control), ("test", test)):
        expected = {
            bin_index: count
            for bin_index, count in enumerate(np.histogram(values, edges)[0])
            if count
        }
        assert (
            dict(histogram_pdf[histogram_pdf.arm == arm].set_index("bin").n) == expected
        )


def test_equal_values_fall_in_one_bin(spark):
    assert to_sorted_rows(
        quantiles.histograms(make_samples(spark, [0.5] * 3, [None]), ["value"])
    ) == [("value", 0, 0.5, 0.5, 3)]


def test_benjamini_hochberg_matches_worked_example(spark):
    p_values_df = spark.createDataFrame(
        [(p,) for p in (0.0, 0.01, 0.03, 0.03, 0.032, 0.9)], "p_value double"
    )
    adjusted = [row[1] for row in to_sorted_rows(benjamini_hochberg(p_values_df))]
    assert adjusted == pytest.approx([0, 0.03, 0.0384, 0.0384, 0.0384, 0.9])


@pytest.mark.parametrize("unit", [0.01, 100.0])
def test_ridge_regression_matches_closed_form_at_any_label_scale(spark, unit):
    rng, penalty = np.random.default_rng(7), 40
    features = rng.normal(3, [1, 20], (200, 2))
    weights = rng.uniform(0.1, 1, 200)
    labels = unit * (features @ [2, -0.1] + rng.normal(size=200))
    training_df = spark.createDataFrame(
        pd.DataFrame(np.c_[features, labels, weights], columns=["a", "b", "y", "w"])
    )
    prediction = fit_linear(
        training_df, [F.col("a"), F.col("b")], F.col("y"), F.col("w"), penalty
    )

    centred = features - np.average(features, 0, weights)
    scaled = centred / np.sqrt(np.average(centred**2, 0, weights))
    coefficients = np.linalg.solve(
        scaled.T * weights @ scaled + penalty * np.eye(2), scaled.T * weights @ labels
    )
    expected = np.average(labels, 0, weights) + scaled @ coefficients
    assert [
        row[0] for row in training_df.select(prediction).collect()
    ] == pytest.approx(expected, abs=1e-4 * unit)


def test_logistic_regression_recovers_weighted_proportions(spark):
    rows = [(0, True, 1_000), (0, False, 9_000), (1, True, 7_000), (1, False, 3_000)]
    training_df = spark.createDataFrame(rows, "x int, y boolean, w long")
    probability = fit_logistic(
        training_df, [F.col("x")], F.col("y"), F.col("w"), penalty=0.1
    )
    assert dict(training_df.select("x", probability).collect()) == pytest.approx(
        {0: 0.1, 1: 0.7}, abs=1e-3
    )

"""Validate fitted models on held-out data or against a grid search."""

import math
import random
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from feedgauge.defaults import PRE_EXPERIMENT_PERIOD, FORECAST_START
from feedgauge.plans.experiments.smoothing import smoothing_prior_fit
from feedgauge.plans.experiments.uplift import treatment_uplift_model, uplift_validation
from feedgauge.plans.monitoring.forecast import bucket_traffic_forecast
from feedgauge.plans.monitoring.metrics import feed_bucket_metrics
from feedgauge.plans.product.return_model import user_return_model
from tests import formulas
from tests.compare import assert_results_equal, to_pandas
from tests.tables import action, utc_timestamp, load, make_feed_rows


def test_return_model_meets_baselines_on_holdout_week(spark, sample_dir):
    scores = to_pandas(user_return_model(spark, sample_dir))
    feed = formulas.read_actions(sample_dir)
    returned = scores.user_id.isin(
        feed.user_id[feed.event_date >= FORECAST_START].dropna()
    )
    baseline_auc = formulas.roc_auc(scores.active_days_14, returned)
    assert formulas.roc_auc(scores.probability, returned) >= baseline_auc - 0.01
    assert ((scores.probability - returned) ** 2).mean() <= 0.8 * returned.var(ddof=0)


def test_return_model_scores_every_known_user(spark, data_dir):
    scores = to_pandas(user_return_model(spark, data_dir)).set_index("user_id")
    feed = formulas.read_actions(data_dir)
    dates_by_user = (
        feed[feed.event_date < FORECAST_START].groupby("user_id").event_date.unique()
    )
    expected = {
        user: sum(day >= FORECAST_START - timedelta(14) for day in active_dates)
        for user, active_dates in dates_by_user.items()
    }
    assert dict(scores.active_days_14) == expected
    assert scores.probability.between(0, 1).all()


@pytest.mark.parametrize(
    "visits, least, most",
    [(["06-25"], 0.5, 0.5), (["06-01"], 0, 0.5), (["06-01", "06-25"], 0.5, 1)],
    ids=["nothing to learn from", "nobody came back", "everybody came back"],
)
def test_return_model_handles_insufficient_history(
    spark, make_data, visits, least, most
):
    data_dir = make_data(
        feed_actions=[
            action(user, f"{day} 10:00") for user in range(3) for day in visits
        ]
    )
    probabilities = to_pandas(user_return_model(spark, data_dir)).probability
    assert len(probabilities) == 3 and probabilities.between(least, most).all()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecast = to_pandas(bucket_traffic_forecast(spark, sample_dir))
    actual = to_pandas(feed_bucket_metrics(spark, sample_dir)).set_index("ts")
    assert set(forecast.metric) == {"users_feed", "views", "likes"}
    for metric, rows in forecast.groupby("metric"):
        assert sorted(rows.ts) == list(
            pd.date_range(FORECAST_START, periods=7 * 96, freq="15min")
        )
        observed, previous_week = (
            actual[metric].reindex(rows.ts - timedelta(days), fill_value=0).to_numpy()
            for days in (0, 7)
        )
        assert list(rows.week_before) == list(previous_week)
        assert (
            abs(rows.forecast - observed).mean() < abs(previous_week - observed).mean()
        )


def test_forecast_is_robust_to_outages_and_spikes(spark, make_data):
    anomalies = {utc_timestamp("06-22 12:00"): 0, utc_timestamp("06-24 12:00"): 50}
    buckets = [
        utc_timestamp("06-06 00:00") + timedelta(minutes=15 * i) for i in range(21 * 96)
    ]
    data_dir = make_data(
        feed_actions=[
            action(user, ts) for ts in buckets for user in range(anomalies.get(ts, 4))
        ]
    )
    views = to_pandas(bucket_traffic_forecast(spark, data_dir)).query(
        "metric == 'views'"
    )
    assert set(views.week_before) == {0, 4, 50}
    assert list(views.forecast) == pytest.approx([4] * len(views))


def test_forecast_uses_long_term_history(spark, make_data):
    mondays = [
        utc_timestamp("06-27 00:00") - timedelta(weeks=weeks) for weeks in (9, 20, 60)
    ]
    rows = [
        action(1, monday + timedelta(minutes=15 * slot))
        for monday in mondays
        for slot in range(96)
    ]
    views = to_pandas(
        bucket_traffic_forecast(spark, make_data(feed_actions=rows))
    ).query("metric == 'views'")
    assert list(views.sort_values("ts").forecast) == pytest.approx(
        [1] * 96 + [0] * 6 * 96
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_forecast_covers_every_metric_and_bucket(spark, request, tables):
    forecast = to_pandas(
        bucket_traffic_forecast(spark, request.getfixturevalue(tables))
    )
    assert len(forecast) == 3 * 7 * 96 and (forecast.forecast >= 0).all()


@pytest.mark.parametrize("job", [user_return_model, bucket_traffic_forecast])
def test_predictions_have_no_future_data_leakage(spark, awkward_dir, make_data, job):
    historical_rows = [
        row
        for row in load(awkward_dir, "feed_actions")
        if row["time"].date() < FORECAST_START
    ]
    assert_results_equal(
        job(spark, make_data(feed_actions=historical_rows)), job(spark, awkward_dir)
    )


def test_fitted_prior_likelihood_matches_or_exceeds_grid_search(spark, data_dir):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(users, rate, alpha):
        a, b = alpha * rate, alpha * (1 - rate)
        counts = zip(np.minimum(users.likes, users.views), users.views)
        return sum(
            log_beta(likes + a, views - likes + b) - log_beta(a, b)
            for likes, views in counts
        )

    groups = formulas.viewers_by_group(data_dir, PRE_EXPERIMENT_PERIOD)
    fits = smoothing_prior_fit(spark, data_dir).collect()
    assert {fit.exp_group: fit.users for fit in fits} == {
        group: len(users) for group, users in groups.items()
    }
    for fit in fits:
        users = groups[fit.exp_group]
        assert 0.001 <= fit.prior_ctr <= 0.999 and 1 <= fit.alpha <= 1_000
        assert fit.log_likelihood == pytest.approx(
            log_likelihood(users, fit.prior_ctr, fit.alpha), rel=1e-9
        )
        rates = np.clip(
            [*np.linspace(0, 1, 21), fit.prior_ctr * 0.999, fit.prior_ctr * 1.001],
            0.001,
            0.999,
        )
        alphas = np.clip(
            [*np.geomspace(1, 1_000, 13), fit.alpha * 0.99, fit.alpha * 1.01], 1, 1_000
        )
        assert (
            fit.log_likelihood
            >= max(log_likelihood(users, *params) for params in product(rates, alphas))
            - 1e-8
        )


def generate_experiment_rows(treatment_effect, users, views, days=("06-15",)):
    """Generate feed rows before and during the experiment, with a random baseline CTR per user. Even IDs use iOS."""
    rng, rows = random.Random(5), []
    for user in range(users):
        os, group, baseline_ctr = (
            ["iOS", "Android"][user % 2],
            rng.choice([1, 2]),
            rng.uniform(0.2, 0.5),
        )
        for day, rate in [
            ("06-08", baseline_ctr),
            *[
                (day, baseline_ctr + treatment_effect(user) * (group == 2))
                for day in days
            ],
        ]:
            likes = sum(rng.random() < rate for _ in range(views))
            rows += make_feed_rows(
                user,
                f"{day} 09:00",
                views,
                likes,
                os=os,
                exp_group=group,
                age=18 + user % 41,
            )
    return rows


def test_uplift_identifies_profile_with_positive_effect(spark, make_data):
    data_dir = make_data(
        feed_actions=generate_experiment_rows(
            lambda user: [0.15, -0.15][user % 2], users=2_000, views=10
        )
    )
    scores = to_pandas(treatment_uplift_model(spark, data_dir))
    holdout = scores[scores.role == "holdout"]
    assert len(scores) == 2_000 and len(holdout) == pytest.approx(500, rel=0.2)
    assert (holdout.recommended == (holdout.user_id % 2 == 0)).all()

    validation = (
        to_pandas(uplift_validation(spark, data_dir))
        .query("check == 'held_out_users'")
        .set_index("promising")
    )
    means = (
        holdout.groupby([holdout.profile_uplift > 0, "arm"])
        .observed_ctr.mean()
        .unstack()
    )
    assert dict(validation.observed_uplift) == pytest.approx(
        dict(means.test - means.control)
    )
    assert dict(validation.predicted_uplift) == pytest.approx(
        {True: 0.15, False: -0.15}, abs=0.05
    )
    assert (validation.p_value < 0.001).all()


def test_uplift_identifies_user_effects_not_explained_by_profile(spark, make_data):
    def treatment_effect(user):
        return [0.3, -0.15, -0.15][user % 3]

    scores = to_pandas(
        treatment_uplift_model(
            spark,
            make_data(
                feed_actions=generate_experiment_rows(
                    treatment_effect, users=900, views=60
                )
            ),
        )
    )
    treated = scores[(scores.role == "holdout") & (scores.arm == "test")]
    assert scores.profile_uplift.std() < 0.02
    assert (
        treated.recommended == (treated.user_id.map(treatment_effect) > 0)
    ).mean() > 0.9
    assert (treated.uplift - treated.user_id.map(treatment_effect)).abs().mean() < 0.08


def run_later_days_validation(spark, make_data, treatment_effect):
    data_dir = make_data(
        feed_actions=generate_experiment_rows(
            treatment_effect, users=900, views=40, days=("06-15", "06-18")
        )
    )
    return (
        to_pandas(uplift_validation(spark, data_dir))
        .query("check == 'later_days'")
        .set_index("promising")
    )


def test_recommended_users_show_uplift_after_training_period(spark, make_data):
    validation = run_later_days_validation(
        spark, make_data, lambda user: [0.3, -0.15, -0.15][user % 3]
    )
    assert (
        validation.observed_uplift[True] > 0.15
        and validation.observed_uplift[False] < -0.1
    )
    assert (validation.p_value < 0.001).all() and (
        validation.n_control + validation.n_test
    ).sum() == 900


def test_zero_treatment_effect_shows_no_uplift_over_placebo(spark, make_data):
    validation = run_later_days_validation(spark, make_data, lambda user: 0)
    assert (validation.n_control + validation.n_test).sum() == 900
    assert (validation.observed_uplift.abs() < 0.03).all() and (
        validation.p_value > 0.05
    ).all()


def test_uplift_scores_users_with_unexpected_or_missing_attributes(spark, awkward_dir):
    scores = to_pandas(treatment_uplift_model(spark, awkward_dir))
    assert scores.user_id.is_unique and np.isfinite(
        scores[["baseline_ctr", "uplift"]]
    ).all(axis=None)
    assert (scores.arm.isna() == scores.role.isna()).all()


def test_uplift_is_zero_without_treatment_arm(spark, make_data):
    control_rows = [
        row
        for user in range(20)
        for row in make_feed_rows(user, "06-15 09:00", 5, user % 3)
    ]
    scores = to_pandas(
        treatment_uplift_model(spark, make_data(feed_actions=control_rows))
    )
    assert set(scores.uplift) == {0} and not scores.recommended.any()

"""Tests for the alert rule and for the messages and charts of the scheduled alert and report jobs."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedgauge.operators.bands import AlertRule, merge_consecutive_alerts
from feedgauge.operators.series import pad_with_zeros
from feedgauge.plans.monitoring.alerts import metric_alert_run
from feedgauge.plans.product.report import daily_report_run
from tests.compare import (
    assert_results_equal,
    to_pandas,
    posted,
    to_sorted_rows,
    read_output_as_pandas,
)
from tests.tables import action, utc_timestamp, make_message, make_feed_rows


def make_series(spark, values):
    rows = [("m", step, value) for step, value in enumerate(values)]
    return spark.createDataFrame(rows, "key string, step int, value long")


def test_spike_above_band_triggers_alert(spark):
    *earlier_rows, last = (
        AlertRule()
        .judge(make_series(spark, [10, 12, 11, 13, 12, 50]), ["key"], "step")
        .sort("step")
        .collect()
    )
    assert [(row.low, row.is_alert) for row in earlier_rows] == [(None, False)] * 5
    assert (last.low, last.up, last.direction, last.change) == (
        7,
        16,
        "high",
        pytest.approx(38 / 12),
    )


def test_value_on_band_boundary_does_not_alert(spark):
    assert (
        AlertRule()
        .alerts(make_series(spark, [10, 12, 11, 13, 12, 16]), ["key"], "step")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "rule", [AlertRule(4, 5), AlertRule(1.5, 4), AlertRule(0, 1)], ids=str
)
def test_bands_match_row_by_row_reference(spark, rule):
    values = np.random.default_rng(0).poisson(20, 40).tolist()

    def compute_raw_band(step):
        q25, q75 = np.percentile(values[step - rule.history : step], [25, 75])
        return q25 - rule.width * (q75 - q25), q75 + rule.width * (q75 - q25)

    def compute_smoothed_band(step, latest):
        window_start = step - rule.history // 2
        raw_bands = [
            compute_raw_band(i)
            for i in range(window_start, window_start + rule.history)
            if rule.history <= i <= latest
        ]
        return np.mean(raw_bands, axis=0) if raw_bands else (np.nan, np.nan)

    steps = range(len(values))
    series_df = make_series(spark, values)
    chart_pdf, evaluated_pdf = (
        to_pandas(add_bands(series_df, ["key"], "step").sort("step"))
        for add_bands in (rule.chart, rule.judge)
    )
    np.testing.assert_allclose(
        chart_pdf[["low", "up"]],
        [compute_smoothed_band(step, latest=steps[-1]) for step in steps],
    )
    np.testing.assert_allclose(
        evaluated_pdf[["low", "up"]],
        [compute_smoothed_band(step, latest=step) for step in steps],
    )


def test_alert_episode_ends_when_direction_changes(spark):
    evaluated_df = AlertRule(0, 1).judge(
        make_series(spark, [5, 6, 9, 8, 2, 2, 1]), ["key"], "step"
    )
    expected = [
        ("m", 1, 2, "high", 2, 9),
        ("m", 3, 4, "low", 2, 2),
        ("m", 6, 6, "low", 1, 1),
    ]
    assert (
        to_sorted_rows(merge_consecutive_alerts(evaluated_df, ["key"], "step"))
        == expected
    )


def test_padded_sparse_series_produces_same_alerts_as_dense_series(spark):
    rule = AlertRule()
    values = [0] * 3 + [4] + [0] * 30 + [9] * 8 + [0] * 8 + [1, 0, 2] + [0] * 40
    dense_df = make_series(spark, values)
    padded_df = pad_with_zeros(
        dense_df.where("value > 0"),
        ["key"],
        ["value"],
        F.lit(len(values) - 1),
        rule.reach,
    )
    assert padded_df.count() < len(values) / 2
    assert_results_equal(
        rule.alerts(padded_df, ["key"], "step"), rule.alerts(dense_df, ["key"], "step")
    )


@pytest.fixture
def surge_dir(make_data):
    """Create input data where one user's views spike at 19:00 and the 19:15 bucket is incomplete."""
    views = [10, 12, 11, 13, 12, 50, 1]
    bucket_starts = [
        utc_timestamp("07-03 17:45") + timedelta(minutes=15 * i)
        for i in range(len(views))
    ]
    feed_rows = [
        row
        for start, count in zip(bucket_starts, views)
        for row in make_feed_rows(1, start, count, 0)
    ]
    return make_data(
        feed_actions=[action(1, "07-01 23:59:59"), *feed_rows],
        message_actions=[make_message(1, 2, "07-02 00:00")],
    )


def test_retry_within_same_bucket_is_idempotent(spark, surge_dir, out_dir):
    for run_time in ("07-03 19:20", "07-03 19:25"):
        metric_alert_run(
            spark, surge_dir, run_time=utc_timestamp(run_time), out_dir=out_dir
        )
    messages = posted(out_dir, "alerts")
    assert sorted(row["metric"] for row in messages) == [
        "likes",
        "reciver_msg",
        "users_feed",
        "users_msg",
        "views",
    ]
    assert [row["message"] for row in messages if row["is_alert"]] == [
        "ALERT views: current value 50.00, change from the previous value 316.67%"
    ]
    chart_pdf = (
        read_output_as_pandas(spark, out_dir, "alert_charts")
        .query("metric == 'views'")
        .sort_values("ts")
    )
    assert list(chart_pdf.value) == [10, 12, 11, 13, 12, 50]
    assert list(chart_pdf.up.dropna()) == [16] * 3


def test_subsequent_runs_append_only_new_alerts(spark, surge_dir, out_dir):
    for run_time in ("07-03 19:05", "07-03 19:20", "07-03 19:35"):
        metric_alert_run(
            spark,
            surge_dir,
            run_time=utc_timestamp(run_time),
            alerts_only=True,
            out_dir=out_dir,
        )
    assert [(row["metric"], row["value"]) for row in posted(out_dir, "alerts")] == [
        ("views", 50),
        ("views", 1),
    ]


def test_each_date_has_one_report(spark, make_data, out_dir):
    previous_day_rows = (
        make_feed_rows(1, "07-02 00:00", 2, 1)
        + make_feed_rows(None, "07-02 23:59:59", 1, 0)
        + [action(2, "07-02", "share")]
    )
    data_dir = make_data(
        feed_actions=[
            *previous_day_rows,
            *[action(3, f"{day} 12:00") for day in ("06-24", "06-25", "07-03")],
        ]
    )
    for day in (3, 3, 4, 5):
        daily_report_run(spark, data_dir, run_date=date(2022, 7, day), out_dir=out_dir)

    assert [row["message"] for row in posted(out_dir, "reports")] == [
        "News feed on 2022-07-02\nActive users: 2\nViews: 3\nLikes: 1\nCTR: 0.33",
        "News feed on 2022-07-03\nActive users: 1\nViews: 1\nLikes: 0\nCTR: 0.00",
        "News feed on 2022-07-04\nActive users: 0\nViews: 0\nLikes: 0\nCTR: unknown",
    ]
    chart_pdf = read_output_as_pandas(
        spark, out_dir, "report_charts/report_date=2022-07-02"
    )
    assert pd.pivot(
        chart_pdf, index="event_date", columns="metric", values="value"
    ).to_dict("index") == {
        date(2022, 6, 25): {"ctr": 0, "likes": 0, "users": 1, "views": 1},
        date(2022, 7, 2): {"ctr": 1 / 3, "likes": 1, "users": 2, "views": 3},
    }

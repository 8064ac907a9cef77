"""Tests on small synthetic datasets, with expected results calculated by hand from each job's definition."""

from datetime import date, datetime

import pytest

from feedgauge.jobs import JOBS
from tests.compare import to_pandas, to_sorted_rows
from tests.tables import action, utc_timestamp, make_message, make_feed_rows, write


def result(spark, job_name, data_dir, condition="true", **options):
    """Run a job and return its filtered, sorted rows.

    Dates are formatted as ``06-01``, timestamps as ``06-01 10:00``, and doubles are rounded to four decimals.
    """

    def format_value(value):
        if isinstance(value, date):
            return (
                f"{value:%m-%d %H:%M}"
                if isinstance(value, datetime)
                else f"{value:%m-%d}"
            )
        return round(value, 4) if isinstance(value, float) else value

    return [
        tuple(map(format_value, row))
        for row in to_sorted_rows(
            JOBS[job_name](spark, data_dir, **options).where(condition)
        )
    ]


@pytest.fixture(scope="module")
def visitors_dir(tmp_path_factory):
    """Write activity data where users 1 and 2 were acquired through ads and 3 and 4 organically. 6 June is a Monday."""
    active_days = {
        1: ["06-06", "06-07", "06-13"],
        2: ["06-06"],
        3: ["06-06", "06-20"],
        4: ["06-07", "06-08"],
    }
    sources = {1: "ads", 2: "ads", 3: "organic", 4: "organic"}
    feed = [
        action(user, f"{day} 10:00", source=sources[user])
        for user in active_days
        for day in active_days[user]
    ]
    feed += [
        action(2, "06-06 09:00", "share", source="Ads"),
        action(None, "06-25 10:00"),
    ]
    messages = [make_message(1, 9, "06-06 12:00"), make_message(5, 1, "05-31 23:59")]
    return write(
        tmp_path_factory.mktemp("visitors"), feed_actions=feed, message_actions=messages
    )


def test_product_dashboard(spark, visitors_dir):
    assert result(spark, "product_dashboard_refresh", visitors_dir) == [
        ("06-06", 3, 3, 3, 3, 0.3333, 0.3333),
        ("06-07", 2, 4, 4, 1, 1.0, 0.0),
        ("06-08", 1, 4, 4, 0, None, None),
        *[(f"06-{day:02}", 0, 4, 4, 0, None, None) for day in range(9, 13)],
        ("06-13", 1, 2, 4, 0, None, None),
        ("06-14", 0, 2, 4, 0, None, None),
        *[(f"06-{day}", 0, 1, 4, 0, None, None) for day in range(15, 20)],
        ("06-20", 1, 1, 4, 0, None, None),
    ]


def test_daily_cohort_retention(spark, visitors_dir):
    first_cohort = {0: (3, 1.0), 1: (1, 0.3333), 7: (1, 0.3333), 14: (1, 0.3333)}
    assert result(spark, "retention_cohort_daily", visitors_dir) == [
        *[("06-06", day, 3, *first_cohort.get(day, (0, 0.0))) for day in range(15)],
        *[("06-07", day, 1, int(day < 2), float(day < 2)) for day in range(14)],
    ]


def test_retention_of_ads_and_organic_users(spark, visitors_dir):
    assert result(
        spark,
        "retention_ads_vs_organic",
        visitors_dir,
        "day_number IN (0, 1, 7, 13, 14, 15)",
    ) == [
        (0, 2, 2, 1.0, 2, 2, 1.0, 0.0),
        (1, 2, 1, 0.5, 2, 1, 0.5, 0.0),
        (7, 2, 1, 0.5, 2, 0, 0.0, 0.5),
        (13, 2, 0, 0.0, 2, 0, 0.0, 0.0),
        (14, 2, 0, 0.0, 1, 1, 1.0, -1.0),
    ]


def test_retention_test_uses_only_cohorts_with_both_sources(spark, visitors_dir):
    assert result(spark, "retention_source_test", visitors_dir) == [
        (1, 1, 1, 0.6667, 0.2222, 0.7071, 0.4795),
        (7, 1, 1, 0.6667, 0.2222, 0.7071, 0.4795),
        (14, 1, 0, 0.6667, 0.2222, -1.4142, 0.1573),
        (30, 0, 0, 0.0, 0.0, None, None),
    ]


def test_weekly_retention_segments_users_by_first_dimension_value(spark, visitors_dir):
    retained = {"Ads": [1, 0, 0], "ads": [1, 1, 0], "organic": [2, 0, 1]}
    assert result(
        spark, "retention_weekly_by_segment", visitors_dir, "dimension = 'source'"
    ) == [
        ("source", source, "06-06", week, counts[0], count, count / counts[0])
        for source, counts in retained.items()
        for week, count in enumerate(counts)
    ]


def test_weekly_audience_flow(spark, visitors_dir):
    expected = [
        ("06-06", 4, 4, 0, 0, 0),
        ("06-13", 1, 0, 1, 0, 3),
        ("06-20", 1, 0, 0, 1, 1),
    ]
    assert result(spark, "weekly_audience_flow", visitors_dir) == expected


def test_calendar_active_users_counts_senders_but_not_receivers(spark, visitors_dir):
    assert result(
        spark,
        "calendar_active_users",
        visitors_dir,
        "period != 'day' AND period_start < '2022-06-13'",
    ) == [
        ("app", "month", "05-01", 1, 1, 1.0),
        ("app", "month", "06-01", 4, 8, 2.0),
        ("app", "week", "05-30", 1, 1, 1.0),
        ("app", "week", "06-06", 4, 6, 1.5),
        ("feed", "month", "06-01", 4, 8, 2.0),
        ("feed", "week", "06-06", 4, 6, 1.5),
        ("messenger", "month", "05-01", 1, 1, 1.0),
        ("messenger", "month", "06-01", 1, 1, 1.0),
        ("messenger", "week", "05-30", 1, 1, 1.0),
        ("messenger", "week", "06-06", 1, 1, 1.0),
    ]


def test_operations_dashboard(spark, make_data):
    feed = [
        *make_feed_rows(1, "06-01 10:05", 3, 0),
        *make_feed_rows(1, "06-07 10:59", 2, 0),
        action(None, "06-08 10:00"),
    ]
    feed += [
        action(2, "06-08 10:30", action_type) for action_type in ("like", "LIKE", None)
    ]
    data_dir = make_data(
        feed_actions=feed, message_actions=[make_message(1, 2, "06-08 11:00")]
    )
    assert result(spark, "operations_dashboard_refresh", data_dir) == [
        ("06-01 10:00", "view", 3, 1, 0, 0),
        ("06-07 10:00", "view", 2, 1, 0, 0),
        ("06-08 10:00", "like", 1, 1, 0, 0),
        ("06-08 10:00", "other", 2, 1, 0, 0),
        ("06-08 10:00", "view", 1, 0, 2, 3),
        ("06-08 11:00", "message", 1, 1, 0, 0),
    ]


def test_cube_distinguishes_null_values_from_rolled_up_dimensions(spark, make_data):
    feed = [
        *make_feed_rows(1, "06-01 10:00", 2, 1),
        action(1, "06-01 11:00", os=None),
        action(None, "06-01 12:00", age=30),
    ]
    assert result(
        spark,
        "activity_cube",
        make_data(feed_actions=feed),
        "grouped_by IN ('all', 'os', 'age,os')",
    ) == [
        ("06-01", "age,os", None, 20, None, None, 1, 1, 0, 0.0),
        ("06-01", "age,os", None, 20, "iOS", None, 1, 2, 1, 0.5),
        ("06-01", "age,os", None, 30, "iOS", None, 0, 1, 0, 0.0),
        ("06-01", "all", None, None, None, None, 1, 4, 1, 0.25),
        ("06-01", "os", None, None, None, None, 1, 1, 0, 0.0),
        ("06-01", "os", None, None, "iOS", None, 1, 3, 1, 0.3333),
    ]


def test_top_posts_break_ties_by_likes_and_then_by_id(spark, make_data):
    post_counts = {5: (2, 0), 6: (2, 1), 4: (2, 0), 7: (0, 9), None: (9, 0)}
    feed = [
        row
        for post, counts in post_counts.items()
        for row in make_feed_rows(1, "06-01 10:00", *counts, post_id=post)
    ]
    feed += [action(user, "06-01 11:00", post_id=8) for user in (1, 2, None)]
    assert [
        row[1:]
        for row in result(spark, "top_posts_daily", make_data(feed_actions=feed))
    ] == [
        (1, 8, 3, 0, 2, 0.0),
        (2, 6, 2, 1, 1, 0.5),
        (3, 4, 2, 0, 1, 0.0),
        (4, 5, 2, 0, 1, 0.0),
    ]


def test_sessions_end_after_exactly_30_minutes_of_inactivity(spark, make_data, out_dir):
    feed = [
        action(1, "06-01 23:40"),
        action(1, "06-02 00:39:59.999998", "like"),
        action(1, "06-02 01:09:59.999998"),
    ]
    messages = [
        make_message(1, None, "06-02 00:09:59.999999"),
        make_message(None, 1, "06-02 01:00"),
    ]
    data_dir = make_data(feed_actions=feed, message_actions=messages)
    assert result(spark, "app_sessions_refresh", data_dir, out_dir=out_dir) == [
        (1, 1, "06-01", "06-01 23:40", "06-02 00:39", 3, 1, 1, 1),
        (1, 2, "06-02", "06-02 01:09", "06-02 01:09", 1, 1, 0, 0),
    ]
    write(data_dir, feed_actions=[action(1, "06-02 01:00", "share", delay=5_000)])
    expected_merged = [(1, 1, "06-01", "06-01 23:40", "06-02 01:09", 5, 2, 1, 1)]
    assert (
        result(spark, "app_sessions_refresh", data_dir, out_dir=out_dir)
        == expected_merged
    )


def test_ctr_change_decomposes_into_rate_and_mix_effects(spark, make_data):
    segment_counts = {
        ("06-01", "iOS"): (5, 1),
        ("06-01", None): (5, 3),
        ("06-02", "iOS"): (8, 4),
        ("06-02", "Web"): (2, 1),
    }
    feed = [
        row
        for (day, os), counts in segment_counts.items()
        for row in make_feed_rows(None, f"{day} 10:00", *counts, os=os)
    ]
    data_dir = make_data(feed_actions=[*feed, action(1, "06-04 10:00")])
    assert result(spark, "ctr_change_breakdown", data_dir, "dimension = 'os'") == [
        ("06-02", "os", None, 0, 0, 5, 3, 0.0, -0.3),
        ("06-02", "os", "Web", 2, 1, 0, 0, 0.0, 0.1),
        ("06-02", "os", "iOS", 8, 4, 5, 1, 0.24, 0.06),
    ]


def test_user_totals_count_only_matching_action_types(spark, make_data):
    feed = [
        action(1, "07-02 10:00", action_type)
        for action_type in ("view", "view", "like", "share", None)
    ]
    assert result(spark, "report_user_totals", make_data(feed_actions=feed)) == [
        (1, 2, 1)
    ]


def test_message_extract_joins_sent_and_received_aggregates(spark, make_data):
    noon = "06-01 12:00"
    messages = [
        *[make_message(1, 2, noon)] * 2,
        make_message(1, None, noon, os="Web"),
        make_message(3, 1, noon, age=40),
    ]
    messages += [
        make_message(None, 1, noon, age=None),
        make_message(3, 2, noon, age=40),
    ]
    assert [
        row[1:]
        for row in result(
            spark, "message_user_daily", make_data(message_actions=messages)
        )
    ] == [
        ("01-01", 2, 0, 0, "", 1, 0, 1, 0),
        ("01-01", 2, 0, 0, "", 2, 0, 1, 0),
        ("06-01", 1, 0, 20, "Web", 1, 1, 0, 0),
        ("06-01", 1, 0, 20, "Web", 1, 1, 1, 0),
        ("06-01", 1, 0, 20, "iOS", 1, 2, 0, 1),
        ("06-01", 1, 0, 20, "iOS", 1, 2, 1, 1),
        ("06-01", 3, 0, 40, "iOS", 0, 2, 0, 2),
    ]


def test_audit_reports_first_failed_check_per_day(spark, make_data):
    def make_slice_rows(day, views=(1, 1, 1)):
        zero_metrics = dict.fromkeys(
            [
                "likes",
                "messages_received",
                "messages_sent",
                "users_received",
                "users_sent",
            ],
            0,
        )
        common = dict(
            event_date=date(2022, 6, day), dimension_value="1", **zero_metrics
        )
        return [
            dict(dimension=name, views=count, **common)
            for name, count in zip(["gender", "age", "os"], views)
        ]

    history = [
        *make_slice_rows(1),
        *make_slice_rows(2) * 2,
        *make_slice_rows(3),
        *make_slice_rows(3, (1, 1, 2)),
        *make_slice_rows(4, (1, 1)),
        *make_slice_rows(5, (1, 1, 2)),
    ]
    data_dir = make_data(
        slice_history=history, feed_actions=make_feed_rows(1, "06-06 10:00", 2, 0)
    )
    assert result(spark, "slices_table_audit", data_dir) == [
        ("06-01", 0, 3, 0, 0, "ok"),
        ("06-02", 0, 6, 3, 0, "loaded_twice"),
        ("06-03", 0, 6, 2, 1, "conflict"),
        ("06-04", 0, 2, 0, 0, "incomplete"),
        ("06-05", 0, 3, 0, 0, "incomplete"),
        ("06-06", 2, 0, 0, 0, "missing"),
    ]


def test_rows_arriving_at_or_after_load_time_are_late(spark, make_data):
    minutes_to_load = 24 * 60
    delays = [
        (1, -5),
        (1, minutes_to_load),
        (2, minutes_to_load - 1),
        (3, minutes_to_load + 60),
        (None, minutes_to_load),
    ]
    data_dir = make_data(
        feed_actions=[
            action(user, "06-01 23:00", delay=delay) for user, delay in delays
        ]
    )
    assert result(spark, "late_rows_restatement", data_dir) == [
        ("feed", "06-01", 5, 3, 0.6, 2, 1, "06-03 00:00", True)
    ]


def test_like_requires_prior_or_simultaneous_view_with_same_user_and_post(
    spark, make_data
):
    likes = [
        (1, "10:00", 1),
        (1, "09:59", 1),
        (1, "09:59", 1),
        (2, "11:00", 1),
        (1, "11:00", 2),
        (1, "11:00", None),
    ]
    feed = [
        action(user, f"06-02 {time}", "like", post_id=post)
        for user, time, post in likes
    ]
    data_dir = make_data(
        feed_actions=[
            *feed,
            action(1, "06-02 10:00"),
            action(1, "06-01 10:00", post_id=2),
        ]
    )
    assert result(spark, "likes_without_view", data_dir) == [("06-02", 5, 3, 0.6, 2)]


@pytest.mark.parametrize("name", ["feed_bucket_metrics", "message_bucket_metrics"])
def test_bucket_metrics_are_sorted_by_timestamp(spark, awkward_dir, name):
    assert to_pandas(JOBS[name](spark, awkward_dir)).ts.is_monotonic_increasing


def test_grace_period_starts_at_bucket_end(spark, make_data):
    rows = [
        action(1, f"06-01 {time}", delay=delay)
        for time, delay in [("10:00", 14), ("10:14", 1), ("10:29", 6)]
    ]
    assert result(
        spark, "grace_period_sweep", make_data(feed_actions=rows), "grace_minutes <= 15"
    ) == [
        ("feed", 0, 3, 2, 0.6667, 2),
        ("feed", 5, 3, 1, 0.3333, 1),
        ("feed", 15, 3, 0, 0.0, 0),
    ]


def test_detects_leading_interior_and_trailing_outages(spark, make_data):
    feed = [
        action(1, f"06-01 {time}")
        for time in ("10:00", "10:15", "10:29", "11:00", "11:15")
    ]
    data_dir = make_data(
        feed_actions=feed, message_actions=[make_message(None, None, "06-01 10:30")]
    )
    assert result(spark, "service_outages", data_dir) == [
        ("feed", "06-01 10:30", "06-01 11:00", 2, 2, 1),
        ("messenger", "06-01 10:00", "06-01 10:30", 2, None, 1),
        ("messenger", "06-01 10:45", None, 3, 1, None),
    ]


def test_service_without_rows_has_outage_for_entire_period(spark, make_data):
    data_dir = make_data(feed_actions=[action(1, "06-01 10:00")])
    assert result(spark, "service_outages", data_dir) == [
        ("messenger", "06-01 10:00", None, 1, None, None)
    ]
    assert result(
        spark, "service_outages", data_dir, until=utc_timestamp("06-01 11:05")
    ) == [
        ("feed", "06-01 10:15", None, 3, 1, None),
        ("messenger", "06-01 10:00", None, 4, None, None),
    ]


def test_outage_impact_counts_activity_in_adjacent_hours_and_previous_week(
    spark, make_data
):
    previous_week = [(1, "06-01 10:00"), (2, "06-01 10:15"), (None, "06-01 10:15")]
    current_week = [
        (2, "06-08 10:15"),
        (None, "06-08 10:15"),
        (3, "06-08 11:14"),
        (1, "06-08 11:15"),
    ]
    data_dir = make_data(
        feed_actions=[action(*row) for row in previous_week + current_week]
    )
    assert result(spark, "service_outage_impact", data_dir) == [
        ("feed", "06-01 10:30", "06-08 10:15", 671, 3, 2, 3, 2, 1, 1),
        ("feed", "06-08 10:30", "06-08 11:00", 2, 2, 1, 2, 2, 0, 0),
        ("messenger", "06-01 10:00", None, 678, 0, 0, 0, 0, 0, 0),
    ]


def test_split_conflict_starts_at_first_row_in_different_group(spark, make_data):
    rows = [
        (1, "10:00", 10),
        (1, "10:00", 2),
        (1, "11:00", 3),
        (1, "11:00", 3),
        (2, "10:00", 1),
        (2, "11:00", None),
    ]
    data_dir = make_data(
        feed_actions=[
            action(user, f"06-01 {time}", exp_group=group) for user, time, group in rows
        ]
    )
    assert result(spark, "split_conflicts", data_dir) == [
        (1, 3, "2,3,10", 2, "06-01 10:00", 3)
    ]


def test_split_balance_includes_empty_contingency_cells(spark, make_data):
    feed = [
        action(user, "06-07 10:00", exp_group=user % 2, gender=user % 2)
        for user in range(4)
    ]
    assert result(
        spark,
        "split_balance_test",
        make_data(feed_actions=feed),
        "dimension IN ('age', 'gender')",
    ) == [
        ("06-06", "age", 4, 0.0, 0, None),
        ("06-06", "gender", 4, 4.0, 1, 0.0455),
    ]


@pytest.fixture(scope="module")
def trial_dir(tmp_path_factory):
    """Write an open-ended experiment with final user CTRs of 0.1 and 0.3 in control, and 0.5 and 0.7 in test.

    Both variances are 0.02, so t has 2 degrees of freedom and the p-value is ``1 - |t| / sqrt(t * t + 2)``.
    """
    user_counts = [
        (1, 1, "06-13", 10, 1),
        (2, 1, "06-13", 10, 9),
        (2, 1, "06-15", 20, 0),
        (3, 2, "06-13", 10, 5),
    ]
    user_counts += [
        (4, 2, "06-15", 10, 7),
        (1, 0, "06-08", 10, 2),
        (3, 0, "06-08", 10, 4),
    ]
    feed = [
        row
        for user, group, day, *counts in user_counts
        for row in make_feed_rows(user, f"{day} 10:00", *counts, exp_group=group)
    ]
    messages = [
        make_message(user, 9, "06-14 10:00") for user in (2, 2, 3, 4, 4, 4, 5)
    ] + [make_message(1, 9, "06-12 10:00")]
    experiment = dict(
        experiment_id=7,
        start_date=date(2022, 6, 13),
        end_date=date.max,
        control_group=1,
        test_group=2,
    )
    return write(
        tmp_path_factory.mktemp("trial"),
        feed_actions=feed,
        message_actions=messages,
        experiments=[experiment],
    )


def test_cumulative_results_include_all_days_to_date(spark, trial_dir):
    assert result(spark, "experiment_daily_cumulative", trial_dir) == [
        (7, "06-13", 2, 1, 0.5, 0.5, None, None),
        (7, "06-15", 2, 2, 0.2, 0.6, -2.8284, 0.1056),
    ]


def test_ratio_test_weights_users_by_views(spark, trial_dir):
    # Control: 10 likes / 40 views, with residuals of 1.5. Test: 12 likes / 20 views, with residuals of 1.
    # The variance is 2 * 4.5 / 40**2 + 2 * 2 / 20**2 = 0.125**2.
    assert result(spark, "global_ctr_ratio_test", trial_dir) == [
        (7, 2, 2, 0.25, 0.6, 0.125, -2.8, 0.0051)
    ]


def test_minimum_detectable_effect_is_2_8_standard_errors(spark, trial_dir):
    assert result(spark, "experiment_sensitivity", trial_dir) == [
        (7, 2, 2, 0.2, 0.3962, 1.981)
    ]


def test_guardrail_counts_users_without_messages_as_zero(spark, trial_dir):
    assert result(spark, "experiment_messenger_guardrail", trial_dir) == [
        (7, 2, 2, 1, 2, 1.0, 2.0, -0.7071, 0.5528)
    ]


def test_cuped_adjusts_only_users_with_pre_period_data(spark, trial_dir):
    # The CTRs of users 1 and 3 differ by 0.2 in the pre-period and by 0.4 during the experiment,
    # so theta is 2 and both adjusted CTRs are 0.3.
    assert result(spark, "pre_period_adjusted_test", trial_dir) == [
        (2, 2, 2, 2.0, 0.3, 0.5, -1.0, 0.5)
    ]


def test_influential_accounts(spark, trial_dir):
    assert result(spark, "influential_accounts", trial_dir, "exp_group = 1") == [
        (1, 1, 2, 0.3, 0.75, 0.25, 0.1, 0.15),
        (1, 2, 1, 0.1, 0.25, 0.25, 0.3, -0.05),
    ]


def test_accounts_are_removed_in_order_of_their_influence(spark, trial_dir):
    assert [
        row[1:] for row in result(spark, "ctr_without_influential_accounts", trial_dir)
    ] == [
        ("control", 0, None, 10, 40, 0.25),
        ("control", 1, 2, 1, 10, 0.1),
        ("control", 2, 1, 0, 0, None),
        ("test", 0, None, 12, 20, 0.6),
        ("test", 1, 3, 7, 10, 0.7),
        ("test", 2, 4, 0, 0, None),
    ]

"""Tests that approximate results stay close to exact ones, including when sketches enter estimation mode."""

from datetime import date

import pytest

from feedgauge.functions.calendar import Period
from feedgauge.plans.etl.sql import MESSAGE_CONTACTS_EXACT
from feedgauge.plans.etl.user_days import message_contacts_approx
from feedgauge.plans.experiments.ctr import ctr_quantiles_approx
from feedgauge.plans.product.audience import active_users_approx
from feedgauge.plans.product.sql import ACTIVE_USERS_EXACT
from tests import formulas
from tests.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.tables import action, utc_timestamp, load, make_message, write

HELP_DESK_USER_ID = -1


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Create input data for 40,000 users over two days, half of whom message a help desk account."""
    days = [utc_timestamp("06-01 12:00"), utc_timestamp("06-02 12:00")]
    return write(
        tmp_path_factory.mktemp("crowded"),
        feed_actions=[action(user_id, days[user_id % 2]) for user_id in range(30_000)],
        message_actions=[
            make_message(user_id, HELP_DESK_USER_ID, days[0])
            for user_id in range(20_000, 40_000)
        ],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact, exact_columns, tolerance):
    """Assert that the first ``exact_columns`` columns are equal and the rest are within a relative ``tolerance``."""
    for estimated_row, exact_row in zip(
        to_sorted_rows(estimated), to_sorted_rows(exact), strict=True
    ):
        assert estimated_row[:exact_columns] == exact_row[:exact_columns]
        assert estimated_row[exact_columns:] == pytest.approx(
            exact_row[exact_columns:], rel=tolerance
        )


def test_contact_counts_are_within_tolerance_and_message_counts_are_exact(
    spark, any_dir
):
    exact = run_sql(MESSAGE_CONTACTS_EXACT, any_dir)
    assert_close(
        message_contacts_approx(spark, any_dir), exact, exact_columns=4, tolerance=0.03
    )


def test_duplicate_messages_do_not_change_contact_counts(spark, crowded_dir, make_data):
    messages = load(crowded_dir, "message_actions")
    duplicated_dir = write(
        make_data(message_actions=messages), message_actions=messages[::-1]
    )
    assert_results_equal(
        *[
            message_contacts_approx(spark, data_dir).drop("messages")
            for data_dir in (duplicated_dir, crowded_dir)
        ]
    )


def test_active_user_counts_are_within_tolerance(spark, any_dir):
    exact = run_sql(ACTIVE_USERS_EXACT, any_dir)
    assert_close(
        active_users_approx(spark, any_dir), exact, exact_columns=2, tolerance=0.02
    )


def test_incremental_run_does_not_require_historical_actions(
    spark, awkward_dir, make_data, out_dir
):
    def make_period_data(period):
        tables = {
            name: load(awkward_dir, name)
            for name in ("feed_actions", "message_actions")
        }
        return make_data(
            **{
                name: [row for row in rows if row["time"].date() in period]
                for name, rows in tables.items()
            }
        )

    older = Period(last=date(2022, 6, 15))
    newer = Period(first=date(2022, 6, 16))
    active_users_approx(spark, make_period_data(older), period=older, out_dir=out_dir)
    incremental_df = active_users_approx(
        spark, make_period_data(newer), period=newer, out_dir=out_dir
    )
    assert_results_equal(incremental_df, active_users_approx(spark, awkward_dir))


def test_approximate_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    user_metrics = formulas.aggregate_user_metrics(
        formulas.read_actions(data_dir), ["event_date", "exp_group"]
    ).dropna()
    samples = {
        key: rows.ctr for key, rows in user_metrics.groupby(["event_date", "exp_group"])
    }
    estimated = to_sorted_rows(ctr_quantiles_approx(spark, data_dir))
    assert [row[:2] for row in estimated] == sorted(samples)
    for day, group, size, *estimates in estimated:
        values = samples[day, group]
        assert size == len(values)
        assert estimates == sorted(estimates) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.9), estimates):
            assert (values < estimate).sum() <= (quantile + 0.002) * size + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * size - 1

"""Test column expressions against the standard library, published values and reference implementations."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
import xxhash
from pyspark.sql import functions as F

from feedgauge.functions import calendar, distributions, sketches
from feedgauge.functions.calendar import Period
from feedgauge.functions.counters import ctr, smoothed_ctr
from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.text import format_two_decimals
from tests.compare import to_sorted_rows
from tests.tables import utc_timestamp


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    "moment",
    [
        "2022-06-12 23:59:59.999999",
        "2022-06-13 00:00",
        "2022-06-13 19:14:59",
        "1969-12-31 23:59:59.5",
    ],
)
def test_days_weeks_and_buckets_are_in_utc(spark, moment):
    timestamp = datetime.fromisoformat(moment)
    df = spark.range(1).select(
        F.lit(timestamp.replace(tzinfo=timezone.utc)).alias("time")
    )
    bucket_col = calendar.bucket_start()
    result_df = df.select(
        calendar.utc_day(),
        calendar.utc_week(),
        bucket_col,
        calendar.format_time_of_day(bucket_col),
    )
    bucket = timestamp.replace(
        minute=timestamp.minute // 15 * 15, second=0, microsecond=0
    )
    assert to_sorted_rows(result_df) == [
        (
            timestamp.date(),
            timestamp.date() - timedelta(timestamp.weekday()),
            bucket,
            f"{bucket:%H:%M}",
        )
    ]


@pytest.mark.parametrize(
    "moment", ["2022-07-03 19:15", "2022-07-03 19:29:59", "2022-07-04 01:05+05:45"]
)
def test_current_bucket_start_floors_to_utc_quarter_hour(moment):
    assert calendar.current_bucket_start(
        datetime.fromisoformat(moment)
    ) == utc_timestamp("07-03 19:15")


def test_period_parsing_and_bounds():
    week = Period.parse("2022-06-13..2022-06-19")
    assert week == Period.before(date(2022, 6, 20), days=7) == Period.parse(str(week))
    assert (week.days, Period.parse("2022-06-13").days) == (7, 1)
    assert date(2022, 6, 19) in week and date(2022, 6, 20) not in week
    with pytest.raises(ValueError, match="before its start"):
        Period(week.last, week.first)


def test_hash_bucket_matches_standard_xxh64(spark):
    user_ids = [0, 1, 2, -1, 2**63 - 1, -(2**63), *range(10**9, 10**9 + 200)]
    users_df = spark.createDataFrame(
        [(user,) for user in [*user_ids, None]], "user_id long"
    )
    expected = {
        user: xxhash.xxh64_intdigest(user.to_bytes(8, "little", signed=True)) % 50
        for user in user_ids
    }
    assert dict(users_df.select("user_id", hash_bucket("user_id", 50)).collect()) == {
        **expected,
        None: None,
    }


def test_smoothed_ctr_is_defined_for_zero_views(spark):
    users_df = spark.createDataFrame([(0, 0), (3, 4)], "likes long, views long")
    assert to_sorted_rows(users_df.select(ctr(), smoothed_ctr(0.2, 5))) == [
        (None, 0.2),
        (0.75, pytest.approx(4 / 9)),
    ]


@pytest.mark.parametrize("x", [0.0, 1e-4, 0.5, 1.999, 2.0, 7.0, 30.0])
def test_tail_probabilities_match_closed_forms_even_when_tiny(spark, x):
    value = F.lit(x)
    normal_p_value = math.erfc(x / math.sqrt(2))
    cases = [
        (distributions.normal_two_sided_p_value(-value), normal_p_value),
        (
            distributions.student_t_two_sided_p_value(value, F.lit(1)),
            1 - 2 / math.pi * math.atan(x),
        ),
        (
            distributions.student_t_two_sided_p_value(-value, F.lit(2)),
            1 - x / math.sqrt(2 + x * x),
        ),
        (distributions.chi_square_p_value(value * value, F.lit(1)), normal_p_value),
        (distributions.chi_square_p_value(value, F.lit(2)), math.exp(-x / 2)),
    ]
    columns, expected = zip(*cases)
    assert evaluate(spark, *columns) == pytest.approx(expected, rel=1e-10, abs=0)


@pytest.mark.parametrize("t", [1e-4, 1.0, 3.0, 6.0])
def test_student_t_approaches_normal_for_large_degrees_of_freedom(spark, t):
    (p_value,) = evaluate(
        spark, distributions.student_t_two_sided_p_value(F.lit(t), F.lit(1e9))
    )
    assert p_value == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-5, abs=0)


def test_p_value_is_null_for_undefined_statistics(spark):
    null_col = F.lit(None).cast("double")
    one = F.lit(1.0)
    p_values = [
        distributions.normal_two_sided_p_value(null_col),
        distributions.student_t_two_sided_p_value(one, null_col),
        distributions.chi_square_p_value(one, F.lit(0)),
    ]
    assert evaluate(spark, *p_values) == [None] * 3


def test_day_bitmask_tracks_distinct_in_range_days(spark):
    days_df = spark.createDataFrame(
        [(day,) for day in (3, 3, 7, 62, 63, -1, None)], "day int"
    )
    mask = sketches.day_bitmask(F.col("day"))
    assert to_sorted_rows(
        days_df.agg(
            F.bit_count(mask),
            sketches.count_days_below(mask, 7),
            sketches.min_day_in_mask(mask),
        )
    ) == [(3, 1, 3)]


def test_format_two_decimals_matches_python_formatting(spark):
    numbers = [0, 1_234_567, 0.125, 0.375, 2.675, 0.205, 1 / 3, 1e12]
    formatted = evaluate(
        spark, *[format_two_decimals(F.lit(number), "%") for number in numbers]
    )
    assert formatted == [f"{number:.2f}%" for number in numbers]
    assert evaluate(spark, format_two_decimals(F.lit(None).cast("double"), "%")) == [
        "unknown"
    ]

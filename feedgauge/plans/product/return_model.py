"""Predict which users will return to the feed next week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import FORECAST_START
from feedgauge.functions.calendar import Period, utc_day
from feedgauge.functions.counters import has_user
from feedgauge.functions.sketches import day_bitmask, count_days_below, min_day_in_mask
from feedgauge.operators.regression import fit_logistic
from feedgauge.sources.storage import materialize
from feedgauge.sources.tables import FEED

HORIZON_DAYS = 7
MEMORY_DAYS = 28

_SPANS = (7, 14, MEMORY_DAYS)
_PENALTY = 0.3


def user_return_model(
    spark: SparkSession, data_dir: str, *, start: date = FORECAST_START
) -> DataFrame:
    """Estimate each feed user's probability of being active in the seven days from ``start``.

    Trains a logistic regression on activity features as of a week before ``start``, labeled by whether
    the user returned during that week, then scores the features as of ``start``. Only data before
    ``start`` is read. Users with identical features and label are grouped into one weighted example,
    so training cost does not grow with the number of users.
    """
    history_period = Period.before(start)
    days_ago = F.datediff(F.lit(history_period.last), utc_day())
    user_activity = materialize(
        FEED.read(spark, data_dir, history_period)
        .filter(has_user())
        .groupBy("user_id")
        .agg(
            day_bitmask(days_ago).alias("visits"),
            (F.max(days_ago) + 1).alias("known_days"),
        )
    )
    training_data = materialize(
        user_activity.filter(F.col("known_days") > HORIZON_DAYS)
        .groupBy(
            *_activity_history_columns(days_back=HORIZON_DAYS),
            (count_days_below(F.col("visits"), HORIZON_DAYS) > 0).alias("returned"),
        )
        .agg(F.count("*").alias("users"))
    )
    probability = fit_logistic(
        training_data, _build_features(), F.col("returned"), F.col("users"), _PENALTY
    )
    return user_activity.select(
        "user_id", *_activity_history_columns(days_back=0)
    ).select("user_id", "active_days_14", probability.alias("probability"))


def _activity_history_columns(days_back: int) -> list[Column]:
    """Return active-day counts, recency and tenure as of ``days_back`` days before the start, as small integers."""
    visit_mask = F.shiftright("visits", days_back)
    return [
        *[
            count_days_below(visit_mask, days).alias(f"active_days_{days}")
            for days in _SPANS
        ],
        F.least(min_day_in_mask(visit_mask) + 1, F.lit(MEMORY_DAYS)).alias("recency"),
        F.least(F.col("known_days") - days_back, F.lit(MEMORY_DAYS)).alias("tenure"),
    ]


def _build_features() -> list[Column]:
    recency = F.col("recency")
    tenure = F.col("tenure")
    # Visits per day from the first to the last visit; adding three inactive days smooths short histories.
    visit_rate = F.col(f"active_days_{MEMORY_DAYS}") / (tenure - recency + 1 + 3)
    missed_visits = visit_rate * (recency - 1)
    frequencies = [F.log1p(f"active_days_{days}") for days in _SPANS]
    return [*frequencies, F.log(recency), F.log(tenure), visit_rate, missed_visits]

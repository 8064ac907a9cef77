"""Definitions of the view, like and click-through rate (CTR) metrics shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
LIKE = "like"
PROFILE_COLUMNS = ("gender", "age", "os")
ATTRIBUTE_COLUMNS = (*PROFILE_COLUMNS, "source")


def is_view() -> Column:
    """Check whether a feed row is a view. The match is case- and whitespace-sensitive."""
    return F.col("action") == VIEW


def is_like() -> Column:
    """Check whether a feed row is a like. The match is case- and whitespace-sensitive."""
    return F.col("action") == LIKE


def has_user() -> Column:
    """Check whether a row comes from a logged-in user."""
    return F.col("user_id").isNotNull()


def has_profile() -> Column:
    """Check whether gender, age and OS are all present. An empty OS counts as missing."""
    all_not_null = (
        F.col("gender").isNotNull() & F.col("age").isNotNull() & F.col("os").isNotNull()
    )
    return all_not_null & (F.col("os") != "")


def count_views_and_likes(condition: Column | None = None) -> list[Column]:
    """Count ``views`` and ``likes`` over feed rows, optionally filtered by ``condition``."""
    row_filter = F.lit(True) if condition is None else condition
    return [
        F.count_if(is_view() & row_filter).alias("views"),
        F.count_if(is_like() & row_filter).alias("likes"),
    ]


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Apply :func:`total` to each column, preserving its name."""
    return [total(name).alias(name) for name in names]


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean of ``value`` over rows with a non-null ``weight``, or null if there are none."""
    return F.try_divide(F.sum(weight * value), F.sum(weight))


def ctr() -> Column:
    """Return ``likes / views``, or null if there are no views. The result may exceed 1."""
    return F.try_divide("likes", "views")


def ctr_from_actions(condition: Column) -> Column:
    """Compute the aggregate CTR of the feed rows that match ``condition``."""
    return F.try_divide(
        F.count_if(is_like() & condition), F.count_if(is_view() & condition)
    )


def global_ctr() -> Column:
    """Compute total ``likes`` divided by total ``views``, which gives more weight to more active users."""
    return F.try_divide(F.sum("likes"), F.sum("views"))


def smoothed_ctr(prior: Column | float, alpha: Column | float) -> Column:
    """Return the CTR with additive smoothing: ``alpha`` pseudo-views with a like rate of ``prior``."""
    prior_weight = F.lit(alpha)
    return F.try_divide(
        F.col("likes") + prior_weight * prior, F.col("views") + prior_weight
    )

"""Cohorts and retention.

Windows are partitioned by user over distinct days or weeks, so the date range bounds their size
regardless of how many actions an account has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.calendar import date_sequence
from feedgauge.functions.counters import has_user
from feedgauge.operators.activity import with_event_date
from feedgauge.sources.storage import materialize

ADS = "ads"
ORGANIC = "organic"
SOURCES = (ADS, ORGANIC)

# Trailing window length in days for each active-user metric.
AUDIENCE_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def with_cohort(visits: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Add ``cohort``, the user's earliest ``date_col``, to distinct pairs of user and visit date."""
    return visits.withColumn(
        "cohort", F.min(date_col).over(Window.partitionBy("user_id"))
    )


def visits_by_source(feed: DataFrame) -> DataFrame:
    """Return each user's active days with their ``cohort`` and first-touch ``source``.

    Ties are attributed to ads. The source is null for users never seen with either source.
    """
    first_seen = [
        F.min(F.when(F.col("source") == name, F.col("time"))).alias(name)
        for name in SOURCES
    ]
    visits = (
        with_event_date(feed.filter(has_user()))
        .groupBy("user_id", "event_date")
        .agg(*first_seen)
    )
    first_ads_ts, first_organic_ts = (
        F.min(name).over(Window.partitionBy("user_id")) for name in SOURCES
    )
    source = F.when(first_ads_ts == F.least(first_ads_ts, first_organic_ts), ADS).when(
        first_organic_ts.isNotNull(), ORGANIC
    )
    return with_cohort(visits).select(
        "user_id", "event_date", "cohort", source.alias("source")
    )


def retention_triangle(
    visits: DataFrame,
    segments: Sequence[str] = (),
    date_col: str = "event_date",
    step: int = 1,
) -> DataFrame:
    """Compute ``cohort_size``, ``retained`` and ``retention`` per ``segments``, ``cohort`` and ``age``.

    Age is measured in periods of ``step`` days, from 0 to the latest visit date in the data, including
    periods with no retained users. Users with a null segment only contribute to that latest date.
    """
    counts = materialize(
        visits.groupBy(*segments, "cohort", date_col).agg(
            F.count("*").alias("retained")
        )
    )
    cohort_spine = (
        counts.dropna()
        .filter(F.col(date_col) == F.col("cohort"))
        .select(
            *segments,
            "cohort",
            F.col("retained").alias("cohort_size"),
            max_value_subquery(counts, date_col).alias("end"),
        )
        .select(
            "*",
            F.posexplode(date_sequence("cohort", "end", step)).alias("age", date_col),
        )
    )
    return (
        cohort_spine.join(counts, [*segments, "cohort", date_col], "left")
        .fillna(0, ["retained"])
        .select(*segments, "cohort", "age", "cohort_size", "retained")
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )


def max_value_subquery(df: DataFrame, column: str) -> Column:
    """Return the maximum of ``column`` in ``df`` as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def build_date_spine(df: DataFrame, date_col: str, step: int = 1) -> DataFrame:
    """Generate dates ``step`` days apart from the minimum to the maximum ``date_col``, keeping the column name."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds.select(
        F.explode(date_sequence("first", "last", step)).alias(date_col)
    )

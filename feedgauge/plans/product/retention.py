"""Cohort retention: the share of each cohort's users who are active in later periods.

A user's cohort is determined by their first active day in the feed table. Days that have not been
observed yet are excluded rather than counted as inactive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.calendar import utc_week
from feedgauge.functions.counters import has_user, total
from feedgauge.functions.distributions import normal_two_sided_p_value
from feedgauge.functions.generators import SEGMENT_COLUMNS, explode_segments
from feedgauge.operators.activity import active_days
from feedgauge.operators.cohorts import (
    SOURCES,
    retention_triangle,
    visits_by_source,
    with_cohort,
)
from feedgauge.operators.joins import complete
from feedgauge.sources.sinks import replace_table
from feedgauge.sources.storage import resolve_warehouse_dir
from feedgauge.sources.tables import FEED

COMPARED_DIMENSIONS = ("source", "os", "gender")
TESTED_DAYS = (1, 7, 14, 30)


def retention_cohort_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention triangle: for each daily cohort, the share active on each later day."""
    triangle = retention_triangle(with_cohort(active_days(FEED.read(spark, data_dir))))
    return triangle.withColumnsRenamed({"cohort": "cohort_date", "age": "day_number"})


def retention_weekly_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the retention of weekly cohorts across traffic sources, operating systems and genders.

    Each user is assigned their earliest non-null value in each dimension; ties go to the smallest value.
    """
    first_values = [
        F.min(F.when(F.col(name).isNotNull(), F.struct("time", name))).over(
            Window.partitionBy("user_id")
        )[name]
        for name in COMPARED_DIMENSIONS
    ]
    user_weeks = (
        FEED.read(spark, data_dir)
        .filter(has_user())
        .groupBy("user_id", utc_week().alias("week"), *COMPARED_DIMENSIONS)
        .agg(F.min("time").alias("time"))
        .withColumns(dict(zip(COMPARED_DIMENSIONS, first_values)))
        .drop("time")
        .distinct()
    )
    visits = with_cohort(user_weeks, "week").select(
        "cohort", "week", explode_segments(*COMPARED_DIMENSIONS)
    )
    triangle = retention_triangle(visits, SEGMENT_COLUMNS, "week", step=7)
    return triangle.withColumnsRenamed({"cohort": "cohort_week", "age": "week_number"})


def retention_ads_vs_organic(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the daily retention curves of ad-acquired and organic users to ``retention_by_source``."""
    curves = _retention_by_source(spark, data_dir, "day_number").withColumns(
        {
            f"{source}_retention": F.try_divide(f"{source}_retained", f"{source}_users")
            for source in SOURCES
        }
    )
    columns = [
        f"{source}_{metric}"
        for source in SOURCES
        for metric in ("users", "retained", "retention")
    ]
    gap = (F.col("ads_retention") - F.col("organic_retention")).alias("gap")
    return replace_table(
        curves.select("day_number", *columns, gap),
        resolve_warehouse_dir(spark, out_dir),
        "retention_by_source",
    )


def retention_source_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether retention differs between ad-acquired and organic users, stratified by cohort.

    Uses the Cochran-Mantel-Haenszel test. Unlike the pooled curves, it is not confounded by a
    campaign that acquires many users on a day whose cohort is atypical regardless of source.
    """
    ads = F.col("ads_users").cast("double")
    organic = F.col("organic_users").cast("double")
    users = ads + organic
    retained = F.col("ads_retained") + F.col("organic_retained")
    aggregations = {
        "cohorts": F.count("*"),
        "observed": F.sum("ads_retained"),
        "expected": F.sum(ads * retained / users),
        "variance": F.sum(
            ads
            * organic
            * retained
            * (users - retained)
            / (users * users * (users - 1))
        ),
    }
    daily_stats = (
        _retention_by_source(spark, data_dir, "day_number", "cohort")
        .filter((ads > 0) & (organic > 0))
        .groupBy("day_number")
        .agg(*[column.alias(name) for name, column in aggregations.items()])
    )
    return (
        complete(
            daily_stats,
            F.explode(F.lit(list(TESTED_DAYS))).alias("day_number"),
            list(aggregations),
        )
        .withColumn(
            "z", F.try_divide(F.col("observed") - F.col("expected"), F.sqrt("variance"))
        )
        .withColumn("p_value", normal_two_sided_p_value(F.col("z")))
    )


def _retention_by_source(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Aggregate ``<source>_users`` and ``<source>_retained`` by ``keys`` (``day_number`` and/or ``cohort``)."""

    def sum_for_source(source: str, count_column: str) -> Column:
        return total(F.when(F.col("source") == source, F.col(count_column)))

    return (
        retention_triangle(visits_by_source(FEED.read(spark, data_dir)), ["source"])
        .withColumnRenamed("age", "day_number")
        .groupBy(*keys)
        .agg(
            *[
                sum_for_source(source, "cohort_size").alias(f"{source}_users")
                for source in SOURCES
            ],
            *[
                sum_for_source(source, "retained").alias(f"{source}_retained")
                for source in SOURCES
            ],
        )
    )

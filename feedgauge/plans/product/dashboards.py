"""Datasets for the product and operations dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.calendar import (
    DAY_SECONDS,
    HOUR_SECONDS,
    Period,
    bucket_start,
    utc_day,
)
from feedgauge.functions.counters import (
    ATTRIBUTE_COLUMNS,
    LIKE,
    VIEW,
    ctr,
    is_like,
    is_view,
    total,
    count_views_and_likes,
)
from feedgauge.operators.activity import (
    active_days,
    union_service_actions,
    is_feed_action,
    with_event_date,
)
from feedgauge.operators.cohorts import (
    AUDIENCE_WINDOW_DAYS,
    build_date_spine,
    max_value_subquery,
)
from feedgauge.operators.cube import build_user_cube
from feedgauge.operators.joins import complete, lookup_join
from feedgauge.operators.series import lag_by_distance
from feedgauge.sources.sinks import (
    USER_DAILY_ACTIVITY_TABLE,
    replace_table,
    overwrite_date_partitions,
)
from feedgauge.sources.storage import join, materialize, resolve_warehouse_dir
from feedgauge.sources.tables import FEED, MESSAGES

RETENTION_DAYS = (1, 7)
COMPARED_DAYS = {"events_day_before": 1, "events_week_before": 7}


def product_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    from_user_days: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild ``product_dashboard``: exact DAU, WAU and MAU, new users and their retention, per day.

    Each visit is forward-filled until the user's next one, so a user has at most one visit on any
    day. This makes the counts additive and avoids a distinct count over a sliding window.

    With ``from_user_days``, visits are read from the table that ``user_daily_activity`` maintains in
    ``out_dir``, so that a daily refresh avoids a full scan of the feed.
    """
    warehouse_dir = resolve_warehouse_dir(spark, out_dir)
    if from_user_days:
        user_days = spark.read.parquet(
            join(warehouse_dir, USER_DAILY_ACTIVITY_TABLE)
        ).filter("in_feed")
    else:
        user_days = active_days(FEED.read(spark, data_dir))
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_to_next_visit = F.datediff(
        F.lead("event_date").over(user_window), "event_date"
    )
    cohort_age = F.datediff("event_date", F.first("event_date").over(user_window))
    visits = materialize(
        user_days.withColumns(
            {
                "lasts": F.least(
                    days_to_next_visit, F.lit(max(AUDIENCE_WINDOW_DAYS.values()))
                ),
                "age": cohort_age,
            }
        )
        .groupBy(
            "event_date",
            "lasts",
            F.when(F.col("age").isin(0, *RETENTION_DAYS), F.col("age")).alias("age"),
        )
        .agg(F.count("*").alias("users"))
    )
    daily_metrics = _count_active_users(visits).join(
        _new_user_retention(visits), "event_date", "left"
    )
    dataset = complete(
        daily_metrics,
        build_date_spine(visits, "event_date"),
        [*AUDIENCE_WINDOW_DAYS, "new_users"],
    )
    return replace_table(dataset, warehouse_dir, "product_dashboard")


def operations_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild ``operations_dashboard``: hourly events and users by kind, beside a day and a week earlier.

    The kinds are view, like, message and other, which takes every remaining feed row. With a
    ``period``, only its days are rebuilt and returned, and only a week before it is read.
    """
    read_period = (
        None if period is None else period.with_lead(max(COMPARED_DAYS.values()))
    )
    kind = (
        F.when(~is_feed_action(), "message")
        .when(is_view(), VIEW)
        .when(is_like(), LIKE)
        .otherwise("other")
    )
    lagged_events = {
        name: F.zeroifnull(
            lag_by_distance(
                "events", ["kind"], F.unix_seconds("hour_start"), days * DAY_SECONDS
            )
        )
        for name, days in COMPARED_DAYS.items()
    }
    hourly_metrics = (
        union_service_actions(
            FEED.read(spark, data_dir, read_period),
            MESSAGES.read(spark, data_dir, read_period),
        )
        .groupBy(
            bucket_start(seconds=HOUR_SECONDS).alias("hour_start"), kind.alias("kind")
        )
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
        .withColumns({**lagged_events, "event_date": utc_day("hour_start")})
    )
    refresh_period = period or Period()
    warehouse_dir = resolve_warehouse_dir(spark, out_dir)
    refreshed = overwrite_date_partitions(
        hourly_metrics.filter(refresh_period.holds_day()),
        warehouse_dir,
        "operations_dashboard",
        refresh_period,
        summary=True,
    )
    return refreshed.drop("event_date")


def activity_cube(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Compute daily users, views, likes and CTR for every combination of dashboard filters."""
    return build_user_cube(
        with_event_date(FEED.read(spark, data_dir, period)),
        ["event_date"],
        ATTRIBUTE_COLUMNS,
    ).withColumn("ctr", ctr())


def top_posts_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    places: int = 10,
) -> DataFrame:
    """List each day's most viewed posts with their likes, reach and CTR.

    Posts are ranked by simple counts first, so distinct viewers are counted only for the top posts.
    """
    feed = with_event_date(
        FEED.read(spark, data_dir, period).filter(F.col("post_id").isNotNull())
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("views"), F.desc("likes"), "post_id"
    )
    top_posts = (
        feed.groupBy("event_date", "post_id")
        .agg(*count_views_and_likes())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
    )
    views = feed.filter(is_view()).select("event_date", "post_id", "user_id")
    return (
        lookup_join(views, top_posts, ["event_date", "post_id"], how="inner")
        .groupBy("event_date", "place", "post_id", "views", "likes")
        .agg(F.count_distinct("user_id").alias("viewers"))
        .withColumn("ctr", ctr())
    )


def _users(condition: Column) -> Column:
    return total(F.when(condition, F.col("users")))


def _count_active_users(visits: DataFrame) -> DataFrame:
    """For each day, count the users whose latest visit falls within each trailing window."""
    return (
        visits.withColumn("since", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .groupBy(F.date_add("event_date", "since").alias("event_date"))
        .agg(
            *[
                _users(F.col("since") < days).alias(name)
                for name, days in AUDIENCE_WINDOW_DAYS.items()
            ]
        )
    )


def _new_user_retention(visits: DataFrame) -> DataFrame:
    """Return each day's new user count and day-N retention rates, which are null until day N is observed."""
    cohort_age = F.col("age")
    days_observed = F.datediff(max_value_subquery(visits, "event_date"), "event_date")
    cohorts = visits.groupBy(
        F.date_sub("event_date", cohort_age).alias("event_date")
    ).agg(
        _users(cohort_age == 0).alias("new_users"),
        *[_users(cohort_age == day).alias(f"back_d{day}") for day in RETENTION_DAYS],
    )
    retention_rates = [
        F.when(days_observed >= day, F.try_divide(f"back_d{day}", "new_users")).alias(
            f"retention_d{day}"
        )
        for day in RETENTION_DAYS
    ]
    return cohorts.select("event_date", "new_users", *retention_rates)

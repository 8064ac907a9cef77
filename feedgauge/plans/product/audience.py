"""Audience metrics: active users, usage by service and activity frequency.

Any row with a ``user_id`` marks that user as active on the UTC day of its ``time``. In the
messenger, only the sender is active: receiving a message does not count as activity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.calendar import Period, utc_week
from feedgauge.functions.counters import (
    ctr,
    has_user,
    sum_columns,
    count_views_and_likes,
)
from feedgauge.functions.generators import explode_rows
from feedgauge.functions.sketches import day_bitmask, estimate_distinct_count
from feedgauge.operators.activity import (
    FEED_SERVICE,
    MESSENGER_SERVICE,
    union_service_actions,
    repartition_by_user,
    is_feed_action,
    with_event_date,
)
from feedgauge.operators.cohorts import AUDIENCE_WINDOW_DAYS, build_date_spine
from feedgauge.operators.joins import complete, union_by_name
from feedgauge.sources.sinks import DatePartitionedTable
from feedgauge.sources.storage import materialize, resolve_warehouse_dir
from feedgauge.sources.tables import FEED, MESSAGES

APP = "app"

# 2**16 registers: at most 64 KB per service and day, for a standard error of 0.4%.
_AUDIENCE_SKETCH_BITS = 16


def app_audience_daily(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Segment each day's users into feed_only, messenger_only and both.

    The daily slices include only users of both services, so the other two segments show who they exclude.
    """
    audience = (
        F.when(~F.col(MESSENGER_SERVICE), "feed_only")
        .when(~F.col(FEED_SERVICE), "messenger_only")
        .otherwise("both")
    )
    counters = ("views", "likes", "messages_sent")
    return (
        _read_daily_user_activity(spark, data_dir, period)
        .groupBy("event_date", audience.alias("audience"))
        .agg(F.count("*").alias("users"), *sum_columns(*counters))
        .select("event_date", "audience", "users", _user_share("event_date"), *counters)
    )


def calendar_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact active users per calendar day, week and month for each service and the whole app."""
    day = F.col("event_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    active_day_counts = {
        FEED_SERVICE: F.count_if(FEED_SERVICE),
        MESSENGER_SERVICE: F.count_if(MESSENGER_SERVICE),
        APP: F.count("*"),
    }
    period_columns = ["period", "period_start"]
    return (
        repartition_by_user(_read_daily_user_activity(spark, data_dir))
        .select("*", explode_rows(period_columns, period_starts.items()))
        .groupBy("user_id", *period_columns)
        .agg(*[days.alias(service) for service, days in active_day_counts.items()])
        .unpivot(period_columns, list(active_day_counts), "service", "days")
        .filter(F.col("days") > 0)
        .groupBy("service", *period_columns)
        .agg(F.count("*").alias("users"), F.sum("days").alias("user_days"))
        .withColumn("days_per_user", F.col("user_days") / F.col("users"))
    )


def active_users_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate DAU, WAU and MAU for each service and the whole app from daily HyperLogLog sketches.

    Sketches for the days in ``period`` are written to ``audience_sketches``, and the result
    covers every day in that table, so incremental runs do not rescan older actions.
    """
    daily_sketches = (
        with_event_date(
            union_service_actions(
                FEED.read(spark, data_dir, period),
                MESSAGES.read(spark, data_dir, period),
            )
        )
        .filter(has_user())
        .groupBy("event_date", "service")
        .agg(F.hll_sketch_agg("user_id", _AUDIENCE_SKETCH_BITS).alias("sketch"))
    )
    table = DatePartitionedTable(
        spark,
        resolve_warehouse_dir(spark, out_dir),
        "audience_sketches",
        daily_sketches.schema,
        summary=True,
    )
    table.replace_days(daily_sketches, period)

    service_window = Window.partitionBy("service").orderBy(F.unix_date("event_date"))
    estimates = [
        estimate_distinct_count(
            F.hll_union_agg("sketch").over(service_window.rangeBetween(1 - days, 0))
        ).alias(name)
        for name, days in AUDIENCE_WINDOW_DAYS.items()
    ]
    return (
        table.read()
        .withColumn("service", F.explode(F.array("service", F.lit(APP))))
        .groupBy("service", "event_date")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("service", "event_date", *estimates)
    )


def weekly_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each week's change in active users into new, retained, returned and churned users."""
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    gap_days = F.col("absence")
    weekly_counts = materialize(
        FEED.read(spark, data_dir)
        .filter(has_user())
        .select("user_id", utc_week().alias("week_start"))
        .distinct()
        .withColumn(
            "absence",
            F.datediff("week_start", F.lag("week_start").over(user_window)) - 7,
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(gap_days.isNull()).alias("new_users"),
            F.count_if(gap_days == 0).alias("retained_users"),
            F.count_if(gap_days > 0).alias("returned_users"),
        )
    )
    count_columns = weekly_counts.drop("week_start").columns
    prev_week_counts = weekly_counts.select(
        F.date_add("week_start", 7).alias("week_start"),
        F.col("active_users").alias("before"),
    )
    flow = (
        union_by_name(weekly_counts, prev_week_counts)
        .groupBy("week_start")
        .agg(*sum_columns(*count_columns, "before"))
        .select(
            "week_start",
            *count_columns,
            (F.col("before") - F.col("retained_users")).alias("lost_users"),
        )
    )
    return complete(
        flow,
        build_date_spine(weekly_counts, "week_start", step=7),
        [*count_columns, "lost_users"],
    )


def active_days_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly engagement: users, views and likes by number of active days."""
    active_days = F.bit_count(day_bitmask(F.dayofmonth("event_date")))
    return (
        with_event_date(FEED.read(spark, data_dir).filter(has_user()))
        .groupBy(F.trunc("event_date", "month").alias("month_start"), "user_id")
        .agg(active_days.alias("active_days"), *count_views_and_likes())
        .groupBy("month_start", "active_days")
        .agg(F.count("*").alias("users"), *sum_columns("views", "likes"))
        .select(
            "month_start",
            "active_days",
            "users",
            _user_share("month_start"),
            "views",
            "likes",
        )
        .withColumn("ctr", ctr())
    )


def _read_daily_user_activity(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return daily action counts per user, with a boolean usage column named after each service."""
    return (
        with_event_date(
            union_service_actions(
                FEED.read(spark, data_dir, period),
                MESSAGES.read(spark, data_dir, period),
            )
        )
        .filter(has_user())
        .groupBy("event_date", "user_id")
        .agg(
            F.bool_or(is_feed_action()).alias(FEED_SERVICE),
            F.count_if(~is_feed_action()).alias("messages_sent"),
            *count_views_and_likes(),
        )
        .withColumn(MESSENGER_SERVICE, F.col("messages_sent") > 0)
    )


def _user_share(period: str) -> Column:
    return (F.col("users") / F.sum("users").over(Window.partitionBy(period))).alias(
        "user_share"
    )

"""Daily feed report and the time series for its charts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import RUN_DATE
from feedgauge.functions.calendar import Period
from feedgauge.functions.counters import (
    ATTRIBUTE_COLUMNS,
    ctr,
    is_like,
    is_view,
    sum_columns,
    count_views_and_likes,
)
from feedgauge.functions.generators import SEGMENT_COLUMNS, explode_segments
from feedgauge.functions.text import format_two_decimals
from feedgauge.operators.activity import aggregate_daily_totals, with_event_date
from feedgauge.operators.joins import lookup_join, union_by_name
from feedgauge.operators.series import long_form, lag_by_distance
from feedgauge.sources.sinks import Outbox, replace_table
from feedgauge.sources.storage import materialize, resolve_warehouse_dir
from feedgauge.sources.tables import FEED

CHART_METRICS = ("ctr", "likes", "views", "users")


def daily_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = 8,
    out_dir: str | None = None,
) -> DataFrame:
    """Report the previous day's active users, views, likes and CTR, with chart series for recent days.

    The default of eight days includes the same weekday of the previous week. The message is written to
    ``outbox/reports`` and the chart series to ``report_charts``, both keyed by report date,
    so retries are idempotent. A day with no activity is reported with zero counts. Returns the
    daily totals for the chart period, with the message on the report date's row.
    """
    period = Period.before(run_date, days)
    daily_totals = materialize(
        aggregate_daily_totals(FEED.read(spark, data_dir, period))
    )
    is_report_day = F.col("event_date") == period.last
    report = daily_totals.withColumns(
        {
            "is_report_day": is_report_day,
            "message": F.when(is_report_day, _format_report_text()),
        }
    )

    warehouse_dir = resolve_warehouse_dir(spark, out_dir)
    partition = f"report_date={period.last}"
    replace_table(
        long_form(daily_totals, CHART_METRICS),
        warehouse_dir,
        f"report_charts/{partition}",
    )
    Outbox(spark, warehouse_dir, "reports").post(
        _build_report_message(daily_totals.filter(is_report_day), period.last),
        partition,
    )
    return report


def report_user_totals(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate the previous day's views and likes by user; logged-out actions are grouped into one row."""
    return (
        FEED.read(spark, data_dir, Period.before(run_date, days=1))
        .groupBy("user_id")
        .agg(*count_views_and_likes())
    )


def daily_feed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of the report's four chart metrics, with a week-over-week comparison."""
    return (
        long_form(aggregate_daily_totals(FEED.read(spark, data_dir)), CHART_METRICS)
        .withColumn(
            "week_before",
            lag_by_distance("value", ["metric"], F.unix_date("event_date"), 7),
        )
        .withColumn("week_ratio", F.try_divide("value", "week_before"))
    )


def ctr_change_breakdown(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Decompose the day-over-day CTR change into each segment's rate (CTR) and mix (view share) effects.

    A day is compared with the previous day only if both have views. Within each dimension, ``rate_effect``
    and ``mix_effect`` sum to the total change. Null is treated as a separate segment, and a segment with no
    views on one of the two days has only a mix effect.
    """
    feed = FEED.read(spark, data_dir, period and period.with_lead(1)).filter(
        is_view() | is_like()
    )
    daily_counts = materialize(
        with_event_date(feed)
        .select(
            "event_date", "action", explode_segments(*ATTRIBUTE_COLUMNS, "exp_group")
        )
        .groupBy("event_date", *SEGMENT_COLUMNS)
        .agg(*count_views_and_likes())
    )
    next_day = F.date_add("event_date", 1).alias("event_date")
    previous_counts = daily_counts.select(
        next_day,
        *SEGMENT_COLUMNS,
        *[F.col(name).alias(f"{name}_before") for name in ("views", "likes")],
    )
    count_columns = ("views", "likes", "views_before", "likes_before")
    combined_counts = union_by_name(daily_counts, previous_counts)
    daily_totals = (
        combined_counts.groupBy("event_date", "dimension")
        .agg(F.sum("views").alias("total"), F.sum("views_before").alias("total_before"))
        .filter((F.col("total") > 0) & (F.col("total_before") > 0))
    )
    segment_counts = combined_counts.groupBy("event_date", *SEGMENT_COLUMNS).agg(
        *sum_columns(*count_columns)
    )

    def share_delta(name: str) -> Column:
        return F.col(name) / F.col("total") - F.col(f"{name}_before") / F.col(
            "total_before"
        )

    previous_ctr = F.try_divide("likes_before", "views_before")
    rate_effect = (ctr() - previous_ctr) * F.col("views") / F.col("total")
    mix_effect = F.when(rate_effect.isNull(), share_delta("likes")).otherwise(
        share_delta("views") * previous_ctr
    )
    return lookup_join(
        segment_counts, daily_totals, ["event_date", "dimension"], how="inner"
    ).select(
        "event_date",
        *SEGMENT_COLUMNS,
        *count_columns,
        F.zeroifnull(rate_effect).alias("rate_effect"),
        mix_effect.alias("mix_effect"),
    )


def _build_report_message(metrics: DataFrame, day: date) -> DataFrame:
    """Build exactly one report message for ``day``, even if ``metrics`` is empty."""
    totals = metrics.agg(
        F.lit(day).alias("event_date"), *sum_columns("users", "views", "likes")
    )
    return totals.withColumn("ctr", ctr()).select(
        "event_date", _format_report_text().alias("message")
    )


def _format_report_text() -> Column:
    return F.format_string(
        "News feed on %s\nActive users: %d\nViews: %d\nLikes: %d\nCTR: %s",
        F.col("event_date").cast("string"),
        "users",
        "views",
        "likes",
        format_two_decimals(F.col("ctr")),
    )

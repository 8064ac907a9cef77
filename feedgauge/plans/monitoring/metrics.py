"""Monitoring time series: activity per 15-minute bucket.

Rows are not deduplicated, and late-arriving rows are bucketed by event time (``time``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.calendar import (
    BUCKET_SECONDS,
    Period,
    add_seconds,
    format_time_of_day,
    utc_day,
)
from feedgauge.functions.counters import sum_columns
from feedgauge.functions.generators import explode_rows
from feedgauge.operators import series
from feedgauge.operators.activity import union_service_actions
from feedgauge.operators.cohorts import build_date_spine
from feedgauge.sources.storage import materialize
from feedgauge.sources.tables import FEED, MESSAGES

SWEPT_GRACE_MINUTES = (0, 5, 15, 30, 60, 180, 1440)


def feed_bucket_metrics(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Count feed users, views and likes per non-empty bucket, ordered by time."""
    return _add_time_labels(
        series.aggregate_feed_by_bucket(FEED.read(spark, data_dir, period)),
        series.FEED_METRICS,
    )


def message_bucket_metrics(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Count messenger senders and delivered messages per non-empty bucket, ordered by time."""
    return _add_time_labels(
        series.aggregate_messages_by_bucket(MESSAGES.read(spark, data_dir, period)),
        series.MESSAGE_METRICS,
    )


def bucket_metrics_filled(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Join all five metrics to a continuous time spine, so that an outage shows as zeros.

    ``feed_silent`` and ``messenger_silent`` distinguish empty buckets from buckets whose rows
    do not contribute to any metric.
    """
    feed = series.aggregate_feed_by_bucket(FEED.read(spark, data_dir, period))
    messages = series.aggregate_messages_by_bucket(
        MESSAGES.read(spark, data_dir, period)
    )
    buckets = materialize(feed.join(messages, "ts", "full"))
    time_spine = (
        build_date_spine(buckets.select(utc_day("ts").alias("day")), "day")
        .select(F.explode(series.day_bucket_starts("day")).alias("ts"))
        .filter(
            F.col("ts").between(
                buckets.agg(F.min("ts")).scalar(), buckets.agg(F.max("ts")).scalar()
            )
        )
    )
    empty_flags = {
        "feed_silent": F.isnull("users_feed"),
        "messenger_silent": F.isnull("users_msg"),
    }
    return time_spine.join(buckets, "ts", "left").withColumns(empty_flags).fillna(0)


def grace_period_sweep(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Count late rows and incomplete buckets for each candidate grace period.

    A longer grace period makes the live metrics more complete but delays their alerts.
    """
    late_counts = {
        minutes: F.count_if(
            F.col("loaded_at") >= add_seconds("ts", BUCKET_SECONDS + 60 * minutes)
        )
        for minutes in SWEPT_GRACE_MINUTES
    }
    return (
        read_bucketed_actions(spark, data_dir, period)
        .groupBy("service", "ts")
        .agg(
            F.count("*").alias("row_count"),
            explode_rows(["grace_minutes", "late_rows"], late_counts.items()),
        )
        .groupBy("service", "grace_minutes")
        .agg(
            *sum_columns("row_count", "late_rows"),
            (F.sum("late_rows") / F.sum("row_count")).alias("late_share"),
            F.count_if(F.col("late_rows") > 0).alias("incomplete_buckets"),
        )
    )


def read_bucketed_actions(
    spark: SparkSession, data_dir: str, period: Period | None
) -> DataFrame:
    """Read and union both action tables, adding the ``service`` and bucket ``ts`` columns."""
    return series.with_bucket(
        union_service_actions(
            FEED.read(spark, data_dir, period), MESSAGES.read(spark, data_dir, period)
        )
    )


def _add_time_labels(buckets: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    labels = [utc_day("ts").alias("event_date"), format_time_of_day("ts").alias("hm")]
    return buckets.select("ts", *labels, *metrics).orderBy("ts")

"""Outage detection: consecutive buckets in which a service has no rows.

The alert rule skips empty buckets, so it cannot detect a total outage. Both services are
monitored from the app's first bucket to its last, so an outage can also occur at either end of
that range. An ongoing outage has a null ``silent_until``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.calendar import (
    BUCKET_SECONDS,
    DAY_SECONDS,
    HOUR_SECONDS,
    Period,
    add_seconds,
    current_bucket_start,
)
from feedgauge.functions.counters import has_user, total, sum_columns
from feedgauge.functions.generators import explode_rows
from feedgauge.operators.activity import FEED_SERVICE, MESSENGER_SERVICE
from feedgauge.operators.joins import lookup_join, union_by_name
from feedgauge.plans.monitoring.metrics import read_bucketed_actions
from feedgauge.sources.storage import materialize

_OUTAGE = ["service", "silent_from"]


def service_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """List each outage with the service's row counts in the buckets just before and after it, if any.

    Pass the current time as ``until`` to detect an ongoing outage of both services: every bucket
    completed by then is checked.
    """
    return _find_activity_gaps(
        _count_rows_per_bucket(read_bucketed_actions(spark, data_dir, period)), until
    )


def service_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each outage's impact: rows and users in the hour before and after it, and returning users.

    ``rows_week_before`` estimates the lost traffic from the same interval a week earlier.
    """
    actions = read_bucketed_actions(spark, data_dir, None).select(
        "service", "ts", "user_id"
    )
    bucket_counts = _count_rows_per_bucket(actions)
    gaps = _find_activity_gaps(bucket_counts, None).drop("rows_before", "rows_after")
    outages = materialize(
        gaps.withColumn(
            "end", add_seconds("silent_from", F.col("buckets") * BUCKET_SECONDS)
        )
    )
    return (
        outages.drop("end")
        .join(_activity_around_outages(outages, actions), _OUTAGE, "left")
        .join(_prior_week_baseline(outages, bucket_counts), _OUTAGE)
        .fillna(0)
    )


def _count_rows_per_bucket(actions: DataFrame) -> DataFrame:
    return materialize(
        actions.groupBy("service", "ts").agg(F.count("*").alias("row_count"))
    )


def _find_activity_gaps(bucket_counts: DataFrame, until: datetime | None) -> DataFrame:
    """Find gaps between each service's non-empty buckets, using sentinel rows to detect gaps at either end."""
    range_end = F.greatest(
        add_seconds(F.max("ts"), BUCKET_SECONDS),
        F.lit(until and current_bucket_start(until)),
    )
    bounds = [add_seconds(F.min("ts"), -BUCKET_SECONDS), range_end]
    sentinels = bucket_counts.agg(
        explode_rows(
            ["service", "ts"],
            [
                (service, ts)
                for service in (FEED_SERVICE, MESSENGER_SERVICE)
                for ts in bounds
            ],
        )
    )
    service_window = Window.partitionBy("service").orderBy("ts")
    next_ts, rows_after = (
        F.lead(name).over(service_window) for name in ("ts", "row_count")
    )
    return (
        union_by_name(bucket_counts, sentinels)
        .select(
            "service",
            add_seconds("ts", BUCKET_SECONDS).alias("silent_from"),
            F.when(rows_after.isNotNull(), next_ts).alias("silent_until"),
            F.floor(
                (F.unix_seconds(next_ts) - F.unix_seconds("ts")) / BUCKET_SECONDS - 1
            ).alias("buckets"),
            F.col("row_count").alias("rows_before"),
            rows_after.alias("rows_after"),
        )
        .filter(F.col("buckets") > 0)
    )


def _activity_around_outages(outages: DataFrame, actions: DataFrame) -> DataFrame:
    """Count rows and users around each outage, aggregating only the eight surrounding buckets per user."""
    offsets = range(0, HOUR_SECONDS, BUCKET_SECONDS)
    window_starts = {
        True: add_seconds("silent_from", -HOUR_SECONDS),
        False: F.col("end"),
    }
    buckets = [
        (is_before, add_seconds(start, offset))
        for is_before, start in window_starts.items()
        for offset in offsets
    ]
    bucket_lookup = outages.select(*_OUTAGE, explode_rows(["is_before", "ts"], buckets))

    def count_active_users(row_count: Column) -> Column:
        return F.count_if(has_user() & (row_count > 0))

    return (
        lookup_join(
            actions,
            bucket_lookup,
            ["service", "ts"],
            len(buckets) * outages.count(),
            "inner",
        )
        .groupBy(*_OUTAGE, "user_id")
        .agg(
            F.count_if("is_before").alias("rows_before"),
            F.count_if(~F.col("is_before")).alias("rows_after"),
        )
        .groupBy(*_OUTAGE)
        .agg(
            *sum_columns("rows_before"),
            count_active_users(F.col("rows_before")).alias("users_before"),
            *sum_columns("rows_after"),
            count_active_users(F.col("rows_after")).alias("users_after"),
            count_active_users(F.least("rows_before", "rows_after")).alias(
                "users_returned"
            ),
        )
    )


def _prior_week_baseline(outages: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    """Count the rows in each outage's interval one week earlier.

    Buckets are shifted forward a week and as-of joined to the latest outage, unless it has already ended.
    """
    shifted_counts = bucket_counts.withColumn("ts", add_seconds("ts", 7 * DAY_SECONDS))
    service_window = Window.partitionBy("service").orderBy("ts")
    return (
        union_by_name(shifted_counts, outages.withColumn("ts", F.col("silent_from")))
        .withColumns(
            {name: F.max(name).over(service_window) for name in ("silent_from", "end")}
        )
        .filter(F.col("ts") < F.col("end"))
        .groupBy(*_OUTAGE)
        .agg(total("row_count").alias("rows_week_before"))
    )

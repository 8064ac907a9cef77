"""Backtests of the alert rule over the full history, for charting, tuning and root cause analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.defaults import ALERT_RULE
from feedgauge.functions.counters import (
    has_user,
    is_like,
    is_view,
    count_views_and_likes,
)
from feedgauge.functions.generators import SEGMENT_COLUMNS
from feedgauge.operators import bands, series
from feedgauge.operators.activity import with_event_date
from feedgauge.operators.bands import AlertRule
from feedgauge.operators.cube import aggregate_user_segments
from feedgauge.operators.joins import broadcast_if_small, lookup_join, union_by_name
from feedgauge.sources.storage import materialize
from feedgauge.sources.tables import FEED, MESSAGES

SWEPT_WIDTHS = (1, 2, 3, 4, 6)
SWEPT_HISTORIES = (3, 5, 7, 9, 13)
WATCHED_DIMENSIONS = ("os", "gender", "exp_group")


def anomaly_bands(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = ALERT_RULE
) -> DataFrame:
    """Return chart data for each metric, with its rolling quartiles and centred, smoothed band."""
    chart = rule.chart(_read_metric_history(spark, data_dir), ["metric"])
    return chart.select("metric", "ts", "value", "q25", "q75", "low", "up")


def anomaly_backtest(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = ALERT_RULE
) -> DataFrame:
    """Replay the alert job, evaluating every historical bucket without lookahead."""
    evaluated = rule.judge(_read_metric_history(spark, data_dir), ["metric"])
    return evaluated.select("metric", "ts", "value", "low", "up", "is_alert", "change")


def alert_episodes(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = ALERT_RULE
) -> DataFrame:
    """Merge consecutive alerts in the same direction into incidents, so each failure is reported once."""
    return bands.merge_consecutive_alerts(
        rule.judge(_read_metric_history(spark, data_dir), ["metric"]), ["metric"]
    )


def alert_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each band width ``a`` and history length ``n`` would have raised."""
    history = materialize(_read_metric_history(spark, data_dir))
    quartile_sums = union_by_name(
        *[
            bands.sum_quartiles(history, ["metric"], "ts", n).withColumn("n", F.lit(n))
            for n in SWEPT_HISTORIES
        ]
    )
    parameter_grid = quartile_sums.withColumn("a", F.explode(F.lit(list(SWEPT_WIDTHS))))
    return (
        bands.with_alert_band(parameter_grid, F.col("a"))
        .groupBy("metric", "a", "n")
        .agg(
            F.count("low").alias("checked"),
            F.count_if(bands.direction() == bands.LOW).alias("alerts_low"),
            F.count_if(bands.direction() == bands.HIGH).alias("alerts_high"),
        )
    )


def anomaly_by_segment(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = ALERT_RULE
) -> DataFrame:
    """List alerts per OS, gender and experiment group, to catch failures limited to one segment.

    A segment's series is zero-filled for buckets where the feed had activity but the segment had none.
    """
    feed = series.with_bucket(FEED.read(spark, data_dir).filter(has_user()))
    segment_metrics = materialize(
        aggregate_user_segments(feed, ["ts"], WATCHED_DIMENSIONS).withColumnRenamed(
            "users", "users_feed"
        )
    )
    bucket_index = materialize(series.index_buckets(segment_metrics))
    bucket_count = bucket_index.count()
    bucket_index = broadcast_if_small(bucket_index, bucket_count)
    sparse = segment_metrics.dropna(subset="dimension_value").join(bucket_index, "ts")
    padded = series.pad_with_zeros(
        sparse,
        SEGMENT_COLUMNS,
        series.FEED_METRICS,
        F.lit(bucket_count - 1),
        rule.reach,
    )
    alerts = rule.alerts(
        series.long_form(padded, series.FEED_METRICS),
        [*SEGMENT_COLUMNS, "metric"],
        "step",
    )
    return alerts.join(bucket_index, "step").select(
        *SEGMENT_COLUMNS, "metric", "ts", "value", "low", "up"
    )


def alert_top_users(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = ALERT_RULE, places: int = 3
) -> DataFrame:
    """Return the top contributing users for each spike alert, to distinguish bots from organic traffic.

    Alerts are detected from bucket totals first, so only the flagged buckets are aggregated per user.
    """
    feed = series.with_bucket(FEED.read(spark, data_dir).filter(has_user()))
    history = series.long_form(
        feed.groupBy("ts").agg(*count_views_and_likes()), ["views", "likes"]
    )
    spikes = rule.judge(history, ["metric"]).filter(F.col("direction") == bands.HIGH)
    actions = feed.select(
        F.when(is_view(), "views").when(is_like(), "likes").alias("metric"),
        "ts",
        "user_id",
    )
    rank_window = Window.partitionBy("metric", "ts").orderBy(
        F.desc("actions"), "user_id"
    )
    return (
        lookup_join(
            actions,
            spikes.select("metric", "ts", "value"),
            ["metric", "ts"],
            how="inner",
        )
        .groupBy("metric", "ts", "value", "user_id")
        .agg(F.count("*").alias("actions"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("metric", "ts", "place", "user_id", "actions", "value")
        .withColumn("share", F.col("actions") / F.col("value"))
    )


def user_daily_anomalies(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = ALERT_RULE
) -> DataFrame:
    """Find days when a user's action count fell outside the band computed from their own active days."""
    daily_counts = (
        with_event_date(FEED.read(spark, data_dir).filter(has_user()))
        .groupBy("user_id", "event_date")
        .agg(F.count("*").alias("value"))
    )
    alerts = rule.alerts(daily_counts, ["user_id"], "event_date")
    return alerts.select(
        "user_id",
        "event_date",
        F.col("value").alias("actions"),
        "low",
        "up",
        "direction",
    )


def _read_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.monitoring_series(
        FEED.read(spark, data_dir), MESSAGES.read(spark, data_dir)
    )

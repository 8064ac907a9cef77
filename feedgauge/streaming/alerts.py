"""Streaming evaluation of the metric alert rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.defaults import ALERT_RULE
from feedgauge.functions.counters import has_user, sum_columns, count_views_and_likes
from feedgauge.operators.activity import is_feed_action
from feedgauge.operators.bands import AlertRule
from feedgauge.operators.series import (
    FEED_METRICS,
    MESSAGE_METRICS,
    long_form,
    with_bucket,
)
from feedgauge.plans.monitoring.alerts import alert_text
from feedgauge.sources.sinks import Outbox
from feedgauge.streaming.inputs import read_app_stream, bucket_close_time, is_on_time
from feedgauge.streaming.runner import StreamTable

_ALERT = ("metric", "ts", "value", "low", "up")


def stream_metric_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: AlertRule = ALERT_RULE,
    more_input: bool = False,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Emit each alert once, when its bucket closes, and return all alerts emitted so far.

    The five metrics are computed from on-time rows and stored in ``alert_metrics``. Each stream must
    arrive in ``loaded_at`` order. A bucket closes when its stream passes the end of its grace period,
    and its alerts are then permanently appended to ``outbox/live_alerts/final``.

    Buckets still open at the end of the input are evaluated on their partial data, unless
    ``more_input`` is set. Their alerts go to ``outbox/live_alerts/provisional``, which the next
    run overwrites.
    """
    table = StreamTable.open(spark, out_dir, "alert_metrics")
    outbox, final_outbox = (
        Outbox(spark, table.folder, channel)
        for channel in ("live_alerts", "live_alerts/final")
    )

    def detect_alerts(metrics_df: DataFrame) -> DataFrame:
        # Track progress per stream so an idle message stream does not delay feed alerts.
        is_open = bucket_close_time("ts") > F.max("loaded_at").over(
            Window.partitionBy("metric")
        )
        alerts_df = rule.alerts(
            metrics_df.withColumn("provisional", is_open), ["metric"]
        )
        return alerts_df.select(*_ALERT, "provisional", alert_text().alias("message"))

    def emit_final_alerts(metrics_df: DataFrame) -> None:
        alerts_df = detect_alerts(metrics_df)
        outbox.post(alerts_df.limit(0), "provisional")
        final_outbox.add_new(
            alerts_df.filter(~F.col("provisional")), identity=["metric", "ts"]
        )

    on_time_df = with_bucket(
        read_app_stream(spark, data_dir, files_per_batch).filter(is_on_time())
    )
    projected_df = on_time_df.select(
        "service", "ts", "user_id", "action", "reciever_id", "loaded_at"
    )
    alerts_df = detect_alerts(
        table.maintain_buckets(
            projected_df,
            _aggregate_by_user,
            _aggregate_bucket_metrics,
            then=emit_final_alerts,
        )
    )
    if more_input:
        alerts_df = alerts_df.filter(~F.col("provisional"))
    outbox.post(alerts_df.filter("provisional"), "provisional")
    return alerts_df.select(*_ALERT)


def _aggregate_by_user(rows: DataFrame) -> DataFrame:
    return rows.groupBy("service", "ts", "user_id").agg(
        *count_views_and_likes(has_user()),
        F.count("reciever_id").alias("reciver_msg"),
        F.max("loaded_at").alias("loaded_at"),
    )


def _aggregate_bucket_metrics(users: DataFrame) -> DataFrame:
    """Aggregate each service's metrics per bucket, along with the bucket's latest ``loaded_at``."""
    distinct_users = F.count_distinct("user_id")
    buckets_df = users.groupBy("service", "ts").agg(
        distinct_users.alias("users_feed"),
        distinct_users.alias("users_msg"),
        *sum_columns("views", "likes", "reciver_msg"),
        F.max("loaded_at").alias("loaded_at"),
    )
    metrics_df = long_form(buckets_df, FEED_METRICS + MESSAGE_METRICS)
    return metrics_df.filter(
        F.col("metric").isin(*FEED_METRICS) == is_feed_action()
    ).drop("service")

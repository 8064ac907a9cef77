"""The alert job that runs every 15 minutes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.defaults import ALERT_RULE, RUN_TIME
from feedgauge.functions.calendar import Period, current_bucket_start
from feedgauge.functions.text import format_two_decimals
from feedgauge.operators.bands import AlertRule
from feedgauge.operators.series import monitoring_series
from feedgauge.session import run_concurrently
from feedgauge.sources.sinks import Outbox, replace_table
from feedgauge.sources.storage import materialize, resolve_warehouse_dir
from feedgauge.sources.tables import FEED, MESSAGES


def metric_alert_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    rule: AlertRule = ALERT_RULE,
    alerts_only: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Check each metric's latest completed bucket against its alert band and build a message.

    The job looks back to the start of yesterday. It posts one message per metric, with its alert
    flag, to ``outbox/alerts`` and writes the chart data to ``alert_charts``. Both are keyed by the
    15-minute bucket, so retries are idempotent and send no duplicate notifications. With
    ``alerts_only``, messages are posted only for metrics that triggered an alert.
    """
    cutoff = current_bucket_start(run_time)
    lookback_period = Period(cutoff.date() - timedelta(days=1), cutoff.date())
    feed, messages = (
        table.read(spark, data_dir, lookback_period).filter(F.col("time") < cutoff)
        for table in (FEED, MESSAGES)
    )
    series = materialize(monitoring_series(feed, messages))

    latest_checks = (
        rule.judge(series, ["metric"])
        .withColumn("latest", F.max("ts").over(Window.partitionBy("metric")))
        .filter(F.col("ts") == F.col("latest"))
        .select(
            "metric",
            "ts",
            "value",
            "low",
            "up",
            "is_alert",
            "change",
            alert_text().alias("message"),
        )
    )
    chart = rule.chart(series, ["metric"]).select("metric", "ts", "value", "low", "up")
    warehouse_dir = resolve_warehouse_dir(spark, out_dir)
    run_key = f"run={cutoff:%Y%m%dT%H%M}"
    run_concurrently(
        spark,
        lambda: replace_table(chart, warehouse_dir, f"alert_charts/{run_key}"),
        lambda: Outbox(spark, warehouse_dir, "alerts").post(
            latest_checks.filter("is_alert") if alerts_only else latest_checks, run_key
        ),
    )
    return latest_checks


def alert_text() -> Column:
    """Format the notification message for a row returned by :meth:`AlertRule.judge`."""
    return F.format_string(
        "%s %s: current value %s, change from the previous value %s",
        F.when(F.col("is_alert"), "ALERT").otherwise("OK"),
        "metric",
        format_two_decimals(F.col("value")),
        format_two_decimals(F.col("change") * 100, "%"),
    )

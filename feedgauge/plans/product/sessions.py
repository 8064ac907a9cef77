"""Sessionize each user's activity across the feed and the messenger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.calendar import add_seconds, bucket_start, utc_day
from feedgauge.functions.counters import has_user, sum_columns, count_views_and_likes
from feedgauge.operators.activity import union_service_actions, is_feed_action
from feedgauge.sources.sinks import replace_table
from feedgauge.sources.storage import resolve_warehouse_dir
from feedgauge.sources.tables import FEED, MESSAGES

_COUNTERS = ("events", "views", "likes", "messages_sent")


def app_sessions_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``app_sessions``: one row per session, with its start time, end time and event counts.

    A session ends after ``gap_minutes`` of inactivity across both services; receiving a message does
    not count as activity. A late-arriving event can merge two sessions and renumber all later ones,
    so each refresh overwrites the whole table.

    A session boundary cannot fall within a tumbling window as long as the gap. Events are therefore
    pre-aggregated per window before the shuffle, so even the busiest user has at most one row per window.
    """
    if gap_minutes < 1:
        raise ValueError("the gap must be at least a minute")
    gap_seconds = 60 * gap_minutes
    user_window = Window.partitionBy("user_id").orderBy("first")
    is_same_session = F.col("first") < add_seconds(
        F.lag("last").over(user_window), gap_seconds
    )
    sessions = (
        union_service_actions(
            FEED.read(spark, data_dir), MESSAGES.read(spark, data_dir)
        )
        .filter(has_user())
        .groupBy("user_id", bucket_start(seconds=gap_seconds))
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.count("*").alias("events"),
            *count_views_and_likes(),
            F.count_if(~is_feed_action()).alias("messages_sent"),
        )
        .withColumn("opens", ~is_same_session.eqNullSafe(True))
        .withColumn("session_no", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            utc_day(F.min("first")).alias("event_date"),
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            *sum_columns(*_COUNTERS),
        )
    )
    return replace_table(
        sessions, resolve_warehouse_dir(spark, out_dir), "app_sessions"
    )

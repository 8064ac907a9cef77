"""Daily per-user activity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.calendar import EPOCH_DAY, Period
from feedgauge.functions.counters import (
    PROFILE_COLUMNS,
    has_user,
    total,
    sum_columns,
    count_views_and_likes,
)
from feedgauge.functions.sketches import estimate_distinct_count
from feedgauge.operators.activity import (
    count_daily_messages,
    explode_message_directions,
    with_event_date,
)
from feedgauge.operators.joins import full_outer_join, union_by_name
from feedgauge.operators.slices import USER_DAY_KEYS
from feedgauge.sources.sinks import USER_DAILY_ACTIVITY_TABLE, overwrite_date_partitions
from feedgauge.sources.storage import resolve_warehouse_dir
from feedgauge.sources.tables import FEED, MESSAGES

# 2**14 HLL registers give a standard error of 0.8%; counts are exact in practice up to hundreds of contacts.
_CONTACT_SKETCH_BITS = 14


def message_user_daily(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Build the daily message extract with each user's sent and received counts.

    The schema follows the archived extracts. Sent and received messages are each aggregated by
    sender profile, then full outer joined on user and day. Users who only received messages have
    no profile and get the extracts' placeholder values: 1970-01-01, 0, 0 and an empty OS.

    Aggregating before the join bounds a user's row count by the number of profiles rather than
    messages. Skewed users with many profiles are spread across multiple tasks.
    """
    sent_df, received_df = count_daily_messages(
        with_event_date(MESSAGES.read(spark, data_dir, period)), by_sender_profile=True
    )
    joined_df = full_outer_join(sent_df, received_df, USER_DAY_KEYS)
    placeholders = {"event_date": EPOCH_DAY, "gender": 0, "age": 0, "os": ""}
    filled_columns = {
        name: F.when(F.col("messages_sent").isNull(), placeholder).otherwise(
            F.col(name)
        )
        for name, placeholder in placeholders.items()
    }
    count_columns = [
        "messages_received",
        "messages_sent",
        "users_received",
        "users_sent",
    ]
    return (
        joined_df.withColumns({"run_day": F.col("event_date"), **filled_columns})
        .fillna(0, count_columns)
        .select("run_day", *USER_DAY_KEYS, *PROFILE_COLUMNS, *count_columns)
    )


def user_daily_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one row per user and day with all feed and messenger counts, for users of either service.

    Partial counts from both services are unioned and summed to avoid an outer join.
    """
    feed_df = with_event_date(FEED.read(spark, data_dir, period).filter(has_user()))
    daily_feed_df = feed_df.groupBy(*USER_DAY_KEYS).agg(*count_views_and_likes())
    conversations_df = (
        with_event_date(MESSAGES.read(spark, data_dir, period))
        .groupBy(*USER_DAY_KEYS, "reciever_id")
        .agg(F.count("*").alias("messages"))
    )
    message_aggs = []
    for direction in ("sent", "received"):
        matches_direction = F.col("direction") == direction
        message_aggs += [
            total(F.when(matches_direction, F.col("messages"))).alias(
                f"messages_{direction}"
            ),
            F.count(F.when(matches_direction, F.col("contact"))).alias(
                f"users_{direction}"
            ),
        ]
    activity_df = (
        union_by_name(
            daily_feed_df,
            explode_message_directions(conversations_df, "event_date", "messages"),
        )
        .groupBy(*USER_DAY_KEYS)
        .agg(
            (F.count("views") > 0).alias("in_feed"),
            *sum_columns("views", "likes"),
            *message_aggs,
        )
    )
    return overwrite_date_partitions(
        activity_df,
        resolve_warehouse_dir(spark, out_dir),
        USER_DAILY_ACTIVITY_TABLE,
        period,
    )


def message_contacts_approx(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Count each user's daily messages exactly and estimate their distinct contacts with HyperLogLog.

    Sketches are merged before the shuffle, so even a hot key such as a help desk account costs only
    a few kilobytes per task. The job needs one shuffle, whereas an exact distinct count needs two.
    """
    approx_contacts = estimate_distinct_count(
        F.hll_sketch_agg("contact", _CONTACT_SKETCH_BITS)
    )
    return (
        explode_message_directions(
            with_event_date(MESSAGES.read(spark, data_dir, period)), "event_date"
        )
        .groupBy("event_date", "direction", "user_id")
        .agg(F.count("*").alias("messages"), approx_contacts.alias("contacts"))
    )

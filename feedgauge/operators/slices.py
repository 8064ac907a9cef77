"""Join feed and messenger activity per user and slice it by gender, age and OS."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.counters import (
    PROFILE_COLUMNS,
    has_profile,
    has_user,
    sum_columns,
)
from feedgauge.operators.activity import (
    count_daily_messages,
    profile_days,
    with_event_date,
)
from feedgauge.operators.joins import lookup_join

USER_DAY_KEYS = ("event_date", "user_id")
PROFILE_DAY_KEYS = (*USER_DAY_KEYS, *PROFILE_COLUMNS)
COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)

# Records each day's counting rule in the slices table. Days with different rules are not comparable.
COUNTING_RULE_COLUMN = "counted"
ONCE = "once"
PER_SENDER_PROFILE = "per_sender_profile"


def join_services(
    daily_feed_df: DataFrame, sent_df: DataFrame, received_df: DataFrame
) -> DataFrame:
    """Return all counters for users active in both services on the same day with the same complete profile.

    ``daily_feed_df`` and ``sent_df`` have one row per day, user and profile; ``received_df`` has one per
    day and user. Only users with very many profiles can be hot keys, and those keys are salted.
    """
    is_complete = has_user() & has_profile()
    messaging_df = lookup_join(
        sent_df.filter(is_complete), received_df, USER_DAY_KEYS, received_df.count()
    ).fillna(0)
    return daily_feed_df.filter(is_complete).join(messaging_df, list(PROFILE_DAY_KEYS))


def join_activity(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Aggregate raw actions and join them with :func:`join_services`, counting each action once."""
    return join_services(
        profile_days(feed_df), *count_daily_messages(with_event_date(messages_df))
    )


def join_activity_legacy(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Join activity using the legacy counting rule of the slice table's history.

    That rule counts a user once per distinct profile among the senders who messaged them,
    which inflates their own views, likes and sent messages, and leaves the contact counters at 0.
    The fan-out is reproduced by multiplying the counters rather than by duplicating rows.
    """
    sent_df, by_profile_df = count_daily_messages(
        with_event_date(messages_df), by_sender_profile=True
    )
    received_df = by_profile_df.groupBy(*USER_DAY_KEYS).agg(
        *sum_columns("messages_received"), F.count("*").alias("sender_profiles")
    )
    fanout = F.greatest("sender_profiles", F.lit(1))
    return join_services(profile_days(feed_df), sent_df, received_df).select(
        *PROFILE_DAY_KEYS,
        (F.col("views") * fanout).alias("views"),
        (F.col("likes") * fanout).alias("likes"),
        "messages_received",
        (F.col("messages_sent") * fanout).alias("messages_sent"),
    )


def join_extracts(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Sum the counters over a many-to-many join of feed and message extracts on day, user and profile.

    Each side is pre-aggregated and multiplied by the other side's row count, so duplicate
    keys do not cause a join explosion.
    """

    def pre_aggregate(df: DataFrame, count_col: str, *counters: str) -> DataFrame:
        complete_df = df.dropna(
            subset=[name for name in df.columns if name in PROFILE_DAY_KEYS + COUNTERS]
        )
        return complete_df.groupBy(*PROFILE_DAY_KEYS).agg(
            F.count("*").alias(count_col), *sum_columns(*counters)
        )

    feed_totals_df = pre_aggregate(feed_df, "feed_lines", "views", "likes")
    message_totals_df = pre_aggregate(
        messages_df, "message_lines", "messages_received", "messages_sent"
    )
    return feed_totals_df.join(message_totals_df, list(PROFILE_DAY_KEYS)).select(
        *PROFILE_DAY_KEYS,
        (F.col("views") * F.col("message_lines")).alias("views"),
        (F.col("likes") * F.col("message_lines")).alias("likes"),
        (F.col("messages_received") * F.col("feed_lines")).alias("messages_received"),
        (F.col("messages_sent") * F.col("feed_lines")).alias("messages_sent"),
    )


def slice_by_profile(
    activity_df: DataFrame, dimensions: tuple[str, ...] = PROFILE_COLUMNS
) -> DataFrame:
    """Sum the counters per day and dimension value in one pass. Missing counters default to 0."""
    missing_counters = {
        name: F.lit(0).cast("long")
        for name in COUNTERS
        if name not in activity_df.columns
    }
    grouping_sets = [["event_date", name] for name in dimensions]
    dimension = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    dimension_value = F.coalesce(*[F.col(name).cast("string") for name in dimensions])
    return (
        activity_df.withColumns(missing_counters)
        .groupingSets(grouping_sets, "event_date", *dimensions)
        .agg(dimension.alias("dimension"), *sum_columns(*COUNTERS))
        .select(
            "event_date",
            "dimension",
            dimension_value.alias("dimension_value"),
            *COUNTERS,
        )
    )

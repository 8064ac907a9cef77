"""Per-user and per-day aggregations, the first step of most jobs.

All of them are plain aggregations, so Spark applies map-side partial aggregation before the shuffle.
Even a skewed account with a third of all rows reaches the next stage as one row per input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.calendar import utc_day
from feedgauge.functions.counters import (
    PROFILE_COLUMNS,
    ctr,
    has_user,
    count_views_and_likes,
)
from feedgauge.functions.generators import explode_rows
from feedgauge.operators.arms import ExperimentGroups
from feedgauge.operators.joins import union_by_name
from feedgauge.sources.storage import materialize

FEED_SERVICE = "feed"
MESSENGER_SERVICE = "messenger"


def with_event_date(actions: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of each action."""
    return actions.withColumn("event_date", utc_day())


def union_service_actions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union feed and message actions (batch or streaming), tagging each row with its ``service``."""
    return union_by_name(
        feed.withColumn("service", F.lit(FEED_SERVICE)),
        messages.withColumn("service", F.lit(MESSENGER_SERVICE)),
    )


def is_feed_action() -> Column:
    """Return a predicate matching the feed rows of :func:`union_service_actions`."""
    return F.col("service") == FEED_SERVICE


def aggregate_user_metrics(feed: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``views``, ``likes`` and ``ctr`` per ``keys`` and logged-in user."""
    counts = (
        feed.filter(has_user()).groupBy(*keys, "user_id").agg(*count_views_and_likes())
    )
    return counts.withColumn("ctr", ctr())


def aggregate_group_members(
    feed: DataFrame, groups: ExperimentGroups | None = None, *keys: Column | str
) -> DataFrame:
    """Run :func:`aggregate_user_metrics` per ``exp_group``, for two ``groups`` (adding ``arm``) or for all.

    A user who appears in two groups is counted in each, using only that group's rows.
    """
    if groups is None:
        return aggregate_user_metrics(
            feed.filter(F.col("exp_group").isNotNull()), *keys, "exp_group"
        )
    user_metrics = aggregate_user_metrics(
        feed.filter(groups.holds()), *keys, "exp_group"
    )
    return user_metrics.withColumn("arm", groups.arm())


def filter_viewers(user_metrics: DataFrame) -> DataFrame:
    """Keep users with at least one view, for whom CTR is defined."""
    return user_metrics.filter(F.col("views") > 0)


def count_users_by_likes_and_views(user_metrics: DataFrame, *keys: str) -> DataFrame:
    """Count ``users`` per ``keys``, ``likes`` and ``views``, which yields far fewer rows than users."""
    return user_metrics.groupBy(*keys, "likes", "views").agg(
        F.count("*").alias("users")
    )


def repartition_by_user(counts: DataFrame) -> DataFrame:
    """Repartition by ``user_id`` so that downstream per-user steps need no shuffle.

    Most useful just before an explode. Pass aggregated counts, never raw actions, to avoid skew: the
    date range bounds the number of aggregated rows for even the most active account.
    """
    return counts.repartition("user_id")


def profile_days(feed: DataFrame) -> DataFrame:
    """Count ``views`` and ``likes`` per day, user and profile. Null keys form their own groups."""
    return (
        with_event_date(feed)
        .groupBy("event_date", "user_id", *PROFILE_COLUMNS)
        .agg(*count_views_and_likes())
    )


def active_days(actions: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``user_id`` and ``event_date``."""
    return (
        with_event_date(actions.filter(has_user()))
        .select("user_id", "event_date")
        .distinct()
    )


def aggregate_daily_totals(feed: DataFrame) -> DataFrame:
    """Aggregate ``users``, ``views``, ``likes`` and ``ctr`` per day, including logged-out actions."""
    user_count = F.count_distinct("user_id").alias("users")
    daily_totals = (
        with_event_date(feed)
        .groupBy("event_date")
        .agg(user_count, *count_views_and_likes())
    )
    return daily_totals.withColumn("ctr", ctr())


def count_daily_messages(
    messages: DataFrame, by_sender_profile: bool = False, copies: Column | int = 1
) -> tuple[DataFrame, DataFrame]:
    """Count messages sent and received per user and ``event_date`` in a single scan of ``messages``.

    The first DataFrame has ``messages_sent`` and ``users_sent`` (distinct receivers) per profile. The
    second has ``messages_received`` and ``users_received``, split into one row per sender profile if
    ``by_sender_profile`` is set. Each input row counts as ``copies`` messages.

    Both are derived from the same distinct conversations, which are materialized once.
    """
    conversations = materialize(
        messages.groupBy("event_date", "user_id", "reciever_id", *PROFILE_COLUMNS).agg(
            F.sum(F.lit(copies)).alias("messages")
        )
    )
    exploded = explode_message_directions(
        conversations, "event_date", "messages", *PROFILE_COLUMNS
    )

    def aggregate_direction(direction: str, profile_cols: tuple[str, ...]) -> DataFrame:
        # Contacts are already distinct within a profile, but a contact may appear under several profiles.
        contact_count = (
            F.count("contact") if profile_cols else F.count_distinct("contact")
        )
        return (
            exploded.filter(F.col("direction") == direction)
            .groupBy("event_date", "user_id", *profile_cols)
            .agg(
                F.sum("messages").alias(f"messages_{direction}"),
                contact_count.alias(f"users_{direction}"),
            )
        )

    received = aggregate_direction(
        "received", PROFILE_COLUMNS if by_sender_profile else ()
    )
    return materialize(aggregate_direction("sent", PROFILE_COLUMNS)), materialize(
        received.drop(*PROFILE_COLUMNS)
    )


def explode_message_directions(
    messages: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Explode each message into a sender row and a receiver row with ``direction, user_id, contact``."""
    sender = F.col("user_id")
    receiver = F.col("reciever_id")
    directions = explode_rows(
        ["direction", "user_id", "contact"],
        [("sent", sender, receiver), ("received", receiver, sender)],
    )
    return messages.select(*passthrough_cols, directions).filter(has_user())

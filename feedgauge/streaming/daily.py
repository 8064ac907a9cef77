"""Streaming daily aggregates. Late rows update the results for their event date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.counters import (
    PROFILE_COLUMNS,
    has_user,
    sum_columns,
    count_views_and_likes,
)
from feedgauge.functions.generators import explode_rows
from feedgauge.operators.activity import (
    active_days,
    is_feed_action,
    count_daily_messages,
    profile_days,
    with_event_date,
)
from feedgauge.operators.joins import union_by_name
from feedgauge.operators.slices import (
    ONCE,
    PROFILE_DAY_KEYS,
    COUNTING_RULE_COLUMN,
    join_services,
    slice_by_profile,
)
from feedgauge.sources.sinks import DATE_COLUMN, SLICES_TABLE
from feedgauge.sources.tables import FEED
from feedgauge.streaming.inputs import read_app_stream
from feedgauge.streaming.runner import StreamTable, empty_batch, filter_to_batch_users

# Number of user ID hash partitions in the first-seen ledger.
_USER_SHARDS = 16


def stream_daily_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update ``feed_user_daily`` with views and likes per day, user and profile."""
    feed_df = (
        FEED.stream(spark, data_dir, files_per_batch)
        .filter(has_user())
        .select("time", "user_id", "action", *PROFILE_COLUMNS)
    )
    return StreamTable.open(spark, out_dir, "feed_user_daily").maintain_days(
        feed_df, profile_days, _feed_totals
    )


def stream_daily_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update the gender, age and OS ``slices`` incrementally instead of in a daily batch load.

    A user's feed actions and messages are joined from the stored daily counts, regardless of arrival order.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        count_exprs = [F.count("*").alias("row_count"), *count_views_and_likes()]
        return (
            with_event_date(batch_df)
            .groupBy(*PROFILE_DAY_KEYS, "service", "reciever_id")
            .agg(*count_exprs)
        )

    def merge_partials(parts: DataFrame) -> DataFrame:
        sent_df, received_df = count_daily_messages(
            parts.filter(~is_feed_action()), copies=F.col("row_count")
        )
        joined_df = join_services(
            _feed_totals(parts.filter(is_feed_action())), sent_df, received_df
        )
        return slice_by_profile(joined_df).withColumn(COUNTING_RULE_COLUMN, F.lit(ONCE))

    actions_df = read_app_stream(spark, data_dir, files_per_batch)
    projected_df = actions_df.select(
        "service", "time", "user_id", "reciever_id", "action", *PROFILE_COLUMNS
    )
    return (
        StreamTable.open(spark, out_dir, SLICES_TABLE)
        .maintain_days(projected_df, aggregate_batch, merge_partials)
        .drop(COUNTING_RULE_COLUMN)
    )


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update ``active_users`` with daily active users, new users and users retained from the previous day.

    Each batch applies deltas for its own users to the stored counts. This requires their visits on
    adjacent days and their first-seen dates, which are kept in a separate ledger. When a late row moves
    a user's first-seen date earlier, the batch records +1 for the new date and -1 for the old one.
    """
    table = StreamTable.open(spark, out_dir, "active_users")
    feed_df = FEED.stream(spark, data_dir, files_per_batch).select("user_id", "time")
    empty_visits_df = active_days(empty_batch(feed_df))
    visits_ledger = table.ledger(empty_visits_df, "visits")
    first_seen_ledger = table.ledger(
        _first_seen_updates(empty_visits_df, empty_visits_df),
        "debuts",
        key="user_shard",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days, visits_df = visits_ledger.record(active_days(batch_df), batch_id)
        (shards,) = visits_df.agg(F.collect_set(_user_shard().cast("string"))).first()
        filter_users = filter_to_batch_users(visits_df)
        _, deltas_df = first_seen_ledger.record(
            _first_seen_updates(
                visits_df, filter_users(first_seen_ledger.read(shards, batch_id - 1))
            ),
            batch_id,
        )
        previous_df = filter_users(
            visits_ledger.read(
                _shift_dates(days, -1) | days | _shift_dates(days, 1), batch_id - 1
            )
        )
        updated_counts_df = union_by_name(
            _count_active_users(union_by_name(previous_df, visits_df)),
            deltas_df.select(DATE_COLUMN, "new_users"),
        )
        table.publish(
            table.adjust(
                _count_active_users(previous_df),
                updated_counts_df,
                [DATE_COLUMN],
                batch_id,
            )
        )

    table.for_each_batch(feed_df, process_batch)
    return table.read(_count_active_users(empty_visits_df))


def _feed_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*PROFILE_DAY_KEYS).agg(*sum_columns("views", "likes"))


def _first_seen_updates(visits_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    batch_date = F.col("first")
    stored_date = F.col("known")
    return (
        visits_df.groupBy("user_id")
        .agg(F.min(DATE_COLUMN).alias("first"))
        .join(
            first_seen_df.groupBy("user_id").agg(F.min(DATE_COLUMN).alias("known")),
            "user_id",
            "left",
        )
        .filter(stored_date.isNull() | (batch_date < stored_date))
        .select(
            "user_id",
            _user_shard().alias("user_shard"),
            explode_rows(
                [DATE_COLUMN, "new_users"], [(batch_date, 1), (stored_date, -1)]
            ),
        )
        .dropna(subset=DATE_COLUMN)
    )


def _user_shard() -> Column:
    return F.pmod(F.xxhash64("user_id"), _USER_SHARDS)


def _count_active_users(visits_df: DataFrame) -> DataFrame:
    """Count active and retained users per day. Visits duplicated across batches have a 0-day gap and count once."""
    gap_days = F.col("distance")
    previous_date = F.lag(DATE_COLUMN).over(
        Window.partitionBy("user_id").orderBy(DATE_COLUMN)
    )
    return (
        visits_df.withColumn(
            "distance", F.coalesce(F.datediff(DATE_COLUMN, previous_date), F.lit(-1))
        )
        .groupBy(DATE_COLUMN)
        .agg(
            F.count_if(gap_days != 0).alias("dau"),
            F.lit(0).cast("long").alias("new_users"),
            F.count_if(gap_days == 1).alias("from_day_before"),
        )
    )


def _shift_dates(days: set[str], by: int) -> set[str]:
    return {str(date.fromisoformat(day) + timedelta(days=by)) for day in days}

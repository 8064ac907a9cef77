"""Data quality audits for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.calendar import HOUR_SECONDS, add_seconds, utc_day_start
from feedgauge.functions.counters import (
    PROFILE_COLUMNS,
    has_user,
    is_like,
    is_view,
    total,
    sum_columns,
)
from feedgauge.operators.activity import union_service_actions, with_event_date
from feedgauge.operators.joins import lookup_join
from feedgauge.sources.storage import materialize
from feedgauge.sources.tables import FEED, MESSAGES, SLICE_HISTORY

# Counters whose daily totals must match across all dimensions.
_BALANCED = ("views", "likes", "messages_received", "messages_sent")
_MANY_LIKES = 10_000


def slices_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day of the slice table as missing, conflict, loaded_twice, incomplete or ok."""
    history_df = SLICE_HISTORY.read(spark, data_dir)
    versions_df = history_df.groupBy(*history_df.columns).agg(
        F.count("*").alias("copies")
    )
    slices_df = versions_df.groupBy("event_date", "dimension", "dimension_value").agg(
        total("copies").alias("slice_rows"),
        F.count("*").alias("versions"),
        *sum_columns(*_BALANCED),
    )
    # A dimension with no rows has null totals, so it fails the equality check.
    dimension_totals = [
        F.array(
            *[
                F.sum(F.when(F.col("dimension") == name, F.col(counter)))
                for name in PROFILE_COLUMNS
            ]
        )
        for counter in _BALANCED
    ]
    totals_match = [
        F.forall(values, lambda value: value == F.get(values, 0))
        for values in dimension_totals
    ]
    load_stats_df = slices_df.groupBy("event_date").agg(
        total("slice_rows").alias("slice_rows"),
        total(F.col("slice_rows") - F.col("versions")).alias("repeated_rows"),
        F.count_if(F.col("versions") > 1).alias("conflicting_slices"),
        F.forall(
            F.array(*totals_match), lambda is_match: is_match.eqNullSafe(True)
        ).alias("balanced"),
    )
    feed_counts_df = (
        with_event_date(FEED.read(spark, data_dir))
        .groupBy("event_date")
        .agg(F.count("*").alias("feed_rows"))
    )
    status = (
        F.when(F.col("slice_rows") == 0, "missing")
        .when(F.col("conflicting_slices") > 0, "conflict")
        .when(F.col("repeated_rows") > 0, "loaded_twice")
        .when(~F.col("balanced"), "incomplete")
        .otherwise("ok")
    )
    return (
        feed_counts_df.join(load_stats_df, "event_date", "full")
        .fillna(0)
        .withColumn("status", status)
        .drop("balanced")
    )


def late_rows_restatement(
    spark: SparkSession, data_dir: str, *, load_hour: int = 23
) -> DataFrame:
    """Report which days have late-arriving rows and what a reload would add.

    A day is loaded at ``load_hour`` UTC on the following day. ``users_changed`` counts users with any
    late row; ``users_missed`` counts users with only late rows, who are missing from the load entirely.
    """
    actions_df = union_service_actions(
        FEED.read(spark, data_dir), MESSAGES.read(spark, data_dir)
    )
    load_time = add_seconds(
        utc_day_start("event_date"), (24 + load_hour) * HOUR_SECONDS
    )
    user_stats_df = (
        with_event_date(actions_df)
        .groupBy("service", "event_date", "user_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("loaded_at") >= load_time).alias("late_rows"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )
    late_rows = F.col("late_rows")
    return user_stats_df.groupBy("service", "event_date").agg(
        *sum_columns("row_count", "late_rows"),
        (F.sum(late_rows) / F.sum("row_count")).alias("late_share"),
        F.count_if(has_user() & (late_rows > 0)).alias("users_changed"),
        F.count_if(has_user() & (late_rows == F.col("row_count"))).alias(
            "users_missed"
        ),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.sum(late_rows) > 0).alias("needs_reload"),
    )


def likes_without_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes per day that have no prior view of the same post by the same user.

    One aggregation finds the few (user, post) pairs that were liked before being viewed, and
    only the likes are then joined to them. It also keeps pairs with very many likes, so that
    the join can salt those hot keys.
    """
    feed_df = FEED.read(spark, data_dir).filter(
        has_user() & F.col("post_id").isNotNull()
    )
    join_keys = ["user_id", "post_id"]
    first_view = F.col("first_view")
    candidates_df = materialize(
        feed_df.filter(is_view() | is_like())
        .groupBy(*join_keys)
        .agg(
            F.min(F.when(is_view(), F.col("time"))).alias("first_view"),
            F.min(F.when(is_like(), F.col("time"))).alias("first_like"),
            F.count_if(is_like()).alias("pair_likes"),
        )
        .filter(
            first_view.isNull()
            | (F.col("first_like") < first_view)
            | (F.col("pair_likes") > _MANY_LIKES)
        )
    )
    likes_df = feed_df.filter(is_like()).select(*join_keys, "time")
    is_unmatched = F.isnotnull("pair_likes") & (
        first_view.isNull() | (F.col("time") < first_view)
    )
    return (
        with_event_date(
            lookup_join(likes_df, candidates_df, join_keys, candidates_df.count())
        )
        .groupBy("event_date")
        .agg(
            F.count("*").alias("likes"),
            F.count_if(is_unmatched).alias("unmatched_likes"),
            (F.count_if(is_unmatched) / F.count("*")).alias("unmatched_share"),
            F.count_distinct(F.when(is_unmatched, F.col("user_id"))).alias(
                "unmatched_users"
            ),
        )
    )

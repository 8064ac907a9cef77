"""Time series of the five monitoring metrics in 15-minute buckets.

A series has at most 96 rows per day regardless of action volume, so the size of a window over
a whole series depends on the date range rather than on the size of the input tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.calendar import (
    BUCKET_SECONDS,
    DAY_SECONDS,
    add_seconds,
    bucket_start,
    utc_day_start,
    utc_day,
)
from feedgauge.functions.counters import has_user, count_views_and_likes
from feedgauge.operators.joins import union_by_name
from feedgauge.operators.ordering import running_sums

BUCKETS_PER_DAY = DAY_SECONDS // BUCKET_SECONDS
FEED_METRICS = ("users_feed", "views", "likes")
# "reciver_msg" counts delivered messages; dashboards depend on this spelling.
MESSAGE_METRICS = ("users_msg", "reciver_msg")


def with_bucket(actions_df: DataFrame) -> DataFrame:
    """Add ``ts``, the start of the bucket in which an action happened."""
    return actions_df.withColumn("ts", bucket_start())


def aggregate_feed_by_bucket(feed_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the feed metrics of logged-in users by ``keys`` and non-empty bucket."""
    distinct_users = F.count_distinct("user_id").alias("users_feed")
    return (
        with_bucket(feed_df)
        .groupBy(*keys, "ts")
        .agg(distinct_users, *count_views_and_likes(has_user()))
    )


def aggregate_messages_by_bucket(messages_df: DataFrame) -> DataFrame:
    """Aggregate the messenger metrics for each non-empty bucket."""
    return (
        with_bucket(messages_df)
        .groupBy("ts")
        .agg(
            F.count_distinct("user_id").alias("users_msg"),
            F.count("reciever_id").alias("reciver_msg"),
        )
    )


def long_form(wide_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot the metric columns into ``metric, value`` rows, keeping all other columns."""
    id_cols = [name for name in wide_df.columns if name not in metrics]
    return wide_df.unpivot(id_cols, list(metrics), "metric", "value")


def monitoring_series(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Return all five metrics as ``ts, metric, value``, omitting each service's empty buckets."""
    return union_by_name(
        long_form(aggregate_feed_by_bucket(feed_df), FEED_METRICS),
        long_form(aggregate_messages_by_bucket(messages_df), MESSAGE_METRICS),
    )


def lag_by_distance(
    value: str, keys: Sequence[str], position: Column, distance: int
) -> Column:
    """Return ``value`` from the row at exactly ``position - distance`` in the series, or null if there is none."""
    return F.max(value).over(
        Window.partitionBy(*keys).orderBy(position).rangeBetween(-distance, -distance)
    )


def day_bucket_starts(day: Column | str) -> Column:
    """Return an array of the start timestamps of a day's 96 buckets."""
    offsets = F.sequence(F.lit(0), F.lit(BUCKETS_PER_DAY - 1))
    return F.transform(
        offsets, lambda offset: add_seconds(utc_day_start(day), offset * BUCKET_SECONDS)
    )


def index_buckets(df: DataFrame) -> DataFrame:
    """Return each distinct ``ts`` with its zero-based chronological index, ``step``. ``df`` should be materialized."""
    buckets_df = df.select("ts", F.lit(1).alias("one")).distinct()
    ranked_df = running_sums(
        buckets_df, [], "ts", ["one"], block=F.unix_date(utc_day("ts"))
    )
    return ranked_df.select("ts", (F.col("one_so_far") - 1).alias("step"))


def pad_with_zeros(
    sparse_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    last_step: Column,
    lookback: int,
) -> DataFrame:
    """Zero-fill gaps in sparse series, but only within ``lookback`` steps of an existing row.

    ``sparse_df`` is indexed by ``step``, from 0 to ``last_step``. A rule that looks back at most
    ``lookback`` rows gives the same result as on the dense series, and omitted steps have all-zero
    windows. The row count therefore scales with a series' activity rather than its full history.
    """
    window = Window.partitionBy(*keys).orderBy("step")
    step = F.col("step")
    start = F.when(
        F.lag(step).over(window).isNull(), F.greatest(step - lookback, F.lit(0))
    ).otherwise(step)
    stop = F.least(step + lookback, F.lead(step).over(window) - 1, last_step)
    return (
        sparse_df.withColumn("covered", F.sequence(start, stop))
        .withColumn("padded", F.explode("covered"))
        .select(
            *keys,
            F.col("padded").alias("step"),
            *[
                F.when(F.col("padded") == step, F.col(name)).otherwise(0).alias(name)
                for name in metrics
            ],
        )
    )

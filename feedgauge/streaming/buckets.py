"""Streaming metrics aggregated into 15-minute buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.calendar import bucket_start
from feedgauge.functions.counters import has_user, sum_columns, count_views_and_likes
from feedgauge.functions.sketches import estimate_distinct_count
from feedgauge.operators.activity import is_feed_action
from feedgauge.operators.joins import union_by_name
from feedgauge.operators.series import with_bucket
from feedgauge.session import run_concurrently
from feedgauge.sources.sinks import replace_table
from feedgauge.sources.storage import materialize, resolve_warehouse_dir
from feedgauge.sources.tables import FEED
from feedgauge.streaming.inputs import read_app_stream, bucket_close_time, is_on_time
from feedgauge.streaming.runner import StreamTable, empty_batch

# 2**14 HLL registers: at most 16 KB per open bucket, for a standard error of 0.8%.
_USER_SKETCH_BITS = 14


def stream_bucket_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update ``bucket_counts`` with views, likes and delivered messages per bucket, including all late rows."""
    counts_df = (
        with_bucket(read_app_stream(spark, data_dir, files_per_batch))
        .groupBy("ts")
        .agg(
            *count_views_and_likes(has_user()),
            F.count("reciever_id").alias("reciver_msg"),
        )
    )
    return StreamTable.open(spark, out_dir, "bucket_counts").mirror(counts_df)


def stream_bucket_users(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update ``bucket_users`` with exact distinct user counts per bucket, by service and for the whole app."""

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return df.groupBy("ts", "user_id").agg(
            F.bool_or("read").alias("read"), F.bool_or("wrote").alias("wrote")
        )

    def aggregate_by_bucket(partials_df: DataFrame) -> DataFrame:
        service_counts = [
            F.count_if("read").alias("users_feed"),
            F.count_if("wrote").alias("users_msg"),
        ]
        return (
            aggregate_by_user(partials_df)
            .groupBy("ts")
            .agg(*service_counts, F.count("*").alias("users_app"))
        )

    visits_df = (
        with_bucket(read_app_stream(spark, data_dir, files_per_batch))
        .filter(has_user())
        .select(
            "ts",
            "user_id",
            is_feed_action().alias("read"),
            (~is_feed_action()).alias("wrote"),
        )
    )
    return StreamTable.open(spark, out_dir, "bucket_users").maintain_buckets(
        visits_df, aggregate_by_user, aggregate_by_bucket
    )


def stream_late_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Close each feed bucket after a 30-minute grace period and route late rows to a separate table.

    ``on_time_buckets`` holds views and likes as of the bucket's close, plus on-time and late
    row counts. Late rows are written unchanged to ``late_feed_actions``.
    """
    warehouse_dir = resolve_warehouse_dir(spark, out_dir)
    feed_df = FEED.stream(spark, data_dir, files_per_batch)
    counts_df = (
        with_bucket(feed_df)
        .groupBy("ts")
        .agg(
            F.count_if(is_on_time()).alias("on_time_rows"),
            F.count_if(~is_on_time()).alias("late_rows"),
            *count_views_and_likes(has_user() & is_on_time()),
        )
    )
    buckets_df, _ = run_concurrently(
        spark,
        lambda: StreamTable(spark, warehouse_dir, "on_time_buckets").mirror(counts_df),
        lambda: StreamTable(spark, warehouse_dir, "late_feed_actions").append(
            feed_df.filter(~is_on_time())
        ),
    )
    return buckets_df


def stream_closed_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Append each feed bucket to ``closed_buckets`` once, when the watermark passes its grace period.

    This is the cheapest streaming series: state is limited to open buckets, and output is append-only.
    The trade-off is that ``users_feed`` is approximate and the latest buckets are delayed.

    Rows are bucketed by event ``time``, while the watermark is the latest ``loaded_at``, so client
    clock skew cannot advance it. Rows that arrive after their bucket has closed are written unchanged
    to ``uncounted_feed_actions``. If files arrive in ``loaded_at`` order, the result is independent
    of batch boundaries.
    """
    table = StreamTable.open(spark, out_dir, "closed_buckets")
    feed_df = FEED.stream(spark, data_dir, files_per_batch)
    max_loaded_at = F.max("loaded_at").alias("loaded_at")

    def aggregate_by_bucket(df: DataFrame, is_counted: Column) -> DataFrame:
        """Aggregate rows per bucket. Uncounted rows advance the watermark via a null bucket that never closes."""
        user_sketch = F.hll_sketch_agg("user_id", _USER_SKETCH_BITS).alias("users")
        bucket = F.when(is_counted, bucket_start()).alias("ts")
        return df.groupBy(bucket).agg(
            user_sketch, *count_views_and_likes(has_user()), max_loaded_at
        )

    def finalize_buckets(buckets_df: DataFrame) -> DataFrame:
        return buckets_df.select(
            "ts",
            estimate_distinct_count(F.col("users")).alias("users_feed"),
            "views",
            "likes",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = table.carried(empty_state_df, batch_id)
        (watermark,) = state_df.agg(F.unix_micros(F.max("loaded_at"))).first()
        arrival_time = F.greatest(
            "loaded_at", F.timestamp_micros(F.lit(watermark).cast("long"))
        )
        is_counted = arrival_time < bucket_close_time(bucket_start())
        replace_table(
            batch_df.filter(~is_counted),
            table.folder,
            f"uncounted_feed_actions/batch={batch_id}",
        )

        merge_exprs = [
            F.hll_union_agg("users").alias("users"),
            *sum_columns("views", "likes"),
            max_loaded_at,
        ]
        buckets_df = materialize(
            union_by_name(state_df, aggregate_by_bucket(batch_df, is_counted))
            .groupBy("ts")
            .agg(*merge_exprs)
        )
        is_closed = (
            bucket_close_time("ts") <= buckets_df.agg(max_loaded_at).scalar()
        ).eqNullSafe(True)
        replace_table(
            finalize_buckets(buckets_df.filter(is_closed)),
            table.folder,
            f"{table.name}/batch={batch_id}",
        )
        table.carry(buckets_df.filter(~is_closed), batch_id)

    empty_state_df = aggregate_by_bucket(empty_batch(feed_df), F.lit(True))
    table.for_each_batch(feed_df, process_batch)
    return table.read(finalize_buckets(empty_state_df))

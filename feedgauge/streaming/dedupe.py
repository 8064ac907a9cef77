"""Streaming deduplication of redelivered feed actions."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.calendar import utc_day
from feedgauge.functions.counters import count_views_and_likes
from feedgauge.operators.activity import with_event_date
from feedgauge.operators.joins import has_hot_key, union_by_name
from feedgauge.sources.sinks import DATE_COLUMN, read_partitions, replace_partitions
from feedgauge.sources.storage import glob, join
from feedgauge.sources.tables import FEED
from feedgauge.streaming.runner import StreamTable, in_batch_buckets, empty_batch

# Deduplication key: rows that match on these columns (null-safe) are the same action.
ACTION = tuple(name for name in FEED.schema.names if name != "loaded_at")
# Approximate row limit per task, since each task holds the actions it deduplicates in memory.
ROWS_PER_TASK = 500_000


def stream_feed_dedupe(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Deduplicate feed actions into ``feed_clean``, regardless of how far apart duplicates arrive.

    The output table is the job's only state. Duplicates share the same ``time`` and files are sorted
    by it, so each batch is compared only against the 15-minute buckets it touches. A batch replayed
    after a restart overwrites its own partitions. Returns a daily summary of the table.
    """
    table = StreamTable.open(spark, out_dir, "feed_clean")
    feed_df = FEED.stream(spark, data_dir, files_per_batch)

    def with_partition_columns(actions_df: DataFrame, batch_id: int) -> DataFrame:
        return with_event_date(actions_df).withColumn(
            "batch", F.lit(batch_id).cast("long")
        )

    def read_matching_buckets(batch_df: DataFrame) -> DataFrame:
        (days,) = batch_df.agg(F.collect_set(utc_day().cast("string"))).first()
        existing_partitions = glob(
            spark, join(table.folder, table.name), f"{DATE_COLUMN}=*"
        )
        matching_partitions = {f"{DATE_COLUMN}={day}" for day in days}.intersection(
            existing_partitions
        )
        existing_df = read_partitions(
            spark,
            table.folder,
            table.name,
            with_partition_columns(batch_df, 0).schema,
            matching_partitions,
        )
        return existing_df.filter(in_batch_buckets(batch_df, "time"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = (
            read_matching_buckets(batch_df).filter(F.col("batch") < batch_id)
            if batch_id > 0
            else empty_batch(batch_df)
        )
        new_actions_df = _deduplicate_actions(batch_df, existing_df)
        replace_partitions(
            with_partition_columns(new_actions_df, batch_id),
            table.folder,
            table.name,
            [DATE_COLUMN, "batch"],
            order=["time"],
        )

    table.for_each_batch(feed_df, process_batch)
    summary_exprs = [
        F.count("*").alias("actions"),
        F.count_distinct("user_id").alias("users"),
        *count_views_and_likes(),
    ]
    return (
        table.read(with_partition_columns(feed_df, 0))
        .groupBy(DATE_COLUMN)
        .agg(*summary_exprs)
    )


def _deduplicate_actions(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the earliest loaded row for each action in ``batch_df`` that is not in ``existing_df``.

    Nearly all actions are distinct, so map-side aggregation would hold a task's entire input in memory
    without reducing the shuffle. Rows are repartitioned first instead, with the partition count scaled
    to the row count. Only hot keys are pre-aggregated before the shuffle.
    """
    row_count = batch_df.count()
    is_hot_key = has_hot_key(batch_df, ACTION, row_count)
    min_loaded_at = F.min("loaded_at").alias("loaded_at")
    combined_df = union_by_name(
        batch_df.filter(~is_hot_key),
        batch_df.filter(is_hot_key).groupBy(*ACTION).agg(min_loaded_at),
        existing_df.select(*ACTION, F.lit(True).alias("known")),
    )
    num_partitions = max(
        batch_df.sparkSession.sparkContext.defaultParallelism,
        ceil((row_count + existing_df.count()) / ROWS_PER_TASK),
    )
    deduplicated_df = (
        combined_df.repartition(num_partitions, *ACTION)
        .groupBy(*ACTION)
        .agg(min_loaded_at, F.max("known").alias("known"))
    )
    return deduplicated_df.filter(F.col("known").isNull()).drop("known")

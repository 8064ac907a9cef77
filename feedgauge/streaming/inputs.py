"""Streaming sources and the cutoff for late-arriving rows.

Spark does not prune columns across a ``foreachBatch`` sink, so jobs select the columns they need first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.calendar import BUCKET_SECONDS, add_seconds, bucket_start
from feedgauge.operators.activity import union_service_actions
from feedgauge.sources.tables import FEED, MESSAGES

GRACE_SECONDS = 30 * 60


def read_app_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Union both action tables into one stream, tagging each row with its ``service``."""
    return union_service_actions(
        *[table.stream(spark, data_dir, files_per_batch) for table in (FEED, MESSAGES)]
    )


def bucket_close_time(start_time: Column | str) -> Column:
    """Return the end of the grace period for the bucket starting at ``start_time``."""
    return add_seconds(start_time, BUCKET_SECONDS + GRACE_SECONDS)


def is_on_time() -> Column:
    """Return a predicate for rows loaded before their bucket closed.

    Unlike a watermark, this depends only on the row and not on batch boundaries.
    """
    return F.col("loaded_at") < bucket_close_time(bucket_start())

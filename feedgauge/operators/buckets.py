"""The bucket transformation: users are aggregated into hash buckets, which become the units of analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.counters import ctr, sum_columns
from feedgauge.functions.hashing import hash_bucket
from feedgauge.operators.quantiles import element_quantile

NUM_BUCKETS = 50


def bucket_stats(
    user_metrics: DataFrame, keys: Sequence[str], num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Compute totals, ``bucket_ctr`` and ``ctr9`` (the 0.9 quantile of user CTR) per ``keys`` and ``bucket``.

    A user has the same bucket in every group and experiment. The hash already distributes users
    evenly, and only a bucket's distinct CTR values are sorted, so a plain window is enough.
    """
    bucket_keys = [*keys, "bucket"]
    running_window = Window.partitionBy(*bucket_keys).orderBy("ctr")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        user_metrics.withColumn("bucket", hash_bucket("user_id", num_buckets))
        .groupBy(*bucket_keys, "ctr")
        .agg(
            F.count("ctr").alias("n"),
            F.count("*").alias("users"),
            *sum_columns("likes", "views"),
        )
        .withColumns(
            {
                "n_so_far": F.sum("n").over(running_window),
                "n_overall": F.sum("n").over(full_window),
            }
        )
        .groupBy(*bucket_keys)
        .agg(
            *sum_columns("users", "likes", "views"),
            element_quantile("ctr", 90).alias("ctr9"),
        )
        .select(
            *bucket_keys, "users", "likes", "views", ctr().alias("bucket_ctr"), "ctr9"
        )
    )

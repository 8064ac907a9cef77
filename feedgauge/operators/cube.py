"""Exact distinct user counts over multiple grouping sets of a few attributes.

A plain distinct count would shuffle every user once per grouping set. However, a user with a single
combination of attributes falls in exactly one cell of each grouping set, so those counts are additive.
Only the few users with multiple combinations keep their ID and need a distinct count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.counters import has_user, sum_columns, count_views_and_likes

_METRIC_COLUMNS = ("users", "views", "likes")


def build_user_cube(
    feed: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Aggregate ``users``, ``views`` and ``likes`` by ``keys`` and every subset of ``attributes``.

    ``grouped_by`` names the subset (``all`` if empty); attributes outside it are null.
    """
    return _aggregate_grouping_sets(
        feed, keys, attributes, sizes=range(len(attributes) + 1)
    )


def aggregate_user_segments(
    feed: DataFrame, keys: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate users, views and likes per ``keys``, ``dimension`` and ``dimension_value`` (a nullable string)."""
    value = F.coalesce(*[F.col(name).cast("string") for name in dimensions])
    cells = _aggregate_grouping_sets(feed, keys, dimensions, sizes=[1])
    return cells.select(
        *keys,
        F.col("grouped_by").alias("dimension"),
        value.alias("dimension_value"),
        *_METRIC_COLUMNS,
    )


def _aggregate_grouping_sets(
    feed: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    sizes: Iterable[int],
) -> DataFrame:
    has_multiple_combinations = (
        F.count("*").over(Window.partitionBy("user_id", *keys)) > 1
    )
    cells = (
        feed.groupBy(*keys, "user_id", *attributes)
        .agg(*count_views_and_likes())
        .withColumn("varying_user", F.when(has_multiple_combinations, F.col("user_id")))
        .groupBy(*keys, *attributes, "varying_user")
        .agg(
            F.count_if(has_user() & F.isnull("varying_user")).alias("steady_users"),
            *sum_columns("views", "likes"),
        )
    )
    grouping_sets = [
        [*keys, *subset] for size in sizes for subset in combinations(attributes, size)
    ]
    grouping_label = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in attributes]
    )
    return (
        cells.groupingSets(grouping_sets, *keys, *attributes)
        .agg(
            F.when(grouping_label == "", "all")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            (F.sum("steady_users") + F.count_distinct("varying_user")).alias("users"),
            *sum_columns("views", "likes"),
        )
        .select(*keys, "grouped_by", *attributes, *_METRIC_COLUMNS)
    )

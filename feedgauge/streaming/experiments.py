"""Running metrics for registered experiments, computed from the feed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.counters import ctr, sum_columns
from feedgauge.operators.activity import (
    repartition_by_user,
    aggregate_group_members,
    with_event_date,
)
from feedgauge.operators.arms import ExperimentRegistry
from feedgauge.operators.joins import union_by_name
from feedgauge.sources.tables import EXPERIMENTS, FEED
from feedgauge.streaming.runner import StreamTable, empty_batch, filter_to_batch_users

_ARM = ("experiment_id", "arm")


def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update ``experiment_monitor`` with users, views, likes and CTR for both arms of every experiment.

    A row counts towards the experiments that are registered when it arrives. Each batch applies deltas
    for its own users to the stored sums, so other users are not re-aggregated.
    """
    registry = ExperimentRegistry(EXPERIMENTS.read(spark, data_dir))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return _aggregate_by_user(
            registry.by_arm(
                repartition_by_user(
                    aggregate_group_members(
                        with_event_date(batch_df), None, "event_date"
                    )
                )
            )
        )

    feed_df = FEED.stream(spark, data_dir, files_per_batch).select(
        "time", "user_id", "action", "exp_group"
    )
    table = StreamTable.open(spark, out_dir, "experiment_monitor")
    empty_members_df = aggregate_batch(empty_batch(feed_df))
    members_ledger = table.ledger(empty_members_df, key="experiment_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        experiment_ids, added_df = members_ledger.record(
            aggregate_batch(batch_df), batch_id
        )
        previous_df = filter_to_batch_users(added_df)(
            members_ledger.read(experiment_ids, batch_id - 1)
        )
        table.publish(
            _compute_ctr_metrics(
                table.adjust(
                    _sum_partial_aggregates(previous_df),
                    _sum_partial_aggregates(union_by_name(previous_df, added_df)),
                    _ARM,
                    batch_id,
                )
            )
        )

    table.for_each_batch(feed_df, process_batch)
    return table.read(_compute_ctr_metrics(_sum_partial_aggregates(empty_members_df)))


def _aggregate_by_user(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*_ARM, "user_id").agg(*sum_columns("views", "likes"))


def _sum_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    """Sum partial aggregates per arm. CTRs are summed as decimals so retracting one leaves no rounding error."""
    ctr_exprs = [
        F.count(ctr()).alias("viewers"),
        F.sum(ctr().cast("decimal(38, 18)")).alias("ctr_sum"),
    ]
    return (
        _aggregate_by_user(partials_df)
        .groupBy(*_ARM)
        .agg(F.count("*").alias("users"), *sum_columns("views", "likes"), *ctr_exprs)
    )


def _compute_ctr_metrics(sums: DataFrame) -> DataFrame:
    mean_ctr = F.try_divide(F.col("ctr_sum").cast("double"), "viewers")
    return sums.select(
        *_ARM,
        "users",
        "views",
        "likes",
        ctr().alias("global_ctr"),
        mean_ctr.alias("mean_ctr"),
    )

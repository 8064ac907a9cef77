"""A state table with one row per user, updated incrementally by upserting each new batch of feed rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.calendar import utc_day
from feedgauge.functions.counters import has_user, sum_columns, count_views_and_likes
from feedgauge.operators.joins import broadcast_if_small, union_by_name
from feedgauge.sources import storage
from feedgauge.sources.sinks import empty_table, read_table, replace_table
from feedgauge.sources.tables import FEED
from feedgauge.streaming.runner import StreamTable

_ATTRIBUTES = ("gender", "age", "os", "source", "exp_group")


def user_state_upsert(
    spark: SparkSession, data_dir: str, *, batches: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Upsert each user's first and last activity, totals and attributes into the state table.

    Each run reads the files not yet processed by a run with the same ``out_dir``, regardless of their
    ``loaded_at``. The rows are split into ``batches`` equal ``loaded_at`` ranges and merged
    sequentially. The result does not depend on the batch boundaries.
    """
    if batches < 1:
        raise ValueError("at least one batch is needed")
    table = StreamTable.open(spark, out_dir, "user_state")
    state_store = UserStateStore(spark, storage.join(table.folder, table.name))
    feed_stream_df = FEED.stream(spark, data_dir).drop("post_id")
    table.for_each_batch(
        feed_stream_df,
        lambda df, micro_batch_id: state_store.merge(df, micro_batch_id, batches),
    )
    return state_store.read()


class _MergeCheckpoint(NamedTuple):
    """Merge progress of the snapshot in ``slot``.

    The snapshot includes all micro-batches with an ID below ``delivery``, plus that micro-batch's
    rows with ``loaded_at`` up to and including ``loaded_until`` (epoch microseconds).
    """

    delivery: int
    loaded_until: int
    slot: int


class UserStateStore:
    """The user state table, double-buffered across two snapshot slots.

    A merge reads the latest committed snapshot, writes to the other slot and then adds a commit marker
    recording its progress. The table stays valid if the job is interrupted, and merges are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._empty = _aggregate_user_state(empty_table(spark, FEED.schema))

    def merge(self, feed_df: DataFrame, micro_batch_id: int, batches: int) -> None:
        """Upsert user state from the rows of one streaming micro-batch.

        The rows are split into ``batches`` ranges of ``loaded_at``. All pending ranges are aggregated in one pass.
        """
        loaded_at = F.unix_micros("loaded_at")
        checkpoint = self._progress()
        min_loaded_at, max_loaded_at = feed_df.agg(
            F.min(loaded_at), F.max(loaded_at)
        ).first()
        if min_loaded_at is None:
            return
        if checkpoint is not None and checkpoint.delivery >= micro_batch_id:
            feed_df = feed_df.filter(
                F.lit(checkpoint.delivery == micro_batch_id)
                & (loaded_at > checkpoint.loaded_until)
            )
        cutoffs = sorted(
            {
                min_loaded_at + (max_loaded_at - min_loaded_at) * i // batches
                for i in range(1, batches + 1)
            }
        )
        batch_cutoff = F.coalesce(
            *[F.when(loaded_at <= cutoff, cutoff) for cutoff in cutoffs]
        ).alias("cut")
        updates_df = storage.materialize(_aggregate_user_state(feed_df, batch_cutoff))
        for cutoff, user_count in sorted(updates_df.groupBy("cut").count().collect()):
            checkpoint = self._progress()
            slot = f"slot={0 if checkpoint is None else 1 - checkpoint.slot}"
            replace_table(
                _upsert_user_state(
                    self._snapshot(),
                    updates_df.filter(F.col("cut") == cutoff),
                    user_count,
                ),
                self._path,
                slot,
            )
            storage.write_text(
                self._spark,
                storage.join(self._path, slot, "_merged", f"{micro_batch_id}_{cutoff}"),
                "",
            )

    def read(self) -> DataFrame:
        """Return the current state of each user."""
        return self._snapshot().select(
            "user_id",
            "first_time",
            F.col("latest.time").alias("last_time"),
            F.array_size("days").cast("long").alias("active_days"),
            "views",
            "likes",
            *[f"latest.{name}" for name in _ATTRIBUTES],
        )

    def _progress(self) -> _MergeCheckpoint | None:
        marker_parts = [
            path.split("/")
            for path in storage.glob(self._spark, self._path, "slot=*/_merged/[0-9]*")
        ]
        return max(
            (
                _MergeCheckpoint(*map(int, marker.split("_")), int(slot[-1]))
                for slot, _, marker in marker_parts
            ),
            default=None,
        )

    def _snapshot(self) -> DataFrame:
        if (checkpoint := self._progress()) is None:
            return self._empty
        return read_table(
            self._spark, self._path, f"slot={checkpoint.slot}", self._empty.schema
        )


def _aggregate_user_state(feed_df: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate feed rows into mergeable state per user and ``keys``.

    ``days`` holds distinct dates, so its size is bounded by the date range.
    """
    return (
        feed_df.filter(has_user())
        .groupBy("user_id", *keys)
        .agg(
            F.min("time").alias("first_time"),
            F.collect_set(utc_day()).alias("days"),
            *count_views_and_likes(),
            F.max(F.struct("time", "loaded_at", *_ATTRIBUTES)).alias("latest"),
        )
    )


def _upsert_user_state(
    state_df: DataFrame, batch_df: DataFrame, batch_user_count: int
) -> DataFrame:
    """Of the stored users, a small batch shuffles only its own; the others are copied as they are."""
    batch_users_df = broadcast_if_small(batch_df.select("user_id"), batch_user_count)
    updated_df = (
        union_by_name(state_df.join(batch_users_df, "user_id", "left_semi"), batch_df)
        .groupBy("user_id")
        .agg(
            F.min("first_time").alias("first_time"),
            F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
            *sum_columns("views", "likes"),
            F.max("latest").alias("latest"),
        )
    )
    return union_by_name(
        state_df.join(batch_users_df, "user_id", "left_anti"), updated_df
    )

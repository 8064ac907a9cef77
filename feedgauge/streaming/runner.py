"""Run streaming queries over all available input, with checkpointing for restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedgauge.functions.calendar import (
    bucket_start,
    is_in_buckets,
    is_in_dates,
    utc_day,
)
from feedgauge.functions.counters import sum_columns
from feedgauge.operators.joins import lookup_join, union_by_name
from feedgauge.sources import storage
from feedgauge.sources.sinks import (
    DATE_COLUMN,
    empty_table,
    read_table,
    replace_partitions,
    replace_table,
)
from feedgauge.streaming.ledger import Ledger

Transform = Callable[[DataFrame], DataFrame]


def empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch with the schema of ``stream_df``, used to derive the schemas of a job's transforms."""
    return empty_table(stream_df.sparkSession, stream_df.schema)


def in_batch_buckets(batch_df: DataFrame, time_column: str) -> Column:
    """Check whether ``time_column`` is in a bucket of ``batch_df``. The collected set is bounded by the time range."""
    (bucket_starts,) = batch_df.agg(
        F.collect_set(F.unix_seconds(bucket_start(time_column)))
    ).first()
    return is_in_buckets(bucket_starts, time_column)


def filter_to_batch_users(batch_df: DataFrame) -> Transform:
    """Return a transform that filters rows to the users in ``batch_df``, avoiding a shuffle if there are few users."""
    users_df = storage.materialize(batch_df.select("user_id").distinct())
    user_count = users_df.count()
    return lambda df: lookup_join(df, users_df, ["user_id"], user_count, "left_semi")


@dataclass(frozen=True)
class StreamTable:
    """An output table in ``folder`` maintained by a single streaming query.

    The query's checkpoint and ledgers are stored in ``folder/streams/<name>``. Each streaming method processes
    all available input, blocks until it is written, and is safe to rerun after an interruption at any point.
    """

    spark: SparkSession
    folder: str
    name: str

    @classmethod
    def open(cls, spark: SparkSession, out_dir: str | None, name: str) -> StreamTable:
        """Return the table ``name`` in the warehouse directory resolved from ``out_dir``."""
        return cls(spark, storage.resolve_warehouse_dir(spark, out_dir), name)

    def ledger(
        self,
        template_df: DataFrame,
        name: str = "ledger",
        key: str = DATE_COLUMN,
        order: tuple[str, ...] = (),
    ) -> Ledger:
        """Return a ledger for this query with the schema of ``template_df``."""
        return Ledger(
            self.spark, self._own_folder(), name, template_df.schema, key, order
        )

    def read(self, template_df: DataFrame) -> DataFrame:
        """Read the table using the schema of ``template_df``."""
        return read_table(self.spark, self.folder, self.name, template_df.schema)

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed."""
        self._run(stream_df.writeStream.foreachBatch(process_batch))

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append each row of ``stream_df`` exactly once, using the commit log of Spark's file sink."""
        self._run(
            stream_df.writeStream.format("parquet").option(
                "path", storage.join(self.folder, self.name)
            )
        )
        return self.read(stream_df)

    def mirror(self, aggregate_df: DataFrame) -> DataFrame:
        """Sync the table with a streaming aggregate that has one row per bucket ``ts``, writing one file per day.

        Spark keeps the state without a watermark, so late rows are never dropped. Each batch
        overwrites only the date partitions that differ from the state. Readers of other partitions
        are unaffected, and a partition lost to an interrupted overwrite is restored.
        """

        def process_batch(batch_df: DataFrame, _: int) -> None:
            current_df = storage.materialize(
                batch_df.withColumn(DATE_COLUMN, utc_day("ts"))
            )
            (changed_days,) = (
                current_df.subtract(self.read(current_df))
                .agg(F.collect_set(DATE_COLUMN))
                .first()
            )
            if changed_days:
                replace_partitions(
                    current_df.filter(is_in_dates(changed_days)),
                    self.folder,
                    self.name,
                    [DATE_COLUMN],
                    ["ts"],
                    summary=True,
                )

        self._run(
            aggregate_df.writeStream.outputMode("complete").foreachBatch(process_batch)
        )
        return self.read(aggregate_df)

    def maintain_days(
        self,
        stream_df: DataFrame,
        aggregate_batch: Transform,
        merge_partials: Transform,
    ) -> DataFrame:
        """Maintain a date-partitioned table by applying ``merge_partials`` to all ``aggregate_batch`` results.

        Use this for aggregates that need per-user state to handle late data. That state would grow
        without bound in Spark's state store, so it is kept in a ledger, and each batch reads and
        overwrites only the affected date partitions.
        """
        ledger = self.ledger(aggregate_batch(stream_df))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            days, _ = ledger.record(aggregate_batch(batch_df), batch_id)
            replace_partitions(
                merge_partials(ledger.read(days, batch_id)),
                self.folder,
                self.name,
                [DATE_COLUMN],
            )

        self.for_each_batch(stream_df, process_batch)
        is_ledger_date = is_in_dates(map(date.fromisoformat, ledger.values()))
        return self.read(
            merge_partials(aggregate_batch(empty_batch(stream_df)))
        ).filter(is_ledger_date)

    def maintain_buckets(
        self,
        stream_df: DataFrame,
        aggregate_batch: Transform,
        merge_partials: Transform,
        then: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Like :meth:`maintain_days`, but for aggregates with a few rows per bucket ``ts``.

        Each batch recomputes only the affected buckets, so a late row reprocesses one bucket rather
        than a whole day. ``then`` is called with the updated table after each batch.
        """

        def aggregate_with_date(df: DataFrame) -> DataFrame:
            return aggregate_batch(df).withColumn(DATE_COLUMN, utc_day("ts"))

        ledger = self.ledger(aggregate_with_date(stream_df), order=("ts",))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            days, added_df = ledger.record(aggregate_with_date(batch_df), batch_id)
            updated_df = self.upsert(
                merge_partials(
                    ledger.read(days, batch_id).filter(in_batch_buckets(added_df, "ts"))
                ),
                "ts",
                batch_id,
            )
            if then is not None:
                then(updated_df)

        self.for_each_batch(stream_df, process_batch)
        return self.read(merge_partials(aggregate_with_date(empty_batch(stream_df))))

    def carried(self, template_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the state that the previous batch saved with :meth:`carry`, using the schema of ``template_df``."""
        return read_table(
            self.spark,
            self._own_folder(),
            f"copy={(batch_id - 1) % 2}",
            template_df.schema,
        )

    def carry(self, state_df: DataFrame, batch_id: int) -> DataFrame:
        """Save a small ``state_df`` for the batch after ``batch_id`` and return the stored rows.

        Batches alternate between two internal snapshots. The snapshot a batch reads stays intact
        until the next batch begins, so an interruption at any point loses no state.
        """
        return replace_table(state_df, self._own_folder(), f"copy={batch_id % 2}")

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``."""
        return replace_table(df, self.folder, self.name)

    def upsert(self, updates_df: DataFrame, key: str, batch_id: int) -> DataFrame:
        """Upsert a batch's ``updates_df``, replacing all rows with the same ``key``. Intended for small tables."""
        merged_df = (
            union_by_name(
                self.carried(updates_df, batch_id).withColumn("new", F.lit(False)),
                updates_df.withColumn("new", F.lit(True)),
            )
            .withColumn("renewed", F.bool_or("new").over(Window.partitionBy(key)))
            .filter(F.col("new") == F.col("renewed"))
            .drop("new", "renewed")
        )
        return self.publish(self.carry(merged_df, batch_id))

    def adjust(
        self,
        before_df: DataFrame,
        after_df: DataFrame,
        keys: Sequence[str],
        batch_id: int,
    ) -> DataFrame:
        """Update running sums per ``keys`` by retracting ``before_df`` and adding ``after_df`` for the batch's users."""
        retractions_df = before_df.withColumns(
            {name: -F.col(name) for name in before_df.columns if name not in keys}
        )
        sum_exprs = sum_columns(
            *[name for name in after_df.columns if name not in keys]
        )
        return self.carry(
            union_by_name(self.carried(after_df, batch_id), retractions_df, after_df)
            .groupBy(*keys)
            .agg(*sum_exprs),
            batch_id,
        )

    def _run(self, writer: DataStreamWriter) -> None:
        checkpoint_dir = storage.join(self._own_folder(), "checkpoint")
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _own_folder(self) -> str:
        return storage.join(self.folder, "streams", self.name)

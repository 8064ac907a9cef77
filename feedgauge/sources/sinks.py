"""Result tables and outboxes.

Writes are idempotent at the table, day or message level, so a job that is retried or restarted
after a partial failure produces the same rows as a single clean run. Results are always written
to a dedicated subdirectory, named by the job, under the directory provided by the caller.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.functions.calendar import Period, is_in_dates
from feedgauge.sources import storage

DATE_COLUMN = "event_date"
SLICES_TABLE = "slices"
USER_DAILY_ACTIVITY_TABLE = "user_daily_activity"

_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": False}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer knows is empty."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read table ``name`` from ``folder``, or return an empty DataFrame if it does not exist yet."""
    path = storage.join(folder, name)
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_partitions(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    paths: Iterable[str],
) -> DataFrame:
    """Read the partitions of table ``name`` at the relative ``paths``, without listing other directories."""
    table_path = storage.join(folder, name)
    partition_paths = [storage.join(table_path, path) for path in sorted(paths)]
    if not partition_paths:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", table_path)
        .parquet(*partition_paths)
        .select(*schema.names)
    )


def replace_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` with ``rows`` and read it back."""
    rows.write.parquet(storage.join(folder, name), "overwrite")
    return read_table(rows.sparkSession, folder, name, rows.schema)


def replace_partitions(
    rows: DataFrame,
    folder: str,
    name: str,
    by: Sequence[str],
    order: Sequence[str] = (),
    summary: bool = False,
) -> set[str]:
    """Overwrite the partitions of table ``name`` present in ``rows`` and return their relative paths.

    Rebalancing writes a small partition as one file and splits a large one across tasks. Each file is sorted by
    ``order``. A ``summary`` is repartitioned instead, as rebalancing would make one task write all its files serially.
    """
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    repartitioned = (
        rows.repartition(num_partitions, *by)
        if summary
        else rows.hint("rebalance", *by)
    )
    observation = Observation()
    observed = repartitioned.observe(
        observation, F.collect_set(F.struct(*by)).alias("written")
    )
    writer = observed.sortWithinPartitions(*by, *order).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(storage.join(folder, name), "overwrite", list(by))
    return {
        "/".join(f"{column}={key[column]}" for column in by)
        for key in observation.get["written"]
    }


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table loaded by day and partitioned on the ``by`` columns, which include the date.

    Set ``summary`` for tables with few rows per day regardless of the number of users.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType
    by: tuple[str, ...] = (DATE_COLUMN,)
    summary: bool = False

    def days(self) -> set[date]:
        """Return the dates that have been loaded."""
        return set(map(_parse_partition_date, self._partitions()))

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``period``."""
        rows = read_table(self.spark, self.folder, self.name, self.schema)
        return rows if period is None else rows.filter(period.holds_day())

    def replace_days(self, rows: DataFrame, period: Period | None = None) -> set[date]:
        """Overwrite each date present in ``rows``, creating the table if needed, and return those dates.

        If ``period`` is given, ``rows`` is treated as the complete result for it, so existing partitions
        in the period with no new rows are truncated. All other dates are left unchanged.
        """
        existing_partitions = self._partitions()
        rows = rows.select(*self.schema.names)
        written_partitions = replace_partitions(
            rows, self.folder, self.name, self.by, summary=self.summary
        )
        written_dates = set(map(_parse_partition_date, written_partitions))
        for partition in existing_partitions - written_partitions:
            if _parse_partition_date(partition) in written_dates or (
                period is not None and _parse_partition_date(partition) in period
            ):
                empty_df = empty_table(self.spark, self.schema).drop(*self.by)
                replace_table(empty_df, storage.join(self.folder, self.name), partition)
        return written_dates

    def _partitions(self) -> set[str]:
        pattern = "/".join(f"{name}=*" for name in self.by)
        return set(
            storage.glob(self.spark, storage.join(self.folder, self.name), pattern)
        )


def overwrite_date_partitions(
    rows: DataFrame,
    folder: str,
    name: str,
    period: Period | None = None,
    by: tuple[str, ...] = (DATE_COLUMN,),
    summary: bool = False,
) -> DataFrame:
    """Overwrite the dates of ``rows`` in the :class:`DatePartitionedTable` ``name`` and read back only those dates."""
    table = DatePartitionedTable(
        rows.sparkSession, folder, name, rows.schema, by, summary
    )
    written_dates = table.replace_days(rows, period)
    return table.read().filter(is_in_dates(written_dates))


@dataclass(frozen=True)
class Outbox:
    """Messages for a chat bot to deliver, stored as JSON Lines under ``outbox/<channel>``."""

    spark: SparkSession
    folder: str
    channel: str

    def post(self, messages: DataFrame, key: str) -> None:
        """Write ``messages`` to the subdirectory ``key``, overwriting any messages already there."""
        messages.write.options(**_JSON_OPTIONS).json(
            storage.join(self._path(), key), "overwrite"
        )

    def add_new(self, messages: DataFrame, identity: Sequence[str]) -> None:
        """Append the ``messages`` not already in the outbox, matching on the ``identity`` key columns."""
        new_messages = messages.join(
            self.read(messages.schema), list(identity), "left_anti"
        )
        new_messages.write.options(**_JSON_OPTIONS).json(self._path(), "append")

    def read(self, schema: StructType) -> DataFrame:
        """Read all messages in the outbox."""
        if not storage.exists(self.spark, self._path()):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).json(self._path()).select(*schema.names)

    def _path(self) -> str:
        return storage.join(self.folder, "outbox", self.channel)


def _parse_partition_date(partition: str) -> date:
    return date.fromisoformat(storage.partition_value(partition, DATE_COLUMN))

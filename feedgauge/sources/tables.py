"""Input table definitions, with their declared schemas and batch and streaming readers.

A table named ``t`` is stored at ``<data_dir>/t.parquet``, as a single Parquet file or a directory.
If ``data_dir`` is ``catalog:<namespace>``, it is read from ``<namespace>.t`` in the session
catalog instead. Either may be partitioned by ``event_date``, the UTC date of ``time``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from feedgauge.functions.calendar import Period
from feedgauge.sources import storage

CATALOG_PREFIX = "catalog:"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def build_schema(**column_types: str) -> StructType:
    """Build a schema from column names and Spark type names."""
    schema = StructType()
    for name, type_name in column_types.items():
        schema.add(name, type_name)
    return schema


@dataclass(frozen=True)
class InputTable:
    """A read-only source table."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return storage.join(data_dir, f"{self.name}.parquet")

    def read(
        self, spark: SparkSession, data_dir: str, period: Period | None = None
    ) -> DataFrame:
        """Read the table, optionally filtering an action table to rows with ``time`` in ``period``."""
        df = self._open(spark.read, data_dir, self.path(data_dir))
        if period is not None:
            df = df.where(period.holds_time())
            if "event_date" in df.columns:
                df = df.where(period.holds_day())
        return df.select(*self.schema.names)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that picks up new files, oldest first."""
        path = self.path(data_dir)
        if not _is_catalog_source(data_dir) and storage.is_file(spark, path):
            # The file source requires a directory or a glob, so pass a single file as a glob.
            path = storage.join(data_dir, f"{{{self.name}.parquet}}")
        reader = spark.readStream
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._open(reader, data_dir, path).select(*self.schema.names)

    def verify(
        self, spark: SparkSession, data_dir: str, period: Period | None = None
    ) -> None:
        """Raise :class:`SchemaMismatchError` unless each file for ``period`` has every declared column and type.

        A normal read would silently fill a missing column with nulls. Executors read the Parquet footers,
        and one file per distinct schema is validated. For catalog tables, only the catalog schema is checked.
        """
        if _is_catalog_source(data_dir):
            self.read(spark, data_dir)
            return

        @F.pandas_udf("string")
        def read_footer_schema(paths: pd.Series) -> pd.Series:
            # Hadoop leaves URI paths unescaped and uses the "s3a" scheme for S3.
            footers = (
                pq.read_metadata(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
                for path in paths
            )
            return pd.Series([repr(list(footer.schema)) for footer in footers])

        files_df = spark.read.format("binaryFile").load(self.path(data_dir))
        if period is not None and "event_date" in files_df.columns:
            files_df = files_df.where(period.holds_day())
        for _, sample_path in (
            files_df.groupBy(read_footer_schema("path")).agg(F.min("path")).collect()
        ):
            self._check(spark.read.parquet(sample_path).schema, sample_path)

    def _open(
        self, reader: DataFrameReader | DataStreamReader, data_dir: str, path: str
    ) -> DataFrame:
        if not _is_catalog_source(data_dir):
            return reader.schema(self.schema).parquet(path)
        df = reader.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{self.name}")
        self._check(df.schema, self.name)
        return df

    def _check(self, actual_schema: StructType, location: str) -> None:
        actual_types = {
            field.name: field.dataType.simpleString() for field in actual_schema
        }
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
            for field in self.schema
            if actual_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]
        if mismatches:
            raise SchemaMismatchError(f"{location}: " + "; ".join(mismatches))


def _is_catalog_source(data_dir: str) -> bool:
    return str(data_dir).startswith(CATALOG_PREFIX)


FEED = InputTable(
    "feed_actions",
    build_schema(
        user_id="long",
        post_id="long",
        action="string",
        time="timestamp",
        gender="integer",
        age="integer",
        os="string",
        source="string",
        exp_group="integer",
        loaded_at="timestamp",
    ),
)

# "reciever_id" is how the app spells this column.
MESSAGES = InputTable(
    "message_actions",
    build_schema(
        user_id="long",
        reciever_id="long",
        time="timestamp",
        gender="integer",
        age="integer",
        os="string",
        loaded_at="timestamp",
    ),
)

EXPERIMENTS = InputTable(
    "experiments",
    build_schema(
        experiment_id="long",
        title="string",
        start_date="date",
        end_date="date",
        control_group="integer",
        test_group="integer",
    ),
)

SLICE_HISTORY = InputTable(
    "slice_history",
    build_schema(
        event_date="date",
        dimension="string",
        dimension_value="string",
        views="long",
        likes="long",
        messages_received="long",
        messages_sent="long",
        users_received="long",
        users_sent="long",
    ),
)

_EXTRACT_LINES_SCHEMA = build_schema(file_id="long", line_no="long", line="string")
FEED_EXTRACT_LINES = InputTable("feed_extract_lines", _EXTRACT_LINES_SCHEMA)
MESSAGE_EXTRACT_LINES = InputTable("message_extract_lines", _EXTRACT_LINES_SCHEMA)

INPUT_TABLES = (
    FEED,
    MESSAGES,
    EXPERIMENTS,
    SLICE_HISTORY,
    FEED_EXTRACT_LINES,
    MESSAGE_EXTRACT_LINES,
)

"""Materialized intermediate tables that survive executor loss and are deleted as early as possible."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedgauge.sources import storage

Store = Callable[[DataFrame], DataFrame]

_LOW_RESOURCE_SETTINGS = {
    # Delete shuffle files when a query finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


class Workspace:
    """Context manager for temporary tables. Calling it writes a DataFrame to shared storage and reads it back.

    The tables are deleted on exit, so use :func:`keep` for results that must outlive the context.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def __call__(self, rows: DataFrame) -> DataFrame:
        with ExitStack() as cleanup:
            folder = cleanup.enter_context(storage.scratch_folder(rows.sparkSession))
            table = _materialize_to_parquet(rows, storage.join(folder, "rows"))
            self._folders[table] = cleanup.pop_all()
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete ``tables`` from this workspace. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).close()


def keep(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new persistent table in shared storage and return a DataFrame that reads it."""
    return _materialize_to_parquet(
        rows, storage.resolve_warehouse_dir(rows.sparkSession, None)
    )


@contextmanager
def lean_execution(spark: SparkSession) -> Iterator[None]:
    """Apply session settings that reduce disk and memory usage, restoring the originals on exit."""
    original_settings = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for setting in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(*setting)
        yield
    finally:
        for setting in original_settings.items():
            spark.conf.set(*setting)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with lean_execution(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""Utilities for storage shared by all executors, on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession


def join(base_dir: str, *parts: str) -> str:
    """Join ``parts`` onto the path or URI ``base_dir``."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, ready for use by ``checkpoint()``.

    Only a local session, whose executors share the machine, may leave it unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_warehouse_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: ``out_dir`` if given, else a new path under the checkpoint directory."""
    if out_dir is not None:
        return str(out_dir)
    return join(ensure_checkpoint_dir(spark), f"feedgauge-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, where it survives executor loss.

    Jobs use this for aggregates that are read more than once, so that the much larger source
    table is scanned only once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in shared storage and read it back; use instead of :func:`materialize` in loops.

    A checkpoint inherits the size estimate of its plan. Joins multiply these estimates, so after a
    dozen iterations the optimizer would spend minutes on numbers with millions of digits. A table's
    size statistics come from its files instead.
    """
    path = resolve_warehouse_dir(df.sparkSession, None)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory under the checkpoint directory and delete it on exit."""
    temp_dir = resolve_warehouse_dir(spark, None)
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``base_dir`` that match ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, join(base_dir, pattern))
    depth = len(pattern.split("/"))
    paths = [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(text.encode())


def partition_value(path: str, column: str) -> str:
    """Extract the value from the ``column=value`` segment of a partition path."""
    return path.partition(f"{column}=")[2].partition("/")[0]

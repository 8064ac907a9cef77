"""Streaming raw file I/O for Spark tasks, on any file system PyArrow supports.

Each task attempt writes uniquely named files and returns their names. Spark commits these as the
folder's manifest, so files from failed or duplicate attempts are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.scratch import lean_execution
from feedgauge.sources import storage

MANIFEST = "_manifest"
_MANIFEST_SCHEMA = "name string, length long, ids array<long>"
_BUFFER_BYTES = 1 << 20
_MAX_ENTRIES_PER_FILE = 1 << 20

Encoder = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int | None, bytes]]]


def write_files(
    df: DataFrame, encode: Encoder, folder: str, suffix: str, file_bytes: int
) -> DataFrame:
    """Encode each partition as ``(id, bytes)`` entries and write them to files of about ``file_bytes``.

    Returns the manifest: each file's ``path``, ``length`` and entry ``ids`` in write order. The
    folder must not already contain a manifest.
    """
    spark = df.sparkSession
    target = storage.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(target)
        file_system.create_dir(path)
        entries = encode(batches)
        for first_entry in entries:
            name = f"part-{uuid.uuid4().hex}{suffix}"
            ids = []
            length = 0
            with file_system.open_output_stream(
                f"{path}/{name}", None, _BUFFER_BYTES
            ) as file:
                for entry_id, content in chain([first_entry], entries):
                    ids.append(entry_id)
                    length += file.write(content)
                    if length >= file_bytes or len(ids) == _MAX_ENTRIES_PER_FILE:
                        break
            yield pa.record_batch(
                {
                    "name": [name],
                    "length": [length],
                    "ids": pa.array([ids], pa.list_(pa.int64())),
                }
            )

    with lean_execution(spark):
        df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            storage.join(target, MANIFEST)
        )
    return _read_manifest(spark, target)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return ``path, length`` for the files in the folder's manifest, falling back to all that match ``pattern``."""
    if storage.exists(spark, storage.join(folder, MANIFEST)):
        return _read_manifest(spark, storage.qualify_path(spark, folder)).select(
            "path", "length"
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).select("path", "length")


def open_stream(uri: str) -> pa.NativeFile:
    """Open a buffered input stream over a file's raw bytes."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_stream(path, None, _BUFFER_BYTES)


def read_range(uri: str, offset: int, length: int) -> pa.Buffer:
    """Read ``length`` bytes from a file, starting at ``offset``."""
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        file.seek(offset)
        return file.read_buffer(length)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        storage.join(folder, MANIFEST)
    )
    return manifest.select(
        F.concat(F.lit(f"{folder}/"), "name").alias("path"), "length", "ids"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, which is unescaped and uses ``s3a`` for S3."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))

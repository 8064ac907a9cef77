"""Pack n-grams into binary columns to reduce shuffle overhead.

One Spark row per n-gram would take several times the n-gram's eight bytes. Instead, each task emits
one row per shard and text block, with the values concatenated in binary columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def hash_to_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Distribute int64 ``keys``, including consecutive ones, evenly across ``shards`` using Fibonacci hashing."""
    hashes = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return ((hashes * np.uint64(shards)) >> np.uint64(32)).astype(
        np.min_scalar_type(shards)
    )


def pack(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack ``columns`` into binary columns with one row per ``shard`` (int), preserving order within each shard."""
    sort_idx = np.argsort(shard_ids, kind="stable")
    sorted_ids = shard_ids[sort_idx].astype(np.int32)
    offsets = (
        np.flatnonzero(np.diff(sorted_ids, prepend=-1, append=-1))
        if len(sort_idx)
        else np.zeros(1, np.int64)
    )
    packed = {"shard": pa.array(sorted_ids[offsets[:-1]])}
    for name, values in columns.items():
        buffers = [
            None,
            pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
            pa.py_buffer(values[sort_idx]),
        ]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.record_batch(packed)


def tagged(batch: pa.RecordBatch, name: str, value: int) -> pa.RecordBatch:
    """Return ``batch`` with a constant int column appended."""
    return batch.append_column(name, pa.array(np.full(len(batch), value, np.int32)))


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Decode a binary column created by :func:`pack` into a flat array, in row order."""
    arrays = [np.empty(0, dtype)]
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk):
            binary = chunk.cast(pa.large_binary())
            _, offsets, data = binary.buffers()
            start, stop = np.frombuffer(offsets, np.int64)[
                [binary.offset, binary.offset + len(binary)]
            ].tolist()
            arrays.append(np.frombuffer(data[start:stop], dtype))
    return np.concatenate(arrays)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever their non-null ``keys`` change, yielding ``(key_values, slice)`` pairs.

    A group that spans multiple batches is yielded as consecutive slices.
    """
    for batch in filter(len, batches):
        columns = [batch[key] for key in keys]
        key_changed = reduce(
            pc.or_, [pc.not_equal(column[1:], column[:-1]) for column in columns]
        )
        starts = np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
        for start, stop in pairwise([0, *starts.tolist(), len(batch)]):
            yield tuple(column[start].as_py() for column in columns), batch[start:stop]

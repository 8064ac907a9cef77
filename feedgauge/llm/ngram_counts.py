"""Distributed word n-gram counting for Kneser-Ney smoothing.

N-grams are sharded by their full hash to avoid skew from frequent words or contexts. Each shard
then emits the suffixes of its distinct n-grams to be counted at the next lower order. An n-gram
and its suffixes share the same last word, so the job is partitioned by that word into independent
passes, and only one pass's shuffle data is on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.packing import (
    pack,
    split_batches_by_key,
    hash_to_shard,
    tagged,
    unpack,
)
from feedgauge.llm.scratch import Store, Workspace
from feedgauge.llm.text import START, iter_block_slices, hash_ngrams, hash_words

PASSES = 6
# Target input text size per shard, and the number of rows a shard buffers before aggregating by n-gram.
TEXT_BYTES_PER_SHARD = 3 << 19
MAX_PILED_ROWS = 500_000

_BLOCK_BYTES = 2 << 20
_PACKED = "shard int, rows binary, n int"
# Within a task, each n-gram is a matrix row: its words followed by these counters. ``total`` sums the
# counts of the longer n-grams that have those words as their prefix.
_COUNTERS = ("count", "seen", "total")
_COUNT, _SEEN, _TOTAL = range(-len(_COUNTERS), 0)
# Sentinel length for histogram rows, which have no words: (count, n-grams with that count, n-gram length).
_HISTOGRAM = 0
_TOP_CLASS = 5


class OrderCounts(NamedTuple):
    """The output of :func:`count_ngrams` for a single n-gram order.

    ``grams`` has the columns listed in ``words``, the raw count ``seen``, and ``count``. The latter equals
    ``seen`` at the highest order and is the continuation count (distinct preceding words) at lower orders.

    ``totals`` and ``frequencies`` include the rare n-grams pruned from ``grams``. ``totals`` has one or more
    rows per context (all words but the last), whose ``total`` values sum to that context's total count.
    ``frequencies`` maps each count to the number of n-grams with that count, where 5 means 5 or more.
    """

    words: list[str]
    grams: DataFrame
    totals: DataFrame
    frequencies: dict[int, int]


def count_ngrams(
    texts: DataFrame, order: int, min_count: int, store: Store
) -> list[OrderCounts]:
    """Count all n-grams in the ``text`` column, for each length from 1 to ``order``.

    Each non-blank text is one sequence, padded with ``order - 1`` start symbols and one end symbol.
    N-grams of two or more words are kept only if they occur at least ``min_count`` times.
    """
    with Workspace() as scratch:
        non_blank = scratch(texts.select("text").where(F.col("text").rlike(r"\S")))
        text_bytes = non_blank.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shards = text_bytes // (PASSES * TEXT_BYTES_PER_SHARD) + 1
        pass_counts = [
            store(_count_ngram_partition(non_blank, order, min_count, shards, i))
            for i in range(PASSES)
        ]
    rows = reduce(DataFrame.union, pass_counts)
    length = F.col("n")
    histogram = (
        rows.where(length == _HISTOGRAM)
        .groupBy("total", "count")
        .agg(F.sum("seen"))
        .collect()
    )

    def get_order_counts(n: int) -> OrderCounts:
        word_cols = _word_columns(order)[-n:]
        return OrderCounts(
            word_cols,
            rows.where((length == n) & (F.col("count") > 0)).select(
                *word_cols, "count", "seen"
            ),
            rows.where((length == n - 1) & (length != _HISTOGRAM))
            .select(*word_cols[1:], "total")
            .toDF(*word_cols[:-1], "total"),
            {
                count: num_ngrams
                for ngram_order, count, num_ngrams in histogram
                if ngram_order == n
            },
        )

    return [get_order_counts(n) for n in range(1, order + 1)]


def _word_columns(order: int) -> list[str]:
    return [f"w{i}" for i in range(order)]


def _count_ngram_partition(
    texts: DataFrame, order: int, min_count: int, shards: int, pass_idx: int
) -> DataFrame:
    """Count the n-grams whose last word hashes to ``pass_idx``.

    Each output row has the length ``n``, the words (in the last ``n`` word columns) and the counters.
    """
    num_passes = PASSES
    columns = [*_word_columns(order), *_COUNTERS]

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"], _BLOCK_BYTES):
                windows = (
                    hash_words(batch["text"][block]).padded(order - 1, 1).windows(order)
                )
                ngrams = windows.view[
                    windows.inside & (windows.view[:, -1] % num_passes == pass_idx)
                ]
                yield _partition_counts(
                    _build_count_matrix(ngrams, count=1, seen=1), shards
                )

    def finalize_and_unpack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (n,), packed in split_batches_by_key(
            _finalize_order_counts(batches, 1, order, 1, shards), ["n"]
        ):
            aligned = np.pad(_unpack_counts(packed, n), ((0, 0), (order - n, 0)))
            yield tagged(pa.record_batch(list(aligned.T), columns), "n", n)

    def shuffle_by_shard(packed: DataFrame) -> DataFrame:
        return packed.repartition("shard").sortWithinPartitions("shard", "n")

    packed = texts.mapInArrow(extract_ngrams, _PACKED)
    for n in range(order, 1, -1):
        finalize_order = partial(
            _finalize_order_counts, n=n, order=order, min_count=min_count, shards=shards
        )
        packed = shuffle_by_shard(packed).mapInArrow(finalize_order, _PACKED)
    return shuffle_by_shard(packed).mapInArrow(
        finalize_and_unpack, ", ".join([*[f"{name} long" for name in columns], "n int"])
    )


def _finalize_order_counts(
    batches: Iterator[pa.RecordBatch], n: int, order: int, min_count: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Finalize each shard's counts of order ``n`` and emit partial counts of order ``n - 1``.

    Rows that are already finalized pass through unchanged.
    """
    for (shard, length), chunks in groupby(
        split_batches_by_key(batches, ["shard", "n"]), itemgetter(0)
    ):
        if length != n:
            yield from (chunk for _, chunk in chunks)
            continue
        rows = _merge_count_matrices(_unpack_counts(chunk, n) for _, chunk in chunks)
        is_ngram = rows[:, _COUNT] > 0
        bins, bin_sizes = np.unique(
            np.minimum(rows[is_ngram, _COUNT], _TOP_CLASS), return_counts=True
        )
        yield _pack_counts(
            np.column_stack(np.broadcast_arrays(bins, bin_sizes, n)), shard
        )
        yield _pack_counts(rows[~is_ngram | (rows[:, _SEEN] >= min_count)], shard)
        if n > 1:
            yield _partition_counts(
                _derive_lower_order_counts(rows[is_ngram], n == order), shards
            )


def _derive_lower_order_counts(rows: np.ndarray, is_max_order: bool) -> np.ndarray:
    """Compute the contributions of distinct n-grams to their suffix counts and context totals.

    At the highest order, a word sequence occurs equally often as a context and as a suffix, so a
    separate context row is needed only at the start of a text.
    """
    context_rows = rows[rows[:, _COUNT - 2] == START] if is_max_order else rows
    suffixes = _build_count_matrix(
        rows[:, 1:_COUNT],
        count=1,
        seen=rows[:, _SEEN],
        total=rows[:, _SEEN] if is_max_order else 0,
    )
    return np.concatenate(
        [
            suffixes,
            _build_count_matrix(
                context_rows[:, : _COUNT - 1], total=context_rows[:, _COUNT]
            ),
        ]
    )


def _build_count_matrix(ngrams: np.ndarray, **counters: np.ndarray | int) -> np.ndarray:
    return np.column_stack(
        [
            ngrams,
            *[
                np.broadcast_to(counters.get(name, 0), len(ngrams))
                for name in _COUNTERS
            ],
        ]
    )


def _sum_by_ngram(rows: np.ndarray) -> np.ndarray:
    """Group rows by n-gram and sum their counters."""
    codes, keys = pd.factorize(hash_ngrams(rows[:, :_COUNT]))
    aggregated = np.empty((len(keys), rows.shape[1]), np.int64)
    aggregated[codes] = rows
    for counter in (_COUNT, _SEEN, _TOTAL):
        aggregated[:, counter] = np.bincount(codes, rows[:, counter])
    return aggregated


def _merge_count_matrices(matrices: Iterable[np.ndarray]) -> np.ndarray:
    """Merge ``matrices`` incrementally with :func:`_sum_by_ngram`, so memory does not grow with duplicate n-grams."""
    buffer, pending_rows = [], 0
    for rows in matrices:
        buffer.append(rows)
        pending_rows += len(rows)
        if pending_rows > MAX_PILED_ROWS:
            buffer = [_sum_by_ngram(np.concatenate(buffer))]
            pending_rows = 0
    return _sum_by_ngram(np.concatenate(buffer))


def _partition_counts(rows: np.ndarray, shards: int) -> pa.RecordBatch:
    aggregated = _sum_by_ngram(rows)
    return _pack_counts(
        aggregated, hash_to_shard(hash_ngrams(aggregated[:, :_COUNT]), shards)
    )


def _pack_counts(rows: np.ndarray, shard: np.ndarray | int) -> pa.RecordBatch:
    row_bytes = (
        np.ascontiguousarray(rows).view(f"V{rows.itemsize * rows.shape[1]}").ravel()
    )
    return tagged(
        pack(np.broadcast_to(shard, len(rows)), rows=row_bytes),
        "n",
        rows.shape[1] - len(_COUNTERS),
    )


def _unpack_counts(packed: pa.RecordBatch, n: int) -> np.ndarray:
    return unpack(packed["rows"]).reshape(-1, n + len(_COUNTERS))

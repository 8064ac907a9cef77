"""Distributed word n-gram models with interpolated modified Kneser-Ney smoothing.

Smoothing is implemented as a series of joins over count tables (Chen and Goodman, "An empirical study
of smoothing techniques for language modeling", 1998). The result is one weight per n-gram: its
log-probability gain over backing off, plus its log back-off weight as a context. A text's
log-probability is the sum of the weights of its n-grams of all orders, so each model shard can
score its own n-grams independently, without regrouping the results by token position.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.ngram_counts import OrderCounts, count_ngrams
from feedgauge.llm.packing import (
    pack,
    split_batches_by_key,
    hash_to_shard,
    tagged,
    unpack,
)
from feedgauge.llm.scratch import Store, Workspace
from feedgauge.llm.text import iter_block_slices, hash_ngrams, segment_sums, hash_words
from feedgauge.operators.joins import salted_join, union_by_name

ENTRIES_PER_SHARD = 250_000
# Size limits for the data broadcast during scoring: the weights of the most frequent n-grams (12 bytes
# each) and a Bloom filter that drops most unknown n-grams before the shuffle.
MAX_COMMON_ENTRIES = 1 << 20
MAX_FILTER_BYTES = 16 << 20
# Shards are replicated across lanes (salt buckets), each with about this many text bytes per model entry.
LANE_BYTES_PER_ENTRY = 256
MIN_LANE_BYTES = 256 << 20
# Score in multiple passes so that only one pass's lookup requests are on disk at a time.
SCORING_PASSES = 4
# Approximate number of documents per group when aggregating the partial sums from the shards.
DOCUMENTS_PER_GROUP = 10_000

# Fixed-point unit for weights, in nats. Integer weights make sums independent of summation order.
_UNIT = 2.0**-24
_SCORING_BLOCK_BYTES = 1 << 19
_FILTER_BYTES_PER_ENTRY = 4
# Row kinds within a shard, in sort order: model weights by n-gram, n-gram lookup requests from
# documents, and map-side partial sums by document.
_MODEL, _REQUESTS, _TOTALS = range(3)


class NgramModel(NamedTuple):
    """A sharded n-gram model returned by :func:`train`.

    ``table`` has one row per ``shard`` with its sorted ``keys``, their ``weights``, a copy of both for its
    most frequent n-grams, and its Bloom ``filter``. ``floor`` is the log-probability of an unknown word.
    """

    order: int
    floor: float
    entries: int
    shards: int
    filter_bytes: int
    table: DataFrame


def train(
    texts: DataFrame, order: int, min_count: int, model_store: Store
) -> NgramModel:
    """Train a model on the entire ``text`` column and materialize its table with ``model_store``.

    Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown word.
    Longer n-grams seen fewer than ``min_count`` times are pruned: they still contribute to the discounts
    and lower orders, but their probability mass goes to the back-off weight of their context.
    """
    with Workspace() as store:
        floor, entries, weights = _smooth_counts(
            count_ngrams(texts, order, min_count, store), store
        )
        shards = entries // ENTRIES_PER_SHARD + 1
        filter_bytes = (
            min(MAX_FILTER_BYTES, _FILTER_BYTES_PER_ENTRY * entries) // shards + 1
        )
        table = model_store(_build_shards(weights, shards, filter_bytes))
    return NgramModel(order, floor, entries, shards, filter_bytes, table)


def log_likelihoods(texts: DataFrame, model: NgramModel, store: Store) -> DataFrame:
    """Score unique ``doc, text`` rows and return ``doc, n_words, log_likelihood``.

    The log-likelihood is in nats and covers the words and the end symbol.

    The most frequent n-grams are scored map-side to avoid hot keys. Other n-grams that pass the Bloom
    filter are joined to their shard, salted by input partition (``lane``). Each shard returns one
    partial sum per document, so the number of results never exceeds the number of lookups.
    """
    order, shards = model.order, model.shards
    num_docs, text_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    groups = num_docs // (SCORING_PASSES * DOCUMENTS_PER_GROUP) + 1
    lanes = (text_bytes or 0) // SCORING_PASSES // max(
        model.entries * LANE_BYTES_PER_ENTRY, MIN_LANE_BYTES
    ) + 1
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        _collect_hot_keys_and_filters(model)
    )

    def score_block(
        block: pa.RecordBatch, hot_keys: pd.Index
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text word counts and hot-key weight sums, the keys left to look up, and their doc ids."""
        _, hot_weights, filters = broadcast_lookup.value
        doc_ids = block["doc"].to_numpy()
        sequences = hash_words(block["text"])
        # The first window contains only start symbols and contributes the first context's back-off weight.
        windows = sequences.padded(order, 1).windows(order)
        keys = np.column_stack([windows.keys(n) for n in range(1, order + 1)]).ravel()
        byte_idx, bit_mask = _bloom_filter_bits(keys, filters.shape[1])
        hit_idx = np.flatnonzero(
            filters[hash_to_shard(keys, shards), byte_idx] & bit_mask == bit_mask
        )
        hit_counts = np.diff(
            hit_idx.searchsorted(order * np.cumsum(windows.counts)), prepend=0
        )
        keys = keys[hit_idx]
        key_doc_ids = np.repeat(doc_ids, hit_counts)

        hot_idx = hot_keys.get_indexer(keys)
        partial_sums = np.column_stack(
            [
                sequences.lengths,
                segment_sums(hot_weights[hot_idx], hit_counts, np.int64),
            ]
        )
        return (
            partial_sums.view("V16").ravel(),
            keys[hot_idx < 0],
            key_doc_ids[hot_idx < 0],
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_keys = pd.Index(broadcast_lookup.value[0])
        for batch in filter(len, batches):
            results = [
                score_block(batch[block], hot_keys)
                for block in iter_block_slices(batch["text"], _SCORING_BLOCK_BYTES)
            ]
            partial_sums, keys, key_doc_ids = map(np.concatenate, zip(*results))
            doc_ids = batch["doc"].to_numpy()
            yield tagged(
                pack(hash_to_shard(keys, shards), keys=keys, values=key_doc_ids),
                "kind",
                _REQUESTS,
            )
            yield tagged(
                pack(hash_to_shard(doc_ids, shards), keys=doc_ids, values=partial_sums),
                "kind",
                _TOTALS,
            )

    def score_pass(pass_idx: int) -> DataFrame:
        all_lanes = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
        totals = (
            texts.where(F.pmod(F.xxhash64("doc"), SCORING_PASSES) == pass_idx)
            .mapInArrow(
                build_requests, "shard int, keys binary, values binary, kind int"
            )
            .withColumn("lane", F.spark_partition_id() % lanes)
            .union(
                model.table.select("shard", "keys", "weights", F.lit(_MODEL), all_lanes)
            )
            .repartition("shard", "lane")
            .sortWithinPartitions("shard", "lane", "kind")
            .mapInArrow(
                partial(_lookup_weights, groups=groups),
                "shard int, docs binary, sums binary",
            )
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(_sum_document_scores, "doc long, n_words long, weight long")
        )
        log_likelihood = F.col("weight") * _UNIT + (F.col("n_words") + 1) * model.floor
        return store(
            totals.select("doc", "n_words", log_likelihood.alias("log_likelihood"))
        )

    scored = reduce(DataFrame.union, map(score_pass, range(SCORING_PASSES)))
    broadcast_lookup.unpersist()
    return scored


def discounts(count_of_counts: Mapping[int, int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count up to 4.

    Falls back to 0.5, 1.0 and 1.5 when the data is too sparse for a valid estimate.
    """
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if all(n[1:]):
        estimates = [
            count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return [0.5, 1.0, 1.5]


def _smooth_counts(
    counts: list[OrderCounts], store: Workspace
) -> tuple[float, int, DataFrame]:
    """Apply Kneser-Ney smoothing to the ``counts`` of each order.

    Returns the unknown-word log-probability, the number of n-grams, and ``words, weight, seen`` rows.
    """
    weights = []
    lower_order = None
    floor = 0.0
    entries = 0
    for n, (word_cols, ngrams, totals, count_of_counts) in enumerate(counts, 1):
        order_discounts = discounts(count_of_counts)
        discount = F.element_at(
            F.lit(order_discounts), F.least("count", F.lit(3)).cast("int")
        )
        intermediates = []
        if n == 1:
            total = ngrams.agg(F.sum("count")).first()[0] or 1
            discount_mass = (
                sum(
                    order_discounts[min(count, 3) - 1] * freq
                    for count, freq in sorted(count_of_counts.items())
                )
                or 1
            )
            floor = math.log(
                discount_mass / total / (sum(count_of_counts.values()) + 1)
            )
            level = ngrams.withColumns(
                {"total": F.lit(total), "inherited": F.lit(math.exp(floor))}
            )
        else:
            back_off = (
                (F.sum("total") - F.sum("count") + F.sum("discount")) / F.sum("total")
            ).alias("back_off")
            by_context = union_by_name(
                ngrams.withColumn("discount", discount), totals
            ).groupBy(*word_cols[:-1])
            contexts = store(
                by_context.agg(F.sum("total").alias("total"), back_off).dropna()
            )
            weights.append(
                contexts.select(F.array(*word_cols[:-1]), F.log("back_off"), F.lit(0))
            )
            # Materialize between the two joins so that only one join's shuffle is on disk at a time.
            intermediates.append(
                store(salted_join(ngrams, contexts.hint("merge"), word_cols[:-1]))
            )
            level = salted_join(
                *intermediates,
                lower_order.select(*word_cols[1:], "probability").hint("merge"),
                word_cols[1:],
            )
            level = level.withColumn(
                "inherited", F.col("back_off") * F.col("probability")
            )
        probability = (F.col("count") - discount) / F.col("total") + F.col("inherited")
        gain = F.log(probability / F.col("inherited")).alias("gain")
        next_order_cols = [probability.alias("probability")] if n < len(counts) else []
        lower_order = store(level.select(*word_cols, "seen", gain, *next_order_cols))
        store.release(*intermediates)
        weights.append(lower_order.select(F.array(*word_cols), "gain", "seen"))
        entries += lower_order.count()
    return (
        floor,
        entries,
        reduce(DataFrame.union, weights).toDF("words", "weight", "seen"),
    )


def _build_shards(weights: DataFrame, shards: int, filter_bytes: int) -> DataFrame:
    max_hot_keys = MAX_COMMON_ENTRIES // shards

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (n,), rows in split_batches_by_key(batches, ["n"]):
            keys = hash_ngrams(rows["words"].flatten().to_numpy().reshape(-1, n))
            weight = np.rint(rows["weight"].to_numpy() / _UNIT).astype(np.int32)
            raw_counts = rows["seen"].to_numpy().astype(np.float32)
            yield pack(
                hash_to_shard(keys, shards), keys=keys, weights=weight, seen=raw_counts
            )

    def build_shard(shard: pa.Table) -> pa.Table:
        keys, inverse = np.unique(unpack(shard["keys"]), return_inverse=True)
        weight = np.bincount(inverse, unpack(shard["weights"], np.int32)).astype(
            np.int32
        )
        raw_counts = np.bincount(inverse, unpack(shard["seen"], np.float32))
        hot_idx = np.argsort(-raw_counts, kind="stable")[
            : min(max_hot_keys, np.count_nonzero(raw_counts > 1))
        ]
        bits = np.zeros(filter_bytes, np.uint8)
        np.bitwise_or.at(bits, *_bloom_filter_bits(keys, filter_bytes))
        arrays = dict(
            keys=keys,
            weights=weight,
            common_keys=keys[hot_idx],
            common_weights=weight[hot_idx],
            filter=bits,
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                **{name: [values.tobytes()] for name, values in arrays.items()},
            }
        )

    base_schema = "shard int, keys binary, weights binary"
    packed = weights.withColumn("n", F.size("words")).mapInArrow(
        pack_by_shard, f"{base_schema}, seen binary"
    )
    schema = f"{base_schema}, common_keys binary, common_weights binary, filter binary"
    return packed.groupBy("shard").applyInArrow(build_shard, schema)


def _bloom_filter_bits(
    keys: np.ndarray, filter_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's byte offset and two-bit mask in its shard's Bloom filter."""
    hash_byte = (keys >> 8).astype(np.uint8)
    return ((keys >> 32 & 0xFFFFFFFF) * filter_bytes) >> 32, np.uint8(1) << (
        hash_byte & 7
    ) | np.uint8(1) << (hash_byte >> 5)


def _collect_hot_keys_and_filters(
    model: NgramModel,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the hot keys, their weights (with a trailing 0 for misses), and each shard's Bloom filter."""
    table = model.table.select(
        "shard", "common_keys", "common_weights", "filter"
    ).toArrow()
    filters = np.zeros((model.shards, model.filter_bytes), np.uint8)
    filters[table["shard"].to_numpy()] = unpack(table["filter"], np.uint8).reshape(
        -1, filters.shape[1]
    )
    return (
        unpack(table["common_keys"]),
        np.append(unpack(table["common_weights"], np.int32), np.int32(0)),
        filters,
    )


def _lookup_weights(
    batches: Iterator[pa.RecordBatch], groups: int
) -> Iterator[pa.RecordBatch]:
    """Look up each shard's requests and yield per-document word counts and weight sums, packed by group."""
    loaded_shard, keys, weights = None, None, None
    for (shard, _, kind), rows in split_batches_by_key(
        batches, ["shard", "lane", "kind"]
    ):
        if kind == _MODEL:
            loaded_shard = shard
            keys = pd.Index(unpack(rows["keys"]))
            weights = np.append(unpack(rows["values"], np.int32), 0)
        elif kind == _TOTALS:
            doc_ids = unpack(rows["keys"])
            yield pack(
                hash_to_shard(doc_ids, groups),
                docs=doc_ids,
                sums=unpack(rows["values"]).view("V16"),
            )
        elif shard == loaded_shard:
            doc_ids = unpack(rows["values"])
            matched_weights = weights[keys.get_indexer(unpack(rows["keys"]))]
            starts = np.flatnonzero(np.append(True, doc_ids[1:] != doc_ids[:-1]))
            sums = np.column_stack(
                [0 * starts, np.add.reduceat(matched_weights, starts)]
            )
            yield pack(
                hash_to_shard(doc_ids[starts], groups),
                docs=doc_ids[starts],
                sums=sums.view("V16").ravel(),
            )


def _sum_document_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each group's partial sums into one row per document."""
    for _, chunks in groupby(split_batches_by_key(batches, ["shard"]), itemgetter(0)):
        totals = None
        for _, chunk in chunks:
            sums = pd.DataFrame(
                unpack(chunk["sums"]).reshape(-1, 2),
                unpack(chunk["docs"]),
                ["n_words", "weight"],
            )
            totals = pd.concat([totals, sums]).groupby(level=0, sort=False).sum()
        yield pa.record_batch(
            [totals.index.to_numpy(), *totals.to_numpy().T], ["doc", *totals.columns]
        )

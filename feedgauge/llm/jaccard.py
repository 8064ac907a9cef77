"""Exact Jaccard self-join of documents on word shingles, using prefix filtering.

With shingles ordered by ascending frequency, two similar sets must share a shingle in their short
prefixes, so only the prefixes are joined. Length, positional and suffix filters prune most pairs
before their sets are intersected. See Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection" (WWW 2008).

Three optimizations keep the cost proportional to the corpus size:

- A shingle unique to one document cannot match, so sets store only their shared shingles.
- Identical sets are deduplicated before the join and represented by their smallest document id.
- Each posting list is first compared with its most typical member, the hub. The main join then
  pairs only documents that those links have not already connected, so a cluster of near duplicates
  costs one comparison per member without losing connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.packing import pack, hash_to_shard, unpack
from feedgauge.llm.rows import deduplicate_by_id
from feedgauge.llm.scratch import Store, Workspace, keep
from feedgauge.llm.text import (
    Sequences,
    iter_block_slices,
    concat_ranges,
    segment_sums,
    hash_words,
)
from feedgauge.operators.components import connected_components
from feedgauge.operators.joins import lookup_join, salted_join

SHINGLES_PER_SHARD = 1_000_000
# Maximum number of hot shingles to broadcast with their frequencies, at 16 bytes each.
MAX_HOT_SHINGLES = 1 << 20
# Approximate number of documents per chunk when joining a prefix shingle's posting list.
LIST_PIECE = 256

_BLOCK_BYTES = 4 << 20
# Number of shingle hash bits in a token. The high bits hold the frequency bucket, so rare tokens sort first.
_HASH_BITS = 56
_SUFFIX_PROBES = 16


class JaccardJoin(NamedTuple):
    """The result of :func:`jaccard_join`.

    ``documents`` has one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component), ``copy_of`` (the smallest id with an identical set) and ``kept`` (whether it is
    the component's representative). ``every_link`` adds ``n_links``, the number of directly linked documents.

    ``links`` has verified pairs of distinct sets, each identified by its smallest document id:
    ``doc_a < doc_b`` and their ``jaccard`` similarity.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    every_link: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> JaccardJoin:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set holds all its
    distinct n-grams of ``shingle_words`` words, compared by 56-bit hashes. A shorter text forms a
    single shingle. Text that is null or has no words yields an empty set and no links. The threshold
    is checked with integer arithmetic, so pairs exactly at the threshold match.

    The connected components are exact. By default, the returned links are sufficient to span them.
    With ``every_link``, all links are returned, which is quadratic in the size of a cluster.

    Rows with a null id are dropped, and duplicate ids resolve to the greatest text. Other columns
    are ignored, and empty input returns empty results.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = deduplicate_by_id(
        docs.select(
            docs[id_col].cast("long").alias("doc"), docs[text_col].alias("text")
        ),
        "doc",
    )

    with Workspace() as store:
        sets = store(_build_ordered_sets(texts, shingle_words, min_jaccard))
        distinct = store(_deduplicate_sets(sets))
        postings = store(_build_prefix_index(distinct, min_jaccard))

        hub_pairs = store(
            _distinct_pairs(
                postings.where(_is_candidate_pair(min_jaccard, "", "hub_")),
                "doc",
                "hub_doc",
            )
        )
        links = store(_verify(hub_pairs, distinct, min_jaccard))
        labels = store(connected_components(links.drop("jaccard")))

        remaining = _find_cross_component_pairs(
            postings, labels.limit(0) if every_link else labels, min_jaccard, store
        )
        unverified = store(remaining.join(hub_pairs, ["doc_a", "doc_b"], "left_anti"))
        if (
            not unverified.isEmpty()
            and not (
                new_links := store(_verify(unverified, distinct, min_jaccard))
            ).isEmpty()
        ):
            links = links.union(new_links)
            labels = store(
                connected_components(labels.union(new_links.drop("jaccard")))
            )

        documents = _assign_components(sets, distinct, labels)
        if every_link:
            documents = _count_links(store(documents), links, store)
        return JaccardJoin(keep(documents), keep(links))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Sequences:
    """Return the distinct shingle hashes of each text in ascending order."""
    sequences = hash_words(texts)
    padding = np.where(
        sequences.lengths > 0, np.maximum(shingle_words - sequences.lengths, 0), 0
    )
    windows = sequences.padded(0, padding).windows(shingle_words)
    hashes = (windows.keys().view(np.uint64) >> np.uint64(64 - _HASH_BITS)).view(
        np.int64
    )
    offsets = Sequences(hashes, windows.counts).offsets
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_new = np.diff(hashes, prepend=-1) != 0
    is_new[offsets[:-1][windows.counts > 0]] = True
    return Sequences(hashes[is_new], segment_sums(is_new, windows.counts, np.int64))


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[np.ndarray, Sequences]]:
    for batch in batches:
        for block in iter_block_slices(batch["text"], _BLOCK_BYTES):
            yield batch["doc"][block].to_numpy(), shingle_sets(
                batch["text"][block], shingle_words
            )


def _find_hot_shingles(texts: DataFrame, shingle_words: int) -> tuple[int, pa.Table]:
    """Return the total size of all sets, and ``shingle, frequency`` for shingles frequent enough to skew a shard.

    Hot shingles repeat within text blocks, so only those repeats are counted. This may slightly
    underestimate a frequency, which can affect the token order but not the result.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _iter_shingle_sets(batches, shingle_words):
            shingles, counts = np.unique(sets.symbols, return_counts=True)
            frequent = counts > 2
            # Hashes are non-negative, so -1 is a safe sentinel key for the total count.
            data = {
                "shingle": np.append(shingles[frequent], -1),
                "frequency": np.append(counts[frequent], counts.sum()),
            }
            yield pa.record_batch(data)

    with Workspace() as store:
        repeats = texts.mapInArrow(count_repeats, "shingle long, frequency long")
        counts = store(
            repeats.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
        )
        total = counts.agg(F.max("frequency")).first()[0] or 0
        is_hot = F.col("frequency") > max(
            total / MAX_HOT_SHINGLES, SHINGLES_PER_SHARD / 1_000
        )
        return total, counts.where(is_hot & (F.col("shingle") >= 0)).toArrow()


def _build_ordered_sets(
    texts: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Return ``doc, size, tokens, typicality, set_id`` for every document.

    ``tokens`` holds the shared shingles, rarest first; in the full order they follow the document's
    unique shingles. If the prefix has no shared shingle, ``tokens`` is empty and ``set_id`` is null.
    ``typicality`` is the mean frequency bucket, which is highest for the original among edited copies.
    """
    total, hot = _find_hot_shingles(texts, shingle_words)
    num_shards = total // SHINGLES_PER_SHARD + 1
    broadcast_hot = texts.sparkSession.sparkContext.broadcast(
        (hot["shingle"].to_numpy(), hot["frequency"].to_numpy())
    )

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shard shingles by hash for counting. Hot shingles and bitwise-negated set sizes are sharded by document."""
        hot_shingles = pd.Index(broadcast_hot.value[0])
        hot_tokens = _encode_frequency_tokens(*broadcast_hot.value)
        for ids, sets in _iter_shingle_sets(batches, shingle_words):
            lookup_indices = hot_shingles.get_indexer(sets.symbols)
            hot_positions = np.flatnonzero(lookup_indices >= 0)
            value = np.concatenate([sets.symbols, ~sets.lengths])
            value[hot_positions] = hot_tokens[lookup_indices[hot_positions]]
            doc = np.concatenate([np.repeat(ids, sets.lengths), ids])
            yield pack(
                hash_to_shard(
                    np.where(value >> _HASH_BITS == 0, value, doc), num_shards
                ),
                doc=doc,
                value=value,
            )

    def count_shingles(shard: pa.Table) -> pa.Table:
        """Encode shared shingles as tokens and reshard by document, passing through hot tokens and set sizes."""
        doc = unpack(shard["doc"])
        value = unpack(shard["value"])
        codes, _ = pd.factorize(value)
        frequency = np.where(value >> _HASH_BITS == 0, np.bincount(codes)[codes], 0)
        is_shared = frequency > 1
        keep_mask = frequency != 1
        value[is_shared] = _encode_frequency_tokens(
            value[is_shared], frequency[is_shared]
        )
        return pa.table(
            pack(
                hash_to_shard(doc[keep_mask], num_shards),
                doc=doc[keep_mask],
                value=value[keep_mask],
            )
        )

    def assemble(shard: pa.Table) -> pa.Table:
        """Build one row per document. Sorting its values puts the set size first, then the tokens in order."""
        doc = unpack(shard["doc"])
        value = unpack(shard["value"])
        order = np.lexsort((value, doc))
        doc, value = doc[order], value[order]
        doc_starts = np.flatnonzero(value < 0)
        size = ~value[doc_starts]
        num_shared = np.diff(doc_starts, append=len(value)) - 1
        num_shared[num_shared * least.denominator < size * least.numerator] = 0
        tokens = Sequences(value[concat_ranges(doc_starts + 1, num_shared)], num_shared)
        return pa.table(
            {
                "doc": doc[doc_starts],
                "size": size,
                "tokens": pa.ListArray.from_arrays(
                    tokens.offsets.astype(np.int32), tokens.symbols
                ),
                "typicality": segment_sums(
                    tokens.symbols >> _HASH_BITS, num_shared, np.int64
                )
                / np.maximum(size, 1),
            }
        )

    shard_schema = "shard int, doc binary, value binary"
    counted = (
        texts.mapInArrow(shard_shingles, shard_schema)
        .groupBy("shard")
        .applyInArrow(count_shingles, shard_schema)
    )
    sets = counted.groupBy("shard").applyInArrow(
        assemble, "doc long, size long, tokens array<long>, typicality double"
    )
    # A set with a unique shingle cannot equal another set, so salt its digest with the document id.
    salt = F.when(F.size("tokens") < F.col("size"), F.col("doc"))
    digest = F.concat_ws(
        ":", *[F.hex(F.xxhash64(F.lit(seed), salt, "tokens")) for seed in (1, 2)]
    )
    return sets.withColumn("set_id", F.when(F.size("tokens") > 0, digest))


def _encode_frequency_tokens(shingles: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Prefix each hash with its log-scale frequency bucket, using four buckets per doubling."""
    return (
        np.clip(4 * np.log2(frequency), 1, 127).astype(np.int64) << _HASH_BITS
        | shingles
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate the candidate sets, keeping the smallest document id for each."""
    candidates = sets.where(F.col("set_id").isNotNull())
    representatives = (
        candidates.groupBy("set_id").agg(F.min("doc").alias("doc")).select("doc")
    )
    return candidates.join(representatives, "doc", "left_semi")


def _build_prefix_index(sets: DataFrame, least: Fraction) -> DataFrame:
    """Build posting lists for prefix tokens with multiple ``members``, attaching the list's hub to each row.

    ``rest`` is the number of shingles remaining in the set, including the current token.
    """
    min_overlap = F.expr(
        f"(size * {least.numerator} + {least.denominator - 1}) div {least.denominator}"
    )
    prefix = F.slice("tokens", 1, (F.size("tokens") - min_overlap + 1).cast("int"))
    postings = sets.select(
        "doc",
        "size",
        "typicality",
        F.size("tokens").alias("shared"),
        F.posexplode(prefix).alias("place", "token"),
    ).select(
        "token",
        "doc",
        "size",
        (F.col("shared") - F.col("place")).alias("rest"),
        "typicality",
    )

    hub = F.max(F.struct("typicality", "doc", "size", "rest"))
    hubs = (
        postings.groupBy("token")
        .agg(hub.alias("hub"), F.count("*").alias("members"))
        .where("members > 1")
    )
    hub_cols = [
        F.col("hub")[name].alias(f"hub_{name}") for name in ("doc", "size", "rest")
    ]
    return salted_join(
        postings.drop("typicality"),
        hubs.select("token", "members", *hub_cols),
        ["token"],
    )


def _is_candidate_pair(least: Fraction, one: str, other: str) -> Column:
    """Build the length and positional filters for two postings with column prefixes ``one`` and ``other``.

    If this is the first token the sets share, the smaller ``rest`` is an upper bound on their overlap.
    """
    sizes = F.col(f"{one}size"), F.col(f"{other}size")
    similar_length = (
        F.least(*sizes) * least.denominator >= F.greatest(*sizes) * least.numerator
    )
    max_overlap = F.least(f"{one}rest", f"{other}rest").cast("long")
    return similar_length & (
        max_overlap * (least.numerator + least.denominator)
        >= sum(sizes) * least.numerator
    )


def _distinct_pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    non_self_pairs = rows.where(F.col(one) != F.col(other))
    return non_self_pairs.select(
        F.least(one, other).alias("doc_a"), F.greatest(one, other).alias("doc_b")
    ).distinct()


def _find_cross_component_pairs(
    postings: DataFrame, labels: DataFrame, least: Fraction, store: Store
) -> DataFrame:
    """Return all pairs that share a prefix token, pass the filters and belong to different components.

    At least one side of such a pair is outside the hub's component, so only those postings probe the index.
    """
    label_count = labels.count()
    for key, col in (("doc", "component"), ("hub_doc", "hub_component")):
        postings = lookup_join(
            postings, labels.toDF(key, col), [key], label_count
        ).withColumn(col, F.coalesce(col, key))
    posting_cols = ["doc", "size", "rest", "component"]
    num_chunks = F.ceil(F.col("members") / LIST_PIECE)
    probes = store(
        postings.where(F.col("component") != F.col("hub_component")).select(
            "token",
            F.explode(F.sequence(F.lit(0), num_chunks - 1)).alias("piece"),
            *[F.col(name).alias(f"stray_{name}") for name in posting_cols],
        )
    )
    salted = postings.select(
        "token", F.pmod(F.xxhash64("doc"), num_chunks).alias("piece"), *posting_cols
    )
    is_cross_component = F.col("component") != F.col("stray_component")
    pairs = salted.join(probes, ["token", "piece"]).where(
        is_cross_component & _is_candidate_pair(least, "", "stray_")
    )
    return _distinct_pairs(pairs, "doc", "stray_doc")


def _verify(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the ``pairs`` that meet the threshold ``least``, with their ``jaccard`` similarity."""

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a = batch["size_a"].to_numpy()
            size_b = batch["size_b"].to_numpy()
            min_overlap = -(
                -(size_a + size_b)
                * least.numerator
                // (least.numerator + least.denominator)
            )
            tokens = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("tokens_a", "tokens_b")
            ]
            overlaps = np.fromiter(
                map(overlap, *tokens, min_overlap.tolist()), np.int64
            )
            jaccard = pa.array(overlaps / (size_a + size_b - overlaps))
            yield batch.select(["doc_a", "doc_b"]).append_column(
                "jaccard", jaccard
            ).filter(overlaps >= min_overlap)

    for side in "ab":
        side_sets = sets.select("doc", "size", "tokens").toDF(
            f"doc_{side}", f"size_{side}", f"tokens_{side}"
        )
        # Force a sort-merge join so Spark does not broadcast the sets based on their compressed size.
        pairs = salted_join(pairs, side_sets.hint("merge"), [f"doc_{side}"])
    return pairs.mapInArrow(score_pairs, "doc_a long, doc_b long, jaccard double")


def overlap(one: np.ndarray, other: np.ndarray, needed: int) -> int:
    """Return the intersection size of two ascending arrays, exiting early with 0 once ``needed`` is unreachable.

    The prefixes are intersected first. The suffix filter then splits both suffixes at the same probe
    values; each pair of segments contributes at most the length of the shorter one.
    """
    if min(len(one), len(other)) < needed:
        return 0
    boundary = min(one[-needed], other[-needed])
    split_one = one.searchsorted(boundary, "right")
    split_other = other.searchsorted(boundary, "right")
    prefix_overlap = _intersection_size(one[:split_one], other[:split_other])
    one, other = one[split_one:], other[split_other:]

    probes = one[:: len(one) // _SUFFIX_PROBES + 1]
    segment_sizes = [
        np.diff(suffix.searchsorted(probes), append=len(suffix))
        for suffix in (one, other)
    ]
    if prefix_overlap + np.minimum(*segment_sizes).sum() < needed:
        return 0
    return prefix_overlap + _intersection_size(one, other)


def _intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    merged = np.sort(np.concatenate([one, other]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def _assign_components(
    sets: DataFrame, distinct: DataFrame, labels: DataFrame
) -> DataFrame:
    set_labels = distinct.select("set_id", F.col("doc").alias("node")).join(
        labels, "node", "left"
    )
    labelled = lookup_join(
        sets.select("doc", "size", "set_id"), set_labels, ["set_id"], distinct.count()
    )
    component = F.coalesce("component", "node", "doc")
    return labelled.select(
        F.col("doc").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce("node", "doc").alias("copy_of"),
        (component == F.col("doc")).alias("kept"),
    )


def _count_links(documents: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Add ``n_links`` to ``documents``: the number of other documents with an identical or directly linked set."""
    copies = store(documents.groupBy("copy_of").agg(F.count("*").alias("copies")))
    set_count = copies.count()
    edges = (
        links.select("doc_a", "doc_b")
        .union(links.select("doc_b", "doc_a"))
        .toDF("copy_of", "partner")
    )
    neighbors = lookup_join(
        edges, copies.toDF("partner", "copies"), ["partner"], set_count
    ).select(*copies.columns)
    degrees = store(
        neighbors.union(copies)
        .groupBy("copy_of")
        .agg((F.sum("copies") - 1).alias("n_links"))
    )
    return lookup_join(documents, degrees, ["copy_of"], set_count).select(
        *documents.columns, "n_links"
    )

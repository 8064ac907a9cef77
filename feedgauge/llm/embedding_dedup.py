"""Near-duplicate vector detection using a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots, and similar vectors have similar
signatures. See Amato and Savino, "Approximate similarity search in metric spaces using inverted
files" (2008), and Tellez, Chávez and Navarro, "Succinct nearest neighbor search" (2013).

Posting lists are keyed by pivot pair, so ``p`` pivots give ``p (p - 1) / 2`` lists and the lists
stay short as the table grows. Within a list, vectors that share enough pivots become candidate
pairs, which are verified by cosine similarity. Tasks return only link counts and spanning edges,
never all pairs in a cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.packing import split_batches_by_key
from feedgauge.llm.rows import deduplicate_by_id
from feedgauge.llm.scratch import Store, Workspace, keep
from feedgauge.operators.components import connected_components
from feedgauge.operators.joins import lookup_join, salted_join

# Maximum number of elements in the broadcast pivot matrix, at 4 bytes each.
MAX_PIVOT_COMPONENTS = 1 << 24
# Approximate limit on vector elements per bundle of short posting lists. A task loads one bundle at a time.
BUNDLE_COMPONENTS = 1 << 24

_PIVOT = ("group", "dimensions", "first")
# Reject sampled pivots above this cosine similarity to an earlier sample: their relative rank would be noise.
_MAX_PIVOT_COSINE = 0.9
_SCORES_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class PivotIndex:
    """Index configuration. Recall increases with ``posted`` and decreases with ``min_shared``.

    A vector's signature holds its ``described`` nearest pivots, and it is indexed under every pair of the
    first ``posted``. Candidates must share at least ``min_shared`` signature pivots. The pivot count targets
    posting lists of about ``list_size`` vectors, and long lists are compared in tiles of ``tile_size``.
    """

    described: int = 8
    posted: int = 5
    min_shared: int = 3
    list_size: int = 32
    tile_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            2 <= self.posted <= self.described >= self.min_shared
            and min(self.list_size, self.tile_size) > 0
        ):
            raise ValueError(
                "expected 2 <= posted <= described, min_shared <= described and positive sizes"
            )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    index: PivotIndex = PivotIndex(),
    *,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = "label",
) -> DataFrame:
    """Link vectors in the same group whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether it is the component's representative).
    Every link is verified. The index may miss links, but never between identical vectors. It is fitted
    on a bounded sample and covers every row. If ``group_col`` is None, all vectors form one group.

    A vector has no links if it is null, empty or all zeros, has a null or non-finite element, or has
    a null group. Vectors of different dimensions never link. Rows with a null id are dropped, and
    duplicate ids resolve to the greatest row. Other columns are ignored, and empty input returns
    an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    group = F.lit(0) if group_col is None else vectors[group_col]
    inputs = vectors.select(
        vectors[id_col].cast("long"), group, vectors[vector_col]
    ).toDF("vec_id", "group", "vector")
    rows = deduplicate_by_id(inputs, "vec_id")
    vector = F.col("vector")
    # Spark orders NaN above every number, so this also rejects NaN.
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_rows = rows.filter(
        F.col("group").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )

    with Workspace() as store:
        by_vector = valid_rows.groupBy("group", "vector")
        distinct = store(
            by_vector.agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
        )
        points = store(_assign_nearest_pivots(distinct, index))
        store.release(distinct)
        matches = store(
            _compare_within_tiles(_assign_tiles(points, index, store), index, threshold)
        )
        labels = connected_components(matches.select("point", "root")).toDF(
            "point", "component"
        )
        degrees = matches.groupBy("point").agg(F.sum("links").alias("links"))
        linked = store(degrees.join(labels, "point"))

        duplicates = salted_join(
            valid_rows, points.filter("copies > 1").hint("merge"), ["group", "vector"]
        )
        members = rows.select("vec_id").join(
            duplicates.select("vec_id", "point", "copies"), "vec_id", "left"
        )
        members = store(members.withColumn("point", F.coalesce("point", "vec_id")))
        component = F.coalesce("component", "point")
        return keep(
            lookup_join(members, linked, ["point"], linked.count()).select(
                "vec_id",
                (
                    F.coalesce("links", F.lit(0))
                    + F.coalesce(F.col("copies") - 1, F.lit(0))
                ).alias("n_links"),
                component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"),
            )
        )


def _normalize_rows(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _random_unit_vectors(count: int, dimensions: int, seed: int) -> np.ndarray:
    directions = np.random.default_rng([seed % 2**64, dimensions]).standard_normal(
        (count, dimensions), np.float32
    )
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)


def _choose_pivots(points: DataFrame, index: PivotIndex) -> np.ndarray:
    """Sample unit pivots by hash from points of the dominant dimension, filling gaps with random unit vectors."""
    sizes = points.groupBy("group", F.size("vector").alias("dimensions")).count()
    max_group_size, dimensions = sizes.agg(
        F.max(F.struct("count", "dimensions"))
    ).first()[0] or (0, 1)
    num_lists = max_group_size * math.comb(index.posted, 2) / index.list_size
    count = _cap_pivot_count(
        max(math.ceil(math.sqrt(2 * num_lists)), 4 * index.described), dimensions, index
    )

    sampled = (
        points.filter(F.size("vector") == dimensions)
        .orderBy(F.xxhash64(F.lit(index.seed), "point"))
        .limit(count)
    )
    candidates = _normalize_rows(
        sampled.toArrow()["vector"].combine_chunks(), dimensions
    ).astype(np.float32)
    pivots = _random_unit_vectors(count, dimensions, index.seed)
    step = _SCORES_AT_ONCE // count + 1
    for start in range(0, len(candidates), step):
        cosine_to_earlier = np.tril(
            candidates[start : start + step] @ candidates[: start + step].T, start - 1
        )
        accepted = start + np.flatnonzero(
            cosine_to_earlier.max(axis=1) <= _MAX_PIVOT_COSINE
        )
        pivots[accepted] = candidates[accepted]
    return pivots


def _cap_pivot_count(num_pivots: int, dimensions: int, index: PivotIndex) -> int:
    return max(min(num_pivots, MAX_PIVOT_COMPONENTS // dimensions), index.described)


def _assign_nearest_pivots(points: DataFrame, index: PivotIndex) -> DataFrame:
    """Add a ``nearest`` column with the indices of each point's nearest pivots, ordered by distance."""
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(
        _choose_pivots(points, index)
    )

    @F.arrow_udf("array<int>")
    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        nearest = np.empty((len(vectors), index.described), np.int32)
        for dimensions in np.unique(lengths).tolist():
            pivots = broadcast_pivots.value
            if dimensions != pivots.shape[1]:
                pivots = _random_unit_vectors(
                    _cap_pivot_count(len(pivots), dimensions, index),
                    dimensions,
                    index.seed,
                )
            row_indices = np.flatnonzero(lengths == dimensions)
            step = _SCORES_AT_ONCE // len(pivots) + 1
            for chunk in np.split(row_indices, range(step, len(row_indices), step)):
                distance = (
                    -_normalize_rows(vectors.take(chunk), dimensions).astype(np.float32)
                    @ pivots.T
                )
                top_k = np.argpartition(distance, index.described - 1, axis=1)[
                    :, : index.described
                ]
                nearest[chunk] = np.take_along_axis(
                    top_k, np.take_along_axis(distance, top_k, 1).argsort(axis=1), 1
                )
        return pa.FixedSizeListArray.from_arrays(nearest.ravel(), index.described).cast(
            pa.list_(pa.int32())
        )

    return points.withColumn("nearest", find_nearest_pivots("vector"))


def _assign_tiles(points: DataFrame, index: PivotIndex, store: Store) -> DataFrame:
    """Return one row per point and comparison tile, with ``seconds`` identifying its posting lists in that tile.

    Short lists that share a ``first`` pivot are bundled, so a vector is shuffled only once per bundle.
    A long list gets its own bundle and is split into chunks, with one tile per pair of chunks.
    """
    posted = F.sort_array(F.slice("nearest", 1, index.posted))
    entries = [
        F.struct(
            posted[position].alias("first"),
            F.slice(posted, position + 2, index.posted).alias("seconds"),
        )
        for position in range(index.posted - 1)
    ]
    postings = points.select(
        "*", F.size("vector").alias("dimensions"), F.inline(F.array(*entries))
    )
    splits = store(_plan_tile_splits(postings, index))
    split_count = splits.agg(F.sum(F.size("pieces") + 1)).first()[0] or 0

    def get_bundle_id(second: Column) -> Column:
        shared_bundle = -1 - second % F.greatest("bundles", F.lit(1))
        return F.when(F.map_contains_key("pieces", second), second).otherwise(
            shared_bundle
        )

    bundles = F.explode(F.array_distinct(F.transform("seconds", get_bundle_id)))
    num_chunks = F.coalesce(F.try_element_at("pieces", F.col("bundle")), F.lit(1))
    return (
        lookup_join(postings, splits, _PIVOT, split_count)
        .withColumn("bundle", bundles)
        .withColumn(
            "seconds",
            F.filter(
                "seconds", lambda second: get_bundle_id(second) == F.col("bundle")
            ),
        )
        .withColumn("piece", F.pmod(F.xxhash64("point"), num_chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .withColumns(
            {
                "row_piece": F.least("piece", "other"),
                "column_piece": F.greatest("piece", "other"),
            }
        )
        .drop("other", "pieces", "bundles")
    )


def _plan_tile_splits(postings: DataFrame, index: PivotIndex) -> DataFrame:
    """For pivots that need multiple tiles, count the ``pieces`` per long list and the ``bundles`` of short lists."""
    size = F.col("count")
    is_long = size > index.tile_size
    long_lists = F.collect_list(
        F.when(is_long, F.struct("second", F.ceil(size / index.tile_size)))
    )
    num_bundles = F.ceil(
        F.sum(F.when(~is_long, size)) * F.col("dimensions") / BUNDLE_COMPONENTS
    ).cast("int")
    sizes = (
        postings.withColumn("second", F.explode("seconds"))
        .groupBy(*_PIVOT, "second")
        .count()
    )
    splits = sizes.groupBy(*_PIVOT).agg(
        F.map_from_entries(long_lists).alias("pieces"), num_bundles.alias("bundles")
    )
    return splits.filter("size(pieces) > 0 OR bundles > 1")


def _compare_within_tiles(
    tiles: DataFrame, index: PivotIndex, threshold: float
) -> DataFrame:
    """Return the link count and smallest reachable point for each linked ``point``, per tile and posting list."""
    keys = [*_PIVOT, "bundle", "row_piece", "column_piece"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keyed_batches in groupby(
            split_batches_by_key(batches, keys), itemgetter(0)
        ):
            tile = pa.concat_batches([batch for _, batch in keyed_batches])
            point_ids = tile["point"].to_numpy()
            copies = tile["copies"].to_numpy()
            for src, dst in _iter_tile_edges(tile, index, threshold):
                nodes, roots = local_connected_components(
                    point_ids[src], point_ids[dst]
                )
                endpoints = np.concatenate([src, dst])
                neighbors = np.concatenate([dst, src])
                degrees = np.bincount(
                    nodes.searchsorted(point_ids[endpoints]), copies[neighbors]
                ).astype(np.int64)
                yield pa.record_batch({"point": nodes, "links": degrees, "root": roots})

    return (
        tiles.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(compare, "point long, links long, root long")
    )


def _iter_tile_edges(
    tile: pa.RecordBatch, index: PivotIndex, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield source and destination row indices for each posting list in the tile that has edges."""
    dimensions, first, row_chunk, column_chunk = (
        tile[name][0].as_py()
        for name in ("dimensions", "first", "row_piece", "column_piece")
    )
    nearest = tile["nearest"].flatten().to_numpy().reshape(len(tile), -1)
    normalized = _normalize_rows(tile["vector"], dimensions)
    chunk_ids = tile["piece"].to_numpy()

    second_pivots = tile["seconds"].flatten().to_numpy()
    row_indices = (
        tile["seconds"]
        .value_parent_indices()
        .to_numpy()[np.argsort(second_pivots, kind="stable")]
    )
    pivot_ids, list_sizes = np.unique(second_pivots, return_counts=True)
    for second, members in zip(pivot_ids, np.split(row_indices, np.cumsum(list_sizes))):
        left, right = (
            np.flatnonzero(chunk_ids[members] == chunk)
            for chunk in (row_chunk, column_chunk)
        )
        candidates = _filter_candidate_pairs(
            nearest[members], left, right, first, second, index
        )
        if row_chunk == column_chunk:
            candidates = np.triu(candidates, 1)

        row_mask = candidates.any(axis=1)
        col_mask = candidates.any(axis=0)
        left = members[left[row_mask]]
        right = members[right[col_mask]]
        src, dst = np.nonzero(
            candidates[row_mask][:, col_mask]
            & (normalized[left] @ normalized[right].T >= threshold)
        )
        if len(src):
            yield left[src], right[dst]


def _filter_candidate_pairs(
    nearest: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    first: int,
    second: int,
    index: PivotIndex,
) -> np.ndarray:
    """Return a ``left`` by ``right`` mask of the pairs in posting list ``(first, second)`` that share enough pivots.

    A pair can occur in several lists. To count each link once, it is compared only in the list of
    the two lowest-numbered pivots under which both points are indexed.
    """
    pivots, col_indices = np.unique(nearest, return_inverse=True)
    one_hot, posted_lower = np.zeros((2, len(nearest), len(pivots)), np.float32)
    row_indices = np.arange(len(nearest))[:, None]
    one_hot[row_indices, col_indices] = posted_lower[
        row_indices, col_indices[:, : index.posted]
    ] = 1
    posted_lower[:, (pivots >= second) | (pivots == first)] = 0
    return (one_hot[left] @ one_hot[right].T >= index.min_shared) & (
        posted_lower[left] @ posted_lower[right].T == 0
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges from ``src`` to ``dst``, and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src_roots = endpoints[: len(src)]
    dst_roots = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while len(src_roots):
        np.minimum.at(
            root, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[src_roots] != root[dst_roots]
        src_roots = root[src_roots[unmerged]]
        dst_roots = root[dst_roots[unmerged]]
    return nodes, nodes[root]

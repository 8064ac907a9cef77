"""Detect benchmark passages in documents using approximate matching with a bounded edit distance.

If a string of ``w`` characters occurs in a text with ``k`` edits, the two share at least
``w + 1 - (k + 1) q`` of their q-grams (the q-gram lemma), and all of these lie on ``k + 1``
adjacent diagonals of the alignment matrix. Counting shared q-grams in overlapping bands of
diagonals therefore filters out nearly all of a text with no false negatives, and only the remaining
bands are aligned. See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all
epsilon-matches over a given length" (2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.scratch import Workspace, keep
from feedgauge.llm.text import (
    Sequences,
    iter_block_slices,
    normalize_characters,
    hash_ngrams,
    concat_ranges,
)
from feedgauge.operators.joins import broadcast_if_small
from feedgauge.operators.ordering import running_sums

# Target size of each broadcast benchmark block. A larger benchmark needs multiple passes over the documents.
BENCHMARK_BLOCK_BYTES = 4 << 20
# Approximate number of q-gram hits a task processes at a time, no matter how repetitive the texts are.
HITS_AT_ONCE = 250_000

_BLOCK_BYTES = 1 << 19
_BAND_STEP = 8
_ITEM_BYTES = 32


@dataclass(frozen=True)
class MatchRule:
    """Parameters that define a match with a benchmark passage.

    Texts are normalized to case-insensitive letters and digits, with one space between words. Each
    item is split into windows of ``window`` characters, one every ``stride`` characters plus one at its
    end; a shorter item is a single window. A window matches if it occurs with at most ``error_rate``
    edits per character, rounded down and capped so that at least one q-gram stays intact. Items shorter
    than ``min_chars`` characters are too short to indicate contamination and never match.
    """

    window: int = 64
    stride: int = 16
    error_rate: float = 0.08
    q: int = 9
    min_chars: int = 20

    def __post_init__(self) -> None:
        if not (
            0 < self.q <= self.min_chars <= self.window
            and 0 < self.stride <= self.window
        ):
            raise ValueError(
                "expected 0 < q <= min_chars <= window and 0 < stride <= window"
            )
        if self.error_rate < 0:
            raise ValueError("error_rate must not be negative")

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a window of this length."""
        return np.minimum(
            np.floor(length * self.error_rate + 1e-9).astype(np.int64),
            length // self.q - 1,
        )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find passages from ``benchmark`` (``item_id, text``) in the full text of ``docs``.

    Returns one row per run of overlapping matches of an item: ``doc_id, item_id``; ``start, end``, the
    span in code points of the original text, where ``start`` may be off by up to the edit budget; and
    ``edits``, the minimum edit distance among its windows. The documents are never shuffled.

    Null and empty texts on either side never match. Null ids are preserved. Duplicate documents produce
    duplicate rows, while benchmark items are deduplicated. Identical texts with different item ids match
    separately. Extra columns are ignored, and the result is empty if either input is empty.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    id_types = [
        df.schema[name].dataType.simpleString()
        for df, name in ((texts, "doc_id"), (benchmark, "item_id"))
    ]
    schema = "doc_id {}, item_id {}, start long, end long, edits long".format(*id_types)

    def search_block(items: pa.Table) -> DataFrame:
        broadcast_items = docs.sparkSession.sparkContext.broadcast(items)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, item_texts = (
                column.combine_chunks() for column in broadcast_items.value.columns
            )
            index = PassageIndex(item_texts, rule)
            for batch in batches:
                for block in iter_block_slices(batch["text"], _BLOCK_BYTES):
                    doc_idx, item_idx, *match_columns = index.passages(
                        batch["text"][block]
                    ).T
                    columns = [
                        batch["doc_id"][block].take(doc_idx),
                        item_ids.take(item_idx),
                        *match_columns,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "item_id", "start", "end", "edits"]
                    )

        passages = keep(texts.mapInArrow(scan_partition, schema))
        broadcast_items.unpersist()
        return passages

    return reduce(DataFrame.union, map(search_block, _iter_benchmark_blocks(benchmark)))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add columns summarizing :func:`find_passages` to ``docs``, replacing any that already exist.

    ``contaminated`` is true if any passage matched, ``n_items`` counts the distinct matched item ids, and
    ``leaked_chars`` sums the passage lengths. Rows with the same id, including null, get the same values.
    """
    passages = find_passages(docs, benchmark, rule, id_col=id_col, text_col=text_col)
    leak_stats = keep(
        passages.distinct()
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.sum(F.col("end") - F.col("start")).alias("leaked_chars"),
        )
    )
    base_docs = docs.drop("contaminated", "n_items", "leaked_chars")
    return base_docs.join(
        broadcast_if_small(leak_stats, leak_stats.count()),
        base_docs[id_col].eqNullSafe(leak_stats["doc_id"]),
        "left",
    ).select(
        base_docs["*"],
        leak_stats["n_items"].isNotNull().alias("contaminated"),
        *[
            F.coalesce(leak_stats[name], F.lit(0)).alias(name)
            for name in ("n_items", "leaked_chars")
        ],
    )


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield distinct items in one or more blocks, each exceeding :data:`BENCHMARK_BLOCK_BYTES` by at most one item."""
    with Workspace() as materialize:
        items = benchmark.select("item_id", "text").dropna(subset="text").distinct()
        sized_items = items.withColumns(
            {
                "bytes": F.octet_length("text") + _ITEM_BYTES,
                "draw": F.xxhash64(*items.columns),
            }
        )
        cumulative_sizes = running_sums(
            materialize(sized_items), [], "draw", ["bytes"], F.shiftright("draw", 60)
        )
        block = F.floor(
            (F.col("bytes_so_far") - F.col("bytes")) / BENCHMARK_BLOCK_BYTES
        )
        items_with_block = materialize(
            cumulative_sizes.select("item_id", "text", block.alias("block"))
        )
        for block_id in sorted(
            items_with_block.agg(F.collect_set("block")).first()[0]
        ) or [0]:
            yield items_with_block.where(F.col("block") == block_id).drop(
                "block"
            ).toArrow()


class PassageIndex:
    """Inverted q-gram index over a block of benchmark items, used to search texts for their windows."""

    def __init__(self, items: pa.Array, rule: MatchRule) -> None:
        self.rule = rule
        self.overlap = int(rule.budget(rule.window))

        normalized, _ = normalize_characters(items, digits=True)
        lengths = np.where(
            normalized.lengths > rule.min_chars, normalized.lengths - 1, 0
        )
        trimmed = Sequences(
            normalized.symbols[concat_ranges(normalized.offsets[:-1], lengths)], lengths
        )
        self.symbols = trimmed.symbols
        self.item_at = np.repeat(np.arange(len(lengths)), lengths)

        grams = trimmed.windows(rule.q)
        codes, keys = pd.factorize(grams.keys())
        self.grams = pd.Index(keys)
        self.places = Sequences(
            np.flatnonzero(grams.inside)[np.argsort(codes, kind="stable")],
            np.bincount(codes),
        )
        self.first_place = self.places.offsets

        max_offset = np.maximum(lengths - rule.window, 0)
        window_counts = np.where(lengths > 0, -(-max_offset // rule.stride) + 1, 0)
        self.item = np.repeat(np.arange(len(lengths)), window_counts)
        window_offsets = np.minimum(
            concat_ranges(np.zeros_like(window_counts), window_counts) * rule.stride,
            max_offset[self.item],
        )
        self.start = trimmed.offsets[self.item] + window_offsets
        self.length = np.minimum(lengths[self.item], rule.window)
        self.end = self.start + self.length
        self.budget = rule.budget(self.length)
        self.needed = self.length + 1 - (self.budget + 1) * rule.q
        self.needed_by_item = np.zeros(len(lengths), np.int64)
        self.needed_by_item[self.item] = self.needed

    def passages(self, texts: pa.Array) -> np.ndarray:
        """Return one row per matched passage: text index, item index, start, end and edit distance."""
        normalized, source_offsets = normalize_characters(texts, digits=True)
        # The padding never matches and is wider than a band, so no alignment can span two texts.
        padding = self.rule.window + _BAND_STEP + self.overlap
        padded = normalized.padded(padding, padding)
        window, end, edits = np.concatenate(
            [np.empty((3, 0), np.int64), *self._matches(padded)], axis=1
        )
        if not len(window):
            return np.empty((0, 5), np.int64)

        order = np.lexsort((end, self.item[window]))
        window = window[order]
        end = end[order]
        edits = edits[order]
        item_idx = self.item[window]
        start = end - self.length[window]
        run_starts = np.flatnonzero(
            np.append(True, (item_idx[1:] != item_idx[:-1]) | (start[1:] > end[:-1]))
        )
        start = start[run_starts]
        end = np.maximum.reduceat(end, run_starts)

        text_idx = padded.offsets.searchsorted(end) - 1
        first = normalized.offsets[text_idx]
        last = normalized.offsets[text_idx + 1] - 2
        shift = padded.offsets[text_idx] + padding - first
        span = (
            source_offsets[np.clip(start - shift, first, last)],
            source_offsets[np.clip(end - 1 - shift, first, last)] + 1,
        )
        return np.column_stack(
            [
                text_idx,
                item_idx[run_starts],
                *span,
                np.minimum.reduceat(edits, run_starts),
            ]
        )

    def _matches(self, texts: Sequences) -> Iterator[np.ndarray]:
        """Yield arrays with three rows: window indices, match end offsets in ``texts.symbols`` and edit distances."""
        for text_positions, item_positions in self._shared_grams(texts):
            # Prefilter on per-item counts, so most q-grams never have to be counted per window.
            diagonal = text_positions - item_positions + len(self.symbols)
            first_band = (diagonal - self.overlap) // _BAND_STEP
            band_counts = diagonal // _BAND_STEP - first_band + 1
            band = concat_ranges(first_band, band_counts)
            position = np.repeat(item_positions, band_counts)
            cell = band * len(self.needed_by_item) + self.item_at[position]
            is_candidate = (
                pd.Index(
                    _filter_cells_by_min_count(cell, self.needed_by_item)
                ).get_indexer(cell)
                >= 0
            )
            band = band[is_candidate]
            position = position[is_candidate]

            first_window = self.end.searchsorted(position + self.rule.q)
            window_counts = self.start.searchsorted(position, "right") - first_window
            cell = np.repeat(band, window_counts) * len(self.needed) + concat_ranges(
                first_window, window_counts
            )
            band, window = np.divmod(
                _filter_cells_by_min_count(cell, self.needed), len(self.needed)
            )
            if len(window):
                band_start = band * _BAND_STEP - len(self.symbols) + self.start[window]
                edits, end = self._align(texts.symbols, band_start, window)
                yield np.stack([window, end, edits])[:, edits <= self.budget[window]]

    def _shared_grams(
        self, texts: Sequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of shared q-grams in ``texts`` and the items, in chunks overlapping by a match length."""
        codes = self.grams.get_indexer(hash_ngrams(texts.windows(self.rule.q).view))
        text_positions = np.flatnonzero(codes >= 0)
        codes = codes[text_positions]
        hit_counts = self.places.lengths[codes]
        chunk_ids = (np.cumsum(hit_counts) - hit_counts) // HITS_AT_ONCE
        for start, stop in pairwise(
            np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        ):
            chunk = slice(
                start,
                text_positions.searchsorted(
                    text_positions[stop - 1] + self.rule.window + self.overlap
                ),
            )
            item_positions = self.places.symbols[
                concat_ranges(self.first_place[codes[chunk]], hit_counts[chunk])
            ]
            yield np.repeat(text_positions[chunk], hit_counts[chunk]), item_positions

    def _align(
        self, text: np.ndarray, band_start: np.ndarray, window: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum edit distance within its band, and the end offset of that alignment.

        ``band_start`` is the text offset of each band's lowest diagonal. The computation is vectorized across
        bands, one window character at a time; ``cost`` has one row per diagonal and one column per band.
        """
        diagonals = np.arange(_BAND_STEP + self.overlap, dtype=np.int32)[:, None]
        start = self.start[window]
        length = self.length[window]
        cost = np.zeros((len(diagonals), len(window)), np.int32)
        for row in range(length.max()):
            offset = np.minimum(row, length - 1)
            next_cost = cost + (
                text[band_start + offset + diagonals] != self.symbols[start + offset]
            )
            np.minimum(next_cost[:-1], cost[1:] + 1, out=next_cost[:-1])
            next_cost = np.minimum.accumulate(next_cost - diagonals, axis=0) + diagonals
            cost = np.where(row < length, next_cost, cost)
        return cost.min(axis=0), band_start + length + cost.argmin(axis=0)


def _filter_cells_by_min_count(cells: np.ndarray, min_counts: np.ndarray) -> np.ndarray:
    """Return the distinct cells (``band * len(min_counts) + i``) that occur at least ``min_counts[i]`` times."""
    unique_cells, counts = np.unique(cells, return_counts=True)
    return unique_cells[counts >= min_counts[unique_cells % len(min_counts)]]

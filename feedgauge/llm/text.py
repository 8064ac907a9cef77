"""Encode text batches as flat integer arrays for vectorized word and character processing in tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# Sentinels outside the Unicode range that mark the start and end of a text.
START, END = 0x110000, 0x110001
SPACE = ord(" ")

# Odd 64-bit multiplier whose powers mix the symbols of an n-gram into the high bits of its hash.
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)
# Per-row overhead added to the text size, so blocks of empty texts are also bounded.
_ROW_BYTES = 64


class Sequences(NamedTuple):
    """Variable-length sequences of int64 symbols, concatenated into one flat array."""

    symbols: np.ndarray
    lengths: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each sequence, followed by the end offset of the last one."""
        return np.concatenate([[0], np.cumsum(self.lengths)])

    def padded(
        self, left_pad: int | np.ndarray, right_pad: int | np.ndarray
    ) -> Sequences:
        """Pad each sequence with ``left_pad`` :data:`START` symbols and ``right_pad`` :data:`END` symbols."""
        run_lengths = np.stack(
            np.broadcast_arrays(left_pad, self.lengths, right_pad), axis=1
        )
        symbols = np.repeat(
            np.tile([START, 0, END], len(run_lengths)), run_lengths.ravel()
        )
        symbols[symbols == 0] = self.symbols
        return Sequences(symbols, run_lengths.sum(axis=1))

    def windows(self, width: int) -> NgramWindows:
        """Return all sliding windows of ``width`` symbols that do not cross a sequence boundary."""
        counts = np.maximum(self.lengths - width + 1, 0)
        run_lengths = np.stack([counts, self.lengths - counts], axis=1)
        valid_mask = np.repeat(
            np.tile([True, False], len(run_lengths)), run_lengths.ravel()
        )
        if len(self.symbols) < width:
            return NgramWindows(np.empty((0, width), np.int64), valid_mask[:0], counts)
        view = sliding_window_view(self.symbols, width)
        return NgramWindows(view, valid_mask[: len(view)], counts)


class NgramWindows(NamedTuple):
    """A sliding ``view`` of n-grams, a mask of those ``inside`` a single sequence, and per-sequence ``counts``."""

    view: np.ndarray
    inside: np.ndarray
    counts: np.ndarray

    def keys(self, suffix_length: int | None = None) -> np.ndarray:
        """Hash each valid n-gram, or its last ``suffix_length`` symbols, with :func:`hash_ngrams`."""
        return hash_ngrams(
            self.view if suffix_length is None else self.view[:, -suffix_length:]
        )[self.inside]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams, one per row, and the index of that row for each occurrence."""
        encoded = pc.dictionary_encode(self.keys())
        codes = encoded.indices.to_numpy()
        positions = np.empty(len(encoded.dictionary), np.int64)
        positions[codes] = np.flatnonzero(self.inside)
        return self.view[positions], codes


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit polynomial hash of each row of symbols. The empty n-gram hashes to 0."""
    hashes = np.zeros(len(ngrams), np.int64)
    for symbols in ngrams.T:
        hashes += symbols
        hashes *= _HASH_MULTIPLIER
    return hashes


def iter_block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Slice a batch at text boundaries into blocks of about ``block_bytes`` to bound task memory usage."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    boundaries = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def hash_words(texts: pa.Array) -> Sequences:
    """Lowercase A-Z, split on ASCII whitespace and return the 64-bit hash of each word.

    A null text has no words.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    lengths = segment_sums(is_word, pc.list_value_length(tokens).to_numpy(), np.int64)
    return Sequences(hashes.view(np.int64)[codes[is_word]], lengths)


def normalize_characters(
    texts: pa.Array, digits: bool = False
) -> tuple[Sequences, np.ndarray]:
    """Return each text's case-folded code points without punctuation, and their positions in the original text.

    Letters and combining marks are preserved, as are digits if ``digits`` is set. Every word is followed
    by a single space, regardless of the original delimiter. Null texts are treated as empty.
    """
    raw = texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    decoded = [text.decode(errors="replace") + " " for text in raw]
    sizes = np.fromiter(map(len, decoded), np.int64)
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )

    fold_table = np.bincount(code_points)
    alphabet = np.flatnonzero(fold_table)
    fold_table[alphabet] = [
        _casefold_character(chr(code), "LMN" if digits else "LM")
        for code in alphabet.tolist()
    ]
    code_points = fold_table[code_points]

    in_word = code_points != SPACE
    positions = np.flatnonzero(in_word | np.roll(in_word, 1))
    ends = np.cumsum(sizes)
    lengths = np.diff(np.searchsorted(positions, ends), prepend=0)
    return Sequences(code_points[positions], lengths), positions - np.repeat(
        ends - sizes, lengths
    )


def _casefold_character(character: str, categories: str) -> int:
    if unicodedata.category(character)[0] not in categories:
        return SPACE
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


def segment_sums(values: np.ndarray, lengths: np.ndarray, dtype: type) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given ``lengths``. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], dtype=dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )

"""Property-based tests comparing the array helpers with pure Python reference implementations."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm.embedding_dedup import local_connected_components
from feedgauge.llm.packing import pack, hash_to_shard, unpack
from feedgauge.llm.text import iter_block_slices, normalize_characters, hash_words
from tests.llm.corpus import reference_components

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)
TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbßÉ1 \t\n\x0b\x0c\r\x1c\x00\xa0\u2003.😀", max_size=12),
    max_size=6,
)


def split(sequences):
    return [
        sequences.symbols[start:stop].tolist()
        for start, stop in pairwise(sequences.offsets)
    ]


@hypothesis_settings
@given(TEXTS_STRATEGY)
def test_words_are_split_on_ascii_whitespace_only(texts):
    actual = hash_words(pa.array(texts, pa.string()))
    expected = [
        [
            xxhash.xxh3_64_intdigest(word)
            for word in (text or "").encode().lower().split()
        ]
        for text in texts
    ]
    assert split(actual._replace(symbols=actual.symbols.view(np.uint64))) == expected


@hypothesis_settings
@given(TEXTS_STRATEGY)
def test_normalization_lowercases_strips_punctuation_and_tracks_offsets(texts):
    actual, source_offsets = normalize_characters(pa.array(texts, pa.string()))
    for text, symbols, offsets in zip(
        texts, split(actual), split(actual._replace(symbols=source_offsets))
    ):
        runs = list(re.finditer("[aAbßÉ]+", text or ""))
        assert "".join(map(chr, symbols)) == "".join(
            run[0].lower() + " " for run in runs
        )
        assert offsets == [
            offset for run in runs for offset in range(run.start(), run.end() + 1)
        ]


def test_invalid_utf8_is_treated_as_a_separator():
    # Deliberately corrupted for the test.
    actual, _ = normalize_characters(pa.array([b"a\xff\xfeb"]).view(pa.string()))
    assert "".join(map(chr, actual.symbols)) == "a b "


@hypothesis_settings
@given(TEXTS_STRATEGY, st.integers(1, 300))
def test_blocks_cover_each_text_once(texts, block_bytes):
    assert [
        text
        for block in iter_block_slices(pa.array(texts, pa.string()), block_bytes)
        for text in texts[block]
    ] == texts


@hypothesis_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.sampled_from([1, 7, 256, 70_000]))
def test_pack_round_trip_groups_by_shard_and_preserves_order(values, num_shards):
    values = np.array(values, np.int64)
    shard_ids = hash_to_shard(values, num_shards)
    packed = pack(shard_ids, value=values)
    assert (
        packed["shard"].to_pylist() == sorted(set(shard_ids.tolist()))
        and (shard_ids < num_shards).all()
    )
    for i, shard_id in enumerate(packed["shard"].to_pylist()):
        assert (
            unpack(packed["value"][i : i + 1]).tolist()
            == values[shard_ids == shard_id].tolist()
        )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30)), min_size=1))
def test_local_roots_are_the_smallest_reachable_nodes(edges):
    nodes, roots = local_connected_components(*np.array(edges).T)
    assert dict(zip(nodes, roots)) == reference_components(
        {node for edge in edges for node in edge}, edges
    )

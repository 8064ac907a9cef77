"""Test that the Jaccard join finds exactly the same connected components as a brute-force comparison."""

import os
import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import jaccard
from feedgauge.llm.jobs import similar_documents
from feedgauge.llm.sql import SIMILAR_DOCUMENTS_SQL
from feedgauge.operators import joins
from tests.compare import assert_results_equal
from tests.llm.corpus import (
    collect_by_id,
    make_dataframe,
    generate_text,
    reference_components,
)

SCHEMA = "doc_id long, text string"
CONFLICTING_COLUMNS = ("doc", "size", "tokens", "component_id", "kept", "shard")


def apply_word_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [
            f"edit{rng.randrange(5)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_edge_case_texts():
    """Generate variants near the similarity threshold, a transitive chain, a shared passage and degenerate texts."""
    rng = random.Random(0)
    variants = [
        apply_word_edits(generate_text(seed, 40 + 20 * seed), rng.randint(0, 5), rng)
        for seed in range(5)
        for _ in range(30)
    ]
    chain = [
        " ".join(generate_text("chain", 300).split()[start : start + 100])
        for start in range(0, 60, 6)
    ]
    padded = [
        f"{generate_text('passage', 70)} {generate_text(suffix_seed, suffix_seed % 14)}"
        for suffix_seed in range(100, 130)
    ]
    numeric_texts = [" ".join(map(str, range(count))) for count in (23, 20, 17)]
    long_texts = [generate_text("long", 30_000), generate_text("long", 29_000)]
    short_texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE\r",
        "one two",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "x " * 50,
        "x x x x",
    ]
    texts = [*variants, *chain, *padded, *numeric_texts, *long_texts, *short_texts]
    return dict(
        zip([2**63 - 1, -(2**63), *rng.sample(range(-500, 500), len(texts))], texts)
    )


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


@pytest.mark.parametrize(
    "width, threshold, miniature, every_link",
    [(4, "0.85", False, False), (5, "0.8", True, False), (5, "0.8", True, True)],
)
def test_components_match_brute_force(
    spark, monkeypatch, width, threshold, miniature, every_link
):
    if miniature:
        monkeypatch.setattr(jaccard, "SHINGLES_PER_SHARD", 10_000)
        monkeypatch.setattr(jaccard, "LIST_PIECE", 4)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 150)
        monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 4)
    texts = generate_edge_case_texts()
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(sorted(shingle_sets), 2)
    }
    similarity = {
        (a, b): Fraction(n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    }
    similar_pairs = {
        pair: value
        for pair, value in similarity.items()
        if value >= Fraction(threshold)
    }
    components = reference_components(shingle_sets, similar_pairs)
    canonical_ids = reference_components(
        shingle_sets, [pair for pair, value in similar_pairs.items() if value == 1]
    )
    assert Fraction(threshold) in similar_pairs.values()

    docs_df = make_dataframe(spark, texts.items(), SCHEMA, CONFLICTING_COLUMNS)
    result = jaccard.jaccard_join(
        docs_df, shingle_words=width, threshold=float(threshold), every_link=every_link
    )
    expected = {
        doc_id: (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            canonical_ids[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    }
    if every_link:
        expected = {
            doc_id: (*row, sum(doc_id in pair for pair in similar_pairs))
            for doc_id, row in expected.items()
        }
    assert collect_by_id(result.documents) == expected
    links = result.links.collect()
    assert len(set(links)) == len(links)
    assert all(
        value == pytest.approx(float(similar_pairs[a, b])) for a, b, value in links
    )
    canonical_pairs = [
        (a, b)
        for a, b in similar_pairs
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert (
        len(links) == len(canonical_pairs)
        if every_link
        else len(links) < len(canonical_pairs)
    )


def test_large_near_duplicate_cluster_is_verified_once_per_member(spark, monkeypatch):
    words = generate_text("base", 150).split()
    original_verify = jaccard._verify
    pair_counts = []
    near_duplicates = [
        " ".join([*words[: i % 150], f"edit{i}", *words[i % 150 + 1 :]])
        for i in range(600)
    ]

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    result = jaccard.jaccard_join(
        make_dataframe(
            spark, enumerate(near_duplicates + [" ".join(words)] * 600), SCHEMA
        )
    )
    assert {row.component_id for row in result.documents.collect()} == {0}
    assert sum(pair_counts) == 600


def test_deduplicates_ids_and_drops_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c"),
        (2, "z"),
        (2, None),
        (None, "z"),
        (3, "z"),
    ]
    docs_df = jaccard.jaccard_join(make_dataframe(spark, rows, SCHEMA)).documents
    assert {
        doc_id: row.component_id for doc_id, row in collect_by_id(docs_df).items()
    } == {1: 1, 2: 2, 3: 2}


def test_empty_input_returns_empty_results(spark):
    result = jaccard.jaccard_join(make_dataframe(spark, [], SCHEMA))
    assert result.documents.isEmpty() and result.links.isEmpty()


def test_suffix_filter_never_prunes_pairs_with_sufficient_overlap():
    rng, num_pruned = random.Random(1), 0
    for _ in range(3_000):
        left, right = (
            sorted(rng.sample(range(60), rng.randint(1, 58))) for _ in range(2)
        )
        true_overlap = len({*left} & {*right})
        min_overlap = rng.randint(1, min(len(left), len(right)))
        actual = jaccard.overlap(np.array(left), np.array(right), min_overlap)
        assert actual == true_overlap or (actual == 0 and true_overlap < min_overlap)
        num_pruned += actual != true_overlap
    assert num_pruned


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(os.path.join(sample_dir, "documents.parquet")).create_view(
            "documents"
        )
        assert_results_equal(
            similar_documents(spark, sample_dir),
            pa.table(conn.sql(SIMILAR_DOCUMENTS_SQL)),
        )

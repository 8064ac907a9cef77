"""Test that the pivot index has high recall and no false positives compared with brute-force search."""

import math

import numpy as np
import pytest

from feedgauge.llm import embedding_dedup
from feedgauge.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from tests.llm.corpus import collect_by_id, make_dataframe, reference_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    direction = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ direction) * direction
    return cosine * direction + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def brute_force_duplicate_matrix(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (normalized @ normalized.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def find_duplicates(spark, vectors, labels, index=PivotIndex()):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    results_by_id = collect_by_id(
        find_near_duplicate_vectors(make_dataframe(spark, rows, SCHEMA), index),
        "vec_id",
    )
    return [results_by_id[vec_id] for vec_id in range(len(vectors))]


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(0)
    bases = rng.standard_normal((2_000, 64))
    neighbors = [
        vector_at_cosine(base, 0.9801 if i % 2 else 0.9799, rng)
        for i, base in enumerate(bases)
    ]
    vectors = np.vstack([bases, neighbors])
    labels = np.zeros(4_000, int)
    expected = brute_force_duplicate_matrix(vectors, labels).sum(axis=1)
    actual = np.array([row.n_links for row in find_duplicates(spark, vectors, labels)])
    assert expected.sum() == 2_000 and (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()


@pytest.mark.parametrize(
    "tile_size, bundle", [(512, 1 << 24), (16, 1 << 24), (16, 256)]
)
def test_clusters_duplicates_and_chains_match_brute_force(
    spark, monkeypatch, tile_size, bundle
):
    monkeypatch.setattr(embedding_dedup, "BUNDLE_COMPONENTS", bundle)
    rng = np.random.default_rng(1)
    centroid, duplicate, *unrelated = rng.standard_normal((200, 32))
    cluster = [
        vector_at_cosine(centroid, 0.9995, rng) * rng.uniform(0.1, 9)
        for _ in range(150)
    ]
    basis = np.linalg.qr(rng.standard_normal((32, 2)))[0]
    chain = [
        basis @ [math.cos(angle), math.sin(angle)] for angle in np.arange(12) * 0.11
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                *unrelated,
                *cluster,
                *chain,
                *[duplicate] * 40,
                vector_at_cosine(duplicate, 0.999, rng),
            ]
        )
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = brute_force_duplicate_matrix(vectors, labels)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in components.items()
    ]
    assert (
        find_duplicates(spark, vectors, labels, PivotIndex(tile_size=tile_size))
        == expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    matching_rows = [
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    high_dim_rows = [(40, [1.0] * 5_000, 1), (41, [2.0] * 5_000, 1)]
    duplicate_rows = [matching_rows[0], (None, [1.0, 2.0], 1)]
    vectors_df = make_dataframe(
        spark,
        rows + matching_rows + high_dim_rows + duplicate_rows,
        SCHEMA,
        ["group", "vector", "point", "n_links", "kept"],
    )
    assert collect_by_id(find_near_duplicate_vectors(vectors_df), "vec_id") == {
        **{vec_id: (vec_id, 0, vec_id, True) for vec_id, _, _ in rows},
        **{vec_id: (vec_id, 2, 30, vec_id == 30) for vec_id, _, _ in matching_rows},
        **{vec_id: (vec_id, 1, 40, vec_id == 40) for vec_id, _, _ in high_dim_rows},
    }


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(
        make_dataframe(spark, [], SCHEMA), group_col=None
    ).isEmpty()

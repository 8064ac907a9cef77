"""Tests that perplexities match a reference Kneser-Ney model and that thresholds are exact quantiles."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedgauge.llm import kneser_ney, ngram_counts
from feedgauge.llm.jobs import document_quality
from feedgauge.llm.quality import classify_quality, fit_quality_model
from tests.llm.corpus import collect_by_id, make_dataframe, write
from tests.llm.smoothing import END, ReferenceNgramModel

SCHEMA = "doc_id long, text string, lang string"
CONFLICTING_COLUMNS = ("doc", "id", "perplexity", "language", "count", "w0")


def zipf_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(num_words))


def three_discounts(n):
    y = n[1] / (n[1] + 2 * n[2])
    return [1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]


TRAINING_DOCS = [(seed, zipf_text(seed, 1 + seed % 90), "en") for seed in range(200)]
REFERENCE_MODEL = ReferenceNgramModel(
    [text.split() for _, text, _ in TRAINING_DOCS], 3, three_discounts
)
DOCS = [
    *[
        (seed, zipf_text(seed, 1 + seed % 50), ("en", "de", None)[seed % 3])
        for seed in range(180, 240)
    ],
    *[(seed, "never seen before", "fr") for seed in range(300, 305)],
    (400, zipf_text(1, 100).upper() + " w1 w2" * 200_000, "en"),
]
EMPTY_DOCS = [(-1, None, "en"), (-2, "", "en"), (-3, " \n", "xx")]


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngram_counts, "TEXT_BYTES_PER_SHARD", 2_000)
        patch.setattr(kneser_ney, "ENTRIES_PER_SHARD", 1_000)
        patch.setattr(kneser_ney, "MAX_COMMON_ENTRIES", 50)
        return fit_quality_model(
            make_dataframe(
                spark, TRAINING_DOCS + EMPTY_DOCS, SCHEMA, CONFLICTING_COLUMNS
            )
        )


@pytest.fixture(scope="module")
def judged(spark, model):
    edge_case_rows = [DOCS[0], (DOCS[1][0], None, "en"), (None, "w1", "en")]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(kneser_ney, "DOCUMENTS_PER_GROUP", 5)
        patch.setattr(kneser_ney, "MIN_LANE_BYTES", 100_000)
        patch.setattr(kneser_ney, "LANE_BYTES_PER_ENTRY", 1)
        return collect_by_id(
            classify_quality(
                make_dataframe(
                    spark,
                    DOCS + EMPTY_DOCS + edge_case_rows,
                    SCHEMA,
                    CONFLICTING_COLUMNS,
                ),
                model,
                keep_share=0.7,
            )
        )


@pytest.mark.parametrize("min_count", [1, 3])
def test_reference_model_probabilities_sum_to_one(min_count):
    reference_model = ReferenceNgramModel(
        [text.split() for _, text, _ in TRAINING_DOCS],
        3,
        three_discounts,
        min_count=min_count,
    )
    vocabulary = [*reference_model.followers[()], "unknown"]
    assert END in vocabulary
    assert sum(
        reference_model.probability(("w1", "w2", word)) for word in vocabulary
    ) == pytest.approx(1)


def test_perplexity_matches_modified_kneser_ney(model, judged):
    assert model.shards > 1 and set(judged) == {
        doc_id for doc_id, _, _ in DOCS + EMPTY_DOCS
    }
    for doc_id, text, _ in DOCS:
        words = text.lower().split()
        assert judged[doc_id].n_words == len(words)
        assert judged[doc_id].perplexity == pytest.approx(
            math.exp(REFERENCE_MODEL.cross_entropy(words)), rel=1e-6
        )


@pytest.mark.parametrize(("order", "min_count"), [(3, 2), (4, 3)])
def test_pruning_moves_rare_ngram_probability_to_backoff(
    spark, monkeypatch, order, min_count
):
    monkeypatch.setattr(ngram_counts, "TEXT_BYTES_PER_SHARD", 3_000)
    training_rows = [
        *TRAINING_DOCS,
        *TRAINING_DOCS[:5],
        (None, "w1 w2 w3 " * 100_000, None),
    ]
    pruned_model = fit_quality_model(
        make_dataframe(spark, training_rows, SCHEMA), order=order, min_count=min_count
    )
    reference_model = ReferenceNgramModel(
        [text.split() for _, text, _ in training_rows],
        order,
        three_discounts,
        min_count=min_count,
    )
    assert pruned_model.entries == sum(
        map(len, reference_model.followers.values())
    ) - len(reference_model.rare)
    actual = collect_by_id(
        classify_quality(make_dataframe(spark, DOCS[:-1], SCHEMA), pruned_model)
    )
    for doc_id, text, _ in DOCS[:-1]:
        assert actual[doc_id].perplexity == pytest.approx(
            math.exp(reference_model.cross_entropy(text.split())), rel=1e-6
        )


def test_duplicate_ngram_counts_are_merged_incrementally(monkeypatch):
    monkeypatch.setattr(ngram_counts, "MAX_PILED_ROWS", 5)
    batches = (np.array([[7, 1, 2, 0], [i % 2, 1, 1, 3]]) for i in range(50))
    assert sorted(ngram_counts._merge_count_matrices(batches).tolist()) == [
        [0, 25, 25, 75],
        [1, 25, 25, 75],
        [7, 50, 100, 0],
    ]


def test_threshold_is_per_language_quantile_and_keeps_ties(judged):
    by_language = defaultdict(list)
    for doc_id, _, lang in DOCS:
        by_language[lang].append(judged[doc_id])
    for rows in by_language.values():
        threshold = sorted(row.perplexity for row in rows)[-(-7 * len(rows) // 10) - 1]
        assert all(
            (row.threshold, row.kept) == (threshold, row.perplexity <= threshold)
            for row in rows
        )
    assert all(row.kept for row in by_language["fr"])


def test_empty_documents_have_null_perplexity_and_are_rejected(judged):
    assert {
        (judged[doc_id].n_words, judged[doc_id].perplexity, judged[doc_id].kept)
        for doc_id, _, _ in EMPTY_DOCS
    } == {(0, None, False)}


def test_empty_inputs_return_uniform_model_and_empty_result(spark, model):
    uniform_model = fit_quality_model(make_dataframe(spark, [], SCHEMA), order=2)
    (row,) = classify_quality(
        make_dataframe(spark, DOCS[:1], SCHEMA), uniform_model
    ).collect()
    assert (row.perplexity, row.kept) == (1.0, True)
    assert classify_quality(make_dataframe(spark, [], SCHEMA), model).isEmpty()


def test_job_separates_held_out_documents_by_quality(spark, sample_dir, tmp_path):
    docs, labels = (
        [
            tuple(row.values())
            for row in pq.read_table(
                os.path.join(sample_dir, f"{name}.parquet")
            ).to_pylist()
        ]
        for name in ("documents", "labels")
    )
    actual = collect_by_id(
        document_quality(spark, write(tmp_path, documents=docs, labels=labels[::2]))
    )
    bad_kept, good_kept = (
        [actual[doc_id].kept for doc_id, quality, _ in labels[1::2] if quality == label]
        for label in (0, 1)
    )
    assert sum(good_kept) >= 0.95 * len(good_kept) and sum(bad_kept) <= 0.5 * len(
        bad_kept
    )

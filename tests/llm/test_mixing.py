"""Tests for mixture sampling: weighted budgets, shortfall redistribution and per-epoch document selection."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedgauge.llm import mixing
from feedgauge.llm.jobs import source_mixture
from feedgauge.llm.mixing import MixtureLevel, sample_mixture
from tests.llm.corpus import make_dataframe, write

SCHEMA = "doc_id long, domain string, lang string, source string, n_tokens long"
LEVELS = [
    MixtureLevel("domain", {"web": 6, "books": 3, "spam": 0}),
    MixtureLevel("lang", {"en": 2, ("books", "en"): 1}),
    MixtureLevel("source"),
]
LEAF_TOKENS = {
    ("web", "en", "large"): 9_000,
    ("web", "en", "small"): 100,
    ("web", "de", "large"): 1_500,
    ("books", "en", "shelf"): 5_000,
    ("books", None, None): 5_000,
    ("code", "en", "repo"): 50,
    ("spam", "en", "large"): 9_000,
}


def documents():
    sizes = [
        (path, size)
        for path, tokens in LEAF_TOKENS.items()
        for size in [1, 9, 20, 20] * (tokens // 50)
    ]
    return [(doc_id, *path, size) for doc_id, (path, size) in enumerate(sizes)]


@pytest.fixture(scope="module")
def mixture(spark):
    path = ("web", "en", "small")
    edge_case_rows = [
        documents()[0],
        (None, *path, 500),
        (-1, *path, None),
        (-2, *path, 0),
        (-3, *path, -5),
    ]
    docs_df = make_dataframe(
        spark,
        documents() + edge_case_rows,
        SCHEMA,
        ["path", "budget", "epoch", "block", "weight"],
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "DOCUMENTS_PER_BLOCK", 16)
        return sample_mixture(docs_df, LEVELS, total_tokens=9_100, max_epochs=2, seed=5)


def test_shortfall_is_redistributed_to_siblings_before_other_branches(mixture):
    # Code can supply only 100 of its 910 tokens, which leaves 6,000 for web and 3,000 for books. English gets
    # 4,000 of the web budget, and its large source covers the entire shortfall of its small source.
    assert {tuple(row.path): row.budget for row in mixture.budgets.collect()} == {
        ("web", "en", "large"): 3_800,
        ("web", "en", "small"): 200,
        ("web", "de", "large"): 2_000,
        ("books", "en", "shelf"): 1_500,
        ("books", None, None): 1_500,
        ("code", "en", "repo"): 100,
        ("spam", "en", "large"): 0,
    }


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark, mixture):
    hash_columns = [
        F.xxhash64(F.lit(5).cast("long"), F.lit(epoch).cast("long"), "id")
        for epoch in (0, 1)
    ]
    sort_keys = {
        doc_id: hashes
        for doc_id, *hashes in spark.range(len(documents()))
        .select("id", *hash_columns)
        .collect()
    }
    expected = []
    for leaf in mixture.budgets.collect():
        remaining = leaf.budget
        leaf_docs = [
            (doc_id, size) for doc_id, *path, size in documents() if path == leaf.path
        ]
        for epoch in (0, 1):
            for doc_id, size in sorted(
                leaf_docs, key=lambda entry: sort_keys[entry[0]][epoch]
            ):
                expected += [(doc_id, leaf.path, epoch, size, min(size, remaining))] * (
                    remaining > 0
                )
                remaining -= size
    assert sorted(mixture.picks.collect()) == sorted(expected)


def test_oversized_budget_is_capped_by_max_epochs(spark):
    picks = sample_mixture(
        make_dataframe(spark, documents()[:40], SCHEMA),
        LEVELS[:1],
        total_tokens=10**15,
        max_epochs=1.5,
    ).picks.collect()
    assert (
        sum(row.tokens_taken for row in picks) == 750
        and Counter(row.epoch for row in picks)[0] == 40
    )


def test_empty_input_returns_empty_results(spark):
    assert all(
        result_df.isEmpty()
        for result_df in sample_mixture(make_dataframe(spark, [], SCHEMA), LEVELS)
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"en": -1})


def test_job_counts_words_without_truncating_text(spark, tmp_path):
    docs = [
        (1, "word " * 300_000, "en", "a"),
        (2, "two\twords", None, None),
        (3, None, "en", "a"),
        (4, "", "en", "a"),
    ]
    assert sorted(source_mixture(spark, write(tmp_path, documents=docs)).collect()) == [
        (1, "long_form", "en", "a", 0, 300_000, 299_996),
        *[(2, "snippet", None, None, epoch, 2, 2) for epoch in range(3)],
    ]

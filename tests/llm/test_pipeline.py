"""Tests that each corpus pipeline stage drops the expected rows from the previous stage's output."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedgauge.llm.scratch import Workspace, keep
from feedgauge.llm.tables import DOCUMENTS
from tests.llm.corpus import make_dataframe, generate_text, write

QUESTION = generate_text("question", 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 120, lang), lang, f"site{doc_id % 3}", 0)
    for doc_id, lang in enumerate(["en", "de"] * 150)
]
# Synthetic text that is deliberately meaningless.
GIBBERISH = "".join(random.Random(0).choices("qxzjvkwy ", k=600))
INVALID_DOCS = [
    (400, None, "en", "site0", None),
    (401, "", None, None, 0),
    (402, GIBBERISH, None, "site0", 600),
]
DUPLICATE_DOCS = [
    (410, CLEAN_DOCS[0][1], "en", "site1", 0),
    (411, CLEAN_DOCS[2][1] + " the end", "en", "site1", 0),
]
CONTAMINATED_DOCS = [
    (420, f"{generate_text(420, 20_000)} {QUESTION.upper()}", "en", "site0", 0)
]
EDGE_CASE_DOCS = [
    (430, generate_text(430, 120, "de"), None, None, None),
    CLEAN_DOCS[5],
    (None, generate_text(431, 120), "en", "site0", 0),
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    documents = (
        CLEAN_DOCS + INVALID_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    )
    return write(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        benchmark=[(1, QUESTION), (2, None)],
    )


@pytest.fixture(scope="module")
def after(spark, corpus_dir):
    """Return the output rows by stage name, adding columns with conflicting names to each stage's input."""
    docs_df = DOCUMENTS.read(spark, corpus_dir)
    results = {}
    conflicting_columns = dict.fromkeys(
        ["rejected", "kept", "contaminated", "domain", "shard"], F.lit("extra")
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = keep(
            stage(spark, docs_df.withColumns(conflicting_columns), corpus_dir)
        )
        assert docs_df.dtypes[:5] == DOCUMENTS.read(spark, corpus_dir).dtypes
        assert docs_df.columns[5:] == (["shard", "slot"] if name == "sharding" else [])
        results[name] = docs_df.collect()
    return results


def sorted_ids(rows):
    return sorted((row[0] for row in rows), key=repr)


def test_language_id_drops_invalid_documents_and_fills_missing_languages(after):
    assert sorted_ids(after["language_id"]) == sorted_ids(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    )
    assert [row.lang for row in after["language_id"] if row.doc_id == 430] == ["de"]


def test_deduplication_keeps_one_document_per_cluster(after):
    assert sorted_ids(after["near_duplicates"]) == sorted_ids(
        CLEAN_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS[:1]
    )


def test_decontamination_drops_documents_with_benchmark_overlap(after):
    assert sorted_ids(after["decontamination"]) == sorted_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS[:1]
    )


def test_mixing_upweights_english_without_duplicating_documents(after):
    languages = [row.lang for row in after["mixing"]]
    assert len(set(after["mixing"])) == len(languages) and set(after["mixing"]) < set(
        after["decontamination"]
    )
    assert languages.count("en") == 150 and 91 <= languages.count("de") <= 94


def test_sharding_assigns_a_slot_to_every_sampled_document(after):
    assert sorted_ids(after["sharding"]) == sorted_ids(after["mixing"])
    assert sorted(row.slot * 40 + row.shard for row in after["sharding"]) == list(
        range(len(after["mixing"]))
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("mixing", [3, 4]),
        ("sharding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, corpus_dir, name, kept):
    rows = [
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 50))] * 2,
        (4, "x" * 2_000_000 + " y" * 50),
        (None, "no id"),
    ]
    docs_df = make_dataframe(spark, rows, DOCUMENTS.schema.toDDL())
    assert (
        sorted_ids(
            dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir).collect()
        )
        == kept
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(spark, write(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        *DOCUMENTS.schema.names,
        "shard",
        "slot",
    ]


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace() as materialize:
        temp_df = materialize(spark.range(3, numPartitions=1))
        retained_df = keep(temp_df)
    assert not Path(temp_df.inputFiles()[0].removeprefix("file://")).exists()
    assert retained_df.count() == 3

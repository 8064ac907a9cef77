"""Test that language identification matches the reference model and is accurate on unseen text."""

import math
import os
import zlib

import pyarrow.parquet as pq
import pytest

from feedgauge.llm import language_id
from feedgauge.llm.jobs import document_languages
from feedgauge.llm.language_id import fit_language_identifier
from feedgauge.llm.rows import balanced_sample
from feedgauge.llm.scratch import keep
from feedgauge.llm.text import END
from tests.llm.corpus import collect_by_id, make_dataframe, generate_text
from tests.llm.smoothing import ReferenceNgramModel

SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = ("de", "en", "ru")
TRAINING_DOCS = [
    (seed, generate_text(seed, 5 + seed % 60, LANGUAGES[seed % 3]), LANGUAGES[seed % 3])
    for seed in range(600)
]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_docs = [
        (None, None, "xx"),
        (1, "12 + 3", "digits"),
        (2, generate_text(2, 50, "fi"), None),
    ]
    return fit_language_identifier(
        make_dataframe(
            spark,
            TRAINING_DOCS + invalid_docs,
            SCHEMA,
            ["id", "held_out", "rate", "draw"],
        )
    )


def identify(spark, identifier, texts):
    docs_df = make_dataframe(
        spark, [(doc_id, text, "wrong") for doc_id, text in enumerate(texts)], SCHEMA
    )
    return [
        row for _, row in sorted(collect_by_id(identifier.identify(docs_df)).items())
    ]


def test_cross_entropy_matches_interpolated_kneser_ney(spark, identifier):
    def estimate_single_discount(n):
        return [n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.75] * 3

    model = ReferenceNgramModel(
        [text + " " for _, text, lang in TRAINING_DOCS if lang == "en"],
        4,
        estimate_single_discount,
        END + 1,
    )
    texts = [generate_text("unseen", 40), "th", generate_text("odd", 30) + " zq"]
    for text, row in zip(texts, identify(spark, identifier, texts)):
        assert row.cross_entropy == pytest.approx(
            model.cross_entropy(text + " ") / math.log(2), rel=1e-5
        )


def test_identifies_known_languages_and_rejects_unknown_language(spark, identifier):
    languages = [*LANGUAGES, "fi"] * 25
    rows = identify(
        spark,
        identifier,
        [generate_text(-seed, 20, lang) for seed, lang in enumerate(languages, 1)],
    )
    for lang, row in zip(languages, rows):
        assert row.lang_pred in LANGUAGES and 0 <= row.score <= 1
        assert (
            row.rejected
            if lang == "fi"
            else (row.lang_pred, row.rejected) == (lang, False)
        )


def test_texts_without_letters_are_undetermined(spark, identifier):
    for row in identify(
        spark, identifier, [None, "", " \n", "12 + 3 = 15", "😀", "\u0301"]
    ):
        assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
            "und",
            0.0,
            None,
            True,
        )


def test_long_text_is_scored_without_truncation(spark, identifier):
    (row,) = identify(
        spark,
        identifier,
        [generate_text(1, 5_000, "en") + " " + generate_text(1, 250_000, "de").upper()],
    )
    assert row.lang_pred == "de"


def test_preserves_duplicate_rows_and_overwrites_conflicting_columns(spark, identifier):
    docs_df = make_dataframe(
        spark,
        [(None, generate_text(1, 20), None)] * 2,
        SCHEMA,
        ["score", "lang_pred", "note"],
    )
    first, second = identifier.identify(docs_df).collect()
    assert first == second and (first.lang_pred, first.note, first.score > 0.5) == (
        "en",
        "extra",
        True,
    )
    assert identifier.identify(make_dataframe(spark, [], SCHEMA)).isEmpty()


def test_ties_are_broken_alphabetically_by_language(spark):
    tied_identifier = fit_language_identifier(
        make_dataframe(spark, [(1, "same words", "b"), (2, "same words", "a")], SCHEMA)
    )
    (row,) = identify(spark, tied_identifier, ["same"])
    assert (row.lang_pred, row.score, row.rejected) == ("a", 0.5, False)


def test_empty_training_set_predicts_undetermined(spark):
    rows = identify(
        spark,
        fit_language_identifier(make_dataframe(spark, [], SCHEMA)),
        ["words", "123", None],
    )
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("und", False),
        ("und", True),
        ("und", True),
    ]


def test_raises_when_model_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_ENTRIES", 10)
    with pytest.raises(ValueError, match="too large"):
        fit_language_identifier(make_dataframe(spark, TRAINING_DOCS[:9], SCHEMA))


def test_balanced_sample_is_bounded_and_keeps_rare_languages(spark):
    rows = [(doc_id, "x" * 900, "common") for doc_id in range(2_000)] + [
        (-1, "y" * 10**6, "rare"),
        (-2, "z", None),
    ]
    sample_df = balanced_sample(
        make_dataframe(spark, rows, "id long, text string, lang string"), 300_000, keep
    )
    counts_by_lang = dict(sample_df.groupBy("lang").count().collect())
    assert 60 < counts_by_lang.pop("common") < 140 and counts_by_lang == {
        "rare": 1,
        None: 1,
    }


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = collect_by_id(document_languages(spark, sample_dir))
    docs = pq.read_table(os.path.join(sample_dir, "documents.parquet")).to_pylist()
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc for doc, row in predictions.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.99 * len(held_out)
    assert sum(row.rejected for row in predictions.values()) <= 0.01 * len(docs)

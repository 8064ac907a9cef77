"""Choosing rows stays cheap and bounded when ids repeat. The texts are made up for the tests."""

from feedgauge.llm.rows import balanced_sample, deduplicate_by_id
from feedgauge.llm.scratch import keep
from tests.event_log import recording
from tests.llm.corpus import make_dataframe

SCHEMA = "text string, doc_id long"


def test_deduplication_keeps_max_row_per_id_without_shuffling_unique_rows(spark):
    unique_rows = [(f"text {doc_id}", doc_id) for doc_id in range(10, 300)]
    edge_case_rows = [("a", 1), ("b", 1), (None, 1), *[(None, 2)] * 3, ("no id", None)]
    deduplicated_df = deduplicate_by_id(
        make_dataframe(spark, unique_rows + edge_case_rows, SCHEMA), "doc_id"
    )
    with recording(spark) as event_log:
        assert sorted(deduplicated_df.collect(), key=lambda row: row.doc_id) == [
            ("b", 1),
            (None, 2),
            *unique_rows,
        ]
    assert not any(map(sum, event_log.shuffled_rows.values()))


def test_sample_size_is_bounded_with_hot_key_and_duplicate_rows(spark):
    rows = [(None, f"{i:0100}", "en") for i in range(3_000)] + [
        (7, "again", "de")
    ] * 3_000
    sample_df = balanced_sample(
        make_dataframe(spark, rows, "id long, text string, lang string"), 40_000, keep
    )
    counts_by_lang = dict(sample_df.groupBy("lang").count().collect())
    assert counts_by_lang["de"] == 1 and 70 <= counts_by_lang["en"] <= 130


def test_empty_input_returns_empty_result(spark):
    assert deduplicate_by_id(make_dataframe(spark, [], SCHEMA), "doc_id").isEmpty()

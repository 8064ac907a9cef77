"""The q-gram filter loses no match that a full alignment finds. All benchmark items are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import decontamination
from feedgauge.llm.decontamination import (
    MatchRule,
    PassageIndex,
    find_passages,
    flag_contaminated,
)
from tests.llm.corpus import make_dataframe, generate_text

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"
QUESTION = generate_text("question", 40)


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using full dynamic programming."""
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def corrupt_text(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "e"])
    return "".join(chars)


@pytest.mark.parametrize(
    "rule",
    [MatchRule(), MatchRule(window=30, stride=7, error_rate=0.3, q=3, min_chars=10)],
)
def test_qgram_filter_matches_full_alignment(monkeypatch, rule):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 300)
    rng = random.Random(0)
    items = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate((1, 4, 7, 11, 20))
    ] + ["ab " * 15 + "ab"]
    texts = []
    for seed in range(150):
        leaked_text = corrupt_text(rng.choice(items[1:]), rng.randint(0, 12), rng)[
            rng.choice([0, 0, 25]) :
        ]
        texts.append(
            " ".join(
                f"{generate_text(-seed, seed % 4)} {leaked_text} {generate_text(seed + 9, seed % 3)}".split()
            )
        )

    expected = {}
    for item_idx, item in enumerate(items):
        last_start = max(len(item) - rule.window, 0)
        windows = [
            item[start : start + rule.window]
            for start in {*range(0, last_start, rule.stride), last_start}
        ]
        for text_idx, text in enumerate(texts):
            edits = min(
                substring_edit_distance(window, text + " ") for window in windows
            )
            if len(item) >= rule.min_chars and edits <= rule.budget(len(windows[0])):
                expected[text_idx, item_idx] = edits

    passages = PassageIndex(pa.array(items), rule).passages(pa.array(texts)).tolist()
    actual = {
        (text, item): edits
        for text, item, _, _, edits in sorted(passages, key=lambda row: -row[-1])
    }
    assert actual == expected and rule.budget(rule.window) in expected.values()


def test_finds_passages_regardless_of_position_case_and_whitespace(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 300)
    russian_item = generate_text("other", 30, "ru")
    prefix = "😀 " + generate_text("lead", 200_000) + ": "
    uppercased = QUESTION.upper().replace(" ", "!!\n ")
    texts = [
        QUESTION,
        f"{prefix}{uppercased}. The end",
        f"{russian_item}, {generate_text(3, 50)}, {russian_item}",
        None,
        "",
        generate_text(4, 500),
    ]
    texts += [QUESTION[:45], QUESTION[45:90], "yes", "a" * 5_000]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, russian_item),
        (3, None),
        (4, ""),
        (5, "yes"),
        (6, "a" * 100),
    ]
    docs_df = make_dataframe(spark, enumerate(texts), DOCS, ["item_id", "start"])
    passages_df = find_passages(docs_df, make_dataframe(spark, items, ITEMS, ["draw"]))
    assert sorted(passages_df.collect(), key=lambda row: (row.doc_id, row.start)) == [
        (0, 1, 0, len(QUESTION), 0),
        (1, 1, len(prefix), len(prefix) + len(uppercased), 0),
        (2, None, 0, len(russian_item), 0),
        (2, None, len(texts[2]) - len(russian_item), len(texts[2]), 0),
        (9, 6, 0, 5_000, 0),
    ]


def test_flagging_preserves_rows_and_overwrites_conflicting_columns(spark):
    rows = [(1, QUESTION), (1, QUESTION), (2, "clean"), (3, None), (None, QUESTION)]
    docs_df = make_dataframe(spark, rows, DOCS, ["contaminated", "n_items", "note"])
    flagged_df = flag_contaminated(
        docs_df, make_dataframe(spark, [(7, QUESTION), (8, QUESTION)], ITEMS)
    ).drop("text")
    contaminated = ("extra", True, 2, 2 * len(QUESTION))
    clean = ("extra", False, 0, 0)
    expected = [
        (1, *contaminated),
        (1, *contaminated),
        (2, *clean),
        (3, *clean),
        (None, *contaminated),
    ]
    assert sorted(map(tuple, flagged_df.collect()), key=repr) == expected


def test_empty_input_returns_no_passages(spark):
    assert find_passages(
        make_dataframe(spark, [(1, QUESTION)], DOCS), make_dataframe(spark, [], ITEMS)
    ).isEmpty()
    assert flag_contaminated(
        make_dataframe(spark, [], DOCS), make_dataframe(spark, [(1, QUESTION)], ITEMS)
    ).isEmpty()

"""Examples hold their turns exactly and train on one reply each. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from feedgauge.llm.chat import (
    audit_examples,
    expand_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.event_log import recording
from tests.llm.corpus import collect_by_id, make_dataframe

SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = (
    "part",
    "example",
    "label",
    "conversation",
    "loss_start",
    "pieces",
)
FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "Assistant: ",
    "</turn>",
    "\n",
    "<\\/turn>",
    ": ",
    "😀",
    " ",
    "]",
    "$1",
    "\r",
    "\u2028",
]


def generate_edge_case_conversations():
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    def generate_role():
        return rng.choice(
            [
                "user",
                "assistant",
                "assistant",
                "system",
                "Assistant",
                None,
                generate_noise(),
            ]
        )

    rows = [
        (conv_id, turn, generate_role(), generate_noise())
        for conv_id in range(40)
        for turn in range(conv_id % 7)
    ]
    rows += [
        (50, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(90)
    ]
    rows += [
        (51, 0, "user", None),
        *[(51, 1, "assistant", "again")] * 2,
        (51, 1, "assistant", None),
    ]
    rows += [
        (51, None, "system", "no number"),
        (None, -3, "assistant", "long " * 200_000),
        (52, 0, "user", "alone"),
    ]
    return rng.sample(rows, len(rows))


def sorted_turns_by_conversation():
    turns = defaultdict(list)
    for conv_id, turn, role, text in generate_edge_case_conversations():
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: [entry[2:] for entry in sorted(entries)]
        for conv_id, entries in turns.items()
    }


def test_template_delimits_turns_and_sets_loss_span_on_reply(spark):
    rows = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", r"\### é</turn>"),
        (1, 2, "tool", "42"),
    ]
    examples_df = expand_conversations(make_dataframe(spark, rows, SCHEMA)).orderBy(
        "example"
    )
    first_text = (
        "### User: Hi</turn>\n### Assistant: " + r"\\#\## é<\/turn>" + "</turn>\n"
    )
    assert examples_df.select(
        "text", "trainable", "loss_start", "loss_end"
    ).collect() == [
        (first_text, True, 35, 51),
        (first_text + "### [tool]: 42</turn>\n", False, 0, 0),
    ]


@pytest.mark.parametrize("turns_per_part", [4096, 4])
def test_each_reply_becomes_an_example_with_all_preceding_turns(spark, turns_per_part):
    turns_df = make_dataframe(
        spark, generate_edge_case_conversations(), SCHEMA, CONFLICTING_COLUMNS
    )
    examples_df = expand_conversations(turns_df, turns_per_part=turns_per_part)
    parsed_df = examples_df.withColumns(
        {
            "turns": parse_turns(examples_df["text"]),
            "reply": extract_loss_text(examples_df),
        }
    )
    context = defaultdict(list)
    actual = defaultdict(list)
    for row in sorted(parsed_df.collect(), key=lambda row: (row.example, row.part)):
        assert row.text.count("###") == row.text.count("</turn>") == len(row.turns)
        context[row.conv_id, row.example] += row.turns
        if row.trainable:
            actual[row.conv_id].append((context[row.conv_id, row.example], row.reply))
    for conv_id, sorted_turns in sorted_turns_by_conversation().items():
        reply_indices = [
            i for i, (role, _) in enumerate(sorted_turns) if role == "assistant"
        ]
        assert actual[conv_id] == [
            (sorted_turns[: i + 1], sorted_turns[i][1]) for i in reply_indices
        ]

    audit_rows = collect_by_id(audit_examples(examples_df), "conv_id")
    assert set(audit_rows) == set(sorted_turns_by_conversation())
    for conv_id, sorted_turns in sorted_turns_by_conversation().items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in sorted_turns)
        loss_text = "".join(text for role, text in sorted_turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        assert audit_rows[conv_id][1:5] == (
            len(sorted_turns),
            digests[0],
            len(loss_text),
            digests[1],
        )


def test_short_conversations_are_formatted_and_audited_in_one_shuffle(spark):
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], "ok")
        for turn in range(4)
        for conv_id in range(100)
    ]
    with recording(spark) as metrics:
        assert (
            len(
                audit_examples(
                    expand_conversations(make_dataframe(spark, rows, SCHEMA))
                ).collect()
            )
            == 100
        )
    assert [
        sum(counts) for counts in metrics.shuffled_rows.values() if sum(counts) >= 100
    ] == [len(rows)]


def test_empty_input_returns_no_examples(spark):
    examples_df = expand_conversations(make_dataframe(spark, [], SCHEMA))
    assert examples_df.isEmpty() and audit_examples(examples_df).isEmpty()

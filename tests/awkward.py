"""Random tables with nulls, ties, duplicates, extreme ids, boundary timestamps and malformed text.

All data here, including the corrupted extract lines, is synthetic.
"""

import random
from datetime import date, timedelta

from feedgauge.sources.extracts import FEED_EXTRACT, MESSAGE_EXTRACT
from feedgauge.sources.tables import EXPERIMENTS, SLICE_HISTORY
from tests.tables import utc_timestamp, lines

EDGE_CASE_TEXTS = [
    "",
    " ",
    "ios",
    " iOS ",
    "a\tb",
    "two\nlines\r",
    '"quoted"',
    "back\\slash\\t",
    r"\N",
    "é",
    "é",
    "😀",
    "￿",
]
EDGE_CASE_FIELDS = [
    *[
        "",
        r"\N",
        " 1",
        "1 ",
        "+1",
        "-1",
        "1.0",
        "1e3",
        "007",
        "١",
        "1\n",
        "x",
        "9" * 9,
        "9" * 10,
        "9" * 18,
        "9" * 19,
    ],
    *[
        "2022-02-30",
        "2022-5-9",
        "1969-12-31",
        "1970-01-01",
        "2024-02-29",
        "2022-05-09 ",
        "2022-13-01",
        "9999-12-31",
    ],
]
BOT_USER_ID = 7
_USER_IDS = [*range(1, 41), 0, -5, 2**63 - 1, -(2**63), None]
_START = utc_timestamp("05-30 00:00")


def generate_edge_case_tables(seed, size=4000):
    """Return keyword arguments for :func:`tests.tables.write`, with about ``size`` feed actions."""
    rng = random.Random(seed)
    return {
        "feed_actions": _add_duplicates(
            rng, [_generate_action(rng) for _ in range(size)]
        ),
        "message_actions": _add_duplicates(
            rng, [_generate_message(rng) for _ in range(size // 3)]
        ),
        "feed_extract_lines": _generate_extract_lines(rng, FEED_EXTRACT, size // 10),
        "message_extract_lines": _generate_extract_lines(
            rng, MESSAGE_EXTRACT, size // 10
        ),
        "slice_history": _generate_slice_history(rng),
        "experiments": _generate_experiments(),
    }


def _default_or_random(rng, default, alternatives):
    return default if rng.random() < 0.8 else rng.choice(alternatives)


def _generate_event(rng):
    user_id = BOT_USER_ID if rng.random() < 1 / 3 else rng.choice(_USER_IDS)
    user_seed = user_id or 0
    # Users start on different days, and no one is active from 20 to 26 June.
    day = rng.choice(
        [day for day in range(user_seed % 7 * 2, 36) if not 21 <= day <= 27]
    )
    bucket = _START + timedelta(
        days=day, minutes=15 * rng.choice([0, 1, 2, 48, 76, 77, 95])
    )
    event_time = bucket + timedelta(seconds=rng.choice([0, 0, 1, 450, 899.999999]))
    midnight = _START + timedelta(days=day)
    cutoffs = [bucket + timedelta(minutes=45), midnight + timedelta(hours=47)]
    load_times = [
        *cutoffs,
        *[cutoff - timedelta(microseconds=1) for cutoff in cutoffs],
        event_time - timedelta(hours=3),
    ]
    return {
        "user_id": user_id,
        "time": event_time,
        "loaded_at": _default_or_random(
            rng, event_time + timedelta(seconds=5), load_times
        ),
        "gender": _default_or_random(rng, user_seed % 2, [None, 0, 1, 2, 10]),
        "age": _default_or_random(rng, 20 + user_seed % 3, [None, 0, 255, -1]),
        "os": _default_or_random(
            rng,
            "iOS" if user_seed % 5 < 2 else "Android",
            [None, None, "", *EDGE_CASE_TEXTS],
        ),
    }


def _generate_action(rng):
    event = _generate_event(rng)
    user_seed = event["user_id"] or 0
    return {
        **event,
        "post_id": rng.choice([None, *range(14)]),
        "action": _default_or_random(
            rng,
            rng.choice(["view", "view", "like"]),
            [None, "", "LIKE", "like ", "share"],
        ),
        "source": _default_or_random(
            rng,
            ["ads", "organic", None][user_seed % 3],
            [None, "Ads", "", "ads", "organic"],
        ),
        "exp_group": _default_or_random(
            rng, 1 + user_seed // 2 % 3, [None, 0, 1, 2, 3, 10, -1]
        ),
    }


def _generate_message(rng):
    event = _generate_event(rng)
    receiver_id = (event["user_id"] or 0) % 40 // 4 * 4 + rng.randrange(4)
    return {
        **event,
        "reciever_id": _default_or_random(
            rng, receiver_id, [None, event["user_id"], 999, rng.choice(_USER_IDS)]
        ),
    }


def _add_duplicates(rng, rows):
    duplicates = [
        {**row, "loaded_at": row["loaded_at"] + timedelta(hours=rng.choice([0, 0, 30]))}
        for row in rng.sample(rows, len(rows) // 10)
    ]
    return sorted(rows + duplicates, key=lambda row: row["loaded_at"])


def _generate_extract_lines(rng, extract, num_lines):
    header = "\t".join(field.name for field in extract.fields)

    def generate_line():
        user_id = rng.randrange(6)
        fields = [
            f"2022-05-{rng.choice(['09', '10'])}",
            str(user_id),
            str(user_id % 2),
            rng.choice(["20", "020"]),
            "iOS",
        ]
        fields += [str(rng.randrange(30)) for _ in extract.counters]
        for _ in range(rng.choice([0, 0, 1, 2])):
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        line = "\t".join(fields)
        return _default_or_random(
            rng,
            line,
            [
                "",
                header,
                header + "\t",
                line[:9],
                line + line,
                "\t" * (len(fields) - 1),
            ],
        )

    return [
        row
        for file_id in (1, 2)
        for row in lines(
            header, *[generate_line() for _ in range(num_lines // 2)], file_id=file_id
        )
    ]


def _generate_slice_history(rng):
    rows = []
    for offset in range(0, 40, 2):
        day = date(2022, 5, 25) + timedelta(days=offset)
        slices = [
            (day, dimension, value, 4, 3, 2, 1, 0, 0)
            for dimension in ("gender", "age", "os")
            for value in ("0", "")
        ]
        conflicting = (*slices[0][:-1], 9)
        unknown = (day, "Gender", "0", 1, 1, 1, 1, 0, 0)
        rows += rng.choice(
            [
                slices,
                slices * 2,
                slices[:4],
                slices[:5],
                [*slices, conflicting],
                [*slices, unknown],
                [unknown],
            ]
        )
    return [dict(zip(SLICE_HISTORY.schema.names, row)) for row in rows]


def _generate_experiments():
    rows = [
        (1, "usual", date(2022, 6, 13), date(2022, 6, 19), 1, 2),
        (2, None, date(2022, 6, 6), date(2022, 6, 30), 3, 1),
        (3, "a group against itself", date(2022, 6, 10), date(2022, 6, 14), 2, 2),
        (4, "one day", date(2022, 6, 1), date(2022, 6, 1), 10, -1),
        (5, "an empty group", date(2022, 6, 6), date(2022, 6, 12), 1, 77),
        (6, "not begun", date(2023, 1, 1), date(2023, 1, 7), 1, 2),
        (7, "ends before it starts", date(2022, 6, 19), date(2022, 6, 13), 1, 2),
        (8, "never ends", date(2022, 6, 18), date(9999, 12, 31), 0, 3),
    ]
    return [dict(zip(EXPERIMENTS.schema.names, row)) for row in rows]

"""Test sent and received message counts for edge cases and shuffle volume. All messages are synthetic."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from feedgauge.operators import joins
from feedgauge.operators.activity import count_daily_messages, with_event_date
from feedgauge.plans.etl.user_days import message_user_daily
from feedgauge.sources.tables import MESSAGES
from tests.event_log import recording
from tests.tables import make_message

NOON = "06-01 12:00"
DAY = "2022-06-01"
EDGE_CASE_MESSAGES = [
    *[make_message(1, 2, NOON)] * 2,
    make_message(1, 2, NOON, os=""),
    make_message(1, 1, NOON),
    make_message(1, None, NOON),
    make_message(None, 2, NOON),
    make_message(None, None, NOON),
    *[make_message(3, 2, NOON, gender=None, age=None, os=None)] * 2,
    {**make_message(1, 1, NOON), "time": None},
]


def to_row_counter(df):
    return Counter(
        map(
            tuple,
            df.withColumn("event_date", F.col("event_date").cast("string")).collect(),
        )
    )


def count_shuffled_rows(metrics):
    return sum(map(sum, metrics.shuffled_rows.values()))


@pytest.mark.parametrize("copies", [1, 3])
@pytest.mark.parametrize(
    "by_sender_profile, inbox", [(True, [(3, 1), (1, 1), (2, 1)]), (False, [(6, 2)])]
)
def test_null_and_duplicate_contacts_add_messages_but_not_distinct_users(
    spark, make_data, by_sender_profile, inbox, copies
):
    messages_df = with_event_date(
        MESSAGES.read(spark, make_data(message_actions=EDGE_CASE_MESSAGES))
    )
    sent_df, received_df = count_daily_messages(messages_df, by_sender_profile, copies)
    assert to_row_counter(sent_df) == {
        (DAY, 1, 0, 20, "iOS", 4 * copies, 2): 1,
        (DAY, 1, 0, 20, "", copies, 1): 1,
        (DAY, 3, None, None, None, 2 * copies, 1): 1,
        (None, 1, 0, 20, "iOS", copies, 1): 1,
    }
    self_message_rows = [(DAY, 1, copies, 1), (None, 1, copies, 1)]
    assert to_row_counter(received_df) == Counter(
        self_message_rows + [(DAY, 2, count * copies, users) for count, users in inbox]
    )


def test_empty_input_returns_empty_counts(spark, empty_dir):
    sent_df, received_df = count_daily_messages(
        with_event_date(MESSAGES.read(spark, empty_dir)), by_sender_profile=True
    )
    assert sent_df.isEmpty() and received_df.isEmpty()


def test_sender_receiver_pairs_are_shuffled_once_for_both_counts(spark, make_data):
    messages = [
        make_message(sender, receiver, NOON)
        for sender in range(50)
        for receiver in range(50)
    ]
    messages_df = with_event_date(
        MESSAGES.read(spark, make_data(message_actions=messages))
    )
    with recording(spark) as metrics:
        count_daily_messages(messages_df, by_sender_profile=True)
    assert count_shuffled_rows(metrics) < 1.5 * len(messages)


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_extract_keeps_duplicate_rows_and_does_not_join_null_dates(
    spark, make_data, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    messages = [*EDGE_CASE_MESSAGES, make_message(4, 2, NOON, age=40)]
    assert to_row_counter(
        message_user_daily(spark, make_data(message_actions=messages)).drop("run_day")
    ) == {
        (DAY, 1, 0, 20, "iOS", 1, 4, 1, 2): 1,
        (DAY, 1, 0, 20, "", 1, 1, 1, 1): 1,
        (DAY, 3, None, None, None, 0, 2, 0, 1): 1,
        (DAY, 4, 0, 40, "iOS", 0, 1, 0, 1): 1,
        (None, 1, 0, 20, "iOS", 0, 1, 0, 1): 1,
        ("1970-01-01", 1, 0, 0, "", 1, 0, 1, 0): 1,
        ("1970-01-01", 2, 0, 0, "", 1, 0, 1, 0): 2,
        ("1970-01-01", 2, 0, 0, "", 2, 0, 1, 0): 1,
        ("1970-01-01", 2, 0, 0, "", 3, 0, 1, 0): 1,
    }


def test_join_shuffles_counts_once_above_broadcast_threshold(
    spark, make_data, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    messages = [make_message(user, user + 500, NOON) for user in range(1_000)]
    with patch.object(F, "broadcast", wraps=F.broadcast) as broadcast_spy:
        extract_df = message_user_daily(spark, make_data(message_actions=messages))
    with recording(spark) as metrics:
        assert len(extract_df.collect()) == 1_500
    assert count_shuffled_rows(metrics) == 2 * len(messages)
    assert all(call.args[0].isEmpty() for call in broadcast_spy.call_args_list)

"""Check that streaming output is independent of micro-batch boundaries, restarts and failures."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedgauge.jobs import AREAS, JOBS
from feedgauge.operators import joins
from feedgauge.sources.tables import FEED
from feedgauge.streaming import alerts, buckets, daily, dedupe, ledger
from feedgauge.streaming.inputs import is_on_time
from tests.compare import (
    REFERENCE_SQL,
    assert_results_equal,
    posted,
    to_sorted_rows,
    run_sql,
)
from tests.event_log import recording
from tests.tables import action, utc_timestamp, load, make_feed_rows, write

EXACT_JOBS = {
    name: job for name, job in AREAS["streaming"].items() if name in REFERENCE_SQL
}


def append_input_batch(source_dir, target_dir, batch_index, batch_count):
    """Append one batch of both action tables to ``target_dir``, in arrival order."""
    tables = {
        name: load(source_dir, name) for name in ("feed_actions", "message_actions")
    }
    batch = {
        name: rows[
            len(rows)
            * batch_index
            // batch_count : len(rows)
            * (batch_index + 1)
            // batch_count
        ]
        for name, rows in tables.items()
    }
    write(target_dir, **batch)


def delete_last_commit(out_dir):
    """Delete each query's latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(out_dir).glob("streams/*/checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_output_is_unaffected_by_batching_restart_and_replay(
    spark, awkward_dir, make_data, out_dir, name
):
    input_dir = make_data(experiments=load(awkward_dir, "experiments"))
    append_input_batch(awkward_dir, input_dir, 0, 3)
    EXACT_JOBS[name](spark, input_dir, out_dir=out_dir)
    for batch_index in (1, 2):
        append_input_batch(awkward_dir, input_dir, batch_index, 3)
    EXACT_JOBS[name](spark, input_dir, out_dir=out_dir, files_per_batch=1)
    delete_last_commit(out_dir)
    assert_results_equal(
        EXACT_JOBS[name](spark, input_dir, out_dir=out_dir),
        run_sql(REFERENCE_SQL[name], awkward_dir),
    )


def test_failure_between_ledger_and_table_writes_loses_no_data(
    spark, make_data, out_dir, monkeypatch
):
    input_dir = make_data(feed_actions=make_feed_rows(1, "06-01 10:00", 2, 1))
    daily.stream_daily_feed(spark, input_dir, out_dir=out_dir)
    write(input_dir, feed_actions=make_feed_rows(1, "06-01 11:00", 3, 0))
    original_record = ledger.Ledger.record

    def record_then_fail(*args):
        original_record(*args)
        raise RuntimeError("stopped midway")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped midway"
    ):
        patch.setattr(ledger.Ledger, "record", record_then_fail)
        daily.stream_daily_feed(spark, input_dir, out_dir=out_dir)
    assert to_sorted_rows(
        daily.stream_daily_feed(spark, input_dir, out_dir=out_dir).select(
            "views", "likes"
        )
    ) == [(5, 1)]


def test_late_row_rewrites_only_its_date_partition(spark, make_data, out_dir):
    def list_output_files():
        return set(Path(out_dir, "feed_user_daily").rglob("*.parquet"))

    input_dir = make_data(
        feed_actions=[action(1, f"06-0{day} 10:00") for day in (1, 2, 3)]
    )
    daily.stream_daily_feed(spark, input_dir, out_dir=out_dir)
    files_before = list_output_files()
    write(input_dir, feed_actions=[action(1, "06-02 09:00", delay=3_000)])
    assert [
        row[-2]
        for row in to_sorted_rows(
            daily.stream_daily_feed(spark, input_dir, out_dir=out_dir)
        )
    ] == [1, 2, 1]
    assert {path.parent.name for path in files_before ^ list_output_files()} == {
        "event_date=2022-06-02"
    }


@pytest.mark.parametrize(
    "name",
    [
        "stream_bucket_users",
        "stream_active_users",
        "stream_experiment_monitor",
        "stream_feed_dedupe",
        "user_state_upsert",
    ],
)
def test_small_batch_with_late_row_does_not_shuffle_history(
    spark, make_data, out_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history = [
        action(user, f"06-0{day} {hour}:00")
        for user in range(1_000)
        for day in (1, 2, 3)
        for hour in (10, 15)
    ]
    experiment = dict(
        experiment_id=1,
        start_date=date(2022, 6, 1),
        end_date=date.max,
        control_group=1,
        test_group=2,
    )
    input_dir = make_data(
        feed_actions=[*history, action(1, "06-03 20:00")], experiments=[experiment]
    )
    JOBS[name](spark, input_dir, out_dir=out_dir)
    late_row = action(3, "06-01 08:00", "like", delay=3_605)
    write(
        input_dir,
        feed_actions=[
            action(1, "06-03 20:00", delay=5),
            action(5_000, "06-03 20:05"),
            late_row,
        ],
    )
    with recording(spark) as metrics:
        result_df = JOBS[name](spark, input_dir, out_dir=out_dir)
    assert_results_equal(result_df, run_sql(REFERENCE_SQL[name], input_dir))
    assert sum(map(sum, metrics.shuffled_rows.values())) < 200


def test_ledger_compaction_preserves_all_rows(spark, out_dir, monkeypatch):
    monkeypatch.setattr(ledger, "FAN_IN", 2)
    df = spark.range(0, 16, 1, 1).withColumn(
        "part", F.when(F.col("id") == 3, 1).otherwise(0)
    )
    batch_ledger = ledger.Ledger(spark, out_dir, "book", df.schema, "part")
    for batch_id in sorted([*range(16), 2, 7]):
        affected_partitions, added_df = batch_ledger.record(
            df.filter(F.col("id") == batch_id), batch_id
        )
    assert (affected_partitions, to_sorted_rows(added_df)) == ({"0"}, [(15, 0)])
    assert_results_equal(batch_ledger.read(batch_ledger.values(), 15), df)
    assert_results_equal(
        batch_ledger.read(batch_ledger.values(), 14), df.filter("id < 15")
    )
    assert len(list(Path(out_dir, "book", "part=0").iterdir())) <= 8


def test_deduplicated_feed_is_sorted_by_time_within_files(spark, awkward_dir, out_dir):
    dedupe.stream_feed_dedupe(spark, awkward_dir, out_dir=out_dir)
    times_per_file = [
        pq.read_table(path)["time"].to_pylist()
        for path in Path(out_dir, "feed_clean").rglob("*.parquet")
    ]
    assert times_per_file and all(times == sorted(times) for times in times_per_file)


def test_dedupe_task_size_stays_bounded_as_batches_grow(
    spark, make_data, out_dir, configure, monkeypatch
):
    # Scale the task size and the hot-key detection sample down to match the test batches.
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
        }
    )
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 500, raising=False)
    monkeypatch.setattr(joins, "SALTS", 4)
    input_dir = make_data()
    for post_ids in (range(4_000), range(2_000, 8_000)):
        rows = [
            action(user, "06-01 10:00", post_id=post_id)
            for user in (1, 2, None)
            for post_id in post_ids
        ]
        with recording(spark) as metrics:
            result_df = dedupe.stream_feed_dedupe(
                spark, write(input_dir, feed_actions=rows), out_dir=out_dir
            )
        assert to_sorted_rows(result_df) == [
            (date(2022, 6, 1), 3 * post_ids.stop, 2, 3 * post_ids.stop, 0)
        ]
        assert max(map(max, metrics.shuffled_rows.values())) < 1_000


def test_dedupe_keeps_first_arrival_without_shuffling_duplicates(
    spark, make_data, out_dir
):
    duplicates = [
        action(None, "06-01 10:00", delay=minutes) for minutes in range(5_000, 0, -1)
    ]
    input_dir = make_data()
    for delays in ((9, 7), (3,)):
        write(
            input_dir,
            feed_actions=[
                *duplicates,
                *[action(1, "06-01 10:00", delay=minutes) for minutes in delays],
            ],
        )
        with recording(spark) as metrics:
            dedupe.stream_feed_dedupe(spark, input_dir, out_dir=out_dir)
        minutes_late = (F.unix_seconds("loaded_at") - F.unix_seconds("time")) / 60
        deduplicated_df = spark.read.parquet(f"{out_dir}/feed_clean").select(
            minutes_late.cast("int"), "user_id"
        )
        assert to_sorted_rows(deduplicated_df) == [(1, None), (7, 1)]
        assert sum(map(sum, metrics.shuffled_rows.values())) < 100


def test_late_row_backdates_first_seen_date(spark, make_data, out_dir):
    input_dir = make_data(
        feed_actions=[action(1, "06-10 10:00"), action(2, "06-02 10:00")]
    )
    daily.stream_active_users(spark, input_dir, out_dir=out_dir)
    write(
        input_dir,
        feed_actions=[action(user, "06-01 10:00", delay=20_000) for user in (1, 2)],
    )
    assert to_sorted_rows(
        daily.stream_active_users(spark, input_dir, out_dir=out_dir)
    ) == [
        (date(2022, 6, 1), 2, 2, 0),
        (date(2022, 6, 2), 1, 0, 1),
        (date(2022, 6, 10), 1, 0, 0),
    ]


def test_bucket_counts_use_one_file_per_day_and_late_row_rewrites_only_its_partition(
    spark, make_data, out_dir
):
    def run_bucket_counts():
        views = [
            row[1]
            for row in to_sorted_rows(
                buckets.stream_bucket_counts(spark, input_dir, out_dir=out_dir)
            )
        ]
        return views, set(Path(out_dir, "bucket_counts").rglob("*.parquet"))

    input_dir = make_data(
        feed_actions=[
            action(1, f"06-0{day} {hour}:00") for day in (1, 2, 3) for hour in (10, 23)
        ]
    )
    _, files_before = run_bucket_counts()
    write(input_dir, feed_actions=[action(1, "06-02 23:05", delay=3_000)])
    views, files_after = run_bucket_counts()
    assert (views, len(files_before), len(files_after)) == ([1, 1, 1, 2, 1, 1], 3, 3)
    assert {path.parent.name for path in files_before ^ files_after} == {
        "event_date=2022-06-02"
    }

    # Simulate a crash between deleting the partition's old file and adding the new one.
    (files_after - files_before).pop().unlink()
    delete_last_commit(out_dir)
    assert run_bucket_counts()[0] == views


def test_late_rows_are_quarantined_unchanged_exactly_once(spark, awkward_dir, out_dir):
    buckets.stream_late_rows(spark, awkward_dir, out_dir=out_dir)
    delete_last_commit(out_dir)
    buckets.stream_late_rows(spark, awkward_dir, out_dir=out_dir)
    assert_results_equal(
        spark.read.parquet(f"{out_dir}/late_feed_actions"),
        FEED.read(spark, awkward_dir).filter(~is_on_time()),
    )


def test_alert_is_raised_once_when_bucket_closes(spark, make_data, out_dir):
    def append_and_get_alerts(rows):
        alerts.stream_metric_alerts(
            spark, write(input_dir, feed_actions=rows), more_input=True, out_dir=out_dir
        )
        return [(row["metric"], row["value"]) for row in posted(out_dir, "live_alerts")]

    input_dir = make_data()
    views = {
        "10:00": 10,
        "10:15": 12,
        "10:30": 11,
        "10:45": 13,
        "11:00": 12,
        "11:15": 50,
    }
    assert (
        append_and_get_alerts(
            [
                row
                for time, count in views.items()
                for row in make_feed_rows(1, f"06-01 {time}", count, 0)
            ]
        )
        == []
    )
    delayed_rows = [action(1, "06-01 11:15", delay=minutes) for minutes in (44, 45)]
    assert append_and_get_alerts([*delayed_rows, action(1, "06-01 12:00")]) == [
        ("views", 51)
    ]
    assert append_and_get_alerts([action(1, "06-01 12:01")]) == [("views", 51)]


def test_batch_boundary_inside_bucket_leaves_no_false_alert(spark, make_data, out_dir):
    def append_and_get_alerts(rows, target_dir=out_dir):
        alerts_df = alerts.stream_metric_alerts(
            spark, write(input_dir, feed_actions=rows), out_dir=target_dir
        )
        outbox = sorted(
            (row["metric"], row["value"], row["provisional"])
            for row in posted(target_dir, "live_alerts")
        )
        assert [
            (metric, value) for metric, _, value, *_ in to_sorted_rows(alerts_df)
        ] == [row[:2] for row in outbox]
        return outbox

    input_dir = make_data()
    views = {
        "10:00": 10,
        "10:15": 12,
        "10:30": 11,
        "10:45": 13,
        "11:00": 12,
        "11:15": 2,
    }
    rows = [
        row
        for time, count in views.items()
        for row in make_feed_rows(1, f"06-01 {time}", count, 0)
    ]
    assert append_and_get_alerts(rows) == [("views", 2, True)]
    assert append_and_get_alerts(make_feed_rows(1, "06-01 11:20", 10, 0)) == []
    assert append_and_get_alerts(make_feed_rows(1, "06-01 11:30", 50, 0)) == [
        ("views", 50, True)
    ]
    assert (
        append_and_get_alerts(make_feed_rows(1, "06-01 12:15", 12, 0))
        == append_and_get_alerts([], f"{out_dir}-fresh")
        == [("views", 50, False)]
    )


def test_watermark_finalizes_buckets_and_quarantines_late_rows(
    spark, make_data, out_dir
):
    def append_and_get_closed_buckets(*rows):
        closed_df = buckets.stream_closed_buckets(
            spark, write(input_dir, feed_actions=rows), out_dir=out_dir
        )
        return [(f"{ts:%H:%M}", *counts) for ts, *counts in to_sorted_rows(closed_df)]

    input_dir = make_data()
    clock_skew_row = {
        **action(9, "12-31 00:00"),
        "loaded_at": utc_timestamp("06-01 10:20"),
    }
    assert (
        append_and_get_closed_buckets(
            *make_feed_rows(1, "06-01 10:00", 2, 1),
            action(None, "06-01 10:01"),
            clock_skew_row,
        )
        == []
    )
    assert append_and_get_closed_buckets(
        action(2, "06-01 10:14", delay=25), action(3, "06-01 10:50", "share")
    ) == [("10:00", 2, 3, 1)]
    late_row = action(4, "06-01 10:05", delay=90)
    out_of_order_row = action(5, "06-01 10:05")
    assert append_and_get_closed_buckets(late_row, out_of_order_row) == [
        ("10:00", 2, 3, 1),
        ("10:45", 1, 0, 0),
    ]
    assert append_and_get_closed_buckets(action(1, "12-31 00:45")) == [
        ("10:00", 2, 3, 1),
        ("10:45", 1, 0, 0),
        ("00:00", 1, 1, 0),
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{out_dir}/uncounted_feed_actions").select("user_id")
    ) == [(4,), (5,)]


def test_closed_buckets_are_independent_of_batch_boundaries(
    spark, awkward_dir, make_data, out_dir
):
    input_dir = make_data()
    for batch_index in range(3):
        append_input_batch(awkward_dir, input_dir, batch_index, 3)
        buckets.stream_closed_buckets(spark, input_dir, out_dir=out_dir)
    delete_last_commit(out_dir)
    closed_df = buckets.stream_closed_buckets(spark, input_dir, out_dir=out_dir)
    assert_results_equal(closed_df, buckets.stream_closed_buckets(spark, awkward_dir))
    on_time_counts = {
        (ts, *counts)
        for ts, _, _, *counts in to_sorted_rows(
            run_sql(REFERENCE_SQL["stream_late_rows"], awkward_dir)
        )
    }
    assert set() < set(to_sorted_rows(closed_df.drop("users_feed"))) <= on_time_counts
    uncounted_df = spark.read.parquet(f"{out_dir}/uncounted_feed_actions").drop("batch")
    assert_results_equal(
        uncounted_df, FEED.read(spark, awkward_dir).filter(~is_on_time())
    )

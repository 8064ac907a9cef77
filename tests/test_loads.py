"""Test output tables after initial loads, reruns, input changes and partial failures."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedgauge.functions.calendar import Period
from feedgauge.operators.slices import slice_by_profile
from feedgauge.plans.etl import daily_slices, extracts, ingest, user_days, user_state
from feedgauge.plans.etl.sql import USER_STATE_UPSERT
from feedgauge.plans.experiments import scorecards
from feedgauge.plans.product import dashboards, retention
from feedgauge.plans.product.sql import (
    OPERATIONS_DASHBOARD_REFRESH,
    PRODUCT_DASHBOARD_REFRESH,
)
from feedgauge.sources.sinks import DatePartitionedTable, overwrite_date_partitions
from feedgauge.sources.tables import FEED, SLICE_HISTORY
from tests.compare import (
    REFERENCE_SQL,
    assert_results_equal,
    to_pandas,
    to_sorted_rows,
    run_sql,
    read_output_as_pandas,
)
from tests.tables import action, lines, load, make_message, make_feed_rows, write

YESTERDAY = date(2022, 7, 2)


@pytest.fixture
def village_dir(make_data):
    """User 1 receives messages from two sender profiles, 3 only views the feed, 4 only sends and 5 only receives."""
    noon = "07-02 12:00"
    user_2_profile = {"gender": 1, "age": 30, "os": "Android"}
    return make_data(
        feed_actions=[
            *make_feed_rows(1, noon, 2, 1),
            action(2, noon, **user_2_profile),
            action(3, noon, age=40),
        ],
        message_actions=[
            *[make_message(1, 2, noon)] * 2,
            *[make_message(2, receiver, noon, **user_2_profile) for receiver in (1, 5)],
            make_message(4, 1, noon, gender=1, age=50),
        ],
    )


def test_daily_load_duplicates_user_per_sender_profile(spark, village_dir):
    os_slices_df = daily_slices.daily_slices_load(spark, village_dir).where(
        "dimension = 'os'"
    )
    assert [row[2:] for row in to_sorted_rows(os_slices_df)] == [
        ("Android", 1, 0, 2, 2, 0, 0),
        ("iOS", 4, 2, 2, 4, 0, 0),
    ]


def test_backfill_counts_each_action_once(spark, village_dir):
    os_slices_df = daily_slices.daily_slices_backfill(spark, village_dir).where(
        "dimension = 'os'"
    )
    assert [row[2:] for row in to_sorted_rows(os_slices_df)] == [
        ("Android", 1, 0, 2, 2, 1, 2),
        ("iOS", 2, 1, 2, 2, 2, 1),
    ]


def test_slice_by_profile_supports_single_dimension(spark, awkward_dir):
    merged_df = daily_slices.daily_user_merge(spark, awkward_dir)
    assert_results_equal(
        slice_by_profile(merged_df, ("age",)),
        slice_by_profile(merged_df).where("dimension = 'age'"),
    )


def test_single_slice_run_matches_daily_load_counts(spark, village_dir):
    os_slices_df = daily_slices.single_slice_run(spark, village_dir, dimension="os")
    assert to_sorted_rows(os_slices_df) == [
        (YESTERDAY, "Android", 1, 0, 2, 2),
        (YESTERDAY, "iOS", 4, 2, 4, 2),
    ]
    with pytest.raises(ValueError, match="gender, age, os"):
        daily_slices.single_slice_run(spark, village_dir, dimension="source")


@pytest.mark.parametrize("direction", [1, -1])
def test_loads_sharing_output_dir_return_only_their_own_partitions(
    spark, village_dir, out_dir, direction
):
    key = "2022-05-09\t1\t0\t20\tiOS"
    write(
        village_dir,
        feed_extract_lines=lines(key + "\t1" * 2),
        message_extract_lines=lines(key + "\t1" * 4),
    )
    for job in [daily_slices.daily_slices_backfill, daily_slices.slices_from_extracts][
        ::direction
    ]:
        assert_results_equal(
            job(spark, village_dir, out_dir=out_dir),
            run_sql(REFERENCE_SQL[job.__name__], village_dir),
        )
    stored = read_output_as_pandas(spark, out_dir, "slices")
    expected_counting_rules = {
        (date(2022, 5, 9), "per_sender_profile"),
        (YESTERDAY, "once"),
    }
    assert set(zip(stored.event_date, stored.counted)) == expected_counting_rules


@pytest.mark.parametrize(
    "job",
    [
        daily_slices.daily_slices_load,
        daily_slices.daily_slices_backfill,
        daily_slices.slices_table_upsert,
        daily_slices.slices_from_extracts,
        extracts.extract_quarantine,
        extracts.feed_user_daily_export,
        ingest.message_actions_ingest,
        user_days.user_daily_activity,
        user_state.user_state_upsert,
        dashboards.product_dashboard_refresh,
        dashboards.operations_dashboard_refresh,
        retention.retention_ads_vs_organic,
        scorecards.experiment_scorecard,
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, out_dir, job):
    first_run = job(spark, awkward_dir, out_dir=out_dir).toArrow()
    rerun_df = job(spark, awkward_dir, out_dir=out_dir)
    assert rerun_df.inputFiles() and all(
        out_dir in path for path in rerun_df.inputFiles()
    )
    assert_results_equal(rerun_df, first_run)


def test_daily_load_preserves_files_in_other_partitions(
    spark, awkward_dir, village_dir, out_dir
):
    daily_slices.daily_slices_load(
        spark, awkward_dir, run_date=YESTERDAY, out_dir=out_dir
    )
    existing_files = set(Path(out_dir).rglob("*.parquet"))
    daily_slices.daily_slices_load(spark, village_dir, out_dir=out_dir)
    assert existing_files < set(Path(out_dir).rglob("*.parquet"))
    assert set(read_output_as_pandas(spark, out_dir, "slices").event_date) == {
        date(2022, 7, 1),
        YESTERDAY,
    }


def test_operations_dashboard_supports_incremental_refresh(spark, awkward_dir, out_dir):
    for period in (Period(last=date(2022, 6, 14)), Period(first=date(2022, 6, 15))):
        dashboards.operations_dashboard_refresh(
            spark, awkward_dir, period=period, out_dir=out_dir
        )
    stored_df = spark.read.parquet(f"{out_dir}/operations_dashboard").drop("event_date")
    assert_results_equal(stored_df, run_sql(OPERATIONS_DASHBOARD_REFRESH, awkward_dir))


def test_product_dashboard_refreshes_from_user_days_without_raw_feed(
    spark, awkward_dir, empty_dir, out_dir
):
    user_days.user_daily_activity(spark, awkward_dir, out_dir=out_dir)
    dashboard_df = dashboards.product_dashboard_refresh(
        spark, empty_dir, from_user_days=True, out_dir=out_dir
    )
    assert_results_equal(dashboard_df, run_sql(PRODUCT_DASHBOARD_REFRESH, awkward_dir))


def test_reload_with_empty_input_clears_partition(
    spark, village_dir, empty_dir, out_dir
):
    daily_slices.daily_slices_load(spark, village_dir, out_dir=out_dir)
    assert daily_slices.daily_slices_load(spark, empty_dir, out_dir=out_dir).isEmpty()


def test_failed_overwrite_preserves_existing_partition(spark, out_dir):
    original_df = spark.range(100, numPartitions=4).withColumn(
        "event_date", F.lit(YESTERDAY)
    )
    overwrite_date_partitions(original_df, out_dir, "numbers")
    failing_df = original_df.withColumn(
        "id",
        F.when(F.col("id") < 99, -F.col("id")).otherwise(
            F.raise_error("stopped midway")
        ),
    )
    with pytest.raises(Exception, match="stopped midway"):
        overwrite_date_partitions(failing_df, out_dir, "numbers")
    assert_results_equal(
        DatePartitionedTable(spark, out_dir, "numbers", original_df.schema).read(),
        original_df,
    )


def test_upsert_completes_partially_copied_history(spark, awkward_dir, out_dir):
    partial_history_df = SLICE_HISTORY.read(spark, awkward_dir).where(
        Period(last=date(2022, 6, 5)).holds_day()
    )
    overwrite_date_partitions(partial_history_df, out_dir, "slices")
    resumed_df = daily_slices.slices_table_upsert(spark, awkward_dir, out_dir=out_dir)
    assert_results_equal(
        resumed_df, daily_slices.slices_table_upsert(spark, awkward_dir)
    )


def test_ingest_stores_every_row_unchanged(spark, awkward_dir, out_dir):
    ingest.feed_actions_ingest(spark, awkward_dir, out_dir=out_dir)
    stored_df = spark.read.parquet(f"{out_dir}/feed_actions_checked")
    assert_results_equal(
        stored_df.select(*FEED.schema.names), FEED.read(spark, awkward_dir)
    )


def test_corrected_row_is_removed_from_quarantine(spark, make_data, out_dir):
    invalid_dir = make_data(
        feed_actions=[action(1, "06-01 10:00", "LIKE"), action(None, "06-02 10:00")]
    )
    corrected_dir = make_data(feed_actions=[action(1, "06-01 10:00", "like")])
    ingest.feed_actions_ingest(spark, invalid_dir, out_dir=out_dir)
    summary_df = ingest.feed_actions_ingest(spark, corrected_dir, out_dir=out_dir)
    assert [row[1:3] for row in to_sorted_rows(summary_df)] == [("accepted", 1)]
    assert sorted(
        read_output_as_pandas(spark, out_dir, "feed_actions_checked").verdict
    ) == ["accepted", "no_user"]


def test_every_extract_line_is_parsed_or_rejected(spark, awkward_dir, out_dir):
    parsed = to_pandas(extracts.feed_extract_read(spark, awkward_dir, out_dir=out_dir))
    rejected = read_output_as_pandas(spark, out_dir, "feed_extract_rejects")
    skipped_lines = ("", "event_date\tuser\tgender\tage\tos\tviews\tlikes")
    input_rows = load(awkward_dir, "feed_extract_lines")
    expected = [
        (row["file_id"], row["line_no"])
        for row in input_rows
        if row["line"] not in skipped_lines
    ]
    assert (
        sorted(key for df in (parsed, rejected) for key in zip(df.file_id, df.line_no))
        == expected
    )


def test_user_state_processes_new_files_regardless_of_load_time(
    spark, make_data, out_dir
):
    tied_event = action(2, "06-02 10:00")
    late_event = action(1, "06-01 09:00", "like")
    future_event = action(4, "12-31 10:00")
    input_batches = [
        [action(1, "06-01 10:00"), action(3, "06-02 10:00")],
        [tied_event],
        [late_event, future_event],
        [],
        [tied_event],
    ]
    source_dir = make_data()
    for num_batches, rows in enumerate(input_batches, 1):
        write(source_dir, feed_actions=rows)
        state_df = user_state.user_state_upsert(
            spark, source_dir, batches=num_batches, out_dir=out_dir
        )
        assert_results_equal(state_df, run_sql(USER_STATE_UPSERT, source_dir))
    assert len(list(Path(out_dir, "user_state").iterdir())) == 2


def test_batch_merge_is_idempotent(spark, make_data, out_dir):
    late_event = action(1, "06-01 09:00", "like", age=19, delay=3_000)
    input_batches = [
        [action(1, "06-01 10:00"), action(1, "06-02 10:00", age=21)],
        [late_event],
    ]
    state_store = user_state.UserStateStore(spark, out_dir)
    for batch_id in (0, 0, 1, 0, 1):
        state_store.merge(
            FEED.read(spark, make_data(feed_actions=input_batches[batch_id])),
            batch_id,
            batches=2,
        )
    (user,) = to_pandas(state_store.read()).itertuples()
    assert (
        user.first_time.hour,
        user.active_days,
        user.views,
        user.likes,
        user.age,
    ) == (9, 2, 2, 1, 21)


def test_user_state_resumes_from_failed_batch(spark, awkward_dir, out_dir, monkeypatch):
    original_replace_table = user_state.replace_table
    attempted_writes = []

    def fail_on_second_write(df, base_dir, name):
        attempted_writes.append(name)
        if len(attempted_writes) == 2:
            Path(base_dir, name).mkdir()
            Path(base_dir, name, "part-0.parquet").write_text(
                "made up for the test: half a file"
            )
            raise RuntimeError("stopped midway")
        return original_replace_table(df, base_dir, name)

    monkeypatch.setattr(user_state, "replace_table", fail_on_second_write)
    with pytest.raises(StreamingQueryException, match="stopped midway"):
        user_state.user_state_upsert(spark, awkward_dir, out_dir=out_dir)
    resumed_df = user_state.user_state_upsert(spark, awkward_dir, out_dir=out_dir)
    assert attempted_writes == ["slot=0", "slot=1", "slot=1", "slot=0"]
    assert_results_equal(resumed_df, run_sql(USER_STATE_UPSERT, awkward_dir))

"""Execution plan and shuffle checks that verify jobs scale to large, skewed tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedgauge.jobs import JOBS
from feedgauge.operators import joins
from feedgauge.operators.arms import ExperimentRegistry
from feedgauge.sources.tables import EXPERIMENTS, FEED
from tests.awkward import BOT_USER_ID, generate_edge_case_tables
from tests.compare import assert_results_equal
from tests.event_log import recording
from tests.tables import action, lines, make_message, write

HOT_KEY_ROW_COUNT = 48_000
FILE_COUNT = 8
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Scale Spark's size thresholds down to the test data so it plans queries as it would for very large tables.
SCALED_DOWN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write the edge-case tables plus two sources of skew, both in one experiment group and one time bucket per week.

    A bot account repeatedly views one post and likes another. Many users with identical profiles do the
    same and exchange messages with the bot. The bot also sends messages under as many distinct profiles
    as there are such users, and three experiments are open-ended.
    """
    data_dir = write(
        tmp_path_factory.mktemp("hot"), **generate_edge_case_tables(seed=2, size=1_500)
    )
    open_ended = dict(
        start_date=date(2022, 6, 1), end_date=date.max, control_group=1, test_group=2
    )
    write(
        data_dir,
        experiments=[
            {"experiment_id": experiment_id, **open_ended}
            for experiment_id in (901, 902, 903)
        ],
    )
    timestamps = ["06-08 12:00", "06-15 12:00", "07-02 12:00"]
    for file_index in range(FILE_COUNT):
        distinct_users = range(
            1_000 + file_index, 1_000 + HOT_KEY_ROW_COUNT, FILE_COUNT
        )
        users, contacts = (
            [*distinct_users, *[hot_user] * len(distinct_users)]
            for hot_user in (BOT_USER_ID, 1)
        )
        views = [action(user, ts, exp_group=2) for ts in timestamps for user in users]
        keys = [f"2022-05-09\t{user}\t0\t20\tiOS" for user in users]
        write(
            data_dir,
            message_actions=[
                make_message(BOT_USER_ID, None, timestamps[-1], os=f"build {user}")
                for user in distinct_users
            ],
        )
        write(
            data_dir,
            feed_actions=views
            + [
                action(user, timestamps[1], "like", exp_group=2, post_id=99)
                for user in users
            ],
            message_actions=[
                make_message(*pair, timestamps[-1])
                for user in contacts
                for pair in [(BOT_USER_ID, user), (user, BOT_USER_ID)]
            ],
            feed_extract_lines=lines(
                *[key + "\t1" * 2 for key in keys], file_id=10 + file_index
            ),
            message_extract_lines=lines(
                *[key + "\t1" * 4 for key in keys], file_id=10 + file_index
            ),
        )
    return data_dir


@pytest.fixture(scope="module")
def flooded(spark, hot_dir, request):
    """Return each selected job's future and execution metrics. Jobs run concurrently, as small ones leave most cores idle."""
    session = spark.newSession()
    for setting in SCALED_DOWN_CONFIG.items():
        session.conf.set(*setting)

    def run_job(name):
        session.sparkContext.clearJobTags()
        session.sparkContext.addJobTag(name)
        JOBS[name](session, hot_dir).write.format("noop").mode("overwrite").save()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "flooded" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, recording(
        spark
    ) as metrics, ThreadPoolExecutor(4) as pool:
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 1_000)
        futures = {name: pool.submit(run_job, name) for name in job_names}
    return {
        name: (future, metrics.tagged.get(name)) for name, future in futures.items()
    }


@pytest.mark.parametrize("name", JOBS)
def test_job_avoids_skewed_stages_and_unscalable_operators(flooded, name):
    future, metrics = flooded[name]
    future.result()
    assert metrics.plans and not [
        operator for operator in UNSCALABLE_OPERATORS if metrics.steps(operator)
    ]
    assert metrics.shuffled_rows and not metrics.lopsided_stages(
        HOT_KEY_ROW_COUNT * 0.9
    )


def test_job_metrics_include_micro_batches_and_concurrent_steps(spark, awkward_dir):
    spark.sparkContext.addJobTag("whole")
    with recording(spark) as metrics:
        JOBS["stream_late_rows"](spark, awkward_dir)
    spark.sparkContext.clearJobTags()
    assert (metrics.tagged["whole"].plans, metrics.tagged["whole"].shuffled_rows) == (
        metrics.plans,
        metrics.shuffled_rows,
    )


@pytest.mark.parametrize(
    "name",
    [
        "message_user_daily",
        "daily_slices_load",
        "daily_slices_backfill",
        "top_posts_daily",
        "alert_top_users",
        "influential_accounts",
        "ctr_without_influential_accounts",
        "stream_experiment_monitor",
    ],
)
def test_hot_keys_are_salted_when_nothing_can_be_broadcast(
    spark, hot_dir, configure, monkeypatch, name
):
    aqe_joins_disabled = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    configure(SCALED_DOWN_CONFIG | aqe_joins_disabled)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with recording(spark) as metrics:
        JOBS[name](spark, hot_dir).write.format("noop").mode("overwrite").save()
    assert not metrics.lopsided_stages(HOT_KEY_ROW_COUNT * 0.9)


def test_open_ended_experiment_joins_as_single_row(spark, hot_dir):
    assert (
        ExperimentRegistry(
            EXPERIMENTS.read(spark, hot_dir).filter("experiment_id BETWEEN 901 AND 903")
        ).span_count
        == 3
    )


@pytest.mark.parametrize(
    "name", ["daily_slices_load", "daily_slices_backfill", "message_user_daily"]
)
def test_messages_are_scanned_once(spark, awkward_dir, name):
    with recording(spark) as metrics:
        JOBS[name](spark, awkward_dir).collect()
    assert len(metrics.steps("FileScan", "message_actions.parquet")) == 1


def test_skew_is_detected_for_window_over_raw_actions(spark, hot_dir, configure):
    configure(SCALED_DOWN_CONFIG)
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("time"))
    with recording(spark) as metrics:
        FEED.read(spark, hot_dir).select(row_number).write.format("noop").mode(
            "overwrite"
        ).save()
    assert metrics.lopsided_stages(HOT_KEY_ROW_COUNT * 0.9)


@pytest.mark.parametrize(
    "name",
    [
        "daily_slices_load",
        "metric_alert_run",
        "daily_report_run",
        "ab_test_run",
        "aa_test_run",
    ],
)
def test_routine_jobs_scan_feed_once_with_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, name
):
    with recording(spark) as metrics:
        JOBS[name](spark, awkward_dir).collect()
    (scan,) = metrics.steps("FileScan", "feed_actions.parquet")
    assert "GreaterThanOrEqual(time" in scan and "LessThan(time" in scan
    assert "post_id" not in scan and "loaded_at" not in scan


@pytest.mark.parametrize(
    "name", ["top_posts_daily", "alert_top_users", "influential_accounts"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_dir, name):
    with recording(spark) as metrics:
        JOBS[name](spark, awkward_dir).collect()
    assert metrics.steps("WindowGroupLimit", "Partial")


@pytest.mark.parametrize(
    "name",
    [
        "likes_without_view",
        "top_posts_daily",
        "alert_top_users",
        "anomaly_by_segment",
        "influential_accounts",
        "experiment_scorecard",
        "experiment_messenger_guardrail",
        "aa_false_positive_rate",
        "ctr_quantile_bootstrap",
    ],
)
def test_joins_fall_back_to_shuffle_above_broadcast_limit(
    spark, awkward_dir, configure, monkeypatch, name
):
    expected = JOBS[name](spark, awkward_dir).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with recording(spark) as metrics:
        assert_results_equal(JOBS[name](spark, awkward_dir), expected)
    assert not metrics.steps("Broadcast")


@pytest.mark.parametrize(
    "name",
    [
        "ctr_sample_with_replacement",
        "poisson_bootstrap_replicates",
        "likes_without_view",
        "messenger_circles",
    ],
)
def test_lost_shuffle_files_are_recomputed_deterministically(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    result_df = JOBS[name](spark, awkward_dir)
    expected = sorted(result_df.collect())
    # Simulate executor loss by unregistering its shuffle outputs, as Spark does.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    with recording(spark) as metrics:
        assert sorted(result_df.collect()) == expected
    assert len(metrics.shuffled_rows) > 1

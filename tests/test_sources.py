"""Tests for table and text sources, and for the storage directory shared by executors."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from feedgauge.defaults import AB_WEEK, PRE_EXPERIMENT_PERIOD
from feedgauge.functions.calendar import Period
from feedgauge.operators.activity import with_event_date
from feedgauge.plans.etl.ingest import feed_actions_ingest, message_actions_ingest
from feedgauge.plans.experiments.ctr import user_ctr
from feedgauge.sources import storage
from feedgauge.sources.extracts import FEED_EXTRACT
from feedgauge.sources.tables import FEED, MESSAGES, SchemaMismatchError
from feedgauge.sources.tsv import export_tsv, read_tsv
from feedgauge.streaming.daily import stream_daily_feed
from tests.awkward import EDGE_CASE_TEXTS
from tests.compare import assert_results_equal, to_sorted_rows
from tests.tables import lines


@pytest.mark.parametrize(
    "spoil, complaint",
    [
        (lambda df: df.drop("os"), "os is missing, expected string"),
        (
            lambda df: df.withColumn("age", F.col("age").cast("string")),
            "age is string, expected int",
        ),
    ],
)
def test_ingest_fails_on_schema_mismatch_in_single_file(
    spark, awkward_dir, tmp_path, out_dir, spoil, complaint
):
    feed_df = FEED.read(spark, awkward_dir)
    for df in (feed_df, spoil(feed_df), feed_df):
        df.write.parquet(FEED.path(tmp_path), "append")
    with pytest.raises(SchemaMismatchError, match=complaint):
        feed_actions_ingest(spark, str(tmp_path), out_dir=out_dir)
    assert not Path(out_dir).exists()


def test_single_day_ingest_validates_only_its_partition(
    spark, awkward_dir, tmp_path, out_dir
):
    data_dir = str(tmp_path / "odd name")
    messages_df = with_event_date(MESSAGES.read(spark, awkward_dir, AB_WEEK))
    messages_df.write.partitionBy("event_date").parquet(MESSAGES.path(data_dir))
    drifted_df = messages_df.filter(F.col("event_date") == AB_WEEK.last).drop(
        "reciever_id"
    )
    drifted_df.write.partitionBy("event_date").parquet(
        MESSAGES.path(data_dir), "append"
    )
    Path(MESSAGES.path(data_dir), "event_date=2022-06-15", "broken.parquet").write_text(
        "made up for the test"
    )

    assert message_actions_ingest(
        spark, data_dir, period=Period.ending(AB_WEEK.first), out_dir=out_dir
    ).count()
    with pytest.raises(SchemaMismatchError, match="2022-06-19.*reciever_id is missing"):
        message_actions_ingest(
            spark, data_dir, period=Period.ending(AB_WEEK.last), out_dir=out_dir
        )


@pytest.mark.parametrize("period", [AB_WEEK, PRE_EXPERIMENT_PERIOD], ids=str)
def test_read_prunes_date_partitions(spark, awkward_dir, tmp_path, period):
    with_event_date(FEED.read(spark, awkward_dir)).write.partitionBy(
        "event_date"
    ).parquet(FEED.path(tmp_path))
    Path(FEED.path(tmp_path), "event_date=2022-07-01", "broken.parquet").write_text(
        "made up for the test: not Parquet"
    )
    assert_results_equal(
        FEED.read(spark, str(tmp_path), period), FEED.read(spark, awkward_dir, period)
    )


def test_reads_tables_from_catalog(spark, awkward_dir):
    spark.sql("CREATE DATABASE app")
    with_event_date(FEED.read(spark, awkward_dir)).write.partitionBy(
        "event_date"
    ).saveAsTable("app.feed_actions")
    for job in (user_ctr, stream_daily_feed):
        assert_results_equal(job(spark, "catalog:app"), job(spark, awkward_dir))

    MESSAGES.read(spark, awkward_dir).drop("time").write.saveAsTable(
        "app.message_actions"
    )
    with pytest.raises(SchemaMismatchError, match="time is missing"):
        MESSAGES.verify(spark, "catalog:app")


def test_tsv_export_round_trips_losslessly(spark, out_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "\\",
        "\\\\N",
        "\0",
        "#",
        "text",
        "\ufeffmark",
        "\u2028\x85\x1a",
        "long " * 5_000,
    ]
    df = spark.createDataFrame(
        [(text, index or None, date(2022, 6, 1)) for index, text in enumerate(texts)],
        "text string, n long, day date",
    )
    assert_results_equal(export_tsv(df, out_dir, "texts"), df)
    lines_per_file = [
        path.read_bytes().splitlines()
        for path in Path(out_dir, "texts.tsv").glob("part-*")
    ]
    assert {file_lines[0] for file_lines in lines_per_file} == {b"text\tn\tday"}
    assert sum(len(file_lines) - 1 for file_lines in lines_per_file) == len(texts)


def test_read_tsv_rejects_mismatched_header(spark, out_dir):
    export_tsv(spark.range(3), out_dir, "ids")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_tsv(
            spark, f"{out_dir}/ids.tsv", spark.range(0).toDF("views").schema
        ).collect()


def test_extract_lines_are_parsed_or_quarantined(spark, make_data):
    # Synthetic test data with intentionally malformed lines.
    raw_lines = [
        "event_date\tuser\tgender\tage\tos\tviews\tlikes",
        "2022-05-09\t007\t1\t30\t i\\tOS\t5\t2",
        "\\N\t\t\\N\t\t\\N\t\t",
        "",
        "2022-02-30\tx\t1\t30\tiOS\t5\t2",
        "2022-05-09\t7\t1\t-30\tiOS\t5.0\t2",
        "Request failed. " * 1_300,
    ]
    data_dir = make_data(feed_extract_lines=lines(*raw_lines))
    assert to_sorted_rows(FEED_EXTRACT.rows(spark, data_dir)) == [
        (1, 2, date(2022, 5, 9), 7, 1, 30, " i\\tOS", 5, 2),
        (1, 3, *[None] * 7),
    ]
    assert to_sorted_rows(FEED_EXTRACT.faulty_lines(spark, data_dir)) == [
        ("feed", 1, 5, "bad_date", "event_date", 7, raw_lines[4]),
        ("feed", 1, 6, "bad_number", "age", 7, raw_lines[5]),
        ("feed", 1, 7, "field_count", None, 1, raw_lines[6]),
    ]


def fake_cluster_session(checkpoint_dir):
    """Stands in for a session on a cluster; its address is made up for the test."""
    spark_context = Mock(
        master="spark://cluster.invalid:7077", getCheckpointDir=lambda: None
    )
    return Mock(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = fake_cluster_session("hdfs:///shared")
    assert storage.resolve_warehouse_dir(session, None).startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.ensure_checkpoint_dir(fake_cluster_session(None))

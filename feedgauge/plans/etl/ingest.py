"""Validate raw actions and write them to daily partitions.

A single pass writes ``<table>_checked/verdict=<verdict>/event_date=<day>``. The ``verdict=accepted``
partition is a table of the valid rows, unchanged; the other verdict partitions hold quarantined rows.
Nothing is trimmed, case-folded or deduplicated, and a rerun overwrites the days it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.calendar import Period
from feedgauge.functions.counters import has_profile, has_user, is_like, is_view
from feedgauge.operators.activity import with_event_date
from feedgauge.sources.sinks import overwrite_date_partitions
from feedgauge.sources.storage import resolve_warehouse_dir
from feedgauge.sources.tables import FEED, MESSAGES, InputTable

ACCEPTED = "accepted"


def feed_actions_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest valid feed actions by day, quarantine the rest and return a summary of both."""
    requirements = {
        "no_user": has_user(),
        "bad_action": is_view() | is_like(),
        "bad_profile": has_profile(),
    }
    return (
        _validate_and_ingest(spark, data_dir, FEED, requirements, period, out_dir)
        .groupBy("event_date", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def message_actions_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest valid messages by day, quarantine the rest and return a summary of both."""
    requirements = {
        "no_sender": has_user(),
        "no_receiver": F.col("reciever_id").isNotNull(),
        "bad_profile": has_profile(),
    }
    return (
        _validate_and_ingest(spark, data_dir, MESSAGES, requirements, period, out_dir)
        .groupBy("event_date", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("senders"),
            F.count_distinct("reciever_id").alias("receivers"),
        )
    )


def _validate_and_ingest(
    spark: SparkSession,
    data_dir: str,
    table: InputTable,
    requirements: dict[str, Column],
    period: Period | None,
    out_dir: str | None,
) -> DataFrame:
    """Write each row to the partition named after its first failed requirement, or to ``accepted``."""
    table.verify(spark, data_dir, period)
    failures = [
        F.when(~condition.eqNullSafe(True), verdict)
        for verdict, condition in requirements.items()
    ]
    actions_df = with_event_date(table.read(spark, data_dir, period))
    checked_df = actions_df.withColumn(
        "verdict", F.coalesce(*failures, F.lit(ACCEPTED))
    )
    output_table = f"{table.name}_checked"
    return overwrite_date_partitions(
        checked_df,
        resolve_warehouse_dir(spark, out_dir),
        output_table,
        period,
        by=("verdict", "event_date"),
    )

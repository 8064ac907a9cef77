"""Daily ETL of per-user feed and messenger activity, sliced by gender, age and OS.

All loads write to the date-partitioned ``slices`` table. They overwrite whole partitions, so
retries are idempotent and other days are left unchanged. The ``counted`` column records the
counting rule used for each day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import RUN_DATE
from feedgauge.functions.calendar import Period
from feedgauge.functions.counters import PROFILE_COLUMNS, sum_columns
from feedgauge.operators import slices
from feedgauge.plans.etl.extracts import extract_quarantine
from feedgauge.session import run_concurrently
from feedgauge.sources.extracts import FEED_EXTRACT, MESSAGE_EXTRACT
from feedgauge.sources.sinks import (
    SLICES_TABLE,
    DatePartitionedTable,
    overwrite_date_partitions,
)
from feedgauge.sources.storage import resolve_warehouse_dir
from feedgauge.sources.tables import FEED, MESSAGES, SLICE_HISTORY


def daily_slices_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the slices for the day before the run date, using the legacy counting rule of the table's history.

    That rule counts a user once per distinct sender profile; see
    :func:`feedgauge.operators.slices.join_activity_legacy`. Returns the loaded day.
    """
    yesterday = Period.before(run_date, days=1)
    activity_df = slices.join_activity_legacy(
        FEED.read(spark, data_dir, yesterday), MESSAGES.read(spark, data_dir, yesterday)
    )
    return _write_daily_slices(
        activity_df,
        slices.PER_SENDER_PROFILE,
        resolve_warehouse_dir(spark, out_dir),
        yesterday,
    )


def daily_slices_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the slices for a period (all days by default), counting each action once.

    Unlike the daily load, this also populates the distinct contact counts. Returns the loaded days.
    """
    return _write_daily_slices(
        daily_user_merge(spark, data_dir, period=period),
        slices.ONCE,
        resolve_warehouse_dir(spark, out_dir),
        period,
    )


def daily_user_merge(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Return the slices' input rows: all six counters per day, user and profile active in both services."""
    activity_df = slices.join_activity(
        FEED.read(spark, data_dir, period), MESSAGES.read(spark, data_dir, period)
    )
    return activity_df.select(*slices.PROFILE_DAY_KEYS, *slices.COUNTERS)


def single_slice_run(
    spark: SparkSession,
    data_dir: str,
    *,
    dimension: str = "age",
    period: Period | None = None,
) -> DataFrame:
    """Slice each day by one ``dimension`` (gender, age or os) using the daily load's counting rule. Writes nothing."""
    if dimension not in PROFILE_COLUMNS:
        raise ValueError(f"dimension must be one of {', '.join(PROFILE_COLUMNS)}")
    activity_df = slices.join_activity_legacy(
        FEED.read(spark, data_dir, period), MESSAGES.read(spark, data_dir, period)
    )
    return activity_df.groupBy("event_date", dimension).agg(
        *sum_columns("views", "likes", "messages_sent", "messages_received")
    )


def slices_table_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = 7,
    out_dir: str | None = None,
) -> DataFrame:
    """Recompute the last ``days`` days before the run date and upsert them into a table seeded from ``slice_history``.

    Only missing partitions are copied from the history, so an interrupted run can resume and
    seeding never overwrites newer loads. Returns the whole table.
    """
    warehouse_dir = resolve_warehouse_dir(spark, out_dir)
    history_df = SLICE_HISTORY.read(spark, data_dir).withColumn(
        slices.COUNTING_RULE_COLUMN, F.lit(slices.PER_SENDER_PROFILE)
    )
    table = DatePartitionedTable(
        spark, warehouse_dir, SLICES_TABLE, history_df.schema, summary=True
    )
    table.replace_days(
        history_df.filter(~F.col("event_date").isin(sorted(table.days())))
    )
    daily_slices_backfill(
        spark, data_dir, period=Period.before(run_date, days), out_dir=warehouse_dir
    )
    return table.read().drop(slices.COUNTING_RULE_COLUMN)


def slices_from_extracts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load slices from archived text extracts, for days no longer retained in the action tables.

    Malformed lines are written to ``extract_quarantine``; lines with a missing field are dropped. Returns
    the loaded days.
    """
    warehouse_dir = resolve_warehouse_dir(spark, out_dir)
    activity_df = slices.join_extracts(
        FEED_EXTRACT.rows(spark, data_dir), MESSAGE_EXTRACT.rows(spark, data_dir)
    )
    loaded_df, _ = run_concurrently(
        spark,
        lambda: _write_daily_slices(
            activity_df, slices.PER_SENDER_PROFILE, warehouse_dir, None
        ),
        lambda: extract_quarantine(spark, data_dir, out_dir=warehouse_dir),
    )
    return loaded_df


def _write_daily_slices(
    activity_df: DataFrame, rule: str, warehouse_dir: str, period: Period | None
) -> DataFrame:
    slices_df = slices.slice_by_profile(activity_df).withColumn(
        slices.COUNTING_RULE_COLUMN, F.lit(rule)
    )
    return overwrite_date_partitions(
        slices_df, warehouse_dir, SLICES_TABLE, period, summary=True
    ).drop(slices.COUNTING_RULE_COLUMN)

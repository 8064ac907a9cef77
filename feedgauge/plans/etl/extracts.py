"""Read archived TSV extracts and write the per-user TSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.calendar import Period
from feedgauge.operators.activity import profile_days
from feedgauge.operators.joins import union_by_name
from feedgauge.sources.extracts import FEED_EXTRACT, MESSAGE_EXTRACT, Extract
from feedgauge.sources.sinks import replace_table
from feedgauge.sources.storage import resolve_warehouse_dir
from feedgauge.sources.tables import FEED
from feedgauge.sources.tsv import export_tsv


def feed_extract_read(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the feed extracts into typed rows, writing malformed lines to ``feed_extract_rejects``."""
    return _read(spark, data_dir, FEED_EXTRACT, out_dir)


def message_extract_read(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the message extracts into typed rows, writing malformed lines to ``message_extract_rejects``."""
    return _read(spark, data_dir, MESSAGE_EXTRACT, out_dir)


def extract_quarantine(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the malformed lines of both extracts, recording the reason and the invalid field."""
    rejects_df = union_by_name(
        *[
            extract.faulty_lines(spark, data_dir)
            for extract in (FEED_EXTRACT, MESSAGE_EXTRACT)
        ]
    )
    return replace_table(
        rejects_df, resolve_warehouse_dir(spark, out_dir), "extract_quarantine"
    )


def feed_user_daily_export(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export views and likes per day, user and profile as TSV, and return the data read back from the files."""
    return export_tsv(
        profile_days(FEED.read(spark, data_dir, period)),
        resolve_warehouse_dir(spark, out_dir),
        "feed_user_daily",
    )


def _read(
    spark: SparkSession, data_dir: str, extract: Extract, out_dir: str | None
) -> DataFrame:
    rejects_df = extract.faulty_lines(spark, data_dir)
    replace_table(
        rejects_df,
        resolve_warehouse_dir(spark, out_dir),
        f"{extract.kind}_extract_rejects",
    )
    return extract.rows(spark, data_dir)

"""A forecast of the feed's 15-minute metrics, as a baseline for alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.defaults import FORECAST_START
from feedgauge.functions.calendar import DAY_SECONDS, Period, add_seconds, utc_day
from feedgauge.operators import series
from feedgauge.sources.storage import materialize
from feedgauge.sources.tables import FEED

# Number of recent weeks that carry about half of the total weight. Weights never decay to zero.
RECENT_WEEKS = 8


def bucket_traffic_forecast(
    spark: SparkSession, data_dir: str, *, start: date = FORECAST_START
) -> DataFrame:
    """Forecast users, views and likes for every bucket of the seven days from ``start``.

    Each forecast is the expected weekday level times an intraday seasonal factor, both estimated
    from all weeks before ``start``, with more weight on recent ones. Every estimate is a median,
    so unlike the seasonal naive forecast ``week_before``, it is robust to past outages, spikes
    and campaigns.
    """
    buckets = materialize(
        series.aggregate_feed_by_bucket(
            FEED.read(spark, data_dir, Period.before(start))
        )
    )
    last_week = spark.range(1, 8, numPartitions=1).select(
        F.col("id").cast("int").alias("days_ago")
    )
    day_offsets = last_week.union(
        buckets.select(F.datediff(F.lit(start), utc_day("ts")))
    ).distinct()
    time_spine = day_offsets.select(
        F.ceil(F.col("days_ago") / 7).alias("weeks_ago"),
        (F.col("days_ago") % 7).alias("weekday"),
        F.posexplode(
            series.day_bucket_starts(F.date_sub(F.lit(start), "days_ago"))
        ).alias("slot", "ts"),
    )
    filled = time_spine.join(buckets, "ts", "left").fillna(0)
    daily_level = F.avg("value").over(
        Window.partitionBy("metric", "weeks_ago", "weekday")
    )
    history = materialize(
        series.long_form(filled, series.FEED_METRICS).withColumn("level", daily_level)
    )

    # Exclude days with no activity: they are pre-launch or outage days and carry no seasonal signal.
    active_history = history.filter(F.col("level") > 0)
    return (
        history.filter(F.col("weeks_ago") == 1)
        .join(_forecast_daily_levels(active_history), ["metric", "weekday"], "left")
        .join(_intraday_seasonality(active_history), ["metric", "slot"], "left")
        .select(
            "metric",
            add_seconds("ts", 7 * DAY_SECONDS).alias("ts"),
            F.col("value").alias("week_before"),
            F.greatest(F.col("expected_level") * F.col("shape"), F.lit(0.0)).alias(
                "forecast"
            ),
        )
    )


def _recency_weighted_median(value: Column) -> Column:
    """Compute a weighted median in which a row's weight decays with the square of its age."""
    return F.percentile(
        value, F.lit(0.5), F.ceil(1_000_000 / (F.col("weeks_ago") + RECENT_WEEKS) ** 2)
    )


def _forecast_daily_levels(history: DataFrame) -> DataFrame:
    """Extrapolate each weekday's past levels using the metric's weighted median weekly growth."""
    weekday_window = Window.partitionBy("metric", "weekday").orderBy("weeks_ago")
    prev_level, prev_weeks_ago = (
        F.lead(name).over(weekday_window) for name in ("level", "weeks_ago")
    )
    return (
        history.filter(F.col("slot") == 0)
        .withColumn(
            "growth",
            (F.col("level") - prev_level) / (prev_weeks_ago - F.col("weeks_ago")),
        )
        .withColumn(
            "trend",
            F.zeroifnull(
                _recency_weighted_median(F.col("growth")).over(
                    Window.partitionBy("metric")
                )
            ),
        )
        .groupBy("metric", "weekday")
        .agg(
            _recency_weighted_median(
                F.col("level") + F.col("trend") * F.col("weeks_ago")
            ).alias("expected_level")
        )
    )


def _intraday_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each time slot's ratio to the daily level, pooled with the two adjacent slots."""
    slot = F.col("slot")
    return (
        history.withColumn("near", F.explode(F.array(slot - 1, slot, slot + 1)))
        .groupBy("metric", F.pmod("near", F.lit(series.BUCKETS_PER_DAY)).alias("slot"))
        .agg(_recency_weighted_median(F.col("value") / F.col("level")).alias("shape"))
    )

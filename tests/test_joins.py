"""Test that salting reduces partition skew without changing join results."""

import pytest
from pyspark.sql import functions as F

from feedgauge.operators import joins
from tests.compare import assert_results_equal
from tests.event_log import recording

ROWS = 9_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_reduces_skew(
    spark, configure, monkeypatch, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "SALTS", 64)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 50)
    row_id = F.col("id")
    join_key = (
        F.when(row_id % 2 == 0, 4)
        .when(row_id % 5 == 0, -1)
        .when(row_id % 7 != 0, row_id)
    )
    left_df = spark.range(ROWS).withColumn("key", join_key)
    right_df = spark.range(200).select(
        F.floor(row_id / 2).alias("key"), row_id.alias("value")
    )
    with recording(spark) as metrics:
        result = joins.salted_join(left_df, right_df, ["key"], how).toArrow()
    assert_results_equal(result, left_df.join(right_df, "key", how))
    assert max(map(max, metrics.shuffled_rows.values())) < ROWS / 3


@pytest.mark.parametrize("broadcast_rows", [0, ROWS - 1, ROWS])
def test_full_outer_join_matches_plain_join_and_reduces_skew_on_both_sides(
    spark, configure, monkeypatch, broadcast_rows
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "SALTS", 64)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 50)
    row_id = F.col("id")

    def make_skewed_df(value_column, hot_key, key_offset):
        hot_keys = F.when(row_id % 2 == 0, hot_key).when(row_id < 500, -2)
        join_key = hot_keys.when(row_id % 7 != 0, F.floor(row_id / 4) + key_offset)
        return spark.range(ROWS).select(
            join_key.alias("key"), (row_id % 3).alias(value_column)
        )

    left_df = make_skewed_df("left", 1_500, 0)
    right_df = make_skewed_df("right", -1, 1_000)
    with recording(spark) as metrics:
        result = joins.full_outer_join(left_df, right_df, ["key"]).toArrow()
    assert_results_equal(result, left_df.join(right_df, "key", "full"))
    assert max(map(max, metrics.shuffled_rows.values())) < ROWS / 3

"""Tests that sharding is a deterministic permutation of rows into evenly sized shards."""

from collections import defaultdict
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm import sharding
from feedgauge.llm.jobs import document_shards
from feedgauge.llm.sharding import assign_shards, permute_index, write_shards
from tests.event_log import recording
from tests.llm.corpus import collect_by_id, make_dataframe, write

SCHEMA = "doc_id long, text string"
ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(500)]
ROWS += [*[(7, "repeated")] * 3, (None, None), (None, ""), (8, "x" * 10**6)]


def test_permutation_is_bijective_and_invertible_for_any_size(spark):
    totals = [1, 2, 3, 5, 16, 17, 1_001]
    permuted_dfs = [
        spark.range(0, n, 1, 1).select(
            F.lit(n).alias("n"), "id", permute_index(F.col("id"), n, 3)
        )
        for n in totals
    ]
    inverted_dfs = [
        df.withColumn("back", permute_index(df[2], n, 3, inverse=True))
        for n, df in zip(totals, permuted_dfs)
    ]
    rows = reduce(DataFrame.union, inverted_dfs).collect()
    assert sorted((row.n, row[2]) for row in rows) == [
        (n, position) for n in totals for position in range(n)
    ]
    assert all(row.back == row.id for row in rows)


def test_indices_beyond_32_bits_are_permuted_uniformly_within_range(spark):
    total = 10**13 + 7
    positions = np.ravel(
        spark.range(total - 2_000, total)
        .select(permute_index(F.col("id"), total, 0))
        .collect()
    )
    assert (
        len(set(positions)) == 2_000
        and 0 <= positions.min()
        and positions.max() < total
    )
    assert (
        abs(positions.mean() / total - 0.5) < 0.03
        and abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.1
    )


def test_every_row_gets_a_slot_and_shard_sizes_differ_by_at_most_one(spark):
    docs_df = make_dataframe(
        spark, ROWS, SCHEMA, ["shard", "Slot", "row", "bucket", "order", "number"]
    )
    sharded_df = assign_shards(
        docs_df.withColumn("a.b", F.create_map(F.lit(1), "text")), 40
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "row",
        "bucket",
        "order",
        "number",
        "a.b",
        "shard",
        "slot",
    ]
    slots_by_shard = defaultdict(list)
    for row in (actual := sharded_df.collect()):
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(map(repr, ROWS)) == sorted(repr(tuple(row[:2])) for row in actual)
    assert set(slots_by_shard) == set(range(40)) and {
        len(slots) for slots in slots_by_shard.values()
    } == {12, 13}
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assignment_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_assignments(df, seed):
        return set(assign_shards(df, 7, seed=seed).collect())

    baseline = collect_assignments(make_dataframe(spark, ROWS, SCHEMA), 1)
    assert baseline == collect_assignments(
        make_dataframe(spark, ROWS[::-1], SCHEMA).repartition(5), 1
    )
    assert (
        len(baseline & collect_assignments(make_dataframe(spark, ROWS, SCHEMA), 2)) < 10
    )


def test_skew_handling_spreads_hot_key_and_duplicates_without_changing_result(
    spark, configure, monkeypatch
):
    def make_skewed_df(num_partitions):
        doc_id = F.when(F.col("id") < 500, F.col("id"))
        text = F.when(F.col("id") % 2 == 0, F.col("id").cast("string"))
        return spark.range(0, 12_000, 1, num_partitions).select(
            doc_id.alias("doc_id"), text.alias("text")
        )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with recording(spark) as event_log:
        assignments = assign_shards(make_skewed_df(16), 40).collect()
    assert sorted(row.slot * 40 + row.shard for row in assignments) == list(
        range(12_000)
    )
    assert not event_log.lopsided_stages(4_000)

    monkeypatch.setattr(sharding, "CROWDED_ROWS", 12_000)
    with recording(spark) as event_log:
        assert set(assign_shards(make_skewed_df(3), 40).collect()) == set(assignments)
    assert event_log.lopsided_stages(4_000)


def test_shards_are_written_in_slot_order(spark, out_dir):
    write_shards(assign_shards(make_dataframe(spark, ROWS[:30], SCHEMA), 3), out_dir)
    files = Path(out_dir).glob("shard=*/*.parquet")
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        list(range(10))
    ] * 3


def test_empty_input_returns_empty_result(spark):
    assert assign_shards(make_dataframe(spark, [], SCHEMA), 4).isEmpty()


def test_job_reports_sizes_and_checksums_without_python_udfs(spark, tmp_path):
    with recording(spark) as event_log:
        actual = collect_by_id(
            document_shards(
                spark, write(tmp_path, documents=[(1, "é"), (2, ""), (3, None)])
            )
        )
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == {
        1: (18, 235179326, "rows"),
        2: (16, 0, "rows"),
        3: (16, 0, "rows"),
    }
    assert not event_log.steps("Python") and not event_log.steps("Arrow")

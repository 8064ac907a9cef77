"""Helpers for comparing job results against reference SQL or another run."""

import json
import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedgauge.jobs import AREAS
from feedgauge.plans.etl import sql as etl_sql
from feedgauge.plans.experiments import sql as experiments_sql
from feedgauge.plans.monitoring import sql as monitoring_sql
from feedgauge.plans.product import sql as product_sql
from feedgauge.sources.tables import INPUT_TABLES
from feedgauge.streaming import sql as streaming_sql

_SQL_MODULES = {
    "etl": etl_sql,
    "monitoring": monitoring_sql,
    "product": product_sql,
    "experiments": experiments_sql,
    "streaming": streaming_sql,
}
REFERENCE_SQL = {
    name: text
    for area, jobs in AREAS.items()
    for name in jobs
    if (text := getattr(_SQL_MODULES[area], name.upper(), None))
}


def run_sql(query, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = table.path(data_dir)
            connection.read_parquet(
                path if os.path.isfile(path) else f"{path}/*.parquet"
            ).create_view(table.name)
        return pa.table(connection.sql(query))


def to_sorted_rows(result):
    """Convert a DataFrame or Arrow table to sorted tuples, with timezone-naive UTC timestamps."""
    table = _to_normalized_arrow(result)
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def to_pandas(result):
    """Convert a DataFrame or Arrow table to pandas, with timestamps in UTC."""
    return _to_normalized_arrow(result).to_pandas()


def read_output_as_pandas(spark, out_dir, name):
    """Read a job's Parquet output table into pandas."""
    return to_pandas(spark.read.parquet(f"{out_dir}/{name}"))


def posted(out_dir, channel):
    """Read the JSON messages in a channel's outbox, as a bot would consume them."""
    files = sorted(Path(out_dir, "outbox", channel).rglob("part-*.json"))
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def assert_results_equal(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and comparing floats to 8 significant digits."""
    actual, expected = _to_normalized_arrow(actual), _to_normalized_arrow(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    mismatches = [
        pair
        for pair in zip(to_sorted_rows(actual), to_sorted_rows(expected))
        if not all(map(_is_close, *pair))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, the first: {mismatches[0]}"


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-12)
    return left == right


def _to_normalized_arrow(result):
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))

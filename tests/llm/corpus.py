"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgauge.llm import tables

SYLLABLES = {
    "en": "th he in er an re on at st nd ing tion ly ble wh sh".split(),
    "de": "sch ung ei ie ch ver ge keit heit au ü ö tz pf ber ach".split(),
    "ru": "ст но то на ен ов ни ра во ко ль пр ой ый ще жи".split(),
    "fi": "aa kk ää ssa lla yö uu ki mä vi tt pu jo ny ii öö".split(),
}
TABLES = (
    tables.DOCUMENTS,
    tables.LABELS,
    tables.BENCHMARK,
    tables.EMBEDDINGS,
    tables.PAGES,
    tables.CONVERSATIONS,
)


def generate_text(seed, num_words, lang="en"):
    """Generate ``num_words`` synthetic words from the syllables of ``lang``."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_dataframe(spark, rows, schema, extra_cols=()):
    """Create a DataFrame from tuples, adding ``extra_cols`` as string columns to test name conflicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .select("*", *[F.lit("extra").alias(name) for name in extra_cols])
    )


def collect_by_id(df, id_col="doc_id"):
    """Collect rows into a dict keyed by ``id_col``, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def write(data_dir, **rows):
    """Write the given tuples to the named corpus tables; all other tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for table in TABLES:
        records = [
            dict(zip(table.schema.names, row)) for row in rows.get(table.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
            table.path(str(data_dir)),
        )
    return str(data_dir)


def reference_components(nodes, edges):
    """Map each node to its connected component by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels

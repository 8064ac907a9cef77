"""Row selection: deduplication by id and size-bounded stratified sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.scratch import Store, keep
from feedgauge.operators.joins import lookup_join

# Per-row overhead added to the text size, so the byte budget also bounds the sample's row count.
_ROW_BYTES = 100


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop rows with a null id and keep the maximum row per id, ordered by the remaining columns.

    Only the ids are shuffled to detect duplicates; full rows are shuffled only for duplicated ids.
    """
    df = df.filter(F.col(id_col).isNotNull())
    duplicate_ids = keep(
        df.groupBy(id_col)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .select(id_col)
    )
    count = duplicate_ids.count()
    if count == 0:
        return df
    unique, duplicates = (
        lookup_join(df, duplicate_ids, [id_col], count, how)
        for how in ("left_anti", "left_semi")
    )
    deduped = (
        duplicates.groupBy(id_col)
        .agg(F.max(F.struct(*df.columns)).alias("row"))
        .select("row.*")
    )
    return keep(deduped).unionByName(unique)


def balanced_sample(texts: DataFrame, sample_bytes: int, store: Store) -> DataFrame:
    """Sample about ``sample_bytes`` of complete ``id, text, lang`` rows, with an equal budget per language.

    Rows are selected by a hash of id and text, so the sample is independent of partitioning. Duplicate
    rows are included once, so no id can exceed the budget. Every language, including null, gets a row.
    """
    hashed = texts.withColumns(
        {
            "stratum": F.xxhash64("lang"),
            "draw": F.xxhash64("id", "text") / 2.0**64 + 0.5,
        }
    )
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    strata = store(
        hashed.groupBy("stratum").agg(
            F.sum(row_bytes).alias("bytes"), F.min("draw").alias("lowest")
        )
    )
    n_strata = strata.count()
    sample_rate = F.greatest(sample_bytes / max(n_strata, 1) / F.col("bytes"), "lowest")
    with_rates = lookup_join(
        hashed,
        strata.select("stratum", sample_rate.alias("rate")),
        ["stratum"],
        n_strata,
    )
    return store(
        with_rates.filter(F.col("draw") <= F.col("rate"))
        .select(*texts.columns)
        .distinct()
    )

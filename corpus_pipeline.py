"""Pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` contains the corpus tables. Every stage except the last returns the ``documents`` columns.

All stages accept nulls in any column, process texts without truncation, drop extra columns, and
return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.decontamination import flag_contaminated
from feedgauge.llm.jaccard import jaccard_join
from feedgauge.llm.jobs import SHARDS, TARGET_MIXTURE, with_mixing_columns
from feedgauge.llm.language_id import fit_language_identifier
from feedgauge.llm.mixing import sample_mixture
from feedgauge.llm.rows import deduplicate_by_id
from feedgauge.llm.scratch import Workspace, keep
from feedgauge.llm.sharding import assign_shards
from feedgauge.llm.tables import BENCHMARK, DOCUMENTS
from feedgauge.operators.joins import broadcast_if_small

COLUMNS = DOCUMENTS.schema.names
# Fraction of the cleaned corpus to sample, by word count. Sampling less than 100% leaves room to reweight the mixture.
MIXTURE_SHARE = 0.8


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the labelled languages, and fill in missing labels.

    Texts that are null or contain no letters are also dropped; if no document is labelled, only those are.
    Duplicate rows are preserved.
    """
    docs = docs.select(*COLUMNS)
    predictions = fit_language_identifier(docs).identify(docs)
    return (
        predictions.filter(~F.col("rejected"))
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 0.8 Jaccard similarity on five-word shingles, and keep the smallest id per cluster.

    Texts without words are never near-duplicates. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs.select(*COLUMNS), "doc_id")
    duplicates = (
        jaccard_join(docs, shingle_words=5, threshold=0.8)
        .documents.filter(~F.col("kept"))
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates, duplicates.count()), "doc_id", "left_anti"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with the same id are kept or dropped together."""
    flagged = flag_contaminated(docs.select(*COLUMNS), BENCHMARK.read(spark, sf_dir))
    return flagged.filter(~F.col("contaminated")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents for one epoch of the target mixture, without repeating any.

    Rows with a null id or no words are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs.select(*COLUMNS), "doc_id")
    sampled_ids = sample_mixture(
        with_mixing_columns(docs), TARGET_MIXTURE, corpus_share=MIXTURE_SHARE
    ).picks.select("doc_id")
    return docs.join(
        broadcast_if_small(sampled_ids, sampled_ids.count()), "doc_id", "left_semi"
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique ``(shard, slot)`` pair to every row, including duplicates."""
    return assign_shards(docs.select(*COLUMNS), SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = DOCUMENTS.read(spark, sf_dir)
    with Workspace() as materialize:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = (keep if stage_number == len(STAGES) else materialize)(
                stage(spark, docs, sf_dir)
            )
    return docs

"""Job entry points that take ``(spark, data_dir)`` and run the corpus operators with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.chat import expand_conversations
from feedgauge.llm.decontamination import flag_contaminated
from feedgauge.llm.embedding_dedup import find_near_duplicate_vectors
from feedgauge.llm.jaccard import jaccard_join
from feedgauge.llm.language_id import fit_language_identifier
from feedgauge.llm.mixing import MixtureLevel, sample_mixture, word_count
from feedgauge.llm.quality import classify_quality, fit_quality_model
from feedgauge.llm.scratch import Workspace, keep
from feedgauge.llm.sharding import assign_shards
from feedgauge.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
)
from feedgauge.llm.token_files import Vocabulary, scan_token_files, write_token_files
from feedgauge.llm.warc import ArchiveLayout, read_warc, write_warc
from feedgauge.operators.joins import broadcast_if_small, salted_join
from feedgauge.sources.storage import join, resolve_warehouse_dir

SHARDS = 40
# Size of a shard record, excluding its text.
RECORD_OVERHEAD_BYTES = 16
# Target mixture. Documents have no domain column, so word count is used as a proxy.
DOMAIN_FROM_WORDS = {"long_form": 2_000, "article": 100, "snippet": 0}
TARGET_MIXTURE = (
    MixtureLevel("domain", {"long_form": 0.3, "article": 0.6, "snippet": 0.1}),
    MixtureLevel("lang", {"en": 3.0}),
    MixtureLevel("source"),
)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language identification training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def with_mixing_columns(docs: DataFrame) -> DataFrame:
    """Return the columns required by :data:`TARGET_MIXTURE`: ``doc_id, lang, source, n_tokens, domain``."""
    with_counts = docs.select(
        "doc_id", "lang", "source", word_count("text").alias("n_tokens")
    )
    domains = [
        F.when(F.col("n_tokens") >= min_words, name)
        for name, min_words in DOMAIN_FROM_WORDS.items()
    ]
    return with_counts.withColumn("domain", F.coalesce(*domains))


def source_mixture(
    spark: SparkSession, data_dir: str, *, max_epochs: float = 3.0, seed: int = 0
) -> DataFrame:
    """Resample the documents to match the target mixture, preserving the total word count.

    Returns one row per sampled document and epoch.
    """
    docs = with_mixing_columns(DOCUMENTS.read(spark, data_dir))
    sampled = sample_mixture(
        docs, TARGET_MIXTURE, max_epochs=max_epochs, seed=seed
    ).picks
    level_cols = [
        F.col("path")[depth].alias(level.column)
        for depth, level in enumerate(TARGET_MIXTURE)
    ]
    return sampled.select("doc_id", *level_cols, "epoch", "n_tokens", "tokens_taken")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text, using models trained without the held-out documents."""
    docs = DOCUMENTS.read(spark, data_dir)
    predictions = fit_language_identifier(docs.filter(~is_held_out())).identify(docs)
    held_out = is_held_out().alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.98
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity."""
    return find_near_duplicate_vectors(
        EMBEDDINGS.read(spark, data_dir), threshold=threshold
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Return the shard, slot, size and checksum of every document.

    Shards are balanced by row count, so ``law`` is ``rows``. Adding a shard would redistribute all
    rows, so ``grown_shard`` is null. Null text counts as zero bytes.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(content).cast("long") + RECORD_OVERHEAD_BYTES
    docs = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        size.alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(docs, shards, seed=seed).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary_file: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the documents to flat token files in ``tokens``, then scan the files to count tokens per document."""
    folder = join(resolve_warehouse_dir(spark, out_dir), "tokens")
    vocabulary = Vocabulary.load(vocabulary_file)
    written = write_token_files(DOCUMENTS.read(spark, data_dir), folder, vocabulary)
    scanned = scan_token_files(spark, folder, vocabulary.format)
    return scanned.join(written, ["path", "ordinal"], "full").select(
        "doc_id", "n_tokens", "terminated"
    )


def document_quality(
    spark: SparkSession, data_dir: str, *, keep_share: float = 0.9, min_count: int = 2
) -> DataFrame:
    """Classify documents by perplexity under a model trained on all those labelled good and not toxic."""
    docs = DOCUMENTS.read(spark, data_dir)
    good = (
        LABELS.read(spark, data_dir)
        .filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
        .select("doc_id")
    )
    training_docs = docs.join(
        broadcast_if_small(good, good.count()), "doc_id", "left_semi"
    )
    return classify_quality(
        docs,
        fit_quality_model(training_docs, min_count=min_count),
        keep_share=keep_share,
    )


def page_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    segment_bytes: int = 8192,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the pages to WARC files in ``archives``, then read them back and return each page's record metadata.

    A revisit record reports the payload size and digest of the response that it ``refers_to``.
    """
    folder = join(resolve_warehouse_dir(spark, out_dir), "archives")
    write_warc(
        PAGES.read(spark, data_dir), folder, ArchiveLayout(segment_bytes=segment_bytes)
    )
    payload = ["payload_bytes", "payload_digest"]
    with Workspace() as store:
        raw_records = read_warc(spark, folder).withColumn(
            "payload_bytes", F.length("payload").cast("long")
        )
        records = store(raw_records.drop("payload", "url", "date"))
        responses = records.filter("record_type = 'response'")
        targets = responses.select(
            F.col("record_id").alias("refers_to"),
            F.col("page_id").alias("original"),
            *payload,
        )
        revisits = salted_join(
            records.filter("record_type = 'revisit'").drop(*payload),
            targets,
            ["refers_to"],
            "left",
        )
        pages = responses.unionByName(revisits, allowMissingColumns=True)
        refers_to = F.col("original").alias("refers_to")
        return keep(
            pages.select(
                "page_id", *payload, "record_type", refers_to, "segments", "status"
            )
        )


def similar_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.85,
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return jaccard_join(
        DOCUMENTS.read(spark, data_dir),
        shingle_words=shingle_words,
        threshold=threshold,
    ).documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    flagged = flag_contaminated(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return flagged.select("doc_id", "contaminated", "n_items", "leaked_chars")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as one training example per assistant turn."""
    return expand_conversations(CONVERSATIONS.read(spark, data_dir))

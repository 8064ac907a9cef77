"""Document quality filtering by perplexity under a language model trained on trusted text.

Perplexity is not comparable across languages, so each language has its own quantile threshold.
See Wenzek et al., "CCNet: extracting high quality monolingual datasets from web crawl
data" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.kneser_ney import NgramModel, log_likelihoods, train
from feedgauge.llm.rows import deduplicate_by_id
from feedgauge.llm.scratch import Workspace, keep
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.quantiles import rank_values, value_at


def fit_quality_model(
    trusted_docs: DataFrame, *, order: int = 3, min_count: int = 1
) -> NgramModel:
    """Train a single word-level ``order``-gram model on the full ``text`` of all trusted documents.

    All n-grams are counted, but those of two or more words get an explicit probability only if they
    occur at least ``min_count`` times. With ``min_count=2``, the model is several times smaller and no
    longer memorizes each training text.

    Duplicate rows are counted each time and other columns are ignored. Null texts and texts with no
    words are skipped; a model trained on no text gives every document a perplexity of 1.
    """
    if order < 1 or min_count < 1:
        raise ValueError("order and min_count must be positive")
    return train(trusted_docs, order, min_count, keep)


def classify_quality(
    docs: DataFrame, model: NgramModel, *, keep_share: float = 0.9
) -> DataFrame:
    """Score each document's full text and return ``doc_id, lang, n_words, perplexity, threshold, kept``.

    ``threshold`` is the exact per-language ``keep_share`` quantile: the lowest perplexity with at least
    that fraction of documents at or below it. It is inclusive, so all ties are kept. A null language
    forms its own group. A text that is null or has no words gets a null perplexity, is excluded from
    the quantile and is not kept.

    Rows with a null id are dropped, and duplicate ids are resolved by taking the maximum text. Other
    columns are ignored, and empty input returns an empty result.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be above 0 and at most 1")
    deduped = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long").alias("doc"), "text", "lang"), "doc"
    )
    perplexity = F.when(
        F.col("n_words") > 0, F.exp(-F.col("log_likelihood") / (F.col("n_words") + 1))
    )
    with Workspace() as store:
        scored = store(
            log_likelihoods(deduped.drop("lang"), model, store).join(
                deduped.drop("text"), "doc"
            )
            # Wrap lang in a struct to make it a null-safe join key.
            .select(
                "doc",
                F.struct("lang").alias("language"),
                "n_words",
                perplexity.alias("perplexity"),
            )
        )
        counts = store(
            scored.groupBy("language", "perplexity").agg(
                F.count("perplexity").alias("n")
            )
        )
        quantile_index = (
            F.ceil(F.col("n_overall") * F.lit(str(keep_share)).cast("decimal(10, 9)"))
            - 1
        )
        ranked = rank_values(counts, "perplexity", ["language"])
        thresholds = store(
            ranked.groupBy("language").agg(
                value_at("perplexity", quantile_index).alias("threshold")
            )
        )
        joined = lookup_join(
            scored, thresholds, ["language"], thresholds.count()
        ).withColumnRenamed("doc", "doc_id")
        is_kept = F.coalesce(
            F.col("perplexity") <= F.col("threshold"), F.lit(False)
        ).alias("kept")
        return keep(
            joined.select(
                "doc_id", "language.lang", "n_words", "perplexity", "threshold", is_kept
            )
        )

"""Sample a corpus to target mixture weights using hierarchical token budgets (e.g. domain, language, source).

Each node's budget is split among its children by weight. A child with too few tokens is capped at
its capacity and the shortfall is redistributed to its siblings, so other branches are affected only
when the whole subtree is exhausted. Each leaf then samples its documents epoch by epoch, with a
separate seeded order for each epoch, until it reaches its budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.rows import deduplicate_by_id
from feedgauge.llm.scratch import Workspace, keep
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.ordering import running_sums

# Running sums are computed in blocks of about this many documents, so no task processes an entire leaf.
DOCUMENTS_PER_BLOCK = 256
_MAX_BLOCKS = 1 << 16


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a column and the weights of its values relative to their siblings.

    Keys of ``weights`` are column values or full-path tuples, with tuples taking precedence.
    Unlisted values get the ``default`` weight. Null is treated as a regular value, keyed by ``None``.
    """

    column: str
    weights: Mapping[str | None | tuple, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        weight = F.lit(float(self.default))
        for key, value in sorted(
            self.weights.items(), key=lambda entry: isinstance(entry[0], tuple)
        ):
            segments = key if isinstance(key, tuple) else (key,)
            suffix = F.array(*[F.lit(segment).cast("string") for segment in segments])
            weight = F.when(
                F.slice(path, -len(segments), len(segments)) == suffix, float(value)
            ).otherwise(weight)
        return weight


class Mixture(NamedTuple):
    """The result of :func:`sample_mixture`.

    ``picks`` has one row per sampled document and epoch: ``doc_id, path, epoch`` (zero-based), ``n_tokens``
    and ``tokens_taken``, which is below ``n_tokens`` only for a document truncated to fit the budget.

    ``budgets`` has one row per leaf: ``path, n_docs, n_tokens`` and ``budget``.
    """

    picks: DataFrame
    budgets: DataFrame


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words as a cheap token estimate. Returns null for null input."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    tokens_col: str = "n_tokens",
) -> Mixture:
    """Sample ``total_tokens`` from ``docs``, defaulting to ``corpus_share`` times the corpus token count.

    Each leaf is capped at ``max_epochs`` epochs. If the target exceeds the total capacity, all available
    tokens are returned. Leaf budgets are rounded down to whole tokens. Zero-weight nodes get no budget.

    Documents with a null id or a null, zero or negative token count are excluded. Rows are deduplicated
    by id, keeping the one with the most tokens. Ties in the random order are broken by id. A document
    that exceeds the remaining budget has ``tokens_taken`` set to that remainder. Other columns are
    ignored, and empty input produces empty results.
    """
    if not levels or min(total_tokens or 0, corpus_share, max_epochs) < 0:
        raise ValueError("expected at least one level, and no negative amounts")
    path = F.array(*[docs[level.column].cast("string") for level in levels])
    rows = docs.select(docs[id_col], docs[tokens_col].cast("long"), path).toDF(
        "doc_id", "n_tokens", "path"
    )
    with Workspace() as store:
        eligible = deduplicate_by_id(store(rows), "doc_id").filter("n_tokens > 0")
        leaves = store(
            eligible.groupBy("path").agg(
                F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
            )
        )
        leaf_count, corpus_tokens = leaves.agg(F.count("*"), F.sum("n_tokens")).first()
        if total_tokens is None:
            total_tokens = round((corpus_tokens or 0) * corpus_share)
        budgets = keep(
            _allocate_token_budgets(leaves, levels, total_tokens, max_epochs)
        )
        leaf_lookup = budgets.withColumnRenamed("n_tokens", "leaf_tokens")
        return Mixture(
            keep(
                _sample_documents(
                    lookup_join(eligible, leaf_lookup, ["path"], leaf_count), seed
                )
            ),
            budgets,
        )


def _allocate_token_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: float,
) -> DataFrame:
    """Add a ``budget`` column to ``leaves``, processing only one row per tree node."""
    weights = [
        level.weight(F.slice("path", 1, depth)) for depth, level in enumerate(levels, 1)
    ]
    eligible_leaves = leaves.filter(F.array_min(F.array(*weights)) > 0)
    shares = None
    for depth, level in enumerate(levels, 1):
        nodes = (
            eligible_leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("n_tokens") * float(max_epochs)).alias("capacity"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": level.weight(F.col("path")),
                }
            )
        )
        if shares is None:
            shares = _allocate_sibling_shares(
                nodes.withColumn("available", F.lit(float(total_tokens)))
            )
        else:
            shares = _allocate_sibling_shares(
                nodes.join(shares.toDF("parent", "available"), "parent")
            )
    # Scale up slightly so that floating-point error does not drop a token when rounding down.
    budget = F.coalesce(F.floor(F.col("share") * (1 + 1e-14)), F.lit(0))
    return leaves.join(shares, "path", "left").select(
        *leaves.columns, budget.alias("budget")
    )


def _allocate_sibling_shares(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``available`` tokens among its children by water-filling, returning ``path, share``.

    All siblings get the same number of tokens per unit of weight, capped at their capacity. With
    siblings sorted by capacity over weight, each prefix gives a candidate rate at which that prefix is
    saturated and the other siblings split the remainder. The final rate is the largest candidate.
    """
    asc_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    prior_capacity = F.coalesce(
        F.sum("capacity").over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    desc_window = Window.partitionBy("parent").orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    candidates = nodes.withColumn(
        "rate",
        (F.col("available") - prior_capacity) / F.sum("weight").over(desc_window),
    )
    rate = F.max("rate").over(Window.partitionBy("parent"))
    return candidates.select(
        "path", F.least("capacity", rate * F.col("weight")).alias("share")
    )


def _sample_documents(docs: DataFrame, seed: int) -> DataFrame:
    """Select all of a leaf's documents for each full epoch, then fill the remaining budget in seeded order."""
    full_epochs = F.expr("budget div leaf_tokens")
    sort_key = F.xxhash64(F.lit(seed).cast("long"), full_epochs, "doc_id")
    block = F.floor(
        (sort_key / 2.0**64 + 0.5)
        * F.least(F.ceil(F.col("n_docs") / DOCUMENTS_PER_BLOCK), F.lit(_MAX_BLOCKS))
    )
    cumulative = running_sums(
        docs, ["path"], F.struct(sort_key, "doc_id"), ["n_tokens"], block
    )

    remaining = F.col("budget") % F.col("leaf_tokens") - (
        F.col("n_tokens_so_far") - F.col("n_tokens")
    )
    epochs = cumulative.select(
        "*", F.explode(F.sequence(F.lit(0), full_epochs)).alias("epoch")
    )
    tokens_taken = F.when(F.col("epoch") < full_epochs, F.col("n_tokens")).otherwise(
        F.least("n_tokens", remaining)
    )
    sampled = epochs.select(
        "doc_id",
        "path",
        F.col("epoch").cast("int"),
        "n_tokens",
        tokens_taken.alias("tokens_taken"),
    )
    return sampled.filter("tokens_taken > 0")

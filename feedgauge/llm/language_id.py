"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of its own, stored as a sorted array of n-gram hashes and an array of
weights. A text gets the language under which its cross-entropy per character is lowest. How far
that lies above what is usual for the language decides whether the text is in a known language at
all, on a scale calibrated with held-out texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.rows import balanced_sample
from feedgauge.llm.scratch import Workspace
from feedgauge.llm.text import (
    END,
    START,
    iter_block_slices,
    normalize_characters,
    hash_ngrams,
    segment_sums,
)

UNDETERMINED = "und"
# The models are broadcast. Fitting fails if together they have more entries, at 12 bytes each.
MAX_MODEL_ENTRIES = 20_000_000

_BLOCK_BYTES = 1 << 20
_CALIBRATION_FOLDS = 5


class CharacterModel(NamedTuple):
    """A language model in which a text's log-probability is the sum of the weights of all its n-grams.

    An n-gram's weight is what it gains over backing off, plus its own back-off weight as a context.
    See Heafield, Koehn and Lavie, "Language model rest costs and space-efficient storage" (2012).
    """

    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def estimate(cls, grams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Smooth the ``counts`` of distinct ``grams``, one per row, down to a uniform choice of character."""
        levels = []
        while grams.shape[1]:
            _, first, suffix, continuations = np.unique_all(hash_ngrams(grams[:, 1:]))
            levels.append(
                (hash_ngrams(grams), hash_ngrams(grams[:, :-1]), counts, suffix)
            )
            grams, counts = grams[first, 1:], continuations

        keys = [np.zeros(1, np.int64)]
        weights = [-np.log([END + 1])]
        probability = np.exp(weights[0])
        for own_keys, context_keys, counts, suffix in reversed(levels):
            once = np.count_nonzero(counts == 1)
            twice = np.count_nonzero(counts == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.75
            contexts, _, context, followers = np.unique_all(context_keys)
            totals = np.bincount(context, counts)
            back_off = discount * followers / totals
            inherited = back_off[context] * probability[suffix]
            probability = (counts - discount) / totals[context] + inherited
            keys += [own_keys, contexts]
            weights += [np.log(probability / inherited), np.log(back_off)]

        merged, place = np.unique(np.concatenate(keys), return_inverse=True)
        return cls(
            merged, np.bincount(place, np.concatenate(weights)).astype(np.float32)
        )

    def weigh(self, keys: np.ndarray) -> np.ndarray:
        """The weight of each n-gram, by binary search; 0 for those never seen."""
        place = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.weights[place], 0).astype(
            np.float64
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """The fitted models. Get one from :func:`fit_language_identifier`.

    The score of a text is the logistic function of ``intercept + slope * excess``, where excess is
    the log of its cross-entropy over the ``usual`` one of its language.
    """

    order: int
    models: dict[str, CharacterModel]
    usual: np.ndarray | None = None
    intercept: float = 0.0
    slope: float = 0.0

    def identify(
        self, docs: DataFrame, *, text_col: str = "text", min_score: float = 0.05
    ) -> DataFrame:
        """``docs`` with these columns added, or replaced where they exist, in one pass without a shuffle:

        - ``lang_pred``: the best language for the whole text, the first by name among equals;
        - ``cross_entropy``: its bits per character;
        - ``score``: from 0 to 1, how likely the text is in that language rather than an unknown one;
        - ``rejected``: whether the score is below ``min_score``.

        A text that is null or has no letter is ``und`` with score 0 and no cross-entropy, and is
        rejected. If nothing was learned, the other texts are ``und`` too, but nothing speaks for rejecting
        them. Repeated rows stay, and an empty table stays empty.
        """
        plain = {language: tuple(model) for language, model in self.models.items()}
        arrays = docs.sparkSession.sparkContext.broadcast(plain)
        settings = replace(self, models={})

        @F.arrow_udf("lang_pred string, score double, cross_entropy double")
        def predict(texts: pa.Array) -> pa.Array:
            models = {
                language: CharacterModel(*model)
                for language, model in arrays.value.items()
            }
            return replace(settings, models=models).predict(texts)

        # Marked as non-deterministic, it is not evaluated a second time for a filter on its result.
        found = docs.withColumn(
            "lang_pred", predict.asNondeterministic()(docs[text_col])
        )
        best = F.col("lang_pred")
        doubtful = (best["score"] < min_score) | best["cross_entropy"].isNull()
        rejected = doubtful if self.models else ~_has_letter(docs[text_col])
        fields = {name: best[name] for name in ("lang_pred", "score", "cross_entropy")}
        return found.withColumns({**fields, "rejected": rejected})

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """``lang_pred, score, cross_entropy`` of each text."""
        entropies = self.cross_entropies(texts)
        # The last column stands for "und". It wins only where no model gives a finite value.
        entropies = np.column_stack(
            [entropies, np.full(len(texts), np.finfo(float).max)]
        )
        best = entropies.argmin(axis=1)
        lowest = entropies.min(axis=1)
        known = best < len(self.models)
        excess = (
            np.zeros(known.sum())
            if self.usual is None
            else np.log(lowest[known] / self.usual[best[known]])
        )
        score = np.zeros(len(texts))
        score[known] = _logistic(self.intercept + self.slope * excess)
        columns = [
            pa.array([*self.models, UNDETERMINED]).take(best),
            pa.array(score),
            pa.array(lowest, mask=~known),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "cross_entropy"]
        )

    def cross_entropies(self, texts: pa.Array) -> np.ndarray:
        """Bits per character of each text (rows) under each model (columns); infinite without a letter."""
        entropies = np.full((len(texts), len(self.models)), np.inf)
        for block in iter_block_slices(texts, _BLOCK_BYTES):
            letters, _ = normalize_characters(texts[block])
            # The first window holds START only. It predicts nothing, but brings in the back-off of the first context.
            windows = letters.padded(self.order, 1).windows(self.order)
            grams, codes = windows.distinct()
            suffixes = [
                np.unique(hash_ngrams(grams[:, cut:]), return_inverse=True)
                for cut in range(self.order)
            ]
            has_letter = (
                segment_sums(
                    _letter_mask(grams[:, -1])[codes], windows.counts, np.int64
                )
                > 0
            )
            for column, model in enumerate(self.models.values()):
                weights = sum(model.weigh(keys)[place] for keys, place in suffixes)
                mean = segment_sums(weights[codes], windows.counts, np.float64) / (
                    windows.counts - 1
                )
                bits = -(mean + model.weigh(np.zeros(1, np.int64))) / np.log(2)
                entropies[block, column] = np.where(
                    has_letter, np.maximum(bits, 1e-6), np.inf
                )
        return entropies


def fit_language_identifier(
    docs: DataFrame,
    *,
    order: int = 4,
    sample_bytes: int = 16_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Learn character ``order``-gram models from labelled texts, without case, digits or punctuation.

    It learns from a sample of whole texts worth about ``sample_bytes``, shared equally among the
    languages; the id only draws that sample. Rows without a language or a letter teach nothing.
    Models of four fifths of the sample are scored on the rest to calibrate the score, which is 0.5
    throughout if that leaves no text.
    """
    if order < 1 or sample_bytes < 1:
        raise ValueError("order and sample_bytes must be positive")
    rows = docs.select(
        docs[id_col].alias("id"),
        docs[text_col].alias("text"),
        docs[lang_col].alias("lang"),
    )
    held_out = F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0
    with Workspace() as store:
        labelled = rows.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
        sample = balanced_sample(labelled, sample_bytes, store).withColumn(
            "held_out", held_out
        )
        models = store(_estimate_models(sample, order))
        entries = models.agg(F.sum(F.size("keys"))).first()[0] or 0
        if entries > 2 * MAX_MODEL_ENTRIES:
            raise ValueError(
                f"models of {entries // 2} entries are too large to broadcast; lower sample_bytes"
            )
        fitted = {True: {}, False: {}}
        for model in models.toArrow().sort_by("lang").to_pandas().itertuples():
            fitted[model.final][model.lang] = CharacterModel(model.keys, model.weights)
        calibrated = _calibrate(
            LanguageIdentifier(order, fitted[False]),
            sample.where("held_out"),
            list(fitted[True]),
        )
    return LanguageIdentifier(order, fitted[True], *calibrated)


def _estimate_models(sample: DataFrame, order: int) -> DataFrame:
    """Per language, the ``final`` model of the whole sample and one without the held-out texts."""
    symbols = [f"c{place}" for place in range(order)]

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["lang", "held_out"], use_threads=False)
                .aggregate([("text", "list")])
            )
            for lang, held_out, texts in zip(
                groups["lang"], groups["held_out"], groups["text_list"]
            ):
                for block in iter_block_slices(texts.values, _BLOCK_BYTES):
                    grams, codes = (
                        normalize_characters(texts.values[block])[0]
                        .padded(order - 1, 1)
                        .windows(order)
                        .distinct()
                    )
                    counts = np.bincount(codes)
                    columns = [
                        pa.repeat(lang, len(counts)),
                        *grams.T,
                        counts,
                        counts * (not held_out.as_py()),
                    ]
                    yield pa.record_batch(
                        columns, ["lang", *symbols, "in_all", "in_fit"]
                    )

    def estimate(counts: pa.Table) -> pa.Table:
        grams = np.column_stack([counts[name].to_numpy() for name in symbols])
        versions = {
            True: counts["in_all"].to_numpy(),
            False: counts["in_fit"].to_numpy(),
        }
        models = {
            final: CharacterModel.estimate(grams[n > 0], n[n > 0])
            for final, n in versions.items()
            if n.any()
        }
        keys, weights = zip(*models.values())
        lang = pa.repeat(counts["lang"][0], len(models))
        return pa.table(
            {"lang": lang, "final": list(models), "keys": keys, "weights": weights}
        )

    schema = ", ".join(
        ["lang string", *[f"{name} long" for name in (*symbols, "in_all", "in_fit")]]
    )
    return (
        sample.mapInArrow(count_grams, schema)
        .groupBy("lang", *symbols)
        .agg(F.sum("in_all").alias("in_all"), F.sum("in_fit").alias("in_fit"))
        .groupBy("lang")
        .applyInArrow(
            estimate,
            "lang string, final boolean, keys array<long>, weights array<float>",
        )
    )


def _calibrate(
    trial: LanguageIdentifier, held_out: DataFrame, languages: list[str]
) -> tuple[np.ndarray | None, float, float]:
    """The usual cross-entropy of each of ``languages``, and the intercept and slope of the score.

    A held-out text under its own model shows what a known language looks like. An unknown one looks
    like the same text under the best other model, or like the text backwards, whichever fits better.
    """
    names = np.array(list(trial.models), object)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_own = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == names
            entropies = trial.cross_entropies(batch["text"])
            foreign = np.where(
                is_own, trial.cross_entropies(batch["backwards"]), entropies
            )
            rival = pa.array(names[foreign.argmin(axis=1)], pa.string())
            columns = {
                "lang": batch["lang"],
                "own": entropies[is_own],
                "rival": rival,
                "foreign": foreign.min(axis=1),
            }
            yield pa.record_batch(columns).filter(np.isfinite(columns["own"]))

    texts = held_out.where(F.col("lang").isin(list(names))).withColumn(
        "backwards", F.reverse("text")
    )
    # One short row per held-out text of the bounded sample.
    found = (
        texts.mapInArrow(
            measure, "lang string, own double, rival string, foreign double"
        )
        .toArrow()
        .to_pandas()
    )
    if found.empty:
        return None, 0.0, 0.0
    usual = (
        found.groupby("lang")
        .own.median()
        .reindex(languages, fill_value=found.own.median())
    )
    known = np.log(found.own / found.lang.map(usual))
    unknown = np.log(found.foreign / found.rival.map(usual))
    return usual.to_numpy(), *_platt_scaling(np.sort(known), np.sort(unknown))


def _platt_scaling(known: np.ndarray, unknown: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton's method, with Platt's softened targets."""
    features = np.column_stack(
        [np.ones(len(known) + len(unknown)), np.concatenate([known, unknown])]
    )
    targets = np.repeat(
        [(len(known) + 1) / (len(known) + 2), 1 / (len(unknown) + 2)],
        [len(known), len(unknown)],
    )
    ridge, coefficients = 1e-3, np.zeros(2)
    for _ in range(50):
        fitted = _logistic(features @ coefficients)
        curvature = (features.T * fitted * (1 - fitted)) @ features + ridge * np.eye(2)
        coefficients += np.linalg.solve(
            curvature, features.T @ (targets - fitted) - ridge * coefficients
        )
    intercept, slope = coefficients.tolist()
    return (intercept, slope) if slope < 0 else (0.0, 0.0)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _has_letter(text: Column) -> Column:
    return text.isNotNull() & text.rlike(r"\p{L}")


def _letter_mask(symbols: np.ndarray) -> np.ndarray:
    distinct, place = np.unique(symbols, return_inverse=True)
    return np.array(
        [point < START and chr(point).isalpha() for point in distinct.tolist()], bool
    )[place]

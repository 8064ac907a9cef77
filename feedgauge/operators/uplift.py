"""Estimate per-user treatment effects (uplift) from a randomised experiment.

``training_df`` has one row per user with an ``arm``. It is read several times and should be materialized.
The results are column expressions that can score any set of users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.counters import weighted_mean
from feedgauge.operators.arms import CONTROL, TEST, when_arm
from feedgauge.operators.regression import fit_linear


def fit_r_learner(
    training_df: DataFrame, features: Sequence[Column], outcome: Column
) -> tuple[Column, Column]:
    """Return the untreated outcome and the treatment effect predicted from ``features``.

    This is the R-learner of Nie and Wager (Biometrika 2021). One regression predicts the outcome
    ignoring the arm; a second models its residuals from the arm and features.
    """
    treated = (F.col("arm") == TEST).cast("double")
    (propensity,) = training_df.agg(F.zeroifnull(F.avg(treated))).first()
    expected_outcome = fit_linear(training_df, features, outcome, F.lit(1.0), penalty=1)

    treatment_residual = treated - propensity
    pseudo_outcome = F.try_divide(outcome - expected_outcome, treatment_residual)
    weight = treatment_residual**2
    informative_df = training_df.filter(treatment_residual != 0)
    raw_uplift = fit_linear(informative_df, features, pseudo_outcome, weight, penalty=1)
    uplift = _shrink_to_mean(
        informative_df, raw_uplift, pseudo_outcome, weight, len(features)
    )
    return expected_outcome - propensity * uplift, uplift


def _shrink_to_mean(
    training_df: DataFrame,
    prediction: Column,
    label: Column,
    weight: Column,
    num_features: int,
) -> Column:
    """Shrink ``prediction`` towards its mean by the fraction of its variance expected from noise alone."""
    prediction_col = F.col("fit")
    weight_col = F.col("mass")
    mean = weighted_mean(prediction_col, weight_col)
    explained_sum_sq = (
        F.sum(weight_col * prediction_col**2) - F.sum(weight_col) * mean**2
    )
    noise_sum_sq = num_features * F.try_divide(
        F.sum("error"), F.count("*") - num_features - 1
    )
    signal_share = F.when(
        (noise_sum_sq >= 0) & (explained_sum_sq > noise_sum_sq),
        1 - noise_sum_sq / explained_sum_sq,
    )
    scored_df = training_df.select(
        prediction.alias("fit"),
        weight.alias("mass"),
        (weight * (label - prediction) ** 2).alias("error"),
    )
    mean_prediction, shrinkage_factor = scored_df.agg(
        F.zeroifnull(mean), F.zeroifnull(signal_share)
    ).first()
    return mean_prediction + shrinkage_factor * (prediction - mean_prediction)


def individual_effect_share(
    training_df: DataFrame, residual: Column, noise: Column
) -> Column:
    """Estimate the share of a treated user's ``residual`` that is due to their individual treatment effect.

    ``noise`` must be proportional to the residual's sampling variance; its scale is estimated from
    the control arm. Excess variance in the test arm is attributed to treatment effect heterogeneity.
    """
    (mean_noise,) = training_df.agg(F.zeroifnull(F.avg(noise))).first()
    # Low-variance users get more weight, but weights are bounded so that no single user dominates.
    weight = when_arm(TEST, (noise + mean_noise) ** -2)
    scale = F.avg(when_arm(CONTROL, residual**2 / noise))
    excess_variance = weighted_mean(residual**2, weight) - scale * weighted_mean(
        noise, weight
    )
    noise_scale, effect_variance = training_df.agg(
        F.zeroifnull(scale), F.greatest(excess_variance, F.lit(0.0))
    ).first()
    return F.zeroifnull(
        F.try_divide(F.lit(effect_variance), effect_variance + noise_scale * noise)
    )

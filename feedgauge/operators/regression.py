"""Linear and logistic regression with Spark ML, returned as plain column expressions.

``training_df`` is read several times and should be materialized. Features must not be null. The
``penalty`` does not scale with the training data, so its effect decreases as the total ``weight`` grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.counters import weighted_mean

# Partial sums are merged in task completion order, so digits beyond this precision are nondeterministic.
_DECIMALS = 8


def fit_linear(
    training_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    penalty: float,
) -> Column:
    """Fit a weighted ridge regression on standardised features and return its prediction (0 for empty input).

    When the total weight equals ``penalty``, the coefficients of uncorrelated features are halved.
    """
    variance = weighted_mean(label**2, weight) - weighted_mean(label, weight) ** 2
    total_weight, label_stddev = training_df.agg(
        F.sum(weight), F.sqrt(F.abs(variance))
    ).first()
    if not total_weight:
        return F.lit(0.0)
    # Spark's least squares solver divides regParam by the label's standard deviation.
    return _linear_predictor(
        training_df,
        features,
        label,
        weight,
        "gaussian",
        penalty / total_weight * label_stddev,
    )


def fit_logistic(
    training_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    penalty: float,
) -> Column:
    """Fit a weighted ridge logistic regression and return P(``label`` is true), or 0.5 for empty input."""
    (total_weight,) = training_df.agg(F.sum(weight)).first()
    if not total_weight:
        return F.lit(0.5)
    # Spark initialises heavily weighted rows with probabilities near 0 or 1, which can make the fit
    # diverge. Normalising the weights to sum to 1 starts them near 0.5 regardless of the user count.
    log_odds = _linear_predictor(
        training_df,
        features,
        label,
        weight / total_weight,
        "binomial",
        penalty / total_weight,
    )
    return 1 / (1 + F.exp(-log_odds))


def _linear_predictor(
    training_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    family: str,
    reg_param: float,
) -> Column:
    feature_cols = [feature.cast("double") for feature in features]
    assembled_df = training_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
        weight.alias("weight"),
    )
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=reg_param
    ).fit(assembled_df)
    terms = [
        feature * round(float(coef), _DECIMALS)
        for feature, coef in zip(feature_cols, model.coefficients)
    ]
    return sum(terms, F.lit(round(model.intercept, _DECIMALS)))

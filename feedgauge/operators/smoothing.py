"""CTR smoothing: shrink the CTR of users with few views towards a prior, and fit that prior."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.counters import global_ctr, smoothed_ctr
from feedgauge.functions.generators import explode_rows
from feedgauge.operators.arms import CONTROL

# Smoothing strengths used in the ranking study, as pseudo-counts of views.
CONTROL_ALPHA = 100
TEST_ALPHA = 5

PRIOR_CTR_LIMITS = (0.001, 0.999)
ALPHA_LIMITS = (1.0, 1000.0)


def arm_ctr(members_df: DataFrame, arm: str) -> Column:
    """Return one arm's global CTR as a scalar subquery. ``members_df`` should be materialized."""
    return members_df.where(F.col("arm") == arm).agg(global_ctr()).scalar()


def with_smoothed_ctr(
    members_df: DataFrame, control_alpha: int, test_alpha: int
) -> DataFrame:
    """Add the control arm's ``global_ctr``, each arm's ``alpha`` and the resulting ``smoothed_ctr``.

    Unequal alphas alone can create a difference between the arms; pass equal values for a fair test.
    """
    alpha = F.when(F.col("arm") == CONTROL, control_alpha).otherwise(test_alpha)
    with_prior_df = members_df.withColumns(
        {"global_ctr": arm_ctr(members_df, CONTROL), "alpha": alpha}
    )
    return with_prior_df.withColumn(
        "smoothed_ctr", smoothed_ctr(F.col("global_ctr"), F.col("alpha"))
    )


def fit_priors(viewers_df: DataFrame) -> DataFrame:
    """Fit ``prior_ctr`` and ``alpha`` per ``exp_group`` by maximising the beta-binomial ``log_likelihood``.

    The likelihood depends only on three histograms: liked, skipped and total views per user.
    Spark builds the histograms and the optimiser runs on them.
    A histogram over n actions has at most sqrt(2n) + 1 entries, regardless of the user count.
    """
    # The UDF references nothing in this module, so it can run on workers that cannot import the library.
    ctr_limits = PRIOR_CTR_LIMITS
    alpha_limits = ALPHA_LIMITS

    def fit_group_prior(key: tuple[int], pdf: pd.DataFrame) -> pd.DataFrame:
        histograms = {
            kind: group[["size", "users"]].to_numpy().T
            for kind, group in pdf.groupby("kind")
        }
        log_gamma = np.frompyfunc(math.lgamma, 1, 1)

        def sum_log_rising_factorials(kind: str, base: float) -> float:
            sizes, user_counts = histograms[kind]
            return (
                log_gamma(sizes + base).astype(float) - math.lgamma(base)
            ) @ user_counts

        def log_likelihood(ctr: float, alpha: float) -> float:
            outcome_terms = sum_log_rising_factorials(
                "liked", alpha * ctr
            ) + sum_log_rising_factorials("skipped", alpha * (1 - ctr))
            return outcome_terms - sum_log_rising_factorials("all", alpha)

        def find_maximum(
            objective, low: float, high: float, num_points: int
        ) -> tuple[float, float]:
            """Return ``(max, argmax)`` using a grid search refined by golden-section search."""
            grid = np.geomspace(low, high, num_points)
            best_value, index = max(
                (objective(point), index) for index, point in enumerate(grid)
            )
            low = grid[max(index - 1, 0)]
            middle = grid[index]
            high = grid[min(index + 1, num_points - 1)]
            while high - low > 1e-6 * high:
                far_bound = high if high - middle > middle - low else low
                probe = middle + 0.382 * (far_bound - middle)
                if (value := objective(probe)) > best_value:
                    best_value, middle, probe = value, probe, middle
                low, high = (low, probe) if probe > middle else (probe, high)
            return best_value, middle

        def fit_ctr(alpha: float) -> tuple[float, float]:
            # The log-likelihood is concave in the CTR, so a two-point grid is enough to bracket its maximum.
            return find_maximum(
                lambda ctr: log_likelihood(ctr, alpha), *ctr_limits, num_points=2
            )

        _, alpha = find_maximum(
            lambda alpha: fit_ctr(alpha)[0], *alpha_limits, num_points=16
        )
        max_log_likelihood, ctr = fit_ctr(alpha)
        return pd.DataFrame(
            [(*key, histograms["all"][1].sum(), ctr, alpha, max_log_likelihood)]
        )

    views = F.col("views")
    liked = F.least("likes", views)
    view_counts = explode_rows(
        ["kind", "size"], [("liked", liked), ("skipped", views - liked), ("all", views)]
    )
    return (
        viewers_df.select("exp_group", view_counts)
        .groupBy("exp_group", "kind", "size")
        .agg(F.count("*").alias("users"))
        .groupBy("exp_group")
        .applyInPandas(
            fit_group_prior,
            "exp_group int, users long, prior_ctr double, alpha double, log_likelihood double",
        )
    )

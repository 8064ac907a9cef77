"""Simple, unoptimized NumPy and pandas reference implementations of the statistics the jobs compute."""

import math

import numpy as np
import pandas as pd

from feedgauge.sources.tables import FEED


def read_actions(data_dir, table=FEED):
    """Read an action table with lossless nullable ids and add each row's UTC ``event_date``."""
    actions = pd.read_parquet(table.path(data_dir), dtype_backend="numpy_nullable")
    return actions.assign(event_date=actions.time.dt.date)


def aggregate_user_metrics(feed, group_cols=("exp_group",)):
    """Compute likes, views and CTR, grouped by ``group_cols`` and user."""
    action = feed.action.fillna("")
    flags = feed.assign(likes=action == "like", views=action == "view")
    users = (
        flags.groupby([*group_cols, "user_id"])[["likes", "views"]]
        .sum()
        .astype("int64")
        .reset_index()
    )
    return users.assign(ctr=users.likes / users.views.where(users.views > 0))


def members_by_group(data_dir, period):
    """Return :func:`aggregate_user_metrics` over ``period`` as one DataFrame per experiment group."""
    feed = read_actions(data_dir)
    users = aggregate_user_metrics(
        feed[feed.event_date.between(period.first, period.last)]
    )
    return {group: df.set_index("user_id") for group, df in users.groupby("exp_group")}


def viewers_by_group(data_dir, period):
    """Return :func:`members_by_group`, excluding users whose CTR is undefined."""
    return {
        group: df.dropna()
        for group, df in members_by_group(data_dir, period).items()
        if df.views.any()
    }


def student_p(t, dof):
    """Compute the two-sided p-value of ``t`` by integrating Student's t density with a trigonometric substitution."""

    def integrate_tail(start_angle):
        angles = np.linspace(start_angle, math.pi / 2, 200_001)
        return np.trapezoid(np.cos(angles) ** (dof - 1), angles)

    return integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0)


def welch_from_moments(moments1, moments2):
    """Return Welch's t-statistic, degrees of freedom and p-value from two (size, mean, variance) tuples."""
    (n1, mean1, var1), (n2, mean2, var2) = moments1, moments2
    squared_se = var1 / n1 + var2 / n2
    t = (mean1 - mean2) / math.sqrt(squared_se)
    dof = squared_se**2 / ((var1 / n1) ** 2 / (n1 - 1) + (var2 / n2) ** 2 / (n2 - 1))
    return t, dof, student_p(t, dof)


def welch(sample1, sample2):
    """Run Welch's t-test on two samples using :func:`welch_from_moments`."""
    return welch_from_moments(
        *[
            (len(values), np.mean(values), np.var(values, ddof=1))
            for values in (sample1, sample2)
        ]
    )


def mann_whitney_u(sample1, sample2):
    """Compute Mann-Whitney U: the number of pairs where the ``sample1`` value is greater, counting ties as half."""
    return sum(
        (np.sign(value - np.asarray(sample2)) + 1).sum() / 2 for value in sample1
    )


def roc_auc(scores, labels):
    """Compute ROC AUC: the probability that a positive example scores higher than a negative one."""
    return mann_whitney_u(scores[labels], scores[~labels]) / (
        labels.sum() * (~labels).sum()
    )


def poisson_weights(users, num_replicates, seed):
    """Draw a Poisson(1) bootstrap weight for every replicate and user."""
    return np.random.default_rng(seed).poisson(1, (num_replicates, len(users)))

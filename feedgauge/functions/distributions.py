"""Tail probabilities of the normal, Student's t and chi-square distributions.

Spark SQL has no special functions, but it ships Apache Commons Math and can call it through
``java_method``. This computes p-values inside the JVM, with low relative error far into the tail.
Null inputs return null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _call_special_function(
    class_name: str, method: str, *args: Column | float
) -> Column:
    double_args = [F.lit(arg).cast("double") for arg in args]
    result = F.java_method(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *double_args,
    )
    return F.when(
        F.array_size(F.array_compact(F.array(*double_args))) == len(double_args),
        result.cast("double"),
    )


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t distribution with ``dof`` degrees of freedom."""
    t_squared = t * t
    # For large dof and small t, dof / (dof + t^2) is so close to 1 that it loses precision, so use the complement.
    central_p = 1 - _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), 0.5, dof / 2
    )
    tail_p = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, 0.5
    )
    return F.when(t_squared < 4, central_p).otherwise(tail_p)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square ``statistic``, or null if ``dof`` is not positive."""
    return F.when(
        dof > 0,
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2),
    )

"""Tail probabilities for p-values, and the log-gamma function for likelihoods.

The p-value functions call the Commons Math library that ships with Spark. Spark treats such calls
as non-deterministic, so select a p-value as a column before using it inside an aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log, try_reflect, when

# A p-value at or below this threshold is statistically significant.
SIGNIFICANCE_LEVEL = 0.05

_STIRLING_SHIFT = 6


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    result = try_reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method_name),
        *[arg.cast("double") for arg in args],
    )
    return result.cast("double")


def student_t_two_sided_p_value(t: Column, df: Column) -> Column:
    """Return P(|T| >= |t|) for Student's t-distribution with ``df`` degrees of freedom."""
    t_squared, half = t * t, lit(0.5)
    # For small t and very large samples, df / (df + t^2) rounds to 1, so use the complement.
    p_small_t = 1 - _call_special_function(
        "Beta", "regularizedBeta", t_squared / (df + t_squared), half, df / 2
    )
    p_large_t = _call_special_function(
        "Beta", "regularizedBeta", df / (df + t_squared), df / 2, half
    )
    return when(t_squared < 1, p_small_t).when(t_squared >= 1, p_large_t)


def normal_two_sided_p_value(z: Column) -> Column:
    """Return P(|Z| >= |z|) for the standard normal distribution."""
    return when(
        z.isNotNull(), _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))
    )


def chi_square_p_value(statistic: Column, df: int) -> Column:
    """Return P(X >= statistic) for the chi-square distribution with ``df`` degrees of freedom."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", lit(df / 2), statistic / 2
    )


def log_gamma(x: Column) -> Column:
    """Approximate ln Gamma(x) for x > 0 to about 1e-9, using Stirling's series on a shifted x."""
    z = x + _STIRLING_SHIFT
    correction = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    stirling = (z - 0.5) * log(z) - z + math.log(2 * math.pi) / 2 + correction
    return stirling - log(math.prod(x + offset for offset in range(_STIRLING_SHIFT)))

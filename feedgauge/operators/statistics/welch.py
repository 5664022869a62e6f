"""Welch's two-sided t-test for unequal variances (Welch, 1947)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from feedgauge.functions.distributions import student_t_two_sided_p_value

ROLES = {"control": False, "treatment": True}

_ROUNDING_TOLERANCE = 1e-14


def is_constant(min_value: Column, max_value: Column) -> Column:
    """Return whether the minimum and maximum are equal within rounding tolerance.

    Floating-point error can leave a variance merged across tasks slightly above zero for
    constant data, which would produce a spurious, highly significant test result.
    """
    return max_value - min_value <= _ROUNDING_TOLERANCE * F.abs(max_value)


def welch_from_moments(moments_df: DataFrame) -> DataFrame:
    """Add ``difference``, ``std_error``, ``t``, ``df`` and ``p_value`` from both arms' moments.

    ``difference`` is treatment minus control, whereas ``t`` uses control minus treatment. The
    test result is null if either arm has fewer than two values or both have zero variance.
    """
    sample_sizes = [col(f"n_{role}") for role in ROLES]
    arm_squared_ses = [try_divide(f"var_{role}", f"n_{role}") for role in ROLES]
    squared_se = when(
        (least(*sample_sizes) >= 2) & (sum(arm_squared_ses) > 0), sum(arm_squared_ses)
    )
    dof_denominator = sum(
        try_divide(se_sq * se_sq, n - 1)
        for se_sq, n in zip(arm_squared_ses, sample_sizes)
    )
    mean_control = col("mean_control")
    mean_treatment = col("mean_treatment")
    return moments_df.withColumns(
        {
            "difference": mean_treatment - mean_control,
            "std_error": sqrt(squared_se),
            "t": (mean_control - mean_treatment) / sqrt(squared_se),
            "df": try_divide(squared_se * squared_se, dof_denominator),
        }
    ).withColumn("p_value", student_t_two_sided_p_value(col("t"), col("df")))


def welch_test(samples_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run Welch's t-test for each ``by`` group, using a single aggregation over the samples."""
    moment_exprs = []
    for role, treated in ROLES.items():
        value = when(col("treated") == treated, col("value"))
        variance = when(is_constant(F.min(value), F.max(value)), 0.0).otherwise(
            var_samp(value)
        )
        moment_exprs += [
            count(value).alias(f"n_{role}"),
            avg(value).alias(f"mean_{role}"),
            variance.alias(f"var_{role}"),
        ]
    return welch_from_moments(samples_df.groupBy(*by).agg(*moment_exprs))


def compute_partial_aggregates(samples_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize the samples per ``by`` group and arm for ``welch_from_partial_aggregates``."""
    return samples_df.groupBy(*by, "treated").agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        F.var_pop("value").alias("spread"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )


def welch_from_partial_aggregates(
    partials_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Merge the partial aggregates and run Welch's t-test for each ``by`` group."""
    moment_exprs = []
    for role, treated in ROLES.items():
        n, mean, var_pop, min_value, max_value = (
            when(col("treated") == treated, col(col_name))
            for col_name in ("n", "mean", "spread", "least", "greatest")
        )
        sample_size = coalesce(F.sum(n), lit(0))
        pooled_mean = try_divide(F.sum(n * mean), sample_size)
        sum_of_squares = (
            F.sum(n * (var_pop + mean * mean)) - sample_size * pooled_mean * pooled_mean
        )
        variance = when(is_constant(F.min(min_value), F.max(max_value)), 0.0)
        moment_exprs += [
            sample_size.alias(f"n_{role}"),
            pooled_mean.alias(f"mean_{role}"),
            variance.otherwise(try_divide(sum_of_squares, sample_size - 1)).alias(
                f"var_{role}"
            ),
        ]
    return welch_from_moments(partials_df.groupBy(*by).agg(*moment_exprs))

"""The two-sided rank-sum test (Mann and Whitney, 1947), without ranking individual rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.distributions import normal_two_sided_p_value
from feedgauge.operators.common.ordering import value_block
from feedgauge.operators.statistics.welch import ROLES

_SUMMARY_COLUMNS = ("n_control", "n_treatment", "u", "ties", "distinct_values")


def _merge_range_summaries(
    summaries_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge the summaries of disjoint value ranges.

    Each control sample adds the number of treatment samples in lower ranges to ``u``.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_treatment_below = coalesce(
        F.sum("n_treatment").over(preceding_window).cast("double"), lit(0.0)
    )
    return (
        summaries_df.withColumn("u", col("u") + col("n_control") * n_treatment_below)
        .groupBy(*group_cols)
        .agg(*measures.sum_columns(*_SUMMARY_COLUMNS))
    )


def _z_score() -> Column:
    """Return the absolute z-score of the U statistic, with tie and continuity corrections."""
    n_control = col("n_control").cast("double")
    n_treatment = col("n_treatment").cast("double")
    n_pairs = n_control * n_treatment
    n_total = n_control + n_treatment
    variance = (
        n_pairs / 12 * (n_total + 1 - try_divide("ties", n_total * (n_total - 1)))
    )
    abs_deviation = greatest(F.abs(col("u") - n_pairs / 2) - 0.5, lit(0.0))
    is_defined = (least(n_control, n_treatment) >= 2) & (col("distinct_values") > 1)
    return when(is_defined, try_divide(abs_deviation, sqrt(variance)))


def mann_whitney_test(
    samples_df: DataFrame, by: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Return both sample sizes, the control arm's ``u`` and ``p_value`` per ``by`` group.

    Each tied pair contributes 0.5 to ``u``. Samples are pre-aggregated by distinct value, so
    heavy ties reduce the work instead of causing skew. The counts are then merged within each
    block, and the blocks within each group. The p-value uses the normal approximation and is null
    if either arm has fewer than two values or all values are equal.
    ``copies`` names a frequency weight column: the number of samples each row represents.
    """
    weight = when(col("value").isNotNull(), col(copies) if copies else lit(1))
    tie_count = (col("n_control") + col("n_treatment")).cast("double")
    value_summaries_df = (
        samples_df.groupBy(*by, "value")
        .agg(
            *[
                measures.total(weight, col("treated") == treated).alias(f"n_{role}")
                for role, treated in ROLES.items()
            ]
        )
        .withColumns(
            {
                "block": value_block(col("value")),
                "u": col("n_control") * (col("n_treatment") / 2),
                "ties": tie_count**3 - tie_count,
                "distinct_values": (tie_count > 0).cast("long"),
            }
        )
    )
    group_summaries_df = _merge_range_summaries(
        _merge_range_summaries(value_summaries_df, [*by, "block"], "value"), by, "block"
    )
    return group_summaries_df.withColumn("z", _z_score()).select(
        *by,
        "n_control",
        "n_treatment",
        "u",
        normal_two_sided_p_value(col("z")).alias("p_value"),
    )

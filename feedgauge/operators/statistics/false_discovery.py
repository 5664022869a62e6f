"""False discovery rate correction for multiple testing (Benjamini and Hochberg, 1995)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from feedgauge.operators.common.ordering import (
    cumulative_counts,
    value_block,
    with_running_aggregate,
)
from feedgauge.session import materialize


def with_q_value(tests_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``q_value``, the p-value adjusted across all non-null p-values in its ``by`` group."""
    tests_df = materialize(tests_df)
    p_value = col("p_value")
    key_cols = [*by, "p_value"]
    ranked_df = cumulative_counts(
        tests_df.groupBy(key_cols).count(), "p_value", "count", by
    )
    scaled_df = ranked_df.select(
        *key_cols, (p_value * col("overall") / col("running")).alias("scaled")
    )
    adjusted_df = with_running_aggregate(
        scaled_df,
        F.min,
        least,
        "scaled",
        by=by,
        block=value_block(-p_value),
        order=-p_value,
    )
    q_values_df = adjusted_df.select(*key_cols, col("running").alias("q_value"))
    return tests_df.join(q_values_df, key_cols, "left").select(
        *tests_df.columns, "q_value"
    )

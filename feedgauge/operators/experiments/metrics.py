"""CTR transformations for hypothesis testing: smoothing, bucketing and linearization.

Smoothed and linearized values are each computed as a single division of whole numbers, so
mathematically equal values produce identical doubles and tie correctly in rank tests.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, try_divide

from feedgauge.functions import measures
from feedgauge.functions.hashing import hash_bucket
from feedgauge.operators.experiments.comparisons import Comparisons
from feedgauge.operators.experiments.units import filter_by_arms

# Smoothing weight of the arm's pooled CTR (in views), and the number of user hash buckets.
SMOOTHING_WEIGHT = 5
NUM_BUCKETS = 50


def _aggregate_pooled_totals(units_df: DataFrame, *group_cols: str) -> DataFrame:
    return units_df.groupBy(*group_cols).agg(
        F.sum("likes").cast("double").alias("all_likes"),
        F.sum("views").cast("double").alias("all_views"),
    )


def with_smoothed_ctr(
    units_df: DataFrame, arms: Collection[int], alpha: float = SMOOTHING_WEIGHT
) -> DataFrame:
    """Filter units to ``arms`` and add ``arm_ctr`` and ``smoothed_ctr``.

    Smoothed CTR is (likes + alpha * arm_ctr) / (views + alpha), which shrinks each unit toward
    its own arm's CTR. This reduces variance but preserves the difference between arms, so tests
    on ``smoothed_ctr`` overstate significance.
    """
    units_df = filter_by_arms(units_df, arms)
    arm_totals_df = broadcast(_aggregate_pooled_totals(units_df, "exp_group"))
    total_likes = col("all_likes")
    total_views = col("all_views")
    smoothed_ctr = try_divide(
        col("likes") * total_views + alpha * total_likes,
        (col("views") + alpha) * total_views,
    )
    return units_df.join(arm_totals_df, "exp_group").select(
        *units_df.columns,
        try_divide(total_likes, total_views).alias("arm_ctr"),
        smoothed_ctr.alias("smoothed_ctr"),
    )


def aggregate_by_bucket(
    units_df: DataFrame, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Aggregate users, likes, views and pooled ``bucket_ctr`` per arm and stable hash bucket."""
    return (
        units_df.groupBy(
            "exp_group", hash_bucket("user_id", num_buckets).alias("bucket")
        )
        .agg(count("*").alias("users"), *measures.sum_columns("likes", "views"))
        .select("*", measures.ctr("bucket_ctr"))
    )


def with_linearized_likes(units_df: DataFrame, comparisons: Comparisons) -> DataFrame:
    """Add ``control_ctr`` and ``linearized_likes``, defined as likes - control_ctr * views.

    ``units_df`` must come from ``comparisons``. The linearized metric moves in the same direction
    as pooled CTR but is a per-user mean, so a t-test applies (Budylin et al., 2018).
    """
    control_totals_df = (
        _aggregate_pooled_totals(units_df, *comparisons.keys, "treated")
        .filter(~col("treated"))
        .drop("treated")
    )
    total_likes = col("all_likes")
    total_views = col("all_views")
    numerator = col("likes") * total_views - total_likes * col("views")
    return comparisons.attach(units_df, control_totals_df).select(
        *units_df.columns,
        try_divide(total_likes, total_views).alias("control_ctr"),
        try_divide(numerator, total_views).alias("linearized_likes"),
    )

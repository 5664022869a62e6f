"""Standard statistical tests for a batch of comparisons, such as the whole experiment registry."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    covar_samp,
    explode,
    greatest,
    lead,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.distributions import (
    SIGNIFICANCE_LEVEL,
    normal_two_sided_p_value,
)
from feedgauge.functions.periods import filter_by_period
from feedgauge.functions.times import event_date
from feedgauge.operators.experiments.comparisons import Comparisons, is_in_date_range
from feedgauge.operators.experiments.metrics import with_linearized_likes
from feedgauge.operators.statistics.rank_sum import mann_whitney_test
from feedgauge.operators.statistics.welch import (
    ROLES,
    is_constant,
    compute_partial_aggregates,
    welch_from_partial_aggregates,
    welch_test,
)
from feedgauge.session import materialize

T_TEST_COLUMNS = ("n_control", "n_treatment", "difference", "t", "p_value")


def build_scorecard(feed_df: DataFrame, comparisons: Comparisons) -> DataFrame:
    """Run Welch's t-test on views, likes, CTR and linearized likes."""
    group_cols = [*comparisons.keys, "metric"]
    units_df = with_linearized_likes(
        materialize(comparisons.units(feed_df)), comparisons
    )
    samples_df = comparisons.samples(
        units_df, ["views", "likes", "ctr", "linearized_likes"]
    )
    return welch_test(samples_df, group_cols).select(*group_cols, *T_TEST_COLUMNS)


def run_rank_sum_tests(feed_df: DataFrame, comparisons: Comparisons) -> DataFrame:
    """Run the Mann-Whitney rank-sum test on views, likes and CTR."""
    samples_df = comparisons.samples(
        comparisons.units(feed_df), ["views", "likes", "ctr"]
    )
    return mann_whitney_test(samples_df, [*comparisons.keys, "metric"])


def compute_pooled_ctr_intervals(
    feed_df: DataFrame,
    comparisons: Comparisons,
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compute treatment minus control pooled CTR, with its confidence interval and p-value.

    Pooled CTR is total likes over total views. The standard error uses the delta method with
    users as the units (Deng, Knoblich and Lu, 2018). For large arms this agrees with the
    bootstrap and needs only one aggregation.
    """
    likes = col("likes").cast("double")
    views = col("views").cast("double")
    pooled_ctr = try_divide(F.sum(likes), F.sum(views))
    residual_variance = (
        var_samp(likes)
        - 2 * pooled_ctr * covar_samp(likes, views)
        + pooled_ctr**2 * var_samp(views)
    )
    # If all users have the same CTR, the three terms cancel only up to floating-point error.
    has_constant_ctr = is_constant(F.min("ctr"), greatest(F.max("ctr"), pooled_ctr)) & (
        count("*") > 1
    )
    variance = try_divide(count("*") * residual_variance, F.sum(views) ** 2)
    arm_stats_df = (
        comparisons.units(feed_df)
        .groupBy(*comparisons.keys, "treated")
        .agg(
            pooled_ctr.alias("rate"),
            when(has_constant_ctr, 0.0).otherwise(variance).alias("variance"),
        )
    )

    has_valid_variance = (count("variance") == len(ROLES)) & (F.sum("variance") > 0)
    ctr_exprs = [
        F.max(when(col("treated") == is_treated, col("rate"))).alias(f"ctr_{role}")
        for role, is_treated in ROLES.items()
    ]
    difference = col("ctr_treatment") - col("ctr_control")
    std_error = col("std_error")
    margin = NormalDist().inv_cdf(1 - significance / 2) * std_error
    return (
        comparisons.padded(arm_stats_df)
        .groupBy(*comparisons.keys)
        .agg(
            *ctr_exprs,
            when(has_valid_variance, sqrt(F.sum("variance"))).alias("std_error"),
        )
        .withColumns(
            {
                "difference": difference,
                "ci_low": difference - margin,
                "ci_high": difference + margin,
                "p_value": normal_two_sided_p_value(difference / std_error),
            }
        )
    )


def compute_minimum_detectable_effects(
    feed_df: DataFrame,
    comparisons: Comparisons,
    significance: float = SIGNIFICANCE_LEVEL,
    power: float = 0.8,
) -> DataFrame:
    """Compute the t-test's minimum detectable effect (MDE) per metric at the given ``power``.

    A non-significant result does not rule out effects below the MDE. ``detectable_pct`` is the
    MDE as a percentage of the control mean. Both use the normal approximation.
    """
    group_cols = [*comparisons.keys, "metric"]
    samples_df = comparisons.samples(
        comparisons.units(feed_df), ["views", "likes", "ctr"]
    )
    z_multiplier = NormalDist().inv_cdf(1 - significance / 2) + NormalDist().inv_cdf(
        power
    )
    mde = z_multiplier * col("std_error")
    return welch_test(samples_df, group_cols).select(
        *group_cols,
        "mean_control",
        "difference",
        mde.alias("detectable_difference"),
        try_divide(100 * mde, "mean_control").alias("detectable_pct"),
    )


def run_cumulative_daily_tests(
    feed_df: DataFrame, comparisons: Comparisons
) -> DataFrame:
    """Run Welch's t-test on cumulative CTR as of the end of each day with events.

    A user's cumulative CTR is valid from one active day until their next. Users are aggregated
    per validity interval and only those partial aggregates are exploded by day, so the cost
    scales with active user-days rather than users times days. No sequential testing correction
    is applied.
    """
    keys = comparisons.keys
    user_window = Window.partitionBy(*keys, "treated", "user_id").orderBy("event_date")
    cumulative_ctr_df = (
        comparisons.events(feed_df)
        .groupBy(*keys, "treated", "user_id", event_date())
        .agg(measures.likes(), measures.views())
        .select(
            *keys,
            "treated",
            col("event_date").alias("since"),
            lead("event_date").over(user_window).alias("until"),
            try_divide(
                F.sum("likes").over(user_window), F.sum("views").over(user_window)
            ).alias("value"),
        )
    )
    as_of_date = col("event_date")
    valid_until = col("until")
    partial_aggs_df = (
        compute_partial_aggregates(cumulative_ctr_df, [*keys, "since", "until"])
        .withColumn("days", collect_set("since").over(Window.partitionBy(*keys)))
        .withColumn("event_date", explode("days"))
        .filter(
            (col("since") <= as_of_date)
            & (valid_until.isNull() | (as_of_date < valid_until))
        )
    )
    group_cols = [*keys, "event_date"]
    return welch_from_partial_aggregates(partial_aggs_df, group_cols).select(
        *group_cols, *T_TEST_COLUMNS
    )


def run_messenger_guardrail_test(
    feed_df: DataFrame, messages_df: DataFrame, comparisons: Comparisons
) -> DataFrame:
    """Run Welch's t-test on messages sent per feed user during the comparison period."""
    keys = comparisons.keys
    unit_keys = [*keys, "treated", "user_id"]
    units_df = (
        comparisons.events(feed_df)
        .select(*unit_keys, "start_date", "end_date")
        .distinct()
    )
    daily_messages_df = (
        filter_by_period(messages_df, comparisons.span)
        .groupBy(col("user_id").alias("sender"), event_date())
        .agg(measures.messages())
    )
    join_condition = (col("user_id") == col("sender")) & is_in_date_range(
        col("event_date")
    )
    samples_df = (
        units_df.join(daily_messages_df, join_condition, "left")
        .groupBy(unit_keys)
        .agg(measures.total("messages").alias("value"))
    )
    return welch_test(comparisons.padded(samples_df), keys).select(
        *keys,
        "n_control",
        "n_treatment",
        "mean_control",
        "mean_treatment",
        "t",
        "p_value",
    )

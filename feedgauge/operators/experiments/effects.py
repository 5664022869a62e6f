"""Treatment effect analysis: per-segment tests, CUPED adjustment and user CTR transitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    regr_slope,
    try_divide,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.operators.common.reshape import (
    FEED_DIMENSIONS,
    SEGMENT_COLUMNS,
    unpivot_dimensions,
    union_with_label,
)
from feedgauge.operators.experiments.comparisons import (
    PAIR_KEYS,
    ArmPair,
    Comparisons,
    get_distinct_arms,
    get_pair_columns,
)
from feedgauge.operators.experiments.methods import PRE, TEST
from feedgauge.operators.experiments.scorecards import T_TEST_COLUMNS
from feedgauge.operators.experiments.units import aggregate_engagement, filter_by_arms
from feedgauge.operators.statistics.false_discovery import with_q_value
from feedgauge.operators.statistics.welch import is_constant, welch_test
from feedgauge.session import materialize

CTR_BANDS = 10


def compute_segment_effects(
    feed_df: DataFrame,
    period: Period,
    pair: ArmPair,
    dimensions: Sequence[str] = FEED_DIMENSIONS,
) -> DataFrame:
    """Run Welch's t-test on CTR per segment, with false discovery rate correction."""
    is_treated = col("exp_group") == pair.treatment
    events_df = filter_by_arms(filter_by_period(feed_df, period), pair).withColumn(
        "treated", is_treated
    )
    engagement_df = aggregate_engagement(events_df, "treated", "user_id", *dimensions)
    samples_df = (
        unpivot_dimensions(
            engagement_df, ["treated", "user_id", "likes", "views"], dimensions
        )
        .groupBy(*SEGMENT_COLUMNS, "treated", "user_id")
        .agg(try_divide(F.sum("likes"), F.sum("views")).alias("value"))
    )
    tests_df = welch_test(samples_df, SEGMENT_COLUMNS).select(
        *get_pair_columns(pair), *SEGMENT_COLUMNS, *T_TEST_COLUMNS
    )
    return with_q_value(tests_df, by=PAIR_KEYS)


def aggregate_pre_and_test_metrics(
    feed_df: DataFrame, pre_period: Period, test_period: Period, arms: Collection[int]
) -> DataFrame:
    """Aggregate ``pre_`` and ``test_`` likes, views and CTR per unit in a single shuffle."""
    period_dfs = {
        PRE: filter_by_period(feed_df, pre_period),
        TEST: filter_by_period(feed_df, test_period),
    }
    events_df = union_with_label("period", period_dfs)
    agg_exprs = []
    for label in period_dfs:
        likes = count_if((col("period") == label) & measures.is_like())
        views = count_if((col("period") == label) & measures.is_view())
        agg_exprs += [
            likes.alias(f"{label}_likes"),
            views.alias(f"{label}_views"),
            try_divide(likes, views).alias(f"{label}_ctr"),
        ]
    return (
        filter_by_arms(events_df, arms).groupBy("exp_group", "user_id").agg(*agg_exprs)
    )


def run_cuped_tests(
    feed_df: DataFrame,
    pre_period: Period,
    test_period: Period,
    pairs: Sequence[ArmPair],
) -> DataFrame:
    """Run Welch's t-test on CUPED-adjusted per-user CTR (Deng et al., 2013).

    ``theta`` is the regression slope of test-period CTR on pre-period CTR across both arms.
    Users without a pre-period CTR are included unadjusted.
    """
    comparisons = Comparisons.of_pairs(feed_df.sparkSession, pairs, test_period)
    pre_ctr = col("pre_ctr")
    test_ctr = col("test_ctr")
    ctr_df = aggregate_pre_and_test_metrics(
        feed_df, pre_period, test_period, get_distinct_arms(pairs)
    )
    ctr_df = materialize(
        ctr_df.filter(test_ctr.isNotNull()).select(
            "exp_group", "user_id", pre_ctr, test_ctr
        )
    )
    units_df = comparisons.padded(comparisons.assign(ctr_df))
    slope = when(
        ~is_constant(F.min(pre_ctr), F.max(pre_ctr)), regr_slope(test_ctr, pre_ctr)
    )
    cuped_params_df = units_df.groupBy(*PAIR_KEYS).agg(
        coalesce(slope, lit(0.0)).alias("theta"), avg(pre_ctr).alias("centre")
    )
    adjustment = coalesce(col("theta") * (pre_ctr - col("centre")), lit(0.0))
    samples_df = comparisons.attach(units_df, materialize(cuped_params_df)).withColumn(
        "value", test_ctr - adjustment
    )
    return welch_test(samples_df, [*PAIR_KEYS, "theta"]).select(
        *PAIR_KEYS, "n_control", "n_treatment", "theta", "difference", "t", "p_value"
    )


def compute_ctr_transitions(
    feed_df: DataFrame, pre_period: Period, test_period: Period, arms: Collection[int]
) -> DataFrame:
    """Count users per arm by pre-period and test-period CTR band, using ten equal-width bands."""

    def get_ctr_band(label: str) -> Column:
        band_index = floor(
            try_divide(CTR_BANDS * col(f"{label}_likes"), f"{label}_views")
        )
        return least(band_index, lit(CTR_BANDS - 1)).cast("int").alias(f"{label}_band")

    pre_band_window = Window.partitionBy("exp_group", "pre_band")
    return (
        aggregate_pre_and_test_metrics(feed_df, pre_period, test_period, arms)
        .filter((col("pre_views") > 0) & (col("test_views") > 0))
        .groupBy("exp_group", get_ctr_band(PRE), get_ctr_band(TEST))
        .agg(count("*").alias("users"))
        .withColumn("share", col("users") / F.sum("users").over(pre_band_window))
    )

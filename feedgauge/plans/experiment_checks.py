"""Queries for registry-wide experiment scorecards, effect analysis and validity checks."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators.experiments import effects, network, scorecards, validity
from feedgauge.operators.experiments.comparisons import PAIR_KEYS, Comparisons
from feedgauge.plans.settings import (
    MAIN_PAIR,
    PAIRED_ARMS,
    PAIRS,
    PRE_PERIOD,
    TEST_PERIOD,
)
from feedgauge.sources.inputs import Inputs


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on four metrics for every registered experiment."""
    inputs = Inputs(spark, data_dir)
    return scorecards.build_scorecard(
        inputs.feed, Comparisons.registered(inputs.experiments)
    )


def experiment_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test on three metrics for every registered experiment."""
    inputs = Inputs(spark, data_dir)
    return scorecards.run_rank_sum_tests(
        inputs.feed, Comparisons.registered(inputs.experiments)
    )


def experiment_pooled_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered experiment's pooled CTR difference and 95% confidence interval."""
    inputs = Inputs(spark, data_dir)
    return scorecards.compute_pooled_ctr_intervals(
        inputs.feed, Comparisons.registered(inputs.experiments)
    )


def experiment_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum detectable effect (MDE) per registered experiment and metric."""
    inputs = Inputs(spark, data_dir)
    return scorecards.compute_minimum_detectable_effects(
        inputs.feed, Comparisons.registered(inputs.experiments)
    )


def experiment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the cumulative CTR effect as of each day of every registered experiment."""
    inputs = Inputs(spark, data_dir)
    return scorecards.run_cumulative_daily_tests(
        inputs.feed, Comparisons.registered(inputs.experiments)
    )


def messenger_guardrail_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test messages sent per user as a guardrail metric for every registered experiment."""
    inputs = Inputs(spark, data_dir)
    return scorecards.run_messenger_guardrail_test(
        *inputs.logs(), Comparisons.registered(inputs.experiments)
    )


def experiment_segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect by OS, gender, age and source, with Benjamini-Hochberg correction."""
    feed_df = Inputs(spark, data_dir).feed
    return effects.compute_segment_effects(feed_df, TEST_PERIOD, MAIN_PAIR).drop(
        *PAIR_KEYS
    )


def pre_period_adjusted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run CUPED-adjusted CTR tests with each user's pre-period CTR as the covariate."""
    feed_df = Inputs(spark, data_dir).feed
    return effects.run_cuped_tests(feed_df, PRE_PERIOD, TEST_PERIOD, PAIRS)


def ctr_shift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user transition matrix between pre-period and test-period CTR bands."""
    return effects.compute_ctr_transitions(
        Inputs(spark, data_dir).feed, PRE_PERIOD, TEST_PERIOD, PAIRED_ARMS
    )


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for sample ratio mismatch against an equal five-arm split, per week and segment."""
    return validity.check_sample_ratio_mismatch(Inputs(spark, data_dir).feed)


def arm_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users assigned to more than one arm."""
    return validity.arm_switchers(Inputs(spark, data_dir).feed)


def outlier_user_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an exclusion list of users with abnormally high view counts."""
    return validity.find_outlier_users(Inputs(spark, data_dir).feed)


def message_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of users who have messaged each other."""
    return network.find_connected_components(Inputs(spark, data_dir).messages)


def treatment_spillover_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each control user's hop count from the nearest treated user in the message graph."""
    return network.compute_spillover_hops(
        *Inputs(spark, data_dir).logs(), TEST_PERIOD, MAIN_PAIR
    )

"""Queries for the ranking experiment: unit tables, A/A split checks and significance tests."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs import experiments as jobs
from feedgauge.operators.experiments import (
    bootstrap,
    methods,
    metrics,
    subsampling,
    units,
)
from feedgauge.operators.experiments.comparisons import Comparisons
from feedgauge.operators.statistics.histograms import compute_histogram
from feedgauge.operators.statistics.rank_sum import mann_whitney_test
from feedgauge.operators.statistics.welch import welch_test
from feedgauge.plans.settings import (
    MAIN_PAIR,
    PAIRED_ARMS,
    PAIRS,
    PERIODS,
    PRE_PERIOD,
    SEED,
    TEST_PERIOD,
    AA_TEST_PAIR,
)
from feedgauge.session import materialize
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Warehouse

_WELCH_COLUMNS = ("n_control", "n_treatment", "t", "df", "p_value")


def _load_test_period_units(
    spark: SparkSession, data_dir: str, arms: tuple[int, ...] | None
) -> DataFrame:
    return units.build_unit_table(Inputs(spark, data_dir).feed, TEST_PERIOD, arms)


def aa_split_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the A/A split check and return the false positive rate for two untreated arms."""
    inputs = Inputs(spark, data_dir)
    return jobs.run_split_check(
        inputs, Warehouse.scratch(spark), PRE_PERIOD, AA_TEST_PAIR, SEED
    )


def method_power_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each method's false positive rate and power.

    The simulation uses 1,000 random splits of two untreated arms.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return jobs.run_power_check(inputs, warehouse, PRE_PERIOD, AA_TEST_PAIR, SEED)


def ab_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full A/B test analysis and return its seven test results."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return jobs.run_ab_test(inputs, warehouse, PRE_PERIOD, TEST_PERIOD, MAIN_PAIR, SEED)


def linearized_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linearized likes analysis for both arm pairs and return its four test results."""
    inputs = Inputs(spark, data_dir)
    return jobs.run_linearized_test(
        inputs, Warehouse.scratch(spark), TEST_PERIOD, PAIRS
    )


def period_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct feed users in the pre-period and the test period."""
    return units.count_users_by_period(Inputs(spark, data_dir).feed, PERIODS)


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes, views and click-through rate (CTR) per arm and user."""
    return _load_test_period_units(spark, data_dir, units.ARMS)


def arm_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per arm in the test period."""
    return units.aggregate_by_arm(user_ctr(spark, data_dir)).select(
        "exp_group", "users"
    )


def arm_global_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled CTR (total likes / total views) per arm."""
    return units.aggregate_by_arm(user_ctr(spark, data_dir)).select(
        "exp_group", "pooled_ctr"
    )


def arm_mean_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean per-user CTR for control and treatment in the pre-period and test period."""
    period_units_df = units.build_units_by_period(
        Inputs(spark, data_dir).feed, PERIODS, MAIN_PAIR
    )
    group_keys = ["period", "exp_group"]
    return units.aggregate_by_arm(period_units_df, group_keys).select(
        *group_keys, "mean_ctr"
    )


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user count, mean CTR and pooled CTR per arm and period."""
    return units.arm_summary(Inputs(spark, data_dir).feed, PERIODS)


def top_units_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by views in each arm."""
    return units.get_top_units_by_views(_load_test_period_units(spark, data_dir, None))


def ctr_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate CTR deciles per arm."""
    return units.compute_ctr_deciles(user_ctr(spark, data_dir))


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on raw per-user CTR."""
    samples_df = methods.build_pair_samples(
        _load_test_period_units(spark, data_dir, MAIN_PAIR), MAIN_PAIR, "ctr"
    )
    return welch_test(samples_df).select(*_WELCH_COLUMNS)


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test on raw per-user CTR."""
    samples_df = methods.build_pair_samples(
        _load_test_period_units(spark, data_dir, MAIN_PAIR), MAIN_PAIR, "ctr"
    )
    return mann_whitney_test(samples_df, ["metric"])


def aa_pre_period_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the experiment's arms for the week before launch, as an A/A check."""
    pre_units_df = units.build_unit_table(
        Inputs(spark, data_dir).feed, PRE_PERIOD, MAIN_PAIR
    )
    return welch_test(
        methods.build_pair_samples(pre_units_df, MAIN_PAIR, "ctr")
    ).select(*_WELCH_COLUMNS)


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each user's CTR by shrinking it toward their arm's pooled CTR."""
    units_df = _load_test_period_units(spark, data_dir, MAIN_PAIR)
    return metrics.with_smoothed_ctr(units_df, MAIN_PAIR).drop("ctr")


def smoothed_ctr_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on smoothed CTR."""
    samples_df = methods.build_pair_samples(
        smoothed_ctr(spark, data_dir), MAIN_PAIR, "smoothed_ctr"
    )
    return methods.run_welch_and_mann_whitney(materialize(samples_df)).drop("effect")


def bucket_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled CTR for each of the 50 user buckets in each arm."""
    return metrics.aggregate_by_bucket(
        _load_test_period_units(spark, data_dir, MAIN_PAIR)
    )


def bucket_ctr_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on bucket-level CTR."""
    samples_df = methods.build_pair_samples(
        bucket_ctr(spark, data_dir), MAIN_PAIR, "bucket_ctr"
    )
    return methods.run_welch_and_mann_whitney(materialize(samples_df)).drop("effect")


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linearized likes per user: likes - control arm's pooled CTR * views."""
    comparisons = Comparisons.of_pairs(spark, PAIRS, TEST_PERIOD)
    paired_units_df = comparisons.assign(
        _load_test_period_units(spark, data_dir, PAIRED_ARMS)
    )
    return metrics.with_linearized_likes(paired_units_df, comparisons).select(
        "exp_group",
        "user_id",
        "control_group",
        "likes",
        "views",
        "control_ctr",
        "linearized_likes",
    )


def linearized_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on linearized likes and raw CTR for both pairs, without writing tables."""
    comparisons = Comparisons.of_pairs(spark, PAIRS, TEST_PERIOD)
    paired_units_df = materialize(comparisons.units(Inputs(spark, data_dir).feed))
    return methods.linearized_tests(
        metrics.with_linearized_likes(paired_units_df, comparisons), comparisons
    )


def poisson_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 2,000 Poisson bootstrap replicates of pooled CTR for both arms."""
    return bootstrap.bootstrap_ctr(
        _load_test_period_units(spark, data_dir, MAIN_PAIR), SEED
    )


def bootstrap_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bootstrapped difference in pooled CTR for both arm pairs."""
    replicates_df = bootstrap.bootstrap_ctr(
        _load_test_period_units(spark, data_dir, PAIRED_ARMS), SEED
    )
    return bootstrap.summarize_differences(
        bootstrap.compute_replicate_differences(replicates_df, PAIRS), PAIRS
    )


def aa_resampled_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10,000 A/A tests on subsamples of two untreated arms."""
    pre_units_df = units.build_unit_table(
        Inputs(spark, data_dir).feed, PRE_PERIOD, AA_TEST_PAIR
    )
    return subsampling.run_subsample_tests(pre_units_df, AA_TEST_PAIR, SEED).tests


def aa_false_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of subsampled A/A tests that are statistically significant."""
    return subsampling.compute_false_positive_rate(
        aa_resampled_pvalues(spark, data_dir)
    )


def ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control and treatment CTR histograms with shared, automatically chosen bins."""
    samples_df = methods.build_pair_samples(
        _load_test_period_units(spark, data_dir, MAIN_PAIR), MAIN_PAIR, "ctr"
    )
    histogram_df = compute_histogram(samples_df, by=["metric"], series=["exp_group"])
    return histogram_df.drop("metric").withColumnRenamed("count", "users")


def smoothed_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of smoothed CTR per arm, using each arm's own value range."""
    samples_df = methods.build_pair_samples(
        smoothed_ctr(spark, data_dir), MAIN_PAIR, "smoothed_ctr"
    )
    histogram_df = compute_histogram(
        samples_df, by=["exp_group"], bins=jobs.FIXED_BINS, keep_empty=True
    )
    return histogram_df.withColumnRenamed("count", "users")


def metric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control and treatment histograms of bucket-level CTR with 30 shared bins."""
    samples_df = methods.build_pair_samples(
        bucket_ctr(spark, data_dir), MAIN_PAIR, "bucket_ctr"
    )
    return compute_histogram(
        samples_df, by=["metric"], series=["exp_group"], bins=jobs.FIXED_BINS
    )


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the results of all test methods with a rollout recommendation."""
    period_units_df = units.build_units_by_period(
        Inputs(spark, data_dir).feed, PERIODS, MAIN_PAIR
    )
    return methods.summarize_methods(materialize(period_units_df), MAIN_PAIR, SEED)

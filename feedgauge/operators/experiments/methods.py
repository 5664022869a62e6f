"""Run all CTR test methods on one experiment and combine them into a rollout decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    least,
    lit,
    try_divide,
    when,
)

from feedgauge.functions.distributions import SIGNIFICANCE_LEVEL
from feedgauge.functions.periods import ALL_TIME
from feedgauge.operators.common.reshape import (
    unpivot_metrics,
    union_by_name,
    union_with_label,
)
from feedgauge.operators.experiments.bootstrap import (
    bootstrap_ctr,
    compute_replicate_differences,
)
from feedgauge.operators.experiments.comparisons import (
    PAIR_KEYS,
    ArmPair,
    Comparisons,
    get_pair_columns,
)
from feedgauge.operators.experiments.metrics import (
    aggregate_by_bucket,
    with_linearized_likes,
    with_smoothed_ctr,
)
from feedgauge.operators.experiments.units import filter_by_arms
from feedgauge.operators.statistics.rank_sum import mann_whitney_test
from feedgauge.operators.statistics.welch import welch_test
from feedgauge.session import materialize, create_parameter_df

# Period labels used in the unit table, and the metric name for pre-period CTR.
PRE, TEST = "pre", "test"
PRE_CTR = "pre_ctr"


def build_pair_samples(df: DataFrame, pair: ArmPair, *metrics: str) -> DataFrame:
    """Unpivot the ``metrics`` columns into test samples to be grouped by ``metric``.

    ``df`` must also contain ``exp_group``. A null padding row is added so that metrics without
    data are still reported.
    """
    padding_df = create_parameter_df(df.sparkSession, [(None,)], "exp_group INT")
    unpivoted_df = unpivot_metrics(
        union_by_name(filter_by_arms(df, pair), padding_df), ["exp_group"], metrics
    )
    return unpivoted_df.withColumn("treated", col("exp_group") == pair.treatment)


def in_period(units_df: DataFrame, label: str) -> DataFrame:
    """Filter the output of ``build_units_by_period`` to one period and drop ``period``."""
    return units_df.filter(col("period") == label).drop("period")


def build_ctr_samples(units_df: DataFrame, pair: ArmPair) -> DataFrame:
    """Build samples of pre-period CTR and of raw, smoothed and bucketed test-period CTR.

    ``units_df`` must contain the ``PRE`` and ``TEST`` periods and is scanned several times.
    """
    pre_units_df = in_period(units_df, PRE)
    test_units_df = in_period(units_df, TEST)
    return union_by_name(
        build_pair_samples(
            pre_units_df.withColumnRenamed("ctr", PRE_CTR), pair, PRE_CTR
        ),
        build_pair_samples(
            with_smoothed_ctr(test_units_df, pair), pair, "ctr", "smoothed_ctr"
        ),
        build_pair_samples(aggregate_by_bucket(test_units_df), pair, "bucket_ctr"),
    )


def run_welch_and_mann_whitney(samples_df: DataFrame) -> DataFrame:
    """Return a ``welch`` and a ``mann_whitney`` row for each metric from ``build_pair_samples``.

    For Welch, ``statistic`` is t and ``effect`` is the difference in means. For Mann-Whitney,
    ``statistic`` is U and ``effect`` is the treatment's probability of superiority minus 0.5.
    Only the t-test is run on ``PRE_CTR``.
    """
    rank_effect = 0.5 - try_divide(
        "u", col("n_control").cast("double") * col("n_treatment")
    )
    welch_df = welch_test(samples_df, ["metric"]).withColumnsRenamed(
        {"t": "statistic", "difference": "effect"}
    )
    mann_whitney_df = mann_whitney_test(
        samples_df.filter(col("metric") != PRE_CTR), ["metric"]
    ).withColumns(
        {"statistic": when(col("p_value").isNotNull(), col("u")), "effect": rank_effect}
    )
    return union_with_label(
        "test", {"welch": welch_df, "mann_whitney": mann_whitney_df}
    ).select(
        "metric", "test", "n_control", "n_treatment", "statistic", "p_value", "effect"
    )


def linearized_tests(units_df: DataFrame, comparisons: Comparisons) -> DataFrame:
    """Run Welch's t-test on raw CTR and on linearized likes from ``with_linearized_likes``."""
    group_cols = [*comparisons.keys, "metric"]
    tests_df = welch_test(
        comparisons.samples(units_df, ["ctr", "linearized_likes"]), group_cols
    )
    control_ctr_df = units_df.groupBy(*comparisons.keys).agg(
        F.max("control_ctr").alias("control_ctr")
    )
    return comparisons.attach(tests_df, control_ctr_df).select(
        *group_cols, "control_ctr", "n_control", "n_treatment", "t", "df", "p_value"
    )


def _run_bootstrap_test(units_df: DataFrame, pair: ArmPair, seed: int) -> DataFrame:
    """Run a two-sided bootstrap test on pooled CTR.

    The p-value is twice the share of replicate differences in the smaller tail, split at zero.
    """
    difference = col("difference")
    valid_count = count("difference")
    tail_count = least(count_if(difference <= 0), count_if(difference >= 0))
    p_value = when(
        valid_count > 0, least(2 * (tail_count + 1) / (valid_count + 1), lit(1.0))
    )
    arm_sizes = [
        units_df.agg(count_if(col("exp_group") == arm)).scalar() for arm in pair
    ]
    return (
        compute_replicate_differences(bootstrap_ctr(units_df, seed), [pair])
        .agg(F.max("observed_diff").alias("effect"), p_value.alias("p_value"))
        .withColumns(
            {
                "metric": lit("pooled_ctr"),
                "test": lit("bootstrap"),
                "n_control": arm_sizes[0],
                "n_treatment": arm_sizes[1],
            }
        )
        .withColumn(
            "p_value", when(least("n_control", "n_treatment") >= 2, col("p_value"))
        )
    )


def _rollout_decision(significance: float) -> Column:
    """Build the rollout decision expression over all of an experiment's test results.

    Only ``evidence`` rows can establish an effect, and a Bonferroni correction keeps multiple
    testing from inflating false positives. Rank tests reflect the typical user and the other
    tests reflect the mean; they can disagree when some users gain and others lose.
    """
    pair_window = Window.partitionBy(*PAIR_KEYS)
    is_evidence = (col("role") == "evidence") & col("p_value").isNotNull()
    num_tests = count_if(is_evidence).over(pair_window)

    def any_significant(condition: Column) -> Column:
        min_p_value = F.min(when(is_evidence & condition, col("p_value")))
        return min_p_value.over(pair_window) * num_tests <= significance

    is_rank_test = col("test") == "mann_whitney"
    is_up = col("direction") == "up"
    is_down = col("direction") == "down"
    has_pre_period_bias = bool_or((col("role") == "check") & col("significant")).over(
        pair_window
    )
    return (
        when(num_tests == 0, "do not roll out: too little data to test")
        .when(
            has_pre_period_bias,
            "do not roll out: the arms already differed before the experiment",
        )
        .when(
            any_significant(is_up) & any_significant(is_down),
            "do not roll out: the methods disagree on the direction",
        )
        .when(
            any_significant(is_down & ~is_rank_test),
            "do not roll out: click-through fell",
        )
        .when(any_significant(is_up & ~is_rank_test), "roll out: click-through rose")
        .when(
            any_significant(is_rank_test),
            "do not roll out: the typical user moved but the average did not",
        )
        .otherwise("do not roll out: no effect was found")
    )


def summarize_methods(
    units_df: DataFrame,
    pair: ArmPair,
    seed: int,
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Return each method's effect, direction and significance, plus the overall conclusion.

    ``units_df`` has the same requirements as in ``build_ctr_samples``. ``role`` determines how a
    row affects the decision: the pre-period test is a ``check``, smoothed CTR tests are
    ``advisory`` because they overstate significance, and all other tests are ``evidence``.
    """
    test_units_df = filter_by_arms(in_period(units_df, TEST), pair)
    comparison = Comparisons.of_pairs(units_df.sparkSession, [pair], ALL_TIME)
    linearized_df = with_linearized_likes(comparison.assign(test_units_df), comparison)
    samples_df = union_by_name(
        build_ctr_samples(units_df, pair),
        build_pair_samples(linearized_df, pair, "linearized_likes"),
    )
    results_df = union_by_name(
        run_welch_and_mann_whitney(materialize(samples_df)),
        _run_bootstrap_test(test_units_df, pair, seed),
    )

    metric, effect = col("metric"), col("effect")
    role = when(metric == PRE_CTR, "check").when(metric == "smoothed_ctr", "advisory")
    summary_df = results_df.select(
        *get_pair_columns(pair),
        "metric",
        "test",
        role.otherwise("evidence").alias("role"),
        "n_control",
        "n_treatment",
        "effect",
        when(effect > 0, "up")
        .when(effect < 0, "down")
        .otherwise("none")
        .alias("direction"),
        "p_value",
        (col("p_value") <= significance).eqNullSafe(True).alias("significant"),
    )
    return summary_df.withColumn(
        "conclusion", _rollout_decision(significance)
    ).withColumn("roll_out", col("conclusion").startswith("roll out"))

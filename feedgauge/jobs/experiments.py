"""Jobs that analyse an experiment and write the tables needed for its report.

Results are partitioned by an ``analysis`` name built from the job, period and arms, so a rerun
overwrites its own partition without affecting other experiments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from feedgauge.functions import measures
from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.operators.common.reshape import (
    unpivot_metrics,
    union_by_name,
    union_with_label,
)
from feedgauge.operators.experiments import bootstrap, methods, power, subsampling
from feedgauge.operators.experiments.comparisons import (
    PAIR_KEYS,
    ArmPair,
    Comparisons,
    get_pair_columns,
)
from feedgauge.operators.experiments.metrics import with_linearized_likes
from feedgauge.operators.experiments.units import (
    aggregate_by_arm,
    aggregate_engagement,
    filter_by_arms,
    build_unit_table,
    build_units_by_period,
)
from feedgauge.operators.statistics.histograms import compute_histogram
from feedgauge.session import materialize, run_concurrently
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Table, Warehouse

# Histograms of these metrics use a fixed bin count; for the others it is chosen automatically.
FIXED_BINS = 30
FIXED_BIN_METRICS = ("smoothed_ctr", "bucket_ctr")
# Histograms of these metrics use a separate range per arm; the others use a shared range.
AUTO_RANGE_METRICS = ("smoothed_ctr", "bootstrap_ctr")


def _analysis_table(name: str, schema_ddl: str) -> Table:
    return Table(name, f"{schema_ddl}, analysis STRING", partition_by=("analysis",))


HISTOGRAMS = _analysis_table(
    "experiment_histograms",
    "control_group INT, treatment_group INT, metric STRING, exp_group INT, bin INT, "
    "bin_low DOUBLE, bin_high DOUBLE, count BIGINT",
)
ARM_TOTALS = _analysis_table(
    "experiment_arms",
    "period STRING, exp_group INT, users BIGINT, likes BIGINT, views BIGINT, pooled_ctr DOUBLE, "
    "mean_ctr DOUBLE",
)
BOOTSTRAP_DIFFERENCES = _analysis_table(
    "bootstrap_differences", "replicate INT, difference DOUBLE"
)
BOOTSTRAP_SUMMARIES = _analysis_table(
    "bootstrap_summaries",
    "observed_diff DOUBLE, mean_diff DOUBLE, min_diff DOUBLE, max_diff DOUBLE, ci_low DOUBLE, "
    "ci_high DOUBLE, crosses_zero BOOLEAN",
)
SPLIT_CHECKS = _analysis_table(
    "split_checks",
    "audience BIGINT, units_a BIGINT, units_b BIGINT, sample_size INT, false_positive_pct DOUBLE, "
    "passed BOOLEAN",
)
POWER_CHECKS = _analysis_table(
    "power_checks",
    "metric STRING, test STRING, loss_pct INT, units BIGINT, significant_pct DOUBLE",
)
AB_TESTS = _analysis_table(
    "ab_tests",
    "metric STRING, test STRING, n_control BIGINT, n_treatment BIGINT, statistic DOUBLE, "
    "p_value DOUBLE",
)
LINEARIZED_TESTS = _analysis_table(
    "linearized_tests",
    "control_group INT, treatment_group INT, metric STRING, control_ctr DOUBLE, n_control BIGINT, "
    "n_treatment BIGINT, t DOUBLE, df DOUBLE, p_value DOUBLE",
)


class Analysis:
    """Reads and writes one run's result partition, such as ``ab_2022-09-03..2022-09-09_1v2``."""

    def __init__(
        self, warehouse: Warehouse, job: str, period: Period, pairs: Sequence[ArmPair]
    ) -> None:
        self.warehouse = warehouse
        self.name = "_".join(
            [
                job,
                str(period),
                *[f"{control}v{treatment}" for control, treatment in pairs],
            ]
        )

    def store(self, table: Table, df: DataFrame) -> None:
        labeled_df = df.withColumn("analysis", lit(self.name))
        self.warehouse.replace_where(table, labeled_df, col("analysis") == self.name)

    def store_histograms(self, values_df: DataFrame) -> None:
        """Compute and write all histograms in one query plan from (pair, metric, arm, value) rows."""
        metric = col("metric")
        panel = when(metric.isin(*AUTO_RANGE_METRICS), col("exp_group")).otherwise(0)
        histograms_df = compute_histogram(
            values_df.withColumn("panel", panel),
            by=[*PAIR_KEYS, "metric", "panel"],
            series=["exp_group"],
            bins=when(metric.isin(*FIXED_BIN_METRICS), FIXED_BINS),
        )
        self.store(HISTOGRAMS, histograms_df)

    def read(self, table: Table) -> DataFrame:
        return self.warehouse.read(table, only=[self.name]).drop("analysis")


def run_split_check(
    inputs: Inputs, warehouse: Warehouse, period: Period, arms: ArmPair, seed: int
) -> DataFrame:
    """Run an A/A test on two untreated arms and return the false positive rate and pass status.

    Also writes histograms of both arms' click-through rates and of the p-values.
    """
    all_users_df = materialize(
        aggregate_engagement(
            filter_by_period(inputs.feed, period), "exp_group", "user_id"
        )
    )
    units_df = filter_by_arms(all_users_df, arms)
    subsamples = subsampling.run_subsample_tests(units_df, arms, seed)
    tests_df = materialize(subsamples.tests)
    summary_df = subsampling.compute_false_positive_rate(tests_df).withColumns(
        {
            "audience": all_users_df.agg(measures.users()).scalar(),
            "units_a": lit(subsamples.units_a),
            "units_b": lit(subsamples.units_b),
            "sample_size": lit(subsamples.sample_size),
        }
    )
    values_df = union_by_name(
        unpivot_metrics(units_df, ["exp_group"], ["ctr"]),
        unpivot_metrics(tests_df, [], ["p_value"]),
    )

    analysis = Analysis(warehouse, "aa", period, [arms])
    run_concurrently(
        inputs.spark,
        lambda: analysis.store_histograms(
            values_df.select("*", *get_pair_columns(arms))
        ),
        lambda: analysis.store(SPLIT_CHECKS, summary_df),
    )
    return analysis.read(SPLIT_CHECKS)


def run_power_check(
    inputs: Inputs,
    warehouse: Warehouse,
    period: Period,
    arms: ArmPair,
    seed: int,
    losses: Sequence[int] = power.LOSS_PERCENTAGES,
) -> DataFrame:
    """Estimate each method's power to detect each drop in likes by re-splitting untreated arms."""
    analysis = Analysis(warehouse, "power", period, [arms])
    users_df = aggregate_engagement(
        filter_by_arms(filter_by_period(inputs.feed, period), arms), "user_id"
    )
    analysis.store(POWER_CHECKS, power.estimate_power(users_df, seed, losses))
    return analysis.read(POWER_CHECKS)


def run_ab_test(
    inputs: Inputs,
    warehouse: Warehouse,
    pre_period: Period,
    test_period: Period,
    arms: ArmPair,
    seed: int,
) -> DataFrame:
    """Run A/B tests on raw, smoothed and bucketed click-through rate and return the seven results.

    Also writes per-arm totals for both periods, the bootstrapped difference in pooled
    click-through rate, and a histogram of every metric.
    """
    periods = {methods.PRE: pre_period, methods.TEST: test_period}
    units_df = materialize(build_units_by_period(inputs.feed, periods, arms))
    samples_df, replicates_df = run_concurrently(
        inputs.spark,
        lambda: materialize(methods.build_ctr_samples(units_df, arms)),
        lambda: materialize(
            bootstrap.bootstrap_ctr(methods.in_period(units_df, methods.TEST), seed)
        ),
    )
    differences_df = bootstrap.compute_replicate_differences(replicates_df, [arms])
    values_df = union_by_name(
        samples_df,
        union_with_label(
            "metric",
            {
                "bootstrap_ctr": replicates_df.select(
                    "exp_group", col("ctr").alias("value")
                ),
                "bootstrap_difference": differences_df.select(
                    col("difference").alias("value")
                ),
            },
        ),
    )

    analysis = Analysis(warehouse, "ab", test_period, [arms])
    run_concurrently(
        inputs.spark,
        lambda: analysis.store_histograms(
            values_df.select("*", *get_pair_columns(arms))
        ),
        lambda: analysis.store(
            ARM_TOTALS, aggregate_by_arm(units_df, ["period", "exp_group"])
        ),
        lambda: analysis.store(BOOTSTRAP_DIFFERENCES, differences_df),
        lambda: analysis.store(
            BOOTSTRAP_SUMMARIES, bootstrap.summarize_differences(differences_df, [arms])
        ),
        lambda: analysis.store(
            AB_TESTS, methods.run_welch_and_mann_whitney(samples_df)
        ),
    )
    return analysis.read(AB_TESTS)


def run_linearized_test(
    inputs: Inputs, warehouse: Warehouse, period: Period, pairs: Sequence[ArmPair]
) -> DataFrame:
    """Test linearized likes and raw click-through rate for each arm pair and return the results.

    Also writes per-arm histograms of both metrics.
    """
    comparisons = Comparisons.of_pairs(inputs.spark, pairs, period)
    units_df = materialize(build_unit_table(inputs.feed, period, comparisons.arms))
    linearized_df = with_linearized_likes(comparisons.assign(units_df), comparisons)
    values_df = unpivot_metrics(
        linearized_df, [*PAIR_KEYS, "exp_group"], ["ctr", "linearized_likes"]
    )

    analysis = Analysis(warehouse, "linearized", period, pairs)
    run_concurrently(
        inputs.spark,
        lambda: analysis.store_histograms(values_df),
        lambda: analysis.store(
            LINEARIZED_TESTS, methods.linearized_tests(linearized_df, comparisons)
        ),
    )
    return analysis.read(LINEARIZED_TESTS)

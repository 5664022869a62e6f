"""Tests for experiment metrics, resampling (against brute force), conclusions and analysis jobs."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import rand

from feedgauge import Inputs
from feedgauge.functions.periods import ALL_TIME
from feedgauge.jobs import experiments as jobs
from feedgauge.operators.common.joins import BROADCAST_LIMIT_SETTING
from feedgauge.operators.common.reshape import union_with_label
from feedgauge.operators.experiments import bootstrap, metrics, subsampling, validity
from feedgauge.operators.experiments.comparisons import ArmPair, Comparisons
from feedgauge.operators.experiments.methods import summarize_methods
from feedgauge.operators.experiments.scorecards import compute_pooled_ctr_intervals
from feedgauge.operators.experiments.units import build_unit_table
from feedgauge.plans.settings import (
    MAIN_PAIR,
    PAIRS,
    PRE_PERIOD,
    TEST_PERIOD,
    AA_TEST_PAIR,
)
from tests.building import parse_time, make_feed_df, make_units_df, view
from tests.comparing import (
    assert_same_rows,
    collect,
    collect_pandas,
    collect_single_row,
    settings,
    collect_sorted_tuples,
)


def audience(ctr, users=300, seed=0):
    """Generate synthetic per-user (likes, views) pairs with the given click-through rate."""
    rng = np.random.default_rng(seed)
    views = rng.geometric(0.04, users)
    return list(zip(rng.binomial(views, ctr), views))


def ks_statistic(sample_a, sample_b):
    """Return the Kolmogorov-Smirnov statistic: the maximum distance between two empirical CDFs."""
    sample_a, sample_b = np.sort(np.round(sample_a, 9)), np.sort(np.round(sample_b, 9))
    points = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(values, points, side="right") / len(values)
        for values in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_smoothing_includes_likes_from_units_without_views(spark):
    units_df = make_units_df(spark, {1: [(1, 10), (4, 10), (1, 0)], 2: [(1, 0)]})
    smoothed = collect_pandas(
        metrics.with_smoothed_ctr(units_df, MAIN_PAIR).orderBy("user_id")
    )
    np.testing.assert_allclose(smoothed.arm_ctr, [0.3, 0.3, 0.3, np.nan])
    np.testing.assert_allclose(smoothed.smoothed_ctr, [2.5 / 15, 5.5 / 15, 0.5, np.nan])


def test_linearization_uses_control_ctr_for_both_arms(spark):
    comparison = Comparisons.of_pairs(spark, [MAIN_PAIR], ALL_TIME)
    units_df = comparison.assign(
        make_units_df(spark, {1: [(1, 10), (5, 10)], 2: [(4, 10)]})
    )
    linearized_df = metrics.with_linearized_likes(units_df, comparison)
    assert collect_sorted_tuples(linearized_df, "user_id", "linearized_likes") == [
        (0, -2),
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "counts",
    [[(0, 1)] * 5 + [(1, 1)] * 3 + [(2, 0), (30, 400)], [(1, 2)], audience(0.2)],
    ids=["lumpy", "one unit", "even"],
)
def test_bootstrap_distribution_matches_per_unit_poisson_weights(spark, counts):
    likes, views = np.array(counts).T
    weights = np.random.default_rng(5).poisson(1, (20_000, len(counts)))
    has_views = weights @ views > 0
    replicates = collect_pandas(
        bootstrap.bootstrap_ctr(make_units_df(spark, {1: counts}), seed=1)
    )

    assert sorted(replicates.replicate) == list(range(1, 2_001))
    assert set(replicates.observed_ctr) == {likes.sum() / views.sum()}
    assert replicates.ctr.notna().mean() == pytest.approx(has_views.mean(), abs=0.04)
    expected = (weights @ likes)[has_views] / (weights @ views)[has_views]
    assert ks_statistic(replicates.ctr.dropna(), expected) < 0.04


def test_identical_arms_get_independent_weights_and_empty_arms_get_nulls(spark):
    counts = audience(0.2)
    replicates_df = bootstrap.bootstrap_ctr(
        make_units_df(spark, {1: counts, 2: counts, 0: [(1, 0)]}), seed=1
    )
    summary_df = bootstrap.summarize_differences(
        bootstrap.compute_replicate_differences(replicates_df, PAIRS), PAIRS
    )
    empty_arms_row, identical_arms_row = collect_sorted_tuples(summary_df)
    assert empty_arms_row == (0, 3, *[None] * 7)

    likes, views = np.array(counts).T
    std_error = (
        np.sqrt(2 * np.sum((likes - likes.sum() / views.sum() * views) ** 2))
        / views.sum()
    )
    _, _, observed_diff, mean_diff, _, _, ci_low, ci_high, crosses_zero = (
        identical_arms_row
    )
    assert (observed_diff, crosses_zero) == (0, True)
    assert np.array([mean_diff, ci_low, ci_high]) / std_error == pytest.approx(
        [0, -1.96, 1.96], abs=0.2
    )


def test_delta_method_interval_matches_bootstrap(spark, data_root):
    feed_df = Inputs(spark, str(data_root / "sf0.1")).feed
    delta_result = collect_single_row(
        compute_pooled_ctr_intervals(
            feed_df, Comparisons.of_pairs(spark, [MAIN_PAIR], TEST_PERIOD)
        )
    )
    replicates_df = bootstrap.bootstrap_ctr(
        build_unit_table(feed_df, TEST_PERIOD, MAIN_PAIR), seed=1
    )
    differences_df = bootstrap.compute_replicate_differences(replicates_df, [MAIN_PAIR])
    bootstrap_result = collect_single_row(
        bootstrap.summarize_differences(differences_df, [MAIN_PAIR])
    )
    assert delta_result["difference"] == pytest.approx(
        bootstrap_result["observed_diff"]
    )
    for bound in ("ci_low", "ci_high"):
        assert delta_result[bound] == pytest.approx(
            bootstrap_result[bound], abs=0.2 * delta_result["std_error"]
        )


def test_subsamples_cover_all_subsets_uniformly(spark):
    arms = {
        2: [(likes, 10) for likes in (0, 1, 1, 3, 6, 10)],
        3: [(likes, 7) for likes in range(7)],
    }
    subsamples = subsampling.run_subsample_tests(
        make_units_df(spark, arms | {4: [(1, 1)]}), AA_TEST_PAIR, seed=1
    )
    assert subsamples[:3] == (6, 7, 3)

    def t_statistic(sample_a, sample_b):
        std_error = np.sqrt((np.var(sample_a, ddof=1) + np.var(sample_b, ddof=1)) / 3)
        return (np.mean(sample_a) - np.mean(sample_b)) / std_error

    subsets = [
        itertools.combinations([likes / views for likes, views in arm], 3)
        for arm in arms.values()
    ]
    tests = collect_pandas(subsamples.tests)
    assert sorted(tests.replicate) == list(range(1, 10_001))
    exact_t_values = [
        t_statistic(sample_a, sample_b)
        for sample_a, sample_b in itertools.product(*subsets)
    ]
    assert ks_statistic(tests.t, exact_t_values) < 0.02


def test_resampling_depends_on_seed_but_not_row_order_or_join_strategy(
    spark, monkeypatch
):
    units_df = make_units_df(spark, {2: audience(0.2), 3: audience(0.2, seed=1)})

    def resample(df, seed):
        tests_df = subsampling.run_subsample_tests(
            df, AA_TEST_PAIR, seed, replicates=50
        ).tests
        return collect(tests_df), collect(
            bootstrap.bootstrap_ctr(df, seed, replicates=50)
        )

    baseline = resample(units_df, seed=-7)
    reseeded = resample(units_df, seed=8)
    monkeypatch.setattr(subsampling, "_SLOTS", 40)
    with settings(
        spark, {BROADCAST_LIMIT_SETTING: 0, "spark.sql.adaptive.enabled": "false"}
    ):
        shuffled = resample(units_df.orderBy(rand(3)).repartition(5), seed=-7)
    for baseline_rows, shuffled_rows, reseeded_rows in zip(
        baseline, shuffled, reseeded
    ):
        assert_same_rows(shuffled_rows, baseline_rows)
        with pytest.raises(AssertionError):
            assert_same_rows(reseeded_rows, baseline_rows)


@pytest.mark.parametrize(
    ("other_arm", "passed"),
    [(audience(0.2), True), (audience(0.3), False), ([(1, 2)] * 3, None)],
)
def test_split_check_passes_only_for_equivalent_arms(spark, other_arm, passed):
    units_df = make_units_df(spark, {2: audience(0.2), 3: other_arm})
    tests_df = subsampling.run_subsample_tests(
        units_df, AA_TEST_PAIR, seed=1, replicates=500
    ).tests
    assert (
        collect_single_row(subsampling.compute_false_positive_rate(tests_df))["passed"]
        is passed
    )


@pytest.mark.parametrize(
    ("rate_before", "rate_during", "conclusion"),
    [
        (0.2, 0.3, "roll out: click-through rose"),
        (0.2, 0.1, "do not roll out: click-through fell"),
        (0.2, 0.2, "do not roll out: no effect was found"),
        (0.3, 0.3, "do not roll out: the arms already differed before the experiment"),
    ],
)
def test_summary_conclusion_matches_simulated_effect(
    spark, rate_before, rate_during, conclusion
):
    units_by_period = {
        "pre": make_units_df(spark, {1: audience(0.2), 2: audience(rate_before)}),
        "test": make_units_df(
            spark, {1: audience(0.2, seed=1), 2: audience(rate_during, seed=1)}
        ),
    }
    summary = collect_pandas(
        summarize_methods(
            union_with_label("period", units_by_period), MAIN_PAIR, seed=1
        )
    )
    assert set(summary.conclusion) == {conclusion}
    assert set(summary.roll_out) == {conclusion.startswith("roll")}
    assert set(summary.test) == {"welch", "mann_whitney", "bootstrap"}
    if rate_during != 0.2:
        effect_tests = summary[summary.role != "check"]
        assert effect_tests.significant.all()
        assert set(effect_tests.direction) == {"up" if rate_during > 0.2 else "down"}


def test_summary_detects_heterogeneous_effect_with_unchanged_mean(spark):
    baseline = audience(0.2, users=3_000)
    bimodal = audience(np.resize([0.1, 0.1, 0.1, 0.5], 3_000), users=3_000)
    arms_by_period = {
        "pre": {1: baseline, 2: baseline},
        "test": {1: baseline, 2: bimodal},
    }
    units_df = union_with_label(
        "period",
        {name: make_units_df(spark, arms) for name, arms in arms_by_period.items()},
    )
    (conclusion,) = set(
        collect_pandas(summarize_methods(units_df, MAIN_PAIR, seed=1)).conclusion
    )
    assert (
        conclusion == "do not roll out: the typical user moved but the average did not"
    )


def test_counts_arm_switches_across_days_and_tied_timestamps(spark):
    visits = [
        ("09-01 10:00", 10),
        ("09-01 10:00", 2),
        ("09-02 10:00", 10),
        ("09-03 10:00", 2),
    ]
    feed_df = make_feed_df(
        spark, *[view(1, time, exp_group=arm) for time, arm in visits * 2], view(2)
    )
    assert collect_sorted_tuples(validity.arm_switchers(feed_df)) == [
        (1, "2,10", 2, 2, parse_time("09-01 10:00"))
    ]


def test_masked_outlier_is_detected_after_largest_is_removed(spark):
    views_by_user = {**dict.fromkeys(range(100), 2), 100: 50, 101: 3_000}
    feed_df = make_feed_df(
        spark,
        *[view(user) for user, count in views_by_user.items() for _ in range(count)],
    )
    assert collect_sorted_tuples(
        validity.find_outlier_users(feed_df), "user_id", "round_number"
    ) == [(100, 2), (101, 1)]


def count_histogram_values(analysis):
    """Return the total number of values in each stored histogram."""
    totals_df = (
        analysis.read(jobs.HISTOGRAMS)
        .groupBy("control_group", "metric", "exp_group")
        .sum("count")
    )
    return {tuple(key): count for *key, count in collect_sorted_tuples(totals_df)}


def test_ab_job_writes_results_without_overwriting_other_experiments(
    spark, sample_dir, warehouse
):
    inputs = Inputs(spark, sample_dir)
    results = collect_pandas(
        jobs.run_ab_test(inputs, warehouse, PRE_PERIOD, TEST_PERIOD, MAIN_PAIR, seed=1)
    )
    jobs.run_ab_test(inputs, warehouse, PRE_PERIOD, TEST_PERIOD, ArmPair(0, 9), seed=1)
    analysis = jobs.Analysis(warehouse, "ab", TEST_PERIOD, [MAIN_PAIR])

    assert count_histogram_values(analysis) == {
        **{(1, row.metric, 1): row.n_control for row in results.itertuples()},
        **{(1, row.metric, 2): row.n_treatment for row in results.itertuples()},
        **{(1, "bootstrap_ctr", arm): 2_000 for arm in MAIN_PAIR},
        (1, "bootstrap_difference", None): 2_000,
    }
    differences = collect_pandas(analysis.read(jobs.BOOTSTRAP_DIFFERENCES)).difference
    summary = collect_single_row(analysis.read(jobs.BOOTSTRAP_SUMMARIES))
    assert (len(differences), differences.min(), differences.max()) == (
        2_000,
        summary["min_diff"],
        summary["max_diff"],
    )
    assert analysis.read(jobs.ARM_TOTALS).count() == 4
    assert warehouse.read(jobs.AB_TESTS).count() == 14


def test_split_check_writes_ctr_and_p_value_histograms(spark, sample_dir, warehouse):
    inputs = Inputs(spark, sample_dir)
    result = collect_single_row(
        jobs.run_split_check(inputs, warehouse, PRE_PERIOD, AA_TEST_PAIR, seed=1)
    )

    feed = collect_pandas(inputs.feed).query("'2022-08-27' <= time < '2022-09-03'")
    viewers_by_arm = feed[feed.action == "view"].groupby("exp_group").user_id.nunique()
    assert result["audience"] == feed.user_id.nunique()
    assert result["sample_size"] == min(viewers_by_arm[2], viewers_by_arm[3]) // 2
    assert result["passed"] == (result["false_positive_pct"] < 5)
    assert count_histogram_values(
        jobs.Analysis(warehouse, "aa", PRE_PERIOD, [AA_TEST_PAIR])
    ) == {
        (2, "ctr", 2): viewers_by_arm[2],
        (2, "ctr", 3): viewers_by_arm[3],
        (2, "p_value", None): 10_000,
    }


def test_linearized_job_rerun_does_not_duplicate_histograms(
    spark, sample_dir, warehouse
):
    for _ in range(2):
        results = collect_pandas(
            jobs.run_linearized_test(
                Inputs(spark, sample_dir), warehouse, TEST_PERIOD, PAIRS
            )
        )
    rows = list(results.itertuples())
    assert count_histogram_values(
        jobs.Analysis(warehouse, "linearized", TEST_PERIOD, PAIRS)
    ) == {
        **{
            (row.control_group, row.metric, row.control_group): row.n_control
            for row in rows
        },
        **{
            (row.control_group, row.metric, row.treatment_group): row.n_treatment
            for row in rows
        },
    }

"""Check hypothesis tests, quantiles and histograms against brute-force reference results."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.operators.common.ordering import cumulative_counts, quantile
from feedgauge.operators.statistics.false_discovery import with_q_value
from feedgauge.operators.statistics.histograms import compute_histogram
from feedgauge.operators.statistics.rank_sum import mann_whitney_test
from feedgauge.operators.statistics.welch import (
    compute_partial_aggregates,
    welch_from_partial_aggregates,
    welch_test,
)
from feedgauge.session import create_parameter_df
from tests.comparing import (
    collect_pandas,
    collect_single_row,
    collect_records,
    collect_sorted_tuples,
)

CONTROL = [1, 2, 2, 3, 4, 5, 5, 6, 7]
TREATMENT = [3, 4, 5, 6, 6, 7, 8, 9, 10, 12]

values = st.integers(-3, 3) | st.integers(-(10**6), 10**6).map(
    lambda value: value / 1024
)
sample_pairs_strategy = st.lists(
    st.tuples(st.lists(values, max_size=25), st.lists(values, max_size=25)), min_size=8
)
few_examples = hypothesis_settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def make_samples_df(spark, *groups):
    rows = [
        (group, bool(arm_index), value)
        for group, arms in enumerate(groups)
        for arm_index, arm in enumerate(arms)
        for value in [*arm, None]
    ]
    return create_parameter_df(spark, rows, "group INT, treated BOOLEAN, value DOUBLE")


def test_welch_matches_worked_example(spark):
    result = collect_single_row(
        welch_test(make_samples_df(spark, (CONTROL, TREATMENT)))
    )
    assert (result["t"], result["df"]) == pytest.approx((-2.8, 16.336533))
    assert result["p_value"] == pytest.approx(0.012653, abs=1e-6)
    assert result["difference"] > 0


def test_mann_whitney_matches_worked_example_with_ties(spark):
    result = collect_single_row(
        mann_whitney_test(make_samples_df(spark, (CONTROL, TREATMENT)))
    )
    assert (result["u"], result["p_value"]) == pytest.approx((16.5, 0.021544), abs=1e-6)


def test_p_value_is_null_for_zero_variance_or_insufficient_samples(spark):
    samples_df = make_samples_df(
        spark,
        ([0.1] * 70, [0.7] * 49),
        ([1], [1, 2, 3]),
        ([], []),
        ([0.1] * 7, [0.1] * 9),
    )
    welch_df = welch_test(samples_df.repartition(7), ["group"])
    assert (
        collect_sorted_tuples(welch_df, "t", "df", "p_value")
        == [(None, None, None)] * 4
    )
    mann_whitney_rows = collect_sorted_tuples(
        mann_whitney_test(samples_df, ["group"]), "group", "u", "p_value"
    )
    assert mann_whitney_rows[1:] == [(1, 0.5, None), (2, 0.0, None), (3, 31.5, None)]


@few_examples
@given(groups=sample_pairs_strategy)
def test_mann_whitney_matches_pairwise_comparison(spark, groups):
    for result in collect_records(
        mann_whitney_test(make_samples_df(spark, *groups), ["group"])
    ):
        control, treatment = groups[result["group"]]
        u = sum((x > y) + (x == y) / 2 for x in control for y in treatment)
        assert result["u"] == u
        value_counts = Counter(control + treatment)
        n = value_counts.total()
        n_pairs = len(control) * len(treatment)
        if min(len(control), len(treatment)) < 2 or len(value_counts) == 1:
            assert result["p_value"] is None
            continue
        tie_term = sum(count**3 - count for count in value_counts.values())
        variance = n_pairs / 12 * (n + 1 - tie_term / n / (n - 1))
        z = (abs(u - n_pairs / 2) - 0.5) / math.sqrt(variance)
        assert result["p_value"] == pytest.approx(min(1, math.erfc(z / math.sqrt(2))))


@few_examples
@given(groups=sample_pairs_strategy)
def test_welch_from_rows_and_partial_aggregates_matches_statistics_module(
    spark, groups
):
    samples_df = make_samples_df(spark, *groups)
    partials_df = compute_partial_aggregates(
        samples_df.withColumn("part", F.hash("value") % 3), ["group", "part"]
    )
    from_rows_df = welch_test(samples_df, ["group"])
    from_partials_df = welch_from_partial_aggregates(partials_df, ["group"])
    for result in collect_records(from_rows_df) + collect_records(from_partials_df):
        arms = groups[result["group"]]
        squared_std_error = min(map(len, arms)) >= 2 and sum(
            statistics.variance(arm) / len(arm) for arm in arms
        )
        if squared_std_error:
            mean_diff = statistics.mean(arms[0]) - statistics.mean(arms[1])
            assert result["t"] == pytest.approx(
                mean_diff / math.sqrt(squared_std_error), abs=1e-9
            )
        else:
            assert result["t"] is None


@few_examples
@given(groups=sample_pairs_strategy)
def test_quantiles_match_numpy(spark, groups):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    counts_df = make_samples_df(spark, *groups).groupBy("group", "value").count()
    grouped_counts = cumulative_counts(counts_df, "value", "count", ["group"]).groupBy(
        "group"
    )
    for group, *quantiles in collect_sorted_tuples(
        grouped_counts.agg(
            *[quantile("value", q).alias(f"q{q}") for q in probabilities]
        )
    ):
        assert quantiles == pytest.approx(
            np.quantile(sum(groups[group], []), probabilities)
        )


@pytest.mark.parametrize("bins", [30, None])
def test_histograms_match_numpy(spark, bins):
    arms = np.random.default_rng(1).normal([[0], [1]], size=(2, 500))
    auto_bins = max(
        len(np.histogram_bin_edges(arms, rule)) - 1 for rule in ("fd", "sturges")
    )
    edges = np.histogram_bin_edges(arms, bins or auto_bins)
    histogram_df = compute_histogram(
        make_samples_df(spark, arms.tolist()),
        ["group"],
        ["treated"],
        bins,
        keep_empty=True,
    )
    for treated, arm_pdf in collect_pandas(histogram_df.orderBy("bin")).groupby(
        "treated"
    ):
        np.testing.assert_array_equal(
            arm_pdf["count"], np.histogram(arms[int(treated)], edges)[0]
        )
        np.testing.assert_allclose([*arm_pdf.bin_low, arm_pdf.bin_high.iloc[-1]], edges)


def test_histogram_assigns_constant_values_to_first_bin(spark):
    assert collect_sorted_tuples(
        compute_histogram(make_samples_df(spark, ([2, 2], [2])), ["group"])
    ) == [(0, 0, 2.0, 2.0, 3)]


def test_q_values_match_benjamini_hochberg(spark):
    p_values = [0.0, 1e-300, 0.01, 0.01, 0.0100001, 0.03, 0.04, 0.5, 1.0]
    p_values_df = create_parameter_df(
        spark, [(p,) for p in [*p_values, None]], "p_value DOUBLE"
    )
    scaled_p_values = [
        p * len(p_values) / rank for rank, p in enumerate(p_values, start=1)
    ]
    null_row, *adjusted_rows = collect_sorted_tuples(with_q_value(p_values_df))
    assert null_row == (None, None)
    expected = [min(scaled_p_values[index:]) for index in range(len(scaled_p_values))]
    assert [q for _, q in adjusted_rows] == pytest.approx(expected)

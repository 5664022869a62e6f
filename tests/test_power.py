"""Test statistical power estimates against a user-level Monte Carlo simulation."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from feedgauge.operators.experiments.power import estimate_power
from tests.building import make_units_df
from tests.comparing import collect_sorted_tuples

Z_CRITICAL = 1.959964


def welch_is_significant(first, second):
    squared_errors = np.array(
        [sample.var(ddof=1) / len(sample) for sample in (first, second)]
    )
    dof = (
        squared_errors.sum() ** 2
        / (squared_errors**2 / [len(first) - 1, len(second) - 1]).sum()
    )
    t_critical = Z_CRITICAL + (Z_CRITICAL**3 + Z_CRITICAL) / (4 * dof)
    return abs(first.mean() - second.mean()) >= t_critical * math.sqrt(
        squared_errors.sum()
    )


def ranks_are_significant(first, second):
    ranks = pd.Series(np.append(first, second)).rank().to_numpy()
    variance = ranks.var(ddof=1) * len(first) * len(second) / len(ranks)
    deviation = abs(ranks[: len(first)].sum() - len(first) * ranks.mean()) - 0.5
    return deviation >= Z_CRITICAL * math.sqrt(variance)


def simulate_ab_test(rng, likes, views, loss_pct):
    is_treated = rng.random(len(likes)) < 0.5
    bucket_ids = rng.integers(50, size=len(likes))
    likes = np.where(is_treated, rng.binomial(likes, 1 - loss_pct / 100), likes)
    control_ctr = likes[~is_treated].sum() / views[~is_treated].sum()

    def compute_metrics(arm_mask):
        arm_likes = likes[arm_mask]
        arm_views = views[arm_mask]
        bucket_sums = [
            np.bincount(bucket_ids[arm_mask], counts)
            for counts in (arm_likes, arm_views)
        ]
        return {
            "ctr": arm_likes / arm_views,
            "smoothed_ctr": (arm_likes + 5 * arm_likes.sum() / arm_views.sum())
            / (arm_views + 5),
            "bucket_ctr": bucket_sums[0][bucket_sums[1] > 0]
            / bucket_sums[1][bucket_sums[1] > 0],
            "linearized_likes": arm_likes - control_ctr * arm_views,
        }

    control = compute_metrics(~is_treated)
    treatment = compute_metrics(is_treated)
    tests = {"welch": welch_is_significant, "mann_whitney": ranks_are_significant}
    return {
        (m, name): test(control[m], treatment[m])
        for m in control
        for name, test in tests.items()
    }


@pytest.fixture(scope="module")
def counts():
    rng = np.random.default_rng(0)
    views = np.append(np.ones(200, int), rng.geometric(0.15, 400))
    return rng.binomial(views, rng.beta(2, 6, len(views))), views


def test_power_matches_user_level_simulation(spark, counts):
    rng, replicates = np.random.default_rng(1), 600
    simulations = {
        loss: [simulate_ab_test(rng, *counts, loss) for _ in range(replicates)]
        for loss in (0, 15)
    }
    expected_power = {
        loss: pd.DataFrame(outcomes).mean().to_dict()
        for loss, outcomes in simulations.items()
    }
    users = make_units_df(spark, {2: [*zip(*counts), (3, 0)]})
    rows = collect_sorted_tuples(
        estimate_power(
            users, seed=7, losses=list(expected_power), replicates=replicates
        )
    )
    assert len(rows) == 14
    for metric, test, loss, num_units, power_pct in rows:
        pooled_rate = (expected_power[loss][metric, test] + power_pct / 100) / 2
        std_error = math.sqrt(2 * pooled_rate * (1 - pooled_rate) / replicates)
        assert num_units == 600
        assert power_pct / 100 == pytest.approx(
            expected_power[loss][metric, test], abs=3.5 * std_error
        )


def test_seeded_estimate_is_independent_of_row_order(spark, counts):
    users = make_units_df(spark, {2: zip(*counts)})
    shuffled_df = users.repartition(5).sortWithinPartitions(desc("user_id"))
    results = [
        collect_sorted_tuples(estimate_power(df, 7, [10, 100], 40))
        for df in (users, shuffled_df)
    ]
    assert results[0] == results[1]
    assert {power_pct for _, _, loss, _, power_pct in results[0] if loss == 100} == {
        100
    }


@pytest.mark.parametrize("people", [[], [(1, 2), (0, 5), (7, 3)], [(0, 4)] * 30])
def test_degenerate_splits_are_not_significant(spark, people):
    rows = collect_sorted_tuples(
        estimate_power(make_units_df(spark, {2: people}), seed=1, replicates=20)
    )
    assert [row[3:] for row in rows] == [(len(people), 0)] * 21

"""Models of the distribution of users' true click-through rates within an arm.

Both models depend on a unit only through its likes and views, so they are fitted on a frequency
table of units per (likes, views) pair, which grows much more slowly than the number of users.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    try_divide,
    when,
)

from feedgauge.functions.distributions import log_gamma
from feedgauge.operators.common.joins import join_lookup
from feedgauge.operators.common.ordering import top_n_per_group
from feedgauge.operators.experiments.units import filter_by_arms
from feedgauge.session import materialize, create_parameter_df

ALPHA_RANGE = (0.1, 10_000.0)

_ALPHA_STEPS = 1_000
_EPSILON = 1e-12
_STEP_SIZES = (2, 4, 8, 16)
_CONVERGENCE_TOLERANCE = 1e-4


def _build_frequency_table(units: DataFrame) -> DataFrame:
    """Count ``users`` by arm, likes and views for units with views, capping likes at views."""
    return materialize(
        units.filter(col("views") > 0)
        .groupBy("exp_group", least("likes", "views").alias("likes"), "views")
        .agg(count("*").alias("users"))
    )


def _weighted_sum(value: Column) -> Column:
    return F.sum(col("users") * value)


def _compute_arm_priors(frequencies: DataFrame) -> DataFrame:
    pooled_ctr = _weighted_sum(col("likes")) / _weighted_sum(col("views"))
    return frequencies.groupBy("exp_group").agg(
        F.sum("users").alias("arm_users"), pooled_ctr.alias("prior_ctr")
    )


def fit_smoothing_prior(units: DataFrame) -> DataFrame:
    """Estimate each arm's smoothing weight ``alpha`` by maximum likelihood.

    Likes are modelled as beta-binomial with the arm's pooled ``prior_ctr`` as the mean rate. A
    single pass scores a fine log-spaced grid over ``ALPHA_RANGE``. ``alpha`` is null if the
    pooled rate is 0 or 1.
    """
    frequencies = _build_frequency_table(units)
    min_alpha, max_alpha = ALPHA_RANGE
    alpha, prior, likes, views = map(col, ("alpha", "prior_ctr", "likes", "views"))

    def log_rising_factorial(x: Column, n: Column) -> Column:
        return log_gamma(x + n) - log_gamma(x)

    success_term = log_rising_factorial(alpha * prior, likes)
    failure_term = log_rising_factorial(alpha * (1 - prior), views - likes)
    log_likelihood = success_term + failure_term - log_rising_factorial(alpha, views)
    scored = (
        join_lookup(frequencies, _compute_arm_priors(frequencies), ["exp_group"])
        .repartition(
            units.sparkSession.sparkContext.defaultParallelism, "likes", "views"
        )
        .withColumn("step", explode(sequence(lit(0), lit(_ALPHA_STEPS))))
        .withColumn(
            "alpha",
            min_alpha * F.pow(lit(max_alpha / min_alpha), col("step") / _ALPHA_STEPS),
        )
        .groupBy("exp_group", "arm_users", "prior_ctr", "alpha")
        .agg(_weighted_sum(log_likelihood).alias("score"))
    )
    return top_n_per_group(
        scored, ["exp_group"], [desc("score"), asc("alpha")], 1
    ).select(
        "exp_group",
        col("arm_users").alias("users"),
        "prior_ctr",
        when((prior > 0) & (prior < 1), alpha).alias("alpha"),
    )


class _BinomialMixture(NamedTuple):
    ctr_low: float
    ctr_high: float
    share_high: float

    def inside(self) -> _BinomialMixture:
        """Return a copy with every parameter clipped to the open interval (0, 1)."""
        return _BinomialMixture(
            *(min(max(value, _EPSILON), 1 - _EPSILON) for value in self)
        )

    def ordered(self) -> _BinomialMixture:
        low, high, share = self
        return self if low <= high else _BinomialMixture(high, low, 1 - share)

    def toward(self, target: _BinomialMixture, step_size: float) -> _BinomialMixture:
        """Move toward ``target`` by ``step_size`` times the distance in log-odds space."""

        def extrapolate(start: float, end: float) -> float:
            start_logit, end_logit = (
                math.log(value / (1 - value)) for value in (start, end)
            )
            return (
                1 + math.tanh((start_logit + step_size * (end_logit - start_logit)) / 2)
            ) / 2

        return _BinomialMixture(*map(extrapolate, self, target)).inside()


class _ScoredMixture(NamedTuple):
    log_likelihood: float
    mixture: _BinomialMixture
    update: _BinomialMixture


def _build_initial_mixtures(pooled_ctr: float) -> list[_BinomialMixture]:
    """Return EM starting points around the pooled rate: even splits and small tail components."""
    upper_ctr = min(1.5 * pooled_ctr, (1 + pooled_ctr) / 2)
    initial_params = [
        (pooled_ctr / 2, upper_ctr, 0.5),
        (pooled_ctr / 2, pooled_ctr, 0.5),
        (pooled_ctr, upper_ctr, 0.5),
        (pooled_ctr / 10, pooled_ctr, 0.9),
        (pooled_ctr, (1 + pooled_ctr) / 2, 0.1),
        (pooled_ctr, (19 + pooled_ctr) / 20, 0.02),
    ]
    return [_BinomialMixture(*params).inside() for params in initial_params]


def _select_best_candidates(
    frequencies: DataFrame, candidates: list[tuple[int, int, _BinomialMixture]]
) -> dict[tuple[int, int], _ScoredMixture]:
    """Return the best-scoring mixture and its EM update for each (arm, restart).

    All candidates are scored in one pass. There are at most nine for each of an arm's six restarts.
    """
    candidates_df = create_parameter_df(
        frequencies.sparkSession,
        {(arm, restart, *mixture) for arm, restart, mixture in candidates},
        "exp_group INT, search INT, ctr_low DOUBLE, ctr_high DOUBLE, share_high DOUBLE",
    )
    likes = col("likes")
    views = col("views")
    share = col("share_high")

    def log_joint(rate_col: str, weight: Column) -> Column:
        return (
            log(weight)
            + likes * log(rate_col)
            + (views - likes) * log1p(-col(rate_col))
        )

    def updated_rate(rate_col: str, posterior: Column) -> Column:
        estimate = try_divide(
            _weighted_sum(posterior * likes), _weighted_sum(posterior * views)
        )
        return coalesce(estimate, rate_col)

    log_low = col("low")
    log_high = col("high")
    log_marginal = col("either")
    posterior_low = exp(log_low - log_marginal)
    posterior_high = exp(log_high - log_marginal)
    em_update = array(
        updated_rate("ctr_low", posterior_low),
        updated_rate("ctr_high", posterior_high),
        _weighted_sum(posterior_high) / F.sum("users"),
    )
    scored = (
        frequencies.join(broadcast(candidates_df), "exp_group")
        .withColumns(
            {
                "low": log_joint("ctr_low", 1 - share),
                "high": log_joint("ctr_high", share),
            }
        )
        .withColumn(
            "either",
            greatest(log_low, log_high) + log1p(exp(-F.abs(log_low - log_high))),
        )
        .groupBy(candidates_df.columns)
        .agg(
            (_weighted_sum(log_marginal) / F.sum("users")).alias("score"),
            em_update.alias("update"),
        )
    )
    best = {}
    for arm, restart, *mixture, score, next_params in scored.collect():
        candidate = _ScoredMixture(
            score, _BinomialMixture(*mixture), _BinomialMixture(*next_params).inside()
        )
        best[arm, restart] = max(candidate, best.get((arm, restart), candidate))
    return best


def _generate_next_candidates(
    latest: _ScoredMixture, previous: _ScoredMixture | None
) -> list[_BinomialMixture]:
    """Return the EM update and overrelaxed steps beyond it, or an empty list once converged."""
    if (
        previous
        and latest.log_likelihood < previous.log_likelihood + _CONVERGENCE_TOLERANCE
    ):
        return []
    origins = [latest.mixture, previous.update] if previous else [latest.mixture]
    return [
        latest.update,
        *[
            origin.toward(latest.update, step_size)
            for origin in origins
            for step_size in _STEP_SIZES
        ],
    ]


def fit_binomial_mixture(units: DataFrame, arms: Collection[int]) -> DataFrame:
    """Fit a two-component binomial mixture to the likes in each of ``arms``.

    Expectation-maximization (EM) runs from several starting points for all arms at once. Each
    iteration also tries overrelaxed steps along the recent update directions and keeps the best,
    so it never does worse than plain EM and needs about ten iterations instead of hundreds
    (Salakhutdinov and Roweis, 2003).
    """
    frequencies = _build_frequency_table(filter_by_arms(units, arms))
    arm_priors = _compute_arm_priors(frequencies).collect()
    candidates = [
        (arm, restart, mixture)
        for arm, _, pooled_ctr in arm_priors
        for restart, mixture in enumerate(_build_initial_mixtures(pooled_ctr))
    ]
    best: dict[tuple[int, int], _ScoredMixture] = {}
    while candidates:
        latest = _select_best_candidates(frequencies, candidates)
        candidates = [
            (*key, mixture)
            for key, scored in latest.items()
            for mixture in _generate_next_candidates(scored, best.get(key))
        ]
        best.update(latest)

    fits = []
    for arm, users, _ in arm_priors:
        best_fit = max(
            scored for (fitted_arm, _), scored in best.items() if fitted_arm == arm
        )
        fits.append((arm, users, *best_fit.mixture.ordered(), best_fit.log_likelihood))
    return create_parameter_df(
        units.sparkSession,
        fits,
        "exp_group INT, users BIGINT, ctr_low DOUBLE, ctr_high DOUBLE, share_high DOUBLE, "
        "log_likelihood DOUBLE",
    )

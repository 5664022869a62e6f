"""Regularised minimum covariance determinant (MCD) estimation for many groups at once.

A concentration step (C-step) refits on the fraction of a group closest to the current estimate,
which never increases the determinant (Rousseeuw and Van Driessen, 1999; Boudt, Rousseeuw,
Vanduffel and Verdonck, 2020). Here each step is a single aggregation: moments are summed per
narrow distance bucket (``shell``), and the buckets are then accumulated in order of increasing
distance. Every point contributes, but no group's points are sorted or collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    inline,
    lit,
    log1p,
    median,
    stddev_pop,
    struct,
)

from feedgauge.llm.corpus import build_group_lookup, store
from feedgauge.operators.common.joins import join_lookup

_SHELLS_PER_E_FOLD = 64
_ESTIMATE_SCHEMA = "center array<double>, whitening array<double>, log_det double"


def _chi_squared_cdf(value: float, dof: int) -> float:
    half_value, shape = value / 2, dof / 2
    term_indices = range(100 + 2 * math.ceil(value))
    log_terms = (
        (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        for n in term_indices
    )
    return sum(map(math.exp, log_terms))


def consistency_factor(support: float, dimensions: int) -> float:
    """Return the covariance correction for normal data trimmed to its central ``support``."""
    low, high = 0.0, 100.0 + 2 * dimensions
    for _ in range(50):
        mid = (low + high) / 2
        is_below_quantile = _chi_squared_cdf(mid, dimensions) < support
        low, high = (mid, high) if is_below_quantile else (low, mid)
    return support / _chi_squared_cdf(high, dimensions + 2)


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of a row's ``point`` from its joined estimate."""
    whitened = (
        " + ".join(
            f"whitening[{row * dimensions + n}] * (point[{n}] - center[{n}])"
            for n in range(row + 1)
        )
        for row in range(dimensions)
    )
    return expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def _initial_estimates(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Return two deterministic initial estimates per group: median-centred and mean-centred."""
    dimensions = len(floors)
    values = [col("point")[n] for n in range(dimensions)]

    def build_estimate(
        start_id: int, center: list[Column], scales: list[Column]
    ) -> Column:
        whitening = [
            1 / scales[i] if i == j else lit(0.0)
            for i in range(dimensions)
            for j in range(dimensions)
        ]
        return struct(
            lit(start_id).alias("start"),
            array(*center).alias("center"),
            array(*whitening).alias("whitening"),
            lit(math.inf).alias("log_det"),
        )

    # Round first to bound the number of distinct values that the exact median has to count.
    medians = [
        median(F.round(8 * v / floor)) * floor / 8 for v, floor in zip(values, floors)
    ]
    stddevs = [stddev_pop(value) + floor for value, floor in zip(values, floors)]
    estimates = array(
        build_estimate(0, medians, [lit(floor) for floor in floors]),
        build_estimate(1, [avg(value) for value in values], stddevs),
    )
    return (
        points.groupBy("group")
        .agg(estimates.alias("all"))
        .select("group", inline("all"))
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Run one C-step per estimate and report the decrease in log determinant as ``gain``."""
    dimensions = len(floors)
    correction = consistency_factor(support, len(floors))
    terms = ["1D", *(f"(point[{n}] - center[{n}])" for n in range(dimensions))]
    moments = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    shell = F.floor(
        log1p(squared_mahalanobis_distance(dimensions)) * _SHELLS_PER_E_FOLD
    ).alias("shell")

    def refit(shells: pa.Table) -> pa.Table:
        sums = np.array(shells.sort_by("shell")["moments"].to_pylist())
        counts = sums[:, 0]
        previous = shells.slice(0, 1).to_pylist()[0]
        shell_weights = np.clip(
            (support * counts.sum() - counts.cumsum()) / counts + 1, 0, 1
        )
        means = np.zeros((dimensions + 1, dimensions + 1))
        means[np.triu_indices(dimensions + 1)] = (
            shell_weights @ sums / (shell_weights @ counts)
        )
        means += np.triu(means, 1).T
        shift = means[0, 1:]
        scatter = correction * (means[1:, 1:] - np.outer(shift, shift)) + np.diag(
            np.square(floors)
        )
        cholesky_factor = np.linalg.cholesky(scatter)
        log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
        estimate = {
            "center": previous["center"] + shift,
            "whitening": np.linalg.inv(cholesky_factor).ravel(),
            "log_det": log_det,
            "gain": previous["log_det"] - log_det,
        }
        return pa.Table.from_pylist(
            [{"group": previous["group"], "start": previous["start"], **estimate}]
        )

    return (
        join_lookup(points, build_group_lookup(estimates), ["group"])
        .groupBy("group", "start", "center", "log_det", shell)
        .agg(expr(f"array({moments})").alias("moments"))
        .groupBy("group", "start")
        .applyInArrow(refit, f"group long, start long, {_ESTIMATE_SCHEMA}, gain double")
    )


def fit_robust_covariance(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit a robust ``center``, ``whitening`` and ``log_det`` per ``group`` of materialized points.

    ``point`` is an array with one value per entry of ``floors``, the minimum standard deviations,
    which keep the scatter matrix invertible when most points are identical. ``support`` is the
    fraction of each group used in the fit. Each initial estimate is refined until a step reduces
    its log determinant by less than ``tolerance``; the one with the lowest is returned.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0 or tolerance <= 0:
        raise ValueError(
            "support must lie in [0.5, 1); floors and tolerance must be positive."
        )
    active = store(_initial_estimates(points, floors))
    converged = []
    while not converged or not active.isEmpty():
        refined = store(_run_concentration_step(points, active, floors, support))
        converged.append(refined.filter(col("gain") < tolerance))
        active = refined.filter(col("gain") >= tolerance)
    best = F.min(struct("log_det", "center", "whitening")).alias("best")
    return (
        reduce(DataFrame.union, converged)
        .groupBy("group")
        .agg(best)
        .select("group", "best.*")
    )

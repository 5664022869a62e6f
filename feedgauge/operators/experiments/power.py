"""Monte Carlo estimation of each test method's false positive rate and statistical power.

Untreated users are randomly split many times, and the treatment arm loses a known share of its
likes. Users with equal likes and views form a *cell* and are interchangeable, so each cell is
sampled by counts. This has the same distribution as per-user sampling, but the cost scales with
the number of cells. A cell's draws depend only on the seed and the cell, so they are unaffected
by row order or task retries.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from feedgauge.functions import measures
from feedgauge.functions.distributions import SIGNIFICANCE_LEVEL
from feedgauge.operators.common.joins import join_lookup, measured
from feedgauge.operators.common.reshape import (
    unpivot_metrics,
    union_by_name,
    union_with_label,
)
from feedgauge.operators.experiments.metrics import NUM_BUCKETS, SMOOTHING_WEIGHT
from feedgauge.operators.statistics.rank_sum import mann_whitney_test
from feedgauge.operators.statistics.welch import welch_from_partial_aggregates
from feedgauge.session import materialize, create_parameter_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOSS_PERCENTAGES = (0, 2, 5)
POWER_REPLICATES = 1_000
TESTED_METRICS = {
    "welch": ("ctr", "smoothed_ctr", "bucket_ctr", "linearized_likes"),
    "mann_whitney": ("ctr", "smoothed_ctr", "bucket_ctr"),
}

_TRIAL_KEYS = ["loss_pct", "replicate"]
_TRIAL_ARM_SCHEMA = "loss_pct BIGINT, replicate BIGINT, treated BOOLEAN"


class _OutcomeCounts(NamedTuple):
    """A cell's ``users`` counts by replicate, arm and simulated number of ``likes``."""

    replicate: np.ndarray
    treated: np.ndarray
    likes: np.ndarray
    users: np.ndarray


def _binomial_pmf(num_trials: int, probability: float) -> np.ndarray:
    successes = np.arange(num_trials)
    log_weights = np.append(
        0,
        np.log(
            (num_trials - successes) / (successes + 1) * probability / (1 - probability)
        ).cumsum(),
    )
    weights = np.exp(log_weights - log_weights.max())
    return weights / weights.sum()


def _split_cell(
    rng: np.random.Generator,
    likes: int,
    cell_size: int,
    loss_rate: float,
    replicates: int,
) -> _OutcomeCounts:
    replicate_ids = np.arange(replicates)
    treated_counts = rng.binomial(cell_size, 0.5, replicates)
    if loss_rate in (0, 1):
        replicate = replicate_ids
        lost_likes = np.full(replicates, int(loss_rate) * likes)
        user_counts = treated_counts
    elif cell_size <= likes:
        replicate = replicate_ids.repeat(treated_counts)
        outcome_keys = replicate * (likes + 1) + rng.binomial(
            likes, loss_rate, len(replicate)
        )
        outcome_keys, user_counts = np.unique(outcome_keys, return_counts=True)
        replicate, lost_likes = np.divmod(outcome_keys, likes + 1)
    else:
        loss_counts = rng.multinomial(treated_counts, _binomial_pmf(likes, loss_rate))
        (replicate, lost_likes), user_counts = (
            loss_counts.nonzero(),
            loss_counts[loss_counts > 0],
        )
    control = (
        replicate_ids,
        np.zeros(replicates, bool),
        np.full(replicates, likes),
        cell_size - treated_counts,
    )
    treatment = (
        replicate,
        np.ones(len(replicate), bool),
        likes - lost_likes,
        user_counts,
    )
    outcomes = _OutcomeCounts(*map(np.append, control, treatment))
    return _OutcomeCounts(*(values[outcomes.users > 0] for values in outcomes))


def _distribute_to_buckets(
    rng: np.random.Generator, user_counts: np.ndarray
) -> Iterator[tuple]:
    """Randomly split each user count across buckets, yielding (row indices, buckets, counts)."""
    small_idx = np.flatnonzero(user_counts <= NUM_BUCKETS)
    large_idx = np.flatnonzero(user_counts > NUM_BUCKETS)
    per_user_idx = small_idx.repeat(user_counts[small_idx])
    yield per_user_idx, rng.integers(NUM_BUCKETS, size=len(per_user_idx)), 1
    bucket_counts = rng.multinomial(
        user_counts[large_idx], np.full(NUM_BUCKETS, 1 / NUM_BUCKETS)
    )
    yield large_idx.repeat(NUM_BUCKETS), np.tile(
        np.arange(NUM_BUCKETS), len(large_idx)
    ), bucket_counts.ravel()


@dataclass(frozen=True)
class _TrialSimulator:
    """Simulate random splits of users into control and treatment.

    ``users`` and ``buckets`` regenerate the same splits, so the splits need not be persisted.
    """

    seed: int
    losses: tuple[int, ...]
    replicates: int

    def _draw(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for likes, views, cell_size in zip(*batch.to_pydict().values()):
                for loss in self.losses:
                    rng = np.random.default_rng([self.seed % 2**64, loss, likes, views])
                    outcomes = _split_cell(
                        rng, likes, cell_size, loss / 100, self.replicates
                    )
                    yield loss, views, outcomes, rng

    def users(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for loss, views, outcomes, _ in self._draw(batches):
            loss_pct, views = (
                np.full(len(outcomes.users), value) for value in (loss, views)
            )
            yield pa.record_batch(
                {"loss_pct": loss_pct, **outcomes._asdict(), "views": views}
            )

    def buckets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (self.replicates, 2, NUM_BUCKETS)
        totals = {loss: np.zeros((2, np.prod(shape)), np.int64) for loss in self.losses}
        for loss, views, outcomes, rng in self._draw(batches):
            for row_idx, bucket, user_counts in _distribute_to_buckets(
                rng, outcomes.users
            ):
                flat_idx = (
                    2 * outcomes.replicate[row_idx] + outcomes.treated[row_idx]
                ) * NUM_BUCKETS + bucket
                np.add.at(
                    totals[loss][0], flat_idx, user_counts * outcomes.likes[row_idx]
                )
                np.add.at(totals[loss][1], flat_idx, user_counts * views)
        for loss, (likes, views) in totals.items():
            nonzero_idx = views.nonzero()[0]
            replicate, arm_idx, bucket = np.unravel_index(nonzero_idx, shape)
            key_arrays = [
                np.full(len(nonzero_idx), loss),
                replicate,
                arm_idx > 0,
                bucket,
            ]
            column_names = [*_TRIAL_KEYS, "treated", "bucket", "likes", "views"]
            yield pa.record_batch(
                [*key_arrays, likes[nonzero_idx], views[nonzero_idx]], column_names
            )


def _simulate_samples(cells_df: DataFrame, simulator: _TrialSimulator) -> DataFrame:
    """Simulate metric values per trial and arm, with the user or bucket count in ``users``."""
    arm_keys = [*_TRIAL_KEYS, "treated"]
    buckets_df = materialize(
        cells_df.mapInArrow(
            simulator.buckets,
            f"{_TRIAL_ARM_SCHEMA}, bucket BIGINT, likes BIGINT, views BIGINT",
        )
        .groupBy(*arm_keys, "bucket")
        .agg(*measures.sum_columns("likes", "views"))
    )
    is_treated = col("treated")
    arm_ctr_df = buckets_df.groupBy(_TRIAL_KEYS).agg(
        *(
            try_divide(
                measures.total("likes", arm_filter), measures.total("views", arm_filter)
            ).alias(name)
            for name, arm_filter in {
                "control_ctr": ~is_treated,
                "treated_ctr": is_treated,
            }.items()
        )
    )
    likes, views = col("likes"), col("views")
    arm_ctr = when(is_treated, col("treated_ctr")).otherwise(col("control_ctr"))
    user_metrics = {
        "ctr": likes / views,
        "smoothed_ctr": (likes + SMOOTHING_WEIGHT * arm_ctr)
        / (views + SMOOTHING_WEIGHT),
        "linearized_likes": likes - col("control_ctr") * views,
    }
    users_df = cells_df.mapInArrow(
        simulator.users,
        f"{_TRIAL_ARM_SCHEMA}, likes BIGINT, users BIGINT, views BIGINT",
    )
    users_df = join_lookup(users_df, measured(arm_ctr_df), _TRIAL_KEYS).withColumns(
        user_metrics
    )
    buckets_df = buckets_df.withColumns({"bucket_ctr": likes / views, "users": lit(1)})
    id_cols = [*arm_keys, "users"]
    return union_by_name(
        unpivot_metrics(users_df, id_cols, list(user_metrics)),
        unpivot_metrics(buckets_df, id_cols, ["bucket_ctr"]),
    )


def estimate_power(
    users_df: DataFrame,
    seed: int,
    losses: Sequence[int] = LOSS_PERCENTAGES,
    replicates: int = POWER_REPLICATES,
) -> DataFrame:
    """Estimate the percentage of significant splits per ``metric``, ``test`` and ``loss_pct``.

    ``users_df`` contains the ``likes`` and ``views`` of untreated users; only those with views
    count as ``units``. The percentage is the false positive rate when the loss is zero, and the
    statistical power otherwise. Splits that cannot be tested count as not significant.
    """
    losses = tuple(dict.fromkeys(losses))
    if replicates < 1 or not all(0 <= loss <= 100 for loss in losses):
        raise ValueError(
            "Losses are whole percents from 0 to 100, and replicates are positive."
        )
    spark = users_df.sparkSession
    cells_df = materialize(
        users_df.filter(col("views") > 0)
        .groupBy("likes", "views")
        .count()
        .repartition(spark.sparkContext.defaultParallelism, "likes", "views")
    )
    samples_df = _simulate_samples(cells_df, _TrialSimulator(seed, losses, replicates))
    group_cols = [*_TRIAL_KEYS, "metric"]
    value = col("value")
    partial_aggs_df = samples_df.filter(value.isNotNull()).withColumns(
        {"n": col("users"), "spread": lit(0.0)}
        | dict.fromkeys(("mean", "least", "greatest"), value)
    )
    rank_samples_df = samples_df.filter(
        col("metric").isin(*TESTED_METRICS["mann_whitney"])
    )
    results_by_test = {
        "welch": welch_from_partial_aggregates(partial_aggs_df, group_cols),
        "mann_whitney": mann_whitney_test(rank_samples_df, group_cols, copies="users"),
    }
    method_grid = [
        (metric, test, loss)
        for test, metrics in TESTED_METRICS.items()
        for metric in metrics
        for loss in losses
    ]
    method_grid_df = create_parameter_df(
        spark, method_grid, "metric STRING, test STRING, loss_pct BIGINT"
    )
    unit_count = lit(cells_df.agg(measures.total("count")).first()[0]).cast("long")
    significant_count = count_if(col("p_value") <= SIGNIFICANCE_LEVEL)
    return (
        union_by_name(union_with_label("test", results_by_test), method_grid_df)
        .groupBy("metric", "test", col("loss_pct").cast("int").alias("loss_pct"))
        .agg(
            unit_count.alias("units"),
            (100 * significant_count / replicates).alias("significant_pct"),
        )
    )

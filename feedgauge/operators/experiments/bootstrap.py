"""The Poisson bootstrap of pooled click-through rate (Chamandy et al., 2012)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    percentile,
    struct,
    try_divide,
    when,
)

from feedgauge.operators.common.reshape import union_by_name
from feedgauge.operators.experiments.comparisons import (
    PAIR_KEYS,
    ArmPair,
    get_pair_columns,
    build_pair_table,
)

BOOTSTRAP_REPLICATES = 2_000


def bootstrap_ctr(
    units_df: DataFrame, seed: int, replicates: int = BOOTSTRAP_REPLICATES
) -> DataFrame:
    """Compute the pooled ``ctr`` per ``replicate`` and arm, giving each unit a Poisson(1) weight.

    Units with equal likes and views are interchangeable, and the sum of m such weights is
    Poisson(m), so one weight is drawn per (arm, likes, views) cell. The distribution is identical,
    but the cost scales with the number of cells rather than users. A cell's draws depend only on
    the seed and the cell, so they are deterministic across partitionings and task retries.
    """
    sum_cols = ["drawn_likes", "drawn_views", "likes", "views"]

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((len(sum_cols), replicates), np.int64))
        for batch in batches:
            for arm, likes, views, unit_count in zip(*batch.to_pydict().values()):
                rng = np.random.default_rng([seed % 2**64, arm % 2**32, likes, views])
                totals[arm][:2] += np.outer(
                    [likes, views], rng.poisson(unit_count, replicates)
                )
                totals[arm][2:] += [[likes * unit_count], [views * unit_count]]
        replicate_ids = np.arange(1, replicates + 1, dtype=np.int32)
        for arm, arm_totals in totals.items():
            arm_ids = np.full(replicates, arm, np.int32)
            yield pa.record_batch(
                [replicate_ids, arm_ids, *arm_totals],
                ["replicate", "exp_group", *sum_cols],
            )

    schema = "replicate INT, exp_group INT, " + ", ".join(
        f"{name} BIGINT" for name in sum_cols
    )
    return (
        units_df.groupBy("exp_group", "likes", "views")
        .count()
        .mapInArrow(resample_partition, schema)
        .groupBy("replicate", "exp_group")
        .agg(
            try_divide(F.sum("drawn_likes"), F.sum("drawn_views")).alias("ctr"),
            try_divide(F.sum("likes"), F.sum("views")).alias("observed_ctr"),
        )
    )


def compute_replicate_differences(
    replicates: DataFrame, pairs: Sequence[ArmPair]
) -> DataFrame:
    """Compute treatment CTR minus control CTR per pair and ``bootstrap_ctr`` replicate."""

    def rate_difference(pair: ArmPair, rate_col: str) -> Column:
        control, treatment = (
            F.max(when(col("exp_group") == arm, col(rate_col))) for arm in pair
        )
        return treatment - control

    difference_structs = [
        struct(
            *get_pair_columns(pair),
            rate_difference(pair, "observed_ctr").alias("observed_diff"),
            rate_difference(pair, "ctr").alias("difference"),
        )
        for pair in dict.fromkeys(pairs)
    ]
    return (
        replicates.groupBy("replicate")
        .agg(array(*difference_structs).alias("gaps"))
        .select("replicate", inline("gaps"))
    )


def summarize_differences(
    differences_df: DataFrame, pairs: Sequence[ArmPair]
) -> DataFrame:
    """Return each pair's replicate range, 95% interval and whether the range contains zero."""
    min_diff = F.min("difference")
    max_diff = F.max("difference")
    return (
        union_by_name(
            differences_df, build_pair_table(differences_df.sparkSession, pairs)
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max("observed_diff").alias("observed_diff"),
            # Average as decimal so that the result doesn't depend on row order.
            avg(col("difference").cast("decimal(34, 20)"))
            .cast("double")
            .alias("mean_diff"),
            min_diff.alias("min_diff"),
            max_diff.alias("max_diff"),
            percentile("difference", 0.025).alias("ci_low"),
            percentile("difference", 0.975).alias("ci_high"),
            ((min_diff <= 0) & (max_diff >= 0)).alias("crosses_zero"),
        )
    )

"""A/A tests on repeated equal-sized subsamples of two identically treated arms."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.distributions import SIGNIFICANCE_LEVEL
from feedgauge.operators.common.joins import join_lookup
from feedgauge.operators.common.ordering import cumulative_counts
from feedgauge.operators.experiments.comparisons import ArmPair
from feedgauge.operators.experiments.units import filter_by_arms
from feedgauge.operators.statistics.welch import welch_test
from feedgauge.session import materialize

# A/A test defaults: the number of replicates and the maximum users sampled per arm.
AA_REPLICATES = 10_000
MAX_SAMPLE_SIZE = 500

_SLOTS = 200_000


class SubsampleResults(NamedTuple):
    """Unit counts for both arms, the sample size per arm, and one test result per replicate."""

    units_a: int
    units_b: int
    sample_size: int
    tests: DataFrame


def _lookup_sampled_rates(
    positions_df: DataFrame,
    ctr_counts_df: DataFrame,
    pair: ArmPair,
    units_a: int,
    units_b: int,
) -> DataFrame:
    """Look up the CTR at each sampled ``position``, given the unit ``count`` per arm and CTR.

    Units are ordered by arm and CTR, so each CTR value covers a range of positions. Each range is
    exploded into the ``slot`` bins it overlaps, which turns the range join into an equi-join.
    """
    slot_size = (units_a + units_b) // _SLOTS + 1
    position = col("position")
    range_start = col("first")
    range_end = col("last")
    slots = sequence(floor(range_start / slot_size), floor(range_end / slot_size))
    ranges_df = (
        cumulative_counts(ctr_counts_df, "value", "count", by=["exp_group"])
        .withColumn("treated", col("exp_group") == pair.treatment)
        .withColumn(
            "last", col("running") - 1 + when(col("treated"), units_a).otherwise(0)
        )
        .withColumn("first", range_end - col("count") + 1)
        .withColumn("slot", explode(slots))
        .select("slot", "first", "last", "treated", "value")
    )
    binned_positions_df = positions_df.withColumn("slot", floor(position / slot_size))
    return join_lookup(binned_positions_df, ranges_df, ["slot"]).filter(
        position.between(range_start, range_end)
    )


def _draw_sample_positions(
    spark: SparkSession,
    units_a: int,
    units_b: int,
    sample_size: int,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Sample ``sample_size`` distinct positions from each arm for every ``replicate``."""

    def sample_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = []
            for replicate in batch["replicate"].to_pylist():
                rng = np.random.default_rng([seed % 2**64, replicate])
                positions_a = rng.choice(units_a, sample_size, replace=False)
                positions_b = rng.choice(units_b, sample_size, replace=False) + units_a
                positions.append(np.concatenate([positions_a, positions_b]))
            yield batch.append_column(
                "positions", pa.array(positions, pa.list_(pa.int64()))
            )

    return (
        spark.range(1, replicates + 1)
        .select(col("id").cast("int").alias("replicate"))
        .mapInArrow(sample_positions, "replicate INT, positions ARRAY<BIGINT>")
        .select("replicate", explode("positions").alias("position"))
    )


def run_subsample_tests(
    units_df: DataFrame,
    pair: ArmPair,
    seed: int,
    replicates: int = AA_REPLICATES,
    max_sample_size: int = MAX_SAMPLE_SIZE,
) -> SubsampleResults:
    """Run Welch's t-test on ``ctr`` for repeated subsamples drawn without replacement.

    The sample size per arm is half the smaller arm, capped at ``max_sample_size``; no tests run
    if it is below two. Units with equal CTR are interchangeable and are reduced to counts, so
    after one aggregation the cost depends on the number of draws rather than the arm sizes.
    """
    if pair.control == pair.treatment:
        raise ValueError("An A/A test needs two different arms.")
    viewers_df = filter_by_arms(units_df, pair).filter(col("ctr").isNotNull())
    ctr_counts_df = materialize(
        viewers_df.groupBy("exp_group", col("ctr").alias("value")).count()
    )
    arm_size_exprs = [measures.total("count", col("exp_group") == arm) for arm in pair]
    units_a, units_b = ctr_counts_df.agg(*arm_size_exprs).first()
    sample_size = min(units_a // 2, units_b // 2, max_sample_size)
    if sample_size < 2:
        replicates = 0

    positions_df = _draw_sample_positions(
        units_df.sparkSession, units_a, units_b, sample_size, replicates, seed
    )
    samples_df = _lookup_sampled_rates(
        positions_df, ctr_counts_df, pair, units_a, units_b
    )
    tests_df = welch_test(samples_df, ["replicate"]).select(
        "replicate", lit(sample_size).alias("sample_size"), "t", "df", "p_value"
    )
    return SubsampleResults(units_a, units_b, sample_size, tests_df)


def compute_false_positive_rate(
    tests_df: DataFrame, significance: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compute the percentage of significant A/A tests and whether it is below the nominal level."""
    false_positive_pct = try_divide(
        100 * count_if(col("p_value") <= significance), count("*")
    )
    return tests_df.agg(
        measures.round_half_even(false_positive_pct, 2).alias("false_positive_pct")
    ).withColumn("passed", col("false_positive_pct") < round(100 * significance, 10))

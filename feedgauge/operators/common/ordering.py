"""Order statistics for groups that are too large to sort in one task.

Each group is split into consecutive blocks that are sorted independently. The window over the
whole group only processes one summary row per block.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, log1p, row_number, when

_BLOCKS_PER_E_FOLD = 1_000
_LINEAR_SCALE_THRESHOLD = 1e-6


def value_block(value: Column) -> Column:
    """Return a log-scale block number that is monotonically non-decreasing in ``value``.

    Each block spans 0.1% of its values' magnitude. This needs no sampling, so boundaries are
    deterministic on task retry, and the range of doubles bounds the number of blocks.
    """
    magnitude = floor(
        log1p(F.abs(value) / _LINEAR_SCALE_THRESHOLD) * _BLOCKS_PER_E_FOLD
    )
    return when(value < 0, -magnitude).otherwise(magnitude)


def with_running_aggregate(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    merge_func: Callable[[Column, Column], Column],
    value_col: str,
    *,
    by: Sequence[str],
    block: Column,
    order: Column,
) -> DataFrame:
    """Add the cumulative (``running``) and whole-group (``overall``) aggregates of ``value_col``.

    Rows of a ``by`` group (non-null keys) are ordered by ``block``, then by ``order``.
    ``merge_func`` merges two ``agg_func`` results: addition for a sum, ``least`` for a minimum.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    block_keys = [*by, "block"]
    df = df.withColumn("block", block)
    group_window = Window.partitionBy(*by).orderBy("block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_aggregates_df = (
        df.groupBy(block_keys)
        .agg(agg_func(value_col).alias(value_col))
        .select(
            *block_keys,
            agg_func(value_col).over(preceding_blocks).alias("carried"),
            agg_func(value_col).over(all_blocks).alias("overall"),
        )
    )
    running_window = (
        Window.partitionBy(block_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_running = col("running")
    return (
        df.withColumn("running", agg_func(value_col).over(running_window))
        .join(block_aggregates_df, block_keys)
        .withColumn(
            "running",
            coalesce(merge_func(col("carried"), block_running), block_running),
        )
        .drop("block", "carried")
    )


def cumulative_counts(
    counts_df: DataFrame, value_col: str, count_col: str, by: Sequence[str]
) -> DataFrame:
    """Add ``running`` and ``overall`` counts to a frequency table, dropping null values."""
    return with_running_aggregate(
        counts_df.filter(col(value_col).isNotNull()),
        F.sum,
        operator.add,
        count_col,
        by=by,
        block=value_block(col(value_col)),
        order=col(value_col),
    )


def quantile(value_col: str, probability: float) -> Column:
    """Return the exact, linearly interpolated quantile as an aggregate over ``cumulative_counts``.

    Spark's built-in exact ``percentile`` would hold all of a group's values in one buffer.
    """
    position = (col("overall") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.min(when(col("running") > index, col(value_col)))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark keeps only each task's top ``n`` rows per group before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)

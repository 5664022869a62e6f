"""Curriculum data mixing with source weights that vary over the course of training.

Training time runs from 0 to 1, and each source has a piecewise linear weight schedule over it.
The schedule's total integral sets the source's share of the budget, and the integral up to a
given time sets how much of that share is consumed by then. Each source's documents are shuffled
with a seed, then placed in the mix at the time when cumulative consumption reaches them.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    forall,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from feedgauge.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    select_with_key,
    let,
    build_group_lookup,
    store,
    stored_alone,
)
from feedgauge.llm.text import NON_SPACE, word_count
from feedgauge.operators.common.joins import join_lookup
from feedgauge.operators.common.ordering import with_running_aggregate


def _source_sort_key() -> Column:
    """Return a non-null key that sorts sources by code point, nulls last."""
    return struct(isnull("source").alias("is_null"), col("source").alias("name"))


def _with_exclusive_prefix_sum(
    df: DataFrame, value_col: str, order: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the preceding rows in the group.

    Range partitioning spreads the rows evenly across tasks, even when one group dominates.
    """
    partitioned = df.withColumn("rank", order).repartitionByRange(*by, "rank")
    partitioned = store(partitioned.withColumn("range", spark_partition_id()))
    summed = with_running_aggregate(
        partitioned,
        F.sum,
        operator.add,
        value_col,
        by=by,
        block=col("range"),
        order=col("rank"),
    )
    return summed.select(*df.columns, (col("running") - col(value_col)).alias("before"))


def assign_round_robin_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("one", lit(1))
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = (col("before") % len(schedules)).cast("int")
    ranked = _with_exclusive_prefix_sum(sources, "one", _source_sort_key())
    return ranked.select("source", schedule_array[schedule_index].alias("weights"))


def _cumulative_integrals(weights: Column) -> Column:
    """Integrate a schedule up to each knot using the trapezoidal rule with unit spacing."""

    def integrate_to_knot(weight: Column, knot: Column) -> Column:
        prefix_sum = aggregate(
            F.slice(weights, 1, knot + 1), lit(0.0), lambda acc, x: acc + x
        )
        return prefix_sum - (weights[0] + weight) / 2

    return transform(weights, integrate_to_knot)


def _inverse_schedule_cdf(quantile: Column) -> Column:
    """Return the time at which a schedule's CDF reaches ``quantile``; 0 < quantile < 1."""
    weights, areas = col("weights"), col("areas")
    target_area = quantile * element_at(areas, -1)

    def solve_in_segment(knot: Column) -> Column:
        remaining = target_area - areas[knot]
        start_weight = weights[knot]
        slope = weights[knot + 1] - weights[knot]
        weight_at_target = sqrt(
            greatest(start_weight * start_weight + 2 * slope * remaining, lit(0.0))
        )
        return (knot + 2 * remaining / (start_weight + weight_at_target)) / (
            size(weights) - 1
        )

    return let(
        size(F.filter(areas, lambda area: area < target_area)) - 1, solve_in_segment
    )


def _source_totals(sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    raw_weights = col("weights").cast("array<double>")
    is_valid = forall(raw_weights, lambda weight: weight.between(0, 1e300)) & (
        size(raw_weights) > 0
    )
    validated = (
        when(is_valid & (size(raw_weights) == 1), concat(raw_weights, raw_weights))
        .when(is_valid, raw_weights)
        .otherwise(
            raise_error("A schedule needs weights, all finite and not negative.")
        )
    )
    weights = schedules.groupBy(_source_sort_key().alias("origin")).agg(
        F.max(validated).alias("weights")
    )
    return store(
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weights", coalesce("weights", lit([0.0, 0.0])))
        .withColumn("areas", _cumulative_integrals(col("weights")))
        .withColumn("weight", element_at("areas", -1) / (size("weights") - 1))
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing whatever exceeds a source's capacity."""
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight * (1 + 1e-12):
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


@stored_alone
def _build_plan(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    sizes = store(
        select_with_key(
            docs,
            _source_sort_key().alias("origin"),
            word_count("text", NON_SPACE).alias("size"),
        )
        .groupBy(*DOC_KEY, "size")
        .agg(F.min("origin").alias("origin"))
    )
    source_lookup = build_group_lookup(
        _allocate_budget(_source_totals(sizes, schedules), budget_share, max_epochs)
    )

    random_order = struct(xxhash64(*DOC_KEY, lit(seed)).alias("lot"), *DOC_KEY)
    midpoint = col("epoch") * col("source_size") + col("before") + col("size") / 2
    doc_offsets = _with_exclusive_prefix_sum(
        sizes.filter(col("size") > 0), "size", random_order, by=["origin"]
    )
    samples = (
        join_lookup(doc_offsets, source_lookup, ["origin"])
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter(midpoint < col("target"))
        .select(
            *DOC_KEY,
            "size",
            "epoch",
            _inverse_schedule_cdf(midpoint / col("target")).alias("time"),
        )
    )
    positions = (
        _with_exclusive_prefix_sum(samples, "size", struct("time", *DOC_KEY, "epoch"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list("before")).alias("positions"))
    )
    plan = (
        join_lookup(sizes, source_lookup, ["origin"])
        .join(positions, list(DOC_KEY), "left")
        .withColumn("positions", coalesce("positions", array()))
        .withColumn("taken", col("size") * size("positions"))
    )
    return plan.select(*DOC_KEY, "size", "source_size", "target", "taken", "positions")


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and the ``positions`` in the mix.

    ``schedules`` maps each ``source``, including null, to its ``weights`` at evenly spaced times
    across training; sources without a schedule are not sampled. The total budget is
    ``budget_share`` times the corpus word count. Each source is capped at ``max_epochs`` times
    its own word count and meets its ``target`` to within half a document. No document is
    repeated until every document in its source has been sampled.

    Sizes are in words. A position is the word offset of one occurrence of the document in the
    mix. Documents without words are never sampled, and duplicate rows count as one document.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "max_epochs must be positive and budget_share must not be negative."
        )
    return annotate_documents(
        docs, _build_plan(docs, schedules, budget_share, max_epochs, seed)
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per sample in the mix, with its ``epoch``, range-sorted by ``position``."""
    samples = plan.drop("epoch", "position").select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    partitioned = samples.drop("positions").repartitionByRange("position")
    return partitioned.dropDuplicates(["position"]).sortWithinPartitions("position")

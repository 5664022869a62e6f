"""Uplift model that estimates the treatment effect on click-through rate per user profile.

The base prediction is the training CTR for each arm and os. Each feature grouping then adds its
shrunken mean residual in turn, but only if that significantly reduces error on held-out training
days. Every feature value has its own statistics, which are joined and never collected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    to_json,
    try_divide,
    unix_date,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import utc_date
from feedgauge.operators.common.joins import join_lookup
from feedgauge.operators.experiments.comparisons import ArmPair
from feedgauge.operators.experiments.units import filter_by_arms
from feedgauge.operators.models.features import clean_age
from feedgauge.session import materialize

PROFILE_COLUMNS = ("age", "gender", "os", "source")

# Cross-validation folds over training days. An extra fold with no holdout is the final model.
_NUM_FOLDS = 5
_AGE_BAND_UPPER_BOUNDS = (20, 25, 30, 35, 45, 60)
# Candidate view counts at which a group's residual is shrunk by half, chosen by cross-validation.
_SHRINKAGE_PRIOR_VIEWS = (30, 120, 500, 2_000)
# A correction is kept only if its gain on the held-out days exceeds this many standard errors.
_MIN_EVIDENCE = 3
_MODEL_KEYS = ["fold", "treated"]


def _clip_to_unit_interval(value: Column) -> Column:
    return least(greatest(value, lit(0.0)), lit(1.0))


def _get_feature_groupings() -> list[list[Column | str]]:
    age_band = sum(
        (clean_age() >= bound).cast("int") for bound in _AGE_BAND_UPPER_BOUNDS
    )
    return [[age_band], ["gender"], ["source"], ["os", age_band], list(PROFILE_COLUMNS)]


def _aggregate_fold_cells(
    feed: DataFrame, pair: ArmPair, period: Period, training_period: Period
) -> DataFrame:
    """Sum training (``seen``) and holdout (``left_out``) likes and views by profile, arm and fold."""
    day_fold = when(
        training_period.holds(), pmod(unix_date(utc_date()), lit(_NUM_FOLDS))
    )
    fold_counts = (
        filter_by_arms(filter_by_period(feed, period), pair)
        .groupBy(*PROFILE_COLUMNS, "exp_group", day_fold.alias("day_fold"))
        .agg(measures.likes(), measures.views())
        .withColumn("fold", explode(lit(list(range(_NUM_FOLDS + 1)))))
        .withColumn("treated", explode(lit([False, True])))
    )
    in_arm = F.col("exp_group") == when(F.col("treated"), pair.treatment).otherwise(
        pair.control
    )
    is_holdout = F.col("day_fold") == F.col("fold")
    return fold_counts.groupBy(*PROFILE_COLUMNS, *_MODEL_KEYS).agg(
        *measures.sum_columns("views"),
        *[
            measures.total(metric, in_arm & in_split).alias(f"{split}_{metric}")
            for split, in_split in {"seen": ~is_holdout, "left_out": is_holdout}.items()
            for metric in ("likes", "views")
        ],
    )


def _with_group_totals(
    cells: DataFrame, group_cols: list[Column | str], **values: Column
) -> DataFrame:
    """Add the sums of ``values`` per fold, arm and group, using a null-safe join key."""
    keyed = cells.withColumn("group", to_json(struct(*_MODEL_KEYS, *group_cols)))
    totals = keyed.groupBy("group").agg(
        *[F.sum(col).alias(name) for name, col in values.items()]
    )
    return join_lookup(keyed, totals, ["group"]).drop("group")


def _with_base_rate(cells: DataFrame) -> DataFrame:
    likes = F.col("seen_likes")
    views = F.col("seen_views")
    with_arm_totals = _with_group_totals(cells, [], arm_likes=likes, arm_views=views)
    rates = try_divide("os_likes", "os_views"), try_divide("arm_likes", "arm_views")
    rate = _clip_to_unit_interval(coalesce(*rates, lit(0.0))).alias("rate")
    with_os_totals = _with_group_totals(
        with_arm_totals, ["os"], os_likes=likes, os_views=views
    )
    return with_os_totals.select(*cells.columns, rate)


def _apply_residual_correction(
    cells: DataFrame, group_cols: list[Column | str]
) -> DataFrame:
    """Add each group's shrunken residual to ``rate`` if it significantly reduces holdout error."""
    rate = F.col("rate")
    views = F.col("left_out_views")
    # Cast to decimal so that the sum does not depend on row order.
    residual_likes = (F.col("seen_likes") - rate * F.col("seen_views")).cast(
        "decimal(28, 9)"
    )
    grouped = _with_group_totals(
        cells, group_cols, surplus=residual_likes, group_views=F.col("seen_views")
    )

    def corrected_rate(prior_views: int) -> Column:
        residual = F.col("surplus").cast("double") / (
            F.col("group_views") + prior_views
        )
        return _clip_to_unit_interval(rate + residual)

    def score_correction(prior_views: int) -> Column:
        delta = corrected_rate(prior_views) - rate
        midpoint = (corrected_rate(prior_views) + rate) / 2
        gain = 2 * delta * (F.col("left_out_likes") - views * midpoint)
        variance = 4 * delta * delta * views * midpoint * (1 - midpoint)
        return struct(measures.total(gain), measures.total(variance), lit(prior_views))

    gain, variance, prior_views = max(
        grouped.agg(*map(score_correction, _SHRINKAGE_PRIOR_VIEWS)).first()
    )
    if gain <= _MIN_EVIDENCE * math.sqrt(variance):
        return cells
    return materialize(
        grouped.withColumn("rate", corrected_rate(prior_views)).select(cells.columns)
    )


def predict_profile_uplift(
    feed: DataFrame, pair: ArmPair, period: Period, training_period: Period
) -> DataFrame:
    """Predict the click-through rate in both arms for every profile with views in ``period``.

    The model is fitted only on ``training_period``, so the rest of ``period`` can be used to
    evaluate it.
    """
    cells = materialize(
        _with_base_rate(
            materialize(_aggregate_fold_cells(feed, pair, period, training_period))
        )
    )
    for group_cols in _get_feature_groupings():
        cells = _apply_residual_correction(cells, group_cols)
    return (
        cells.filter((F.col("fold") == _NUM_FOLDS) & (F.col("views") > 0))
        .groupBy(*PROFILE_COLUMNS, "views")
        .agg(
            F.max(when(~F.col("treated"), F.col("rate"))).alias("ctr_control"),
            F.max(when(F.col("treated"), F.col("rate"))).alias("ctr_treatment"),
        )
        .withColumn("uplift", F.col("ctr_treatment") - F.col("ctr_control"))
    )

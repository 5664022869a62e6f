"""Experiment validity checks: sample ratio mismatch, users in multiple arms and outlier users."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_size,
    col,
    collect_list,
    count_if,
    get,
    lag,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.distributions import chi_square_p_value
from feedgauge.functions.times import event_date, utc_week_start
from feedgauge.operators.common.joins import join_lookup, measured
from feedgauge.operators.common.reshape import SEGMENT_COLUMNS, unpivot_dimensions
from feedgauge.operators.experiments.units import ARMS, filter_by_arms
from feedgauge.session import materialize

SPLIT_DIMENSIONS = ("os", "gender", "source")
OUTLIER_DEVIATIONS = 5


def check_sample_ratio_mismatch(
    feed: DataFrame,
    arms: Sequence[int] = ARMS,
    dimensions: Sequence[str] = SPLIT_DIMENSIONS,
) -> DataFrame:
    """Run a chi-square test for equal arm sizes per week, overall (``all``) and per segment."""
    keys = ["week_start", *SEGMENT_COLUMNS]
    profiles = (
        filter_by_arms(feed, arms)
        .select(
            utc_week_start().alias("week_start"), "exp_group", "user_id", *dimensions
        )
        .distinct()
        .withColumn("all", lit("all"))
    )
    arm_sizes = (
        unpivot_dimensions(
            profiles, ["week_start", "exp_group", "user_id"], ["all", *dimensions]
        )
        .distinct()
        .groupBy(keys)
        .agg(
            F.count("*").alias("units"),
            array(*[count_if(col("exp_group") == arm) for arm in arms]).alias("sizes"),
        )
    )
    expected = col("units") / len(arms)
    residuals = [col("sizes")[index] - expected for index in range(len(arms))]
    chi_square = sum(residual * residual for residual in residuals) / expected
    return arm_sizes.select(*keys, "units", chi_square.alias("chi_square")).withColumn(
        "p_value", chi_square_p_value(col("chi_square"), df=len(arms) - 1)
    )


def _merge_consecutive_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive runs of a user's events, counting arm switches at the run boundaries."""
    window = Window.partitionBy(keys).orderBy("first")
    is_switch = col("first.exp_group") != lag("last.exp_group").over(window)
    return (
        runs.withColumn("seam", when(is_switch, col("first.time")))
        .groupBy(keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            (F.sum("switches") + F.count("seam")).alias("switches"),
            F.min(least("seam", "first_switch_time")).alias("first_switch_time"),
        )
    )


def arm_switchers(feed: DataFrame) -> DataFrame:
    """Return users seen in multiple arms, with their arms, switch count and first switch time.

    Only these users' events are sorted, first within each day and then across daily summaries,
    so a very active account's full history is never sorted at once.
    """
    events = filter_by_arms(feed, None).select("user_id", "time", "exp_group")
    switchers = measured(
        events.select("user_id", "exp_group")
        .distinct()
        .groupBy("user_id")
        .agg(sort_array(collect_list("exp_group")).alias("arms"))
        .filter(array_size("arms") > 1)
        .withColumn("arms", array_join(col("arms").cast("array<string>"), ","))
    )
    exposure = struct("time", "exp_group")
    runs = (
        join_lookup(events, switchers, ["user_id"], "left_semi")
        .distinct()
        .select(
            "user_id",
            event_date(),
            exposure.alias("first"),
            exposure.alias("last"),
            lit(0).alias("switches"),
            lit(None).cast("timestamp").alias("first_switch_time"),
        )
    )
    users = _merge_consecutive_runs(
        _merge_consecutive_runs(runs, ["user_id", "event_date"]), ["user_id"]
    )
    first_group = col("first.exp_group").alias("first_group")
    return users.join(switchers.rows, "user_id").select(
        "user_id", "arms", first_group, "switches", "first_switch_time"
    )


def _compute_clipping_thresholds(users: DataFrame, num_stddevs: float) -> list[float]:
    """Return the threshold of each sigma-clipping iteration that removes a user, in order.

    Thresholds are computed from a histogram of users per view count, which has at most
    sqrt(2 * total views) rows. The sums use integer arithmetic to avoid losing precision.
    """
    histogram = materialize(users.groupBy("views").count())
    views = col("views").cast("decimal(18, 0)")
    count = col("count")
    aggregates = [
        F.sum(count),
        F.sum(count * views),
        F.sum(count * views * views),
        F.max(views),
    ]
    thresholds = []
    while True:
        inliers = (
            histogram.filter(col("views") <= thresholds[-1])
            if thresholds
            else histogram
        )
        n, total, sum_squares, max_views = (
            int(value or 0) for value in inliers.agg(*aggregates).first()
        )
        if n < 2:
            return thresholds
        variance = (n * sum_squares - total * total) / (n * (n - 1))
        threshold = total / n + num_stddevs * math.sqrt(variance)
        if max_views <= threshold:
            return thresholds
        thresholds.append(threshold)


def find_outlier_users(
    feed: DataFrame, num_stddevs: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return users with abnormally many views, with the round and threshold that removed them.

    The largest accounts inflate the standard deviation and mask smaller outliers, so sigma
    clipping is repeated on the remaining users until a round removes none.
    """
    users = materialize(
        feed.filter(measures.is_view()).groupBy("user_id").agg(measures.views())
    )
    thresholds = lit(_compute_clipping_thresholds(users, num_stddevs)).cast(
        "array<double>"
    )
    rounds_passed = array_size(
        F.filter(thresholds, lambda threshold: col("views") <= threshold)
    )
    return users.filter(col("views") > array_min(thresholds)).withColumns(
        {"round_number": rounds_passed + 1, "threshold": get(thresholds, rounds_passed)}
    )

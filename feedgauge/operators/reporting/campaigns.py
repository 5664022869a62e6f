"""Acquisition campaign metrics: new users, retention and cost per user.

A new user is attributed to a source if they have an event with exactly that source on their
first day. Users are aggregated by source and cohort date before campaigns are joined, so the
cost of processing the log does not grow with the number of campaigns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import event_date
from feedgauge.operators.common.reshape import union_by_name
from feedgauge.operators.reporting.audience import active_days
from feedgauge.operators.reporting.retention import get_cohort_members, with_day_offset
from feedgauge.session import materialize, run_concurrently

_COHORT_KEYS = ["source", "cohort_date"]
_CURVE_METRICS = ("eligible_users", "active_users", "views", "likes")


def _join_acquisition_sources(user_rows: DataFrame, feed: DataFrame) -> DataFrame:
    """Join each user row to every source the user had on their ``cohort_date``."""
    return user_rows.join(get_cohort_members(feed), ["user_id", "cohort_date"])


def _build_retention_curves(
    user_days: DataFrame, keys: list[str], run_date: date
) -> DataFrame:
    """Build per-cohort rows that sum by ``day_offset`` to eligible users and their activity."""
    activity = materialize(
        user_days.groupBy(*keys, "day_offset").agg(
            count("*").alias("active_users"), *measures.sum_columns("views", "likes")
        )
    )
    completed_offsets = sequence(lit(0), datediff(lit(run_date), "cohort_date") - 1)
    eligible_counts = activity.filter(col("day_offset") == 0).select(
        *keys,
        explode(completed_offsets).alias("day_offset"),
        col("active_users").alias("eligible_users"),
    )
    return union_by_name(activity, eligible_counts)


def _with_baseline_totals(
    campaign_curves: DataFrame, overall_curves: DataFrame
) -> DataFrame:
    """Return totals per campaign and offset for its cohort and the baseline (all other users)."""
    overall_totals = overall_curves.groupBy("day_offset").agg(
        struct(*measures.sum_columns(*_CURVE_METRICS)).alias("all")
    )
    # Baseline users can predate a cohort, so pad the cohort with empty rows for their offsets.
    all_offsets = sequence(lit(0), col("last_offset"))
    padding = (
        campaign_curves.select("campaign_id")
        .distinct()
        .withColumn("last_offset", overall_curves.agg(F.max("day_offset")).scalar())
        .select("campaign_id", explode(all_offsets).alias("day_offset"))
    )

    def get_group_total(name: str) -> Column:
        return when(col("in_campaign"), col(name)).otherwise(
            col("all")[name] - col(name)
        )

    return (
        union_by_name(campaign_curves, padding)
        .groupBy("campaign_id", "day_offset")
        .agg(*measures.sum_columns(*_CURVE_METRICS))
        .join(overall_totals, "day_offset")
        .withColumn("in_campaign", explode(lit([True, False])))
        .withColumns({name: get_group_total(name) for name in _CURVE_METRICS})
    )


def compare_campaign_cohorts(
    feed: DataFrame, campaigns: DataFrame, run_date: date
) -> DataFrame:
    """Compare retention and engagement between each campaign's new users and all other users.

    ``day_offset`` is relative to each user's first day. Campaigns with no new users are omitted.
    """
    feed = filter_by_period(feed, Period.before(run_date))
    user_days = feed.groupBy("user_id", event_date()).agg(
        measures.views(), measures.likes()
    )
    user_days = materialize(with_day_offset(user_days))
    overall_curves, source_curves = run_concurrently(
        feed.sparkSession,
        lambda: _build_retention_curves(user_days, ["cohort_date"], run_date),
        lambda: _build_retention_curves(
            _join_acquisition_sources(user_days, feed), _COHORT_KEYS, run_date
        ),
    )
    campaign_curves = source_curves.join(
        campaigns.select("campaign_id", *_COHORT_KEYS), _COHORT_KEYS
    )
    group_totals = _with_baseline_totals(campaign_curves, overall_curves)
    return group_totals.filter(col("active_users") > 0).select(
        "campaign_id",
        "in_campaign",
        "day_offset",
        "eligible_users",
        "active_users",
        try_divide("active_users", "eligible_users").alias("retention"),
        "views",
        "likes",
        measures.ctr(),
    )


def campaign_efficiency(
    feed: DataFrame,
    campaigns: DataFrame,
    run_date: date,
    baseline_days: int = 7,
    return_days: int = 7,
) -> DataFrame:
    """Compute each campaign's new users, source baseline, and cost per new and retained user.

    The baseline is the source's mean daily new users over the ``baseline_days`` before the
    campaign. A new user is retained if they return within ``return_days``.
    """
    feed = filter_by_period(feed, Period.before(run_date))
    user_retention = (
        with_day_offset(active_days(feed))
        .groupBy("user_id", "cohort_date")
        .agg(bool_or(col("day_offset").between(1, return_days)).alias("came_back"))
    )
    cohort_counts = (
        _join_acquisition_sources(user_retention, feed)
        .groupBy(_COHORT_KEYS)
        .agg(count("*").alias("newcomers"), count_if("came_back").alias("retained"))
    )
    is_campaign_day = col("days_before") == 0
    campaign_totals = (
        campaigns.withColumn(
            "days_before", explode(sequence(lit(0), lit(baseline_days)))
        )
        .withColumn("cohort_date", date_sub("cohort_date", "days_before"))
        .join(cohort_counts, _COHORT_KEYS, "left")
        .groupBy("campaign_id", col("spend").cast("double").alias("spend"))
        .agg(
            measures.total("newcomers", is_campaign_day).alias("new_users"),
            (measures.total("newcomers", ~is_campaign_day) / baseline_days).alias(
                "baseline_users"
            ),
            measures.total("retained", is_campaign_day).alias("retained_users"),
        )
    )
    return campaign_totals.withColumns(
        {
            "cost_per_user": try_divide("spend", "new_users"),
            "cost_per_retained": try_divide("spend", "retained_users"),
        }
    ).drop("spend")

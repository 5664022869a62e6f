"""Build the unit table used by all test methods and compute descriptive statistics per arm.

A unit is a user within an arm; a user who appears in two arms counts as a unit in each.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    percentile_approx,
    posexplode,
    try_divide,
)

from feedgauge.functions import measures
from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.operators.common.ordering import top_n_per_group
from feedgauge.operators.common.reshape import union_with_label
from feedgauge.session import materialize

# The traffic split has five arms.
ARMS = (0, 1, 2, 3, 4)


def filter_by_arms(df: DataFrame, arms: Collection[int] | None) -> DataFrame:
    """Filter to the given arms, or to rows with a non-null arm if ``arms`` is None."""
    arm = col("exp_group")
    return df.filter(arm.isNotNull() if arms is None else arm.isin(*arms))


def aggregate_engagement(events_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate feed events into ``likes``, ``views`` and ``ctr`` by ``group_cols``."""
    return (
        events_df.groupBy(*group_cols)
        .agg(measures.likes(), measures.views())
        .select("*", measures.ctr())
    )


def build_unit_table(
    feed_df: DataFrame, period: Period, arms: Collection[int] | None = None
) -> DataFrame:
    """Aggregate likes, views and CTR per ``exp_group`` and user within a period."""
    return aggregate_engagement(
        filter_by_arms(filter_by_period(feed_df, period), arms), "exp_group", "user_id"
    )


def build_units_by_period(
    feed_df: DataFrame,
    periods: Mapping[str, Period],
    arms: Collection[int] | None = None,
) -> DataFrame:
    """Union the unit tables of several named periods, labelled by a ``period`` column."""
    unit_tables = {
        name: build_unit_table(feed_df, period, arms)
        for name, period in periods.items()
    }
    return union_with_label("period", unit_tables)


def count_users_by_period(
    feed_df: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Count distinct users in each named period, regardless of arm."""
    user_counts = {
        name: filter_by_period(feed_df, period).agg(measures.users("audience"))
        for name, period in periods.items()
    }
    return union_with_label("period", user_counts)


def aggregate_by_arm(
    units_df: DataFrame, group_cols: Sequence[str] = ("exp_group",)
) -> DataFrame:
    """Aggregate users, likes, views, pooled CTR and mean per-user CTR for each arm."""
    return units_df.groupBy(*group_cols).agg(
        count("*").alias("users"),
        *measures.sum_columns("likes", "views"),
        try_divide(F.sum("likes"), F.sum("views")).alias("pooled_ctr"),
        measures.round_half_even(avg("ctr"), 3).alias("mean_ctr"),
    )


def arm_summary(feed_df: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Return ``aggregate_by_arm`` metrics per named period, with the period's total audience."""
    events_df = union_with_label(
        "period",
        {name: filter_by_period(feed_df, period) for name, period in periods.items()},
    )
    engagement_df = materialize(
        aggregate_engagement(events_df, "period", "exp_group", "user_id")
    )
    audience_df = engagement_df.groupBy("period").agg(measures.users("audience"))
    arm_totals_df = aggregate_by_arm(
        filter_by_arms(engagement_df, None), ["period", "exp_group"]
    )
    return arm_totals_df.join(audience_df, "period").select(
        "period",
        "exp_group",
        "audience",
        "users",
        "likes",
        "views",
        "pooled_ctr",
        "mean_ctr",
    )


def get_top_units_by_views(units_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` units by views in each arm, with their share of the arm's views."""
    units_df = materialize(units_df)
    top_units_df = top_n_per_group(
        units_df, ["exp_group"], [desc("views"), asc("user_id")], top_n
    )
    arm_views_df = units_df.groupBy("exp_group").agg(F.sum("views").alias("arm_views"))
    return top_units_df.join(arm_views_df, "exp_group").select(
        "exp_group",
        "position",
        "user_id",
        "likes",
        "views",
        try_divide("views", "arm_views").alias("view_share"),
    )


def compute_ctr_deciles(units_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate the nine CTR deciles per arm, with relative rank error up to ``1 / accuracy``."""
    deciles = percentile_approx(
        "ctr", [decile / 10 for decile in range(1, 10)], accuracy
    )
    return (
        units_df.groupBy("exp_group")
        .agg(count("ctr").alias("users"), deciles.alias("deciles"))
        .select("exp_group", "users", posexplode("deciles").alias("index", "ctr"))
        .select("exp_group", (col("index") + 1).alias("decile"), "users", "ctr")
    )

"""Active user and growth metrics for the feed and the messenger.

The logs are first aggregated to one row per user and day or week. Per-user window partitions
are therefore bounded by the date range, regardless of how active the user is.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    try_divide,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.times import (
    format_time_of_day,
    event_date,
    quarter_hour_start,
    utc_date,
    utc_week_start,
    week_start,
)
from feedgauge.operators.common.reshape import union_app_events, union_with_label
from feedgauge.sources.schemas import FEED_LOG, MESSAGE_LOG

# Rolling window length in days for each active user metric.
ROLLING_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def _product_usage_flags() -> list[Column]:
    return [
        bool_or(col("log_name") == FEED_LOG).alias("in_feed"),
        bool_or(col("log_name") == MESSAGE_LOG).alias("in_messenger"),
    ]


def messages_per_sender(sender_count_col: str) -> Column:
    """Return ``messages`` divided by the sender count, rounded to two decimal places."""
    return measures.round_half_even(try_divide("messages", sender_count_col), 2).alias(
        "avg_messages"
    )


def build_daily_overview(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute DAU for either, each and both products, along with daily engagement metrics.

    Any event a user generates counts as activity; receiving a message does not.
    """
    return _aggregate_overview(
        union_app_events(feed, messages)
        .groupBy(event_date(), "user_id")
        .agg(
            *_product_usage_flags(),
            measures.views(),
            measures.likes(),
            measures.messages(),
        )
    )


def aggregate_daily_usage(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate ``events`` and counters by day, user, log, source and action for reporting."""
    return (
        union_app_events(feed, messages)
        .groupBy(event_date(), "user_id", "log_name", "source", "action")
        .agg(
            F.count("*").alias("events"),
            measures.views(),
            measures.likes(),
            measures.messages(),
        )
    )


def build_overview_from_usage(usage: DataFrame) -> DataFrame:
    """Compute the ``build_daily_overview`` result from ``aggregate_daily_usage`` output."""
    counters = measures.sum_columns("views", "likes", "messages")
    return _aggregate_overview(
        usage.groupBy("event_date", "user_id").agg(*_product_usage_flags(), *counters)
    )


def _aggregate_overview(user_days: DataFrame) -> DataFrame:
    dau_aggs = {
        "dau_any": F.count("*"),
        "dau_feed": count_if("in_feed"),
        "dau_messenger": count_if("in_messenger"),
        "dau_both": count_if(col("in_feed") & col("in_messenger")),
    }
    daily_totals = user_days.groupBy("event_date").agg(
        *[count.alias(name) for name, count in dau_aggs.items()],
        *measures.sum_columns("views", "likes", "messages"),
    )
    return daily_totals.select(
        "event_date",
        *dau_aggs,
        "views",
        "likes",
        measures.ctr(),
        "messages",
        messages_per_sender("dau_messenger"),
    )


def aggregate_feed_by_day(feed: DataFrame) -> DataFrame:
    """Aggregate feed DAU, views, likes and pooled click-through rate per day."""
    daily_totals = feed.groupBy(event_date()).agg(
        measures.users("dau"), measures.views(), measures.likes()
    )
    return daily_totals.select("*", measures.ctr())


def aggregate_messenger_by_day(messages: DataFrame) -> DataFrame:
    """Aggregate distinct senders, messages and messages per sender for each day."""
    daily_totals = messages.groupBy(event_date()).agg(
        measures.users("senders"), measures.messages()
    )
    return daily_totals.select("*", messages_per_sender("senders"))


def count_actions_by_day(feed: DataFrame) -> DataFrame:
    """Count feed ``events`` per day and observed action."""
    return feed.groupBy(event_date(), "action").agg(F.count("*").alias("events"))


def active_days(events: DataFrame) -> DataFrame:
    """Return the distinct (``event_date``, ``user_id``) pairs in an event log."""
    return events.select(event_date(), "user_id").distinct()


def compute_product_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count users of only the feed, only the messenger, and both, per day and per week."""
    in_feed = col("in_feed")
    in_messenger = col("in_messenger")
    user_days = (
        union_app_events(feed, messages)
        .groupBy(utc_date().alias("period_start"), "user_id")
        .agg(*_product_usage_flags())
    )
    user_weeks = user_days.groupBy(
        week_start("period_start").alias("period_start"), "user_id"
    ).agg(
        bool_or(in_feed).alias("in_feed"), bool_or(in_messenger).alias("in_messenger")
    )
    return (
        union_with_label("grain", {"day": user_days, "week": user_weeks})
        .groupBy("grain", "period_start")
        .agg(
            count_if(~in_messenger).alias("feed_only"),
            count_if(~in_feed).alias("messenger_only"),
            count_if(in_feed & in_messenger).alias("both_products"),
        )
    )


def _aggregate_rolling_windows(
    daily_summaries: DataFrame,
    days_covered: Column,
    agg_fn: Callable[[Column], Column],
    *keys: str,
) -> DataFrame:
    """Explode daily summaries over the days they cover and aggregate per ``ROLLING_WINDOW_DAYS``.

    ``agg_fn`` builds the aggregate from a predicate that is true for summaries in the window.
    """
    days_since = col("days_since")
    return (
        daily_summaries.withColumn(
            "days_since", explode(sequence(lit(0), days_covered - 1))
        )
        .groupBy(date_add("event_date", days_since).alias("event_date"), *keys)
        .agg(
            *[
                agg_fn(days_since < window_days).alias(name)
                for name, window_days in ROLLING_WINDOW_DAYS.items()
            ]
        )
        .filter(col("dau") > 0)
    )


def compute_rolling_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute exact DAU, rolling WAU and MAU, and stickiness (DAU / MAU).

    Each user is counted through their most recent active day, which covers the dates until
    their next one. User-days are aggregated by that gap before being exploded over the dates
    they cover, which avoids creating thirty copies of every user-day.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS.values())
    next_active_date = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    coverage_counts = (
        active_days(union_app_events(feed, messages))
        .withColumn(
            "days_covered",
            least(datediff(next_active_date, "event_date"), lit(max_window_days)),
        )
        .groupBy("event_date", "days_covered")
        .count()
    )
    active_users = _aggregate_rolling_windows(
        coverage_counts, col("days_covered"), partial(measures.total, "count")
    )
    return active_users.withColumn("stickiness", col("dau") / col("mau"))


def compute_weekly_growth_accounting(feed: DataFrame) -> DataFrame:
    """Count new, retained, returning and lost (churned) feed users per week.

    The output includes the week after the log ends, in which all remaining users count as lost.
    """
    user_window = Window.partitionBy("user_id").orderBy("week")
    days_since_previous = datediff("week", lag("week").over(user_window))
    days_until_next = datediff(lead("week").over(user_window), "week")
    status = when(days_since_previous.isNull(), "new").when(
        days_since_previous == 7, "retained"
    )
    user_weeks = (
        feed.select("user_id", utc_week_start().alias("week"))
        .distinct()
        .select(
            "week",
            status.otherwise("returning").alias("this_week"),
            when(~days_until_next.eqNullSafe(7), "lost").alias("next_week"),
        )
    )
    statuses = posexplode(array("this_week", "next_week")).alias(
        "weeks_later", "status"
    )
    return (
        user_weeks.select("week", statuses)
        .groupBy(date_add("week", 7 * col("weeks_later")).alias("week_start"))
        .agg(
            *[
                count_if(col("status") == name).alias(f"{name}_users")
                for name in ("new", "retained", "returning", "lost")
            ]
        )
    )


def aggregate_intraday_feed(feed: DataFrame) -> DataFrame:
    """Aggregate feed users, engagement and cumulative daily users per 15-minute bucket."""
    user_buckets = feed.groupBy(
        event_date(), quarter_hour_start().alias("ts"), "user_id"
    ).agg(measures.views(), measures.likes())
    user_day_window = Window.partitionBy("event_date", "user_id").orderBy("ts")
    bucket_totals = (
        user_buckets.withColumn("is_first", row_number().over(user_day_window) == 1)
        .groupBy("event_date", "ts")
        .agg(
            F.count("*").alias("users_feed"),
            count_if("is_first").alias("arrivals"),
            *measures.sum_columns("views", "likes"),
        )
    )
    cumulative_window = Window.partitionBy("event_date").orderBy("ts")
    return bucket_totals.select(
        "ts",
        format_time_of_day("ts").alias("hm"),
        "users_feed",
        "views",
        "likes",
        measures.ctr(),
        F.sum("arrivals").over(cumulative_window).alias("users_so_far"),
    )


def estimate_daily_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Estimate distinct ``users`` per day across both products."""
    return (
        union_app_events(feed, messages)
        .groupBy(event_date())
        .agg(measures.estimate_distinct_users())
    )


def audience_sketches(feed: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of feed users per day and source."""
    return feed.groupBy(event_date(), "source").agg(
        measures.user_sketch().alias("sketch")
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate DAU, WAU and MAU per day and source using only ``audience_sketches`` output."""

    def estimate_users(in_window: Column) -> Column:
        merged_sketch = hll_union_agg(
            when(in_window, col("sketch")), allowDifferentLgConfigK=True
        )
        return hll_sketch_estimate(merged_sketch)

    return _aggregate_rolling_windows(
        sketches, lit(max(ROLLING_WINDOW_DAYS.values())), estimate_users, "source"
    )

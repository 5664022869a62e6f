"""Conversion funnel and drop-off for new users in their first week."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    isnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.times import WEEK, seconds_between, shift_time, utc_date
from feedgauge.operators.common.joins import find_hot_keys, join_skewed
from feedgauge.operators.common.ordering import cumulative_counts, quantile
from feedgauge.operators.common.reshape import union_by_name
from feedgauge.session import materialize, stage

VIEWED, LIKED, SENT, RECEIVED = STEPS = (1, 2, 3, 4)


def _extract_funnel_events(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Return candidate funnel events labelled by ``step``, excluding self-addressed messages."""
    feed_step = (
        when(measures.is_view(), VIEWED).when(measures.is_like(), LIKED).alias("step")
    )
    user_id_by_step = create_map(lit(SENT), "user_id", lit(RECEIVED), "receiver_id")
    non_self_messages_df = messages_df.filter(col("user_id") != col("receiver_id"))
    return union_by_name(
        feed_df.select("user_id", "time", "source", feed_step).filter(
            col("step").isNotNull()
        ),
        non_self_messages_df.select(
            "time", explode(user_id_by_step).alias("step", "user_id")
        ),
    )


def _get_funnel_entries(events_df: DataFrame) -> DataFrame:
    """Return the entry time, entry source and event count for each user with a view."""
    first_view = F.min(
        when(col("step") == VIEWED, struct("time", isnull("source"), "source"))
    )
    return (
        events_df.groupBy("user_id", "step", "source")
        .agg(F.min("time").alias("time"), count("*").alias("events"))
        .groupBy("user_id")
        .agg(first_view.alias("first"), *measures.sum_columns("events"))
        .filter(col("first").isNotNull())
        .select("user_id", col("first.time").alias("entered"), "first.source", "events")
    )


def compute_funnel_steps(
    feed_df: DataFrame, messages_df: DataFrame, conversion_window: timedelta = WEEK
) -> DataFrame:
    """Return one row per user and ``step`` reached, with its ``time``, entry time and source.

    A user enters the funnel at their first view; ties are broken by source ascending, nulls last.
    The remaining steps are a like, a message sent and a message received. Each is reached at the
    earliest matching event at or after the previous step and less than ``conversion_window``
    after entry.
    """
    events_df = _extract_funnel_events(feed_df, messages_df)
    entries_df = stage(_get_funnel_entries(events_df))
    hot_keys = find_hot_keys(entries_df, "user_id", "events")
    event_time = col("time")
    entry_time = col("entered")
    conversion_events_df = (
        events_df.filter(col("step") > VIEWED)
        .select("user_id", "step", "time")
        .distinct()
    )
    in_window_df = stage(
        join_skewed(
            conversion_events_df,
            entries_df.select("user_id", "entered"),
            "user_id",
            hot_keys,
        )
        .filter(
            (event_time >= entry_time)
            & (event_time < shift_time(entry_time, conversion_window))
        )
        .drop("entered")
    )

    user_cols = ["user_id", "entered", "source"]
    step_dfs = [
        entries_df.select(
            *user_cols, lit(VIEWED).alias("step"), entry_time.alias("time")
        )
    ]
    for step in STEPS[1:]:
        previous_step_df = step_dfs[-1].select(*user_cols, event_time.alias("ready"))
        candidates_df = join_skewed(
            in_window_df.filter(col("step") == step),
            previous_step_df,
            "user_id",
            hot_keys,
        )
        qualifying_df = candidates_df.filter(event_time >= col("ready"))
        step_dfs.append(
            stage(
                qualifying_df.groupBy(*user_cols, "step").agg(
                    F.min(event_time).alias("time")
                )
            )
        )
    return union_by_name(*step_dfs)


def newcomer_funnel(
    feed_df: DataFrame, messages_df: DataFrame, conversion_window: timedelta = WEEK
) -> DataFrame:
    """Compute ``users``, ``conversion`` and ``median_seconds`` per entry date, source and step.

    Conversion is relative to the previous step, and the median time since entry is exact.
    Null sources form their own group.
    """
    group_cols = ["cohort", "step"]
    cohort = struct(utc_date("entered").alias("cohort_date"), "source").alias("cohort")
    seconds_since_entry = seconds_between("entered", "time").alias("seconds")
    steps_df = compute_funnel_steps(feed_df, messages_df, conversion_window)
    delay_counts_df = materialize(
        steps_df.groupBy(cohort, "step", seconds_since_entry).agg(
            count("*").alias("users")
        )
    )
    entries_df = delay_counts_df.filter(col("step") == VIEWED)
    all_steps_df = entries_df.select("cohort", explode(lit(list(STEPS))).alias("step"))
    previous_step_users = lag("users").over(
        Window.partitionBy("cohort").orderBy("step")
    )
    return (
        union_by_name(
            cumulative_counts(delay_counts_df, "seconds", "users", group_cols),
            all_steps_df,
        )
        .groupBy(group_cols)
        .agg(
            *measures.sum_columns("users"),
            quantile("seconds", 0.5).alias("median_seconds"),
        )
        .withColumn("conversion", try_divide("users", previous_step_users))
        .select("cohort.*", "step", "users", "conversion", "median_seconds")
    )

"""Feed retention for cohorts defined by first-seen date.

First-seen dates are only correct if the input feed goes back to the start of history, so
filter it by end date only.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lit,
    posexplode,
    when,
)

from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import utc_date
from feedgauge.operators.common.joins import measured
from feedgauge.operators.reporting.audience import active_days

RETENTION_DAY_OFFSETS = (1, 3, 7, 14, 28)


def get_cohort_members(feed_df: DataFrame) -> DataFrame:
    """Return the ``cohort_date`` per (user, source) pair; each pair is a separate member."""
    return feed_df.groupBy("user_id", "source").agg(
        utc_date(F.min("time")).alias("cohort_date")
    )


def with_day_offset(user_days_df: DataFrame) -> DataFrame:
    """Add ``cohort_date`` (the user's first active day) and ``day_offset`` to user-day rows."""
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    return user_days_df.withColumn("cohort_date", first_day).withColumn(
        "day_offset", datediff("event_date", "cohort_date")
    )


def compute_cohort_curve(
    members_df: DataFrame, visits_df: DataFrame, cohort_date: date
) -> DataFrame:
    """Count active members per day and source for the cohort first seen on ``cohort_date``.

    ``visits_df`` holds the ``user_id``, ``event_date`` and ``source`` of feed rows and may contain
    duplicates. ``total_users`` counts a member once for each source the user was active under
    that day, whereas ``build_retention_matrix`` counts each member once.
    """
    cohort_df = members_df.filter(col("cohort_date") == cohort_date).select(
        "user_id", "source"
    )
    visits_df = visits_df.select(
        "user_id", "event_date", col("source").alias("active_source")
    )
    cohort_df, can_broadcast = measured(cohort_df)
    if can_broadcast:
        active_df = visits_df.join(broadcast(cohort_df), "user_id").distinct()
    else:
        active_df = visits_df.distinct().join(cohort_df, "user_id")
    return active_df.groupBy("event_date", "source").agg(
        count("*").alias("total_users")
    )


def build_retention_matrix(feed_df: DataFrame) -> DataFrame:
    """Compute active members and the retention rate per cohort date, source and day offset."""
    active_counts_df = (
        active_days(feed_df)
        .join(get_cohort_members(feed_df), "user_id")
        .withColumn("day_offset", datediff("event_date", "cohort_date"))
        .filter(col("day_offset") >= 0)
        .groupBy("cohort_date", "source", "day_offset")
        .agg(count("*").alias("active_users"))
    )
    # Every member is active on day 0, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("cohort_date", "source")
    )
    return active_counts_df.select(
        "cohort_date",
        "source",
        "day_offset",
        cohort_size.alias("cohort_size"),
        "active_users",
    ).withColumn("retention", col("active_users") / col("cohort_size"))


def compute_retention_by_first_day_use(
    feed_df: DataFrame,
    messages_df: DataFrame,
    run_date: date,
    offsets: Sequence[int] = RETENTION_DAY_OFFSETS,
) -> DataFrame:
    """Compute feed retention at ``offsets``, segmented by first-day messenger use.

    New users are grouped by whether they sent or received messages on their first day.
    A user is eligible at an offset only once that day has ended.
    """
    history_period = Period.before(run_date)
    day_offset = col("day_offset")
    retention_flags_df = (
        with_day_offset(active_days(filter_by_period(feed_df, history_period)))
        .groupBy("user_id", "cohort_date")
        .agg(*[bool_or(day_offset == offset).alias(str(offset)) for offset in offsets])
    )
    participants = posexplode(array("user_id", "receiver_id")).alias("party", "user_id")
    messenger_use_df = (
        filter_by_period(messages_df, history_period)
        .select(utc_date().alias("cohort_date"), participants)
        .groupBy("user_id", "cohort_date")
        .agg(
            bool_or(col("party") == 0).alias("sent"),
            bool_or(col("party") == 1).alias("received"),
        )
    )
    sent, received = col("sent"), col("received")
    usage_segment = (
        when(sent & received, "both").when(sent, "sent").when(received, "received")
    )
    return (
        retention_flags_df.join(messenger_use_df, ["user_id", "cohort_date"], "left")
        .withColumn("first_day_use", usage_segment.otherwise("none"))
        .unpivot(
            ["first_day_use", "cohort_date"],
            list(map(str, offsets)),
            "day_offset",
            "retained",
        )
        .withColumn("day_offset", day_offset.cast("int"))
        .filter(date_add("cohort_date", day_offset) < lit(run_date))
        .groupBy("first_day_use", "day_offset")
        .agg(
            count("*").alias("eligible_users"),
            count_if("retained").alias("retained_users"),
        )
        .withColumn("retention", col("retained_users") / col("eligible_users"))
    )

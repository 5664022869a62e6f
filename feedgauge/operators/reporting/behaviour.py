"""User behaviour metrics: sessions, top posts, like attribution and message reciprocity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    least,
    sequence,
    try_divide,
    unix_date,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.times import (
    DAY,
    event_date,
    floor_time,
    seconds_between,
    shift_time,
    utc_date,
)
from feedgauge.operators.common.grouping import repartition_and_split_hot_keys
from feedgauge.operators.common.joins import join_lookup
from feedgauge.operators.common.ordering import (
    cumulative_counts,
    quantile,
    top_n_per_group,
)
from feedgauge.operators.common.reshape import union_app_events, union_by_name
from feedgauge.session import materialize

SESSION_GAP = timedelta(minutes=30)
ATTRIBUTION_WINDOW = timedelta(minutes=60)


def sessionize(
    feed: DataFrame, messages: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each user's events from both logs into sessions, split by at least ``gap`` idle time.

    Events in the same ``gap``-sized time bucket always share a session, so buckets are
    pre-aggregated. This leaves only a few dozen rows per user and day to sort, even for bots.
    """
    user_buckets = (
        union_app_events(feed, messages)
        .groupBy("user_id", floor_time("time", gap))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("events"),
            measures.views(),
            measures.likes(),
            measures.messages(),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    is_new_session = col("first_time") >= shift_time(
        lag("last_time").over(user_window), gap
    )
    return (
        user_buckets.withColumn("after_a_break", is_new_session)
        .withColumn("visit", count_if("after_a_break").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            *measures.sum_columns("events", "views", "likes", "messages"),
        )
        .drop("visit")
    )


def get_top_posts(feed: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most viewed posts per day, with their reach and click-through rate.

    Posts are ranked by view count first, so distinct viewers are counted only for the top posts.
    """
    post_day_keys = ["event_date", "post_id"]
    post_events = feed.filter(col("post_id").isNotNull()).withColumn(
        "event_date", utc_date()
    )
    post_totals = (
        post_events.groupBy(post_day_keys)
        .agg(measures.views(), measures.likes())
        .filter(col("views") > 0)
    )
    top_posts = top_n_per_group(
        post_totals, ["event_date"], [desc("views"), asc("post_id")], count
    )
    view_events = post_events.filter(measures.is_view()).select(
        *post_day_keys, "user_id", "time"
    )
    return (
        join_lookup(view_events, top_posts, post_day_keys)
        .groupBy("event_date", "position", "post_id", "views", "likes")
        .agg(measures.users("reach"))
        .select("*", measures.ctr())
    )


def _compute_like_delays(events: DataFrame) -> DataFrame:
    """Return ``time``, ``likes`` and the ``delay`` since the latest view for rows with likes."""
    cumulative_window = (
        Window.partitionBy("user_id", "post_id", "day")
        .orderBy("time", desc("viewed"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_view_time = F.max(when(col("viewed"), col("time"))).over(cumulative_window)
    delay = seconds_between(last_view_time, "time").alias("delay")
    return events.select("time", "likes", delay).filter(col("likes") > 0)


def attribute_likes_to_views(
    feed: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Count the daily likes that follow the same user's view of the post within ``window``.

    A window function matches each like to the latest preceding view, avoiding a join of views
    to likes. It is partitioned by user, post and day, so views near the end of a day are also
    copied to the next day. For hot-key users only, events with equal timestamps are
    pre-aggregated. This costs a second shuffle but keeps duplicate events from skewing one task.
    """
    if window > DAY:
        raise ValueError("The attribution window cannot be longer than a day.")
    events = feed.filter(
        measures.is_like() | (measures.is_view() & col("post_id").isNotNull())
    )
    regular_events, hot_key_events = repartition_and_split_hot_keys(
        events.select("user_id", "post_id", "time", "action"), "user_id"
    )
    last_day = when(measures.is_view(), utc_date(shift_time("time", window))).otherwise(
        utc_date()
    )
    epoch_days = explode(sequence(unix_date(utc_date()), unix_date(last_day)))
    regular_rows = regular_events.withColumn("day", epoch_days).withColumns(
        {"viewed": measures.is_view(), "likes": measures.is_like().cast("long")}
    )
    preaggregated_rows = (
        hot_key_events.withColumn("day", epoch_days)
        .groupBy("user_id", "post_id", "day", "time")
        .agg(bool_or(measures.is_view()).alias("viewed"), measures.likes())
    )
    is_attributed = col("delay") <= window.total_seconds()
    attributed_likes = measures.total("likes", is_attributed)
    total_delay = measures.total(col("likes") * col("delay"), is_attributed)
    return (
        union_by_name(
            _compute_like_delays(regular_rows), _compute_like_delays(preaggregated_rows)
        )
        .groupBy(event_date())
        .agg(
            *measures.sum_columns("likes"),
            attributed_likes.alias("attributed_likes"),
            try_divide(total_delay, attributed_likes).alias("mean_delay_seconds"),
        )
    )


def compute_message_reciprocity(messages: DataFrame) -> DataFrame:
    """Compute daily two-user conversations, how many got a reply, and the median response time.

    Response time (``wait``) is the interval between the two users' first messages of the day.
    """
    sender = col("user_id")
    receiver = col("receiver_id")
    first_from_lower_id = F.min(when(sender < receiver, col("time")))
    first_from_higher_id = F.min(when(sender > receiver, col("time")))
    wait_histogram = materialize(
        messages.filter(sender != receiver)
        .groupBy(event_date(), least(sender, receiver), greatest(sender, receiver))
        .agg(
            F.abs(seconds_between(first_from_lower_id, first_from_higher_id)).alias(
                "wait"
            ),
            measures.messages(),
        )
        .groupBy("event_date", "wait")
        .agg(F.count("*").alias("conversations"), *measures.sum_columns("messages"))
    )
    daily_totals = wait_histogram.groupBy("event_date").agg(
        *measures.sum_columns("conversations"),
        measures.total("conversations", col("wait").isNotNull()).alias(
            "mutual_conversations"
        ),
        *measures.sum_columns("messages"),
    )
    daily_medians = (
        cumulative_counts(wait_histogram, "wait", "conversations", by=["event_date"])
        .groupBy("event_date")
        .agg(quantile("wait", 0.5).alias("median_wait_seconds"))
    )
    return daily_totals.join(daily_medians, "event_date", "left")

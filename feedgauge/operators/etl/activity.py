"""Daily per-user activity aggregates for the feed and the messenger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, struct

from feedgauge.functions import measures
from feedgauge.functions.times import event_date
from feedgauge.operators.common.reshape import union_by_name

ATTRIBUTES = ("age", "gender", "os")
USER_DAY_KEY = ("event_date", "user_id")
FEED_COUNTERS = ("views", "likes")
MESSAGE_COUNTERS = (
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
COUNTERS = (*FEED_COUNTERS, *MESSAGE_COUNTERS)


def aggregate_feed_activity(feed_df: DataFrame) -> DataFrame:
    """Count views and likes per day, user and attributes."""
    return feed_df.groupBy(event_date(), "user_id", *ATTRIBUTES).agg(
        measures.views(), measures.likes()
    )


def aggregate_message_edges(messages_df: DataFrame) -> DataFrame:
    """Count messages per day, sender, sender attributes and receiver.

    All message counters can be derived from these edges, and edges from several batches can be
    unioned.
    """
    return messages_df.groupBy(event_date(), "user_id", *ATTRIBUTES, "receiver_id").agg(
        measures.messages()
    )


def _to_message_edges(messages_df: DataFrame) -> DataFrame:
    """Map each message to an edge without aggregating, which saves a shuffle in batch jobs."""
    return messages_df.select(
        event_date(), "user_id", *ATTRIBUTES, "receiver_id", measures.message_flag()
    )


def _aggregate_sent(edges_df: DataFrame, *keys: str) -> DataFrame:
    return edges_df.groupBy(*keys).agg(
        F.sum("messages").alias("messages_sent"),
        count_distinct("receiver_id").alias("users_sent"),
    )


def _aggregate_received(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter(col("receiver_id").isNotNull())
        .groupBy("event_date", "receiver_id")
        .agg(
            F.sum("messages").alias("messages_received"),
            measures.users("users_received"),
        )
        .withColumnRenamed("receiver_id", "user_id")
    )


def aggregate_edge_activity(edges_df: DataFrame) -> DataFrame:
    """Compute ``aggregate_message_activity`` from the output of ``aggregate_message_edges``."""
    return (
        _aggregate_sent(edges_df, *USER_DAY_KEY, *ATTRIBUTES)
        .join(_aggregate_received(edges_df), list(USER_DAY_KEY))
        .select(*USER_DAY_KEY, *ATTRIBUTES, *MESSAGE_COUNTERS)
    )


def aggregate_message_activity(messages_df: DataFrame) -> DataFrame:
    """Count messages and distinct contacts, sent and received, per day, sender and attributes.

    Only users who both sent and received a message that day are included. If a user's attributes
    changed, the received counts repeat on each of their rows. Use
    ``aggregate_full_message_activity`` to include users who only sent or only received.
    """
    return aggregate_edge_activity(_to_message_edges(messages_df))


def user_day_activity(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Combine daily feed and message activity; counters from a missing side are null.

    Aggregating the union is equivalent to a null-safe full outer join, and shuffles the feed
    only once.
    """
    engagement_df = feed_df.select(
        event_date(), "user_id", *ATTRIBUTES, *measures.engagement_flags()
    )
    return (
        union_by_name(engagement_df, aggregate_message_activity(messages_df))
        .groupBy(*USER_DAY_KEY, *ATTRIBUTES)
        .agg(*[F.sum(name).alias(name) for name in COUNTERS])
    )


def _get_latest_attributes(log_df: DataFrame, output_col: str) -> DataFrame:
    """Return each user-day's attribute combinations as structs that sort by last event time."""
    return (
        log_df.groupBy(event_date(), "user_id", *ATTRIBUTES)
        .agg(F.max("time").alias("time"))
        .select(*USER_DAY_KEY, struct("time", *ATTRIBUTES).alias(output_col))
    )


def aggregate_full_message_activity(
    feed_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Return one row per day for every user who sent or received a message.

    Attributes come from the user's latest message of that day or, for users who only received,
    from their latest feed event up to and including that day.
    """
    edges_df = _to_message_edges(messages_df)
    user_days_df = (
        union_by_name(
            _aggregate_sent(edges_df, *USER_DAY_KEY),
            _aggregate_received(edges_df),
            _get_latest_attributes(messages_df, "as_sender"),
            _get_latest_attributes(feed_df, "in_feed"),
        )
        .groupBy(*USER_DAY_KEY)
        .agg(
            *measures.sum_columns(*MESSAGE_COUNTERS),
            F.max("as_sender").alias("as_sender"),
            F.max("in_feed").alias("in_feed"),
        )
    )
    running_window = Window.partitionBy("user_id").orderBy("event_date")
    return (
        user_days_df.withColumn(
            "known", coalesce("as_sender", F.max("in_feed").over(running_window))
        )
        .filter(col("as_sender").isNotNull() | (col("messages_received") > 0))
        .select(
            *USER_DAY_KEY,
            *[f"known.{name}" for name in ATTRIBUTES],
            "messages_sent",
            "users_sent",
            "messages_received",
            "users_received",
        )
    )

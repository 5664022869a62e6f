"""A mergeable feed summary of each user's first-seen time, last-seen time and latest OS."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros, when

from feedgauge.functions.times import utc_date
from feedgauge.operators.common.reshape import union_by_name


def _merge_summaries(
    summaries_df: DataFrame, keys: list[str], *extra_aggregates: Column
) -> DataFrame:
    os_by_recency = struct(
        (-unix_micros("os_time")).alias("recency"), "last_os", "os_time"
    )
    return (
        summaries_df.groupBy(keys)
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
            F.min(when(col("last_os").isNotNull(), os_by_recency)).alias("device"),
            *extra_aggregates,
        )
        .select("*", "device.last_os", "device.os_time")
        .drop("device")
    )


def summarize_sources(
    feed_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Summarize ``feed_df`` per user and source, merging in the summary ``existing_df`` if given.

    ``last_os`` ignores nulls, and the lexicographically smallest value wins timestamp ties. Its
    timestamp is stored in ``os_time``, so the result is independent of batch boundaries and order.
    """
    # Scalar min and max run as a hash aggregate, so only the few resulting rows need sorting later.
    partial_df = (
        feed_df.groupBy("user_id", "source", col("os").alias("last_os"))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("events"),
        )
        .withColumn("os_time", col("last_time"))
    )
    return _merge_summaries(
        partial_df if existing_df is None else union_by_name(partial_df, existing_df),
        ["user_id", "source"],
    )


def summarize_by_user(summary_df: DataFrame) -> DataFrame:
    """Return one row per user with the earliest non-null source; the smallest value wins ties."""
    first_touch = F.min(when(col("source").isNotNull(), struct("first_time", "source")))
    users_df = _merge_summaries(
        summary_df, ["user_id"], first_touch["source"].alias("first_source")
    )
    return users_df.select(
        "user_id", "first_time", "last_time", "first_source", "last_os", "events"
    )


def to_cohort_members(summary_df: DataFrame) -> DataFrame:
    """Return each (user, source) pair with its ``cohort_date``, for retention analysis."""
    return summary_df.select(
        "user_id", "source", utc_date("first_time").alias("cohort_date")
    )

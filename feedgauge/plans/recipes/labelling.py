"""Derived column recipes: dates, 15-minute intervals, time of day and user hash buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from feedgauge.functions import measures
from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.times import (
    format_time_of_day,
    event_date,
    utc_day_start,
    quarter_hour_start,
    utc_date,
)
from feedgauge.operators.experiments.metrics import NUM_BUCKETS
from feedgauge.operators.reporting.audience import aggregate_messenger_by_day
from feedgauge.plans.settings import RUN_DATE
from feedgauge.sources.inputs import Inputs


def arrivals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events by event date and arrival date."""
    date_cols = [event_date(), utc_date("received_at").alias("arrival_date")]
    return (
        Inputs(spark, data_dir).feed.groupBy(date_cols).agg(count("*").alias("events"))
    )


def messages_at_midnights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily messages, keyed by the UTC midnight timestamp for time series charts."""
    by_day = Inputs(spark, data_dir).messages.groupBy(
        utc_day_start(utc_date()).alias("day_start")
    )
    return by_day.agg(measures.messages())


def arrivals_by_quarter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events per 15-minute arrival interval; ingestion stalls show as a gap, then a spike."""
    arrival_interval = quarter_hour_start("received_at").alias("ts")
    return (
        Inputs(spark, data_dir)
        .feed.groupBy(arrival_interval)
        .agg(count("*").alias("events"))
    )


def daily_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum views and likes by time of day (e.g. ``09:15``) across all dates."""
    feed = Inputs(spark, data_dir).feed
    interval_counts = feed.groupBy(quarter_hour_start().alias("ts")).agg(
        measures.views(), measures.likes()
    )
    return interval_counts.groupBy(format_time_of_day("ts").alias("hm")).agg(
        *measures.sum_columns("views", "likes")
    )


def users_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed users by days since their last event, as of the run date."""
    days_ago = datediff(lit(RUN_DATE), utc_date(F.max("time"))).alias("days_ago")
    user_recency = Inputs(spark, data_dir).feed.groupBy("user_id").agg(days_ago)
    return user_recency.groupBy("days_ago").agg(count("*").alias("users"))


def rounded_messages_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily average messages per sender, rounded half-even to two decimal places."""
    return aggregate_messenger_by_day(Inputs(spark, data_dir).messages).select(
        "event_date", "avg_messages"
    )


def user_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feed user to a deterministic hash bucket."""
    users = Inputs(spark, data_dir).feed.select("user_id").distinct()
    return users.withColumn("bucket", hash_bucket("user_id", NUM_BUCKETS))

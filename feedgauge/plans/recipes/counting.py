"""Aggregation recipes: counts, sums, ratios and multi-level aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, count, grouping, when

from feedgauge.functions import measures
from feedgauge.functions.times import event_date, utc_week_start
from feedgauge.operators.etl import activity, slices
from feedgauge.operators.experiments.units import aggregate_engagement
from feedgauge.operators.reporting import audience, retention
from feedgauge.sources.inputs import Inputs


def messages_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages sent by each user, excluding those with a null receiver."""
    return Inputs(spark, data_dir).messages.groupBy("user_id").agg(measures.messages())


def engagement_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily views and likes by age, gender and OS."""
    return slices.aggregate_feed_by_profile(Inputs(spark, data_dir).feed)


def post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct users who interacted with each post."""
    return Inputs(spark, data_dir).feed.groupBy("post_id").agg(measures.users())


def estimated_weekly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct feed users per calendar week."""
    by_week = Inputs(spark, data_dir).feed.groupBy(utc_week_start().alias("week_start"))
    return by_week.agg(measures.estimate_distinct_users())


def daily_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the six per-user activity counters by day."""
    user_days = activity.user_day_activity(*Inputs(spark, data_dir).logs())
    return user_days.groupBy("event_date").agg(
        *measures.sum_columns(*activity.COUNTERS)
    )


def first_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first feed activity date of each (user, source) pair."""
    return retention.get_cohort_members(Inputs(spark, data_dir).feed)


def mean_user_ctr_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-user click-through rate by source, weighting users equally."""
    user_engagement = aggregate_engagement(
        Inputs(spark, data_dir).feed, "source", "user_id"
    )
    return user_engagement.groupBy("source").agg(avg("ctr").alias("mean_ctr"))


def pooled_ctr_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled CTR (total likes / total views) by source, weighting views equally."""
    return aggregate_engagement(Inputs(spark, data_dir).feed, "source")


def user_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (user, operating system) pairs in the feed."""
    return Inputs(spark, data_dir).feed.select("user_id", "os").distinct()


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cohort members by cohort date and source."""
    members = retention.get_cohort_members(Inputs(spark, data_dir).feed)
    return members.groupBy("cohort_date", "source").agg(count("*").alias("members"))


def visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed users by their number of active days."""
    user_days = audience.active_days(Inputs(spark, data_dir).feed)
    days_per_user = user_days.groupBy("user_id").agg(count("*").alias("active_days"))
    return days_per_user.groupBy("active_days").agg(count("*").alias("users"))


def engagement_by_each_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily views and likes separately by OS, gender and age, preserving column types."""
    feed = Inputs(spark, data_dir).feed.select(
        event_date(), "action", *slices.DIMENSIONS
    )
    grouping_sets = [["event_date", name] for name in slices.DIMENSIONS]
    dimension = coalesce(
        *[when(grouping(name) == 0, name) for name in slices.DIMENSIONS]
    )
    return feed.groupingSets(grouping_sets, "event_date", *slices.DIMENSIONS).agg(
        dimension.alias("dimension"), measures.views(), measures.likes()
    )

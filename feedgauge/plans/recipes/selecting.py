"""Recipes for reading, writing, filtering and reshaping data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from feedgauge.functions import measures
from feedgauge.functions.periods import filter_by_period
from feedgauge.functions.times import DAY, WEEK, event_date
from feedgauge.jobs.slices import DAILY_SLICES, backfill_slices, load_daily_slices
from feedgauge.operators.common.reshape import union_app_events, unpivot_dimensions
from feedgauge.operators.experiments.units import (
    aggregate_engagement,
    filter_by_arms,
    build_unit_table,
)
from feedgauge.operators.monitoring.buckets import get_alert_lookback_period
from feedgauge.operators.reporting import audience, retention
from feedgauge.plans.settings import (
    MAIN_PAIR,
    REPORT_PERIOD,
    RUN_DATE,
    RUN_TIME,
    TEST_PERIOD,
    YESTERDAY,
)
from feedgauge.sources.adhoc import run_sql
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Warehouse, new_scratch_table_name


def feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full feed log with schema validation."""
    return Inputs(spark, data_dir).feed


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full message log with schema validation."""
    return Inputs(spark, data_dir).messages


def senders_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count senders and messages by operating system, using SQL with a parameterized table name."""
    query = """
        SELECT os, count(DISTINCT user_id) AS senders, count(receiver_id) AS messages
        FROM IDENTIFIER(:table) GROUP BY os
    """
    return run_sql(Inputs(spark, data_dir), query, "message_actions", RUN_DATE)


def new_slice_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new named slice table for the eight report days; count rows by date and dimension."""
    table_name = new_scratch_table_name(DAILY_SLICES)
    backfill_slices(
        Inputs(spark, data_dir),
        Warehouse.scratch(spark),
        REPORT_PERIOD,
        sql_name=table_name,
    )
    return (
        spark.table(table_name)
        .groupBy("event_date", "dimension")
        .agg(count("*").alias("slices"))
    )


def two_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run yesterday's and today's daily loads and return the resulting slice table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for run_date in (RUN_DATE - DAY, RUN_DATE):
        load_daily_slices(inputs, warehouse, run_date)
    return warehouse.read(DAILY_SLICES)


def message_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each message's time, sender and receiver; other columns are pruned from the scan."""
    return Inputs(spark, data_dir).messages.select("time", "user_id", "receiver_id")


def post_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes, views and click-through rate per post."""
    return aggregate_engagement(Inputs(spark, data_dir).feed, "post_id")


def source_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily views and likes by acquisition source, in the slice table's long format."""
    feed = Inputs(spark, data_dir).feed
    daily_metrics = feed.groupBy(event_date(), "source").agg(
        measures.views(), measures.likes()
    )
    return unpivot_dimensions(
        daily_metrics, ["event_date", "views", "likes"], ["source"]
    )


def narrow_daily_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the daily feed counts to 32-bit integers, failing on overflow."""
    daily_metrics = audience.aggregate_feed_by_day(Inputs(spark, data_dir).feed)
    return daily_metrics.select(
        "event_date", *map(measures.checked_int, ["dau", "views", "likes"])
    )


def experiment_week_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to the experiment period, including its first and last days."""
    return filter_by_period(Inputs(spark, data_dir).feed, TEST_PERIOD)


def yesterdays_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's feed events, as read by the daily load."""
    return filter_by_period(Inputs(spark, data_dir).feed, YESTERDAY)


def report_days_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter messages to the last eight complete days."""
    return filter_by_period(Inputs(spark, data_dir).messages, REPORT_PERIOD)


def monitored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to the alert lookback period: completed 15-minute intervals since yesterday."""
    return filter_by_period(
        Inputs(spark, data_dir).feed, get_alert_lookback_period(RUN_TIME)
    )


def compared_arms_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to the control and treatment arms."""
    return filter_by_arms(Inputs(spark, data_dir).feed, MAIN_PAIR)


def last_weeks_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (user, source) pairs first seen in the feed seven days before the run date."""
    members = retention.get_cohort_members(Inputs(spark, data_dir).feed)
    return members.filter(col("cohort_date") == RUN_DATE - WEEK)


def app_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-days present in either log."""
    return audience.active_days(union_app_events(*Inputs(spark, data_dir).logs()))


def app_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed and message events into one DataFrame."""
    events = union_app_events(*Inputs(spark, data_dir).logs())
    return events.select("log_name", "user_id", "time", "action", "receiver_id")


def feed_days_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed metrics for the full history, in ascending date order."""
    return audience.aggregate_feed_by_day(Inputs(spark, data_dir).feed).orderBy(
        "event_date"
    )


def first_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-row preview of the experiment's unit table."""
    units = build_unit_table(Inputs(spark, data_dir).feed, TEST_PERIOD, MAIN_PAIR)
    return units.orderBy("exp_group", "user_id").limit(5)


def charted_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's daily feed metrics, skipping the earliest day, which is only a baseline."""
    daily_metrics = audience.aggregate_feed_by_day(
        filter_by_period(Inputs(spark, data_dir).feed, REPORT_PERIOD)
    )
    return daily_metrics.orderBy("event_date").offset(1)

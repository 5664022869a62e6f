"""Queries for the daily report and related audience metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import DAY, WEEK, event_date, utc_day_start
from feedgauge.jobs import dashboards
from feedgauge.jobs.report import REPORT_SERIES, run_daily_report
from feedgauge.operators.reporting import audience, breakdowns, daily_report, retention
from feedgauge.plans.settings import HISTORICAL_PERIOD, REPORT_PERIOD, RUN_DATE
from feedgauge.sources.adhoc import FEED_AUDIENCE_SQL, run_sql
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Warehouse


def daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily report job and return the week-over-week comparison of its seven metrics."""
    return run_daily_report(Inputs(spark, data_dir), Warehouse.scratch(spark), RUN_DATE)


def dau_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users active in either product over the eight-day report period."""
    daily_overview = audience.build_daily_overview(
        *Inputs(spark, data_dir).logs(REPORT_PERIOD)
    )
    return daily_overview.select("event_date", "dau_any")


def dau_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users active in both products over the report period, omitting days with none."""
    daily_overview = audience.build_daily_overview(
        *Inputs(spark, data_dir).logs(REPORT_PERIOD)
    )
    return daily_overview.select("event_date", "dau_both").filter(col("dau_both") > 0)


def feed_dau_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed DAU and click-through rate for each day of the report period."""
    daily_metrics = audience.aggregate_feed_by_day(
        filter_by_period(Inputs(spark, data_dir).feed, REPORT_PERIOD)
    )
    return daily_metrics.select("event_date", "dau", "ctr")


def daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events by action for each day of the report period."""
    return audience.count_actions_by_day(
        filter_by_period(Inputs(spark, data_dir).feed, REPORT_PERIOD)
    )


def daily_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders, messages and messages per sender for each day of the report period."""
    return audience.aggregate_messenger_by_day(
        filter_by_period(Inputs(spark, data_dir).messages, REPORT_PERIOD)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users by source for the cohort first seen seven days before the run date."""
    feed = Inputs(spark, data_dir).feed
    cohort_date = RUN_DATE - WEEK
    members = retention.get_cohort_members(
        filter_by_period(feed, Period.before(cohort_date + DAY))
    )
    visits = filter_by_period(feed, HISTORICAL_PERIOD).select(
        "user_id", event_date(), "source"
    )
    retention_curve = retention.compute_cohort_curve(members, visits, cohort_date)
    return retention_curve.select(
        utc_day_start("event_date").alias("date"), "source", "total_users"
    )


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report's seven metrics week over week without writing to the warehouse."""
    return daily_report.week_over_week(*Inputs(spark, data_dir).logs(), RUN_DATE)


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of the daily report."""
    return daily_report.digest(week_over_week(spark, data_dir))


def report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day series for the report's charts, each sorted by date."""
    warehouse = Warehouse.scratch(spark)
    run_daily_report(Inputs(spark, data_dir), warehouse, RUN_DATE)
    return (
        warehouse.read(REPORT_SERIES)
        .drop("run_date")
        .orderBy("metric", "series", "event_date")
    )


def templated_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard ad hoc SQL template against the feed."""
    return run_sql(Inputs(spark, data_dir), FEED_AUDIENCE_SQL, "feed_actions", RUN_DATE)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily and weekly users of the feed only, the messenger only, and both products."""
    return audience.compute_product_overlap(*Inputs(spark, data_dir).logs())


def week_over_week_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week changes in feed metrics by OS, gender, age and source."""
    return breakdowns.compare_segments_week_over_week(
        filter_by_period(Inputs(spark, data_dir).feed, HISTORICAL_PERIOD)
    )


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly feed users and engagement for every combination of dashboard filters."""
    return breakdowns.build_weekly_cube(Inputs(spark, data_dir).feed)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU and rolling WAU and MAU across both products."""
    return audience.compute_rolling_active_users(
        *Inputs(spark, data_dir).logs(HISTORICAL_PERIOD)
    )


def weekly_user_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned feed users per week."""
    growth_accounting = audience.compute_weekly_growth_accounting(
        filter_by_period(Inputs(spark, data_dir).feed, HISTORICAL_PERIOD)
    )
    return growth_accounting.filter(HISTORICAL_PERIOD.touches("week_start"))


def dau_any_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of daily users active in either product."""
    return audience.estimate_daily_active_users(
        *Inputs(spark, data_dir).logs(HISTORICAL_PERIOD)
    )


def audience_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed DAU, WAU and MAU by source from stored daily sketches."""
    inputs = Inputs(spark, data_dir)
    return dashboards.refresh_audience_sketches(
        inputs, Warehouse.scratch(spark), HISTORICAL_PERIOD
    )

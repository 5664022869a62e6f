"""Log ingestion, data quality checks and the daily tables derived from the logs."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions import measures
from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import event_date
from feedgauge.jobs import ingest, upkeep
from feedgauge.jobs import slices as slice_jobs
from feedgauge.operators.etl import activity, history, quality, slices
from feedgauge.plans.settings import (
    HISTORICAL_PERIOD,
    RUN_DATE,
    SLICES_FIRST_LOAD,
    USER_TABLES_FIRST_LOAD,
    YESTERDAY,
)
from feedgauge.session import materialize
from feedgauge.sources.adhoc import WEEKLY_SLICES_SQL
from feedgauge.sources.exports import FEED_EXPORT
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Warehouse, new_scratch_table_name


def ingest_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed exports and return each line's parsed values or reject reason."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_feed_exports(Inputs(spark, data_dir), warehouse)
    return ingest.read_line_outcomes(warehouse, FEED_EXPORT)


def ingest_message_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message exports and return the manifest, with one row per file."""
    manifest_df = ingest.ingest_message_exports(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    )
    return manifest_df.withColumnRenamed("users", "senders").drop("load_id")


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, late arrivals, clock skew and missing values per log and day."""
    return upkeep.check_log_quality(Inputs(spark, data_dir), Warehouse.scratch(spark))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival lag quantiles per log and arrival date."""
    return quality.arrival_lag_quantiles(*Inputs(spark, data_dir).logs())


def heavy_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who generate a large share of a day's traffic."""
    return quality.find_heavy_hitters(*Inputs(spark, data_dir).logs())


def compact_feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed log and store it partitioned by event date."""
    return upkeep.compact_feed(Inputs(spark, data_dir), Warehouse.scratch(spark))


def first_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen table after an initial load and an upsert of all later arrivals."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    upkeep.update_first_seen(inputs, warehouse, until=USER_TABLES_FIRST_LOAD)
    return upkeep.update_first_seen(inputs, warehouse)


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's attribute versions after an initial load and an incremental merge."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    upkeep.update_attribute_history(inputs, warehouse, until=USER_TABLES_FIRST_LOAD)
    return upkeep.update_attribute_history(inputs, warehouse)


def messages_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily senders and messages by the sender's arm and source as of the send time."""
    inputs = Inputs(spark, data_dir)
    attribute_history_df = upkeep.update_attribute_history(
        inputs, Warehouse.scratch(spark)
    )
    message_counts_df = materialize(
        inputs.messages.groupBy("user_id", "time").agg(measures.messages())
    )
    return (
        history.join_state_as_of(message_counts_df, attribute_history_df)
        .groupBy(event_date(), "state.exp_group", "state.source")
        .agg(measures.users("senders"), *measures.sum_columns("messages"))
    )


def user_day_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's views and likes per user."""
    return activity.aggregate_feed_activity(
        filter_by_period(Inputs(spark, data_dir).feed, YESTERDAY)
    )


def user_day_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's message activity for users who both sent and received messages."""
    return activity.aggregate_message_activity(
        filter_by_period(Inputs(spark, data_dir).messages, YESTERDAY)
    )


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combined feed and messenger counts per user and day."""
    return activity.user_day_activity(*Inputs(spark, data_dir).logs())


def user_day_messages_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message activity per user, including users who only sent or only received."""
    return activity.aggregate_full_message_activity(*Inputs(spark, data_dir).logs())


def slice_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yesterday's activity by operating system."""
    return slices.daily_slices(
        *Inputs(spark, data_dir).logs(YESTERDAY), dimensions=["os"]
    )


def slice_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yesterday's activity by gender."""
    return slices.daily_slices(
        *Inputs(spark, data_dir).logs(YESTERDAY), dimensions=["gender"]
    )


def slice_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yesterday's activity by exact age."""
    return slices.daily_slices(
        *Inputs(spark, data_dir).logs(YESTERDAY), dimensions=["age"]
    )


def daily_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yesterday's activity by each of the three dimensions without writing it."""
    return slices.daily_slices(*Inputs(spark, data_dir).logs(YESTERDAY))


def daily_slices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load of the slice table and return the rows written for yesterday."""
    return slice_jobs.load_daily_slices(
        Inputs(spark, data_dir), Warehouse.scratch(spark), RUN_DATE
    )


def slices_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the slice table for all past days in a single run."""
    return slice_jobs.backfill_slices(
        Inputs(spark, data_dir), Warehouse.scratch(spark), HISTORICAL_PERIOD
    )


def slice_table_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query weekly totals in SQL from the named slice table after a backfill, load and reload."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table_name = new_scratch_table_name(slice_jobs.DAILY_SLICES)
    for period in (Period.before(YESTERDAY.start), YESTERDAY, YESTERDAY):
        slice_jobs.backfill_slices(inputs, warehouse, period, sql_name=table_name)
    return spark.sql(WEEKLY_SLICES_SQL, args={"table": table_name})


def slices_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slice table and its changes after an initial load and a late-data upsert."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    slice_jobs.merge_arrivals(inputs, warehouse, until=SLICES_FIRST_LOAD)
    return slice_jobs.merge_arrivals(inputs, warehouse, since=SLICES_FIRST_LOAD)


def slices_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slice table after replaying the scheduler's retries, reruns and missed days."""
    return slice_jobs.replay_slice_runs(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    )


def slices_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the slice table and reconcile it against the raw logs."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    slice_jobs.backfill_slices(inputs, warehouse, HISTORICAL_PERIOD)
    return slice_jobs.reconcile_slices(inputs, warehouse, HISTORICAL_PERIOD)

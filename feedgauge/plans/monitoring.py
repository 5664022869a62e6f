"""Queries for 15-minute metrics and anomaly alerts, for the current run and historical replays."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import filter_by_period
from feedgauge.jobs.alerts import fill_outbox, build_recent_series, run_anomaly_alerts
from feedgauge.jobs.delivery import list_parts_due, update_delivery_log
from feedgauge.operators.monitoring import alerts, bands, buckets, polls
from feedgauge.plans.settings import DASHBOARD_LINK, RECEIPTS_FIRST_LOAD, RUN_TIME
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Warehouse

RECENT = buckets.get_alert_lookback_period(RUN_TIME)
HISTORY = buckets.get_full_history_period(RUN_TIME)


def _load_full_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.metric_series(*Inputs(spark, data_dir).logs(HISTORY))


def anomaly_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 15-minute anomaly alert job and return the alert status of each metric."""
    inputs = Inputs(spark, data_dir)
    return run_anomaly_alerts(
        inputs, Warehouse.scratch(spark), RUN_TIME, DASHBOARD_LINK
    )


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue today's report and alert messages without duplicates and return the outbox."""
    return fill_outbox(
        Inputs(spark, data_dir), Warehouse.scratch(spark), RUN_TIME, DASHBOARD_LINK
    )


def outbox_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat message delivery log with an initial load, then merge in later receipts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    update_delivery_log(inputs, warehouse, until=RECEIPTS_FIRST_LOAD)
    return update_delivery_log(inputs, warehouse, since=RECEIPTS_FIRST_LOAD)


def outbox_parts_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the texts and charts pending delivery to each chat, in send order."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    update_delivery_log(inputs, warehouse)
    return list_parts_due(inputs, warehouse)


def feed_metrics_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed metrics for each completed 15-minute bucket since yesterday."""
    return buckets.aggregate_feed_buckets(
        filter_by_period(Inputs(spark, data_dir).feed, RECENT)
    )


def message_metrics_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messenger metrics for each completed 15-minute bucket since yesterday."""
    return buckets.aggregate_message_buckets(
        filter_by_period(Inputs(spark, data_dir).messages, RECENT)
    )


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time series for each monitored metric since yesterday."""
    return build_recent_series(Inputs(spark, data_dir), RUN_TIME)


def metric_series_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of all six metrics in wide format, ordered by timestamp."""
    return buckets.aggregate_app_buckets(
        *Inputs(spark, data_dir).logs(HISTORY)
    ).orderBy("ts")


def sigma_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's series with its rolling mean, standard deviation and smoothed band."""
    return bands.with_chart_bands(_load_full_metric_series(spark, data_dir))


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each metric's latest value is outside its band."""
    return bands.newest(bands.judge(metric_series(spark, data_dir)))


def alert_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recent bucket's percent change from the previous bucket and day over day."""
    return bands.with_percent_changes(metric_series(spark, data_dir))


def alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alert rule on the full history and return every alert it would have raised."""
    return alerts.replay(_load_full_metric_series(spark, data_dir))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format an alert message for each metric firing in its latest completed 15-minute bucket."""
    alert_status_df = alerts.current_verdicts(metric_series(spark, data_dir))
    return alerts.alert_texts(bands.filter_alerts(alert_status_df), DASHBOARD_LINK)


def alert_message_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a message for every alert in the full history."""
    return alerts.alert_texts(alert_replay(spark, data_dir), DASHBOARD_LINK)


def same_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect buckets that are anomalous relative to the same time of day in the previous week."""
    return alerts.same_time_alerts(_load_full_metric_series(spark, data_dir))


def outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute buckets that are empty or alerting after zero-filling gaps."""
    bucket_counts_df = buckets.aggregate_bucket_counts(
        *Inputs(spark, data_dir).logs(HISTORY)
    )
    return alerts.outages(bucket_counts_df, HISTORY.end)


def alert_poll_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each scheduled alert run and return its observed values and alert decisions."""
    inputs = Inputs(spark, data_dir)
    return polls.replay_polls(*inputs.logs(), inputs.job_runs)


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each combination of band width and window length would have raised."""
    return bands.sweep_rules(_load_full_metric_series(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts that occur close together in time into incidents."""
    return alerts.incidents(alert_replay(spark, data_dir))


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the OS, gender, age and source segments with the largest change in each views alert."""
    return alerts.drill_down(filter_by_period(Inputs(spark, data_dir).feed, HISTORY))


def segment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alert rule separately for each OS, gender, age and source segment."""
    return alerts.segment_alerts(
        filter_by_period(Inputs(spark, data_dir).feed, HISTORY)
    )

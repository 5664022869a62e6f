"""The 15-minute anomaly alert job and the backfill of the current day's notifications."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedgauge.functions.periods import Period
from feedgauge.functions.times import as_utc, utc_week_start
from feedgauge.jobs import outbox
from feedgauge.operators.common.reshape import union_by_name
from feedgauge.operators.monitoring import alerts, bands, buckets
from feedgauge.operators.monitoring.bands import DEFAULT_BAND_RULE, BandRule
from feedgauge.operators.reporting.daily_report import week_over_week
from feedgauge.session import materialize
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Table, Warehouse

ALERT_CHARTS = Table(
    "alert_charts",
    "metric STRING, alert_ts TIMESTAMP, ts TIMESTAMP, value DOUBLE, top DOUBLE, bottom DOUBLE, "
    "week DATE",
    partition_by=("week",),
    key=("metric", "alert_ts"),
)


def build_recent_series(
    inputs: Inputs, run_time: datetime, fill_gaps: bool = False
) -> DataFrame:
    """Build the six metric time series from 00:00 yesterday to the last complete bucket."""
    period = buckets.get_alert_lookback_period(run_time)
    counts_df = buckets.aggregate_bucket_counts(*inputs.logs(period))
    return buckets.unpivot_to_series(
        buckets.fill_gaps(counts_df, period.end) if fill_gaps else counts_df
    )


def run_anomaly_alerts(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    dashboard_link: str,
    rule: BandRule = DEFAULT_BAND_RULE,
    fill_gaps: bool = False,
) -> DataFrame:
    """Check each metric's latest complete 15-minute bucket for anomalies and return the results.

    Each alert has its chart data written and its message enqueued, once per metric and bucket.
    With ``fill_gaps``, empty buckets count as zero, so a full outage also triggers an alert.
    """
    series_df = materialize(build_recent_series(inputs, run_time, fill_gaps))
    results_df = materialize(alerts.current_verdicts(series_df, rule))
    alerts_df = bands.filter_alerts(results_df)

    alert_keys_df = alerts_df.select(
        "metric", col("ts").alias("alert_ts"), utc_week_start("ts").alias("week")
    )
    warehouse.insert_missing(
        ALERT_CHARTS,
        bands.with_chart_bands(series_df, rule).join(alert_keys_df, "metric"),
    )
    outbox.queue(warehouse, outbox.alert_messages(alerts_df, dashboard_link))
    return results_df


def fill_outbox(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    dashboard_link: str,
    rule: BandRule = DEFAULT_BAND_RULE,
) -> DataFrame:
    """Enqueue every report and alert due so far today and return today's outbox.

    This backfills missed runs. Messages that are already queued are left unchanged.
    """
    now = as_utc(run_time)
    today = Period.days(now.date(), now.date())
    report_df = outbox.report_message(
        week_over_week(inputs.feed, inputs.messages, now.date())
    )
    alerts_df = alerts.replay(build_recent_series(inputs, now), rule)
    messages_df = union_by_name(
        report_df, outbox.alert_messages(alerts_df, dashboard_link)
    )
    outbox.queue(
        warehouse,
        materialize(messages_df.filter(today.holds("ts") & (col("ts") <= now))),
    )
    return warehouse.read(outbox.OUTBOX).filter(today.holds("ts")).drop("week")

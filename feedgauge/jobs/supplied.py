"""Run the slice, report and alert jobs together on caller-supplied logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from feedgauge.functions import measures
from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import as_utc
from feedgauge.jobs.alerts import run_anomaly_alerts
from feedgauge.jobs.report import run_daily_report
from feedgauge.jobs.slices import load_daily_slices
from feedgauge.operators.common.reshape import unpivot_metrics, union_with_label
from feedgauge.session import run_concurrently, stage
from feedgauge.sources.inputs import SuppliedInputs
from feedgauge.sources.warehouse import Warehouse

_SLICE_METRICS = ("views", "likes", "messages_sent")


def _with_materialized_period(log: DataFrame, period: Period) -> DataFrame:
    """Return the log up to the end of ``period``, reading that period from a staged snapshot."""
    return stage(filter_by_period(log, period)).union(
        filter_by_period(log, Period.before(period.start))
    )


def run_on_external_logs(
    feed: DataFrame,
    messages: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    dashboard_link: str,
) -> DataFrame:
    """Run the three jobs and return the ``value`` of each ``job``'s main metrics.

    The logs can come from any source, such as an upstream database, and are validated before
    anything is written. The last eight days are staged once, so the jobs see a consistent
    snapshot and don't re-read those rows from the source. Reruns do not duplicate any output.
    """
    spark, run_time = warehouse.spark, as_utc(run_time)
    run_date = run_time.date()
    recent_period = Period(Period.trailing(run_date, days=8).start, run_time)
    validated = SuppliedInputs(spark, feed_actions=feed, message_actions=messages)
    inputs = SuppliedInputs(
        spark,
        **{
            name: _with_materialized_period(log, recent_period)
            for name, log in validated.tables.items()
        },
    )
    slices, report, alerts = run_concurrently(
        spark,
        lambda: load_daily_slices(inputs, warehouse, run_date),
        lambda: run_daily_report(inputs, warehouse, run_date),
        lambda: run_anomaly_alerts(inputs, warehouse, run_time, dashboard_link),
    )
    slice_totals = slices.filter("dimension = 'os'").agg(
        *measures.sum_columns(*_SLICE_METRICS)
    )
    results = {
        "slices": unpivot_metrics(slice_totals, [], _SLICE_METRICS),
        "report": report,
        "alerts": alerts,
    }
    return union_with_label("job", results).select("job", "metric", "value")

"""The daily report job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedgauge.functions.periods import Period
from feedgauge.jobs import outbox
from feedgauge.jobs.upkeep import FIRST_SEEN
from feedgauge.operators.etl.first_seen import to_cohort_members
from feedgauge.operators.reporting.audience import (
    aggregate_daily_usage,
    build_overview_from_usage,
)
from feedgauge.operators.reporting.daily_report import (
    build_chart_series,
    compare_with_previous_week,
)
from feedgauge.session import materialize, run_concurrently
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Table, Warehouse

REPORT_SERIES = Table(
    "report_series",
    "metric STRING, series STRING, event_date DATE, value DOUBLE, run_date DATE",
    partition_by=("run_date",),
)


def run_daily_report(inputs: Inputs, warehouse: Warehouse, run_date: date) -> DataFrame:
    """Write the chart series, queue the digest, and return yesterday's week-over-week comparison.

    Each log is scanned once, over an eight-day window. The new-user cohort from a week ago comes
    from the first-seen table, which is updated incrementally. The digest is queued last, so its
    chart data is complete by the time it is delivered.
    """

    def materialize_recent_usage() -> tuple[DataFrame, DataFrame]:
        usage = materialize(
            aggregate_daily_usage(*inputs.logs(Period.trailing(run_date, days=8)))
        )
        return usage, materialize(build_overview_from_usage(usage))

    (usage, overview), first_seen = run_concurrently(
        inputs.spark,
        materialize_recent_usage,
        lambda: FIRST_SEEN.catch_up(inputs, warehouse),
    )

    def write_series() -> None:
        series = build_chart_series(
            usage, overview, to_cohort_members(first_seen), run_date
        )
        dated_series = series.withColumn("run_date", lit(run_date))
        warehouse.replace_where(
            REPORT_SERIES, dated_series, col("run_date") == run_date
        )

    _, comparison = run_concurrently(
        inputs.spark,
        write_series,
        lambda: materialize(compare_with_previous_week(overview, run_date)),
    )
    outbox.queue(warehouse, outbox.report_message(comparison))
    return comparison

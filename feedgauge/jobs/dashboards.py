"""Jobs that refresh the dashboard tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import floor_to_quarter_hour
from feedgauge.operators.reporting import audience, campaigns, retention
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Table, Warehouse

DASHBOARD_TODAY = Table(
    "dashboard_today",
    "ts TIMESTAMP, hm STRING, users_feed BIGINT, views BIGINT, likes BIGINT, ctr DOUBLE, "
    "users_so_far BIGINT",
)
DASHBOARD_HISTORY = Table(
    "dashboard_history",
    "event_date DATE, dau_any BIGINT, dau_feed BIGINT, dau_messenger BIGINT, dau_both BIGINT, "
    "views BIGINT, likes BIGINT, ctr DOUBLE, messages BIGINT, avg_messages DOUBLE",
    partition_by=("event_date",),
)
DASHBOARD_RETENTION = Table(
    "dashboard_retention",
    "cohort_date DATE, source STRING, day_offset INT, cohort_size BIGINT, active_users BIGINT, "
    "retention DOUBLE",
)
DASHBOARD_CAMPAIGNS = Table(
    "dashboard_campaigns",
    "campaign_id BIGINT, in_campaign BOOLEAN, day_offset INT, eligible_users BIGINT, "
    "active_users BIGINT, retention DOUBLE, views BIGINT, likes BIGINT, ctr DOUBLE",
)
AUDIENCE_SKETCHES = Table(
    "audience_sketches",
    "event_date DATE, source STRING, sketch BINARY",
    partition_by=("event_date",),
)


def refresh_today(
    inputs: Inputs, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Overwrite the operational dashboard table with today's complete 15-minute buckets."""
    end = floor_to_quarter_hour(run_time)
    warehouse.replace(
        DASHBOARD_TODAY,
        audience.aggregate_intraday_feed(
            filter_by_period(inputs.feed, Period(end.date(), end))
        ),
    )
    return warehouse.read(DASHBOARD_TODAY)


def refresh_history(inputs: Inputs, warehouse: Warehouse, period: Period) -> DataFrame:
    """Overwrite and return a period's daily partitions of the analytical dashboard table."""
    date_range = period.whole_days()
    overview_df = audience.build_daily_overview(*inputs.logs(date_range))
    warehouse.replace_where(DASHBOARD_HISTORY, overview_df, date_range.touches())
    return warehouse.read(DASHBOARD_HISTORY).filter(date_range.touches())


def refresh_retention(
    inputs: Inputs, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Overwrite the retention dashboard table with all cohorts before the run date."""
    history_df = filter_by_period(inputs.feed, Period.before(run_date))
    warehouse.replace(DASHBOARD_RETENTION, retention.build_retention_matrix(history_df))
    return warehouse.read(DASHBOARD_RETENTION)


def refresh_campaigns(
    inputs: Inputs, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Overwrite the campaign dashboard table, comparing each campaign's new users to all others."""
    comparison_df = campaigns.compare_campaign_cohorts(
        inputs.feed, inputs.campaigns, run_date
    )
    warehouse.replace(DASHBOARD_CAMPAIGNS, comparison_df)
    return warehouse.read(DASHBOARD_CAMPAIGNS)


def refresh_audience_sketches(
    inputs: Inputs, warehouse: Warehouse, period: Period
) -> DataFrame:
    """Write a period's daily HyperLogLog sketches and return rolling active users per source.

    Weekly and monthly counts are rolled up from the stored sketches, including those from
    earlier runs, so a daily run scans only one day of events.
    """
    date_range = period.whole_days()
    sketches_df = audience.audience_sketches(filter_by_period(inputs.feed, date_range))
    warehouse.replace_where(AUDIENCE_SKETCHES, sketches_df, date_range.touches())
    return audience.roll_up_sketches(warehouse.read(AUDIENCE_SKETCHES)).filter(
        date_range.touches()
    )

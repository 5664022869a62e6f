"""Maintenance jobs for the raw logs: data quality checks, compaction and derived user tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from feedgauge.functions.periods import ALL_TIME, Period, filter_by_period
from feedgauge.operators.etl import first_seen, history, quality
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.summaries import IncrementalSummary
from feedgauge.sources.warehouse import Table, Warehouse

LOG_QUALITY = Table(
    "log_quality",
    "log_name STRING, event_date DATE, row_count BIGINT, repeated_rows BIGINT, late_rows BIGINT, "
    "ahead_rows BIGINT, missing_attribute_rows BIGINT, uncounted_rows BIGINT",
    partition_by=("event_date",),
)
COMPACT_FEED = Table(
    "compact_feed",
    "user_id BIGINT, post_id BIGINT, time TIMESTAMP, action STRING, age INT, gender INT, "
    "os STRING, source STRING, exp_group INT, event_date DATE, received_at TIMESTAMP, "
    "copies BIGINT",
    partition_by=("event_date",),
)
FIRST_SEEN = IncrementalSummary(
    "first_seen",
    "user_id BIGINT, source STRING, first_time TIMESTAMP, last_time TIMESTAMP, events BIGINT, "
    "last_os STRING, os_time TIMESTAMP",
    merge=lambda update: first_seen.summarize_sources(update.new, update.known),
)
ATTRIBUTE_HISTORY = IncrementalSummary(
    "attribute_history",
    "user_id BIGINT, version BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP, age INT, "
    "gender INT, os STRING, source STRING, exp_group INT",
    merge=lambda update: history.restate_history(*update),
)


def check_log_quality(
    inputs: Inputs, warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Write and return the daily data quality report for both logs over a period."""
    days = period.whole_days()
    report = quality.log_quality(*inputs.logs(days))
    warehouse.replace_where(LOG_QUALITY, report, days.touches())
    return warehouse.read(LOG_QUALITY).filter(days.touches())


def compact_feed(
    inputs: Inputs, warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Deduplicate a period of the feed, overwrite its event-date partitions, and return it."""
    days = period.whole_days()
    warehouse.replace_partitions(
        COMPACT_FEED, quality.deduplicate_events(filter_by_period(inputs.feed, days))
    )
    return warehouse.read(COMPACT_FEED).filter(days.touches())


def update_first_seen(
    inputs: Inputs, warehouse: Warehouse, until: datetime | None = None
) -> DataFrame:
    """Merge new feed rows into the first-seen table and return one row per user.

    Only files containing new rows are read, so repeating an update is a no-op.
    """
    return first_seen.summarize_by_user(FIRST_SEEN.catch_up(inputs, warehouse, until))


def update_attribute_history(
    inputs: Inputs, warehouse: Warehouse, until: datetime | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 attribute history of users with new feed rows; return all versions."""
    return ATTRIBUTE_HISTORY.catch_up(inputs, warehouse, until)

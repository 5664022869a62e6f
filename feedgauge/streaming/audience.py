"""Streaming metrics for the audience shared by both products and for new-user retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.times import DAY, floor_time, utc_date
from feedgauge.operators.common.reshape import union_app_events, union_by_name
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.schemas import FEED_LOG, MESSAGE_LOG
from feedgauge.sources.warehouse import Table, Warehouse
from feedgauge.streaming import batches

MATCHED_USER_DAYS = Table(
    "matched_user_days",
    "user_id BIGINT, event_date DATE, batch_id BIGINT",
    partition_by=("event_date", "batch_id"),
)
SHARED_AUDIENCE = Table("shared_audience", "event_date DATE, dau_both BIGINT")
LIVE_COHORTS = Table(
    "live_cohorts",
    "cohort_date DATE, new_users BIGINT, day1_users BIGINT, day7_users BIGINT",
)

_AUDIENCE_TOTALS = batches.define_totals_table(
    "shared_audience_tally", SHARED_AUDIENCE.columns
)
_COHORT_TOTALS = batches.define_totals_table("live_cohorts_tally", LIVE_COHORTS.columns)

_RETENTION_DAY_OFFSETS = {"new_users": 0, "day1_users": 1, "day7_users": 7}


def start_shared_audience(
    inputs: Inputs,
    warehouse: Warehouse,
    interval: timedelta | None = None,
    late_limit: timedelta | None = None,
) -> list[StreamingQuery]:
    """Record each user-day as soon as it appears in both logs, and count the matches per day.

    A stream-stream join would buffer every event; this keeps only two counts per user-day.
    ``late_limit`` sets a watermark that evicts state for days that far behind the latest day
    and drops their late rows.
    """
    keys = ["day", "user_id"]
    log_names = [FEED_LOG, MESSAGE_LOG]
    events_df = union_app_events(inputs.feed_stream(), inputs.message_stream()).select(
        floor_time("time", DAY).alias("day"),
        "user_id",
        *[
            (col("log_name") == log_name).cast("int").alias(log_name)
            for log_name in log_names
        ],
    )
    if late_limit:
        events_df = events_df.withWatermark(
            "day", batches.format_duration(late_limit + DAY)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new_match = (least(*log_names) > 0) & (
            least(*[f"{log_name}_before" for log_name in log_names]) == 0
        )
        matches_df = (
            batches.get_counts_before_and_after(batch_df, keys, log_names)
            .filter(is_new_match)
            .select(
                "user_id",
                utc_date("day").alias("event_date"),
                lit(batch_id).alias("batch_id"),
            )
        )
        with batches.cached(matches_df):
            warehouse.replace_partitions(MATCHED_USER_DAYS, matches_df)
            deltas_df = matches_df.select("event_date", lit(1).alias("dau_both"))
            daily_totals_df = batches.merge_into_totals(
                warehouse, _AUDIENCE_TOTALS, deltas_df, ["event_date"], batch_id
            )
        warehouse.replace(SHARED_AUDIENCE, daily_totals_df)

    counts_df = batches.aggregate_running_counts(events_df, keys, log_names)
    return [
        batches.start_foreach_batch(
            counts_df, process_batch, warehouse, "shared_audience", "update", interval
        )
    ]


def _aggregate_active_days(feed_df: DataFrame) -> DataFrame:
    """Track each user's active ``days`` and daily ``events`` count in one streaming aggregation.

    The full set of active days is stored under a null ``day``. The micro-batch's input rows are
    unioned with the aggregates; a day is new for a user if those rows account for all its events.
    """
    visits_df = feed_df.select("user_id", utc_date().alias("visited"))
    state_df = (
        visits_df.withColumn("day", explode(array("visited", lit(None))))
        .groupBy("user_id", "day")
        .agg(count("*").alias("events"), collect_set("visited").alias("days"))
    )
    increments_df = visits_df.select(
        "user_id", col("visited").alias("day"), lit(1).alias("added")
    )
    return union_by_name(state_df, increments_df)


def _compute_cohort_deltas(batch_df: DataFrame) -> DataFrame:
    """Compute signed deltas to daily cohort counts from a batch of ``_aggregate_active_days``."""

    def cohort_contribution(days: Column, sign: int) -> Column:
        cohort_date = array_min(days)
        counts = (
            (
                sign * array_contains(days, date_add(cohort_date, offset)).cast("long")
            ).alias(name)
            for name, offset in _RETENTION_DAY_OFFSETS.items()
        )
        return struct(cohort_date.alias("cohort_date"), *counts)

    day, days = col("day"), col("days")
    contributions = array(
        cohort_contribution(days, 1),
        cohort_contribution(array_except(days, "new_days"), -1),
    )
    return (
        batch_df.groupBy("user_id", "day")
        .agg(
            (F.sum("events") == F.sum("added")).alias("is_new"),
            F.max(days).alias("days"),
        )
        .groupBy("user_id")
        .agg(
            collect_list(when(col("is_new"), day)).alias("new_days"),
            F.max(when(day.isNull(), days)).alias("days"),
        )
        .select(inline(contributions))
        .filter(col("cohort_date").isNotNull())
    )


def start_live_cohorts(
    inputs: Inputs, warehouse: Warehouse, interval: timedelta | None = None
) -> list[StreamingQuery]:
    """Maintain new-user counts and day-1 and day-7 retention for each daily cohort.

    When a late row gives a user an earlier first day, the user is retracted from the old cohort
    and added to the new one. A batch only updates state for its own users, regardless of their IDs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = _compute_cohort_deltas(batch_df)
        cohorts_df = batches.merge_into_totals(
            warehouse, _COHORT_TOTALS, deltas_df, ["cohort_date"], batch_id
        )
        warehouse.replace(LIVE_COHORTS, cohorts_df.filter(col("new_users") > 0))

    active_days_df = _aggregate_active_days(inputs.feed_stream())
    return [
        batches.start_foreach_batch(
            active_days_df, process_batch, warehouse, "live_cohorts", "update", interval
        )
    ]

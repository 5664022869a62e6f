"""Replay past alert runs on point-in-time data, accounting for late-arriving events.

Recomputing every run would read each event about two hundred times. Instead, each event is
assigned to the first run it was visible to. Cumulative sums then produce a version history for
each bucket, and every run selects the versions that were current at its start time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
)

from feedgauge.functions import measures
from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import (
    QUARTER_HOUR,
    utc_day_start,
    quarter_hour_start,
    quarter_hour_sequence,
    shift_time,
    utc_date,
)
from feedgauge.operators.common.joins import join_lookup
from feedgauge.operators.common.reshape import union_app_events, union_by_name
from feedgauge.operators.etl.slices import filter_successful_runs
from feedgauge.operators.monitoring import bands
from feedgauge.operators.monitoring.bands import DEFAULT_BAND_RULE, BandRule
from feedgauge.operators.monitoring.buckets import BUCKET_COUNTERS, unpivot_to_series


def _scanned_time_buckets() -> Column:
    """Explode a run into 15-minute buckets, from 00:00 the previous day through its start time."""
    first_bucket = utc_day_start(date_sub(utc_date("started_at"), 1))
    return explode(
        quarter_hour_sequence(first_bucket, quarter_hour_start("started_at"))
    )


def _build_poll_intervals(runs: DataFrame) -> DataFrame:
    """Build the (``previous_start``, ``seen_at``] intervals between runs, per 15-minute ``slot``.

    Using the slot as a join key turns the lookup of an event's first run into an equi-join.
    """
    previous_start = lag("seen_at").over(Window.partitionBy("slot").orderBy("seen_at"))
    return (
        runs.select(
            col("started_at").alias("seen_at"), _scanned_time_buckets().alias("slot")
        )
        .withColumn(
            "previous_start",
            coalesce(previous_start, shift_time("slot", -QUARTER_HOUR)),
        )
        .filter(col("previous_start") < shift_time("slot", QUARTER_HOUR))
    )


def _build_bucket_versions(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Build versions of each bucket's counters, valid from ``seen_at`` until ``replaced_at``."""
    bucket_keys = ["log_name", "ts"]
    events = events.withColumn("ts", quarter_hour_start())
    first_user_arrivals = (
        events.groupBy(*bucket_keys, "user_id")
        .agg(F.min("received_at").alias("received_at"))
        .withColumnRenamed("user_id", "new_user")
    )
    visible_at = greatest("received_at", shift_time("ts", QUARTER_HOUR))
    arrivals = union_by_name(
        events.select(*bucket_keys, "received_at", "action", "receiver_id"),
        first_user_arrivals,
    ).withColumn("slot", quarter_hour_start(visible_at))

    deltas = (
        join_lookup(arrivals, _build_poll_intervals(runs), ["slot"])
        .filter((col("previous_start") < visible_at) & (visible_at <= col("seen_at")))
        .groupBy(*bucket_keys, "seen_at")
        .agg(
            count("new_user").alias("users"),
            measures.views(),
            measures.likes(),
            measures.messages(),
        )
    )
    version_window = Window.partitionBy(bucket_keys).orderBy("seen_at")
    return deltas.select(
        *bucket_keys,
        "seen_at",
        lead("seen_at").over(version_window).alias("replaced_at"),
        *[F.sum(name).over(version_window).alias(name) for name in BUCKET_COUNTERS],
    )


def replay_polls(
    feed: DataFrame,
    messages: DataFrame,
    job_runs: DataFrame,
    rule: BandRule = DEFAULT_BAND_RULE,
) -> DataFrame:
    """Return the latest visible bucket, its value and alert flag per successful run and metric."""
    runs = filter_successful_runs(job_runs, "alerts").select("run_id", "started_at")
    run_date = utc_date("started_at")
    scan_period = Period.days(
        *runs.agg(date_sub(F.min(run_date), 1), F.max(run_date)).first()
    )
    versions = _build_bucket_versions(
        union_app_events(
            filter_by_period(feed, scan_period), filter_by_period(messages, scan_period)
        ),
        runs,
    )
    started_at = col("started_at")
    replaced_at = col("replaced_at")
    visible_buckets = (
        runs.withColumn("ts", _scanned_time_buckets())
        .join(versions.hint("shuffle_hash"), "ts")
        .filter(col("seen_at") <= started_at)
        .filter(replaced_at.isNull() | (started_at < replaced_at))
    )
    recent_buckets = bands.newest(
        visible_buckets, ["run_id", "log_name"], rule.reach + 1
    )
    series_keys = ["run_id", "metric"]
    flagged_df = bands.judge(
        unpivot_to_series(recent_buckets, keep=["run_id"]), rule, series_keys
    )
    return bands.newest(flagged_df, series_keys).select(
        *series_keys, "ts", "value", "is_alert"
    )

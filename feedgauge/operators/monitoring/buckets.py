"""Aggregate the six monitored metrics into 15-minute buckets.

Buckets with no events in a log are omitted unless ``fill_gaps`` adds them. A series has about
35,000 rows per year regardless of event volume, so downstream processing is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
)

from feedgauge.functions import measures
from feedgauge.functions.periods import Period
from feedgauge.functions.times import (
    DAY,
    as_utc,
    format_time_of_day,
    floor_to_quarter_hour,
    quarter_hour_start,
    quarter_hours_of_day,
    utc_date,
)
from feedgauge.operators.common.reshape import union_app_events, unpivot_metrics
from feedgauge.session import materialize
from feedgauge.sources.schemas import FEED_LOG, MESSAGE_LOG

METRICS_BY_LOG = {
    FEED_LOG: ("users_feed", "views", "likes", "ctr"),
    MESSAGE_LOG: ("users_messenger", "messages"),
}
METRICS = (*METRICS_BY_LOG[FEED_LOG], *METRICS_BY_LOG[MESSAGE_LOG])
BUCKET_COUNTERS = ("users", "views", "likes", "messages")


def get_alert_lookback_period(run_time: datetime) -> Period:
    """Return the period an alert run scans: yesterday 00:00 through the last complete bucket."""
    end = floor_to_quarter_hour(run_time)
    return Period(end.date() - DAY, end)


def get_full_history_period(run_time: datetime) -> Period:
    """Return the period covering all history through the last complete bucket."""
    return Period.before(floor_to_quarter_hour(run_time))


def _bucket_time_columns() -> list[Column]:
    return [
        col("ts"),
        utc_date("ts").alias("event_date"),
        format_time_of_day("ts").alias("hm"),
    ]


def aggregate_feed_buckets(feed: DataFrame) -> DataFrame:
    """Aggregate the four feed metrics per 15-minute bucket ``ts``, in wide format."""
    counts = feed.groupBy(quarter_hour_start().alias("ts")).agg(
        measures.users("users_feed"), measures.views(), measures.likes()
    )
    return counts.select(
        *_bucket_time_columns(), "users_feed", "views", "likes", measures.ctr()
    )


def aggregate_message_buckets(messages: DataFrame) -> DataFrame:
    """Aggregate the two messenger metrics per 15-minute bucket ``ts``, in wide format."""
    counts = messages.groupBy(quarter_hour_start().alias("ts")).agg(
        measures.users("users_messenger"), measures.messages()
    )
    return counts.select(*_bucket_time_columns(), *METRICS_BY_LOG[MESSAGE_LOG])


def aggregate_app_buckets(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate all six metrics in wide format, with nulls where a log has no rows in a bucket."""
    return aggregate_feed_buckets(feed).join(
        aggregate_message_buckets(messages), ["ts", "event_date", "hm"], "full"
    )


def aggregate_bucket_counts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate ``BUCKET_COUNTERS`` per ``log_name`` and 15-minute bucket ``ts``."""
    return (
        union_app_events(feed, messages)
        .groupBy("log_name", quarter_hour_start().alias("ts"))
        .agg(measures.users(), measures.views(), measures.likes(), measures.messages())
    )


def fill_gaps(counts: DataFrame, end: datetime) -> DataFrame:
    """Zero-fill each log's missing buckets before ``end`` and flag them with ``is_empty``."""
    counts, end = materialize(counts), as_utc(end)
    epoch_days = sequence(unix_date(utc_date("first_ts")), unix_date(lit(end.date())))
    time_spine = (
        counts.groupBy("log_name")
        .agg(F.min("ts").alias("first_ts"))
        .withColumn("day", explode(epoch_days))
        .repartition(counts.sparkSession.sparkContext.defaultParallelism, "day")
        .withColumn("ts", explode(quarter_hours_of_day(date_from_unix_date("day"))))
        .filter((col("ts") >= col("first_ts")) & (col("ts") < end))
        .select("log_name", "ts")
    )
    return (
        time_spine.join(counts, ["log_name", "ts"], "left")
        .withColumn("is_empty", col("users").isNull())
        .fillna(0, list(BUCKET_COUNTERS))
    )


def unpivot_to_series(counts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``aggregate_bucket_counts`` output to ``keep``, ``metric``, ``ts`` and ``value``."""
    users = col("users")
    wide_df = counts.withColumns(
        {"users_feed": users, "users_messenger": users, "ctr": measures.ctr()}
    )
    metric_matches_log = col("metric").isin(*METRICS_BY_LOG[FEED_LOG]) == (
        col("log_name") == FEED_LOG
    )
    return (
        unpivot_metrics(wide_df, [*keep, "log_name", "ts"], METRICS)
        .filter(metric_matches_log)
        .select(*keep, "metric", "ts", "value")
    )


def metric_series(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the six metrics from both logs in long format: ``metric``, ``ts`` and ``value``."""
    return unpivot_to_series(aggregate_bucket_counts(feed, messages))

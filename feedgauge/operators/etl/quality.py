"""Data quality checks for duplicates, late arrivals and missing values in the raw logs."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
)

from feedgauge.functions import measures
from feedgauge.functions.times import (
    event_date,
    utc_day_start,
    seconds_between,
    shift_time,
    utc_date,
)
from feedgauge.operators.common.grouping import aggregate_mostly_unique_keys
from feedgauge.operators.common.reshape import union_app_events, union_with_label
from feedgauge.sources.schemas import FEED_LOG, MESSAGE_LOG

# The daily slice job loads each day's data at 13:00 the following day.
DAILY_LOAD_DELAY = timedelta(days=1, hours=13)


def get_event_key_columns(log_df: DataFrame) -> list[str]:
    """Return the columns that identify an event.

    There is no event ID, so the key is every column except ``received_at`` and ``event_date``.
    """
    return [
        name for name in log_df.columns if name not in ("received_at", "event_date")
    ]


def deduplicate_events(log_df: DataFrame) -> DataFrame:
    """Return one row per event with its date, earliest arrival time and number of ``copies``."""
    key_cols = get_event_key_columns(log_df)
    events_df = aggregate_mostly_unique_keys(
        log_df,
        key_cols,
        F.min("received_at").alias("received_at"),
        count("*").alias("copies"),
    )
    return events_df.select(*key_cols, event_date(), "received_at", "copies")


def _compute_daily_quality(
    log_df: DataFrame, is_counted: Column, load_delay: timedelta
) -> DataFrame:
    is_late = col("received_at") > shift_time(utc_day_start(utc_date()), load_delay)
    has_null_attribute = (
        col("age").isNull() | col("gender").isNull() | col("os").isNull()
    )
    events_df = aggregate_mostly_unique_keys(
        log_df,
        get_event_key_columns(log_df),
        count("*").alias("copies"),
        count_if(is_late).alias("late_rows"),
        count_if(col("time") > col("received_at")).alias("ahead_rows"),
    )
    return events_df.groupBy(event_date()).agg(
        measures.total("copies").alias("row_count"),
        measures.total(col("copies") - 1).alias("repeated_rows"),
        *measures.sum_columns("late_rows", "ahead_rows"),
        measures.total("copies", where=has_null_attribute).alias(
            "missing_attribute_rows"
        ),
        measures.total("copies", where=~is_counted.eqNullSafe(True)).alias(
            "uncounted_rows"
        ),
    )


def log_quality(
    feed_df: DataFrame, messages_df: DataFrame, load_delay: timedelta = DAILY_LOAD_DELAY
) -> DataFrame:
    """Count duplicate, late, future-dated and incomplete rows per log and day.

    A row is late if it arrived more than ``load_delay`` after the start of its event date.
    """
    is_engagement = measures.is_view() | measures.is_like()
    return union_with_label(
        "log_name",
        {
            FEED_LOG: _compute_daily_quality(feed_df, is_engagement, load_delay),
            MESSAGE_LOG: _compute_daily_quality(
                messages_df, col("receiver_id").isNotNull(), load_delay
            ),
        },
    )


def arrival_lag_quantiles(
    feed_df: DataFrame, messages_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute arrival lag quantiles, in seconds, per log and arrival date.

    The quantiles come from a mergeable sketch with a rank error of at most ``1 / accuracy``.
    """
    lag = seconds_between("time", "received_at")
    probabilities = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
    quantiles = percentile_approx(lag, list(probabilities.values()), accuracy)
    return (
        union_app_events(feed_df, messages_df)
        .groupBy("log_name", utc_date("received_at").alias("arrival_date"))
        .agg(
            count("*").alias("row_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
            F.max(lag).alias("max_lag"),
        )
    )


def find_heavy_hitters(
    feed_df: DataFrame, messages_df: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find users whose estimated share of a log's daily rows exceeds ``min_share``.

    A frequent-items sketch per day avoids shuffling every user. It is sized so that the error in
    ``events`` is less than ``min_share / 10`` of the day's rows.
    """
    num_candidates = math.ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k", col("user_id"), lit(num_candidates), lit(16 * num_candidates)
    )
    return (
        union_app_events(feed_df, messages_df)
        .groupBy("log_name", event_date())
        .agg(count("*").alias("day_rows"), sketch.alias("candidates"))
        .select("*", inline("candidates").alias("user_id", "events"))
        .filter(col("events") > min_share * col("day_rows"))
        .select("log_name", "event_date", "user_id", "day_rows", "events")
    )

"""Daily activity totals by os, gender and age, and their reconciliation against the logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, lit, struct, when

from feedgauge.functions import measures
from feedgauge.functions.times import event_date, utc_date
from feedgauge.operators.common.joins import join_lookup, measured
from feedgauge.operators.common.reshape import (
    SEGMENT_COLUMNS,
    union_app_events,
    unpivot_dimensions,
    union_by_name,
)
from feedgauge.operators.etl.activity import (
    ATTRIBUTES,
    COUNTERS,
    aggregate_message_activity,
)

DIMENSIONS = ("os", "gender", "age")
SLICE_KEY = ("event_date", *SEGMENT_COLUMNS)


def aggregate_feed_by_profile(feed_df: DataFrame) -> DataFrame:
    """Count views and likes per day and attributes; slices don't need user-level feed data."""
    return feed_df.groupBy(event_date(), *ATTRIBUTES).agg(
        measures.views(), measures.likes()
    )


def aggregate_slices(
    activity_df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Sum the six activity counters per day, dimension and non-null dimension value."""
    return (
        unpivot_dimensions(activity_df, ["event_date", *COUNTERS], dimensions)
        .groupBy(*SLICE_KEY)
        .agg(*measures.sum_columns(*COUNTERS))
        .select(*SLICE_KEY, *map(measures.checked_int, COUNTERS))
    )


def daily_slices(
    feed_df: DataFrame, messages_df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute slices for every day in the logs; each day depends only on its own events.

    ``users_sent`` and ``users_received`` are sums of per-user distinct counts, so they count
    sender-receiver pairs rather than distinct users.
    """
    return aggregate_slices(
        union_by_name(
            aggregate_feed_by_profile(feed_df), aggregate_message_activity(messages_df)
        ),
        dimensions,
    )


def with_upsert_status(slices_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Label each slice as ``inserted``, ``updated`` or ``unchanged`` relative to ``stored_df``."""
    previous_df = stored_df.select(*SLICE_KEY, struct(*COUNTERS).alias("before"))
    status = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == struct(*COUNTERS), "unchanged")
        .otherwise("updated")
    )
    return (
        slices_df.join(previous_df, list(SLICE_KEY), "left")
        .withColumn("status", status)
        .drop("before")
    )


def filter_successful_runs(job_runs_df: DataFrame, job_name: str) -> DataFrame:
    """Return the successful runs of ``job_name``."""
    return job_runs_df.filter((col("job") == job_name) & (col("state") == "success"))


def replay_scheduled_loads(
    feed_df: DataFrame, messages_df: DataFrame, job_runs_df: DataFrame
) -> DataFrame:
    """Reproduce the slices written by scheduled runs, each with the ``run_id`` that wrote it.

    A run overwrites its whole day, so only the last successful run per day matters. The history
    is replayed in one pass by filtering out events that arrived after that run started.
    """
    last_runs = measured(
        filter_successful_runs(job_runs_df, "slices")
        .groupBy(date_sub(utc_date("scheduled_at"), 1).alias("event_date"))
        .agg(F.max(struct("started_at", "run_id")).alias("last"))
        .select("event_date", "last.*")
    )

    def filter_as_of_run(log_df: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            log_df.withColumn("event_date", utc_date()), last_runs, ["event_date"]
        )
        return joined_df.filter(col("received_at") <= col("started_at"))

    slices_df = daily_slices(filter_as_of_run(feed_df), filter_as_of_run(messages_df))
    return join_lookup(slices_df, last_runs, ["event_date"]).drop("started_at")


def reconcile_slices(
    slices_df: DataFrame, feed_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Compare log totals with slice totals per day and dimension.

    Discrepancies come from null attributes and one-way messaging, which the slices exclude.
    """
    keys = ["event_date", "dimension"]
    metric_to_counter = {
        "views": "views",
        "likes": "likes",
        "messages": "messages_sent",
    }
    log_totals_df = (
        union_app_events(feed_df, messages_df)
        .groupBy(event_date())
        .agg(measures.views(), measures.likes(), measures.messages())
        .withColumnsRenamed({name: f"log_{name}" for name in metric_to_counter})
        .withColumn("dimension", explode(lit(list(DIMENSIONS))))
    )
    slice_totals_df = slices_df.groupBy(keys).agg(
        *[
            F.sum(counter).alias(f"slice_{name}")
            for name, counter in metric_to_counter.items()
        ]
    )
    log_cols, slice_cols = (
        [f"{prefix}_{name}" for name in metric_to_counter]
        for prefix in ("log", "slice")
    )
    return (
        log_totals_df.join(slice_totals_df, keys, "left")
        .fillna(0, slice_cols)
        .select(
            *keys,
            *[name for pair in zip(log_cols, slice_cols) for name in pair],
            (array(*log_cols) == array(*slice_cols)).alias("complete"),
        )
    )

"""Type 2 slowly changing dimension (SCD) of each user's age, gender, os, source and arm.

A *version* is a maximal run of a user's consecutive event times with the same state. It is valid
from its first event time (inclusive) to the start of the next version (exclusive).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import floor_time, utc_date
from feedgauge.operators.common.grouping import repartition_and_split_hot_keys
from feedgauge.operators.common.joins import find_hot_keys, join_skewed
from feedgauge.operators.common.ordering import with_running_aggregate
from feedgauge.operators.common.reshape import union_by_name
from feedgauge.session import materialize, stage

TRACKED_ATTRIBUTES = ("age", "gender", "os", "source", "exp_group")

# Columns that repeat across a user's rows are adjacent to improve shuffle compression.
_SNAPSHOT_COLUMNS = ("time", "user_id", *TRACKED_ATTRIBUTES)
# A very active user's events are sorted per time block, so no single task sorts them all.
_BLOCK_DURATION = timedelta(hours=1)


def attribute_history(feed_df: DataFrame) -> DataFrame:
    """Return one row per user and 1-based ``version``; the current one has a null ``valid_to``.

    If several states share a timestamp, the greatest wins, with nulls sorting first. Null is
    treated as a distinct value, and reverting to an earlier state starts a new version.
    """
    regular_df, hot_df = repartition_and_split_hot_keys(
        feed_df.select(*_SNAPSHOT_COLUMNS), "user_id"
    )
    return union_by_name(
        _build_versions_by_user(regular_df), _build_versions_by_block(hot_df)
    )


def _build_versions_by_user(feed_df: DataFrame) -> DataFrame:
    """Build the history of users whose rows fit in one task; all windows share one sort."""
    tiebreak_window = Window.partitionBy("user_id").orderBy("time", *TRACKED_ATTRIBUTES)
    user_window = Window.partitionBy("user_id").orderBy("time")
    state = struct(*TRACKED_ATTRIBUTES)
    return (
        feed_df.withColumn(
            "is_greatest", ~col("time").eqNullSafe(lead("time").over(tiebreak_window))
        )
        .filter("is_greatest")
        .withColumn("is_change", ~state.eqNullSafe(lag(state).over(user_window)))
        .filter("is_change")
        .select(
            "user_id",
            row_number().over(user_window).cast("long").alias("version"),
            col("time").alias("valid_from"),
            lead("time").over(user_window).alias("valid_to"),
            *TRACKED_ATTRIBUTES,
        )
        .dropna(subset=["user_id", "valid_from"])
    )


def _build_versions_by_block(feed_df: DataFrame) -> DataFrame:
    """Build the history of users with any number of rows, at the cost of several shuffles."""
    block_keys = ["user_id", "block"]
    block_window = Window.partitionBy(block_keys).orderBy("time")
    changes_df = materialize(
        feed_df.groupBy("user_id", "time")
        .agg(F.max(struct(*TRACKED_ATTRIBUTES)).alias("state"))
        .withColumn("block", floor_time("time", _BLOCK_DURATION))
        .withColumn(
            "is_change", ~col("state").eqNullSafe(lag("state").over(block_window))
        )
        .filter("is_change")
        .withColumn("number", row_number().over(block_window))
        .withColumn("next", lead("time").over(block_window))
    )

    # A block's first row is not a change if the previous block ended in the same state.
    user_window = Window.partitionBy("user_id").orderBy("block")
    reverse_window = Window.partitionBy("user_id").orderBy(desc("block"))
    following_blocks = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = col("opening.state").eqNullSafe(lag("closing").over(user_window))
    first_valid_from = when(col("continues"), col("opening.next")).otherwise(
        col("opening.time")
    )
    new_version_count = col("count") - col("continues").cast("int")
    blocks_df = (
        changes_df.groupBy(block_keys)
        .agg(
            F.min(struct("time", "state", "next")).alias("opening"),
            max_by("state", "time").alias("closing"),
            count("*").alias("count"),
        )
        .withColumn("continues", is_continuation)
        .select(
            *block_keys,
            "continues",
            (F.sum(new_version_count).over(user_window) - col("count")).alias("offset"),
            F.min(first_valid_from).over(following_blocks).alias("after"),
        )
    )
    return (
        changes_df.join(blocks_df, block_keys)
        .filter((col("number") > 1) | ~col("continues"))
        .select(
            "user_id",
            (col("offset") + col("number")).alias("version"),
            col("time").alias("valid_from"),
            coalesce("next", "after").alias("valid_to"),
            "state.*",
        )
    )


def restate_history(
    history_df: DataFrame, new_events_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Incrementally update ``history_df`` with ``new_events_df``, which ``feed_df`` must include.

    A late-arriving event can split, shift or merge versions, but cannot affect version starts
    that precede it. Only users with new events are therefore recomputed, from their earliest new
    event onward, and older days of the feed aren't read.
    """
    if history_df.isEmpty():
        return attribute_history(new_events_df)
    affected_users_df = stage(
        new_events_df.groupBy("user_id").agg(
            F.min("time").alias("since"), count("*").alias("rows")
        )
    )
    hot_keys = find_hot_keys(affected_users_df, "user_id", "rows")
    affected_period = Period.days(
        affected_users_df.agg(utc_date(F.min("since"))).first()[0], None
    )

    version_starts_df = history_df.withColumnRenamed("valid_from", "time").withColumn(
        "is_stored", lit(True)
    )
    recent_events_df = filter_by_period(feed_df, affected_period).withColumn(
        "is_stored", lit(False)
    )
    snapshots_df = union_by_name(version_starts_df, recent_events_df).select(
        *_SNAPSHOT_COLUMNS, "is_stored"
    )
    regular_df, hot_df = repartition_and_split_hot_keys(snapshots_df, "user_id")

    time, since = col("time"), col("since")
    is_applicable = when(col("is_stored"), time < since).otherwise(time >= since)
    # A shuffle hash join hashes one row per user in each task; a sort-merge join would add a sort.
    restated_df = union_by_name(
        _build_versions_by_user(
            regular_df.join(affected_users_df.hint("shuffle_hash"), "user_id").filter(
                is_applicable
            )
        ),
        _build_versions_by_block(
            join_skewed(hot_df, affected_users_df, "user_id", hot_keys).filter(
                is_applicable
            )
        ),
    )
    stored_df = join_skewed(history_df, affected_users_df, "user_id", hot_keys, "left")
    return restated_df.unionByName(
        stored_df.filter(since.isNull()).select(restated_df.columns)
    )


def join_state_as_of(events_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """As-of join each event to its user's ``state`` at ``time``; null before the first version.

    A range join would pair each event with all of its user's versions. Instead, events and
    versions are unioned and sorted by time within blocks, and each event takes the latest version
    that started at or before it.
    """
    version = struct("valid_from", struct(*TRACKED_ATTRIBUTES).alias("state")).alias(
        "version"
    )
    version_starts_df = history_df.select(
        "user_id", col("valid_from").alias("time"), version
    )
    timeline_df = union_by_name(
        version_starts_df,
        events_df.select("user_id", "time", struct("*").alias("event")),
    )
    is_event = col("event").isNotNull()
    forward_filled_df = with_running_aggregate(
        timeline_df,
        F.max,
        greatest,
        "version",
        by=["user_id"],
        block=floor_time("time", _BLOCK_DURATION),
        order=struct("time", is_event),
    )
    return forward_filled_df.filter(is_event).select("event.*", "running.state")

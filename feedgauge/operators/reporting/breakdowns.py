"""Feed metrics broken down by user dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    grouping,
    unix_date,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.times import utc_date, utc_week_start
from feedgauge.operators.common.reshape import (
    FEED_DIMENSIONS,
    SEGMENT_COLUMNS,
    unpivot_metrics,
    unpivot_dimensions,
)
from feedgauge.session import materialize


def aggregate_segment_engagement(
    feed: DataFrame, keys: Sequence[str], dimensions: Sequence[str] = FEED_DIMENSIONS
) -> DataFrame:
    """Aggregate exact ``users``, views, likes and click-through rate per ``keys`` and segment."""
    user_profiles = feed.groupBy(*keys, "user_id", *dimensions).agg(
        measures.views(), measures.likes()
    )
    return (
        unpivot_dimensions(
            user_profiles, [*keys, "user_id", "views", "likes"], dimensions
        )
        .groupBy(*keys, *SEGMENT_COLUMNS)
        .agg(measures.users(), *measures.sum_columns("views", "likes"))
        .select("*", measures.ctr())
    )


def compare_segments_week_over_week(feed: DataFrame) -> DataFrame:
    """Compare each segment's daily feed metrics with its values seven days earlier."""
    daily_metrics = aggregate_segment_engagement(
        feed.withColumn("event_date", utc_date()), ["event_date"]
    )
    series = unpivot_metrics(
        daily_metrics.withColumnRenamed("users", "dau"),
        ["event_date", *SEGMENT_COLUMNS],
        ["dau", "views", "likes", "ctr"],
    )
    week_ago_window = (
        Window.partitionBy(*SEGMENT_COLUMNS, "metric")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-7, -7)
    )
    return series.withColumn(
        "week_ago", F.max("value").over(week_ago_window)
    ).withColumn("change_pct", measures.percent_change(col("value"), col("week_ago")))


def build_weekly_cube(
    feed: DataFrame, dimensions: Sequence[str] = FEED_DIMENSIONS
) -> DataFrame:
    """Build a weekly cube of users and engagement, with grouping sets labelled by ``grouped_by``.

    Users whose dimensions are constant all week fall in exactly one cell per grouping set, so
    their counts are additive. Only the few users whose dimensions changed keep their ID for a
    distinct count, which avoids replicating every user across all grouping sets.
    """
    user_week_keys = ["week_start", "user_id"]
    user_profiles = materialize(
        feed.groupBy(utc_week_start().alias("week_start"), "user_id", *dimensions).agg(
            measures.views(), measures.likes()
        )
    )
    changed_users = (
        user_profiles.groupBy(user_week_keys)
        .count()
        .filter(col("count") > 1)
        .select(*user_week_keys, col("user_id").alias("changing_user"))
    )
    base_cells = (
        user_profiles.join(changed_users, user_week_keys, "left")
        .groupBy("week_start", *dimensions, "changing_user")
        .agg(
            count_if(col("changing_user").isNull()).alias("steady_users"),
            *measures.sum_columns("views", "likes"),
        )
    )
    grouping_sets = [
        ["week_start", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grouping_label = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in dimensions]
    )
    cube = base_cells.groupingSets(grouping_sets, "week_start", *dimensions).agg(
        when(grouping_label == "", "all").otherwise(grouping_label).alias("grouped_by"),
        (F.sum("steady_users") + count_distinct("changing_user")).alias("users"),
        *measures.sum_columns("views", "likes"),
    )
    return cube.select(
        "week_start",
        "grouped_by",
        *dimensions,
        "users",
        "views",
        "likes",
        measures.ctr(),
    )

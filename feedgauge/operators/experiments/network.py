"""Messenger graph analysis for assessing spillover from treatment to control users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.operators.common.graphs import connected_components, multi_source_bfs
from feedgauge.operators.experiments.comparisons import ArmPair
from feedgauge.operators.experiments.units import filter_by_arms
from feedgauge.session import stage


def find_connected_components(messages_df: DataFrame) -> DataFrame:
    """Find connected components of the mutual messaging graph, labelled by minimum user ID.

    ``contacts`` is the number of users with whom a user has exchanged messages in both directions.
    """
    sender = col("user_id")
    receiver = col("receiver_id")
    edges_df = stage(
        messages_df.filter(sender != receiver)
        .groupBy(
            least(sender, receiver).alias("src"),
            greatest(sender, receiver).alias("dst"),
        )
        .agg((F.min(sender) != F.max(sender)).alias("is_mutual"))
        .filter("is_mutual")
        .drop("is_mutual")
    )
    symmetric_edges_df = edges_df.union(edges_df.select("dst", "src"))
    return connected_components(symmetric_edges_df).select(
        col("vertex").alias("user_id"),
        col("component").alias("community_id"),
        col("component_size").alias("community_size"),
        col("degree").alias("contacts"),
    )


def compute_spillover_hops(
    feed_df: DataFrame, messages_df: DataFrame, period: Period, pair: ArmPair
) -> DataFrame:
    """Compute the minimum message hops from any treated user to each control user in ``period``.

    ``nearest_treated_id`` is the smallest treated user ID at that distance. Both values are null
    if no path exists.
    """

    def get_arm_vertices(arm: int) -> DataFrame:
        events_df = filter_by_arms(filter_by_period(feed_df, period), [arm])
        return events_df.select(col("user_id").alias("vertex")).distinct()

    edges_df = (
        filter_by_period(messages_df, period)
        .filter(col("user_id") != col("receiver_id"))
        .select(col("user_id").alias("src"), col("receiver_id").alias("dst"))
        .distinct()
    )
    distances_df = multi_source_bfs(edges_df, get_arm_vertices(pair.treatment))
    return (
        get_arm_vertices(pair.control)
        .join(distances_df, "vertex", "left")
        .withColumnsRenamed({"vertex": "user_id", "origin": "nearest_treated_id"})
    )

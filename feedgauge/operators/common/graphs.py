"""Connected components and shortest paths over edge tables with columns ``src`` and ``dst``.

Each iteration is checkpointed to shared storage, so losing an executor repeats at most that
iteration. Edges of hubs (high-degree vertices) are salted in every join to mitigate skew.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, min_by, when, xxhash64

from feedgauge.operators.common.joins import (
    Lookup,
    fits_broadcast,
    find_hot_keys,
    join_skewed,
    measured,
)
from feedgauge.session import delete_staged, new_scratch_path, stage

# Reusing a hash for a few passes lets a whole small-world cluster contract into a low-ranked vertex.
_PASSES_PER_HASH = 3


def _choose_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Return each vertex's ``degree`` and ``label``, the minimum by hash of it and its neighbours."""

    def hash_vertex(vertex_col: str) -> Column:
        return xxhash64(vertex_col, lit(salt))

    min_neighbour = min_by("dst", hash_vertex("dst"))
    label = when(
        F.min(hash_vertex("dst")) < hash_vertex("src"), min_neighbour
    ).otherwise(col("src"))
    leaders = edges.groupBy("src").agg(
        label.alias("label"), F.count("*").alias("degree")
    )
    return leaders.withColumnRenamed("src", "vertex")


def _relabel(
    rows: DataFrame, labels: DataFrame, hot_keys: list[int], *columns: str
) -> DataFrame:
    """Replace the vertices in ``columns`` with their labels, leaving unlabelled vertices unchanged.

    The original vertices are kept until all joins are done. A hub's edges would otherwise become
    identical rows, which salting cannot spread across partitions.
    """
    joined = rows
    for name in columns:
        mapping = labels.select(
            col("vertex").alias(name), col("label").alias(f"new_{name}")
        )
        joined = join_skewed(joined, mapping, name, hot_keys, "left")
    replacements = {name: coalesce(f"new_{name}", name) for name in columns}
    return joined.withColumns(replacements).select(rows.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``degree``, ``component`` (its smallest vertex) and ``component_size`` per ``vertex``.

    ``edges`` must be distinct, have no self-loops and include both directions. Each pass contracts
    vertices whose leaders share a leader. With a new hash, this removes a constant fraction of the
    vertices regardless of graph topology (Bögeholz, Brand and Todor, 2020), so even a long
    chain needs only logarithmically many passes, each on a smaller graph.
    """
    labels_by_pass = []
    while not labels_by_pass or not edges.isEmpty():
        leaders = stage(
            _choose_leaders(edges, salt=len(labels_by_pass) // _PASSES_PER_HASH)
        )
        hubs = find_hot_keys(leaders, "vertex", "degree")
        labels = stage(_relabel(leaders, leaders, hubs, "label"))
        contracted = _relabel(edges, labels, hubs, "src", "dst")
        to_delete = [leaders, edges] if labels_by_pass else [leaders]
        edges = stage(contracted.filter(col("src") != col("dst")).distinct())
        labels_by_pass.append(labels)
        delete_staged(*to_delete)

    labels = labels_by_pass.pop()
    for earlier_labels in reversed(labels_by_pass):
        hot_labels = find_hot_keys(
            earlier_labels.groupBy("label").count(), "label", "count"
        )
        later_labels = labels
        labels = stage(_relabel(earlier_labels, labels, hot_labels, "label"))
        delete_staged(earlier_labels, later_labels)

    components = stage(
        labels.groupBy("label").agg(
            F.min("vertex").alias("component"), F.count("*").alias("component_size")
        )
    )
    hot_components = find_hot_keys(components, "label", "component_size")
    return join_skewed(labels, components, "label", hot_components).drop("label")


def _expand_frontier(
    edges: DataFrame, hubs: list[int], frontier: Lookup, seen: DataFrame
) -> DataFrame:
    """Return the frontier's neighbours that are not yet in ``seen``, with their ``origin``."""
    sources = frontier.rows.withColumnRenamed("vertex", "src")
    if frontier.is_small:
        out_edges = edges.join(broadcast(sources), "src")
    else:
        out_edges = join_skewed(edges, sources, "src", hubs)
    neighbours = out_edges.groupBy(col("dst").alias("vertex")).agg(
        F.min("origin").alias("origin")
    )
    neighbours, is_small = measured(neighbours)
    if is_small:
        seen = seen.join(broadcast(neighbours), "vertex", "left_semi")
    return neighbours.join(seen.select("vertex"), "vertex", "left_anti")


def multi_source_bfs(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``vertex``, its minimum ``hops`` and the smallest nearest ``origin``.

    ``origins`` has one row per ``vertex``. The search runs until the frontier is empty, and each
    hop writes only its newly reached vertices. While those are small enough to broadcast, neither
    the edges nor the previously visited vertices are shuffled.
    """
    spark, edges = edges.sparkSession, stage(edges)
    hubs = find_hot_keys(edges.groupBy("src").count(), "src", "count")
    scratch_path = new_scratch_path(spark, "hops")
    next_frontier = origins.select("vertex", col("vertex").alias("origin"))
    reader = spark.read.schema(next_frontier.schema)
    for hops in count():
        next_frontier.write.parquet(f"{scratch_path}/hops={hops}")
        frontier = reader.parquet(f"{scratch_path}/hops={hops}")
        seen = reader.parquet(scratch_path)
        if not (frontier_size := frontier.count()):
            delete_staged(edges)
            return seen.select("vertex", "hops", "origin")
        is_small = fits_broadcast(spark, frontier_size, len(frontier.columns))
        next_frontier = _expand_frontier(edges, hubs, Lookup(frontier, is_small), seen)

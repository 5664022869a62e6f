"""Behavioural segments: users clustered by how much they read, like and write."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    ceil,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    log1p,
    sequence,
    sort_array,
    stddev_pop,
    struct,
)

from feedgauge.functions import measures
from feedgauge.functions.times import utc_date
from feedgauge.operators.common.reshape import union_app_events
from feedgauge.operators.models.features import to_feature_vector
from feedgauge.session import materialize, run_concurrently

USAGE_COLUMNS = ("active_days", "views", "likes", "messages")

_POINTS_PER_PARTITION = 100_000
# A fit has converged when no centre moves by more than this many standard deviations.
_TOLERANCE = 0.01


def aggregate_usage_by_user(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The ``USAGE`` counts of every user of either log."""
    return (
        union_app_events(feed, messages)
        .groupBy("user_id")
        .agg(
            count_distinct(utc_date()).cast("int").alias("active_days"),
            measures.views(),
            measures.likes(),
            measures.messages(),
        )
    )


def _standardize_features(users: DataFrame) -> Column:
    """The vector of ln(1 + count) per usage column, scaled to mean 0 and deviation 1."""
    logs = [log1p(name) for name in USAGE_COLUMNS]
    # Rounding removes the trace that the order of summation leaves in the last digits.
    moments = [array(F.round(avg(log), 9), F.round(stddev_pop(log), 9)) for log in logs]
    return to_feature_vector(
        (log - mean) / deviation if deviation else lit(0.0)
        for log, (mean, deviation) in zip(logs, users.agg(*moments).first())
    )


def _build_weighted_points(
    kinds: DataFrame, features: Column, users_per_point: float, partitions: int
) -> DataFrame:
    """The kinds of users as training rows, laid out by their values alone.

    MLlib draws starting centres per partition, so neither the history of the rows nor the size
    of the cluster may decide the layout. It also ignores weights then, so a common kind is split
    into several lighter points to give it a fair chance.
    """
    copies = ceil(col("count") / users_per_point).cast("int")
    return (
        kinds.withColumn("copy", explode(sequence(lit(1), copies)))
        .repartition(partitions, *USAGE_COLUMNS, "copy")
        .sortWithinPartitions(*USAGE_COLUMNS, "copy")
        .select(features.alias("features"), (col("count") / copies).alias("weight"))
    )


def _fit_best_kmeans(
    points: DataFrame, count: int, seed: int, restarts: int, max_passes: int
) -> KMeansModel:
    def fit(restart: int) -> KMeansModel:
        kmeans = KMeans(k=count, initSteps=count, tol=_TOLERANCE, weightCol="weight")
        model = kmeans.setMaxIter(max_passes + 1).setSeed(seed + restart).fit(points)
        if model.summary.numIter > max_passes:
            raise RuntimeError(f"K-means has not converged after {max_passes} passes.")
        return model

    fits = run_concurrently(
        points.sparkSession, *[partial(fit, index) for index in range(restarts)]
    )
    return min(fits, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))


def segment_users(
    users: DataFrame,
    seed: int,
    count: int = 5,
    restarts: int = 4,
    max_passes: int = 1_000,
) -> DataFrame:
    """Add a k-means ``segment`` to ``usage_totals``, numbered from the least active upward.

    Users with equal counts are one kind and are clustered by weight, so training grows with the
    kinds and not with the users. The same seed gives the same segments on the same input,
    on a cluster of any size. A fit that needs more than ``max_passes`` is an error.
    """
    users = materialize(users)
    kinds = materialize(users.groupBy(*USAGE_COLUMNS).count())
    kind_count, users_per_kind = kinds.agg(F.count("*"), avg("count")).first()
    if kind_count <= count:
        usage = struct(*USAGE_COLUMNS)
        in_order = kinds.agg(sort_array(collect_list(usage))).scalar()
        return users.withColumn(
            "segment", (array_position(in_order, usage) - 1).cast("int")
        )

    features = _standardize_features(users)
    partitions = 1 + kind_count // _POINTS_PER_PARTITION
    points = materialize(
        _build_weighted_points(kinds, features, users_per_kind, partitions)
    )
    model = _fit_best_kmeans(points, count, seed, restarts, max_passes)
    centres = model.clusterCenters()
    by_activity = sorted(range(count), key=lambda cluster: centres[cluster].sum())
    segment = array_position(lit(by_activity), col("prediction")) - 1
    clustered = model.transform(users.withColumn("features", features))
    return clustered.select(*users.columns, segment.cast("int").alias("segment"))

"""Predict which recently active feed users will return in the next week."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import DAY, event_date
from feedgauge.operators.common.reshape import union_app_events
from feedgauge.operators.models.features import linear_score, to_feature_vector
from feedgauge.session import materialize
from feedgauge.sources.schemas import FEED_LOG

# Lookback window that defines recently active users, and the prediction horizon.
RECENT_DAYS = 14
HORIZON_DAYS = 7

PAID_SOURCE = "ads"

# The L2 penalty is this value divided by the number of examples, so it weakens as data grows.
_REGULARIZATION_STRENGTH = 5


def _count_active_feed_days(min_days_ago: int, max_days_ago: int) -> Column:
    """Return an aggregate counting days with feed events in an inclusive ``days_ago`` range."""
    return count_if(
        (col("feed_rows") > 0) & col("days_ago").between(min_days_ago, max_days_ago)
    )


def _build_feature_aggregates() -> dict[str, Column]:
    """Return per-user feature aggregates over all days strictly before the cutoff."""
    days_ago = col("days_ago")
    is_before_cutoff = days_ago >= 1
    visit_days_ago = when(is_before_cutoff & (col("feed_rows") > 0), days_ago)
    visits = count(visit_days_ago)
    return {
        "log_visits_last_week": log1p(_count_active_feed_days(1, HORIZON_DAYS)),
        "log_recent_visits": log1p(_count_active_feed_days(1, RECENT_DAYS)),
        "log_visits": log1p(visits),
        "visited_once": visits == 1,
        "days_since_visit": F.min(visit_days_ago),
        "log_days_since_visit": log(F.min(visit_days_ago)),
        "log_days_known": log(F.max(visit_days_ago)),
        "days_since_any_use": F.min(when(is_before_cutoff, days_ago)),
        "log_rows_per_visit": log1p(
            try_divide(measures.total("feed_rows", is_before_cutoff), visits)
        ),
        "log_messenger_days": log1p(count_if(is_before_cutoff & (col("messages") > 0))),
        "came_by_paid_source": bool_or(is_before_cutoff & col("is_paid")),
    }


def _build_labeled_features(user_days: DataFrame, cutoff: date) -> DataFrame:
    """Return the features and ``returned`` label of users recently active as of ``cutoff``."""
    return (
        user_days.withColumn("days_ago", datediff(lit(cutoff), "event_date"))
        .groupBy("user_id")
        .agg(
            _count_active_feed_days(1, RECENT_DAYS).cast("int").alias("active_days"),
            (_count_active_feed_days(1 - HORIZON_DAYS, 0) > 0).alias("returned"),
            *[
                feature.alias(name)
                for name, feature in _build_feature_aggregates().items()
            ],
        )
        .filter(col("active_days") > 0)
    )


def predict_return_probability(
    feed: DataFrame, messages: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each recent user's ``probability`` of a feed event in the week from ``cutoff``.

    The model is a logistic regression on recency, frequency and tenure over all history. It is
    trained on a snapshot from one week earlier, whose labels are known by the cutoff.
    ``returned`` is the observed outcome and the only column affected by data from the cutoff on.
    """
    training_cutoff = cutoff - HORIZON_DAYS * DAY
    period = Period.before(cutoff + HORIZON_DAYS * DAY)
    user_days = materialize(
        union_app_events(
            filter_by_period(feed, period), filter_by_period(messages, period)
        )
        .groupBy("user_id", event_date())
        .agg(
            count_if(col("log_name") == FEED_LOG).alias("feed_rows"),
            measures.messages(),
            bool_or(col("source").eqNullSafe(PAID_SOURCE)).alias("is_paid"),
        )
    )
    features = [col(name) for name in _build_feature_aggregates()]
    training_cols = [
        to_feature_vector(features).alias("features"),
        col("returned").cast("double").alias("label"),
    ]
    training_df = materialize(
        _build_labeled_features(user_days, training_cutoff).select(training_cols)
    )

    num_examples, num_returned = training_df.agg(
        count("*"), measures.total("label")
    ).first()
    if 0 < num_returned < num_examples:
        model = LogisticRegression(
            regParam=_REGULARIZATION_STRENGTH / num_examples, tol=1e-5
        ).fit(training_df)
        probability = 1 / (1 + exp(-linear_score(model, features)))
    else:
        # Fitting needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((num_returned + 1) / (num_examples + 2))
    users = _build_labeled_features(user_days, cutoff)
    return users.select(
        "user_id", "active_days", "returned", probability.alias("probability")
    )

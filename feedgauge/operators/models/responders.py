"""Decision tree rules that separate treated users whose CTR rose from those whose CTR fell."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import event_date
from feedgauge.operators.common.ordering import top_n_per_group
from feedgauge.operators.common.reshape import (
    SEGMENT_COLUMNS,
    unpivot_dimensions,
    union_by_name,
)
from feedgauge.operators.experiments.comparisons import ArmPair
from feedgauge.operators.experiments.effects import aggregate_pre_and_test_metrics
from feedgauge.operators.experiments.units import filter_by_arms
from feedgauge.operators.models.features import CATEGORICAL_FEATURES, clean_age
from feedgauge.operators.models.uplift import PROFILE_COLUMNS
from feedgauge.session import materialize

# Minimum users per child node and minimum decrease in Gini impurity required for a split.
_MIN_LEAF_SIZE = 5
_MIN_IMPURITY_DECREASE = 0.005

# Integer features and their display labels in the rule text.
_NUMERIC_FEATURE_LABELS = {
    "age": "age",
    "pre_views": "earlier views",
    "active_days": "earlier active days",
    "messages": "earlier messages",
}
_FEATURES = (*_NUMERIC_FEATURE_LABELS, *CATEGORICAL_FEATURES)


class _SplitCondition(NamedTuple):
    """One branch of a split. A later condition with the same ``subject`` supersedes it."""

    subject: str
    text: str
    holds: Column


class _TreeNode(NamedTuple):
    """A tree node with its user count (``users``) and the number whose CTR rose (``up``)."""

    path: tuple[_SplitCondition, ...]
    users: int
    up: float

    @property
    def holds(self) -> Column:
        return reduce(and_, [condition.holds for condition in self.path], lit(True))

    @property
    def rule(self) -> str:
        return (
            " and ".join({cond.subject: cond.text for cond in self.path}.values())
            or "all users"
        )

    def halves(self, split: Row) -> list[_TreeNode]:
        feature = split.dimension
        value = split.dimension_value
        if feature in _NUMERIC_FEATURE_LABELS:
            predicate = col(feature) <= int(value)
            subjects = [
                f"{_NUMERIC_FEATURE_LABELS[feature]} {op}" for op in ("<=", ">")
            ]
            texts = [f"{subject} {value}" for subject in subjects]
        else:
            predicate = col(feature).cast("string").eqNullSafe(value)
            subjects = texts = [f"{feature} {op} {value!r}" for op in ("is", "is not")]
        left, right = map(_SplitCondition, subjects, texts, (predicate, ~predicate))
        return [
            _TreeNode((*self.path, left), split.users, split.up),
            _TreeNode(
                (*self.path, right), self.users - split.users, self.up - split.up
            ),
        ]


def _get_units_with_ctr_change(
    feed: DataFrame,
    messages: DataFrame,
    pre_period: Period,
    test_period: Period,
    pair: ArmPair,
) -> DataFrame:
    """Return units whose CTR changed, with their pre-period activity and busiest day's profile."""
    unit_keys = ["exp_group", "user_id"]
    pre_features = (
        filter_by_arms(filter_by_period(feed, pre_period), pair)
        .groupBy(*unit_keys, *PROFILE_COLUMNS, event_date())
        .count()
        .groupBy(unit_keys)
        .agg(
            F.max(struct("count", *PROFILE_COLUMNS)).alias("usual"),
            array_size(collect_set("event_date")).alias("active_days"),
        )
        .select(
            *unit_keys, "active_days", *[f"usual.{name}" for name in PROFILE_COLUMNS]
        )
    )
    message_counts = (
        filter_by_period(messages, pre_period)
        .groupBy("user_id")
        .agg(measures.messages())
    )
    return (
        aggregate_pre_and_test_metrics(feed, pre_period, test_period, pair)
        .filter(col("test_ctr") != col("pre_ctr"))
        .join(pre_features, unit_keys)
        .join(message_counts, "user_id", "left")
        .fillna(0, ["messages"])
        .withColumns(
            {
                "treated": col("exp_group") == pair.treatment,
                "label": (col("test_ctr") > col("pre_ctr")).cast("double"),
            }
        )
    )


def _find_best_splits(
    treated_df: DataFrame, nodes: list[_TreeNode], min_leaf_size: int
) -> dict[int, Row]:
    """Return the best split value or threshold for each splittable node, keyed by node index.

    Every value of every feature is a candidate; only the best splits are collected to the driver.
    """
    node_index = coalesce(
        *[when(node.holds, index) for index, node in enumerate(nodes)]
    )
    users, positives = col("users"), col("up")
    value_counts = (
        unpivot_dimensions(
            treated_df.withColumn("group", node_index), ["group", "label"], _FEATURES
        )
        .groupBy("group", *SEGMENT_COLUMNS)
        .agg(count("*").alias("users"), F.sum("label").alias("up"))
    )
    is_numeric = col("dimension").isin(*_NUMERIC_FEATURE_LABELS)
    numeric_value = col("dimension_value").cast("long")
    cumulative_window = Window.partitionBy("group", "dimension").orderBy(numeric_value)
    thresholds = value_counts.filter(is_numeric).withColumns(
        {
            "users": F.sum(users).over(cumulative_window),
            "up": F.sum(positives).over(cumulative_window),
        }
    )

    node_users = lit([node.users for node in nodes])[col("group")]
    node_positives = lit([node.up for node in nodes])[col("group")]
    right_users = node_users - users
    rate_diff = positives / users - try_divide(node_positives - positives, right_users)
    candidates = (
        union_by_name(thresholds, value_counts.filter(~is_numeric))
        .withColumn(
            "gain",
            2
            * (users / node_users)
            * (right_users / node_users)
            * rate_diff
            * rate_diff,
        )
        .filter(
            (least(users, right_users) >= min_leaf_size)
            & (col("gain") >= _MIN_IMPURITY_DECREASE)
        )
    )
    best_splits = top_n_per_group(
        candidates, ["group"], [desc("gain"), *map(asc, SEGMENT_COLUMNS)], 1
    )
    return {split.group: split for split in best_splits.collect()}


def _learn_rules(
    treated_df: DataFrame, max_depth: int, min_leaf_fraction: float
) -> Column:
    """Grow a decision tree breadth-first on Gini impurity and return each row's leaf rule text."""
    root = _TreeNode((), *treated_df.agg(count("*"), measures.total("label")).first())
    min_leaf_size = max(_MIN_LEAF_SIZE, round(min_leaf_fraction * root.users))
    leaves, frontier = [], [root]
    while frontier and len(frontier[0].path) < max_depth:
        splits = _find_best_splits(treated_df, frontier, min_leaf_size)
        leaves += [node for index, node in enumerate(frontier) if index not in splits]
        frontier = [
            child
            for index, split in splits.items()
            for child in frontier[index].halves(split)
        ]
    return coalesce(*[when(node.holds, node.rule) for node in leaves + frontier])


def find_responder_rules(
    feed: DataFrame,
    messages: DataFrame,
    pre_period: Period,
    test_period: Period,
    pair: ArmPair,
    max_depth: int = 3,
    min_leaf_fraction: float = 0.05,
) -> DataFrame:
    """Split treated users whose CTR changed into a few groups, each described by a ``rule``.

    Each group has its ``share_up`` and its mean CTR before and during the test. Its ``response``
    is mixed unless that share is more than two standard errors from 0.5. Control users matching
    the same rule are reported as a baseline for how much change occurs without the treatment.
    Pre-period CTR is not a feature, because regression to the mean would raise low values in any
    arm. Missing or invalid ages are imputed with the mean age of treated users.
    """
    units = materialize(
        _get_units_with_ctr_change(feed, messages, pre_period, test_period, pair)
    )
    is_treated = col("treated")
    mean_age = units.filter(is_treated).agg(avg(clean_age()).cast("int")).first()[0]
    units = units.withColumn("age", coalesce(clean_age(), lit(mean_age or 0)))
    rule = _learn_rules(units.filter(is_treated), max_depth, min_leaf_fraction)
    share_up = avg(when(is_treated, col("label")))
    z_score = (2 * share_up - 1) * sqrt(count_if(is_treated))
    response = when(z_score > 2, "likes more").when(z_score < -2, "likes less")
    return (
        units.groupBy(rule.alias("rule"))
        .agg(
            response.otherwise("mixed").alias("response"),
            count_if(is_treated).alias("users"),
            share_up.alias("share_up"),
            avg(when(is_treated, col("pre_ctr"))).alias("ctr_before"),
            avg(when(is_treated, col("test_ctr"))).alias("ctr_during"),
            count_if(~is_treated).alias("control_users"),
            avg(when(~is_treated, col("label"))).alias("control_share_up"),
        )
        .filter(col("users") > 0)
    )

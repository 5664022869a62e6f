"""Product metric definitions shared by batch jobs, streams and experiments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    raise_error,
    try_divide,
    when,
)

# The ``action`` values that count as engagement. Matching is exact.
VIEW = "view"
LIKE = "like"

# With 2^14 registers, a HyperLogLog sketch has a standard error of 0.8% and uses at most 16 KB.
_SKETCH_LG_K = 14
_INT_MAX = 2**31 - 1
_GUARD_DECIMAL_PLACES = 10


def is_view() -> Column:
    """Return whether a feed event is a view, or null if ``action`` is null."""
    return col("action") == VIEW


def is_like() -> Column:
    """Return whether a feed event is a like, or null if ``action`` is null."""
    return col("action") == LIKE


def engagement_flags() -> list[Column]:
    """Return the 0/1 indicator columns ``views`` and ``likes`` for each feed event."""
    return [
        when(is_view(), 1).otherwise(0).alias("views"),
        when(is_like(), 1).otherwise(0).alias("likes"),
    ]


def message_flag() -> Column:
    """Return the indicator column ``messages``: 1 if the row has a receiver, else 0."""
    return col("receiver_id").isNotNull().cast("int").alias("messages")


def views() -> Column:
    """Aggregate: count view events."""
    return count_if(is_view()).alias("views")


def likes() -> Column:
    """Aggregate: count like events."""
    return count_if(is_like()).alias("likes")


def messages() -> Column:
    """Aggregate: count messages with a non-null receiver."""
    return count("receiver_id").alias("messages")


def users(name: str = "users") -> Column:
    """Aggregate: count distinct users exactly. Spark distributes this by (group, user) key."""
    return count_distinct("user_id").alias(name)


def user_sketch() -> Column:
    """Aggregate: build a mergeable HyperLogLog sketch of user IDs."""
    return hll_sketch_agg("user_id", _SKETCH_LG_K)


def estimate_distinct_users(name: str = "users") -> Column:
    """Aggregate: estimate distinct users. Only one sketch per task and group is shuffled."""
    return hll_sketch_estimate(user_sketch()).alias(name)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate: sum ``value``, optionally filtered by ``where``, returning 0 instead of null."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return coalesce(F.sum(value), lit(0))


def sum_columns(*col_names: str) -> list[Column]:
    """Aggregate: apply ``total`` to each column, preserving its name."""
    return [total(name).alias(name) for name in col_names]


def ctr(name: str = "ctr") -> Column:
    """Return the click-through rate (``likes`` / ``views``), or null if there are no views."""
    return try_divide("likes", "views").alias(name)


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percent change from ``baseline``; null if it is 0 or either input is null."""
    return try_divide(100 * (value - baseline), baseline)


def round_half_even(value: Column, scale: int) -> Column:
    """Apply banker's rounding, removing floating-point noise first so it cannot break a tie."""
    return bround(bround(value, _GUARD_DECIMAL_PLACES), scale)


def checked_int(name: str) -> Column:
    """Cast a counter to a 32-bit integer. Overflow fails the job, even with ANSI mode off."""
    overflow_error = raise_error(
        format_string(f"{name} = %d does not fit in 32 bits", name)
    )
    return (
        when(col(name) > _INT_MAX, overflow_error)
        .otherwise(col(name))
        .cast("int")
        .alias(name)
    )

"""Equi-joins that handle key skew on the larger side."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
)

from feedgauge.session import materialize

BROADCAST_LIMIT_SETTING = "spark.feedgauge.broadcastLimitBytes"
HOT_KEY_ROWS_SETTING = "spark.feedgauge.hotKeyRows"

_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_DEFAULT_HOT_KEY_ROWS = 100_000
_FIELD_BYTES = 8
_LOOKUP_SALTS = 64
_HOT_KEY_SALTS = 512
_MAX_HOT_KEYS = 1_000


def fits_broadcast(
    spark: SparkSession, num_rows: int, num_columns: int, string_bytes: int = 0
) -> bool:
    """Return whether a table of the given size is within the broadcast limit."""
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))
    return num_rows * (num_columns + 1) * _FIELD_BYTES + string_bytes <= limit


class Lookup(NamedTuple):
    """A lookup table and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool


def measured(df: DataFrame) -> Lookup:
    """Materialize and measure a flat DataFrame once, for reuse across ``join_lookup`` calls."""
    df = materialize(df)
    length_sums = [
        F.sum(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_count, *string_bytes = df.agg(count("*"), *length_sums).first()
    total_string_bytes = sum(filter(None, string_bytes))
    return Lookup(
        df,
        fits_broadcast(df.sparkSession, row_count, len(df.columns), total_string_bytes),
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame | Lookup, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table that is usually, but not always, small.

    The lookup is measured first. If it is within the limit, it is broadcast and ``df`` isn't
    shuffled. Otherwise every key is salted, since low-cardinality keys such as a date or an arm
    would concentrate ``df`` in a few partitions. ``how`` must be an inner or a left join.
    """
    if isinstance(lookup, DataFrame):
        lookup = measured(lookup)
    if lookup.is_small:
        return df.join(broadcast(lookup.rows), list(on), how)
    return _join_salted(df, lookup.rows, on, how, lit(_LOOKUP_SALTS))


def find_hot_keys(key_counts_df: DataFrame, key: str, count_col: str) -> list[int]:
    """Return the keys with enough rows to skew a join, given row counts per key.

    At most 1,000 keys are returned. Any key dropped by that limit holds under 0.1% of all rows
    and is joined without salting.
    """
    min_rows = int(
        key_counts_df.sparkSession.conf.get(
            HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)
        )
    )
    hot_keys_df = (
        key_counts_df.filter(col(count_col) >= min_rows)
        .orderBy(desc(count_col))
        .limit(_MAX_HOT_KEYS)
    )
    return [row[key] for row in hot_keys_df.collect()]


def join_skewed(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    hot_keys: Collection[int],
    how: str = "inner",
) -> DataFrame:
    """Join two large DataFrames, salting ``hot_keys`` to spread ``skewed_df`` over many tasks."""
    if not hot_keys:
        return skewed_df.join(other_df, key, how)
    num_salts = when(col(key).isin(*hot_keys), _HOT_KEY_SALTS).otherwise(1)
    return _join_salted(skewed_df, other_df, [key], how, num_salts)


def _join_salted(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    how: str,
    num_salts: Column,
) -> DataFrame:
    # Use a hash rather than a random salt so that partitioning is deterministic on task retry.
    salted_df = skewed_df.withColumn(
        "salt", pmod(F.hash(*skewed_df.columns), num_salts)
    )
    replicated_df = other_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "salt"], how).drop("salt")

"""Skew-aware aggregation and partitioning of many small groups, with bounded task size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, octet_length, xxhash64

from feedgauge.functions import measures
from feedgauge.operators.common.joins import find_hot_keys
from feedgauge.session import create_parameter_df

TASK_BYTES_SETTING = "spark.feedgauge.groupingTaskBytes"

_DEFAULT_TASK_BYTES = 64 * 1024 * 1024
_FIELD_BYTES = 8
_MAX_HOT_KEY_CANDIDATES = 1_000
_HOT_KEY_FRACTION = 0.01
# Sorting stores a pointer and key prefix per row, which can double the size of a narrow row.
_SORT_OVERHEAD = 2


def _measure_size_and_skew(
    df: DataFrame, key_hash: Column, hot_key_fraction: float = 1.0
) -> tuple[int, list[int]]:
    """Estimate a flat DataFrame's in-memory bytes and find its hot key hashes in one pass.

    A key with more than ``hot_key_fraction`` of the rows is hot regardless of the table size.
    """
    string_bytes = [
        measures.total(octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    fixed_bytes = F.count("*") * (len(df.columns) + 1) * _FIELD_BYTES
    sketch = call_function("approx_top_k", key_hash, lit(_MAX_HOT_KEY_CANDIDATES))
    row_count, size_bytes, top_hashes = df.agg(
        F.count("*"), sum(string_bytes, fixed_bytes), sketch
    ).first()
    candidates_df = create_parameter_df(
        df.sparkSession, top_hashes, "hash BIGINT, copies BIGINT"
    )
    dominant_hashes = [
        hash_value
        for hash_value, count in top_hashes
        if count > hot_key_fraction * row_count
    ]
    return size_bytes, sorted(
        {*find_hot_keys(candidates_df, "hash", "copies"), *dominant_hashes}
    )


def _task_count(spark: SparkSession, size_bytes: int) -> int:
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / task_bytes)
    )


def aggregate_mostly_unique_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(*aggregates)`` for a flat DataFrame with mostly unique keys.

    Map-side aggregation barely reduces such data, yet makes each task hold its whole input in a
    hash table. Rows are therefore repartitioned first, with the partition count derived from
    their measured size. Only hot keys are aggregated map-side, to avoid skewed partitions. Both
    paths are exact, and all rows of a key take the same path.
    """
    key_hash = xxhash64(*keys)
    size_bytes, hot_hashes = _measure_size_and_skew(df, key_hash)
    num_partitions = _task_count(df.sparkSession, size_bytes)

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys).agg(*aggregates)

    if not hot_hashes:
        return aggregate(df.repartition(num_partitions, *keys))
    is_hot = key_hash.isin(*hot_hashes)
    return aggregate(df.filter(~is_hot).repartition(num_partitions, *keys)).union(
        aggregate(df.filter(is_hot))
    )


def repartition_and_split_hot_keys(
    df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a flat DataFrame into regular rows, repartitioned by ``key``, and hot-key rows.

    Regular rows get enough partitions to sort their measured size, and later windows and joins
    on ``key`` don't shuffle them again. Hot-key rows are left unshuffled for the caller to
    aggregate or split into blocks. All rows of a key, including null, are in the same output.
    """
    spark, key_hash = df.sparkSession, xxhash64(key)
    size_bytes, hot_hashes = _measure_size_and_skew(df, key_hash, _HOT_KEY_FRACTION)
    # With fewer partitions than the session's shuffle setting, a join would shuffle the rows again.
    min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min_partitions, _SORT_OVERHEAD * _task_count(spark, size_bytes)
    )
    is_hot = key_hash.isin(hot_hashes)
    return df.filter(~is_hot).repartition(num_partitions, key), df.filter(is_hot)

"""Union and unpivot helpers that let one query plan process many logs, metrics or segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedgauge.sources.schemas import FEED_LOG, MESSAGE_LOG

FEED_DIMENSIONS = ("os", "gender", "age", "source")
SEGMENT_COLUMNS = ("dimension", "dimension_value")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, storing each DataFrame's key in ``label_col``."""
    return union_by_name(
        *[df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()]
    )


def union_app_events(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Union the feed and message logs, labeling each row with its ``log_name``."""
    return union_with_label("log_name", {FEED_LOG: feed_df, MESSAGE_LOG: messages_df})


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into rows of ``id_cols``, ``metric`` and a double ``value``."""
    wide_df = df.select(*id_cols, *[col(name).cast("double") for name in metrics])
    return wide_df.unpivot(list(id_cols), list(metrics), "metric", "value")


def unpivot_dimensions(
    df: DataFrame,
    id_cols: Sequence[str],
    dimensions: Sequence[str],
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot dimensions into rows of ``id_cols``, ``dimension`` and a string ``dimension_value``.

    Unless ``keep_nulls`` is set, a null attribute excludes the row from that dimension only.
    """
    wide_df = df.select(*id_cols, *[col(name).cast("string") for name in dimensions])
    long_df = wide_df.unpivot(list(id_cols), list(dimensions), *SEGMENT_COLUMNS)
    return long_df if keep_nulls else long_df.filter(col("dimension_value").isNotNull())

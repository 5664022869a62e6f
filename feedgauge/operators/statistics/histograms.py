"""Equal-width histograms for distribution charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    try_divide,
    when,
)

from feedgauge.operators.common.joins import join_lookup
from feedgauge.operators.common.ordering import cumulative_counts, quantile
from feedgauge.operators.common.reshape import union_by_name
from feedgauge.session import materialize

# Prevents floating-point error from rounding an exact boundary to the adjacent integer.
_BIN_EDGE_EPSILON = 1e-9


def _auto_bin_count() -> Column:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts.

    The result is an aggregate expression over the output of ``cumulative_counts``.
    """
    sample_size = F.max("overall")
    iqr = quantile("value", 0.75) - quantile("value", 0.25)
    freedman_diaconis_bins = try_divide(
        (F.max("value") - F.min("value")) * cbrt(sample_size), 2 * iqr
    )
    return ceil(
        greatest(log2(sample_size) + 1, freedman_diaconis_bins) - _BIN_EDGE_EPSILON
    )


def _compute_bin_ranges(
    counts_df: DataFrame, by: Sequence[str], bins: int | Column | None
) -> DataFrame:
    """Return the minimum (``low``), value range (``extent``) and number of ``bins`` per group."""
    if isinstance(bins, int):
        bin_count = lit(bins)
    else:
        counts_df = cumulative_counts(counts_df, "value", "count", by)
        bin_count = coalesce(lit(bins), _auto_bin_count())
    return counts_df.groupBy(*by).agg(
        F.min("value").alias("low"),
        (F.max("value") - F.min("value")).alias("extent"),
        bin_count.cast("int").alias("bins"),
    )


def compute_histogram(
    df: DataFrame,
    by: Sequence[str],
    series: Sequence[str] = (),
    bins: int | Column | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Count non-null ``value`` rows per ``bin``, with edges ``bin_low`` and ``bin_high``.

    Each ``by`` group (one or more non-null columns) gets its own range, shared by all of its
    ``series``. ``bins`` is an integer or an expression over the ``by`` columns; if it is None or
    null, the bin count is derived from the group's size and exact quartiles.
    """
    non_null_df = df.filter(col("value").isNotNull())
    counts_df = materialize(non_null_df.groupBy(*by, *series, "value").count())

    low = col("low")
    extent = col("extent")
    last_bin = col("bins") - 1
    raw_bin_index = floor(
        try_divide(col("bins") * (col("value") - low), extent) + _BIN_EDGE_EPSILON
    )
    binned_df = join_lookup(
        counts_df, _compute_bin_ranges(counts_df, by, bins), by
    ).withColumn(
        "bin", when(extent > 0, least(raw_bin_index, last_bin)).otherwise(0).cast("int")
    )
    group_cols = [*by, *series, "low", "extent", "bins"]
    if keep_empty:
        all_bins = explode(sequence(lit(0), last_bin)).alias("bin")
        zero_counts_df = (
            binned_df.select(group_cols)
            .distinct()
            .select("*", all_bins, lit(0).alias("count"))
        )
        binned_df = union_by_name(binned_df, zero_counts_df)

    def get_bin_edge(edge_index: Column) -> Column:
        return low + extent * edge_index / col("bins")

    return (
        binned_df.groupBy(*group_cols, "bin")
        .agg(F.sum("count").alias("count"))
        .select(
            *by,
            *series,
            "bin",
            get_bin_edge(col("bin")).alias("bin_low"),
            get_bin_edge(col("bin") + 1).alias("bin_high"),
            "count",
        )
    )

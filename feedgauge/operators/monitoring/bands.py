"""Anomaly detection using a smoothed band of standard deviations around a rolling mean.

All functions take rows with ``ts`` and ``value`` and treat each ``by`` group as a separate time
series. Rolling windows are row-based, not time-based.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lag,
    lit,
    sequence,
    stddev_samp,
    struct,
    unix_seconds,
    when,
)

from feedgauge.functions.measures import percent_change
from feedgauge.functions.times import DAY, QUARTER_HOUR
from feedgauge.operators.common.ordering import top_n_per_group

METRIC_KEYS = ("metric",)

# Minimum distance outside the band, so floating-point error does not trigger alerts.
TOLERANCE = 1e-9

_BUCKETS_PER_BLOCK = 2_048


@dataclass(frozen=True)
class BandRule:
    """Unsmoothed bounds: mean +/- ``sigmas`` sample stddevs over the last ``window`` buckets."""

    sigmas: float = 3
    window: int = 6

    def __post_init__(self) -> None:
        if self.sigmas <= 0 or self.window < 2:
            raise ValueError(
                "A band needs positive sigmas and a window of at least two buckets."
            )

    @property
    def reach(self) -> int:
        """Maximum number of preceding buckets that an alert decision depends on."""
        return self.window + self.window // 2


DEFAULT_BAND_RULE = BandRule()


def time_series_window(by: Sequence[str] = METRIC_KEYS) -> WindowSpec:
    """Return a per-series window. It has one row per bucket, regardless of event volume."""
    return Window.partitionBy(*by).orderBy("ts")


def trailing_moments(
    window: int, by: Sequence[str] = METRIC_KEYS
) -> tuple[Column, Column]:
    """Return the mean and stddev of the previous ``window`` buckets, or null if any is missing."""
    trailing_window = time_series_window(by).rowsBetween(-window, -1)
    is_complete = F.count("value").over(trailing_window) == window
    return (
        when(is_complete, avg("value").over(trailing_window)),
        when(is_complete, stddev_samp("value").over(trailing_window)),
    )


def _with_band(
    series: DataFrame, rule: BandRule, by: Sequence[str], ahead: int
) -> DataFrame:
    mean, stddev = trailing_moments(rule.window, by)
    smoothing_window = time_series_window(by).rowsBetween(-(rule.window // 2), ahead)
    margin = rule.sigmas * col("sd")
    return series.withColumns({"mean": mean, "sd": stddev}).withColumns(
        {
            "top": avg(col("mean") + margin).over(smoothing_window),
            "bottom": avg(col("mean") - margin).over(smoothing_window),
        }
    )


def _is_above(upper_bound: Column) -> Column:
    return col("value") - upper_bound > TOLERANCE


def _is_below(lower_bound: Column) -> Column:
    return lower_bound - col("value") > TOLERANCE


def with_chart_bands(
    series: DataFrame,
    rule: BandRule = DEFAULT_BAND_RULE,
    by: Sequence[str] = METRIC_KEYS,
) -> DataFrame:
    """Add ``mean``, ``sd``, and ``top`` and ``bottom`` bounds smoothed over a centered window.

    This band uses later buckets, so it is only suitable for charts. Use ``judge`` for alerting,
    because look-ahead would let a spike widen its own band.
    """
    return _with_band(series, rule, by, ahead=(rule.window - 1) // 2)


def judge(
    series: DataFrame,
    rule: BandRule = DEFAULT_BAND_RULE,
    by: Sequence[str] = METRIC_KEYS,
) -> DataFrame:
    """Add each bucket's point-in-time band and an ``is_alert`` flag (1 or 0).

    Later buckets never change the result. No alert fires when the value or band is null.
    """
    is_outside_band = _is_above(col("top")) | _is_below(col("bottom"))
    return (
        _with_band(series, rule, by, ahead=0)
        .withColumn("is_alert", when(is_outside_band, 1).otherwise(0))
        .drop("mean", "sd")
    )


def detect_anomalies_gapless(
    series: DataFrame, rule: BandRule = DEFAULT_BAND_RULE
) -> DataFrame:
    """Apply ``judge`` to gap-free 15-minute series, partitioned into time blocks.

    A single bad timestamp can make such a series span decades. Without gaps, a bucket's
    predecessors follow from its timestamp, so the last buckets of each block are copied into
    the next block as lookback rows.
    """
    block_size = max(_BUCKETS_PER_BLOCK, rule.reach)
    bucket_index = floor(unix_seconds("ts") / QUARTER_HOUR.total_seconds())
    primary_block, overlap_block = (
        floor((bucket_index + ahead) / block_size) for ahead in (0, rule.reach)
    )
    blocks = series.withColumn("block", explode(sequence(primary_block, overlap_block)))
    return (
        judge(blocks, rule, [*METRIC_KEYS, "block"])
        .filter(col("block") == primary_block)
        .drop("block")
    )


def filter_alerts(flagged_df: DataFrame) -> DataFrame:
    """Return the rows flagged as alerts."""
    return flagged_df.filter(col("is_alert") == 1).drop("is_alert")


def previous_day_value(by: Sequence[str] = METRIC_KEYS) -> Column:
    """Return the value exactly 24 hours earlier, using a range frame as buckets may be missing."""
    offset_seconds = -int(DAY.total_seconds())
    time_window = Window.partitionBy(*by).orderBy(unix_seconds("ts"))
    return F.max("value").over(time_window.rangeBetween(offset_seconds, offset_seconds))


def with_percent_changes(
    series: DataFrame, by: Sequence[str] = METRIC_KEYS
) -> DataFrame:
    """Add the percent changes from the preceding bucket and from the same time yesterday."""
    value = col("value")
    return series.withColumns(
        {
            "prev_change_pct": percent_change(
                value, lag(value).over(time_series_window(by))
            ),
            "day_change_pct": percent_change(value, previous_day_value(by)),
        }
    )


def newest(
    series: DataFrame, by: Sequence[str] = METRIC_KEYS, count: int = 1
) -> DataFrame:
    """Return the latest ``count`` buckets of each series."""
    return top_n_per_group(series, by, [desc("ts")], count).drop("position")


def sweep_rules(
    series: DataFrame,
    sigmas: Sequence[float] = (2, 3, 4, 5),
    windows: Sequence[int] = (4, 6, 12, 24),
    by: Sequence[str] = METRIC_KEYS,
) -> DataFrame:
    """Count evaluated (``judged``), ``above``-band and ``below``-band buckets per series and rule.

    The band is linear in ``sigmas``, so smoothing runs once per window size for all band widths.
    """

    def build_smoothed_stats(window: int) -> Column:
        smoothing_window = time_series_window(by).rowsBetween(-(window // 2), 0)
        mean, stddev = (
            avg(moment).over(smoothing_window)
            for moment in trailing_moments(window, by)
        )
        return struct(
            lit(window).alias("window_size"), mean.alias("mean"), stddev.alias("sd")
        )

    mean = col("mean")
    margin = col("sigmas") * col("sd")
    return (
        series.withColumn("bands", array(*map(build_smoothed_stats, windows)))
        .select(*by, "value", inline("bands"))
        .withColumn("sigmas", explode(lit(list(sigmas))))
        .groupBy(*by, "sigmas", "window_size")
        .agg(
            count_if(col("value").isNotNull() & mean.isNotNull()).alias("judged"),
            count_if(_is_above(mean + margin)).alias("above"),
            count_if(_is_below(mean - margin)).alias("below"),
        )
    )

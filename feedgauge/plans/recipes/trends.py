"""Window function recipes over the daily feed metric series (one row per metric and day)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    format_string,
    lag,
    max_by,
    min_by,
    try_divide,
)

from feedgauge.functions import measures
from feedgauge.functions.text import change_text, number_text
from feedgauge.functions.times import utc_day_start
from feedgauge.operators.common.reshape import unpivot_metrics
from feedgauge.operators.monitoring import bands
from feedgauge.operators.reporting.audience import aggregate_feed_by_day
from feedgauge.sources.inputs import Inputs

_WINDOW = bands.DEFAULT_BAND_RULE.window


def _load_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_metrics = aggregate_feed_by_day(Inputs(spark, data_dir).feed).withColumn(
        "ts", utc_day_start("event_date")
    )
    return unpivot_metrics(daily_metrics, ["ts"], ["dau", "views", "likes", "ctr"])


def previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each metric's value from the previous day that has data."""
    previous_value = lag("value").over(bands.time_series_window())
    return _load_daily_series(spark, data_dir).withColumn("previous", previous_value)


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the percent change from the previous day with data, rounded to two decimal places."""
    change_pct = measures.percent_change(col("value"), col("previous"))
    return previous_day(spark, data_dir).withColumn(
        "change_pct", measures.round_half_even(change_pct, 2)
    )


def daily_change_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each daily value and its percent change as a line of text."""
    formatted_value = number_text(col("value"), 2)
    formatted_change = change_text(col("change_pct"))
    text = format_string("%s: %s (%s)", "metric", formatted_value, formatted_change)
    return daily_change(spark, data_dir).select("ts", "metric", text.alias("text"))


def trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rolling mean of the previous six days."""
    mean, _ = bands.trailing_moments(_WINDOW)
    return _load_daily_series(spark, data_dir).withColumn("mean", mean)


def trailing_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rolling sample standard deviation of the previous six days."""
    _, stddev = bands.trailing_moments(_WINDOW)
    return _load_daily_series(spark, data_dir).withColumn("sd", stddev)


def standard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each daily value's z-score relative to the previous six days."""
    mean, stddev = bands.trailing_moments(_WINDOW)
    z_score = try_divide(col("value") - mean, stddev)
    return _load_daily_series(spark, data_dir).withColumn("score", z_score)


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a centered moving average spanning three days before to two days after."""
    centered_window = bands.time_series_window().rowsBetween(
        -(_WINDOW // 2), (_WINDOW - 1) // 2
    )
    return _load_daily_series(spark, data_dir).withColumn(
        "smoothed", avg("value").over(centered_window)
    )


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies (1 or 0) by applying the alert rule to days instead of 15-minute intervals."""
    return bands.judge(_load_daily_series(spark, data_dir))


def first_and_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's value on the earliest and latest dates in the log."""
    agg_exprs = [
        min_by("value", "ts").alias("first_value"),
        max_by("value", "ts").alias("latest_value"),
    ]
    return _load_daily_series(spark, data_dir).groupBy("metric").agg(*agg_exprs)


def two_latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two latest daily rows for each metric."""
    return bands.newest(_load_daily_series(spark, data_dir), count=2)

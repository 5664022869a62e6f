"""Seasonal forecast of quarter-hour traffic, used as a baseline for alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    weekday,
)

from feedgauge.functions import measures
from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import (
    DAY,
    WEEK,
    minute_of_day,
    quarter_hour_start,
    quarter_hours_of_day,
    utc_date,
)
from feedgauge.operators.common.reshape import union_app_events
from feedgauge.session import materialize, create_parameter_df

TRAFFIC_METRICS = ["views", "likes", "messages"]

# Fraction of the weight trimmed from each tail. Weekdays have few samples, each heavily weighted.
_TIME_OF_DAY_TRIM_FRACTION = 0.1
_WEEKDAY_TRIM_FRACTION = 0.4


def _build_traffic_series(
    feed: DataFrame, messages: DataFrame, start: date
) -> DataFrame:
    """Return each metric's quarter-hour ``actual`` for the forecast week and prior active days."""
    period = Period.before(start + WEEK)
    counts = materialize(
        union_app_events(
            filter_by_period(feed, period), filter_by_period(messages, period)
        )
        .groupBy(quarter_hour_start().alias("ts"))
        .agg(measures.views(), measures.likes(), measures.messages())
    )
    forecast_days = create_parameter_df(
        feed.sparkSession, [[start + n * DAY] for n in range(7)], "day DATE"
    )
    days = forecast_days.union(counts.select(utc_date("ts"))).distinct()
    return (
        days.select(explode(quarter_hours_of_day("day")).alias("ts"))
        .join(counts, "ts", "left")
        .fillna(0)
        .unpivot("ts", TRAFFIC_METRICS, "metric", "actual")
    )


def _weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(col("weight") * value), F.sum("weight"))


def _compute_trimmed_means(
    df: DataFrame, keys: list[str], trim_fraction: float
) -> DataFrame:
    """Return the weighted mean ``value`` per group, trimming ``trim_fraction`` from each tail."""
    window = Window.partitionBy(keys)
    total_weight = F.sum("weight").over(window)
    cdf_upper = F.sum("weight").over(window.orderBy("value", "day")) / total_weight
    cdf_lower = cdf_upper - col("weight") / total_weight
    overlap = least(cdf_upper, lit(1 - trim_fraction)) - greatest(
        cdf_lower, lit(trim_fraction)
    )
    trimmed = df.withColumn("weight", greatest(overlap, lit(0.0)))
    return trimmed.groupBy(keys).agg(_weighted_mean(col("value")).alias("value"))


def _estimate_daily_seasonality(history: DataFrame) -> DataFrame:
    """Estimate typical traffic relative to the daily level, per metric and time of day.

    A trimmed mean keeps past spikes and outages out of the forecast. Trimming biases sparse
    counts downward, so the seasonal factors are rescaled to a mean of 1.
    """
    ratios = history.withColumn("value", col("actual") / col("level"))
    seasonal_factor = try_divide(
        "value", avg("value").over(Window.partitionBy("metric"))
    )
    trimmed_means = _compute_trimmed_means(
        ratios, ["metric", "minute"], _TIME_OF_DAY_TRIM_FRACTION
    )
    return trimmed_means.select("metric", "minute", seasonal_factor.alias("shape"))


def _forecast_trend_level(weekly_levels: DataFrame) -> DataFrame:
    """Forecast each metric's week 0 quarter-hour mean by weighted regression on weekly means."""
    with_age = weekly_levels.withColumn("age", col("newest") - col("week"))
    age, level = col("age"), col("week_level")
    mean_age = _weighted_mean(age)
    mean_level = _weighted_mean(level)
    covariance = _weighted_mean(age * level) - mean_age * mean_level
    slope = try_divide(covariance, _weighted_mean(age * age) - mean_age * mean_age)
    trend = mean_level + coalesce(slope, lit(0.0)) * (F.max("newest") - mean_age)
    return with_age.groupBy("metric").agg(
        greatest(trend, lit(0.0)).alias("coming_level")
    )


def forecast_week(
    feed: DataFrame, messages: DataFrame, start: date, half_life_weeks: float = 2
) -> DataFrame:
    """Return ``expected`` and ``actual`` traffic for each quarter-hour of the week from ``start``.

    The forecast is the product of trend, weekday and time-of-day components, fitted on all
    history before ``start``. Weekly weights decay exponentially with a half-life of
    ``half_life_weeks``, and days without traffic are excluded from training.
    """
    days_from_start = datediff("day", lit(start))
    traffic = materialize(
        _build_traffic_series(feed, messages, start)
        .withColumn("day", utc_date("ts"))
        .withColumns(
            {
                "week": floor(days_from_start / 7),
                "weekday": weekday("day"),
                "minute": minute_of_day("ts"),
                "level": avg("actual").over(Window.partitionBy("metric", "day")),
            }
        )
    )
    history = (
        traffic.filter((col("week") < 0) & (col("level") > 0))
        .withColumn(
            "newest", F.max("week").over(Window.partitionBy("metric", "minute"))
        )
        .withColumn("weight", 0.5 ** ((col("newest") - col("week")) / half_life_weeks))
        .filter(col("weight") > 0)
    )
    week_level = avg("level").over(Window.partitionBy("metric", "week"))
    daily_levels = history.filter(col("minute") == 0).withColumn(
        "week_level", week_level
    )
    daily_ratios = daily_levels.withColumn("value", col("level") / col("week_level"))
    weekday_factors = _compute_trimmed_means(
        daily_ratios, ["metric", "weekday"], _WEEKDAY_TRIM_FRACTION
    )
    expected = col("coming_level") * coalesce("value", lit(1.0)) * col("shape")
    return (
        traffic.filter(col("week") == 0)
        .join(_estimate_daily_seasonality(history), ["metric", "minute"], "left")
        .join(weekday_factors, ["metric", "weekday"], "left")
        .join(_forecast_trend_level(daily_levels), "metric", "left")
        .select("metric", "ts", "actual", F.round(expected, 6).alias("expected"))
        .fillna(0, ["expected"])
    )

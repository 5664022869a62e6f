"""Daily report: week-over-week metrics for yesterday, a text digest and chart series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from feedgauge.functions import measures
from feedgauge.functions.periods import Period, filter_by_dates
from feedgauge.functions.text import change_text, number_text
from feedgauge.functions.times import DAY, WEEK
from feedgauge.operators.common.reshape import unpivot_metrics, union_by_name
from feedgauge.operators.reporting.audience import build_daily_overview
from feedgauge.operators.reporting.retention import compute_cohort_curve
from feedgauge.sources.schemas import FEED_LOG

# Metric name -> (label, decimal places), in the order shown in the digest.
REPORT_METRICS = {
    "dau_any": ("Active users, whole app", 0),
    "dau_feed": ("Active users, feed", 0),
    "dau_both": ("Active users, both feed and messenger", 0),
    "ctr": ("Click-through rate", 3),
    "likes": ("Likes", 0),
    "views": ("Views", 0),
    "messages": ("Messages", 0),
}


def week_over_week(
    feed_df: DataFrame, messages_df: DataFrame, run_date: date
) -> DataFrame:
    """Return yesterday's ``value``, the ``week_ago`` value and the percent change per metric.

    Only those two days are read. A day with no rows has zero counts and a null CTR.
    """
    dates = [run_date - DAY, run_date - DAY - WEEK]
    return compare_with_previous_week(
        build_daily_overview(
            filter_by_dates(feed_df, dates), filter_by_dates(messages_df, dates)
        ),
        run_date,
    )


def compare_with_previous_week(overview_df: DataFrame, run_date: date) -> DataFrame:
    """Compute ``week_over_week`` from a ``build_daily_overview`` result covering both days."""
    report_date = run_date - DAY

    def get_metric_value(day: date, metric: str) -> Column:
        value = F.max(when(col("event_date") == day, col(metric))).cast("double")
        return value if metric == "ctr" else coalesce(value, lit(0.0))

    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            lit(report_date).alias("report_date"),
            get_metric_value(report_date, metric).alias("value"),
            get_metric_value(report_date - WEEK, metric).alias("week_ago"),
        )
        for metric in REPORT_METRICS
    ]
    change_pct = measures.percent_change(col("value"), col("week_ago"))
    return (
        overview_df.agg(array(*metric_structs).alias("rows"))
        .select(inline("rows"))
        .withColumn("change_pct", measures.round_half_even(change_pct, 2))
    )


def digest(comparison_df: DataFrame) -> DataFrame:
    """Format a ``week_over_week`` result as ``text``, with one row per ``report_date``."""

    def format_metric_line(metric: str) -> Column:
        label, decimal_places = REPORT_METRICS[metric]
        text = format_string(
            f"{label}: %s (a week earlier %s, %s)",
            number_text(col("value"), decimal_places),
            number_text(col("week_ago"), decimal_places),
            change_text(col("change_pct")),
        )
        return F.max(when(col("metric") == metric, text))

    heading = concat(lit("Daily report for "), col("report_date").cast("string"))
    text = concat_ws("\n", heading, *map(format_metric_line, REPORT_METRICS))
    return comparison_df.groupBy("report_date").agg(text.alias("text"))


def build_chart_series(
    usage_df: DataFrame, overview_df: DataFrame, members_df: DataFrame, run_date: date
) -> DataFrame:
    """Return (metric, series, event_date, value) for the seven panels over the last seven days.

    The inputs are the ``aggregate_daily_usage`` result, its daily overview and the cohort members
    over the full history. A panel has a data point only for days with underlying rows.
    """
    week = Period.trailing(run_date, days=7)
    overview_df = overview_df.filter(week.touches())
    feed_usage_df = usage_df.filter(week.touches() & (col("log_name") == FEED_LOG))
    dau_col_by_panel = {
        "dau_any": "dau_any",
        "dau_feed": "dau_feed",
        "dau_both": "dau_both",
        "ctr": "dau_feed",
        "avg_messages": "dau_messenger",
    }
    panels_with_data = array(
        *[when(col(dau_col) > 0, panel) for panel, dau_col in dau_col_by_panel.items()]
    )
    single_series_df = unpivot_metrics(
        overview_df.withColumn("shown", panels_with_data),
        ["event_date", "shown"],
        list(dau_col_by_panel),
    ).filter(array_contains("shown", col("metric")))

    def to_chart_points(
        df: DataFrame, metric: Column, series: Column, value_col: str
    ) -> DataFrame:
        return df.select(
            metric.alias("metric"),
            series.alias("series"),
            "event_date",
            col(value_col).cast("double").alias("value"),
        )

    actions_df = feed_usage_df.groupBy("event_date", "action").agg(
        *measures.sum_columns("events")
    )
    retention_df = compute_cohort_curve(members_df, feed_usage_df, week.first_day)
    return union_by_name(
        to_chart_points(single_series_df, col("metric"), lit("all"), "value"),
        to_chart_points(actions_df, lit("actions"), col("action"), "events"),
        to_chart_points(retention_df, lit("retention"), col("source"), "total_users"),
    )

"""Test the alert rule against pandas and hand-computed cases, and check the alert job's output."""

from datetime import UTC, timedelta

import numpy as np
import pandas as pd
import pytest

from feedgauge.jobs.alerts import fill_outbox, run_anomaly_alerts
from feedgauge.operators.monitoring import bands, buckets
from feedgauge.operators.monitoring.bands import BandRule
from feedgauge.operators.monitoring.polls import replay_polls
from feedgauge.session import create_parameter_df
from tests.building import (
    parse_time,
    make_feed_df,
    make_job_run,
    make_messages_df,
    make_input_df,
    view,
)
from tests.comparing import collect_pandas, collect_sorted_tuples

DASHBOARD_URL_TEMPLATE = "https://example.com/board?a=%s"
BASELINE_VALUES = [10, 12, 11, 13, 12, 10, 11, 12, 13, 11, 12]


def bucket_start(index):
    return parse_time("09-19 12:00") + index * timedelta(minutes=15)


def make_metric_series(spark, values):
    rows = [
        ("views", bucket_start(index).replace(tzinfo=UTC), value)
        for index, value in enumerate(values)
    ]
    return create_parameter_df(spark, rows, "metric STRING, ts TIMESTAMP, value DOUBLE")


def make_views_per_bucket(counts):
    return [
        view(1, bucket_start(index))
        for index, count in enumerate(counts)
        for _ in range(count)
    ]


@pytest.mark.parametrize("rule", [BandRule(), BandRule(2, 5)])
def test_bands_match_pandas_rolling_windows(spark, rule):
    values = pd.Series(np.random.default_rng(0).poisson(20, 60), dtype=float).mask(
        lambda s: s.index == 25
    )

    def compute_upper_band(observed):
        trailing_window = observed.rolling(rule.window, closed="left")
        raw_band = trailing_window.mean() + rule.sigmas * trailing_window.std()
        return raw_band.rolling(rule.window, min_periods=1, center=True).mean()

    series = make_metric_series(
        spark, [None if np.isnan(value) else value for value in values]
    )
    np.testing.assert_allclose(
        collect_pandas(bands.with_chart_bands(series, rule).orderBy("ts")).top,
        compute_upper_band(values),
    )
    point_in_time_band = [
        compute_upper_band(values[: index + 1]).iloc[-1] for index in values.index
    ]
    np.testing.assert_allclose(
        collect_pandas(bands.judge(series, rule).orderBy("ts")).top, point_in_time_band
    )


def test_ingestion_delay_alerts_only_until_late_rows_arrive(spark):
    latest_bucket = bucket_start(len(BASELINE_VALUES))
    latest_rows = [
        view(1, latest_bucket),
        *[view(1, latest_bucket, arrived="09-19 15:04")] * 10,
    ]
    feed = make_feed_df(spark, *make_views_per_bucket(BASELINE_VALUES), *latest_rows)
    job_runs = [
        make_job_run(minute, "alerts", "09-19 15:00", f"09-19 15:0{minute}")
        for minute in (0, 4)
    ]
    result_df = replay_polls(
        feed, make_messages_df(spark), make_input_df(spark, "job_runs", job_runs)
    )
    assert collect_sorted_tuples(
        result_df.where("metric = 'views'"), "run_id", "ts", "value", "is_alert"
    ) == [
        (0, latest_bucket, 1, 1),
        (4, latest_bucket, 11, 0),
    ]


def test_outbox_backfill_adds_only_due_and_missing_messages(folder, warehouse):
    inputs = folder.add(feed_actions=make_views_per_bucket([*BASELINE_VALUES, 30, 500]))
    assert (
        collect_sorted_tuples(
            fill_outbox(
                inputs, warehouse, parse_time("09-19 10:59"), DASHBOARD_URL_TEMPLATE
            )
        )
        == []
    )
    run_anomaly_alerts(inputs, warehouse, bucket_start(12), "https://example.com/first")
    queued = collect_sorted_tuples(
        fill_outbox(inputs, warehouse, bucket_start(13), DASHBOARD_URL_TEMPLATE),
        "ts",
        "kind",
        "text",
    )
    assert [
        (ts, kind, text.endswith(DASHBOARD_URL_TEMPLATE)) for ts, kind, text in queued
    ] == [
        (parse_time("09-19 11:00"), "report", False),
        (bucket_start(11), "alert", False),
        (bucket_start(12), "alert", True),
    ]

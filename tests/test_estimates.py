"""Tests that compare approximate queries with exact results computed in pandas."""

from datetime import timedelta

import pandas as pd
import pytest

from feedgauge import Inputs
from feedgauge.operators.common.reshape import union_app_events
from feedgauge.plans.catalog import PLANS, get_expected_sql
from feedgauge.plans.settings import RUN_DATE
from tests.comparing import collect_pandas, collect_records, run_plans


@pytest.fixture(scope="module", params=["large sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def events(spark, data_dir):
    pdf = collect_pandas(union_app_events(*Inputs(spark, data_dir).logs()))
    return pdf.assign(event_date=pdf.time.dt.date, source=pdf.source.fillna("(null)"))


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_quantile(estimate, values, probability, tolerance):
    assert (values == estimate).any()
    assert (values < estimate).mean() <= probability + tolerance
    assert (values <= estimate).mean() >= probability - tolerance


def test_daily_and_weekly_active_users(spark, data_dir, events):
    feed = events[events.log_name == "feed"]
    past_events = events[events.event_date < RUN_DATE]
    week_starts = feed.time.dt.to_period("W").dt.start_time.dt.date
    exact_counts = {
        "dau_any_approx": past_events.groupby("event_date").user_id.nunique(),
        "estimated_weekly_audience": feed.groupby(week_starts).user_id.nunique(),
    }
    for name, counts in exact_counts.items():
        estimates = dict(PLANS[name](spark, data_dir).collect())
        assert set(estimates) == set(counts.index)
        for key, estimate in estimates.items():
            assert_close_count(estimate, counts[key])


def test_active_users_from_stored_sketches(spark, data_dir, events):
    past_feed = events[(events.log_name == "feed") & (events.event_date < RUN_DATE)]
    visits = past_feed[["event_date", "source", "user_id"]].drop_duplicates()
    visits_by_source = dict(list(visits.groupby("source")))
    rows = collect_records(
        PLANS["audience_sketch_rollup"](spark, data_dir).fillna("(null)")
    )
    assert len(rows) == visits.groupby(["event_date", "source"]).ngroups
    for row in rows:
        source_visits = visits_by_source[row["source"]]
        end_date = row["event_date"]
        for metric, days in {"dau": 1, "wau": 7, "mau": 30}.items():
            in_window = source_visits.event_date.between(
                end_date - timedelta(days - 1), end_date
            )
            assert_close_count(row[metric], source_visits.user_id[in_window].nunique())


def test_ctr_deciles(spark, data_dir):
    ctr_by_arm = (
        collect_pandas(PLANS["user_ctr"](spark, data_dir))
        .dropna()
        .groupby("exp_group")
        .ctr
    )
    rows = collect_records(PLANS["ctr_quantiles_approx"](spark, data_dir))
    assert len(rows) == 9 * ctr_by_arm.ngroups
    for row in rows:
        assert row["users"] == len(ctr_by_arm.get_group(row["exp_group"]))
        assert_quantile(
            row["ctr"], ctr_by_arm.get_group(row["exp_group"]), row["decile"] / 10, 0.01
        )


def test_arrival_lag_quantiles(spark, data_dir, events):
    lag_seconds = (
        (events.received_at - events.time) // pd.Timedelta(microseconds=1) / 1e6
    )
    daily_lags = lag_seconds.groupby([events.log_name, events.received_at.dt.date])
    rows = collect_records(PLANS["arrival_lag_quantiles"](spark, data_dir))
    assert len(rows) == daily_lags.ngroups
    for row in rows:
        lags = daily_lags.get_group((row["log_name"], row["arrival_date"]))
        assert (row["row_count"], row["max_lag"]) == (len(lags), lags.max())
        for percentile in (50, 95, 99):
            assert_quantile(row[f"p{percentile}_lag"], lags, percentile / 100, 0.002)


def test_heavy_users(spark, data_dir, events):
    keys = ["log_name", "event_date", "user_id"]
    exact_counts = events.groupby(keys).size()
    daily_totals = exact_counts.groupby(keys[:2]).transform("sum")
    actual = collect_pandas(PLANS["heavy_users_approx"](spark, data_dir)).set_index(
        keys
    )

    assert set(exact_counts.index[exact_counts > 0.02 * daily_totals]) <= set(
        actual.index
    )
    assert set(actual.index) <= set(
        exact_counts.index[exact_counts >= 0.01 * daily_totals]
    )
    assert (actual.day_rows == daily_totals[actual.index]).all()
    assert (
        (actual.events - exact_counts[actual.index]).abs() <= 0.0015 * actual.day_rows
    ).all()


def test_approximate_queries_handle_empty_logs(spark, empty_dir):
    names = [name for name, plan in PLANS.items() if not get_expected_sql(plan)]
    fixed_row_counts = {
        "aa_split_check_job": 1,
        "aa_false_positive_rate": 1,
        "bootstrap_difference": 2,
        "experiment_summary": 10,
        "method_power_simulation": 21,
        "traffic_forecast": 2_016,
    }
    row_counts = {
        name: result.num_rows
        for name, result in run_plans(spark, names, empty_dir).items()
    }
    assert row_counts == dict.fromkeys(names, 0) | fixed_row_counts

"""Test the daily report, dashboards and behavioural analyses against hand-computed cases."""

import pytest

from feedgauge import Inputs, Period
from feedgauge.functions.times import utc_date
from feedgauge.jobs import dashboards, report
from feedgauge.jobs.report import REPORT_SERIES, run_daily_report
from feedgauge.operators.reporting import audience, behaviour, retention
from feedgauge.operators.reporting.daily_report import week_over_week
from tests.building import (
    RUN_DATE,
    parse_time,
    day,
    make_engagement_rows,
    make_feed_df,
    like,
    make_message,
    make_messages_df,
    view,
)
from tests.comparing import collect_single_row, collect_sorted_tuples
from tests.failing import unreadable

TWO_SUNDAYS_EVENTS = [
    *make_engagement_rows(1, 15, 80, "09-18 10:00"),
    *make_engagement_rows(1, 10, 100, "09-11 10:00"),
]


def test_daily_overview_counts_dau_per_product_and_combined(spark):
    messages = make_messages_df(spark, make_message(2, 9), make_message(3, None))
    counts = collect_single_row(
        audience.build_daily_overview(make_feed_df(spark, view(1), view(2)), messages)
    )
    assert [counts[f"dau_{name}"] for name in ("any", "feed", "messenger", "both")] == [
        3,
        2,
        2,
        1,
    ]
    assert (counts["messages"], counts["avg_messages"]) == (1, 0.5)


def test_week_over_week_computes_percent_change_per_metric(spark):
    comparison = week_over_week(
        make_feed_df(spark, *TWO_SUNDAYS_EVENTS),
        make_messages_df(spark, make_message(1, 2)),
        RUN_DATE,
    )
    changes = dict(collect_sorted_tuples(comparison, "metric", "change_pct"))
    assert [changes[name] for name in ("likes", "views", "ctr", "messages")] == [
        50,
        -20,
        87.5,
        None,
    ]


def test_incremental_report_scans_last_eight_days_once_and_skips_older_partitions(
    spark, tmp_path, warehouse, monkeypatch, capsys
):
    def append_partitioned(table_name, df):
        writer = df.withColumn("event_date", utc_date()).write.partitionBy("event_date")
        writer.parquet(f"{tmp_path}/{table_name}.parquet", mode="append")
        return Inputs(spark, str(tmp_path))

    append_partitioned("message_actions", make_messages_df(spark, make_message(1, 2)))
    history = [view(9, "08-01"), view(1, "08-02"), view(1, "09-12"), view(2, "09-12")]
    run_daily_report(
        append_partitioned("feed_actions", make_feed_df(spark, *history)),
        warehouse,
        day("09-18"),
    )

    original_materialize = report.materialize
    original_write = warehouse._write
    monkeypatch.setattr(
        report, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    monkeypatch.setattr(
        warehouse, "_write", lambda *args: args[1].explain() or original_write(*args)
    )
    inputs = append_partitioned("feed_actions", make_feed_df(spark, view(1), view(2)))
    with unreadable(next(tmp_path.glob("feed_actions.parquet/*08-02/*.parquet"))):
        run_daily_report(inputs, warehouse, RUN_DATE)
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "Scan parquet" in line
    ]
    assert [
        sum(f"{name}#" in scan for scan in scans) for name in ("action", "file_size")
    ] == [1, 1]
    curve = warehouse.read(REPORT_SERIES, only=[RUN_DATE]).filter(
        "metric = 'retention'"
    )
    assert collect_sorted_tuples(curve, "event_date", "value") == [
        (day("09-12"), 1),
        (day("09-18"), 1),
    ]


def test_user_with_two_sources_counts_twice_in_cohort_curve_and_once_in_matrix(spark):
    feed = make_feed_df(spark, view(1, source="ads"), view(1, source="organic"))
    visits = feed.withColumn("event_date", utc_date())
    curve = retention.compute_cohort_curve(
        retention.get_cohort_members(feed), visits, day("09-18")
    )
    assert collect_sorted_tuples(curve, "source", "total_users") == [
        ("ads", 2),
        ("organic", 2),
    ]
    assert collect_sorted_tuples(
        retention.build_retention_matrix(feed), "source", "active_users"
    ) == [
        ("ads", 1),
        ("organic", 1),
    ]


def test_refresh_today_overwrites_dashboard_and_skips_incomplete_bucket(
    folder, warehouse
):
    times = {1: "09-19 09:00", 2: "09-19 09:15", 3: "09-19 09:30", 4: "09-18 23:00"}
    inputs = folder.add(feed_actions=[view(user, time) for user, time in times.items()])
    dashboards.refresh_today(inputs, warehouse, parse_time("09-18 23:59"))
    today = dashboards.refresh_today(inputs, warehouse, parse_time("09-19 09:44"))
    assert collect_sorted_tuples(today, "hm", "users_feed", "users_so_far") == [
        ("09:00", 1, 1),
        ("09:15", 1, 2),
    ]


def test_overlapping_refreshes_leave_one_row_per_date(folder, warehouse):
    inputs = folder.add(feed_actions=TWO_SUNDAYS_EVENTS)
    dashboards.refresh_history(inputs, warehouse, Period.before(RUN_DATE))
    dashboards.refresh_history(inputs, warehouse, Period.trailing(RUN_DATE, days=1))
    assert collect_sorted_tuples(
        warehouse.read(dashboards.DASHBOARD_HISTORY), "views"
    ) == [(80,), (100,)]


def test_rerun_overwrites_retention_dashboard(folder, warehouse):
    inputs = folder.add(feed_actions=TWO_SUNDAYS_EVENTS)
    for run_date, expected_offsets in {
        RUN_DATE: [(0,), (7,)],
        day("09-12"): [(0,)],
    }.items():
        dashboard_df = dashboards.refresh_retention(inputs, warehouse, run_date)
        assert collect_sorted_tuples(dashboard_df, "day_offset") == expected_offsets


def test_campaign_cohort_is_compared_with_all_other_users(folder, warehouse):
    new_user_rows = [view(1, "09-17 10:00", source="ads"), like(1, "09-18 10:00")]
    existing_user_rows = [view(2, "09-15 10:00"), view(2, "09-17 10:00", source="ads")]
    inputs = folder.add(
        feed_actions=[*new_user_rows, *existing_user_rows, view(3, "09-17 10:00")],
        campaigns=[{"campaign_id": 1, "source": "ads", "cohort_date": day("09-17")}],
    )
    dashboards.refresh_campaigns(inputs, warehouse, day("09-18"))
    dashboard_df = dashboards.refresh_campaigns(inputs, warehouse, RUN_DATE)
    assert collect_sorted_tuples(
        dashboard_df, "in_campaign", "day_offset", "eligible_users", "active_users"
    ) == [
        (False, 0, 2, 2),
        (False, 2, 1, 1),
        (True, 0, 1, 1),
        (True, 1, 1, 1),
    ]


def test_incremental_sketch_refresh_merges_earlier_sketches(folder, warehouse):
    inputs = folder.add(
        feed_actions=[view(1, "09-01 10:00"), view(2, "09-15 10:00"), view(2), view(3)]
    )
    dashboards.refresh_audience_sketches(inputs, warehouse, Period.before(day("09-18")))
    latest_df = dashboards.refresh_audience_sketches(
        inputs, warehouse, Period.trailing(RUN_DATE, days=1)
    )
    assert collect_sorted_tuples(latest_df, "dau", "wau", "mau") == [(2, 2, 3)]


def test_gap_of_exactly_thirty_minutes_starts_new_session(spark):
    feed = make_feed_df(
        spark,
        view(1, "09-17 23:40"),
        view(1, "09-18 00:39:58"),
        like(1, "09-18 01:09:58"),
    )
    sessions = behaviour.sessionize(
        feed, make_messages_df(spark, make_message(1, 2, "09-18 00:09:59"))
    )
    assert collect_sorted_tuples(sessions, "session_start", "events") == [
        (parse_time("09-17 23:40"), 3),
        (parse_time("09-18 01:09:58"), 1),
    ]


def test_one_hour_attribution_window_spans_midnight(spark):
    likes = [like(1, "09-18 00:30"), like(1, "09-18 00:30:01"), like(2, "09-18 00:00")]
    null_post_rows = [view(1, post_id=None), like(1, post_id=None)]
    attributed_df = behaviour.attribute_likes_to_views(
        make_feed_df(spark, view(1, "09-17 23:30"), *likes, *null_post_rows)
    )
    assert collect_sorted_tuples(attributed_df) == [(day("09-18"), 4, 1, 3600.0)]


@pytest.mark.parametrize(
    "crowd", [0, 400, 5_000], ids=["dominant", "mixed", "among many"]
)
def test_attribution_handles_nulls_ties_and_duplicates_regardless_of_skew(spark, crowd):
    tied_rows = [
        like(1),
        view(1),
        like(1),
        view(1),
        like(1, "09-18 12:00:10"),
        view(1, "09-18 11:59"),
    ]
    overnight_rows = [
        view(2, "09-18 23:59:50"),
        like(2, "09-18 23:59:55"),
        like(2, "09-19 00:00:20"),
    ]
    null_user_rows = [view(None), like(None, "09-18 12:00:05")]
    null_post_rows = [view(3, post_id=None), like(3, post_id=None)]
    ignored_rows = [
        view(4, action=None),
        view(4, action="View"),
        like(4),
        like(5) | {"time": None},
    ]
    other_rows = [view(100 + user) for user in range(crowd)]
    feed = make_feed_df(
        spark,
        *tied_rows,
        *overnight_rows,
        *null_user_rows,
        *null_post_rows,
        *ignored_rows,
        *other_rows,
    )
    assert collect_sorted_tuples(behaviour.attribute_likes_to_views(feed)) == [
        (day("09-18"), 7, 5, 4.0),
        (day("09-19"), 1, 1, 30.0),
    ]

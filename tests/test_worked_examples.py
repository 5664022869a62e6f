"""Check the built-in queries on small inputs against hand-computed expected results."""

import math
from datetime import timedelta
from decimal import Decimal

import pytest
from pytest import approx

from feedgauge.plans.catalog import PLANS
from tests.building import (
    parse_time,
    day,
    make_engagement_rows,
    like,
    make_message,
    view,
)
from tests.comparing import collect_sorted_tuples

EXPERIMENT = {
    "experiment_id": 1,
    "control_group": 1,
    "treatment_group": 2,
    "start_date": day("09-03"),
    "end_date": day("09-09"),
}
# Control CTRs of 0 and 1/2 vs. treatment CTRs of 1/2 and 1 give t = -sqrt(2) with df = 2.
EXPERIMENT_COUNTS = {(1, 1): (0, 2), (2, 1): (1, 2), (3, 2): (2, 4), (4, 2): (4, 4)}
PRE_EXPERIMENT_COUNTS = {(1, 1): (0, 2), (2, 1): (1, 2), (3, 2): (0, 2), (4, 2): (2, 2)}
EXPECTED_T_STAT_AND_P_VALUE = (approx(-math.sqrt(2)), approx(1 - math.sqrt(0.5)))


@pytest.fixture
def run(spark, folder):
    def run_plan(name, feed=(), messages=(), where="true", **tables):
        inputs = folder.add(feed_actions=feed, message_actions=messages, **tables)
        return collect_sorted_tuples(PLANS[name](spark, inputs.location).filter(where))

    return run_plan


def units(counts, event_time="09-05 12:00"):
    rows_per_unit = (
        make_engagement_rows(user_id, *unit_counts, event_time, exp_group=arm)
        for (user_id, arm), unit_counts in counts.items()
    )
    return sum(rows_per_unit, [])


def bucket_start(index):
    return parse_time("09-18 09:00") + index * timedelta(minutes=15)


def make_spike_events():
    baseline_events = [view(1, bucket_start(index)) for index in range(7)]
    return baseline_events + [view(2, bucket_start(6), os="Android", source=None)] * 2


def test_user_day_activity(run):
    feed = [view(1), view(1), like(1), view(2, os=None), view(4, action="View")]
    messages = [make_message(2, 3, os=None), make_message(2, None, os="Android")]
    messages += [make_message(3, 2), make_message(3, 3), make_message(1, 2)]
    assert [(row[1], *row[4:]) for row in run("user_day_activity", feed, messages)] == [
        (1, "iOS", 2, 1, None, None, None, None),
        (2, None, 1, 0, 2, 1, 2, 1),
        (2, "Android", None, None, 2, 0, 2, 0),
        (3, "iOS", None, None, 2, 2, 2, 2),
        (4, "iOS", 0, 0, None, None, None, None),
    ]


def test_log_quality_report(run):
    feed = [view(1), view(1, arrived="09-19 13:00"), view(1, arrived="09-19 13:00:01")]
    feed.append(view(2, arrived="09-18 11:00", age=None, action="like "))
    assert run("log_quality_report", feed, [make_message(1, None)]) == [
        ("feed", day("09-18"), 4, 2, 1, 1, 1, 1),
        ("messages", day("09-18"), 1, 0, 0, 0, 0, 1),
    ]


def test_audience_cube(run):
    rows = run("audience_cube", [view(1), like(1, os=None), view(2, os=None)])
    assert len(rows) == 8 + 2 * 8
    assert [row for row in rows if row[1] in ("all", "os,age")] == [
        (day("09-12"), "all", None, None, None, None, 2, 2, 1, 0.5),
        (day("09-12"), "os,age", None, None, 30, None, 2, 1, 1, 1.0),
        (day("09-12"), "os,age", "iOS", None, 30, None, 1, 1, 0, 0.0),
    ]


def test_audience_overlap(run):
    messages = [
        make_message(1, 2, "09-18"),
        make_message(3, 2, "09-12"),
        make_message(2, 1, "09-19"),
    ]
    assert run("audience_overlap", [view(1, "09-12"), view(2, "09-12")], messages) == [
        ("day", day("09-12"), 2, 1, 0),
        ("day", day("09-18"), 0, 1, 0),
        ("day", day("09-19"), 0, 1, 0),
        ("week", day("09-12"), 1, 1, 1),
        ("week", day("09-19"), 0, 1, 0),
    ]


def test_rolling_active_users(run):
    visits = [
        (5, "08-19"),
        (1, "08-20"),
        (2, "09-11"),
        (4, "09-18"),
        (4, "09-18"),
        (6, "09-19"),
    ]
    feed = [view(*visit) for visit in visits]
    assert run("rolling_active_users", feed, [make_message(3, 9, "09-12")]) == [
        (day("08-19"), 1, 1, 1, 1.0),
        (day("08-20"), 1, 2, 2, 0.5),
        (day("09-11"), 1, 1, 3, 1 / 3),
        (day("09-12"), 1, 2, 4, 0.25),
        (day("09-18"), 1, 2, 4, 0.25),
    ]


def test_weekly_user_flow(run):
    feed = [view(1, "08-22"), view(1, "08-29"), view(2, "08-28"), view(2, "09-12")]
    assert run("weekly_user_flow", feed) == [
        (day("08-22"), 2, 0, 0, 0),
        (day("08-29"), 0, 1, 0, 1),
        (day("09-05"), 0, 0, 0, 1),
        (day("09-12"), 0, 0, 1, 0),
    ]


def test_week_over_week_slices(run):
    feed = [
        *make_engagement_rows(1, 0, 2, "09-11"),
        *make_engagement_rows(1, 1, 3, "09-18"),
        like(2, os="Android"),
    ]
    rows = run(
        "week_over_week_slices", feed, where="dimension = 'os' AND day(event_date) = 18"
    )
    assert [row[2:] for row in rows] == [
        ("Android", "ctr", None, None, None),
        ("Android", "dau", 1, None, None),
        ("Android", "likes", 1, None, None),
        ("Android", "views", 0, None, None),
        ("iOS", "ctr", 1 / 3, 0, None),
        ("iOS", "dau", 1, 1, 0),
        ("iOS", "likes", 1, 0, None),
        ("iOS", "views", 3, 2, 50),
    ]


def test_campaign_efficiency(run):
    ad_visits = [
        (1, "09-10"),
        (2, "09-10 12:00"),
        (3, "09-03"),
        (3, "09-10"),
        (4, "09-02"),
    ]
    feed = [view(*visit, source="ads") for visit in ad_visits]
    feed += [view(1, "09-17"), view(2, "09-10 08:00"), view(2, "09-18")]
    campaigns = [
        {
            "campaign_id": 1,
            "source": "ads",
            "cohort_date": day("09-10"),
            "spend": Decimal(30),
        },
        {
            "campaign_id": 2,
            "source": "organic",
            "cohort_date": day("09-01"),
            "spend": Decimal(5),
        },
    ]
    assert run("campaign_efficiency", feed, campaigns=campaigns) == [
        (1, 2, 1 / 7, 1, 15, 30),
        (2, 0, 0, 0, None, None),
    ]


def test_retention_by_messenger_use(run):
    feed = [view(1, "09-15"), view(1, "09-16"), view(2, "09-17"), view(3, "09-18")]
    messages = [
        make_message(1, None, "09-15"),
        make_message(9, 2, "09-17"),
        make_message(2, 1, "09-18"),
    ]
    assert run("retention_by_messenger_use", feed, messages) == [
        ("received", 1, 1, 0, 0),
        ("sent", 1, 1, 1, 1),
        ("sent", 3, 1, 0, 0),
    ]


def test_newcomer_funnel(run):
    feed = [view(user_id, "09-05 12:00") for user_id in (1, 2, 3)] + [
        view(1, "09-05 12:00", source=None)
    ]
    feed += [like(1, "09-05 12:00"), like(2, "09-05 11:00"), like(2, "09-05 12:01")]
    feed += [like(3, "09-12 12:00"), like(4, "09-05 12:00")]
    messages = [
        make_message(9, 1, "09-05 12:04"),
        make_message(1, 2, "09-05 12:05"),
        make_message(2, 2, "09-06"),
    ]
    assert run("newcomer_funnel", feed, messages) == [
        (day("09-05"), "organic", 1, 3, None, 0),
        (day("09-05"), "organic", 2, 2, 2 / 3, 30),
        (day("09-05"), "organic", 3, 1, 0.5, 300),
        (day("09-05"), "organic", 4, 0, 0, None),
    ]


def test_top_posts_daily(run):
    feed = [
        view(1, post_id=post_id)
        for post_id in [*range(1, 13), 12, 12, None, None, None, None]
    ]
    feed += [like(2, post_id=12), like(2, post_id=0)]
    assert [row[1:] for row in run("top_posts_daily", feed)] == [
        (1, 12, 3, 1, 1, 1 / 3),
        *[(post_id + 1, post_id, 1, 0, 1, 0) for post_id in range(1, 10)],
    ]


def test_message_reciprocity(run):
    messages = [
        make_message(1, 2),
        make_message(2, 1, "09-18 12:00:30"),
        make_message(2, 1, "09-18 13:00"),
    ]
    messages += [
        make_message(3, 4),
        make_message(4, 3),
        make_message(5, 6),
        make_message(5, 5),
        make_message(5, None),
    ]
    assert run(
        "message_reciprocity", messages=[*messages, make_message(6, 5, "09-19")]
    ) == [
        (day("09-18"), 3, 2, 6, 15),
        (day("09-19"), 1, 0, 1, None),
    ]


def test_metric_series_15min(run):
    feed = [view(1, "09-18 09:15"), like(2, "09-18 09:29:59"), view(1, "09-19 16:30")]
    assert run("metric_series_15min", feed, [make_message(1, None, "09-18 09:30")]) == [
        (parse_time("09-18 09:15"), day("09-18"), "09:15", 2, 1, 1, 1, None, None),
        (
            parse_time("09-18 09:30"),
            day("09-18"),
            "09:30",
            None,
            None,
            None,
            None,
            1,
            0,
        ),
    ]


def test_alert_threshold_sweep(run):
    # Against a baseline of 1, 3, 1 and 3 views, 6 is 3.46 standard deviations above the mean.
    feed = [
        view(1, bucket_start(index))
        for index, views in enumerate([1, 3, 1, 3, 6])
        for _ in range(views)
    ]
    rows = run("alert_threshold_sweep", feed, where="metric = 'views'")
    assert [row[1:] for row in rows] == [
        (sigmas, window, window == 4, window == 4 and sigmas <= 3, 0)
        for sigmas in (2, 3, 4, 5)
        for window in (4, 6, 12, 24)
    ]


def test_alert_drilldown(run):
    assert run("alert_drilldown", make_spike_events()) == [
        (bucket_start(6), "age", "30", 3, 1),
        (bucket_start(6), "gender", "1", 3, 1),
        (bucket_start(6), "os", "Android", 2, 0),
        (bucket_start(6), "source", None, 2, 0),
    ]


def test_segment_alerts(run):
    assert run("segment_alerts", make_spike_events()) == [
        (*segment, metric, bucket_start(6), value, 1, 1)
        for segment in (("age", "30"), ("gender", "1"))
        for metric, value in (("users_feed", 2), ("views", 3))
    ]


def test_alert_messages_cover_only_latest_bucket(run):
    assert [row[:2] for row in run("alert_messages", make_spike_events())] == [
        ("users_feed", bucket_start(6)),
        ("views", bucket_start(6)),
    ]
    assert run("alert_messages", [view(1, bucket_start(7))]) == []


def test_yesterdays_profiles_full_outer_join_is_null_safe(run):
    rows = run(
        "yesterdays_profiles", [view(1, age=None)], [make_message(1, 1, age=None)]
    )
    assert rows == [(day("09-18"), 1, None, 1, "iOS", 1, 0, 1, 1, 1, 1)]


def test_arm_summary(run):
    counts = {
        (1, 1): (1, 2),
        (2, 1): (0, 8),
        (3, 1): (1, 0),
        (4, None): (0, 1),
        (1, 2): (1, 0),
    }
    assert run("arm_summary", units(counts)) == [
        ("test", 1, 4, 3, 2, 10, 0.2, 0.25),
        ("test", 2, 4, 1, 1, 0, None, None),
    ]


def test_top_units_preview(run):
    feed = units(
        {(user_id, 1): (0, 5 if user_id == 6 else 1) for user_id in range(1, 7)}
    )
    assert run("top_units_preview", feed) == [
        (1, 1, 6, 0, 5, 0.5),
        *[(1, user_id + 1, user_id, 0, 1, 0.1) for user_id in range(1, 5)],
    ]


def test_experiment_scorecard(run):
    rows = run(
        "experiment_scorecard", units(EXPERIMENT_COUNTS), experiments=[EXPERIMENT]
    )
    assert rows[0] == (1, "ctr", 2, 2, 0.5, *EXPECTED_T_STAT_AND_P_VALUE)
    assert [row[:6] for row in rows[1:]] == [
        (1, "likes", 2, 2, 2.5, approx(-2.5 / math.sqrt(1.25))),
        (1, "linearized_likes", 2, 2, 2, approx(-2 / math.sqrt(1.25))),
        (1, "views", 2, 2, 2, None),
    ]


def test_experiment_rank_tests(run):
    def expected_p_value(u_deviation, variance):
        return approx(math.erfc((u_deviation - 0.5) / math.sqrt(2 * variance)))

    assert run(
        "experiment_rank_tests", units(EXPERIMENT_COUNTS), experiments=[EXPERIMENT]
    ) == [
        (1, "ctr", 2, 2, 0.5, expected_p_value(1.5, 3 / 2)),
        (1, "likes", 2, 2, 0, expected_p_value(2, 5 / 3)),
        (1, "views", 2, 2, 0, expected_p_value(2, 4 / 3)),
    ]


def test_experiment_daily_trend(run):
    feed = [
        *units(EXPERIMENT_COUNTS),
        like(1, "09-07"),
        like(8, "09-07"),
        like(2, "09-10"),
    ]
    assert run("experiment_daily_trend", feed, experiments=[EXPERIMENT]) == [
        (1, day("09-05"), 2, 2, 0.5, *EXPECTED_T_STAT_AND_P_VALUE),
        (1, day("09-07"), 2, 2, 0.25, approx(-1), approx(0.5)),
    ]


def test_experiment_sensitivity(run):
    min_detectable_effect = (1.959964 + 0.841621) * math.sqrt(0.125)
    rows = run(
        "experiment_sensitivity", units(EXPERIMENT_COUNTS), experiments=[EXPERIMENT]
    )
    assert rows[0] == (
        1,
        "ctr",
        0.25,
        0.5,
        approx(min_detectable_effect),
        approx(400 * min_detectable_effect),
    )


def test_experiment_segment_effects(run):
    control_only_view = view(
        9, "09-05", os="Android", age=None, gender=None, source=None
    )
    expected_stats = (
        2,
        2,
        0.5,
        *EXPECTED_T_STAT_AND_P_VALUE,
        EXPECTED_T_STAT_AND_P_VALUE[1],
    )
    assert run(
        "experiment_segment_effects", [*units(EXPERIMENT_COUNTS), control_only_view]
    ) == [
        ("age", "30", *expected_stats),
        ("gender", "1", *expected_stats),
        ("os", "Android", 1, 0, None, None, None, None),
        ("os", "iOS", *expected_stats),
        ("source", "organic", *expected_stats),
    ]


def test_messenger_guardrail_test(run):
    messages = [
        make_message(user_id, 9, "09-09 23:59") for user_id in (1, 1, 3, 3, 4, 4, 4, 4)
    ]
    messages += [make_message(1, None, "09-05"), make_message(2, 9, "09-10")]
    rows = run(
        "messenger_guardrail_test",
        units(EXPERIMENT_COUNTS),
        messages,
        experiments=[EXPERIMENT],
    )
    assert rows == [(1, 2, 2, 1, 3, *EXPECTED_T_STAT_AND_P_VALUE)]


def test_pre_period_adjusted_test(run):
    rows = run(
        "pre_period_adjusted_test",
        units(EXPERIMENT_COUNTS) + units(PRE_EXPERIMENT_COUNTS, "08-30"),
    )
    assert [row[:6] for row in rows] == [
        (0, 3, 0, 0, 0, None),
        (1, 2, 2, 2, approx(8 / 11), approx(1 / 2 - 2 / 11)),
    ]


def test_ctr_shift_matrix(run):
    pre_period_events = units(
        {(1, 0): (3, 10), (2, 0): (3, 10), (3, 1): (5, 2), (4, 1): (1, 0)}, "08-30"
    )
    test_period_events = units(
        {(1, 0): (7, 10), (2, 0): (0, 1), (3, 1): (1, 1), (4, 1): (1, 1)}
    )
    assert run("ctr_shift_matrix", pre_period_events + test_period_events) == [
        (0, 3, 0, 1, 0.5),
        (0, 3, 7, 1, 0.5),
        (1, 9, 9, 1, 1),
    ]


def test_sample_ratio_check(run):
    # Observed 2, 2, 2, 0, 0 vs. 1.2 expected per arm: chi-squared = 4 with df = 4, so p = 3 / e^2.
    feed = [
        view(user_id, exp_group=arm)
        for user_id in (1, 2)
        for arm in (0, 1, 2, 2, 5, None)
    ]
    assert run("sample_ratio_check", feed, where="dimension = 'all'") == [
        (day("09-12"), "all", "all", 6, approx(4), approx(3 * math.exp(-2)))
    ]

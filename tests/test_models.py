"""Test fitted models against brute-force fits, synthetic ground truth and holdout data."""

import itertools
import math
import random
from datetime import timedelta
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, lit, rand

from feedgauge import Inputs
from feedgauge.operators.models import (
    ctr_priors,
    forecast,
    responders,
    returns,
    segments,
    uplift,
)
from feedgauge.plans import models
from feedgauge.plans.settings import (
    MAIN_PAIR,
    PRE_PERIOD,
    PREDICTION_CUTOFF,
    TEST_PERIOD,
    UPLIFT_TRAINING_PERIOD,
)
from feedgauge.session import create_parameter_df
from tests.building import (
    parse_time,
    make_engagement_rows,
    make_feed_df,
    make_messages_df,
    make_units_df,
    view,
)
from tests.comparing import collect_pandas, collect_records, collect_sorted_tuples


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def arms():
    """Return synthetic (likes, views) pairs for each arm.

    The arms cover two well-separated components, a rare component, a crawler and edge cases.
    """
    rng = np.random.default_rng(0)
    views = rng.geometric(0.04, 1_500)

    def sample_counts(rates):
        return list(zip(rng.binomial(views, rates), views))

    return {
        0: sample_counts(rng.choice([0.1, 0.35], len(views), p=[0.6, 0.4])),
        1: sample_counts(rng.choice([0.01, 0.7], len(views), p=[0.98, 0.02])),
        2: [*sample_counts(rng.beta(4, 16, len(views))), (50, 20_000), (9, 2), (3, 0)],
        3: [(0, 4), (0, 9)],
        4: [(5, 1)],
    }


def cap_likes_at_views(counts):
    likes, views = np.array([pair for pair in counts if pair[1] > 0]).T
    return np.minimum(likes, views), views


def mixture_log_likelihood_terms(likes, views, low_rate, high_rate, high_weight):
    return [
        np.log(weight) + likes * np.log(rate) + (views - likes) * np.log1p(-rate)
        for rate, weight in ((low_rate, 1 - high_weight), (high_rate, high_weight))
    ]


def best_mixture_log_likelihood(likes, views):
    scores = []
    for parameters in np.random.default_rng(1).random((10, 3)):
        for _ in range(200):
            terms = mixture_log_likelihood_terms(
                likes, views, *np.clip(parameters, 1e-12, 1 - 1e-12)
            )
            memberships = np.exp(terms - np.logaddexp(*terms)) + 1e-300
            parameters = [
                *(memberships @ likes / (memberships @ views)),
                memberships[1].mean(),
            ]
        scores.append(np.logaddexp(*terms).mean())
    return max(scores)


def test_mixture_likelihood_matches_multi_start_em(spark, arms):
    fits = collect_sorted_tuples(
        ctr_priors.fit_binomial_mixture(make_units_df(spark, arms), list(arms))
    )
    for arm, num_users, low_rate, high_rate, high_weight, score in fits:
        likes, views = cap_likes_at_views(arms[arm])
        assert num_users == len(likes) and 0 <= low_rate <= high_rate <= 1
        terms = mixture_log_likelihood_terms(
            likes, views, low_rate, high_rate, high_weight
        )
        assert score == pytest.approx(np.logaddexp(*terms).mean(), abs=1e-8)
        assert score > best_mixture_log_likelihood(likes, views) - 0.001
    assert fits[0][2:5] == pytest.approx((0.1, 0.35, 0.4), abs=0.03)


def test_smoothing_weight_maximizes_likelihood(spark, arms):
    log_gamma = np.vectorize(math.lgamma)
    fits = collect_sorted_tuples(
        ctr_priors.fit_smoothing_prior(make_units_df(spark, arms))
    )
    for arm, _, prior, alpha in fits[:3]:
        likes, views = cap_likes_at_views(arms[arm])
        assert prior == likes.sum() / views.sum()
        weights = np.array([alpha, *np.geomspace(0.1, 10_000, 120)])[:, None]
        shapes = [
            (weights * prior, likes),
            (weights * (1 - prior), views - likes),
            (weights, views),
        ]
        success_term, failure_term, total_term = (
            log_gamma(shape + counts) - log_gamma(shape) for shape, counts in shapes
        )
        scores = (success_term + failure_term - total_term).mean(axis=1)
        assert scores[0] > scores.max() - 1e-4
    assert [fit[2:] for fit in fits[3:]] == [(0, None), (1, None)]


def holdout_errors(feed_df):
    """Return the view-weighted holdout MSE of the uplift model and of a baseline.

    The baseline predicts the training CTR for each arm and OS.
    """
    profile_cols = list(uplift.PROFILE_COLUMNS)
    predictions = collect_pandas(
        uplift.predict_profile_uplift(
            feed_df, MAIN_PAIR, TEST_PERIOD, UPLIFT_TRAINING_PERIOD
        )
    )
    feed = collect_pandas(feed_df).query(
        "exp_group in (1, 2) and '2022-09-03' <= time < '2022-09-10'"
    )
    feed = feed.assign(liked=feed.action == "like", viewed=feed.action == "view")

    def compute_ctr(events, keys):
        sums = (
            events.groupby(keys, dropna=False)[["liked", "viewed"]]
            .sum()
            .query("viewed > 0")
        )
        return sums.assign(rate=sums.liked / sums.viewed).reset_index()

    ctr_by_os = compute_ctr(feed[feed.time < "2022-09-08"], ["exp_group", "os"]).rename(
        columns={"rate": "by_os"}
    )
    scored = (
        compute_ctr(feed[feed.time >= "2022-09-08"], ["exp_group", *profile_cols])
        .merge(predictions, on=profile_cols)
        .merge(ctr_by_os[["exp_group", "os", "by_os"]])
    )
    predicted = scored.ctr_control.where(scored.exp_group == 1, scored.ctr_treatment)
    return [
        np.average((estimate - scored.rate) ** 2, weights=scored.viewed)
        for estimate in (predicted, scored.by_os)
    ]


def test_uplift_beats_os_baseline_on_holdout(spark, large_dir):
    model_error, baseline_error = holdout_errors(Inputs(spark, large_dir).feed)
    assert model_error < baseline_error


def test_uplift_is_no_worse_than_baseline_when_ctr_depends_only_on_os(spark):
    rng, rows = random.Random(0), []
    rates = {"a": 0.2, "b": 0.2, "c": 0.2, "d": 0.05, "e": 0.5}
    for os in rng.choices(list(rates), [25, 22, 21, 16, 16], k=60_000):
        attrs = {
            "age": rng.randrange(15, 60),
            "gender": rng.randrange(2),
            "source": rng.choice("xy"),
        }
        row = view(
            1,
            f"09-0{rng.randint(3, 9)}",
            os=os,
            exp_group=rng.choice(MAIN_PAIR),
            **attrs,
        )
        rows += [row, row | {"action": "like"}] if rng.random() < rates[os] else [row]
    model_error, baseline_error = holdout_errors(make_feed_df(spark, *rows))
    assert model_error <= baseline_error


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_return_prediction_beats_active_days_baseline(spark, data_root, scale):
    users = (
        collect_pandas(models.return_prediction(spark, str(data_root / scale)))
        .set_index("user_id")
        .sort_index()
    )
    feed = collect_pandas(
        Inputs(spark, str(data_root / scale)).feed.select("user_id", "time")
    )
    feature_events = feed.query("'2022-08-29' <= time < '2022-09-12'")
    label_events = feed.query("'2022-09-12' <= time < '2022-09-19'")
    active_days = feature_events.time.dt.date.groupby(feature_events.user_id).nunique()
    assert users.active_days.to_dict() == active_days.to_dict()
    assert (users.returned == users.index.isin(label_events.user_id)).all()

    baseline_auc = area_under_curve(users.active_days, users.returned)
    assert area_under_curve(users.probability, users.returned) > baseline_auc
    assert users.probability.mean() == pytest.approx(users.returned.mean(), abs=0.05)


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    logs = Inputs(spark, large_dir).logs()
    this_week, last_week = (
        collect_pandas(forecast.forecast_week(*logs, start).orderBy("metric", "ts"))
        for start in (PREDICTION_CUTOFF, PREDICTION_CUTOFF - timedelta(days=7))
    )
    predictions = pd.DataFrame(
        {"model": this_week.expected, "repeat": last_week.actual}
    )
    errors = (
        predictions.sub(this_week.actual, axis=0).abs().groupby(this_week.metric).mean()
    )
    assert (errors.model < errors["repeat"]).all()


def test_forecast_follows_trend_and_ignores_spike(spark):
    days = [parse_time("08-15 09:00") + timedelta(days=index) for index in range(28)]
    trend_rows = [
        view(1, time)
        for index, time in enumerate(days)
        for _ in range(100 + 10 * (index // 7))
    ]
    feed = make_feed_df(spark, *trend_rows, *[view(1, "09-06 03:00")] * 20)
    week = collect_pandas(
        forecast.forecast_week(feed, make_messages_df(spark), PREDICTION_CUTOFF)
    )
    at_nine = (week.metric == "views") & (week.ts.dt.strftime("%H:%M") == "09:00")
    np.testing.assert_allclose(week.expected[at_nine], 140, rtol=0.03)
    assert (week.expected[~at_nine] == 0).all()


def test_forecast_uses_months_old_history(spark):
    feed = make_feed_df(
        spark, *[view(1, f"06-{day:02} 09:00") for day in range(6, 13)] * 10
    )
    week = collect_pandas(
        forecast.forecast_week(feed, make_messages_df(spark), PREDICTION_CUTOFF)
    )
    assert week.query("expected > 0").expected.tolist() == pytest.approx([10] * 7)


def test_return_prediction_uses_old_activity_to_separate_loyal_and_new_users(spark):
    loyal_rows = [
        view(user, day) for user in range(40) for day in ("03-01", "09-01", "09-06")
    ]
    churned_rows = [view(user, "09-01") for user in range(40, 80)]
    scoring_rows = [view(100, "03-01"), view(100, "09-08"), view(101, "09-08")]
    feed = make_feed_df(spark, *loyal_rows, *churned_rows, *scoring_rows)
    users = returns.predict_return_probability(
        feed, make_messages_df(spark), PREDICTION_CUTOFF
    )
    probabilities = dict(collect_sorted_tuples(users, "user_id", "probability"))
    assert probabilities[100] > 0.7 > 0.3 > probabilities[101]


def test_predictions_do_not_leak_future_data(spark, awkward_dir):
    feed, messages = Inputs(spark, awkward_dir).logs()

    def perturb_future_rows(df, since):
        future_df = df.where(col("time") >= since)
        return df.unionByName(future_df).unionByName(future_df.replace("view", "like"))

    def collect_predictions(transform):
        cutoff = lit("2022-09-12T00:00:00Z").cast("timestamp")
        logs = transform(feed, cutoff), transform(messages, cutoff)
        profiles = uplift.predict_profile_uplift(
            transform(feed, UPLIFT_TRAINING_PERIOD.end),
            MAIN_PAIR,
            TEST_PERIOD,
            UPLIFT_TRAINING_PERIOD,
        )
        return (
            collect_sorted_tuples(
                profiles, *uplift.PROFILE_COLUMNS, "ctr_control", "ctr_treatment"
            ),
            collect_sorted_tuples(
                returns.predict_return_probability(*logs, PREDICTION_CUTOFF),
                "user_id",
                "probability",
            ),
            collect_sorted_tuples(
                forecast.forecast_week(*logs, PREDICTION_CUTOFF),
                "metric",
                "ts",
                "expected",
            ),
        )

    profiles, users, forecasts = baseline = collect_predictions(lambda df, since: df)
    assert collect_predictions(perturb_future_rows) == baseline
    assert all(0 <= row[-1] <= 1 for row in profiles + users)
    assert all(row[-1] >= 0 for row in forecasts)


def test_responder_rules_recover_known_split(spark):
    rows = []
    profiles = itertools.product(MAIN_PAIR, range(20, 40), ["iOS", "Android"], range(2))
    for user, (arm, age, os, _) in enumerate(profiles):
        ctr_increases = (
            (age <= 29 and os == "iOS") if arm == MAIN_PAIR.treatment else user % 2
        )
        attrs = {"exp_group": arm, "age": age, "os": os}
        rows += make_engagement_rows(user, 2, 5, "08-30 12:00", **attrs)
        rows += make_engagement_rows(
            user, 3 if ctr_increases else 1, 5, "09-05 12:00", **attrs
        )
    rules = responders.find_responder_rules(
        make_feed_df(spark, *rows),
        make_messages_df(spark),
        PRE_PERIOD,
        TEST_PERIOD,
        MAIN_PAIR,
    )

    (positive_rule,) = [
        rule for rule in collect_records(rules) if rule["response"] == "likes more"
    ]
    assert set(positive_rule["rule"].split(" and ")) in (
        {"age <= 29", "os is 'iOS'"},
        {"age <= 29", "os is not 'Android'"},
    )
    assert (
        positive_rule["users"],
        positive_rule["share_up"],
        positive_rule["control_share_up"],
    ) == (20, 1.0, 0.5)
    assert collect_pandas(rules).users.sum() == 80


def test_responder_rules_can_split_on_fourth_most_common_source(spark):
    rows = []
    for user, source in enumerate("a" * 30 + "b" * 25 + "c" * 20 + "d" * 15 + "e" * 10):
        attrs = {"exp_group": MAIN_PAIR.treatment, "source": source}
        rows += make_engagement_rows(user, 2, 5, "08-30 12:00", **attrs)
        rows += make_engagement_rows(
            user, 3 if source == "d" else 1, 5, "09-05 12:00", **attrs
        )
    rules = responders.find_responder_rules(
        make_feed_df(spark, *rows),
        make_messages_df(spark),
        PRE_PERIOD,
        TEST_PERIOD,
        MAIN_PAIR,
    )
    assert collect_sorted_tuples(rules, "rule", "response", "users") == [
        ("source is 'd'", "likes more", 15),
        ("source is not 'd'", "likes less", 85),
    ]


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def best_kmeans_inertia(points, n_init=100):
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    best_inertia = np.inf
    for _ in range(n_init):
        centroids = rng.permutation(unique_points)[:5]
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(-1).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, within_cluster_sum_of_squares(points, labels))
    return best_inertia


def assert_well_clustered(users):
    log_usage = np.log1p(users[list(segments.USAGE_COLUMNS)].to_numpy(float))
    points = (log_usage - log_usage.mean(0)) / np.where(
        np.ptp(log_usage, axis=0) > 0, log_usage.std(0), 1
    )
    assert set(users.segment) == set(range(min(5, len(np.unique(points, axis=0)))))
    assert (users.groupby(list(segments.USAGE_COLUMNS)).segment.nunique() == 1).all()
    assert (
        within_cluster_sum_of_squares(points, users.segment.to_numpy())
        <= 1.1 * best_kmeans_inertia(points) + 1e-9
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segments_have_low_inertia_and_are_deterministic(spark, request, data):
    first, second = (
        collect_pandas(
            models.user_segments(spark, request.getfixturevalue(data)).orderBy(
                "user_id"
            )
        )
        for _ in range(2)
    )
    assert_well_clustered(first)
    assert first.equals(second)


def test_segments_are_independent_of_parallelism_and_row_order(spark, sample_dir):
    users = segments.aggregate_usage_by_user(*Inputs(spark, sample_dir).logs())
    labels = []
    for cores in (2, 4, 8):
        shuffled_df = users.repartition(cores).sortWithinPartitions(rand(cores))
        with mock.patch.object(SparkContext, "defaultParallelism", cores):
            labels.append(
                collect_sorted_tuples(
                    segments.segment_users(shuffled_df, seed=1), "user_id", "segment"
                )
            )
    assert labels[0] == labels[1] == labels[2]


def test_segmentation_raises_when_not_converged(spark, sample_dir):
    users = segments.aggregate_usage_by_user(*Inputs(spark, sample_dir).logs())
    with pytest.raises(RuntimeError, match="not converged"):
        segments.segment_users(users, seed=1, max_passes=1)


@pytest.mark.parametrize("kinds", [1, 3, 5, 7])
def test_segmentation_handles_skewed_low_cardinality_usage(spark, kinds):
    views = [1] * 500 + [3**kind for kind in range(kinds)]
    rows = [(user, 1, count, 0, 0) for user, count in enumerate(views)]
    users = create_parameter_df(
        spark,
        rows,
        "user_id BIGINT, active_days INT, views BIGINT, likes BIGINT, messages BIGINT",
    )
    assert_well_clustered(collect_pandas(segments.segment_users(users, seed=1)))

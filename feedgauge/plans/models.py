"""Queries that model click-through rate (CTR), user behaviour and traffic."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators.experiments.units import build_unit_table
from feedgauge.operators.models import (
    ctr_priors,
    forecast,
    responders,
    returns,
    segments,
    uplift,
)
from feedgauge.plans.settings import (
    MAIN_PAIR,
    PAIRED_ARMS,
    PRE_PERIOD,
    PREDICTION_CUTOFF,
    SEED,
    TEST_PERIOD,
    UPLIFT_TRAINING_PERIOD,
)
from feedgauge.sources.inputs import Inputs


def ctr_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component binomial mixture of high-CTR and low-CTR users per arm."""
    feed_df = Inputs(spark, data_dir).feed
    return ctr_priors.fit_binomial_mixture(
        build_unit_table(feed_df, TEST_PERIOD), PAIRED_ARMS
    )


def smoothing_prior_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the strength of the CTR smoothing prior for each arm."""
    feed_df = Inputs(spark, data_dir).feed
    return ctr_priors.fit_smoothing_prior(
        build_unit_table(feed_df, TEST_PERIOD, PAIRED_ARMS)
    )


def treatment_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CTR uplift for each user profile."""
    feed_df = Inputs(spark, data_dir).feed
    return uplift.predict_profile_uplift(
        feed_df, MAIN_PAIR, TEST_PERIOD, UPLIFT_TRAINING_PERIOD
    )


def responder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that separate treated users whose CTR rose from those whose CTR fell."""
    logs = Inputs(spark, data_dir).logs()
    return responders.find_responder_rules(*logs, PRE_PERIOD, TEST_PERIOD, MAIN_PAIR)


def return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active feed user's probability of returning within a week."""
    return returns.predict_return_probability(
        *Inputs(spark, data_dir).logs(), PREDICTION_CUTOFF
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's usage metrics and behavioural segment."""
    return segments.segment_users(
        segments.aggregate_usage_by_user(*Inputs(spark, data_dir).logs()), SEED
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week traffic forecast in 15-minute buckets alongside the actuals."""
    return forecast.forecast_week(*Inputs(spark, data_dir).logs(), PREDICTION_CUTOFF)

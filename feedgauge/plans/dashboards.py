"""Dashboard datasets and the related campaign and user behaviour analyses."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs import dashboards
from feedgauge.operators.reporting import behaviour, campaigns, funnel, retention
from feedgauge.plans.settings import HISTORICAL_PERIOD, RUN_DATE, RUN_TIME
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Warehouse


def dashboard_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's feed metrics for each completed 15-minute interval."""
    return dashboards.refresh_today(
        Inputs(spark, data_dir), Warehouse.scratch(spark), RUN_TIME
    )


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical daily audience and engagement metrics for the feed and messenger."""
    return dashboards.refresh_history(
        Inputs(spark, data_dir), Warehouse.scratch(spark), HISTORICAL_PERIOD
    )


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by cohort date, source and day offset."""
    return dashboards.refresh_retention(
        Inputs(spark, data_dir), Warehouse.scratch(spark), RUN_DATE
    )


def campaign_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's new users with all other users."""
    return dashboards.refresh_campaigns(
        Inputs(spark, data_dir), Warehouse.scratch(spark), RUN_DATE
    )


def campaign_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's new user count, baseline and acquisition cost."""
    inputs = Inputs(spark, data_dir)
    return campaigns.campaign_efficiency(inputs.feed, inputs.campaigns, RUN_DATE)


def retention_by_messenger_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed retention by whether new users sent or received messages on their first day."""
    return retention.compute_retention_by_first_day_use(
        *Inputs(spark, data_dir).logs(), RUN_DATE
    )


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's app events."""
    return behaviour.sessionize(*Inputs(spark, data_dir).logs())


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed posts for each day."""
    return behaviour.get_top_posts(Inputs(spark, data_dir).feed)


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of likes attributed to a view of the same post, with the mean delay."""
    return behaviour.attribute_likes_to_views(Inputs(spark, data_dir).feed)


def message_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of conversations with a reply, with the median response time."""
    return behaviour.compute_message_reciprocity(Inputs(spark, data_dir).messages)


def newcomer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new user funnel (view, like, send, receive) by cohort date and source."""
    return funnel.newcomer_funnel(*Inputs(spark, data_dir).logs(HISTORICAL_PERIOD))

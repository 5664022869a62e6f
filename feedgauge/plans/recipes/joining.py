"""Join recipes. Both sides are aggregated before joining to avoid fan-out of a user's events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from feedgauge.functions import measures
from feedgauge.functions.times import WEEK
from feedgauge.operators.common.joins import join_lookup
from feedgauge.operators.etl import activity
from feedgauge.operators.experiments.bootstrap import (
    bootstrap_ctr,
    compute_replicate_differences,
)
from feedgauge.operators.experiments.units import aggregate_by_arm, build_unit_table
from feedgauge.operators.monitoring import bands, buckets
from feedgauge.operators.reporting.audience import active_days
from feedgauge.operators.reporting.retention import get_cohort_members
from feedgauge.plans.settings import MAIN_PAIR, RUN_DATE, SEED, TEST_PERIOD, YESTERDAY
from feedgauge.session import materialize
from feedgauge.sources.inputs import Inputs


def two_way_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time message counts for users who both sent and received messages."""
    messages = Inputs(spark, data_dir).messages
    sent_counts = messages.groupBy("user_id").agg(count("receiver_id").alias("sent"))
    received_counts = messages.groupBy(col("receiver_id").alias("user_id")).agg(
        count("*").alias("received")
    )
    return sent_counts.join(received_counts, "user_id")


def lifetime_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time counters per user in either log, with nulls for a product they never used."""
    feed, messages = Inputs(spark, data_dir).logs()
    feed_totals = feed.groupBy("user_id").agg(measures.views(), measures.likes())
    return feed_totals.join(
        messages.groupBy("user_id").agg(measures.messages()), "user_id", "full"
    )


def yesterdays_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine yesterday's feed and messenger counters with a null-safe full join on five keys."""
    feed, messages = Inputs(spark, data_dir).logs(YESTERDAY)
    join_keys = [*activity.USER_DAY_KEY, *activity.ATTRIBUTES]
    key_pairs = [
        [col(f"{side}.{key}") for side in ("reading", "writing")] for key in join_keys
    ]
    joined = (
        activity.aggregate_feed_activity(feed)
        .alias("reading")
        .join(
            activity.aggregate_message_activity(messages).alias("writing"),
            [left.eqNullSafe(right) for left, right in key_pairs],
            "full",
        )
    )
    coalesced_keys = [
        coalesce(*pair).alias(key) for key, pair in zip(join_keys, key_pairs)
    ]
    return joined.select(*coalesced_keys, *activity.COUNTERS)


def newcomer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active days of the cohort first seen seven days before the run date."""
    feed = Inputs(spark, data_dir).feed
    cohort = get_cohort_members(feed).filter(col("cohort_date") == RUN_DATE - WEEK)
    return cohort.join(active_days(feed), "user_id")


def both_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-days present in both logs."""
    feed, messages = Inputs(spark, data_dir).logs()
    return active_days(feed).join(
        active_days(messages), ["event_date", "user_id"], "left_semi"
    )


def same_time_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 15-minute metric value with the value from exactly one day earlier."""
    series = buckets.metric_series(*Inputs(spark, data_dir).logs())
    return series.withColumn("day_ago", bands.previous_day_value())


def units_with_arm_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each experiment unit to its arm's pooled click-through rate."""
    units = materialize(build_unit_table(Inputs(spark, data_dir).feed, TEST_PERIOD))
    return join_lookup(
        units, aggregate_by_arm(units).select("exp_group", "pooled_ctr"), ["exp_group"]
    )


def paired_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute treatment CTR minus control CTR for each of the 2,000 bootstrap replicates."""
    units = build_unit_table(Inputs(spark, data_dir).feed, TEST_PERIOD, MAIN_PAIR)
    return compute_replicate_differences(bootstrap_ctr(units, SEED), [MAIN_PAIR])

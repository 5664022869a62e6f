"""Arm pairs and date ranges to compare, specified manually or read from the experiment registry."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, lit, posexplode

from feedgauge.functions.periods import Period, filter_by_period
from feedgauge.functions.times import utc_date
from feedgauge.operators.common.joins import Lookup, fits_broadcast, join_lookup
from feedgauge.operators.common.reshape import unpivot_metrics, union_by_name
from feedgauge.operators.experiments.units import aggregate_engagement, filter_by_arms
from feedgauge.session import create_parameter_df

PAIR_KEYS = ("control_group", "treatment_group")

# Upper bound on the column count of any per-comparison or per-arm lookup table.
_MAX_LOOKUP_SIZE = 8


class ArmPair(NamedTuple):
    """The ``exp_group`` values of a control arm and a treatment arm."""

    control: int
    treatment: int


def build_pair_table(spark: SparkSession, pairs: Sequence[ArmPair]) -> DataFrame:
    """Return one row of ``control_group`` and ``treatment_group`` per distinct pair."""
    return create_parameter_df(
        spark, dict.fromkeys(pairs), "control_group INT, treatment_group INT"
    )


def get_pair_columns(pair: ArmPair) -> list[Column]:
    """Return a pair as the literal columns ``control_group`` and ``treatment_group``."""
    return [lit(arm).alias(name) for name, arm in zip(PAIR_KEYS, pair)]


def get_distinct_arms(pairs: Sequence[ArmPair]) -> list[int]:
    """Return the distinct arms in ``pairs``, sorted."""
    return sorted({arm for pair in pairs for arm in pair})


@dataclass(frozen=True)
class Comparisons:
    """Two-arm comparisons that are analysed independently within a single query plan.

    ``table`` has one row per comparison: its ``keys``, both arms, ``start_date`` and ``end_date``.
    ``span`` and ``arms`` cover all comparisons and are used to prune the log scan. ``is_small``
    is true if there are few enough comparisons to broadcast any per-comparison table.
    """

    table: DataFrame
    keys: tuple[str, ...]
    span: Period
    arms: Sequence[int] | None
    is_small: bool

    @classmethod
    def of_pairs(
        cls, spark: SparkSession, pairs: Sequence[ArmPair], period: Period
    ) -> Comparisons:
        """Create comparisons over one period, keyed by ``control_group`` and ``treatment_group``."""
        unbounded_dates = {
            "start_date": lit(None).cast("date"),
            "end_date": lit(None).cast("date"),
        }
        is_small = fits_broadcast(spark, 2 * len(pairs), _MAX_LOOKUP_SIZE)
        pairs_df = build_pair_table(spark, pairs).withColumns(unbounded_dates)
        return cls(pairs_df, PAIR_KEYS, period, get_distinct_arms(pairs), is_small)

    @classmethod
    def registered(cls, experiments_df: DataFrame) -> Comparisons:
        """Create one comparison per row of the experiments table, keyed by ``experiment_id``."""
        effective_end = greatest("start_date", coalesce("end_date", lit(date.max)))
        stats_df = experiments_df.agg(
            F.count("*"), F.min("start_date"), F.max(effective_end)
        )
        count, first_day, last_day = stats_df.first()
        is_small = fits_broadcast(
            experiments_df.sparkSession, 2 * count, _MAX_LOOKUP_SIZE
        )
        span = Period.days(first_day, last_day)
        return cls(experiments_df, ("experiment_id",), span, None, is_small)

    def assign(self, df: DataFrame) -> DataFrame:
        """Join each row to every comparison of its ``exp_group``, adding ``treated`` and the dates."""
        roles = posexplode(array(*PAIR_KEYS)).alias("role", "exp_group")
        arms_df = self.table.select(*self.keys, "start_date", "end_date", roles)
        arms_df = arms_df.withColumn("treated", col("role") == 1).drop("role")
        return join_lookup(
            filter_by_arms(df, self.arms), Lookup(arms_df, self.is_small), ["exp_group"]
        )

    def events(self, feed_df: DataFrame) -> DataFrame:
        """Return the feed events in each comparison's arms and date range. Supports streaming."""
        events_df = filter_by_period(feed_df, self.span).select(
            "exp_group", "user_id", "time", "action"
        )
        return self.assign(events_df).filter(is_in_date_range(utc_date()))

    def units(self, feed_df: DataFrame) -> DataFrame:
        """Aggregate likes, views and click-through rate per comparison, arm and user."""
        return aggregate_engagement(
            self.events(feed_df), *self.keys, "treated", "user_id"
        )

    def attach(self, df: DataFrame, per_comparison_df: DataFrame) -> DataFrame:
        """Left join a narrow per-comparison table to ``df``; unmatched rows get nulls."""
        return join_lookup(
            df, Lookup(per_comparison_df, self.is_small), self.keys, "left"
        )

    def padded(self, df: DataFrame) -> DataFrame:
        """Append a placeholder row per comparison so that those without data are still reported."""
        return union_by_name(df, self.table.select(*self.keys))

    def samples(self, units_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
        """Unpivot metric columns into test samples, to be grouped by ``keys`` and ``metric``."""
        return unpivot_metrics(self.padded(units_df), [*self.keys, "treated"], metrics)


def is_in_date_range(day: Column) -> Column:
    """Check that ``day`` is between ``start_date`` and ``end_date`` inclusive; null is unbounded."""
    return day.between(coalesce("start_date", day), coalesce("end_date", day))

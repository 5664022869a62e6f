"""Sample size and click-through rate per registered experiment arm, from the feed stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions import measures
from feedgauge.operators.experiments.comparisons import Comparisons
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Table, Warehouse
from feedgauge.streaming import batches

LIVE_ARMS = Table(
    "live_experiment_arms",
    "experiment_id BIGINT, arm_role STRING, users BIGINT, likes BIGINT, views BIGINT, "
    "pooled_ctr DOUBLE, mean_ctr DOUBLE",
)

_ARM_KEYS = ["experiment_id", "treated"]
_ARM_TOTALS = batches.define_totals_table(
    "live_experiment_arms_tally",
    "experiment_id BIGINT, treated BOOLEAN, users BIGINT, viewers BIGINT, likes BIGINT, "
    "views BIGINT, ctr_sum DOUBLE",
)


def _unit_contribution(suffix: str) -> dict[str, Column]:
    """Return a unit's contribution to its arm's totals, from the counters with ``suffix``."""
    events, likes, views = (
        col(f"{name}{suffix}") for name in ("events", "likes", "views")
    )
    return {
        "users": (events > 0).cast("long"),
        "viewers": (views > 0).cast("long"),
        "likes": likes,
        "views": views,
        "ctr_sum": coalesce(try_divide(likes, views), lit(0.0)),
    }


def start_experiment_monitor(
    inputs: Inputs, warehouse: Warehouse, interval: timedelta | None = None
) -> list[StreamingQuery]:
    """Maintain one up-to-date row per registered experiment and arm.

    Per-unit counts are kept in Spark's state store. A batch replaces only the contributions of
    its own units, so its cost doesn't grow with the experiment size. The registry is read at
    startup; restart the stream to pick up new experiments.
    """
    keys = [*_ARM_KEYS, "user_id"]
    counters = ["events", "likes", "views"]
    events_df = Comparisons.registered(inputs.experiments).events(inputs.feed_stream())
    flagged_df = events_df.select(
        *keys, lit(1).alias("events"), *measures.engagement_flags()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current = _unit_contribution("")
        previous = _unit_contribution("_before")
        deltas_df = batches.get_counts_before_and_after(
            batch_df, keys, counters
        ).select(
            *_ARM_KEYS,
            *[(current[name] - previous[name]).alias(name) for name in current],
        )
        arm_totals_df = batches.merge_into_totals(
            warehouse, _ARM_TOTALS, deltas_df, _ARM_KEYS, batch_id
        )
        derived_cols = {
            "arm_role": when(col("treated"), "treatment").otherwise("control"),
            "pooled_ctr": measures.ctr(),
            "mean_ctr": try_divide("ctr_sum", "viewers"),
        }
        warehouse.replace(LIVE_ARMS, arm_totals_df.withColumns(derived_cols))

    counts_df = batches.aggregate_running_counts(flagged_df, keys, counters)
    return [
        batches.start_foreach_batch(
            counts_df,
            process_batch,
            warehouse,
            "experiment_monitor",
            "update",
            interval,
        )
    ]

"""Jobs for the delivery log, which lets an interrupted sender resume pending deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedgauge.functions.periods import Period, collect_distinct_dates
from feedgauge.functions.times import utc_week_start
from feedgauge.operators.common.reshape import union_by_name
from feedgauge.operators.monitoring import delivery
from feedgauge.operators.monitoring.delivery import ATTEMPT_KEYS, MESSAGE_KEYS
from feedgauge.session import materialize
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Table, Warehouse

_MESSAGE_COLUMNS = "chat_id BIGINT, kind STRING, ts TIMESTAMP, metric STRING"

DELIVERY_ATTEMPTS = Table(
    "delivery_attempts",
    f"{_MESSAGE_COLUMNS}, part_no INT, attempted_at TIMESTAMP, outcome STRING, week DATE",
    partition_by=("week",),
    key=tuple(ATTEMPT_KEYS),
)
DELIVERY_LOG = Table(
    "delivery_log",
    f"{_MESSAGE_COLUMNS}, queued_at TIMESTAMP, text STRING, status STRING, attempts BIGINT, "
    "parts_due INT, next_part INT, delivered_at TIMESTAMP, entry_id BIGINT, due_parts ARRAY<INT>, "
    "week DATE",
    partition_by=("week",),
)


def merge_deliveries(
    warehouse: Warehouse, entries_df: DataFrame, receipts_df: DataFrame
) -> None:
    """Upsert a batch of outbox entries and receipts into the log, recomputing affected messages.

    Attempts are deduplicated and stored even if they arrive before their message, so batches
    may be replayed, overlap or arrive out of order.
    """
    week = utc_week_start("ts")
    attempts_df = materialize(
        delivery.deduplicate_attempts(receipts_df).withColumn("week", week)
    )
    warehouse.insert_missing(DELIVERY_ATTEMPTS, attempts_df)

    affected_keys_df = materialize(
        union_by_name(entries_df, attempts_df).select(MESSAGE_KEYS).distinct()
    )
    affected_weeks = collect_distinct_dates(affected_keys_df, week)
    existing_df = warehouse.read(DELIVERY_LOG, only=affected_weeks)
    messages_df = delivery.deduplicate_messages(
        union_by_name(
            entries_df, existing_df.join(affected_keys_df, MESSAGE_KEYS, "left_semi")
        )
    )
    updated_df = delivery.with_delivery_status(
        messages_df, warehouse.read(DELIVERY_ATTEMPTS, only=affected_weeks)
    )
    merged_df = union_by_name(
        updated_df.withColumn("week", week),
        existing_df.join(affected_keys_df, MESSAGE_KEYS, "left_anti"),
    )
    warehouse.replace_partitions(DELIVERY_LOG, merged_df)


def update_delivery_log(
    inputs: Inputs,
    warehouse: Warehouse,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Merge entries queued and receipts recorded in ``[since, until)`` and return the log.

    Set ``since`` far enough back to cover late-arriving rows; the merge is idempotent.
    """
    batch_period = Period(since, until)
    entries_df = inputs.outbox_entries.filter(batch_period.holds("queued_at"))
    merge_deliveries(
        warehouse,
        entries_df,
        inputs.delivery_receipts.filter(batch_period.holds("recorded_at")),
    )
    return warehouse.read(DELIVERY_LOG).drop("entry_id", "due_parts", "week")


def list_parts_due(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """List each chat's pending message parts, oldest message first and text before charts."""
    return delivery.parts_due(warehouse.read(DELIVERY_LOG).filter(col("parts_due") > 0))

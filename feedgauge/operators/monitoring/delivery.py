"""Track the delivery status of reports and alerts sent to chats.

A message consists of separately sent parts: part 0 is the text and the rest are charts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    col,
    count,
    explode,
    get,
    lit,
    sequence,
    struct,
    when,
)

MESSAGE_KEYS = ["chat_id", "kind", "ts", "metric"]
ATTEMPT_KEYS = [*MESSAGE_KEYS, "part_no", "attempted_at", "outcome"]

SENT = "sent"
REPORT_CHARTS, ALERT_CHARTS = 3, 1


def _last_part_number() -> Column:
    return when(col("kind") == "report", REPORT_CHARTS).otherwise(ALERT_CHARTS)


def deduplicate_messages(entries: DataFrame) -> DataFrame:
    """Keep the earliest queued entry for each message, breaking ties by lowest ``entry_id``."""
    first_entry = F.min(struct("queued_at", "entry_id", "text")).alias("first")
    return (
        entries.groupBy(MESSAGE_KEYS).agg(first_entry).select(*MESSAGE_KEYS, "first.*")
    )


def deduplicate_attempts(receipts: DataFrame) -> DataFrame:
    """Return one row per delivery attempt, dropping duplicate receipts."""
    return receipts.select(ATTEMPT_KEYS).distinct()


def with_delivery_status(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add each message's ``status``, ``attempts`` count and ordered ``due_parts``.

    A part is delivered once any attempt succeeds, regardless of later attempts. ``delivered_at``
    is the latest of the parts' first successful attempts. Attempts with an invalid part number
    are ignored. Attempts are aggregated before the join so that repeated failures do not
    multiply rows.
    """
    part_no = col("part_no")
    sent_at = when(col("outcome") == SENT, col("attempted_at"))
    first_sent_times = [
        F.min(when(part_no == number, sent_at)) for number in range(REPORT_CHARTS + 1)
    ]
    attempt_summary = (
        attempts.filter(part_no.between(0, _last_part_number()))
        .groupBy(MESSAGE_KEYS)
        .agg(count("*").alias("attempts"), array(*first_sent_times).alias("sent_at"))
    )
    pending_parts = F.filter(
        sequence(lit(0), _last_part_number()), lambda n: get("sent_at", n).isNull()
    )
    pending_count = col("parts_due")
    status = (
        when(pending_count == 0, "delivered")
        .when(pending_count > _last_part_number(), "due")
        .otherwise("partial")
    )
    return (
        messages.join(attempt_summary, MESSAGE_KEYS, "left")
        .fillna(0, ["attempts"])
        .withColumn("due_parts", pending_parts)
        .withColumns(
            {"parts_due": array_size("due_parts"), "next_part": get("due_parts", 0)}
        )
        .withColumns(
            {
                "status": status,
                "delivered_at": when(pending_count == 0, array_max("sent_at")),
            }
        )
        .drop("sent_at")
    )


def parts_due(delivery_statuses: DataFrame) -> DataFrame:
    """Return each chat's pending parts, oldest message first and text before charts."""
    parts = delivery_statuses.select(
        *MESSAGE_KEYS, "queued_at", explode("due_parts").alias("part_no"), "text"
    )
    parts_with_text = parts.withColumn("text", when(col("part_no") == 0, col("text")))
    return parts_with_text.orderBy(
        "chat_id", "ts", "queued_at", "kind", "metric", "part_no"
    )

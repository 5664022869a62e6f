"""Tests for the delivery log. All chats, texts and receipts are synthetic."""

import pytest

from feedgauge import Inputs
from feedgauge.jobs import delivery
from feedgauge.plans.monitoring_sql import OUTBOX_DELIVERY_LOG
from tests.building import parse_time, make_outbox_entry, make_receipt
from tests.comparing import assert_same_rows, collect, run_duckdb, collect_sorted_tuples
from tests.failing import PlannedStop, stop_at_write

REPORT_KEY = (1, "report", "09-18 11:00")
ALERT_KEY = (1, "alert", "09-18 09:00")
OTHER_ALERT_KEY = (2, "alert", "09-18 09:00")


def test_sender_can_resume_after_partial_delivery(folder, warehouse):
    entries = [
        make_outbox_entry(5, REPORT_KEY, "09-18 11:01", "second wording"),
        make_outbox_entry(4, REPORT_KEY, "09-18 11:01", None),
        make_outbox_entry(6, ALERT_KEY, "09-18 11:30", "alert"),
        make_outbox_entry(7, OTHER_ALERT_KEY, "09-18 09:15", "other"),
    ]
    receipts = [
        make_receipt(REPORT_KEY, 0, "09-18 11:02", "sent"),
        make_receipt(REPORT_KEY, 1, "09-18 11:03", None),
        make_receipt(REPORT_KEY, 1, "09-18 11:03", None, recorded="09-19 00:00"),
        make_receipt(REPORT_KEY, 2, "09-18 11:04", "sent"),
        make_receipt(ALERT_KEY, 2, "09-18 11:31", "sent"),
        make_receipt(OTHER_ALERT_KEY, 1, "09-18 09:16", "sent"),
        make_receipt(OTHER_ALERT_KEY, 0, "09-18 09:17", "sent"),
        make_receipt(OTHER_ALERT_KEY, 0, "09-18 09:18", "sent"),
        make_receipt(OTHER_ALERT_KEY, 1, "09-18 09:19", "failed"),
    ]
    inputs = folder.add(outbox_entries=entries, delivery_receipts=receipts)
    log_df = delivery.update_delivery_log(inputs, warehouse)
    assert collect_sorted_tuples(
        log_df, "text", "status", "attempts", "parts_due", "next_part", "delivered_at"
    ) == [
        (None, "partial", 3, 2, 1, None),
        ("alert", "due", 0, 2, 0, None),
        ("other", "delivered", 4, 0, None, parse_time("09-18 09:17")),
    ]
    parts_due = (
        delivery.list_parts_due(inputs, warehouse)
        .select("kind", "part_no", "text")
        .collect()
    )
    assert parts_due[:2] == [("alert", 0, "alert"), ("alert", 1, None)]
    assert parts_due[2:] == [("report", 1, None), ("report", 3, None)]


def test_handles_overlapping_interrupted_and_out_of_order_batches(
    spark, awkward_dir, warehouse
):
    inputs = Inputs(spark, awkward_dir)
    delivery.update_delivery_log(inputs, warehouse, since=parse_time("09-18 00:00"))
    with stop_at_write(delivery.DELIVERY_LOG), pytest.raises(PlannedStop):
        delivery.update_delivery_log(inputs, warehouse, until=parse_time("09-12 00:00"))
    delivery.update_delivery_log(
        inputs, warehouse, parse_time("09-10 00:00"), parse_time("09-19 00:00")
    )
    log_df = delivery.update_delivery_log(
        inputs, warehouse, until=parse_time("09-12 00:00")
    )
    assert_same_rows(collect(log_df), run_duckdb(awkward_dir, OUTBOX_DELIVERY_LOG))

"""Tests for the daily tables: aggregation logic and idempotent loads."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from feedgauge import Inputs, Warehouse
from feedgauge.jobs import ingest, upkeep
from feedgauge.operators.etl.activity import (
    aggregate_full_message_activity,
    aggregate_message_activity,
)
from feedgauge.operators.etl.slices import daily_slices
from feedgauge.sources.exports import FEED_EXPORT, MESSAGE_EXPORT, read_export_files
from tests.building import (
    parse_time,
    day,
    make_feed_df,
    like,
    make_message,
    make_messages_df,
    view,
)
from tests.comparing import collect_single_row, collect_sorted_tuples
from tests.failing import PlannedStop, stop_at_write

ONE_WAY_MESSAGES = [
    make_message(1, 2),
    make_message(1, 2),
    make_message(2, 1),
    make_message(3, 1),
    make_message(1, 4),
]


def list_partition_files(warehouse, table, partition=""):
    return set(Path(warehouse.path(table), partition).rglob("*.parquet"))


def test_counts_only_users_who_sent_and_received(spark):
    columns = (
        "user_id",
        "messages_sent",
        "users_sent",
        "messages_received",
        "users_received",
    )
    assert collect_sorted_tuples(
        aggregate_message_activity(make_messages_df(spark, *ONE_WAY_MESSAGES)), *columns
    ) == [
        (1, 3, 2, 2, 2),
        (2, 1, 1, 2, 1),
    ]


def test_receive_only_user_gets_attributes_from_earlier_feed_rows(spark):
    feed_df = make_feed_df(
        spark,
        view(4, "09-01 08:00", age=41),
        view(4, "09-19 00:00", age=42),
        view(3, age=9),
    )
    activity_df = aggregate_full_message_activity(
        feed_df, make_messages_df(spark, *ONE_WAY_MESSAGES, make_message(1, 5))
    )
    assert collect_sorted_tuples(activity_df, "user_id", "age") == [
        (1, 30),
        (2, 30),
        (3, 30),
        (4, 41),
        (5, None),
    ]


def test_null_attribute_excludes_row_from_that_dimension_only(spark):
    slices_df = daily_slices(
        make_feed_df(spark, view(1, os=None), like(2)), make_messages_df(spark)
    )
    assert collect_sorted_tuples(
        slices_df, "dimension", "dimension_value", "views", "likes", "messages_sent"
    ) == [
        ("age", "30", 1, 1, 0),
        ("gender", "1", 1, 1, 0),
        ("os", "iOS", 0, 1, 0),
    ]


def test_compaction_deduplicates_events_idempotently(folder, warehouse):
    inputs = folder.add(
        feed_actions=[view(1, os=None), view(1, os=None, arrived="09-19 08:00")]
    )
    upkeep.compact_feed(inputs, warehouse)
    event = collect_single_row(upkeep.compact_feed(inputs, warehouse))
    assert (event["copies"], event["received_at"]) == (2, parse_time("09-18 12:00:01"))


def test_loads_same_named_export_files_from_different_directories(
    spark, tmp_path, warehouse
):
    for subdir in ("17", "18"):
        (tmp_path / "exports" / subdir).mkdir(parents=True)
        # Synthetic export line.
        line = "1\t2\t2022-09-17 08:05:59\t30\t1\tiOS\n"
        (tmp_path / "exports" / subdir / "08.tsv").write_text(2 * line)
        lines_df = read_export_files(spark, str(tmp_path / "exports"), MESSAGE_EXPORT)
        manifest_df = ingest.load_new_files(lines_df, warehouse, MESSAGE_EXPORT)
    assert collect_sorted_tuples(manifest_df, "load_id", "accepted") == [(1, 2), (2, 2)]
    assert (
        len(
            set(
                collect_sorted_tuples(
                    ingest.read_line_outcomes(warehouse, MESSAGE_EXPORT), "line_id"
                )
            )
        )
        == 4
    )


def read_loaded_tables(warehouse, export):
    return [
        collect_sorted_tuples(warehouse.read(table).drop("load_id"))
        for table in ingest.get_export_tables(export)
    ]


def test_reingesting_same_exports_does_not_rewrite_files(spark, awkward_dir, warehouse):
    inputs = Inputs(spark, awkward_dir)
    tables = ingest.get_export_tables(FEED_EXPORT)
    ingest.ingest_feed_exports(inputs, warehouse)
    files_before = [list_partition_files(warehouse, table) for table in tables]
    ingest.ingest_feed_exports(inputs, warehouse)
    assert [list_partition_files(warehouse, table) for table in tables] == files_before

    raw_columns = ("line_id", "file_name", "line")
    quarantined = collect_sorted_tuples(warehouse.read(tables.quarantine), *raw_columns)
    assert quarantined and set(quarantined) < set(
        collect_sorted_tuples(inputs.export_lines, *raw_columns)
    )


def test_interrupted_load_does_not_lose_or_duplicate_lines(
    spark, awkward_dir, warehouse
):
    lines_df = Inputs(spark, awkward_dir).export_lines
    reference_warehouse = Warehouse.scratch(spark)
    ingest.load_new_files(lines_df, reference_warehouse, MESSAGE_EXPORT)

    def load_files(*file_names):
        ingest.load_new_files(
            lines_df.filter(col("file_name").isin(*file_names)),
            warehouse,
            MESSAGE_EXPORT,
        )

    load_files("a.tsv")
    with stop_at_write(
        ingest.get_export_tables(MESSAGE_EXPORT).manifest
    ), pytest.raises(PlannedStop):
        load_files("a.tsv", "A.tsv", "", "é.tsv")
    load_files("dir/b=c.tsv")
    ingest.load_new_files(lines_df, warehouse, MESSAGE_EXPORT)
    assert read_loaded_tables(warehouse, MESSAGE_EXPORT) == read_loaded_tables(
        reference_warehouse, MESSAGE_EXPORT
    )

"""Tests for incremental updates of the first-seen and attribute history tables from new files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgauge import Inputs
from feedgauge.jobs import upkeep
from feedgauge.plans import etl_sql
from tests.building import InputDataDir, make_arrow_table, parse_time, view
from tests.comparing import (
    assert_same_rows,
    collect,
    collect_single_row,
    run_duckdb,
    collect_sorted_tuples,
)
from tests.failing import PlannedStop, stop_at_write, unreadable

UPDATES = {
    "first_seen": (
        upkeep.update_first_seen,
        upkeep.FIRST_SEEN,
        etl_sql.FIRST_SEEN_UPSERT,
    ),
    "history": (
        upkeep.update_attribute_history,
        upkeep.ATTRIBUTE_HISTORY,
        etl_sql.USER_ATTRIBUTE_HISTORY,
    ),
}


def list_feed_files(input_dir):
    return sorted(Path(input_dir.path, "feed_actions.parquet").iterdir())


def events_per_user(inputs, warehouse):
    return collect_sorted_tuples(
        upkeep.update_first_seen(inputs, warehouse), "user_id", "events"
    )


@pytest.mark.parametrize("name", UPDATES)
def test_incremental_updates_match_full_recompute_across_cutoffs_failures_and_reruns(
    spark, awkward_dir, warehouse, name
):
    update, summary_table, sql = UPDATES[name]
    inputs = Inputs(spark, awkward_dir)
    update(inputs, warehouse, until=parse_time("09-03 00:00"))
    with stop_at_write(summary_table.ledger), pytest.raises(PlannedStop):
        update(inputs, warehouse)
    for cutoff in ("09-12 00:00", "09-12 00:00", "09-01 00:00"):
        update(inputs, warehouse, until=parse_time(cutoff))
    update(inputs, warehouse)
    assert_same_rows(collect(update(inputs, warehouse)), run_duckdb(awkward_dir, sql))


def test_late_event_backdates_first_seen_time(folder, warehouse):
    upkeep.update_first_seen(
        folder.add(feed_actions=[view(1, source="ads")]), warehouse
    )
    late_event = view(1, "09-15 12:00", "09-19 08:00", source=None, os="Android")
    user_row = collect_single_row(
        upkeep.update_first_seen(folder.add(feed_actions=[late_event]), warehouse)
    )
    assert (user_row["first_time"], user_row["first_source"], user_row["last_os"]) == (
        parse_time("09-15 12:00"),
        "ads",
        "iOS",
    )


def test_new_file_with_older_arrivals_is_merged_once_without_rereading_old_files(
    spark, tmp_path, warehouse
):
    input_dir = InputDataDir(spark, tmp_path / "our logs 100%")
    events_per_user(input_dir.add(feed_actions=[view(1)]), warehouse)
    inputs = input_dir.add(feed_actions=[view(1), view(2), view(3, "09-01 12:00")])
    with unreadable(list_feed_files(input_dir)[1]):
        for _ in range(2):
            assert events_per_user(inputs, warehouse) == [(1, 2), (2, 1), (3, 1)]


def test_expired_files_remain_counted_and_rewritten_files_are_not_double_counted(
    folder, warehouse
):
    folder.add(feed_actions=[view(1, "08-01 12:00")])
    events_per_user(folder.add(feed_actions=[view(2)]), warehouse)
    inputs = folder.add(feed_actions=[view(3)])
    _, expired_file, rewritten_file, _ = list_feed_files(folder)
    expired_file.unlink()
    assert events_per_user(inputs, warehouse) == [(1, 1), (2, 1), (3, 1)]

    pq.write_table(make_arrow_table("feed_actions", [view(2), view(4)]), rewritten_file)
    assert events_per_user(folder.add(), warehouse) == [(2, 1), (3, 1), (4, 1)]


def test_late_events_split_shift_and_merge_history_versions(folder, warehouse):
    def view_at(user_id, hour, os):
        return view(user_id, f"09-18 {hour:02}:00", os=os)

    initial_events = [
        view_at(1, 1, "a"),
        view_at(1, 3, "a"),
        view_at(2, 1, "a"),
        view_at(2, 5, "b"),
        view_at(4, 1, None),
    ]
    initial_events += [view_at(3, 1, "b"), view_at(3, 2, "a"), view_at(3, 3, "b")]
    upkeep.update_attribute_history(folder.add(feed_actions=initial_events), warehouse)
    late_events = [view_at(1, 2, "b"), view_at(2, 4, "b"), view_at(3, 2, "b")]
    upkeep.update_attribute_history(folder.add(feed_actions=late_events), warehouse)
    history_df = upkeep.ATTRIBUTE_HISTORY.read(warehouse)
    assert [
        (user_id, version, start.hour, end and end.hour, os)
        for user_id, version, start, end, os in collect_sorted_tuples(
            history_df, *history_df.columns[:4], "os"
        )
    ] == [
        (1, 1, 1, 2, "a"),
        (1, 2, 2, 3, "b"),
        (1, 3, 3, None, "a"),
        (2, 1, 1, 4, "a"),
        (2, 2, 4, None, "b"),
        (3, 1, 1, None, "b"),
        (4, 1, 1, None, None),
    ]


@pytest.mark.parametrize("crowd", [0, 5_000], ids=["dominant", "among many"])
def test_history_handles_nulls_ties_and_duplicates_regardless_of_key_skew(
    folder, warehouse, crowd
):
    def view_at(user_id, hour, os, **overrides):
        return view(user_id, f"09-18 {hour:02}:00", os=os) | overrides

    def update_and_collect_versions(rows):
        inputs = folder.add(feed_actions=rows + [view(100 + i) for i in range(crowd)])
        history_df = upkeep.update_attribute_history(inputs, warehouse)
        return [
            (user_id, version, start.hour, end and end.hour, os)
            for user_id, version, start, end, os in collect_sorted_tuples(
                history_df, *history_df.columns[:4], "os"
            )
            if os != "iOS"
        ]

    tied_events = [
        view_at(1, 1, "a"),
        view_at(1, 1, None),
        view_at(1, 3, "z", age=None),
        view_at(1, 3, "a"),
        view_at(1, 5, None),
    ]
    null_key_events = [
        view_at(None, 1, "a"),
        view_at(3, 1, "a", time=None),
        view_at(4, 1, "a", time=None),
    ]
    other_events = [
        view_at(2, 1, ""),
        view_at(2, 2, None),
        view_at(2, 3, None),
        view_at(3, 2, "b"),
    ]
    assert update_and_collect_versions(
        tied_events * 2 + null_key_events + other_events
    ) == [
        (1, 1, 1, 5, "a"),
        (1, 2, 5, None, None),
        (2, 1, 1, 2, ""),
        (2, 2, 2, None, None),
        (3, 2, 2, None, "b"),
    ]
    late_events = [view_at(1, 2, "é"), view_at(1, 2, "z")] * 3 + [
        view_at(2, 2, ""),
        view_at(5, 4, None),
    ]
    assert update_and_collect_versions(late_events + null_key_events) == [
        (1, 1, 1, 2, "a"),
        (1, 2, 2, 3, "é"),
        (1, 3, 3, 5, "a"),
        (1, 4, 5, None, None),
        (2, 1, 1, 3, ""),
        (2, 2, 3, None, None),
        (3, 2, 2, None, "b"),
        (5, 1, 4, None, None),
    ]

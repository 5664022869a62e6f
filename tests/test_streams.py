"""Streaming output must match the batch result across micro-batches, a failure and restarts."""

import random
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from feedgauge import Inputs
from feedgauge.functions.times import utc_date
from feedgauge.sources.schemas import SCHEMAS
from feedgauge.streaming import audience, experiments
from feedgauge.streaming.batches import await_queries
from tests import awkward
from tests.building import parse_time, view
from tests.comparing import (
    assert_same_rows,
    collect,
    run_duckdb,
    settings,
    collect_sorted_tuples,
)
from tests.failing import stop_at_write


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


def make_input_batches(in_arrival_order):
    """Split the edge-case feed and message logs into three input batches."""
    logs = {
        "feed_actions": awkward.feed_rows(),
        "message_actions": awkward.generate_message_rows(),
    }
    for rows in logs.values():
        if in_arrival_order:
            rows.sort(key=itemgetter("received_at"))
        else:
            random.Random(0).shuffle(rows)
    return [
        {
            name: rows[
                len(rows) * batch_index // 3 : len(rows) * (batch_index + 1) // 3
            ]
            for name, rows in logs.items()
        }
        for batch_index in range(3)
    ]


def run_with_batch_retry(start_queries, table, input_dir, warehouse, in_arrival_order):
    """Run three batches, failing the second after it writes its output so Spark retries it."""
    first_batch, second_batch, third_batch = make_input_batches(in_arrival_order)
    await_queries(
        start_queries(
            input_dir.add(
                experiments=awkward.generate_experiment_rows(), **first_batch
            ),
            warehouse,
        )
    )
    with stop_at_write(table, after=True), pytest.raises(
        StreamingQueryException, match="PlannedStop"
    ):
        await_queries(start_queries(input_dir.add(**second_batch), warehouse))
    await_queries(start_queries(input_dir.add(**third_batch), warehouse))


def assert_table_matches_sql(warehouse, table, input_dir, sql):
    expected = run_duckdb(input_dir.path, sql)
    assert expected.num_rows > 0
    assert_same_rows(
        collect(warehouse.read(table).select(expected.schema.names)), expected
    )


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_interval_trigger_processes_backlog_one_file_per_batch(
    spark, folder, warehouse
):
    for event_time in ("09-12 10:00", "09-19 10:00", "09-11 10:00"):
        folder.add(feed_actions=[view(1, event_time)])
    inputs = Inputs(spark, str(folder.path), files_per_batch=1)
    (query,) = audience.start_live_cohorts(
        inputs, warehouse, interval=timedelta(milliseconds=100)
    )
    query.processAllAvailable()
    query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert collect_sorted_tuples(warehouse.read(audience.LIVE_COHORTS)) == [
        (parse_time("09-11").date(), 1, 1, 0)
    ]


def test_stream_can_start_on_empty_source_directory(spark, tmp_path):
    (tmp_path / "feed_actions.parquet").mkdir()
    assert Inputs(spark, str(tmp_path)).feed_stream().schema == SCHEMAS["feed_actions"]

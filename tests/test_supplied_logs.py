"""Tests for jobs that take logs as DataFrames instead of reading a directory or catalog."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from feedgauge.jobs.report import REPORT_SERIES
from feedgauge.jobs.supplied import run_on_external_logs
from feedgauge.sources.schemas import SchemaError
from tests.building import parse_time, make_feed_df, make_messages_df, view
from tests.comparing import collect_sorted_tuples

RUN_ARGS = (parse_time("09-19 16:30"), "https://example.com/board")


def test_invalid_schema_fails_before_any_write(spark, warehouse):
    invalid_messages_df = (
        make_messages_df(spark).drop("os").withColumn("time", lit("noon"))
    )
    with pytest.raises(
        SchemaError, match="time is string instead of timestamp.*os .* is missing"
    ):
        run_on_external_logs(
            make_feed_df(spark), invalid_messages_df, warehouse, *RUN_ARGS
        )
    assert not Path(warehouse.root).exists()

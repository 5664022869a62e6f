"""Tests for schema validation, readers, ad hoc SQL, the warehouse and the shared directory."""

import gzip
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from feedgauge import Inputs
from feedgauge.session import (
    delete_staged,
    materialize,
    create_parameter_df,
    run_concurrently,
    get_shared_dir,
    stage,
)
from feedgauge.sources.adhoc import run_sql
from feedgauge.sources.exports import MESSAGE_EXPORT, parse_lines, read_export_files
from feedgauge.sources.inputs import CatalogInputs
from feedgauge.sources.schemas import SchemaError, conform
from feedgauge.sources.warehouse import Table
from tests.building import (
    RUN_DATE,
    day,
    make_feed_df,
    make_message,
    make_messages_df,
    view,
)
from tests.comparing import collect_single_row, collect_sorted_tuples

SCORES = Table(
    "scores", "event_date DATE, name STRING, score INT", partition_by=("event_date",)
)


def scores(spark, *rows):
    return create_parameter_df(
        spark, [(day(date_str), *rest) for date_str, *rest in rows], SCORES.schema
    )


def test_schema_error_lists_all_violations(spark):
    invalid_df = make_feed_df(spark).drop("action").withColumn("time", lit("noon"))
    with pytest.raises(SchemaError) as exc_info:
        conform(invalid_df, "feed_actions")
    assert "column time is string instead of timestamp" in str(exc_info.value)
    assert "column action (string) is missing" in str(exc_info.value)


def test_conform_upcasts_integers_and_rejects_downcasts(spark):
    feed_df = make_feed_df(spark, view(5))
    int_id_df = feed_df.withColumn("user_id", col("user_id").cast("int"))
    assert conform(int_id_df, "feed_actions").dtypes == feed_df.dtypes
    with pytest.raises(SchemaError, match="age is bigint"):
        conform(feed_df.withColumn("age", col("age").cast("long")), "feed_actions")


def test_conform_accepts_legacy_receiver_column_name(spark):
    legacy_df = make_messages_df(spark, make_message(1, 2)).withColumnRenamed(
        "receiver_id", "reciever_id"
    )
    assert collect_single_row(conform(legacy_df, "message_actions"))["receiver_id"] == 2


def test_feed_stream_validates_schema(spark, tmp_path):
    make_feed_df(spark, view(1)).drop("os").write.parquet(
        str(tmp_path / "feed_actions.parquet")
    )
    with pytest.raises(SchemaError, match="os"):
        Inputs(spark, str(tmp_path)).feed_stream()


def test_inputs_support_orc_files_and_catalog_tables(spark, tmp_path):
    feed_df = make_feed_df(spark, view(1), view(2))
    feed_df.write.orc(str(tmp_path / "feed_actions.orc"))
    assert collect_sorted_tuples(
        Inputs(spark, str(tmp_path), file_format="orc").feed
    ) == collect_sorted_tuples(feed_df)

    spark.sql("CREATE DATABASE app_logs")
    feed_df.write.saveAsTable("app_logs.feed_actions")
    catalog_inputs = CatalogInputs(spark, "app_logs")
    assert collect_sorted_tuples(catalog_inputs.feed) == collect_sorted_tuples(feed_df)
    assert catalog_inputs.feed_stream().isStreaming


def test_reads_plain_and_gzipped_export_files(spark, tmp_path):
    # Both lines are synthetic; the second is deliberately truncated.
    (tmp_path / "a.tsv").write_text("1\t2\t2022-09-17 08:05:59\t30\t1\tiOS\n")
    (tmp_path / "b.tsv.gz").write_bytes(gzip.compress(b"1\t2\n"))
    parsed_df = parse_lines(
        read_export_files(spark, str(tmp_path), MESSAGE_EXPORT), MESSAGE_EXPORT
    )
    assert collect_sorted_tuples(parsed_df, "file_name", "reject_reason", "os") == [
        (f"file:{tmp_path}/a.tsv", None, "iOS"),
        (f"file:{tmp_path}/b.tsv.gz", "field_count", None),
    ]


def test_run_sql_binds_parameters_to_prevent_injection(folder):
    inputs = folder.add(
        feed_actions=[view(1)], message_actions=[make_message(1, 2), make_message(3, 4)]
    )
    query = """SELECT count(*) AS n FROM IDENTIFIER(:table)
              WHERE os = :os AND user_id IN (SELECT user_id FROM feed_actions)"""
    assert collect_single_row(
        run_sql(inputs, query, "message_actions", RUN_DATE, os="iOS")
    ) == {"n": 1}
    # Simulated SQL injection attempts.
    assert collect_single_row(
        run_sql(inputs, query, "message_actions", RUN_DATE, os="' OR ''='")
    ) == {"n": 0}
    with pytest.raises(ValueError, match="Unknown log"):
        run_sql(inputs, query, "feed_actions WHERE false", RUN_DATE, os="iOS")


def test_missing_or_new_table_reads_as_empty(warehouse):
    assert collect_sorted_tuples(warehouse.read(SCORES)) == []
    warehouse.create(SCORES)
    assert warehouse.exists(SCORES)
    assert warehouse.read(SCORES).columns == ["event_date", "name", "score"]
    assert collect_sorted_tuples(warehouse.read(SCORES)) == []


def test_replace_where_clears_only_matching_partitions_without_new_rows(
    spark, warehouse
):
    warehouse.replace(
        SCORES, scores(spark, ("09-01", "a", 1), ("09-02", "a", 2), ("09-03", "a", 3))
    )
    warehouse.replace_where(
        SCORES, scores(spark, ("09-03", "b", 4)), col("event_date") > day("09-01")
    )
    assert collect_sorted_tuples(warehouse.read(SCORES), "score") == [(1,), (4,)]
    assert collect_sorted_tuples(
        warehouse.read(SCORES, only=[day("09-03"), day("09-09")]), "score"
    ) == [(4,)]


def test_insert_missing_preserves_existing_rows(spark, warehouse):
    table = replace(SCORES, key=("event_date", "name"))
    warehouse.insert_missing(table, scores(spark, ("09-01", "a", 1)))
    new_batches = [
        scores(spark, ("09-01", "a", 9), ("09-01", name, 2)) for name in "bc"
    ]
    run_concurrently(
        spark, *[partial(warehouse.insert_missing, table, df) for df in new_batches]
    )
    assert collect_sorted_tuples(warehouse.read(table), "name", "score") == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]
    assert collect_sorted_tuples(
        warehouse.register(table, "inserted_scores")
    ) == collect_sorted_tuples(warehouse.read(table))


def test_concurrent_inserts_of_same_key_deduplicate_to_first_started(
    spark, warehouse, monkeypatch
):
    table = replace(SCORES, key=("event_date", "name"))
    original_write = warehouse._write

    def write_after_competing_insert(*args):
        monkeypatch.undo()
        warehouse.insert_missing(
            table, scores(spark, ("09-01", "a", 2), ("09-01", "b", 2))
        )
        original_write(*args)

    monkeypatch.setattr(warehouse, "_write", write_after_competing_insert)
    warehouse.insert_missing(table, scores(spark, ("09-01", "a", 1)))
    assert spark.read.parquet(warehouse.path(table)).count() == 3
    for df in (warehouse.read(table), warehouse.register(table, "contested_scores")):
        assert collect_sorted_tuples(df, "name", "score") == [("a", 1), ("b", 2)]


def test_delete_staged_only_accepts_staged_dataframes(spark):
    staged_df = stage(spark.range(3))
    (staging_dir,) = {
        Path(file.removeprefix("file:")).parent for file in staged_df.inputFiles()
    }
    with pytest.raises(KeyError):
        delete_staged(spark.read.parquet(str(staging_dir)))
    assert staging_dir.exists()
    delete_staged(staged_df)
    assert not staging_dir.exists()


@pytest.mark.parametrize("write", ["replace", "replace_partitions"])
def test_failed_overwrite_leaves_table_unchanged(spark, warehouse, write):
    warehouse.replace(SCORES, scores(spark, ("09-01", "a", 1)))
    failing_df = materialize(scores(spark, ("09-01", "a", 2))).withColumn(
        "score", when(col("score") == 2, raise_error("planned failure")).cast("int")
    )
    with pytest.raises(Exception, match="planned failure"):
        getattr(warehouse, write)(SCORES, failing_df)
    assert collect_sorted_tuples(warehouse.read(SCORES), "score") == [(1,)]


def test_table_can_be_registered_for_sql(spark, warehouse):
    assert collect_sorted_tuples(warehouse.register(SCORES, "registered_scores")) == []
    warehouse.replace_partitions(SCORES, scores(spark, ("09-01", "a", 1)))
    assert collect_sorted_tuples(warehouse.register(SCORES, "registered_scores")) == [
        (day("09-01"), "a", 1)
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in file for file in stage(spark.range(3)).inputFiles()
    )
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)

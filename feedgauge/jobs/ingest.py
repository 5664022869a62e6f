"""Jobs that ingest tab-separated exports into typed event tables, loading each file exactly once."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from feedgauge.functions import measures
from feedgauge.functions.times import utc_date
from feedgauge.operators.common.joins import join_lookup
from feedgauge.operators.common.reshape import union_by_name
from feedgauge.session import delete_staged, run_concurrently, stage
from feedgauge.sources.exports import (
    FEED_EXPORT,
    MESSAGE_EXPORT,
    ExportFormat,
    parse_lines,
)
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Table, Warehouse


class ExportTables(NamedTuple):
    """Target tables for one event log's exports."""

    events: Table
    quarantine: Table
    manifest: Table


def get_export_tables(export_format: ExportFormat) -> ExportTables:
    """Return the events, quarantine and manifest tables. Every row records its ``load_id``."""
    fields_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in export_format.fields
    )
    return ExportTables(
        events=Table(
            f"{export_format.log_name}_export_events",
            f"line_id BIGINT, {fields_ddl}, event_date DATE, load_id BIGINT",
            partition_by=("event_date", "load_id"),
        ),
        quarantine=Table(
            f"{export_format.log_name}_export_quarantine",
            "line_id BIGINT, file_name STRING, line STRING, reject_reason STRING, load_id BIGINT",
            partition_by=("load_id",),
        ),
        manifest=Table(
            f"{export_format.log_name}_export_manifest",
            "file_name STRING, accepted BIGINT, rejected BIGINT, users BIGINT, "
            "first_time TIMESTAMP, last_time TIMESTAMP, load_id BIGINT",
            partition_by=("load_id",),
        ),
    )


def load_new_files(
    lines_df: DataFrame, warehouse: Warehouse, export_format: ExportFormat
) -> DataFrame:
    """Load the files in ``lines_df`` that are not yet in the manifest and return the manifest.

    The manifest is written last and commits the load. If a load fails before that, the next
    run reuses its ``load_id`` and overwrites any partial output.
    """
    tables = get_export_tables(export_format)
    manifest_df = warehouse.read(tables.manifest)
    load_id = (manifest_df.agg(F.max("load_id")).first()[0] or 0) + 1
    if load_id > 1:
        lines_df = join_lookup(
            lines_df, manifest_df.select("file_name"), ["file_name"], "left_anti"
        )

    is_valid = col("reject_reason").isNull()
    parsed_df = stage(
        parse_lines(lines_df, export_format).withColumns(
            {"line": when(~is_valid, col("line")), "load_id": lit(load_id)}
        )
    )
    is_current_load = col("load_id") == load_id
    events_df = parsed_df.filter(is_valid).withColumn("event_date", utc_date())
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_where(tables.events, events_df, is_current_load),
        lambda: warehouse.replace_where(
            tables.quarantine, parsed_df.filter(~is_valid), is_current_load
        ),
    )

    file_stats_df = parsed_df.groupBy("file_name", "load_id").agg(
        count_if(is_valid).alias("accepted"),
        count_if(~is_valid).alias("rejected"),
        measures.users(),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    warehouse.replace_partitions(tables.manifest, file_stats_df)
    delete_staged(parsed_df)
    return warehouse.read(tables.manifest)


def read_line_outcomes(warehouse: Warehouse, export_format: ExportFormat) -> DataFrame:
    """Return every loaded line with its parsed values or the reason it was quarantined."""
    tables = get_export_tables(export_format)
    lines_df = union_by_name(
        warehouse.read(tables.events), warehouse.read(tables.quarantine)
    )
    return lines_df.select("line_id", "reject_reason", *export_format.fields.names)


def ingest_feed_exports(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Load new feed export files and return the manifest."""
    return load_new_files(inputs.export_lines, warehouse, FEED_EXPORT)


def ingest_message_exports(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Load new message export files and return the manifest."""
    return load_new_files(inputs.export_lines, warehouse, MESSAGE_EXPORT)

"""Parsing and validation of tab-separated log exports.

Spark's CSV reader trims, unquotes and parses numbers and timestamps leniently. The export
format allows none of that, so lines are split and validated with column expressions instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from feedgauge.functions.measures import LIKE, VIEW
from feedgauge.sources.schemas import FEED_LOG, MESSAGE_LOG, SCHEMAS, STRING, TIMESTAMP

NULL_MARKER = "\\N"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


@dataclass(frozen=True)
class ExportFormat:
    """Export format of one log. ``actions`` lists the allowed actions, if the log has any."""

    log_name: str
    table: str
    actions: tuple[str, ...] = ()

    @property
    def fields(self) -> StructType:
        """Schema of an export line: the log's columns, in order, excluding ``received_at``."""
        return StructType(
            [field for field in SCHEMAS[self.table] if field.name != "received_at"]
        )


FEED_EXPORT = ExportFormat(FEED_LOG, "feed_actions", actions=(VIEW, LIKE))
MESSAGE_EXPORT = ExportFormat(MESSAGE_LOG, "message_actions")


def read_export_files(
    spark: SparkSession, path: str, export_format: ExportFormat
) -> DataFrame:
    """Read plain or compressed text files under ``path`` into the ``export_lines`` schema.

    ``file_name`` holds the full path, because hourly files from different days share a basename.
    ``line_id`` is a hash of that path and the line's position in the file, so it differs across
    files and loads but is stable across task retries.
    """
    block_keys = ["file_name", "block_start"]
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("order"),
        col("value").alias("line"),
    )
    line_number = row_number().over(Window.partitionBy(block_keys).orderBy("order"))
    line_id = xxhash64(*block_keys, line_number).alias("line_id")
    return lines_df.select(
        line_id, lit(export_format.log_name).alias("log_name"), "file_name", "line"
    )


def _parse_field(raw: Column, data_type: DataType) -> Column:
    """Parse a raw field as ``data_type``; return null for the null marker or malformed input."""
    if data_type == STRING:
        return when(raw != NULL_MARKER, raw)
    if data_type == TIMESTAMP:
        return when(
            raw.rlike(_TIMESTAMP_PATTERN), concat(raw, lit("Z")).try_cast(data_type)
        )
    return when(raw.rlike(_INTEGER_PATTERN), raw.try_cast(data_type))


def parse_lines(lines_df: DataFrame, export_format: ExportFormat) -> DataFrame:
    """Parse one log's lines into typed columns; invalid lines get nulls and a ``reject_reason``.

    The reason is the first failed check, in order: ``field_count``, ``bad_value`` (a malformed or
    out-of-range number or timestamp), ``missing_key`` (no user or time) and ``bad_action``.
    """
    schema = export_format.fields
    raw_fields = {
        name: get("parts", position) for position, name in enumerate(schema.names)
    }
    parsed_df = (
        lines_df.filter(col("log_name") == export_format.log_name)
        .withColumn("parts", split("line", "\t", len(schema) + 1))
        .withColumns(
            {
                field.name: _parse_field(raw_fields[field.name], field.dataType)
                for field in schema
            }
        )
    )

    malformed = [
        col(name).isNull() & (raw != NULL_MARKER) for name, raw in raw_fields.items()
    ]
    reject_reason = (
        when(~array_size("parts").eqNullSafe(len(schema)), "field_count")
        .when(reduce(or_, malformed), "bad_value")
        .when(col("user_id").isNull() | col("time").isNull(), "missing_key")
    )
    if export_format.actions:
        is_allowed_action = col("action").isin(*export_format.actions).eqNullSafe(True)
        reject_reason = reject_reason.when(~is_allowed_action, "bad_action")

    is_valid = col("reject_reason").isNull()
    return parsed_df.withColumn("reject_reason", reject_reason).select(
        "line_id",
        "file_name",
        "line",
        "reject_reason",
        *[when(is_valid, col(name)).alias(name) for name in schema.names],
    )

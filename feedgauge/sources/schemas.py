"""Declared schemas of the input tables and the schema validation applied on every read."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
STRING = StringType()
DATE, TIMESTAMP = DateType(), TimestampType()

# Values of ``log_name`` that identify the source log in tables combining both.
FEED_LOG = "feed"
MESSAGE_LOG = "messages"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "feed_actions": _build_schema(
        user_id=BIGINT,
        post_id=BIGINT,
        time=TIMESTAMP,
        action=STRING,
        age=INT,
        gender=INT,
        os=STRING,
        source=STRING,
        exp_group=INT,
        received_at=TIMESTAMP,
    ),
    "message_actions": _build_schema(
        user_id=BIGINT,
        receiver_id=BIGINT,
        time=TIMESTAMP,
        age=INT,
        gender=INT,
        os=STRING,
        received_at=TIMESTAMP,
    ),
    "export_lines": _build_schema(
        line_id=BIGINT, log_name=STRING, file_name=STRING, line=STRING
    ),
    "experiments": _build_schema(
        experiment_id=BIGINT,
        title=STRING,
        control_group=INT,
        treatment_group=INT,
        start_date=DATE,
        end_date=DATE,
    ),
    "campaigns": _build_schema(
        campaign_id=BIGINT,
        title=STRING,
        source=STRING,
        cohort_date=DATE,
        spend=DecimalType(12, 2),
    ),
    "job_runs": _build_schema(
        run_id=BIGINT,
        job=STRING,
        scheduled_at=TIMESTAMP,
        attempt=INT,
        started_at=TIMESTAMP,
        state=STRING,
    ),
    "outbox_entries": _build_schema(
        entry_id=BIGINT,
        chat_id=BIGINT,
        kind=STRING,
        ts=TIMESTAMP,
        metric=STRING,
        text=STRING,
        queued_at=TIMESTAMP,
    ),
    "delivery_receipts": _build_schema(
        chat_id=BIGINT,
        kind=STRING,
        ts=TIMESTAMP,
        metric=STRING,
        part_no=INT,
        attempted_at=TIMESTAMP,
        outcome=STRING,
        recorded_at=TIMESTAMP,
    ),
}

# Maps column names in older message logs to their current names.
LEGACY_COLUMN_NAMES = {"reciever_id": "receiver_id"}

_INTEGERS_BY_WIDTH = (ByteType(), ShortType(), INT, BIGINT)


class SchemaError(ValueError):
    """Raised when an input table has a missing column or an incompatible column type."""


def get_declared_schema(table: str, stored_columns: Collection[str]) -> StructType:
    """Return the schema of ``table``, using legacy names where the current ones are not stored."""
    renames = {
        new: old
        for old, new in LEGACY_COLUMN_NAMES.items()
        if new not in stored_columns
    }
    return _build_schema(
        **{
            renames.get(field.name, field.name): field.dataType
            for field in SCHEMAS[table]
        }
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGERS_BY_WIDTH and expected in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(expected)
    return actual == expected


def conform(
    df: DataFrame, table: str, optional_cols: Collection[str] = ()
) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and select the declared columns.

    Integer widening is the only type conversion. An ``event_date`` partition column, which
    must be the UTC date of ``time``, is retained for partition pruning. Columns in
    ``optional_cols`` may be absent.
    """
    df = df.withColumnsRenamed(
        {old: new for old, new in LEGACY_COLUMN_NAMES.items() if new not in df.columns}
    )
    actual_types = {field.name: field.dataType for field in df.schema}
    fields = [
        f
        for f in SCHEMAS[table]
        if f.name in actual_types or f.name not in optional_cols
    ]
    errors = []
    for field in fields:
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected}) is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            errors.append(f"column {field.name} is {actual} instead of {expected}")
    if errors:
        raise SchemaError(f"Cannot read {table}: {'; '.join(errors)}.")

    columns = [col(field.name).cast(field.dataType) for field in fields]
    partition_cols = ["event_date"] if actual_types.get("event_date") == DATE else []
    return df.select(*columns, *partition_cols)

"""Shared operator helpers for document keys, intermediate tables and joining results back."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from feedgauge.llm.sieve import KeyPrefilter
from feedgauge.operators.common.joins import Lookup, fits_broadcast
from feedgauge.session import delete_staged, overridden, stage

# Composite key of two non-null numeric columns that identifies and orders documents.
DOC_KEY = ("doc", "variant")

_MAX_DOC_ID = 2**63 - 1
# Force skew join optimization while materializing a table. The table survives executor loss,
# so its shuffle files can be cleaned up as soon as the write completes.
_MATERIALIZE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
_INTERMEDIATE_TABLES: ContextVar[list[DataFrame]] = ContextVar("stored_on_the_way")


def _key_columns() -> list[Column]:
    doc = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    variant = xxhash64("text", isnull("text"), isnull("doc_id"))
    return [doc.alias("doc"), variant.alias("variant")]


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select only ``DOC_KEY`` and the given columns, so other input columns cannot collide."""
    return docs.select(*_key_columns(), *columns)


def unique_column_name() -> str:
    """Return a random column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a compressed table in the shared staging directory.

    Spark then knows its actual size and broadcasts it only if it is within the session's
    broadcast threshold.
    """
    with overridden(df.sparkSession, _MATERIALIZE_CONF):
        staged_df = stage(df, _PARQUET_OPTIONS)
    _INTERMEDIATE_TABLES.get([]).append(staged_df)
    return staged_df


def stored_alone[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate tables."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        intermediate_tables = []
        token = _INTERMEDIATE_TABLES.set(intermediate_tables)
        try:
            df = compute(*args, **kwargs)
        finally:
            _INTERMEDIATE_TABLES.reset(token)
        result = store(df)
        delete_staged(*intermediate_tables)
        return result

    return wrapper


def _estimate_memory_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            2 * slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        sizes = transform(
            value,
            lambda element: _estimate_memory_bytes(element, data_type.elementType),
        )
        return coalesce(
            aggregate(sizes, 3 * slot_bytes, lambda total, size: total + size),
            slot_bytes,
        )
    if isinstance(data_type, StringType | BinaryType):
        return 2 * slot_bytes + coalesce(octet_length(value), lit(0))
    return slot_bytes


def build_group_lookup(groups_df: DataFrame) -> Lookup:
    """Estimate a materialized group table's size so ``join_lookup`` can broadcast or salt it."""
    row_bytes = _estimate_memory_bytes(struct(*groups_df.columns), groups_df.schema)
    row_count, total_bytes = groups_df.agg(count("*"), F.sum(row_bytes)).first()
    can_broadcast = fits_broadcast(
        groups_df.sparkSession, row_count, len(groups_df.columns), total_bytes or 0
    )
    return Lookup(groups_df, can_broadcast)


def with_struct_fields(docs: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    struct_name = unique_column_name()
    packed = docs.withColumn(struct_name, fields)
    field_names = packed.schema[struct_name].dataType.names
    return packed.drop(*field_names).select("*", f"{struct_name}.*").drop(struct_name)


def _joined(
    docs: DataFrame, annotations_df: DataFrame, struct_name: str, how: str
) -> DataFrame:
    join_keys = [unique_column_name() for _ in DOC_KEY]
    payload = struct(
        *(column for column in annotations_df.columns if column not in DOC_KEY)
    )
    packed = annotations_df.select(*DOC_KEY, payload).toDF(*join_keys, struct_name)
    return (
        docs.withColumns(dict(zip(join_keys, _key_columns())))
        .join(packed, join_keys, how)
        .drop(*join_keys)
    )


def annotate_documents(
    docs: DataFrame,
    annotations_df: DataFrame,
    build_fields: Callable[[Column], Column] = lambda annotation: annotation,
    sparse: bool = False,
) -> DataFrame:
    """Left-join ``annotations_df`` to the documents and add the columns from ``build_fields``.

    ``annotations_df`` must be materialized and have at most one row per ``DOC_KEY``.
    ``build_fields`` receives its non-key columns as a struct, or null for an unmatched document.
    With ``sparse``, the documents are scanned twice so that most unmatched ones skip the shuffle.
    """
    struct_name = unique_column_name()
    if sparse:
        prefilter = KeyPrefilter(annotations_df.select(*DOC_KEY))
        key_columns = _key_columns()
        joined = _joined(
            prefilter.passed(docs, key_columns), annotations_df, struct_name, "left"
        )
        joined = joined.union(
            prefilter.stopped(docs, key_columns).withColumn(struct_name, lit(None))
        )
    else:
        joined = _joined(docs, annotations_df, struct_name, "left")
    return with_struct_fields(joined, build_fields(col(struct_name))).drop(struct_name)


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is in the materialized ``keys`` table."""
    return _joined(docs, keys.select(*DOC_KEY), unique_column_name(), "left_semi")

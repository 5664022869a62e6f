"""Parquet output tables and idempotent write operations that make jobs safe to retry."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, str_to_map
from pyspark.sql.types import StructType

from feedgauge.session import materialize, create_parameter_df, new_scratch_path
from feedgauge.sources import files

_INSERT_ID = "insert_id"
_FOLDER_PROPERTY = "feedgauge.folder"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A table definition: directory name, DDL schema and partition columns.

    Partition columns hold dates, numbers or library-defined labels, never text from the logs.
    A table with a ``key`` is append-only and written through ``Warehouse.insert_missing``; a
    row's key must determine its partition. If concurrent runs insert the same key, readers see
    only the rows of the insert that started first.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    @property
    def layout(self) -> tuple[str, ...]:
        """Physical partition columns. Each insert gets its own partition to allow concurrency."""
        return (*self.partition_by, _INSERT_ID) if self.key else self.partition_by

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def first_insert(self) -> str:
        """SQL window expression for the earliest insert ID of a row's key."""
        window_keys = ", ".join(dict.fromkeys((*self.partition_by, *self.key)))
        return f"min({_INSERT_ID}) OVER (PARTITION BY {window_keys})"

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the table schema, raising if a column is missing."""
        return df.select(self.schema.names).to(self.schema)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition paths of ``df``, such as ``event_date=2022-09-18``."""
        return {
            "/".join(f"{name}={value}" for name, value in partition.asDict().items())
            for partition in df.select(*self.partition_by).distinct().collect()
        }


def new_scratch_table_name(table: Table) -> str:
    """Generate a unique catalog name for a table in a scratch warehouse."""
    return f"{table.name}_{uuid.uuid4().hex}"


def _top_level_partition_dirs(table: Table, values: Collection[object]) -> list[str]:
    return [f"{table.partition_by[0]}={value}" for value in values]


def _quote_identifier(catalog_name: str) -> str:
    return ".".join(
        "`" + part.replace("`", "``") + "`" for part in catalog_name.split(".")
    )


class Warehouse:
    """A directory with one subdirectory per table, on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared directory, for runs with temporary output."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, colocated with the tables it writes."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def create(self, table: Table) -> None:
        """Create the table if it does not exist. Every write calls this automatically."""
        files.make_dirs(self.spark, self.path(table))

    def register(self, table: Table, catalog_name: str) -> DataFrame:
        """Expose the table's current rows to SQL, creating the table and catalog entry if needed.

        No data is loaded, so any session can register a table written by another. A keyed table
        is registered as a view over ``<name>_inserts`` that keeps each key's earliest insert.
        """
        self.create(table)
        physical_name = f"{catalog_name}_inserts" if table.key else catalog_name
        columns = (
            f"{table.columns}, {_INSERT_ID} STRING" if table.key else table.columns
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.layout)})" if table.layout else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote_identifier(physical_name)} ({columns}) USING parquet {partition_clause} "
            f"LOCATION :path TBLPROPERTIES ({_FOLDER_PROPERTY} = :path)",
            args={"path": self.path(table)},
        )
        properties = dict(
            self.spark.sql(
                f"SHOW TBLPROPERTIES {_quote_identifier(physical_name)}"
            ).collect()
        )
        if properties.get(_FOLDER_PROPERTY) != self.path(table):
            raise ValueError(
                f"{physical_name} already names a table other than {self.path(table)}."
            )
        if table.layout:
            self.spark.catalog.recoverPartitions(_quote_identifier(physical_name))
        self.spark.catalog.refreshTable(_quote_identifier(physical_name))
        if table.key:
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {_quote_identifier(catalog_name)} AS "
                f"SELECT {', '.join(table.schema.names)} "
                f"FROM (SELECT *, {table.first_insert} AS winner FROM {_quote_identifier(physical_name)}) "
                f"WHERE {_INSERT_ID} = winner"
            )
        return self.spark.table(_quote_identifier(catalog_name)).select(
            table.schema.names
        )

    def read(self, table: Table, only: Collection[object] | None = None) -> DataFrame:
        """Read the table's current rows, or an empty DataFrame if it does not exist.

        ``only`` restricts the read to these values of the first partition column. Other
        partitions are never listed, which keeps micro-batches fast as history grows.
        """
        df = self._scan(
            table, None if only is None else _top_level_partition_dirs(table, only)
        )
        if table.key:
            df = df.withColumn("winner", expr(table.first_insert))
            df = df.filter(col(_INSERT_ID) == col("winner"))
        return df.select(table.schema.names)

    def _scan(self, table: Table, partitions: Collection[str] | None) -> DataFrame:
        """Read the given partition directories (all if ``None``) without deduplicating."""
        base_path = self.path(table)
        schema = StructType(table.schema.fields.copy())
        if table.key:
            schema.add(_INSERT_ID, "string")
        requested_paths = (
            [base_path]
            if partitions is None
            else [f"{base_path}/{partition}" for partition in partitions]
        )
        existing_paths = [
            path for path in requested_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return create_parameter_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*existing_paths)
        )

    def _filled_partitions(self, table: Table, predicate: Column) -> set[str]:
        """Return non-empty partitions matching ``predicate``, without listing files in others."""
        pattern = "/".join(f"{name}=*" for name in table.partition_by)
        partition_dirs = files.glob_relative_paths(
            self.spark, self.path(table), pattern
        )
        if not partition_dirs:
            return set()
        values = str_to_map("folder", lit("/"), lit("="))
        partition_cols = {
            key: values[key].cast(table.schema[key].dataType)
            for key in table.partition_by
        }
        partitions_df = create_parameter_df(
            self.spark, zip(partition_dirs), "folder STRING"
        ).withColumns(partition_cols)
        matching_dirs = [
            row.folder
            for row in partitions_df.filter(predicate).select("folder").collect()
        ]
        return (
            table.partitions_of(self._scan(table, matching_dirs))
            if matching_dirs
            else set()
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(table, table.conform(df), "static")

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(table, table.conform(df), "dynamic")

    def replace_where(self, table: Table, df: DataFrame, predicate: Column) -> None:
        """Overwrite the partitions matching ``predicate`` with ``df``.

        Unlike ``replace_partitions``, this also truncates matching partitions with no new rows.
        """
        stale_partitions = self._filled_partitions(table, predicate)
        if stale_partitions:
            df = materialize(df)
            stale_partitions -= table.partitions_of(df)
        self.replace_partitions(table, df)
        for partition in stale_partitions:
            logger.warning(
                "Emptying %s/%s, which has no rows any more", table.name, partition
            )
            empty_df = create_parameter_df(self.spark, [], table.schema).drop(
                *table.partition_by
            )
            empty_df.write.mode("overwrite").parquet(f"{self.path(table)}/{partition}")

    def insert_missing(self, table: Table, df: DataFrame) -> None:
        """Insert rows with new keys, using null-safe equality. Existing rows are never updated.

        Only partitions present in ``df`` are scanned, which requires evaluating ``df`` twice.
        """
        insert_id = f"i{time.time_ns():020d}-{uuid.uuid4().hex}"
        df, partitions = table.conform(df), None
        if table.partition_by:
            values = df.select(table.partition_by[0]).distinct().collect()
            partitions = _top_level_partition_dirs(table, [row[0] for row in values])
        existing_df = self._scan(table, partitions).alias("stored")
        join_condition = [
            col(f"new.{name}").eqNullSafe(col(f"stored.{name}")) for name in table.key
        ]
        new_df = df.alias("new").join(existing_df, join_condition, "left_anti")
        self._write(table, new_df.withColumn(_INSERT_ID, lit(insert_id)), "dynamic")

    def _write(self, table: Table, df: DataFrame, overwrite_mode: str) -> None:
        start_time = time.monotonic()
        self.create(table)
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        writer = df.hint("rebalance", *table.layout).write.partitionBy(*table.layout)
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self.path(table))
        logger.info(
            "Wrote %s in %.1f s", self.path(table), time.monotonic() - start_time
        )

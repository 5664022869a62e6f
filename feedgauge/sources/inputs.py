"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from feedgauge.functions.periods import ALL_TIME, Period, filter_by_period
from feedgauge.sources import files
from feedgauge.sources.schemas import SCHEMAS, SchemaError, conform, get_declared_schema


class Inputs:
    """Input tables under a base path, each a file or directory named ``<table>.<format>``.

    Tables are loaded and their schemas validated on first use. ``elsewhere`` overrides the
    location of individual tables, such as the compacted feed. ``files_per_batch`` limits the
    number of files a stream reads per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        files_per_batch: int | None = None,
        elsewhere: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.file_format = file_format
        self.elsewhere = dict(elsewhere or {})
        if unknown_tables := self.elsewhere.keys() - SCHEMAS.keys():
            raise ValueError(
                f"Unknown input tables: {', '.join(sorted(unknown_tables))}."
            )
        self.stream_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )

    @cached_property
    def feed(self) -> DataFrame:
        """One row per view or like."""
        return self.table("feed_actions")

    @cached_property
    def messages(self) -> DataFrame:
        """One row per message sent."""
        return self.table("message_actions")

    @cached_property
    def export_lines(self) -> DataFrame:
        """One row per line of the tab-separated log exports."""
        return self.table("export_lines")

    @cached_property
    def experiments(self) -> DataFrame:
        """One row per registered two-arm experiment."""
        return self.table("experiments")

    @cached_property
    def campaigns(self) -> DataFrame:
        """One row per acquisition campaign."""
        return self.table("campaigns")

    @cached_property
    def job_runs(self) -> DataFrame:
        """One row per attempt of a scheduled job."""
        return self.table("job_runs")

    @cached_property
    def outbox_entries(self) -> DataFrame:
        """One row per insert of a report or alert into a chat's outbox."""
        return self.table("outbox_entries")

    @cached_property
    def delivery_receipts(self) -> DataFrame:
        """One row per receipt for a delivery attempt of a message part."""
        return self.table("delivery_receipts")

    def logs(self, period: Period = ALL_TIME) -> tuple[DataFrame, DataFrame]:
        """Return the feed and message logs filtered to ``period``."""
        return filter_by_period(self.feed, period), filter_by_period(
            self.messages, period
        )

    def feed_stream(self) -> DataFrame:
        return self.stream("feed_actions")

    def message_stream(self) -> DataFrame:
        return self.stream("message_actions")

    def table(self, name: str) -> DataFrame:
        """Read an input table and validate it against its declared schema."""
        return conform(self._open(name), name)

    def by_file(self, name: str) -> DataFrame | None:
        """Read a table with ``file_path`` and ``file_id`` columns; None if it is not file-based.

        A rewritten file gets a new ID. Filters on the ID prune entire files.
        """
        metadata_cols = [
            f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time")
        ]
        df = self.table(name)
        try:
            return df.select(
                "*", metadata_cols[0], xxhash64(*metadata_cols).alias("file_id")
            )
        except AnalysisException as error:
            if not error.getCondition().startswith("UNRESOLVED_COLUMN"):
                raise
            return None

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        return conform(self._open_stream(name), name)

    def _place(self, name: str) -> str:
        return self.elsewhere.get(name, f"{self.location}/{name}.{self.file_format}")

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.format(self.file_format).load(self._place(name))

    def _open_stream(self, name: str) -> DataFrame:
        schema = self._stream_schema(name)
        path = self._place(name)
        if files.is_file(self.spark, path):
            # File streams only accept directories and globs, so wrap a single file in a glob.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        reader = self.spark.readStream.format(self.file_format).options(
            **self.stream_options
        )
        return reader.schema(schema).load(path)

    def _stream_schema(self, name: str) -> StructType:
        """Return the declared schema after validating any existing files against it."""
        try:
            existing_df = self._open(name)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return SCHEMAS[name]
        conform(existing_df, name)
        return get_declared_schema(name, existing_df.columns)


class CatalogInputs(Inputs):
    """Input tables in a catalog database; ``location`` is its name, such as ``lake.app``."""

    def _place(self, name: str) -> str:
        return self.elsewhere.get(name, f"{self.location}.{name}")

    def _open(self, name: str) -> DataFrame:
        return self.spark.table(self._place(name))

    def _open_stream(self, name: str) -> DataFrame:
        return self.spark.readStream.options(**self.stream_options).table(
            self._place(name)
        )


class SuppliedInputs(Inputs):
    """Input tables supplied by the caller as DataFrames, for example from JDBC.

    All schemas are validated up front so that jobs fail fast. A source database may omit
    ``OPTIONAL_COLUMNS``, which the slice, report and alert jobs do not need.
    """

    OPTIONAL_COLUMNS = ("received_at", "post_id", "exp_group")

    def __init__(self, spark: SparkSession, **tables: DataFrame) -> None:
        super().__init__(spark, "supplied", elsewhere=dict.fromkeys(tables, "supplied"))
        self.tables = {
            name: conform(df, name, self.OPTIONAL_COLUMNS)
            for name, df in tables.items()
        }

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise SchemaError(f"Cannot read {name}: it was not supplied.")
        return self.tables[name]

    def by_file(self, name: str) -> None:
        return None

    def stream(self, name: str) -> DataFrame:
        if not self.table(name).isStreaming:
            raise SchemaError(f"Cannot stream {name}: it was supplied as a batch.")
        return self.table(name)

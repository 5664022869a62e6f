"""Shared streaming helpers for query startup, stateful counts and idempotent batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from feedgauge.functions import measures
from feedgauge.functions.periods import collect_distinct_dates
from feedgauge.functions.times import week_start
from feedgauge.operators.common.reshape import union_by_name
from feedgauge.session import is_local, overridden
from feedgauge.sources.warehouse import Table, Warehouse

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_CHUNKS_PER_AGGREGATION = 50
_DEFAULT_PAGE_DATE = date(1970, 1, 1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for triggers, windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def start_stream(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a stream from its checkpoint, triggered every ``interval`` or with ``availableNow``.

    A stream keeps one state store per shuffle partition for its lifetime. Spark's default of 200
    only adds overhead in local mode, so local runs use one per core unless configured otherwise.
    """
    spark = warehouse.spark
    trigger = (
        {"processingTime": format_duration(interval)}
        if interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).options(
        checkpointLocation=warehouse.stream_checkpoint(name)
    )
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or not is_local(spark):
        return writer.start()
    with overridden(
        spark, {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        return writer.start()


def start_foreach_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    output_mode: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` for every micro-batch.

    On restart, Spark replays the uncommitted batch with the same rows and ID, so
    ``process_batch`` must be idempotent.
    """

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams. The stateful part of the batch is already
        # planned here, so restore the setting: the downstream writes need it to size their files.
        with overridden(
            batch_df.sparkSession,
            {_AQE_ENABLED_KEY: warehouse.spark.conf.get(_AQE_ENABLED_KEY)},
        ):
            process_batch(batch_df, batch_id)

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_with_aqe
    )
    return start_stream(writer, warehouse, name, interval)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a batch, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def aggregate_running_counts(
    rows: DataFrame, keys: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Maintain running sums of ``counters`` per key in Spark's state store.

    Unlike streaming deduplication, a sum is partially aggregated before the shuffle, so a hot key
    does not overload one task. The micro-batch's input rows are unioned with the updated totals;
    read each batch with ``get_counts_before_and_after``.
    """
    totals_df = rows.groupBy(*keys).agg(*measures.sum_columns(*counters))
    increments_df = rows.select(
        *keys, *[col(name).alias(f"{name}_added") for name in counters]
    )
    return union_by_name(totals_df, increments_df)


def get_counts_before_and_after(
    batch_df: DataFrame, keys: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Return each counter and ``<counter>_before`` per key in an ``aggregate_running_counts`` batch."""
    previous_counts = [
        (F.sum(name) - F.sum(f"{name}_added")).alias(f"{name}_before")
        for name in counters
    ]
    counts_df = batch_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counters], *previous_counts
    )
    # Keys evicted by the watermark still have input rows but no running total.
    return counts_df.filter(col(counters[0]).isNotNull())


def pre_aggregate_counts(rows: DataFrame, count_col: str) -> DataFrame:
    """Combine identical streaming rows within each task, storing their count in ``count_col``.

    Streaming joins and deduplication do no map-side aggregation before their shuffle. This
    reduces a hot key to a few rows per task before it reaches them.
    """
    keys = rows.columns

    def aggregate_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(record_batches, _MAX_CHUNKS_PER_AGGREGATION):
            grouped = pa.Table.from_batches(batch_group).group_by(
                keys, use_threads=False
            )
            counts = grouped.aggregate([([], "count_all")])
            yield from counts.rename_columns([*keys, count_col]).to_batches()

    return rows.mapInArrow(
        aggregate_partition,
        StructType([*rows.schema, StructField(count_col, LongType())]),
    )


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears."""
    return pre_aggregate_counts(rows, "copies").drop("copies").dropDuplicates()


def define_totals_table(name: str, columns: str) -> Table:
    """Define a table for ``merge_into_totals``; ``columns`` is the DDL for its keys and sums."""
    metadata_columns = "changed_in BIGINT, page DATE, slot INT"
    return Table(name, f"{columns}, {metadata_columns}", partition_by=("page", "slot"))


def _read_pages_as_of_batch(
    warehouse: Warehouse, totals_table: Table, pages: list[date], batch_id: int
) -> DataFrame:
    """Read each page's latest slot written at or before ``batch_id``."""
    written_in = col("written_in")
    return (
        warehouse.read(totals_table, only=pages)
        .repartition("page")
        .withColumn(
            "written_in", F.max("changed_in").over(Window.partitionBy("page", "slot"))
        )
        .filter(written_in <= batch_id)
        .withColumn("latest", F.max(written_in).over(Window.partitionBy("page")))
        .filter(written_in == col("latest"))
        .select(totals_table.schema.names)
    )


def merge_into_totals(
    warehouse: Warehouse,
    totals_table: Table,
    deltas_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    date_col: Column | None = None,
) -> DataFrame:
    """Idempotently add a batch's deltas to a totals table, and return the affected pages.

    A page is a partition holding one week of keys by ``date_col``, so the amount rewritten per
    batch does not grow with history. Without ``date_col`` there is a single page, which is always
    returned. Each page alternates between two slots, so a replayed batch starts from the same
    totals wherever its first attempt stopped. ``changed_in`` is the last batch that updated a row.
    """
    sum_cols = [
        name
        for name in totals_table.schema.names
        if name not in (*keys, "changed_in", *totals_table.layout)
    ]
    page = lit(_DEFAULT_PAGE_DATE) if date_col is None else week_start(date_col)
    batch_totals_df = deltas_df.groupBy(*keys, page.alias("page")).agg(
        *measures.sum_columns(*sum_cols)
    )
    with cached(
        batch_totals_df.withColumn("changed_in", lit(batch_id))
    ) as batch_totals_df:
        pages = collect_distinct_dates(batch_totals_df, "page")
        previous_df = _read_pages_as_of_batch(
            warehouse, totals_table, pages, batch_id - 1
        )
        next_slot = coalesce(1 - F.max("slot").over(Window.partitionBy("page")), lit(0))
        updated_df = (
            union_by_name(batch_totals_df, previous_df)
            .withColumn("slot", next_slot)
            .groupBy(*keys, "page", "slot")
            .agg(
                *measures.sum_columns(*sum_cols),
                F.max("changed_in").alias("changed_in"),
            )
        )
        warehouse.replace_partitions(totals_table, updated_df)
    return _read_pages_as_of_batch(
        warehouse,
        totals_table,
        [_DEFAULT_PAGE_DATE] if date_col is None else pages,
        batch_id,
    )


def filter_changed_days(totals_df: DataFrame, batch_id: int) -> DataFrame:
    """Filter ``merge_into_totals`` output to event dates with any key updated by the batch."""
    changed_dates_df = totals_df.filter(col("changed_in") == batch_id).select(
        "event_date"
    )
    return totals_df.join(changed_dates_df, "event_date", "left_semi")

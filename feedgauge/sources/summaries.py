"""Summary tables over the whole feed, updated incrementally from new rows.

The maximum arrival time is not a safe high-water mark, since a file that lands later can contain
equally old or older rows. Instead, a ledger table tracks merge progress per file. The summary and
ledger alternate between two slot partitions, and an update commits when its ledger is written.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from feedgauge.functions.periods import Period
from feedgauge.operators.common.joins import join_lookup
from feedgauge.session import create_parameter_df
from feedgauge.sources.inputs import Inputs
from feedgauge.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "file_id BIGINT, file_path STRING, first BIGINT, last BIGINT, merged_through BIGINT"
)


class _LedgerEntry(NamedTuple):
    """A file's first, last and latest merged arrival times, in epoch microseconds."""

    file_id: int
    file_path: str
    first: int
    last: int
    merged_through: int

    def is_ahead_of(self, previous: _LedgerEntry | None) -> bool:
        return previous is None or self.merged_through > previous.merged_through


class SummaryUpdate(NamedTuple):
    """Merge inputs: the existing summary (``known``), the ``new`` rows and the ``log`` to date."""

    known: DataFrame
    new: DataFrame
    log: DataFrame


def _filter_pending_files(
    log_df: DataFrame, ledger: dict[int, _LedgerEntry]
) -> DataFrame:
    merged_ids = [str(e.file_id) for e in ledger.values() if e.merged_through == e.last]
    return (
        log_df.filter(f"file_id NOT IN ({', '.join(merged_ids)})")
        if merged_ids
        else log_df
    )


def _filter_unmerged_rows(df: DataFrame, ledger: dict[int, _LedgerEntry]) -> DataFrame:
    """Drop rows already merged by an update with an earlier cutoff."""
    partial_files = [
        (e.file_id, e.merged_through)
        for e in ledger.values()
        if e.merged_through < e.last
    ]
    if not partial_files:
        return df
    progress_df = create_parameter_df(
        df.sparkSession, partial_files, "file_id BIGINT, mark BIGINT"
    )
    is_merged = unix_micros("received_at") <= col("mark")
    return join_lookup(df, progress_df, ["file_id"], "left").filter(
        ~is_merged.eqNullSafe(True)
    )


def _collect_ledger_entries(
    df: DataFrame, until: datetime | None
) -> list[_LedgerEntry]:
    """Collect one entry per file with rows received before ``until``.

    The result is no larger than Spark's own file listing, so it is safe to collect.
    """
    arrival = unix_micros("received_at")
    eligible_arrival = when(Period(None, until).holds("received_at"), arrival)
    file_stats_df = df.groupBy("file_id", "file_path").agg(
        F.min(arrival), F.max(arrival), F.max(eligible_arrival)
    )
    return [_LedgerEntry(*row) for row in file_stats_df.dropna().collect()]


def _was_rewritten(
    log_df: DataFrame,
    ledger: dict[int, _LedgerEntry],
    pending_entries: list[_LedgerEntry],
) -> bool:
    """Check whether new files overlap in time with removed merged files, e.g. after compaction."""

    def normalize_path(path: str) -> str:
        return re.sub(":/+", ":/", path, count=1)

    new_entries = [entry for entry in pending_entries if entry.file_id not in ledger]
    if not new_entries or not ledger:
        return False
    unchanged_paths = set(map(normalize_path, log_df.inputFiles())) - {
        normalize_path(entry.file_path) for entry in new_entries
    }
    min_new_arrival = min(entry.first for entry in new_entries)
    removed_entries = (
        entry
        for entry in ledger.values()
        if normalize_path(entry.file_path) not in unchanged_paths
    )
    return any(entry.last >= min_new_arrival for entry in removed_entries)


@dataclass(frozen=True)
class IncrementalSummary:
    """A persisted feed summary and the merge function that updates it."""

    name: str
    columns: str
    merge: Callable[[SummaryUpdate], DataFrame]

    @property
    def table(self) -> Table:
        return Table(self.name, f"{self.columns}, slot INT", partition_by=("slot",))

    @property
    def ledger(self) -> Table:
        columns = f"{_LEDGER_SCHEMA}, update_no BIGINT, slot INT"
        return Table(f"{self.name}_ledger", columns, partition_by=("slot",))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the summary as of the last committed update."""
        return self._after(warehouse, self._progress(warehouse)[0])

    def catch_up(
        self, inputs: Inputs, warehouse: Warehouse, until: datetime | None = None
    ) -> DataFrame:
        """Merge each row received before ``until`` exactly once, and return the summary.

        Fully merged files are not read again and may expire. If merged rows reappear in new
        files, or the feed is not file-based, the summary is rebuilt from all rows. Do not run
        concurrent updates of the same summary.
        """
        update_no, ledger = self._progress(warehouse)
        log_df = inputs.by_file("feed_actions")
        if log_df is None:
            update = self._afresh(warehouse, inputs.feed, until)
            return self._store(warehouse, update_no + 1, update)

        pending_df = _filter_pending_files(log_df, ledger)
        pending_entries = _collect_ledger_entries(pending_df, until)
        if _was_rewritten(log_df, ledger, pending_entries):
            logger.warning("The feed was rewritten, so %s is built afresh", self.name)
            update = self._afresh(warehouse, log_df, until)
            return self._store(
                warehouse,
                update_no + 1,
                update,
                *_collect_ledger_entries(log_df, until),
            )

        summary_df = self._after(warehouse, update_no)
        updated_entries = {
            e.file_id: e
            for e in pending_entries
            if e.is_ahead_of(ledger.get(e.file_id))
        }
        if not updated_entries:
            return summary_df
        entries = (ledger | updated_entries).values()
        high_water_mark = timestamp_micros(
            lit(max(entry.merged_through for entry in entries))
        )
        new_df = _filter_unmerged_rows(
            pending_df.filter(Period(None, until).holds("received_at")), ledger
        )
        update = SummaryUpdate(
            summary_df, new_df, log_df.filter(col("received_at") <= high_water_mark)
        )
        return self._store(warehouse, update_no + 1, update, *entries)

    def _progress(self, warehouse: Warehouse) -> tuple[int, dict[int, _LedgerEntry]]:
        """Return the last committed update number (0 if none) and its ledger."""
        rows = warehouse.read(self.ledger).collect()
        update_no = max((row.update_no for row in rows), default=0)
        latest_rows = [
            row
            for row in rows
            if row.update_no == update_no and row.file_id is not None
        ]
        return update_no, {
            row.file_id: _LedgerEntry(*row[: len(_LedgerEntry._fields)])
            for row in latest_rows
        }

    def _after(self, warehouse: Warehouse, update_no: int) -> DataFrame:
        return warehouse.read(
            self.table, only=[update_no % 2] if update_no else []
        ).drop("slot")

    def _afresh(
        self, warehouse: Warehouse, log_df: DataFrame, until: datetime | None
    ) -> SummaryUpdate:
        received_df = log_df.filter(Period(None, until).holds("received_at"))
        return SummaryUpdate(self._after(warehouse, 0), received_df, received_df)

    def _store(
        self,
        warehouse: Warehouse,
        update_no: int,
        update: SummaryUpdate,
        *entries: _LedgerEntry,
    ) -> DataFrame:
        metadata_cols = {"update_no": lit(update_no), "slot": lit(update_no % 2)}
        in_slot = col("slot") == metadata_cols["slot"]
        warehouse.replace_where(
            self.table, self.merge(update).withColumns(metadata_cols), in_slot
        )
        # An update with no files writes a null placeholder entry to record its update number.
        ledger_df = create_parameter_df(
            warehouse.spark,
            entries or [[None] * len(_LedgerEntry._fields)],
            _LEDGER_SCHEMA,
        )
        warehouse.replace_partitions(self.ledger, ledger_df.withColumns(metadata_cols))
        return self._after(warehouse, update_no)

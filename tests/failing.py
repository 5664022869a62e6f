"""Fault injection helpers that simulate a job or stream crashing on a given write or read."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from feedgauge.sources.warehouse import Table, Warehouse


class PlannedStop(Exception):
    """Failure deliberately injected by a test."""


@contextmanager
def stop_at_write(target: Table, after: bool = False) -> Iterator[None]:
    """Raise ``PlannedStop`` before any write to ``target``, or after it if ``after`` is set."""
    original_write = Warehouse._write

    def failing_write(warehouse, table, *args):
        if table != target or after:
            original_write(warehouse, table, *args)
        if table == target:
            raise PlannedStop(table.name)

    with mock.patch.object(Warehouse, "_write", failing_write):
        yield


@contextmanager
def unreadable(file: Path) -> Iterator[None]:
    """Temporarily corrupt a file so that reads fail, preserving its size and timestamps."""
    original_content = file.read_bytes()
    original_stat = file.stat()

    def overwrite(data: bytes) -> None:
        file.write_bytes(data)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    overwrite(bytes(len(original_content)))
    try:
        yield
    finally:
        overwrite(original_content)

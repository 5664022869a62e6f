"""A hashed-key bitmap that prefilters a large table to reduce the shuffle of a selective join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    conv,
    getbit,
    lit,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

# Spark bitmaps have a fixed size, so the filter is split into pages, capped at 64 MB in total.
_PAGE_BITS = 1 << 15
_MAX_PAGES = 1 << 14
_BITS_PER_KEY = 32


class KeyPrefilter:
    """Approximate join key filter with no false negatives and about 1 in 30 false positives.

    The false positive rate rises beyond 16 million keys. Always follow it with an exact join.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        """Build the filter from ``keys_df``, the key columns of a materialized table."""
        key_count = keys_df.count()
        self.page_count = min(_MAX_PAGES, 1 + key_count * _BITS_PER_KEY // _PAGE_BITS)
        self.is_full = key_count > self.page_count * _PAGE_BITS
        page, bit = self._place(keys_df.columns)
        self.pages = keys_df.groupBy(page.alias("page")).agg(
            bitmap_construct_agg(bit).alias("bits")
        )

    def _place(self, key: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash = xxhash64(*key)
        return shiftrightunsigned(key_hash, 32) % self.page_count, key_hash.bitwiseAND(
            _PAGE_BITS - 1
        )

    def _joined(
        self, rows: DataFrame, key: Sequence[Column | str], how: str
    ) -> DataFrame:
        page, bit = self._place(
            [rows[col] if isinstance(col, str) else col for col in key]
        )
        pages_df = self.pages.toDF(*self.pages.columns)
        byte = substring(pages_df["bits"], (shiftright(bit, 3) + 1).cast("int"), 1)
        is_set = (
            getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
        )
        return rows.join(broadcast(pages_df), (page == pages_df["page"]) & is_set, how)

    def passed(self, rows: DataFrame, key: Sequence[Column | str]) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter."""
        return rows if self.is_full else self._joined(rows, key, "left_semi")

    def stopped(self, rows: DataFrame, key: Sequence[Column | str]) -> DataFrame:
        """Return the rows that ``passed`` filters out."""
        return (
            rows.filter(lit(False))
            if self.is_full
            else self._joined(rows, key, "left_anti")
        )

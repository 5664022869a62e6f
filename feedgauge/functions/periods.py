"""Event-time ranges and filters that support predicate pushdown."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_date

from feedgauge.functions.times import DAY, as_utc, utc_date

# Maximum number of dates to push down to the scan as individual time-range predicates.
_MAX_PUSHDOWN_DATES = 16


@dataclass(frozen=True)
class Period:
    """A half-open UTC interval ``[start, end)``. ``None`` means unbounded on that side."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        for bound in ("start", "end"):
            if getattr(self, bound) is not None:
                object.__setattr__(self, bound, as_utc(getattr(self, bound)))
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"A period cannot end ({self.end}) before it starts ({self.start})."
            )

    def __str__(self) -> str:
        return f"{self.first_day or ''}..{self.last_day or ''}"

    @classmethod
    def days(cls, first_day: date | None, last_day: date | None) -> Period:
        """Create a period of full UTC days from ``first_day`` to ``last_day``, inclusive."""
        return cls(first_day, None if last_day in (None, date.max) else last_day + DAY)

    @classmethod
    def before(cls, cutoff: date | datetime) -> Period:
        """Create a period covering all history before ``cutoff``."""
        return cls(None, as_utc(cutoff))

    @classmethod
    def trailing(cls, run_date: date, days: int) -> Period:
        """Create a period covering the last ``days`` full days before ``run_date``."""
        return cls.days(run_date - days * DAY, run_date - DAY)

    @property
    def first_day(self) -> date | None:
        return self.start and self.start.date()

    @property
    def last_day(self) -> date | None:
        return self.end and (self.end - timedelta(microseconds=1)).date()

    def whole_days(self) -> Period:
        """Return the period expanded to UTC day boundaries."""
        return Period.days(self.first_day, self.last_day)

    def holds(self, time_col: str = "time") -> Column:
        """Return a predicate matching timestamps within the period."""
        predicate = lit(True)
        if self.start:
            predicate &= col(time_col) >= lit(self.start)
        if self.end:
            predicate &= col(time_col) < lit(self.end)
        return predicate

    def touches(self, date_col: str = "event_date") -> Column:
        """Return a predicate matching dates that overlap the period."""
        predicate = lit(True)
        if self.start:
            predicate &= col(date_col) >= lit(self.first_day)
        if self.end:
            predicate &= col(date_col) <= lit(self.last_day)
        return predicate


ALL_TIME = Period()


def filter_by_period(events_df: DataFrame, period: Period) -> DataFrame:
    """Return the events in ``period``, pruning partitions if the input is partitioned by date."""
    if "event_date" in events_df.columns:
        events_df = events_df.filter(period.touches())
    return events_df.filter(period.holds())


def is_in_dates(date_col: Column, dates: Collection[date]) -> Column:
    """Return a predicate matching rows where ``date_col`` is one of ``dates``."""
    return unix_date(date_col).isin([(day - date(1970, 1, 1)).days for day in dates])


def filter_by_dates(events_df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the events that occurred on any of ``dates``."""
    if "event_date" in events_df.columns:
        return events_df.filter(is_in_dates(col("event_date"), dates))
    if len(dates) > _MAX_PUSHDOWN_DATES:
        return filter_by_period(events_df, Period.days(min(dates), max(dates))).filter(
            is_in_dates(utc_date(), dates)
        )
    return events_df.filter(
        reduce(or_, [Period.days(day, day).holds() for day in dates], lit(False))
    )


def collect_distinct_dates(
    df: DataFrame, date_col: Column | str = "event_date"
) -> list[date]:
    """Collect the sorted distinct dates to the driver. One value per day keeps the result small."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())

"""Pickup time periods that a run reads and overwrites: a half-open window or a set of days."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from farelane.functions import isin_large_list
from farelane.functions.times import timestamp_lit

TimestampLike = str | date | datetime

ONE_DAY = timedelta(days=1)


def as_utc(moment: TimestampLike) -> datetime:
    """Convert an ISO 8601 string, date or datetime to a naive UTC datetime."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time.min)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


@dataclass(frozen=True)
class RunWindow:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def of(cls, start: TimestampLike | None, end: TimestampLike | None) -> RunWindow:
        if not start or not end:
            raise ValueError("a run needs both a start and an end")
        return cls(as_utc(start), as_utc(end))

    @classmethod
    def of_day(cls, day: TimestampLike) -> RunWindow:
        midnight = as_utc(as_utc(day).date())
        return cls(midnight, midnight + ONE_DAY)

    @property
    def label(self) -> str:
        return f"{self.start:%Y%m%dT%H%M%S}-{self.end:%Y%m%dT%H%M%S}"

    @property
    def days(self) -> list[date]:
        """All calendar days that overlap the window."""
        if self.end <= self.start:
            return []
        first_day = self.start.date()
        last_day = (self.end - timedelta.resolution).date()
        return [
            first_day + offset * ONE_DAY
            for offset in range((last_day - first_day).days + 1)
        ]

    @property
    def partial_days(self) -> list[date]:
        """The days only partially covered by the window (at most two)."""
        return [
            day
            for day in self.days
            if as_utc(day) < self.start or as_utc(day + ONE_DAY) > self.end
        ]

    @property
    def months(self) -> list[date]:
        """The first day of each month from the start month to the end month, inclusive."""
        first_index, last_index = (
            12 * bound.year + bound.month - 1 for bound in (self.start, self.end)
        )
        return [
            date(index // 12, index % 12 + 1, 1)
            for index in range(first_index, last_index + 1)
        ]

    def split_at(self, moment: TimestampLike) -> tuple[RunWindow, RunWindow]:
        split_time = as_utc(moment)
        if not self.start < split_time < self.end:
            raise ValueError(
                f"the window {self.label} must begin before {split_time} and end after it"
            )
        return RunWindow(self.start, split_time), RunWindow(split_time, self.end)

    def split_by_month(self) -> list[RunWindow]:
        boundaries = [self.start, *map(as_utc, self.months[1:]), self.end]
        return [
            RunWindow(start, end)
            for start, end in zip(boundaries, boundaries[1:])
            if start < end
        ]

    def contains(self, column: str) -> Column:
        return (col(column) >= timestamp_lit(self.start)) & (
            col(column) < timestamp_lit(self.end)
        )


class DaySet:
    """A set of full calendar days, not necessarily contiguous."""

    partial_days = ()

    def __init__(self, days: Iterable[date]):
        self.days = sorted(set(days))

    @property
    def label(self) -> str:
        return (
            f"{len(self.days)}days-{self.days[0]:%Y%m%d}-{self.days[-1]:%Y%m%d}"
            if self.days
            else "0days"
        )

    def contains(self, column: str) -> Column:
        if not self.days:
            return lit(False)
        # The range predicate is redundant, but unlike the list of days it is pushed down to the Parquet scan.
        enclosing_window = RunWindow.of(self.days[0], self.days[-1] + ONE_DAY)
        return enclosing_window.contains(column) & isin_large_list(
            f"date(`{column}`)", [day.isoformat() for day in self.days]
        )


Period = RunWindow | DaySet

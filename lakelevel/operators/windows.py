"""Time windows and their division into whole-day slices for parallel reads."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, datediff, lit, unix_date
from pyspark.sql.types import DataType, DateType, TimestampNTZType

from lakelevel.functions.equality import any_of
from lakelevel.functions.names import column, resolve_column_name, get_column_type
from lakelevel.functions.numbers import floor_div
from lakelevel.functions.times import DateTimeLike, literal, to_datetime, to_day
from lakelevel.functions.types import TEXT_TYPES, TIME_TYPES

MAX_DAY_RANGES = 16

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class TimeWindow:
    """A time interval from ``start`` (inclusive) to ``end`` (inclusive only if ``closed``)."""

    start: datetime
    end: datetime
    closed: bool = True

    @classmethod
    def between(
        cls, start: DateTimeLike, end: DateTimeLike, closed: bool = True
    ) -> TimeWindow:
        """Create a validated window. A date without a time means midnight at the start of that day."""
        window = cls(to_datetime(start), to_datetime(end), closed)
        if window.start > window.end:
            raise ValueError(
                f"the window starts at {window.start}, after its end at {window.end}"
            )
        return window

    def bounds(self, data_type: DataType) -> tuple[date, date]:
        """Return the bounds in the column's type, avoiding a cast that would prevent scan pruning."""
        if not isinstance(data_type, DateType):
            return self.start, self.end
        return _ceil_to_day(self.start), (
            self.end.date() if self.closed else _ceil_to_day(self.end)
        )

    def holds(self, df: DataFrame, time_column: str) -> Column:
        """Return a predicate that is true where ``time_column`` is in the window, and null for nulls."""
        value, data_type = resolve_time_column(df, time_column)
        lower, upper = (literal(bound, data_type) for bound in self.bounds(data_type))
        return (value >= lower) & (value <= upper if self.closed else value < upper)

    def starts_after(self, df: DataFrame, time_column: str) -> Column:
        """Return a predicate that is true where ``time_column`` is before the window start."""
        value, data_type = resolve_time_column(df, time_column)
        return value < literal(self.bounds(data_type)[0], data_type)


@dataclass(frozen=True)
class DaySlices:
    """The date range ``[start, end)``, split into slices of ``days`` days each."""

    start: date
    end: date
    days: int

    @classmethod
    def between(
        cls, start: DateTimeLike, end: DateTimeLike, days: int | None
    ) -> DaySlices:
        """Create validated slices. Equal start and end dates produce no slices."""
        if days is None or days < 1:
            raise ValueError(f"a slice must be at least one day long, got {days}")
        TimeWindow.between(start, end)
        return cls(to_day(start), to_day(end), days)

    def __len__(self) -> int:
        return -(-(self.end - self.start).days // self.days)

    @property
    def window(self) -> TimeWindow:
        """The half-open window covering all slices."""
        return TimeWindow.between(self.start, self.end, closed=False)

    def window_of(self, slice_id: int) -> TimeWindow:
        """Return the half-open window of one slice. The last slice is truncated at ``end``."""
        total_days = (self.end - self.start).days
        start_offset, end_offset = (
            min(total_days, index * self.days) for index in (slice_id, slice_id + 1)
        )
        return TimeWindow.between(
            self.start + timedelta(start_offset),
            self.start + timedelta(end_offset),
            closed=False,
        )

    def slice_of(self, value: Column) -> Column:
        """Return the 0-based ID of the slice containing a date or timestamp."""
        offset = datediff(value.cast("date"), literal(self.start, DateType()))
        return floor_div(offset, self.days).cast("int")


def resolve_time_column(df: DataFrame, time_column: str) -> tuple[Column, DataType]:
    """Return a date or timestamp column and its type. Strings are parsed; invalid ones become null."""
    value = column(resolve_column_name(df, time_column))
    data_type = get_column_type(df, time_column)
    if isinstance(data_type, TEXT_TYPES):
        return value.try_cast("timestamp_ntz"), TimestampNTZType()
    if not isinstance(data_type, TIME_TYPES):
        raise ValueError(
            f"column {time_column!r} is {data_type.simpleString()}, not a date or timestamp"
        )
    return value, data_type


def day_of(df: DataFrame, time_column: str) -> Column:
    """Return ``time_column`` cast to a date."""
    return resolve_time_column(df, time_column)[0].cast("date")


def is_on_days(
    df: DataFrame, time_column: str, days: Collection[date | None]
) -> Column:
    """Return a predicate that is true where ``time_column`` falls on one of ``days``. None matches null."""
    epoch_days = [(day - _EPOCH).days for day in days if day is not None]
    on_days = day_ranges_predicate(df, time_column, epoch_days) & unix_date(
        day_of(df, time_column)
    ).isin(epoch_days)
    return (
        on_days | resolve_time_column(df, time_column)[0].isNull()
        if None in days
        else on_days
    )


def day_ranges_predicate(
    df: DataFrame, time_column: str, epoch_days: Collection[int]
) -> Column:
    """Build a pushdown predicate of half-open ranges covering ``epoch_days`` (days since 1970-01-01).

    If more than ``MAX_DAY_RANGES`` ranges are needed, the closest ones are merged, so the days
    between them also match.
    """
    value, data_type = resolve_time_column(df, time_column)
    days = sorted(set(epoch_days))
    if not days:
        return lit(False)
    gaps = [
        (prev_day + 1, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day > prev_day + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_DAY_RANGES - 1]
    )
    boundary_days = [
        days[0],
        *(day for gap in widest_gaps for day in gap),
        days[-1] + 1,
    ]
    bounds = [date_from_unix_date(lit(day)).cast(data_type) for day in boundary_days]
    return any_of(
        (value >= lower) & (value < upper)
        for lower, upper in zip(bounds[::2], bounds[1::2])
    )


def filter_window(
    df: DataFrame, time_column: str, start: DateTimeLike, end: DateTimeLike
) -> DataFrame:
    """Filter to rows where ``start <= time_column <= end``, excluding nulls."""
    return df.where(TimeWindow.between(start, end).holds(df, time_column))


def assign_day_slices(
    df: DataFrame, time_column: str, start: DateTimeLike, end: DateTimeLike, days: int
) -> DataFrame:
    """Filter to rows where ``start <= time_column < end`` and add each row's ``slice_id``."""
    slices = DaySlices.between(start, end, days)
    return df.where(slices.window.holds(df, time_column)).withColumn(
        "slice_id", slices.slice_of(day_of(df, time_column))
    )


def _ceil_to_day(timestamp: datetime) -> date:
    """Return the first day that begins at or after ``timestamp``."""
    return timestamp.date() + timedelta(0 if timestamp.time() == time.min else 1)

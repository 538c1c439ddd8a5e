"""Wall-clock date and time helpers that keep boundaries independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, lit, trunc
from pyspark.sql.types import DataType, TimestampNTZType

DateTimeLike = datetime | date | str

MICROS_PER_SECOND = 1_000_000

_EPOCH = "1970-01-01"


def to_datetime(value: DateTimeLike | None) -> datetime:
    """Return a naive datetime from a datetime, a date (at midnight) or an ISO 8601 string."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip())
    if not isinstance(value, date):
        raise ValueError(f"expected a date or a time, got {value!r}")
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    if value.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {value}")
    return value


def to_day(value: DateTimeLike | None) -> date:
    """Convert ``value`` to a date. Times other than midnight are rejected rather than truncated."""
    parsed = to_datetime(value)
    if parsed.time() != time.min:
        raise ValueError(f"expected a whole day, got {parsed}")
    return parsed.date()


def literal(value: object, data_type: DataType) -> Column:
    """Return ``value`` as a literal for comparison with a column of ``data_type``.

    Dates and times are cast from strings, because Python would otherwise interpret them in the system time zone.
    """
    if isinstance(value, date):
        return lit(value.isoformat()).cast(data_type)
    return lit(value)


def collect_values(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame with zoned timestamps in UTC; ``collect`` would use the system time zone."""

    def to_utc(value: object) -> object:
        return (
            value.astimezone(UTC)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return list(
        zip(*(map(to_utc, values.to_pylist()) for values in df.toArrow().columns))
    )


def timestamp_ntz_literal(value: DateTimeLike) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return literal(to_datetime(value), TimestampNTZType())


def to_micros(value: Column) -> Column:
    """Convert a date or timestamp column to wall-clock microseconds since 1970-01-01.

    ``timestampdiff`` would apply the session time zone and skip its daylight-saving gaps.
    """
    elapsed = value.cast("timestamp_ntz") - timestamp_ntz_literal(_EPOCH)
    return call_function("div", elapsed, lit(timedelta(microseconds=1)))


def from_micros(micros: Column) -> Column:
    """Convert wall-clock microseconds to a ``timestamp_ntz``; the inverse of :func:`to_micros`."""
    return timestamp_ntz_literal(_EPOCH) + lit(timedelta(microseconds=1)) * micros


def truncate_to_month(value: Column) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(value.cast("date"), "month")

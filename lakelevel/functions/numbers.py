"""Integer arithmetic that stays exact beyond the 53-bit precision of a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Return the floor of ``value / divisor`` as a bigint. The divisor must be positive."""
    divisor = lit(divisor)
    rounded_up = value % divisor < 0
    return call_function("div", value, divisor) - rounded_up.cast("long")


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Return the ceiling of ``value / divisor`` as a bigint. The divisor must be positive."""
    divisor = lit(divisor)
    rounded_down = value % divisor > 0
    return call_function("div", value, divisor) + rounded_down.cast("long")


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum a count column over the rows matching ``condition``, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )

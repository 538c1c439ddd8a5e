"""Exact ranking of a table's values, used to choose range boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros
from pyspark.sql.types import IntegralType, TimestampType

from lakelevel.functions.equality import all_not_null
from lakelevel.functions.names import column, columns
from lakelevel.functions.numbers import floor_div
from lakelevel.functions.times import to_micros
from lakelevel.functions.types import TIME_TYPES
from lakelevel.operators.ordering import BLOCK, RunningTotal

_WEIGHT = "__rows"

# A histogram has one bin per million rows, within these limits.
_ROWS_PER_BIN = 1_000_000
_MIN_BINS = 2_048
_MAX_BINS = 262_144

# A single task sorts a bin's distinct values, so cap them both as a count and as a fraction of all rows.
_MAX_BIN_VALUES, _MAX_BIN_SHARE = 20_000_000, 0.05


def rank_values(df: DataFrame, order_cols: Sequence[str]) -> RunningTotal:
    """Rank rows with no nulls in ``order_cols`` in ascending order, giving each duplicate its own rank.

    An integer or time column is first counted in equal-width bins, and only the bins that contain a
    requested rank are shuffled. In that case ``df`` is read three times and must not change.
    Other inputs, including columns skewed into a few bins, are range-partitioned by value.
    """
    non_null_df = df.where(all_not_null(order_cols))
    count_expr = count("*").alias(_WEIGHT)
    int_value = _as_integer(df, order_cols[0]) if len(order_cols) == 1 else None
    histogram = (
        None if int_value is None else _equi_width_histogram(non_null_df, int_value)
    )
    if histogram is None:
        return RunningTotal.of(
            non_null_df.groupBy(*columns(order_cols)).agg(count_expr),
            order_cols,
            _WEIGHT,
        )
    bin_no, bin_sizes = histogram
    return RunningTotal(
        non_null_df.groupBy(bin_no, *columns(order_cols)).agg(count_expr),
        bin_sizes,
        order_cols,
        _WEIGHT,
    )


def _as_integer(df: DataFrame, name: str) -> Column | None:
    """Convert an integer, date or timestamp column to an order-preserving bigint; otherwise return None."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, IntegralType):
        return column(name).cast("long")
    if isinstance(data_type, TimestampType):
        return unix_micros(column(name))
    return to_micros(column(name)) if isinstance(data_type, TIME_TYPES) else None


def _equi_width_histogram(
    df: DataFrame, value: Column
) -> tuple[Column, dict[int, int]] | None:
    """Return the bin expression and bin sizes, or None if ``df`` is empty or a bin is too big to sort in one task."""
    agg_exprs = count("*"), F.min(value), F.max(value)
    n_rows, min_value, max_value = df.agg(*agg_exprs).collect()[0]
    if n_rows == 0:
        return None
    n_bins = min(max(n_rows // _ROWS_PER_BIN, _MIN_BINS), _MAX_BINS)
    bin_no = floor_div(value, (max_value - min_value) // n_bins + 1).alias(BLOCK)
    bins = df.groupBy(bin_no).agg(*agg_exprs).collect()
    max_distinct_values = max(min(size, high - low + 1) for _, size, low, high in bins)
    if max_distinct_values > min(_MAX_BIN_VALUES, _MAX_BIN_SHARE * n_rows):
        return None
    return bin_no, {bin_id: size for bin_id, size, _, _ in bins}

"""Range partitioning of a time column by repeated bisection, using only count, min and max."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lakelevel.functions.times import from_micros, to_micros
from lakelevel.operators.ranges import range_number
from lakelevel.operators.windows import resolve_time_column
from lakelevel.plans.sizing import check_splits
from lakelevel.scratch import create_local_dataframe, materialize, scratch_scope


class _TimeRange(NamedTuple):
    first: int
    last: int
    n_rows: int
    depth: int


@scratch_scope()
def refine_ranges(df: DataFrame, time_column: str, n_splits: int) -> DataFrame:
    """Bisect a time column's span until no range exceeds ``ceil(row count / n_splits)`` rows.

    Nothing is sorted or shuffled by value: each pass scans only the time column and returns two rows
    per oversized range, of which there are fewer than ``n_splits``. Equal values cannot be split. The
    result has ``first_time``, ``last_time``, ``n_rows`` and ``depth`` (the number of bisections).
    """
    check_splits(n_splits)
    time_expr, data_type = resolve_time_column(df, time_column)
    micros_df = materialize(
        df.where(time_expr.isNotNull()).select(to_micros(time_expr).alias("micros"))
    )

    ranges, final_ranges = (
        _collect_range_stats(micros_df.withColumn("part", lit(0)), depth=0),
        [],
    )
    max_rows = -(-sum(time_range.n_rows for time_range in ranges) // n_splits)
    while ranges:
        oversized = [r for r in ranges if r.n_rows > max_rows and r.first < r.last]
        final_ranges += [r for r in ranges if r not in oversized]
        ranges = _bisect_ranges(micros_df, oversized) if oversized else []

    ranges_df = create_local_dataframe(
        df.sparkSession, final_ranges, "first long, last long, n_rows long, depth int"
    )
    return ranges_df.select(
        from_micros(col("first")).cast(data_type).alias("first_time"),
        from_micros(col("last")).cast(data_type).alias("last_time"),
        "n_rows",
        "depth",
    )


def _bisect_ranges(micros_df: DataFrame, ranges: list[_TimeRange]) -> list[_TimeRange]:
    """Split each range in half using three boundaries per range, skipping the gaps between ranges."""
    boundaries = [
        lit(boundary)
        for time_range in ranges
        for boundary in (
            time_range.first,
            (time_range.first + time_range.last) // 2 + 1,
            time_range.last + 1,
        )
    ]
    bisected_df = (
        micros_df.where(col("micros").between(ranges[0].first, ranges[-1].last))
        .withColumn("part", range_number(col("micros"), boundaries))
        .where(~col("part").isin(list(range(0, len(boundaries), 3))))
    )
    return _collect_range_stats(bisected_df, depth=ranges[0].depth + 1)


def _collect_range_stats(labelled_df: DataFrame, depth: int) -> list[_TimeRange]:
    stats_df = labelled_df.groupBy("part").agg(
        F.min("micros"), F.max("micros"), count("*")
    )
    return sorted(_TimeRange(*row[1:], depth) for row in stats_df.collect())

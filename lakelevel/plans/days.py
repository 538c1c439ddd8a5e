"""Date-based read planning: counting rows per slice and building slices of similar size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import DateType

from lakelevel.functions.names import Keys, columns, resolve_keys
from lakelevel.functions.numbers import total
from lakelevel.functions.times import DateTimeLike, literal
from lakelevel.operators.compare import union_all
from lakelevel.operators.skew import flag_matches
from lakelevel.operators.windows import DaySlices, TimeWindow, day_of
from lakelevel.plans.sizing import check_splits
from lakelevel.scratch import create_local_dataframe
from lakelevel.sources.tables import scan_lake_window_keys


def build_calendar(
    spark: SparkSession, start: DateTimeLike, end: DateTimeLike
) -> DataFrame:
    """Build a date spine with one ``op_day`` row for each day in ``[start, end)``."""
    days = DaySlices.between(start, end, 1)
    day = date_add(literal(days.start, DateType()), col("id").cast("int"))
    return spark.range(len(days), numPartitions=1).select(day.alias("op_day"))


def count_daily_rows(
    date_column: str, start: DateTimeLike, end: DateTimeLike, **tables: DataFrame
) -> DataFrame:
    """Count each table's rows per ``op_day`` in ``[start, end)``, with 0 for empty days.

    Each count column is named after the table's keyword argument.
    """
    window = DaySlices.between(start, end, 1).window
    filtered_dfs = [
        df.where(window.holds(df, date_column)).select(
            day_of(df, date_column).alias("op_day"), lit(1).alias(name)
        )
        for name, df in tables.items()
    ]
    calendar_df = build_calendar(filtered_dfs[0].sparkSession, start, end)
    return (
        union_all([calendar_df, *filtered_dfs])
        .groupBy("op_day")
        .agg(*[total(name).alias(name) for name in tables])
    )


def pack_days_into_slices(
    df: DataFrame,
    date_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
    n_slices: int,
) -> DataFrame:
    """Group consecutive days in ``[start, end)`` into slices of roughly equal row count.

    Days are added greedily while the slice stays within ``ceil(total_rows / n_slices)`` rows; a day
    is never split. Only the daily counts are collected to the driver.
    """
    check_splits(n_slices)
    daily_counts = sorted(
        count_daily_rows(date_column, start, end, n_rows=df).collect()
    )
    capacity = -(-sum(row.n_rows for row in daily_counts) // n_slices)
    slices = []
    for day, n_rows in daily_counts:
        if slices and slices[-1][-1] + n_rows <= capacity:
            slice_id, first_day, _, n_slice_rows = slices.pop()
            slices.append((slice_id, first_day, day, n_slice_rows + n_rows))
        else:
            slices.append((len(slices), day, day, n_rows))
    schema = "slice_id int, first_day date, last_day date, n_rows long"
    return create_local_dataframe(df.sparkSession, slices, schema)


def collect_slice_windows(slices_df: DataFrame) -> list[TimeWindow]:
    """Collect the output of :func:`pack_days_into_slices` as time windows for ``scan_jdbc_windows``."""
    return [
        TimeWindow.between(row.first_day, row.last_day + timedelta(1), closed=False)
        for row in sorted(slices_df.collect())
    ]


def compute_day_slice_backlog(
    source: DataFrame,
    lake: DataFrame,
    keys: Keys,
    date_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
    slice_lengths: Sequence[int],
) -> DataFrame:
    """Count the rows each slice of a day-sliced sync would read and stage, for each slice length.

    Nothing is written, and only the key and date columns are read. Empty slices are included.
    """
    spark = source.sparkSession
    keys = resolve_keys(source, keys)
    plans = [
        DaySlices.between(start, end, days) for days in dict.fromkeys(slice_lengths)
    ]
    source_keys_df = source.where(plans[0].window.holds(source, date_column)).select(
        *columns(keys), day_of(source, date_column).alias("__day")
    )
    lake_keys_df = scan_lake_window_keys(
        spark, lake, keys, date_column, start, end
    ).toDF(*keys)
    daily_counts_df = (
        flag_matches(source_keys_df, lake_keys_df, keys, "__in_lake", null_safe=True)
        .groupBy(col("__day").alias("op_day"))
        .agg(
            count("*").alias("source_rows"),
            count_if(~col("__in_lake")).alias("missing_rows"),
        )
    )
    slice_assignments = [
        struct(
            lit(plan.days).alias("days_per_task"),
            plan.slice_of(col("op_day")).alias("slice_id"),
        )
        for plan in plans
    ]
    return (
        union_all([build_calendar(spark, start, end), daily_counts_df])
        .select("*", inline(array(*slice_assignments)))
        .groupBy("days_per_task", "slice_id")
        .agg(
            F.min("op_day").alias("slice_start"),
            date_add(F.max("op_day"), 1).alias("slice_end"),
            total("source_rows").alias("source_rows"),
            total("missing_rows").alias("missing_rows"),
        )
    )

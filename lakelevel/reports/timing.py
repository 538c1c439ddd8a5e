"""Reports on late-arriving source changes and source-to-lake load lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, inline, lit, struct, when

from lakelevel.functions.names import Keys, columns, resolve_keys
from lakelevel.functions.numbers import ceil_div, floor_div, total
from lakelevel.functions.times import MICROS_PER_SECOND, to_micros
from lakelevel.operators.compare import align_tables
from lakelevel.operators.ordering import OrderedGroups
from lakelevel.operators.windows import day_of, resolve_time_column
from lakelevel.reports.reconcile import count_row_copies, unmatched_row_count

SECONDS_PER_DAY = 86_400


def profile_load_lag(
    lake_df: DataFrame,
    group_keys: Keys,
    change_column: str,
    load_column: str,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute exact percentiles of the change-to-load lag, in whole seconds, for each group.

    Percentiles use the nearest-rank method, without interpolation. Equal lags are pre-aggregated
    before the shuffle, and skewed groups are ranked in blocks.
    """
    group_keys = resolve_keys(lake_df, group_keys)
    loaded_at, changed_at = (
        resolve_time_column(lake_df, name)[0] for name in (load_column, change_column)
    )
    lag, row_count = col("__lag"), col("__rows")
    lag_seconds = floor_div(
        to_micros(loaded_at) - to_micros(changed_at), MICROS_PER_SECOND
    )
    lag_counts_df = (
        lake_df.where(loaded_at.isNotNull() & changed_at.isNotNull())
        .groupBy(*columns(group_keys), lag_seconds.alias("__lag"))
        .agg(count("*").alias("__rows"))
    )
    ranked_df = (
        OrderedGroups.of(lag_counts_df, group_keys, ["__lag"], sample_from=lake_df)
        .with_preceding(__below=(F.sum, row_count))
        .with_following(__above=(F.sum, row_count))
        .rows.fillna(0, ["__below", "__above"])
    )
    last_rank = col("__below") + row_count
    group_size = last_rank + col("__above")
    return ranked_df.groupBy(*columns(group_keys)).agg(
        F.sum(row_count).alias("n_rows"),
        *[
            F.min(when(last_rank >= ceil_div(group_size * percentile, 100), lag)).alias(
                f"p{percentile}_s"
            )
            for percentile in percentiles
        ],
        F.max(lag).alias("max_s"),
        total(row_count, lag > SECONDS_PER_DAY).alias("over_one_day"),
    )


def compute_lookback_coverage(
    source_df: DataFrame,
    lake_df: DataFrame,
    date_column: str,
    change_column: str,
    lookback_days: Sequence[int],
) -> DataFrame:
    """Count the rows a daily window sync would cover and miss for each lookback period.

    A row's lateness is the number of calendar days from its date to its last change. ``unmatched_beyond``
    counts the rows outside the lookback window that are actually missing from the lake.
    """
    lateness = datediff(
        day_of(source_df, change_column), day_of(source_df, date_column)
    )
    dated_dfs = [
        df.where(lateness.isNotNull()) for df in align_tables(source_df, lake_df)
    ]
    coverage_structs = [
        struct(
            lit(days).alias("lookback_days"),
            total("source_copies", lateness <= days).alias("rows_reached"),
            total("source_copies", lateness > days).alias("rows_beyond"),
            unmatched_row_count(lateness > days).alias("unmatched_beyond"),
        )
        for days in dict.fromkeys(lookback_days)
    ]
    return (
        count_row_copies(*dated_dfs)
        .agg(array(*coverage_structs).alias("outcomes"))
        .select(inline("outcomes"))
    )

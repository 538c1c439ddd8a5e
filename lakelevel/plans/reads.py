"""Unified read API for JDBC tables, catalog tables and DataFrames.

Spark already reads files in parallel, so only JDBC sources need a partitioning plan. JDBC reads are
materialized to the shared scratch directory immediately, so later passes and retries after executor
loss neither query the database again nor see it in a different state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, TimestampType

from lakelevel.functions.equality import any_of, all_not_null
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    resolve_column_name,
    resolve_keys,
    get_column_type,
)
from lakelevel.functions.times import DateTimeLike, collect_values, literal
from lakelevel.functions.types import TEXT_TYPES
from lakelevel.operators.ranges import get_split_field
from lakelevel.operators.skew import distinct_rows
from lakelevel.operators.windows import DaySlices, TimeWindow, filter_window
from lakelevel.plans.boundaries import (
    collect_boundary_values,
    compute_composite_boundaries,
    plan_boundaries,
)
from lakelevel.plans.sizing import MAX_SPLITS, Sizing, check_splits
from lakelevel.scratch import materialize, materialize_counted
from lakelevel.sources.jdbc import (
    JdbcSource,
    composite_conditions,
    count_jdbc,
    range_conditions,
    scan_jdbc,
    scan_jdbc_key_probe,
    scan_jdbc_ranges,
    scan_jdbc_where,
    scan_jdbc_window,
    scan_jdbc_windows,
    get_time_field,
    window_condition,
)
from lakelevel.sources.tables import Table, scan_lake

# Maximum ratio of the last range's size to an even split before the lake is considered stale.
_LAG_TOLERANCE = 1.5

Source = JdbcSource | Table


def open_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source as a lazy DataFrame, exposing its schema without reading any rows."""
    return (
        scan_jdbc(spark, source)
        if isinstance(source, JdbcSource)
        else scan_lake(spark, source)
    )


def read_window(
    spark: SparkSession,
    source: Source,
    date_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
    splits: int | None = None,
    sizing: Sizing = Sizing(),
) -> DataFrame:
    """Read the source rows in an inclusive time window.

    For JDBC sources, the number of partitions is derived from the row count unless ``splits`` is set.
    With ``splits=1``, any source is snapshotted: a single query or scan, materialized immediately.
    """
    if splits is not None:
        check_splits(splits)
    if not isinstance(source, JdbcSource):
        window_df = filter_window(scan_lake(spark, source), date_column, start, end)
        return materialize(window_df) if splits == 1 else window_df
    if splits is None:
        time_field = get_time_field(scan_jdbc(spark, source), date_column)
        window = TimeWindow.between(start, end)
        splits = sizing.n_splits(
            count_jdbc(
                spark, source, window_condition(source.dialect, time_field, window)
            ),
            MAX_SPLITS,
        )
    return materialize(scan_jdbc_window(spark, source, date_column, start, end, splits))


def read_slices(
    spark: SparkSession,
    source: Source,
    date_column: str,
    slices: DaySlices,
    slice_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Read all day slices, or only those in ``slice_ids``. JDBC sources use one task per slice."""
    if isinstance(source, JdbcSource):
        selected_ids = range(len(slices)) if slice_ids is None else slice_ids
        return materialize(
            scan_jdbc_windows(
                spark, source, date_column, map(slices.window_of, selected_ids)
            )
        )
    source_df = scan_lake(spark, source)
    windows = (
        [slices.window]
        if slice_ids is None
        else _merged(map(slices.window_of, slice_ids))
    )
    return source_df.where(
        any_of(window.holds(source_df, date_column) for window in windows)
    )


def read_whole(
    spark: SparkSession,
    source: Source,
    split_columns: Keys,
    lake: DataFrame | None = None,
    max_splits: int = MAX_SPLITS,
    sizing: Sizing = Sizing(),
    narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Read the full source, partitioning JDBC reads with :func:`plan_ranges`.

    ``narrow`` is applied before materialization, so Spark pushes its filters down to the source.
    """
    source_df = open_source(spark, source)
    check_split(source_df, split_columns, max_splits)
    if not isinstance(source, JdbcSource):
        return narrow(source_df)
    predicates = plan_ranges(spark, source, split_columns, lake, max_splits, sizing)
    return materialize(narrow(scan_jdbc_where(spark, source, predicates)))


def read_after(
    spark: SparkSession, source: Source, name: str, watermark: object
) -> DataFrame:
    """Read rows where column ``name`` exceeds ``watermark``, sizing JDBC splits from those rows only."""
    source_df = open_source(spark, source)
    name = resolve_column_name(source_df, name)
    above_watermark = column(name) > literal(
        watermark, get_column_type(source_df, name)
    )
    if not isinstance(source, JdbcSource):
        return source_df.where(above_watermark)
    if isinstance(get_column_type(source_df, name), TimestampType):
        # Rely on predicate pushdown, since only Spark knows the database's timestamp literal format.
        return read_whole(
            spark, source, name, narrow=lambda df: df.where(above_watermark)
        )
    return read_whole(
        spark,
        source.where(
            f"{source.dialect.name(name)} > {source.dialect.literal(watermark)}"
        ),
        name,
    )


def read_distinct(
    spark: SparkSession, source: Source, column_names: Sequence[str]
) -> DataFrame:
    """Read the distinct values of the given columns, pushing DISTINCT down to JDBC sources."""
    if not isinstance(source, JdbcSource):
        return distinct_rows(scan_lake(spark, source).select(*columns(column_names)))
    select_list = ", ".join(map(source.dialect.name, column_names))
    return materialize(
        scan_jdbc(
            spark,
            source.with_query(f"SELECT DISTINCT {select_list} FROM {source.table}"),
        )
    )


def check_split(
    rows: DataFrame, split_columns: Keys, max_splits: int
) -> list[StructField]:
    """Return the split columns' schema fields, or raise ``ValueError`` if the split is invalid."""
    check_splits(max_splits)
    return [get_split_field(rows, name) for name in resolve_keys(rows, split_columns)]


def plan_ranges(
    spark: SparkSession,
    source: JdbcSource,
    split_columns: Keys,
    lake: DataFrame | None,
    max_splits: int,
    sizing: Sizing,
) -> list[str]:
    """Build SQL predicates that split a JDBC table into partitions of roughly equal size.

    Additional split columns subdivide skewed values and nulls in the first column.
    """
    first_field, *other_fields = split_fields = check_split(
        scan_jdbc(spark, source), split_columns, max_splits
    )
    if other_fields:
        return _composite_ranges(spark, source, split_fields, max_splits, sizing)
    boundaries = even_boundaries(
        spark, source, first_field.name, lake, max_splits, sizing
    )
    return range_conditions(source.dialect, first_field, boundaries)


def even_boundaries(
    spark: SparkSession,
    source: JdbcSource,
    split_column: str,
    lake: DataFrame | None,
    max_splits: int,
    sizing: Sizing,
) -> list:
    """Compute balanced partition boundaries for a JDBC table, using its lake copy when possible.

    Using the lake costs the database only two count queries. Fall back to probing the source if the
    lake is too small to yield enough boundaries, or so stale that the last range would be oversized.
    """
    if lake is not None:
        source_df = scan_jdbc(spark, source)
        n_rows = count_jdbc(spark, source)
        target_splits = sizing.n_splits(n_rows, max_splits)
        if target_splits == 1:
            return []
        boundaries = boundaries_from_lake(
            source_df, lake, split_column, max_splits, sizing
        )
        *ranges, _null_predicate = range_conditions(
            source.dialect, get_split_field(source_df, split_column), boundaries
        )
        has_enough_ranges = len(ranges) >= max(target_splits / _LAG_TOLERANCE, 2)
        if (
            has_enough_ranges
            and count_jdbc(spark, source, ranges[-1])
            <= _LAG_TOLERANCE * n_rows / target_splits
        ):
            return boundaries
    return boundaries_from_probe(spark, source, split_column, max_splits, sizing)


def boundaries_from_lake(
    source: DataFrame,
    lake: DataFrame,
    split_column: str,
    max_splits: int,
    sizing: Sizing,
) -> list:
    """Compute boundaries for the source's split column from the lake column at the same position."""
    split_field = get_split_field(source, split_column)
    lake_column = lake.columns[source.columns.index(split_field.name)]
    values_df = lake.select(
        column(lake_column).try_cast(split_field.dataType).alias("value")
    )
    return plan_boundaries(values_df, "value", max_splits, sizing)


def boundaries_from_probe(
    spark: SparkSession,
    source: JdbcSource,
    split_column: str,
    max_splits: int,
    sizing: Sizing,
) -> list:
    """Compute partition boundaries for a source with no usable lake copy.

    A probe that stays below its row limit covers the whole table. One that hits the limit is a biased
    sample, so the entire split column is then fetched in parallel and used instead.
    """
    split_field = get_split_field(scan_jdbc(spark, source), split_column)
    values_df, n_probed = materialize_counted(
        scan_jdbc_key_probe(spark, source, split_field.name, sizing.probe_rows)
    )
    if n_probed >= sizing.probe_rows:
        if isinstance(split_field.dataType, TEXT_TYPES):
            approx_boundaries = collect_boundary_values(
                values_df, split_field.name, max_splits
            )
        else:
            approx_boundaries = _equal_width_cuts(
                spark, source, split_field, max_splits
            )
        column_df = scan_jdbc_ranges(
            spark, source, split_field.name, approx_boundaries
        ).select(column(split_field.name))
        values_df = materialize(column_df)
    return plan_boundaries(values_df, split_field.name, max_splits, sizing)


def _composite_ranges(
    spark: SparkSession,
    source: JdbcSource,
    splits: list[StructField],
    max_splits: int,
    sizing: Sizing,
) -> list[str]:
    names = [field.name for field in splits]
    last_field = splits[-1]
    dialect = source.dialect
    approx_boundaries = boundaries_from_probe(
        spark, source, last_field.name, max_splits, sizing
    )
    values_df, n_rows = materialize_counted(
        scan_jdbc_ranges(spark, source, last_field.name, approx_boundaries).select(
            *columns(names)
        )
    )
    nulls_df = values_df.where(~all_not_null(names))
    n_splits = sizing.n_splits(n_rows, max_splits)
    n_null_splits = round(n_splits * nulls_df.count() / max(n_rows, 1))

    boundaries_df = compute_composite_boundaries(
        values_df, names, max(n_splits - n_null_splits, 1)
    ).select(*columns(names))
    predicates = composite_conditions(dialect, splits, collect_values(boundaries_df))
    has_null = " OR ".join(f"{dialect.name(name)} IS NULL" for name in names)
    null_ranges = range_conditions(
        dialect,
        last_field,
        collect_boundary_values(nulls_df, last_field.name, max(n_null_splits, 1)),
    )
    return (predicates[:-1] or [f"NOT ({has_null})"]) + [
        f"({has_null}) AND {predicate}" for predicate in null_ranges
    ]


def _equal_width_cuts(
    spark: SparkSession, source: JdbcSource, split_field: StructField, n_splits: int
) -> list:
    name = source.dialect.name(split_field.name)
    query = f"SELECT MIN({name}) AS lowest, MAX({name}) AS highest FROM {source.table}"
    min_value, max_value = scan_jdbc(spark, source.with_query(query)).collect()[0]
    if min_value is None:
        return []
    if isinstance(min_value, (int, date)):
        return [
            min_value + (max_value - min_value) // n_splits * i
            for i in range(1, n_splits)
        ]
    stride = (float(max_value) - float(min_value)) / n_splits
    return [float(min_value) + stride * i for i in range(1, n_splits)]


def _merged(windows: Iterable[TimeWindow]) -> list[TimeWindow]:
    """Merge adjacent half-open windows, which must be in ascending order."""
    merged: list[TimeWindow] = []
    for window in windows:
        if merged and merged[-1].end == window.start:
            window = TimeWindow(merged.pop().start, window.end, closed=False)
        merged.append(window)
    return merged

"""The four core jobs: three strategies for staging rows missing from a lake, and the initial full load.

Each accepts a database table, a catalog table or a DataFrame as its source, validates all arguments
before reading any data, and returns the number of rows written. Staging is appended to by column position
and never checked for existing rows, so a rerun stages the same rows again until the lake has caught up.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from lakelevel.functions.equality import resolve_comparison_types
from lakelevel.functions.names import Keys, columns, resolve_keys
from lakelevel.functions.times import DateTimeLike
from lakelevel.operators import sampling
from lakelevel.operators.compare import (
    anti_join_full_row,
    anti_join_keys,
    anti_join_keys_null_safe,
)
from lakelevel.operators.skew import clustered
from lakelevel.operators.windows import DaySlices, day_of
from lakelevel.plans.reads import (
    Source,
    check_split,
    open_source,
    plan_ranges,
    read_slices,
    read_whole,
    read_window,
)
from lakelevel.plans.sizing import MAX_SPLITS, Sizing
from lakelevel.scratch import scratch_scope
from lakelevel.sources.catalog import check_table_absent, check_append
from lakelevel.sources.jdbc import JdbcSource, scan_jdbc_where
from lakelevel.sources.tables import (
    Table,
    append_delta,
    scan_lake,
    scan_lake_window_keys,
    sink_create,
)

Preview = Callable[[DataFrame], None]


@scratch_scope()
def sync_window(
    spark: SparkSession,
    source: Source,
    lake: Table,
    staging: str,
    keys: Keys,
    date_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
    *,
    splits: int | None = None,
    sizing: Sizing = Sizing(),
    preview: Preview | None = None,
) -> int:
    """Stage source rows in ``[start, end]`` whose key is missing from the lake in the same window.

    Nulls never match, so rows with a null in their key are staged on every run. A database read is
    partitioned based on a row count unless ``splits`` is set; ``splits=1`` gives a consistent snapshot.
    ``preview``, for example ``DataFrame.show``, is called with five rows from the window before staging.
    """
    return _stage_window(
        spark,
        source,
        lake,
        staging,
        keys,
        date_column,
        start,
        end,
        splits,
        sizing,
        preview,
    )[1]


def sync_window_snapshot(
    spark: SparkSession,
    source: Source,
    lake: Table,
    staging: str,
    keys: Keys,
    date_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
    preview: Preview | None = None,
) -> DataFrame:
    """Run :func:`sync_window` on a single point-in-time extract of the source and return that extract.

    The preview, comparison and result all use the materialized extract, so concurrent changes to the
    source cannot cause lost or duplicate rows.
    """
    return _stage_window(
        spark,
        source,
        lake,
        staging,
        keys,
        date_column,
        start,
        end,
        1,
        Sizing(),
        preview,
    )[0]


@scratch_scope()
def sync_day_sliced(
    spark: SparkSession,
    source: Source,
    lake: Table,
    staging: str,
    keys: Keys,
    date_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
    days_per_slice: int,
) -> int:
    """Stage source rows in ``[start, end)`` whose key is missing from the lake, using null-safe equality.

    A database source is read with one task per slice. The lake's window includes ``end``.
    """
    slices = DaySlices.between(start, end, days_per_slice)
    source_df = open_source(spark, source)
    check_append(source_df, staging)
    lake_keys_df = lake_keys_for(source_df, lake, keys, date_column, start, end)
    extract_df = read_slices(spark, source, date_column, slices)
    return append_delta(
        anti_join_keys_null_safe(extract_df, lake_keys_df, keys), staging
    )


@scratch_scope()
def sync_full_table(
    spark: SparkSession,
    source: Source,
    lake: Table,
    staging: str,
    split_column: Keys,
    max_splits: int = MAX_SPLITS,
    *,
    sizing: Sizing = Sizing(),
    stamp: Mapping[str, Column] | None = None,
) -> int:
    """Stage all new or changed source rows, comparing full rows with the lake by column position.

    A database source is read in even ranges of ``split_column``; pass a second column to split skewed
    values or nulls in the first. ``stamp`` adds trailing audit columns, such as a load timestamp, to the
    staged rows. The lake can also be the staging table, in which case a second run appends nothing.
    """
    source_df = open_source(spark, source)
    lake_df = scan_lake(spark, lake)
    stamp = dict(stamp or {})
    resolve_comparison_types(source_df.schema, lake_df.schema)
    check_append(source_df.withColumns(stamp), staging)
    extract_df = read_whole(spark, source, split_column, lake_df, max_splits, sizing)
    return append_delta(
        anti_join_full_row(extract_df, lake_df).withColumns(stamp), staging
    )


@scratch_scope()
def initial_load(
    spark: SparkSession,
    source: Source,
    target: str,
    split_column: Keys,
    max_splits: int = MAX_SPLITS,
    *,
    sizing: Sizing = Sizing(),
) -> int:
    """Copy the whole source into a new table. If the table exists, fail and leave it untouched.

    A database source is read in ranges of ``split_column`` with roughly equal row counts.
    """
    source_df = open_source(spark, source)
    check_split(source_df, split_column, max_splits)
    check_table_absent(spark, target)
    if isinstance(source, JdbcSource):
        source_df = scan_jdbc_where(
            spark,
            source,
            plan_ranges(spark, source, split_column, None, max_splits, sizing),
        )
    return sink_create(source_df, target)


@scratch_scope()
def extract_window(
    spark: SparkSession,
    source: Source,
    output_path: str,
    date_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
    day_column: str,
    splits: int | None = None,
) -> DataFrame:
    """Write the rows in ``[start, end]`` to a new Parquet directory partitioned by day, and read it back."""
    extract_df = read_window(spark, source, date_column, start, end, splits)
    output_df = extract_df.withColumn(day_column, day_of(extract_df, date_column))
    clustered(output_df, [day_column]).write.partitionBy(day_column).parquet(
        output_path
    )
    return spark.read.schema(output_df.schema).parquet(output_path)


def lake_keys_for(
    source: DataFrame,
    lake: Table,
    keys: Keys,
    date_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
) -> DataFrame:
    """Return the lake's keys in ``[start, end]``, checking that their types are compatible with the source's."""
    keys = resolve_keys(source, keys)
    lake_keys_df = scan_lake_window_keys(
        source.sparkSession, lake, keys, date_column, start, end
    )
    resolve_comparison_types(source.select(*columns(keys)).schema, lake_keys_df.schema)
    return lake_keys_df


def _stage_window(
    spark: SparkSession,
    source: Source,
    lake: Table,
    staging: str,
    keys: Keys,
    date_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
    splits: int | None,
    sizing: Sizing,
    preview: Preview | None,
) -> tuple[DataFrame, int]:
    source_df = open_source(spark, source)
    check_append(source_df, staging)
    lake_keys_df = lake_keys_for(source_df, lake, keys, date_column, start, end)
    extract_df = read_window(spark, source, date_column, start, end, splits, sizing)
    if preview is not None:
        preview(sampling.preview(extract_df))
    return extract_df, append_delta(
        anti_join_keys(extract_df, lake_keys_df, keys), staging
    )

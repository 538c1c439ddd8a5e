"""Rewrite a lake table to deduplicate rows, repair daily partitions or backfill new columns."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lakelevel.functions.equality import (
    any_of,
    fingerprint_digests,
    fingerprint_terms,
    all_not_null,
)
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    other_columns,
    resolve_column_name,
    resolve_keys,
    select_as,
)
from lakelevel.operators.skew import aggregate_preserving_keys, lookup_join
from lakelevel.operators.windows import day_of, is_on_days
from lakelevel.reports.fingerprints import compare_daily_fingerprints
from lakelevel.scratch import scratch_scope
from lakelevel.sources.catalog import check_table_absent, check_append, ensure_table
from lakelevel.sources.publish import (
    partition_column,
    get_partition_values,
    replace_partitions,
)
from lakelevel.sources.tables import sink_create


def compact_lake(
    lake: DataFrame,
    target: str,
    date_column: str,
    load_column: str,
    day_column: str = "op_day",
) -> None:
    """Overwrite ``target`` with the deduplicated rows of ``lake``, partitioned by day.

    Adds ``first_loaded_at``, ``last_loaded_at`` and ``n_copies`` to each row. The written files are
    read back and published only if their fingerprint, weighted by ``n_copies``, matches the original.
    The target is created if it does not exist.
    """
    spark = lake.sparkSession
    load_time = column(resolve_column_name(lake, load_column))
    data_columns = other_columns(lake, [resolve_column_name(lake, load_column)])
    day = day_of(lake, date_column).alias(day_column)
    compacted_df = aggregate_preserving_keys(
        lake,
        data_columns,
        F.min(load_time).alias("first_loaded_at"),
        F.max(load_time).alias("last_loaded_at"),
        count("*").alias("n_copies"),
    ).select("*", day)

    def compute_fingerprint(df: DataFrame, weight: Column) -> Row:
        sums = [F.sum(term * weight) for term in (lit(1), *fingerprint_terms())]
        return (
            df.withColumns(fingerprint_digests(df, data_columns))
            .agg(*sums)
            .collect()[0]
        )

    def verify_fingerprint(written_df: DataFrame) -> None:
        if compute_fingerprint(written_df, col("n_copies")) != compute_fingerprint(
            lake, lit(1)
        ):
            raise RuntimeError(
                f"the compacted rows differ from the lake; {target} is unchanged"
            )

    ensure_table(spark, target, compacted_df.schema, partition_by=day_column)
    replace_partitions(
        compacted_df,
        target,
        get_partition_values(spark, target),
        verify_fingerprint,
        lake.select(day),
    )


def repair_days(
    source: DataFrame,
    lake: str,
    date_column: str,
    stamp: Mapping[str, Column] | None = None,
) -> list[date | None]:
    """Overwrite the daily partitions that differ from the source and return their dates.

    The lake must be partitioned by the day of ``date_column``. ``stamp`` supplies the audit columns between
    the source columns and the partition column. Days are compared by fingerprint, which avoids shuffling
    rows. Each partition is replaced atomically and the others keep their files. After an interruption,
    a rerun picks up the days that still differ.
    """
    spark = source.sparkSession
    day_column = partition_column(spark, lake)
    replacement_df = source.withColumns(
        {**(stamp or {}), day_column: day_of(source, date_column)}
    )
    check_append(replacement_df, lake)
    comparison_df = compare_daily_fingerprints(source, spark.table(lake), date_column)
    days = [
        row.op_day
        for row in comparison_df.where(~col("in_step")).select("op_day").collect()
    ]
    if days:
        replace_partitions(
            replacement_df.where(is_on_days(source, date_column, days)), lake, days
        )
    return days


@scratch_scope()
def backfill_added_columns(
    source: DataFrame, lake: DataFrame, target: str, keys: Keys
) -> list[str]:
    """Create ``target`` from the lake with new source columns backfilled, and return their names.

    Each new column gets the single distinct non-null value among the source rows with the same key.
    ``fill_status`` is ``ambiguous`` if a column has conflicting values (it then stays null), ``absent``
    if there are no values, and ``filled`` otherwise. Source columns come first, in source order, so that
    full rows can still be compared by position. Lake-only columns and the status follow.
    """
    check_table_absent(source.sparkSession, target)
    lake_columns = {name.lower() for name in lake.columns}
    new_columns = [name for name in source.columns if name.lower() not in lake_columns]
    if not new_columns:
        raise ValueError("the source has no column that the lake lacks")
    keys = resolve_keys(lake, keys)
    shared_columns = [
        resolve_column_name(lake, name) for name in other_columns(source, new_columns)
    ]

    mins, maxes = (
        {name: agg_func(column(name)) for name in new_columns}
        for agg_func in (F.min, F.max)
    )
    status = (
        when(any_of(mins[name] != maxes[name] for name in new_columns), "ambiguous")
        .when(any_of(mins[name].isNotNull() for name in new_columns), "filled")
        .alias("fill_status")
    )
    lookup_df = (
        select_as(source, [*keys, *new_columns])
        .where(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(
            *[
                when(mins[name] == maxes[name], mins[name]).alias(name)
                for name in new_columns
            ],
            status,
        )
    )
    filled_df = lookup_join(lake, lookup_df, keys, "left").fillna(
        {"fill_status": "absent"}
    )
    source_columns = [resolve_column_name(filled_df, name) for name in source.columns]
    sink_create(
        filled_df.select(
            *columns(
                [*source_columns, *other_columns(lake, shared_columns), "fill_status"]
            )
        ),
        target,
    )
    return new_columns

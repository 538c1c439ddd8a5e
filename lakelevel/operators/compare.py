"""Find source rows that are missing from a lake table.

Tables are multisets: all duplicates of an unmatched source row are returned, and a single lake match
excludes them all. Key columns are matched by name. Full rows are compared by position, so the lake may
have different column names, wider types and extra trailing columns such as a load timestamp.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import DataType

from lakelevel.functions.equality import digest, resolve_comparison_types
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    quote_identifier,
    resolve_keys,
    select_as,
)
from lakelevel.functions.types import is_preserved_by_grouping
from lakelevel.operators.skew import (
    distinct_rows,
    aggregate_preserving_keys,
    find_hot_key_hashes,
    lookup_join,
    filter_possible_matches,
    repeat_rows,
)


def align_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the leading columns of ``df`` by position and drop the trailing ones."""
    if len(df.columns) < len(names):
        raise ValueError(
            f"a table of {len(df.columns)} columns cannot be aligned with {len(names)} columns"
        )
    leading_columns = df.columns[: len(names)]
    warn_if_reordered(names, leading_columns)
    return df.select(*map(quote_identifier, leading_columns)).toDF(*names)


def align_tables(source: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """Align all tables to the source's column names and widen them to common types."""
    types = resolve_comparison_types(source.schema, *[other.schema for other in others])
    renamed = [source, *[align_columns(other, source.columns) for other in others]]
    return [with_types(df, types) for df in renamed]


def with_types(df: DataFrame, types: Sequence[DataType]) -> DataFrame:
    """Cast the leading columns of ``df`` to ``types``, where they differ."""
    casts = [
        (field.name, target_type)
        for field, target_type in zip(df.schema, types)
        if field.dataType != target_type
    ]
    return df.withColumns(
        {name: column(name).cast(target_type) for name, target_type in casts}
    )


def warn_if_reordered(names: Sequence[str], other_names: Sequence[str]) -> None:
    """Warn when columns matched by position have the same names in a different order."""
    left_names, right_names = (
        [name.lower() for name in side] for side in (names, other_names)
    )
    if left_names != right_names and sorted(left_names) == sorted(right_names):
        warnings.warn(
            f"columns are paired by position, but ({', '.join(names)}) and "
            f"({', '.join(other_names)}) are the same names in another order",
            stacklevel=3,
        )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_copies(**tables: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in each table.

    ``count_copies(source_copies=source, lake_copies=lake)`` returns the first table's columns plus
    the two counts. Each table is shuffled once, after map-side partial aggregation, so heavily
    duplicated rows do not cause skew.
    """
    aligned = align_tables(*tables.values())
    tagged_dfs = [df.withColumn("__side", lit(side)) for side, df in enumerate(aligned)]
    counts = [
        count_if(col("__side") == side).alias(name) for side, name in enumerate(tables)
    ]
    return union_all(tagged_dfs).groupBy(*columns(aligned[0].columns)).agg(*counts)


def anti_join_keys(source: DataFrame, lake: DataFrame, keys: Keys) -> DataFrame:
    """Return source rows whose key is not in the lake. Rows with a null key column are always returned."""
    return _anti_join(source, lake, resolve_keys(source, keys), null_safe=False)


def anti_join_keys_null_safe(
    source: DataFrame, lake: DataFrame, keys: Keys
) -> DataFrame:
    """Return source rows whose key is not in the lake, using null-safe equality."""
    return _anti_join(source, lake, resolve_keys(source, keys), null_safe=True)


def anti_join_full_row(
    source: DataFrame, lake: DataFrame, *, counted: DataFrame | None = None
) -> DataFrame:
    """Return new and changed source rows: those that match no lake row on all columns.

    Compares values rather than hashes, so a collision cannot hide a change. Counting occurrences is
    cheaper than joining, as it shuffles each side once and needs no skew detection. Grouping would
    normalize negative zeros and maps, so tables that may contain them fall back to a join.

    Pass ``counted`` to reuse a materialized :func:`count_copies` result for source and lake, in that
    order. It may omit rows that are present in the lake.
    """
    if not all(is_preserved_by_grouping(field.dataType) for field in source.schema):
        return _join_whole_rows(source, lake)
    if counted is None:
        counted = count_copies(__in_source=source, __in_lake=lake)
    source_count_column, lake_count_column = counted.columns[-2:]
    unmatched = counted.where(column(lake_count_column) == 0).drop(lake_count_column)
    return with_types_of(repeat_rows(unmatched, source_count_column), source)


def prefilter_rows(table: DataFrame, small_df: DataFrame) -> DataFrame:
    """Align ``table`` to the columns of ``small_df`` and drop rows that definitely have no match in it."""
    aligned_small_df, aligned_table = align_tables(small_df, table)
    return filter_possible_matches(aligned_table, aligned_small_df, small_df.columns)


def distinct_new_rows(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch`` that are not in the much larger ``table``."""
    candidates = prefilter_rows(table, batch)
    if not all(is_preserved_by_grouping(field.dataType) for field in batch.schema):
        unmatched = _join_whole_rows(batch, candidates)
        return aggregate_preserving_keys(
            unmatched, batch.columns, count("*").alias("__copies")
        ).drop("__copies")
    counted = count_copies(__in_batch=batch, __in_table=candidates)
    new_rows = counted.where(col("__in_table") == 0).drop("__in_batch", "__in_table")
    return with_types_of(new_rows, batch)


def with_types_of(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Cast the leading columns of ``df`` to the types of ``reference_df``, by position."""
    return with_types(
        df, [field.dataType for field in reference_df.schema.toNullable()]
    )


def _anti_join(
    source: DataFrame, lake: DataFrame, keys: list[str], null_safe: bool
) -> DataFrame:
    _, lake_keys = align_tables(source.select(*columns(keys)), select_as(lake, keys))
    return lookup_join(
        source, distinct_rows(lake_keys), keys, "left_anti", null_safe=null_safe
    )


def _join_whole_rows(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Anti-join on all columns. Rows are mostly unique, so deduplication is only worth a shuffle under skew."""
    _, lake_rows = align_tables(source, lake)
    if find_hot_key_hashes(lake_rows, [digest(lake_rows)]):
        lake_rows = distinct_rows(lake_rows)
    return lookup_join(source, lake_rows, source.columns, "left_anti", null_safe=True)

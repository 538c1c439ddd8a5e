"""Key integrity checks and reports on deleted, moved, missing and renumbered keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from lakelevel.functions.equality import all_not_null
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    resolve_column_name,
    resolve_keys,
    select_as,
)
from lakelevel.functions.numbers import total
from lakelevel.functions.times import DateTimeLike
from lakelevel.operators.compare import (
    align_tables,
    anti_join_keys_null_safe,
    count_copies,
    union_all,
)
from lakelevel.operators.components import connected_components
from lakelevel.operators.ordering import RunningTotal
from lakelevel.operators.skew import flag_matches, lookup_join, filter_possible_matches
from lakelevel.operators.subsets import aggregate_by_each, with_every_label
from lakelevel.operators.windows import TimeWindow, resolve_time_column
from lakelevel.scratch import materialize


def audit_keys(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Check candidate keys, each a comma-separated column list, for nulls, duplicates and conflicts.

    Rows with a null in the key count only as ``null_rows``. A key is repeated if it has multiple
    rows, and conflicting if they are not all identical. Full rows are shuffled once to deduplicate
    them; each candidate then shuffles only its key columns.
    """
    groupings = {candidate: resolve_keys(df, candidate) for candidate in candidates}
    n_rows = col("rows")
    is_complete = col("is_complete")
    key_counts_df = aggregate_by_each(
        count_copies(__copies=df),
        groupings,
        F.sum("__copies").alias("rows"),
        (count("*") > 1).alias("conflicts"),
    )
    return (
        with_every_label(key_counts_df, list(groupings))
        .groupBy(col("label").alias("key_cols"))
        .agg(
            total(n_rows, ~is_complete).alias("null_rows"),
            count_if(is_complete).alias("distinct_keys"),
            count_if(is_complete & (n_rows > 1)).alias("repeated_keys"),
            count_if(is_complete & col("conflicts")).alias("conflicting_keys"),
            coalesce(F.max(when(is_complete, n_rows)), lit(0)).alias("max_rows"),
        )
    )


def audit_tables(
    tables: Mapping[str, DataFrame], candidates: Sequence[str]
) -> DataFrame:
    """Run :func:`audit_keys` on each table and union the results, tagged by ``table_name``."""
    return union_all(
        [
            audit_keys(df, candidates).select(lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        ]
    )


def find_deleted_at_source(
    source: DataFrame, lake: DataFrame, keys: Keys, id_column: str
) -> DataFrame:
    """Return lake rows whose key is no longer in the source, using a null-safe anti join.

    ``number_still_used`` flags rows whose ``id_column`` value exists in the source under another key,
    which suggests the row was moved rather than deleted.
    """
    deleted_df = materialize(anti_join_keys_null_safe(lake, source, keys))
    join_key = resolve_column_name(lake, id_column)
    source_ids_df = filter_possible_matches(
        select_as(source, [join_key]), deleted_df, [join_key]
    )
    return flag_matches(deleted_df, source_ids_df, [join_key], "number_still_used")


def find_window_false_positives(
    source: DataFrame,
    lake: DataFrame,
    keys: Keys,
    date_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
) -> DataFrame:
    """Find keys that a window sync would stage only because their lake rows fall outside the window.

    For each key, the result has ``source_rows`` within the window and the row counts ``lake_before``,
    ``lake_after`` and ``lake_undated``.
    """
    keys = resolve_keys(source, keys)
    window = TimeWindow.between(start, end)
    lake_category = (
        when(resolve_time_column(lake, date_column)[0].isNull(), "lake_undated")
        .when(window.holds(lake, date_column), "lake_inside")
        .when(window.starts_after(lake, date_column), "lake_before")
        .otherwise("lake_after")
    )
    window_df = source.where(window.holds(source, date_column))
    aligned_dfs = align_tables(
        window_df.select(*columns(keys), lit("source_rows").alias("__place")),
        lake.select(*columns(resolve_keys(lake, keys)), lake_category.alias("__place")),
    )
    categories = (
        "source_rows",
        "lake_before",
        "lake_after",
        "lake_undated",
        "lake_inside",
    )
    n_outside = col("lake_before") + col("lake_after") + col("lake_undated")
    return (
        union_all(aligned_dfs)
        .where(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(*[count_if(col("__place") == name).alias(name) for name in categories])
        .where((col("source_rows") > 0) & (col("lake_inside") == 0) & (n_outside > 0))
        .drop("lake_inside")
    )


def find_missing_ranges(
    source: DataFrame, lake: DataFrame, id_column: str
) -> DataFrame:
    """Group source IDs that are missing from the lake into ranges for backfilling.

    Only a source ID that is present in the lake ends a range. Each range has ``first_number``,
    ``last_number``, ``n_numbers`` and ``n_rows``. Ranges are identified by a running count of the
    present IDs that precede them (gaps and islands).
    """
    aligned_dfs = align_tables(
        *[
            df.select(
                column(resolve_column_name(df, id_column)).alias("number"),
                lit(in_lake).alias("in_lake"),
            )
            for df, in_lake in ((source, 0), (lake, 1))
        ]
    )
    source_ids_df = (
        union_all(aligned_dfs)
        .where(col("number").isNotNull())
        .groupBy("number")
        .agg(
            count_if(col("in_lake") == 0).alias("n_rows"),
            F.max("in_lake").alias("present"),
        )
        .where(col("n_rows") > 0)
    )
    return (
        RunningTotal.of(source_ids_df, ["number"], "present")
        .rows("present_before")
        .where(col("present") == 0)
        .groupBy("present_before")
        .agg(
            F.min("number").alias("first_number"),
            F.max("number").alias("last_number"),
            count("*").alias("n_numbers"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("present_before")
    )


def find_orphan_keys(
    children: DataFrame,
    foreign_key: str,
    load_column: str,
    lake_parents: DataFrame,
    source_parents: DataFrame,
) -> DataFrame:
    """Find ``foreign_key`` values that have no parent row in the lake.

    The result has ``n_rows``, ``first_loaded_at`` and ``in_source`` (whether the parent still exists
    in the source). Both parent DataFrames must contain only the parent key column.
    """
    foreign_key = resolve_column_name(children, foreign_key)
    key_dfs = [
        children.select(
            column(foreign_key),
            column(resolve_column_name(children, load_column)).alias("__loaded"),
        ),
        lake_parents.toDF(foreign_key),
        source_parents.toDF(foreign_key),
    ]
    table_index = col("__side")
    return (
        union_all([df.withColumn("__side", lit(i)) for i, df in enumerate(key_dfs)])
        .where(column(foreign_key).isNotNull())
        .groupBy(column(foreign_key))
        .agg(
            count_if(table_index == 0).alias("n_rows"),
            F.min("__loaded").alias("first_loaded_at"),
            bool_or(table_index == 1).alias("__in_lake"),
            bool_or(table_index == 2).alias("in_source"),
        )
        .where((col("n_rows") > 0) & ~col("__in_lake"))
        .drop("__in_lake")
    )


def link_renumbered(
    source: DataFrame, lake: DataFrame, id_column: str, natural_keys: Keys
) -> DataFrame:
    """Group all IDs that refer to the same event, following links transitively.

    Two IDs are linked if they occur with equal ``natural_keys`` in either table. Each ID gets an edge
    only to the minimum ID for that natural key, which avoids all-pairs edges. Each linked ID is
    returned with ``group_no`` (the minimum ID in its group), ``group_size`` and ``in_source``.
    """
    id_column = resolve_column_name(source, id_column)
    natural_keys = resolve_keys(source, natural_keys)
    column_names = [id_column, *natural_keys]
    aligned_dfs = align_tables(
        select_as(source, column_names), select_as(lake, column_names)
    )
    combined_df = union_all(aligned_dfs).where(all_not_null(column_names))
    min_id = F.min(column(id_column))
    multi_id_keys_df = materialize(
        combined_df.groupBy(*columns(natural_keys))
        .agg(
            min_id.alias("__least"),
            (min_id != F.max(column(id_column))).alias("__shared"),
        )
        .where("__shared")
        .drop("__shared")
    )
    edges_df = lookup_join(combined_df, multi_id_keys_df, natural_keys, "inner").select(
        column(id_column), "__least"
    )
    components_df = materialize(connected_components(edges_df))
    component_stats_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_no"), count("*").alias("group_size")
    )
    linked_ids_df = lookup_join(
        components_df, component_stats_df, ["component"], "inner"
    )
    source_ids_df = source.select(
        column(id_column).alias("node"), lit(True).alias("in_source")
    )
    candidate_ids_df = filter_possible_matches(
        source_ids_df, components_df, ["node"]
    ).distinct()
    return linked_ids_df.join(candidate_ids_df, "node", "left").select(
        col("node").alias(id_column),
        "group_no",
        "group_size",
        col("in_source").isNotNull().alias("in_source"),
    )

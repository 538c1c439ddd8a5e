"""Column-level differences between source and lake."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    struct,
    trim,
    when,
)

from lakelevel.functions.equality import all_of, differs, all_not_null
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    other_columns,
    resolve_column_name,
    resolve_keys,
)
from lakelevel.functions.numbers import total
from lakelevel.functions.times import truncate_to_month
from lakelevel.operators.compare import align_tables, union_all
from lakelevel.operators.skew import lookup_join
from lakelevel.operators.versions import get_latest_versions
from lakelevel.reports.reconcile import count_rows_per_key, count_row_copies
from lakelevel.scratch import materialize


def find_changed_cells(
    source: DataFrame, lake: DataFrame, keys: Keys, load_column: str
) -> DataFrame:
    """Return one row per key and column where the source differs from the lake's latest version.

    The source must have one row per key. ``change_kind`` is ``filled`` if only the lake value is null,
    ``cleared`` if only the source value is null, and ``altered`` otherwise.
    """
    keys = resolve_keys(source, keys)
    lake_keys = [lake.columns[source.columns.index(key)] for key in keys]
    source_df, latest_lake_df = align_tables(
        source, get_latest_versions(lake, lake_keys, load_column)
    )
    value_columns = other_columns(source_df, keys)

    def build_cell_diff(name: str) -> Column:
        new = col("__new")[name]
        old = col("__old")[name]
        change_kind = (
            when(old.isNull(), "filled")
            .when(new.isNull(), "cleared")
            .otherwise("altered")
        )
        diff_struct = struct(
            lit(name).alias("column_name"),
            change_kind.alias("change_kind"),
            old.cast("string").alias("lake_value"),
            new.cast("string").alias("source_value"),
        )
        return when(differs(new, old, source_df.schema[name].dataType), diff_struct)

    return (
        _pack_non_key_columns(source_df, keys, "__new")
        .join(_pack_non_key_columns(latest_lake_df, keys, "__old"), keys)
        .select(
            *columns(keys),
            inline(array_compact(array(*map(build_cell_diff, value_columns)))),
        )
    )


def classify_cosmetic_differences(
    source: DataFrame,
    lake: DataFrame,
    keys: Keys,
    text_columns: Keys,
    float_columns: Keys,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Classify each shared key with no exact row match in the lake as a ``real`` or ``cosmetic`` change.

    A change is cosmetic if any lake row matches after normalizing ``text_columns`` (trim, lowercase,
    empty to null) and comparing ``float_columns`` within the relative ``tolerance``. The source
    must have one row per key.
    """
    keys = resolve_keys(source, keys)
    text_names, float_names = (
        resolve_keys(source, names) if names else []
        for names in (text_columns, float_columns)
    )
    source_df, lake_df = align_tables(source, lake)
    value_columns = other_columns(source_df, keys)

    def is_exact_match(name: str) -> Column:
        return ~differs(
            col("__new")[name], column(name), source_df.schema[name].dataType
        )

    def is_approx_match(name: str) -> Column:
        new, old = col("__new")[name], column(name)
        if name in text_names:
            return _normalize_text(new).eqNullSafe(_normalize_text(old))
        if name in float_names:
            max_magnitude = greatest(F.abs(new), F.abs(old))
            within_tolerance = (max_magnitude < math.inf) & (
                F.abs(new - old) <= tolerance * max_magnitude
            )
            return is_exact_match(name) | coalesce(within_tolerance, lit(False))
        return is_exact_match(name)

    return (
        lookup_join(
            lake_df, _pack_non_key_columns(source_df, keys, "__new"), keys, "inner"
        )
        .groupBy(*columns(keys))
        .agg(
            bool_or(all_of(map(is_exact_match, value_columns))).alias("__exact"),
            bool_or(all_of(map(is_approx_match, value_columns))).alias("__near"),
        )
        .where(~col("__exact"))
        .select(
            *columns(keys),
            when(col("__near"), "cosmetic").otherwise("real").alias("verdict"),
        )
    )


def compute_column_drift(
    source: DataFrame, lake: DataFrame, keys: Keys, date_column: str
) -> DataFrame:
    """Count, per month and column, the shared keys with a source value never loaded into the lake.

    ``date_column`` must be one of the keys. Only keys with an unmatched row can have drifted, so only
    their rows are exploded into cells.
    """
    keys, date_key = resolve_keys(source, keys), resolve_column_name(
        source, date_column
    )
    if date_key not in keys:
        raise ValueError(f"the date column {date_key} must be one of the keys")
    aligned_dfs = [df.where(all_not_null(keys)) for df in align_tables(source, lake)]
    value_columns = other_columns(source, keys)
    month = truncate_to_month(column(date_key)).alias("op_month")
    shared_keys_df = materialize(
        count_rows_per_key(count_row_copies(*aligned_dfs), keys)
        .where((col("source_rows") > 0) & (col("lake_rows") > 0))
        .select(*columns(keys), (col("unmatched_rows") > 0).alias("__suspect"))
    )
    compared_df = (
        shared_keys_df.groupBy(month)
        .agg(count("*").alias("keys_compared"))
        .withColumn("column_name", explode(lit(value_columns)))
    )

    # Encode each cell as its row with all other columns nulled, so cells of any type fit in one array.
    cells = [
        [when(lit(name == target), column(name)).alias(name) for name in value_columns]
        for target in value_columns
    ]
    cell_array = array(*[struct(*cell) for cell in cells])
    combined_df = union_all(
        [df.withColumn("__in_lake", lit(i == 1)) for i, df in enumerate(aligned_dfs)]
    )
    candidate_keys_df = materialize(shared_keys_df.where("__suspect").drop("__suspect"))
    drifted_df = (
        lookup_join(combined_df, candidate_keys_df, keys, "left_semi")
        .select(
            *columns(keys),
            "__in_lake",
            posexplode(cell_array).alias("__position", "__value"),
        )
        .groupBy(*columns(keys), "__position", "__value")
        .agg(bool_or("__in_lake").alias("__received"))
        .where(~col("__received"))
        .groupBy(month, get(lit(value_columns), col("__position")).alias("column_name"))
        .agg(count_distinct(*columns(keys)).alias("keys_drifted"))
    )
    agg_exprs = [total(name).alias(name) for name in ("keys_compared", "keys_drifted")]
    return (
        union_all([compared_df, drifted_df])
        .groupBy("op_month", "column_name")
        .agg(*agg_exprs)
    )


def _pack_non_key_columns(
    df: DataFrame, keys: list[str], struct_name: str
) -> DataFrame:
    """Select the key columns and pack all other columns into a single struct."""
    return df.select(
        *columns(keys), struct(*columns(other_columns(df, keys))).alias(struct_name)
    )


def _normalize_text(text: Column) -> Column:
    return nullif(lower(trim(text)), lit(""))

"""Data distribution and skew reports for choosing a split column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    get,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType

from lakelevel.functions.names import Keys, column, columns, resolve_keys
from lakelevel.functions.numbers import floor_div, total
from lakelevel.functions.times import literal
from lakelevel.operators.compare import union_all
from lakelevel.operators.ranges import assign_key_ranges, get_split_field
from lakelevel.operators.subsets import aggregate_by_each, with_every_label
from lakelevel.plans.boundaries import collect_boundary_values


def count_rows_per_range(
    source: DataFrame, lake: DataFrame, split_column: str, n_splits: int
) -> DataFrame:
    """Count source and lake rows in each of the lake's equi-depth ranges, including empty ranges.

    Source keys above the lake's maximum all fall in the highest range; this report shows the resulting skew.
    """
    data_type = get_split_field(lake, split_column).dataType
    boundaries = collect_boundary_values(lake, split_column, n_splits)
    n_ranges = len(boundaries) + 2 if boundaries else 1
    bounds = array(*[literal(value, data_type) for value in boundaries])
    bounds = bounds.cast(ArrayType(data_type))

    range_ids_df = lake.sparkSession.range(n_ranges).select(
        col("id").cast("int").alias("range_id")
    )
    assigned_dfs = [
        assign_key_ranges(df, split_column, boundaries).select(
            "range_id", lit(1).alias(count_column)
        )
        for df, count_column in ((lake, "lake_rows"), (source, "source_rows"))
    ]
    counts = total("lake_rows").alias("lake_rows"), total("source_rows").alias(
        "source_rows"
    )
    return (
        union_all([range_ids_df, *assigned_dfs])
        .groupBy("range_id")
        .agg(*counts)
        .select(
            "range_id",
            get(bounds, col("range_id") - 1).alias("lower_bound"),
            get(bounds, col("range_id")).alias("upper_bound"),
            "lake_rows",
            "source_rows",
        )
    )


def compare_split_strategies(
    df: DataFrame, split_column: str, n_splits: int
) -> DataFrame:
    """Compare equal-width ranges, as used by Spark's JDBC reader, with equal-count ranges.

    Returns one row per strategy and non-empty range of an integer column. ``load_factor`` is the
    range's row count relative to an even split; its maximum is the read's expected slowdown.
    """
    field = get_split_field(df, split_column)
    if not isinstance(field.dataType, IntegralType):
        raise ValueError(
            f"column {field.name} is {field.dataType.simpleString()}, not an integer"
        )
    value = col("value")
    values_df = df.select(column(field.name).alias("value")).where(value.isNotNull())
    stats = values_df.agg(F.min(value), F.max(value), count("*")).collect()[0]
    min_value, max_value, n_rows = (stat or 0 for stat in stats)

    boundaries = collect_boundary_values(values_df, "value", n_splits)
    value_span = lit(str(max_value - min_value + 1)).cast("decimal(20,0)")
    equal_width_id = floor_div(
        (value.cast("decimal(20,0)") - min_value) * n_splits, value_span
    ).cast("int")
    strategies = create_map(
        lit("equal_width"), equal_width_id, lit("equal_count"), "range_id"
    )
    return (
        assign_key_ranges(values_df, "value", boundaries)
        .select(value, explode(strategies).alias("strategy", "range_id"))
        .groupBy("strategy", "range_id")
        .agg(
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            count("*").alias("n_rows"),
            (count("*") * n_splits / n_rows).alias("load_factor"),
        )
    )


def profile_split_columns(df: DataFrame, split_columns: Keys) -> DataFrame:
    """Compute the exact null count, distinct count and top value frequency of each candidate split column.

    Neither nulls nor rows sharing a value can be split across ranges, so the largest such group
    limits ``max_even_splits``.
    """
    split_columns = resolve_keys(df, split_columns)
    row_count = col("rows")
    is_not_null = col("is_complete")
    value_counts_df = aggregate_by_each(
        df.select(*columns(split_columns)),
        {name: [name] for name in split_columns},
        count("*").alias("rows"),
    )
    return (
        with_every_label(value_counts_df, split_columns)
        .groupBy(col("label").alias("column_name"))
        .agg(
            total(row_count, ~is_not_null).alias("null_rows"),
            count_if(is_not_null).alias("distinct_values"),
            coalesce(F.max(when(is_not_null, row_count)), lit(0)).alias(
                "top_value_rows"
            ),
            coalesce(floor_div(F.sum(row_count), F.max(row_count)), lit(0)).alias(
                "max_even_splits"
            ),
        )
    )

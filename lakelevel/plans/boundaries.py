"""Boundaries that split a table into ranges of roughly equal row count. Nulls are never ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from lakelevel.functions.equality import all_not_null
from lakelevel.functions.names import Keys, column, columns, resolve_keys
from lakelevel.functions.times import collect_values, from_micros, to_micros
from lakelevel.functions.types import TIME_TYPES
from lakelevel.operators.compare import union_all
from lakelevel.operators.ranges import get_split_field
from lakelevel.operators.ranking import rank_values
from lakelevel.operators.sampling import sample_adaptive
from lakelevel.operators.sketches import sketch_shard
from lakelevel.plans.sizing import MAX_SPLITS, Sizing, check_splits, profile_table_size
from lakelevel.scratch import materialize, scratch_scope

# Size of the KLL quantile sketch; its rank error is about 0.04% of the row count.
_QUANTILE_SKETCH_K = 8192


def compute_composite_boundaries(
    df: DataFrame, split_columns: Keys, n_splits: int
) -> DataFrame:
    """Compute exact boundaries on one or more columns; a second column subdivides hot values of the first.

    With ``step = rows // n_splits``, the boundaries are the distinct values at ranks ``step``,
    ``2 * step`` and so on, while at least one full step remains. The result has ``boundary_no``,
    the split columns and ``rows_below``.
    """
    check_splits(n_splits)
    split_columns = resolve_keys(df, split_columns)
    ranking = rank_values(df, split_columns)
    step = max(1, ranking.total // n_splits)
    ranks = range(step, ranking.total - step + 1, step)[: n_splits - 1]
    distinct_boundaries = collect_set(struct("rows_below", *columns(split_columns)))
    return (
        ranking.at_ranks(ranks)
        .agg(sort_array(distinct_boundaries).alias("taken"))
        .select(posexplode("taken").alias("position", "found"))
        .select(
            (col("position") + 1).alias("boundary_no"),
            *[
                col("found")[name].alias(name)
                for name in [*split_columns, "rows_below"]
            ],
        )
    )


def compute_equi_depth_boundaries(
    df: DataFrame, split_column: str, n_splits: int
) -> DataFrame:
    """Compute exact boundaries for one column, returned as ``boundary_no`` and ``boundary``."""
    values_df = df.select(
        column(get_split_field(df, split_column).name).alias("boundary")
    )
    return compute_composite_boundaries(values_df, "boundary", n_splits).drop(
        "rows_below"
    )


@scratch_scope()
def collect_boundary_values(df: DataFrame, split_column: str, n_splits: int) -> list:
    """Collect up to ``n_splits - 1`` exact boundaries for one column, in ascending order.

    Timezone-aware timestamps are returned as absolute instants.
    """
    if n_splits == 1:
        return []
    return [
        boundary
        for _, boundary in sorted(
            collect_values(compute_equi_depth_boundaries(df, split_column, n_splits))
        )
    ]


@scratch_scope()
def plan_boundaries(
    df: DataFrame,
    split_column: str,
    max_splits: int = MAX_SPLITS,
    sizing: Sizing = Sizing(),
) -> list:
    """Plan boundaries for reading a table with a distribution similar to ``df``.

    The row count determines the number of splits, and large tables are sampled.
    """
    _, n_splits, sample_df = _size_and_sample(df, split_column, max_splits, sizing)
    return collect_boundary_values(sample_df, split_column, n_splits)


def build_split_plan(
    df: DataFrame,
    split_column: str,
    max_splits: int = MAX_SPLITS,
    sizing: Sizing = Sizing(),
) -> DataFrame:
    """Build a plan to inspect or store: one row per split with its ``lower_bound`` (null for the first).

    Unlike :func:`plan_boundaries`, this keeps duplicate bounds, which indicate a value with too
    many rows for a single split.
    """
    field = get_split_field(df, split_column)
    n_rows, n_splits, sample_df = _size_and_sample(df, split_column, max_splits, sizing)
    plan_df = df.sparkSession.range(n_splits).select(
        col("id").cast("int").alias("split_no")
    )
    if n_splits == 1:
        plan_df = plan_df.withColumn("lower_bound", lit(None).cast(field.dataType))
    else:
        ranking = rank_values(sample_df, [field.name])
        if ranking.total == 0:
            ranking = rank_values(df, [field.name])
        ranks = [-(-split * ranking.total // n_splits) for split in range(1, n_splits)]
        bounds_df = ranking.at_ranks(ranks if ranking.total else []).select(
            col("rank_no").alias("split_no"), column(field.name).alias("lower_bound")
        )
        plan_df = (
            union_all([plan_df, bounds_df])
            .groupBy("split_no")
            .agg(F.max("lower_bound").alias("lower_bound"))
        )
    return plan_df.withColumns(
        {"n_splits": lit(n_splits), "n_rows": lit(n_rows).cast("long")}
    )


def compute_approx_boundaries(
    df: DataFrame, split_column: str, n_splits: int
) -> DataFrame:
    """Approximate the boundaries of an integer, date or timestamp column in one scan, without sorting.

    Boundaries may repeat. The KLL sketch stores actual values as 64-bit integers, so each boundary
    exists in the table.
    """
    check_splits(n_splits)
    field = get_split_field(df, split_column)
    is_time = isinstance(field.dataType, TIME_TYPES)
    if not is_time and not isinstance(field.dataType, IntegralType):
        raise ValueError(
            f"column {field.name} is neither an integer nor a date or timestamp"
        )
    value = (
        to_micros(column(field.name)) if is_time else column(field.name).cast("long")
    )
    probabilities = lit([split / n_splits for split in range(1, n_splits)]).cast(
        "array<double>"
    )
    sketch_df = (
        df.where(all_not_null([field.name]))
        .select(value.alias("value"), sketch_shard().alias("shard"))
        .groupBy("shard")
        .agg(kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_K).alias("sketch"))
        .agg(kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_K).alias("sketch"))
    )
    quantiles = when(
        kll_sketch_get_n_bigint("sketch") > 0,
        kll_sketch_get_quantile_bigint("sketch", probabilities),
    )
    boundary = from_micros(col("found")) if is_time else col("found")
    return sketch_df.select(posexplode(quantiles).alias("position", "found")).select(
        (col("position") + 1).alias("boundary_no"),
        boundary.cast(field.dataType).alias("boundary"),
    )


def _size_and_sample(
    df: DataFrame, split_column: str, max_splits: int, sizing: Sizing
) -> tuple[int, int, DataFrame]:
    """Return the row count, split count and values to rank. Samples are materialized to avoid resampling."""
    n_rows, n_splits = profile_table_size(df, max_splits, sizing).collect()[0]
    values_df = sample_adaptive(
        df, split_column, sizing.sample_threshold, sizing.sample_fraction, n_rows=n_rows
    )
    return (
        n_rows,
        n_splits,
        values_df if n_rows < sizing.sample_threshold else materialize(values_df),
    )

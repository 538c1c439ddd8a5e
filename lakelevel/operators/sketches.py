"""Mergeable sketches that estimate key frequencies and distinct counts without shuffling the keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    substr,
    when,
)

from lakelevel.functions.equality import digest, all_not_null
from lakelevel.functions.names import Keys, column, resolve_keys, select_as
from lakelevel.operators.compare import align_tables, union_all
from lakelevel.operators.windows import day_of

_SHARDS = 256
_SIDES = ("source", "lake")

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def sketch_shard() -> Column:
    """Return a shard key for two-stage aggregation, so that no single task merges every partial sketch."""
    return spark_partition_id() % _SHARDS


def find_hot_values(
    df: DataFrame, column_names: Keys, min_share: float = 0.005
) -> DataFrame:
    """Find the values of each column, including null, that occur in about ``min_share`` of the rows or more.

    A single scan builds a frequent-items sketch per column, with a count error below a tenth of
    ``min_share``. Every value at or above the threshold is returned, and none below 80% of it. The
    result has ``column_name``, ``value_text`` and ``est_rows``.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"the share must be from 0.0001 to 1, got {min_share}")
    max_items_tracked = math.ceil(40 / min_share)
    k = math.ceil(2 / min_share)
    column_values = [
        struct(
            lit(name).alias("column_name"), column(name).cast("string").alias("value")
        )
        for name in resolve_keys(df, column_names)
    ]
    # Encode null as an empty string, and prefix all other values with "=" to keep them distinct from it.
    item = coalesce(concat(lit("="), "value"), lit(""))
    sketches = (
        df.select(inline(array(*column_values)), sketch_shard().alias("shard"))
        .groupBy("column_name", "shard")
        .agg(
            call_function(
                "approx_top_k_accumulate", item, lit(max_items_tracked)
            ).alias("sketch"),
            count("*").alias("n_rows"),
        )
        .groupBy("column_name")
        .agg(
            call_function(
                "approx_top_k_combine", "sketch", lit(max_items_tracked)
            ).alias("sketch"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    top_items = call_function("approx_top_k_estimate", "sketch", lit(k))
    return (
        sketches.select("column_name", "n_rows", inline(top_items))
        .where(col("count") >= 0.9 * min_share * col("n_rows"))
        .select(
            "column_name",
            when(col("item") != "", substr("item", lit(2))).alias("value_text"),
            col("count").alias("est_rows"),
        )
    )


def build_daily_key_sketches(
    source: DataFrame, lake: DataFrame, keys: Keys, date_column: str
) -> DataFrame:
    """Build HyperLogLog sketches of the non-null keys per ``op_day``: ``source_sketch`` and ``lake_sketch``.

    Store the result so that :func:`estimate_key_counts` can later be run on any subset of days.
    """
    keys = resolve_keys(source, keys)

    def select_keys_with_day(df: DataFrame) -> DataFrame:
        keys_df = select_as(
            df.withColumn("__day", day_of(df, date_column)), [*keys, "__day"]
        )
        return keys_df.where(all_not_null(keys_df.columns))

    hashed_dfs = [
        df.select(col("__day").alias("op_day"), digest(df, keys).alias(side))
        for df, side in zip(
            align_tables(select_keys_with_day(source), select_keys_with_day(lake)),
            _SIDES,
        )
    ]
    return (
        union_all(hashed_dfs)
        .withColumn("shard", sketch_shard())
        .groupBy("op_day", "shard")
        .agg(*[hll_sketch_agg(side, _HLL_PRECISION).alias(side) for side in _SIDES])
        .groupBy("op_day")
        .agg(*[hll_union_agg(side).alias(f"{side}_sketch") for side in _SIDES])
    )


def estimate_key_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct key counts for the source, the lake and their union, per day and across all days."""
    merged = sketches.rollup("op_day").agg(
        when(grouping("op_day") == 0, "day").otherwise("total").alias("grain"),
        hll_union_agg("source_sketch").alias("source"),
        hll_union_agg("lake_sketch").alias("lake"),
        count("*").alias("n_days"),
    )
    return merged.where(col("n_days") > 0).select(
        "grain",
        "op_day",
        hll_sketch_estimate("source").alias("source_keys"),
        hll_sketch_estimate("lake").alias("lake_keys"),
        hll_sketch_estimate(hll_union("source", "lake")).alias("union_keys"),
    )

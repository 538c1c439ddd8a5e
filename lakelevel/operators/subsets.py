"""Aggregation over multiple grouping sets in a single scan and shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, lit, struct, when

from lakelevel.functions.equality import all_not_null
from lakelevel.functions.names import column, columns, other_columns
from lakelevel.scratch import create_local_dataframe


def aggregate_by_each(
    df: DataFrame, groupings: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Return the union of ``df.groupBy(names).agg(*aggregates)`` over each labelled grouping set.

    The grouping columns are dropped. Each row has the grouping's ``label``, ``is_complete`` (true
    if all of its grouping values are non-null) and the aggregates.
    """
    group_columns = list(
        dict.fromkeys(name for names in groupings.values() for name in names)
    )
    grouping_structs = [
        struct(
            lit(grouping_id).alias("__grouping"),
            all_not_null(names).alias("is_complete"),
            *[
                when(lit(name in names), column(name)).alias(name)
                for name in group_columns
            ],
        )
        for grouping_id, names in enumerate(groupings.values())
    ]
    return (
        df.select(
            inline(array(*grouping_structs)), *columns(other_columns(df, group_columns))
        )
        .groupBy("__grouping", "is_complete", *columns(group_columns))
        .agg(*aggregates)
        .drop(*columns(group_columns))
        .withColumn("label", get(lit(list(groupings)), col("__grouping")))
        .drop("__grouping")
    )


def with_every_label(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Append a null-filled placeholder row per label, so every label appears when grouping by label."""
    labels_df = create_local_dataframe(
        df.sparkSession, [(label,) for label in labels], "label string"
    )
    return df.unionByName(labels_df, allowMissingColumns=True)

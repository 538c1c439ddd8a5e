"""Assignment of rows to ranges of a split column."""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Sequence
from datetime import UTC

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, translate, when
from pyspark.sql.types import DataType, NumericType, StructField, TimestampType

from lakelevel.functions.names import column, resolve_column_name
from lakelevel.functions.times import literal, to_datetime, to_day
from lakelevel.functions.types import TEXT_TYPES, TIME_TYPES, TIMESTAMP_TYPES


def get_split_field(df: DataFrame, split_column: str) -> StructField:
    """Return the schema field of ``split_column``, or raise ``ValueError`` if its type is not splittable."""
    field = df.schema[resolve_column_name(df, split_column)]
    if not isinstance(field.dataType, (NumericType, *TEXT_TYPES, *TIME_TYPES)):
        raise ValueError(
            f"cannot split on {field.name} ({field.dataType.simpleString()}); "
            "use a number, text, date or timestamp column"
        )
    return field


def sort_boundaries(boundaries: Iterable, data_type: DataType) -> list:
    """Deduplicate boundaries and sort them in Spark's ascending order: strings by code point, NaN last.

    For a time-zone-aware timestamp, they are treated either all as instants or all as session-local times.
    """
    values = [value for value in boundaries if value is not None]
    if isinstance(data_type, TimestampType) and all(
        getattr(value, "tzinfo", None) for value in values
    ):
        return sorted({value.astimezone(UTC) for value in values})
    if isinstance(data_type, TIME_TYPES):
        values = map(
            to_datetime if isinstance(data_type, TIMESTAMP_TYPES) else to_day, values
        )
        return sorted(set(values))
    if any(
        isinstance(value, str) != isinstance(data_type, TEXT_TYPES) for value in values
    ):
        raise ValueError(
            f"boundaries {values} do not suit a {data_type.simpleString()} column"
        )
    non_nan_values = [value for value in values if value == value]
    return sorted(set(non_nan_values)) + [math.nan] * (
        len(non_nan_values) < len(values)
    )


def range_number(
    value: Column, sorted_boundaries: Sequence[Column], offset: int = 0
) -> Column:
    """Return ``offset`` plus the number of boundaries at or below a non-null value, using binary search."""
    if not sorted_boundaries:
        return lit(offset)
    middle = len(sorted_boundaries) // 2
    below = range_number(value, sorted_boundaries[:middle], offset)
    above = range_number(value, sorted_boundaries[middle + 1 :], offset + middle + 1)
    return when(value < sorted_boundaries[middle], below).otherwise(above)


def assign_key_ranges(
    df: DataFrame, split_column: str, boundaries: Iterable
) -> DataFrame:
    """Add ``range_id``, the number of distinct boundaries at or below the row's value.

    With k distinct boundaries, nulls get range k + 1. Without boundaries, every row is in range 0.
    The boundaries can be given in any order.
    """
    field = get_split_field(df, split_column)
    sorted_boundaries = [
        literal(b, field.dataType) for b in sort_boundaries(boundaries, field.dataType)
    ]
    value = column(field.name)
    null_range = len(sorted_boundaries) + 1 if sorted_boundaries else 0
    return df.withColumn(
        "range_id",
        when(value.isNull(), null_range).otherwise(
            range_number(value, sorted_boundaries)
        ),
    )


def assign_case_insensitive_ranges(
    df: DataFrame, split_column: str, boundaries: Sequence[str]
) -> DataFrame:
    """Add the ``range_id`` each row would have in a source with an ASCII case-insensitive collation.

    Boundaries sorted by code point may not be sorted under that collation. A row is therefore assigned
    to the first of the k boundaries, in the given order, that is greater than its value; to range k if
    there is none; and to k + 1 if it is null. Ranges may be empty but never overlap under any collation.
    """
    field = get_split_field(df, split_column)
    if not isinstance(field.dataType, TEXT_TYPES):
        raise ValueError(
            f"column {field.name} is {field.dataType.simpleString()}, not text"
        )
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    lowercased = col("__folded")
    range_id = when(lowercased.isNull(), len(boundaries) + 1 if boundaries else 0)
    for i, boundary in enumerate(boundaries):
        range_id = range_id.when(lowercased < boundary.translate(lowercase_map), i)
    return (
        df.withColumn(
            "__folded",
            translate(
                column(field.name), string.ascii_uppercase, string.ascii_lowercase
            ),
        )
        .withColumn("range_id", range_id.otherwise(len(boundaries)))
        .drop("__folded")
    )

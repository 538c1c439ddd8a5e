"""Column name resolution and quoting.

Identifier case varies across databases, catalogs and user input, so every column name passed
to a job is resolved against the table's schema before use.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

Keys = str | Sequence[str]


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return col(quote_identifier(name))


def columns(column_names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with these exact names."""
    return [column(name) for name in column_names]


def resolve_column_name(df: DataFrame, name: str) -> str:
    """Resolve ``name`` to a column name in ``df``, ignoring case and surrounding spaces."""
    if name in df.columns:
        return name
    normalised_name = name.strip(" ").lower()
    matches = [
        candidate for candidate in df.columns if candidate.lower() == normalised_name
    ]
    if len(matches) != 1:
        reason = "ambiguous" if matches else "unknown"
        raise ValueError(
            f"{reason} column {name!r}; the table has {', '.join(df.columns)}"
        )
    return matches[0]


def resolve_keys(df: DataFrame, keys: Keys | None) -> list[str]:
    """Resolve and deduplicate key columns given as a list or a comma-separated string."""
    if not keys:
        raise ValueError("at least one key column is required")
    key_names = keys.split(",") if isinstance(keys, str) else keys
    return list(dict.fromkeys(resolve_column_name(df, name) for name in key_names))


def select_as(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select columns case-insensitively and rename them to match ``column_names``."""
    return df.select(
        *[quote_identifier(resolve_column_name(df, name)) for name in column_names]
    ).toDF(*column_names)


def other_columns(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded``, in schema order."""
    return [name for name in df.columns if name not in excluded]


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return the data type of column ``name``, resolved case-insensitively."""
    return df.schema[resolve_column_name(df, name)].dataType

"""Sampling for read planning, and extract previews."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import conv, md5, substring

from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    resolve_column_name,
    resolve_keys,
)

SAMPLE_THRESHOLD = 1_000_000
SAMPLE_FRACTION = 0.05


def sample_adaptive(
    df: DataFrame,
    column_name: str,
    threshold: int = SAMPLE_THRESHOLD,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 42,
    hash_key: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample a column without replacement, or return it in full if there are fewer than ``threshold`` rows.

    A seeded sample still depends on the table's file layout; pass a unique column as ``hash_key``
    for a layout-independent sample. Pass ``n_rows`` if the row count is already known.
    """
    value = column(resolve_column_name(df, column_name))
    if (df.count() if n_rows is None else n_rows) < threshold:
        return df.select(value)
    if hash_key is not None:
        return sample_by_key(df, hash_key, fraction).select(value)
    return df.select(value).sample(fraction, seed=seed)


def sample_by_key(
    df: DataFrame, key: str, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return the rows whose key, cast to string, has an MD5 hash in the lowest ``fraction`` of the hash space.

    Selection depends only on the key, so any database can reproduce the sample.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be from 0 to 1, got {fraction}")
    leading_hex = substring(
        md5(column(resolve_column_name(df, key)).cast("string")), 1, 8
    )
    return df.where(
        conv(leading_hex, 16, 10).cast("long") < math.ceil(fraction * 16**8)
    )


def preview(df: DataFrame, n: int = 5, order_by: Keys | None = None) -> DataFrame:
    """Return ``n`` arbitrary rows of an extract, or the first ``n`` sorted by ``order_by`` if given."""
    ordered = (
        df if order_by is None else df.orderBy(*columns(resolve_keys(df, order_by)))
    )
    return ordered.limit(n)

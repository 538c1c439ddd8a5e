"""Choose the number of parallel read splits from a table's row count."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, least, lit, when

from lakelevel.functions.numbers import ceil_div
from lakelevel.operators.compare import union_all
from lakelevel.operators.sampling import SAMPLE_FRACTION, SAMPLE_THRESHOLD
from lakelevel.sources.jdbc import PROBE_ROWS

MAX_SPLITS = 50


@dataclass(frozen=True)
class Sizing:
    """Row count thresholds for partitioned reads.

    Tables of up to ``small_table`` rows use a single connection. Larger tables use one per
    ``rows_per_split`` rows, and at least two. At ``sample_threshold`` rows or more, boundaries are
    computed from a sample. A source with no lake copy is first sized by probing ``probe_rows`` rows.
    """

    small_table: int = 50_000
    rows_per_split: int = 200_000
    sample_threshold: int = SAMPLE_THRESHOLD
    sample_fraction: float = SAMPLE_FRACTION
    probe_rows: int = PROBE_ROWS

    def splits(self, n_rows: Column, max_splits: int) -> Column:
        """Return a column expression that computes the number of splits for a row count."""
        check_splits(max_splits)
        large_table_splits = greatest(ceil_div(n_rows, self.rows_per_split), lit(2))
        target_splits = when(n_rows <= self.small_table, 1).otherwise(
            large_table_splits
        )
        return least(target_splits, lit(max_splits)).cast("int")

    def n_splits(self, n_rows: int, max_splits: int) -> int:
        """Compute :meth:`splits` on the driver for a known row count."""
        check_splits(max_splits)
        return min(
            (
                1
                if n_rows <= self.small_table
                else max(-(-n_rows // self.rows_per_split), 2)
            ),
            max_splits,
        )


def check_splits(n_splits: int) -> None:
    """Raise ``ValueError`` if ``n_splits`` is less than 1."""
    if n_splits < 1:
        raise ValueError(f"at least one split is required, got {n_splits}")


def profile_table_size(
    df: DataFrame, max_splits: int = MAX_SPLITS, sizing: Sizing = Sizing()
) -> DataFrame:
    """Return a single row with the table's row count (``n_rows``) and split count (``n_splits``)."""
    count_df = df.agg(count("*").alias("n_rows"))
    return count_df.withColumn("n_splits", sizing.splits(col("n_rows"), max_splits))


def profile_table_sizes(
    tables: Mapping[str, DataFrame],
    max_splits: int = MAX_SPLITS,
    sizing: Sizing = Sizing(),
) -> DataFrame:
    """Run :func:`profile_table_size` on each table and union the results, tagged by ``table_name``."""
    return union_all(
        [
            profile_table_size(df, max_splits, sizing).select(
                lit(name).alias("table_name"), "*"
            )
            for name, df in tables.items()
        ]
    )

"""Read, create and append to catalog tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from lakelevel.functions.names import Keys, columns, resolve_keys
from lakelevel.functions.times import DateTimeLike
from lakelevel.operators.skew import clustered
from lakelevel.operators.windows import filter_window
from lakelevel.sources.catalog import (
    conform_to_table,
    check_table_absent,
    check_append,
    describe,
)
from lakelevel.sources.snapshots import Snapshots

Table = DataFrame | str

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing specification for a table that is hash-bucketed and sorted by the columns ``names``.

    A join on exactly those columns reads the table without a shuffle.
    """

    count: int
    names: Sequence[str]

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> BucketSpec | None:
        """Return the bucket spec of a catalog table, or None if it is not bucketed."""
        metadata = describe(spark, table)
        return (
            cls(metadata["num_buckets"], metadata["bucket_columns"])
            if "num_buckets" in metadata
            else None
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket; otherwise every task would write a file to every bucket."""
        return df.repartitionById(
            self.count, pmod(F.hash(*columns(self.names)), lit(self.count))
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.bucketBy(self.count, *self.names).sortBy(*self.names)


def scan_lake(spark: SparkSession, table: Table) -> DataFrame:
    """Read a full catalog table, or return ``table`` unchanged if it is already a DataFrame."""
    return spark.table(table) if isinstance(table, str) else table


def scan_lake_window_keys(
    spark: SparkSession,
    table: Table,
    keys: Keys,
    time_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
) -> DataFrame:
    """Return the key columns of rows with ``start <= time_column <= end``, including duplicates."""
    lake_df = scan_lake(spark, table)
    return filter_window(lake_df, time_column, start, end).select(
        *columns(resolve_keys(lake_df, keys))
    )


def sink_append(df: DataFrame, table: str) -> int:
    """Append to an existing table by column position, and return the number of rows written.

    For snapshot tables, the append is a single commit.
    """
    spark = df.sparkSession
    check_append(df, table)
    if snapshots := Snapshots.of(spark, table):
        commit = snapshots.begin(f"append to {table}")
        if n_rows := commit.append(table, df):
            commit.publish()
        return n_rows
    if buckets := BucketSpec.of(spark, table):
        df = buckets.gather(conform_to_table(df, table, spark.table(table)))
    return _write_and_count(
        df, table, lambda output_df: output_df.write.insertInto(table)
    )


def append_delta(df: DataFrame, table: str) -> int:
    """Append a small delta from a comparison of large tables, using :func:`sink_append`.

    The rows are rebalanced first to avoid writing one small file per task.
    """
    return sink_append(df.hint("rebalance"), table)


def append_by_partition(df: DataFrame, table: str, partition_by: Sequence[str]) -> int:
    """Cluster rows by partition before :func:`sink_append` to limit the files written per partition."""
    return sink_append(clustered(df, partition_by), table)


def sink_create(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
    buckets: BucketSpec | None = None,
) -> int:
    """Create a table from ``df`` and return the number of rows written. An existing table is never modified.

    If ``df`` is expensive to compute, pass a cheaper DataFrame as ``sample_from`` to detect skewed partitions.
    """
    check_table_absent(df.sparkSession, table)

    def write(output_df: DataFrame) -> None:
        (buckets.writer(output_df) if buckets else output_df.write).partitionBy(
            *partition_by
        ).saveAsTable(table)

    return _write_and_count(
        buckets.gather(df) if buckets else clustered(df, partition_by, sample_from),
        table,
        write,
    )


def _write_and_count(
    df: DataFrame, table: str, write: Callable[[DataFrame], None]
) -> int:
    observation = Observation()
    write(df.observe(observation, F.count("*").alias("rows")))
    n_rows = observation.get["rows"]
    _log.info("wrote %d rows to %s", n_rows, table)
    return n_rows

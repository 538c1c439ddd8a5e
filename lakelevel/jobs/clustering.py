"""Multi-column clustering and data skipping for range queries.

Partitioning only helps filters on one column. Here rows are split into files along a space-filling
curve over all clustering columns, and a statistics table stores each file's min/max values. Lookups
use those statistics to prune files before opening any.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from lakelevel.functions.equality import digest
from lakelevel.functions.names import (
    Keys,
    column,
    resolve_column_name,
    resolve_keys,
    get_column_type,
)
from lakelevel.functions.times import literal
from lakelevel.operators.curves import with_curve_position
from lakelevel.scratch import scratch_scope
from lakelevel.sources.catalog import check_table_absent, ensure_table, sql_in_predicate
from lakelevel.sources.deletion_vectors import ADDRESS, FILE
from lakelevel.sources.publish import replace_table
from lakelevel.sources.snapshots import Snapshots
from lakelevel.sources.tables import sink_create

ROWS_PER_FILE = 4_000_000
MIN_FILES = 96

# Bucket each column this many bits finer than the file count requires, so files can be evenly sized.
_EXTRA_RESOLUTION_BITS = 4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LookupResult:
    """The rows matching a lookup, with the number of files scanned and the table's total file count."""

    rows: DataFrame
    files_opened: int
    n_files: int


@scratch_scope()
def cluster_table(
    df: DataFrame,
    table: str,
    stats_table: str,
    cluster_columns: Keys,
    rows_per_file: int = ROWS_PER_FILE,
    min_files: int = MIN_FILES,
) -> int:
    """Create a clustered ``table`` with a trailing ``file_no`` column, plus ``stats_table``; return the row count.

    The data is shuffled once. With n files and k columns, a value appears in about one in n ** (1 / k) files.
    Rows with identical clustering keys are spread over as many files as needed.
    """
    if rows_per_file < 1 or min_files < 1:
        raise ValueError("a table needs at least one file, and a file at least one row")
    check_table_absent(df.sparkSession, table)
    cluster_columns = resolve_keys(df, cluster_columns)
    n_rows = df.count()
    clustered_df = along_curve(
        df, cluster_columns, n_rows, max(min_files, math.ceil(n_rows / rows_per_file))
    )
    sink_create(clustered_df.withColumn("file_no", spark_partition_id()), table)
    write_file_statistics(df.sparkSession, table, stats_table, cluster_columns)
    return n_rows


def along_curve(
    df: DataFrame, cluster_columns: Sequence[str], n_rows: int, n_files: int
) -> DataFrame:
    """Range-partition the ``n_rows`` rows into ``n_files`` even partitions, sorted along a space-filling curve."""
    bits = math.ceil(math.log2(n_files) / len(cluster_columns)) + _EXTRA_RESOLUTION_BITS

    # The row hash breaks curve position ties and the partition id spreads duplicates; both are stable on task retry.
    salted_df = df.withColumn("__salt", xxhash64(digest(df), spark_partition_id()))
    positioned_df = with_curve_position(
        salted_df, cluster_columns, bits, n_rows, "__place"
    )
    clustered_df = positioned_df.repartitionByRange(
        n_files, "__place", "__salt"
    ).sortWithinPartitions("__place")
    return clustered_df.drop("__place", "__salt")


def file_stats_aggregates(column_names: Sequence[str]) -> list[Column]:
    """Return the per-file aggregates: ``n_rows``, and column min/max values in ``least`` and ``greatest``."""
    min_max_structs = [
        struct(*[agg_func(column(name)).alias(name) for name in column_names]).alias(
            label
        )
        for label, agg_func in (("least", F.min), ("greatest", F.max))
    ]
    return [count("*").alias("n_rows"), *min_max_structs]


def write_file_statistics(
    spark: SparkSession, table: str, stats_table: str, column_names: Keys
) -> None:
    """Overwrite ``stats_table`` with each file's ``file_name``, ``n_rows``, ``least`` and ``greatest`` values."""
    table_df = spark.table(table)
    aggregates = file_stats_aggregates(resolve_keys(table_df, column_names))
    stats_df = table_df.groupBy(col("_metadata.file_name").alias("file_name")).agg(
        *aggregates
    )
    ensure_table(spark, stats_table, stats_df.schema)
    replace_table(stats_df, stats_table)


def lookup_by_ranges(
    spark: SparkSession, table: str, stats_table: str, **ranges: tuple[object, object]
) -> LookupResult:
    """Find the rows with ``low <= column <= high`` for every ``column=(low, high)``. Nulls never match.

    The result equals that of a full scan, since only files excluded by the statistics are pruned. Files added
    after the statistics were collected are always scanned. Tables with snapshots are read at the current one.
    """
    (table_df, paths), stats_df = _read_rows_and_file_paths(spark, table), spark.table(
        stats_table
    )
    row_filter, file_may_match = lit(True), lit(True)
    for requested_name, bounds in ranges.items():
        name = resolve_column_name(table_df, requested_name)
        low, high = (
            literal(bound, get_column_type(table_df, name)) for bound in bounds
        )
        row_filter &= column(name).between(low, high)
        if name in stats_df.schema["least"].dataType.names:
            file_may_match &= (col("least")[name] <= high) & (
                col("greatest")[name] >= low
            )

    pruned_files = {
        row[0]
        for row in stats_df.where(~file_may_match.eqNullSafe(True))
        .select("file_name")
        .collect()
    }
    all_files = [path.rpartition("/")[2] for path in paths]
    files_to_scan = [name for name in all_files if name not in pruned_files]
    if len(files_to_scan) < len(all_files):
        row_filter &= expr(sql_in_predicate(FILE, files_to_scan))
    _log.info(
        "a lookup in %s opens %d of %d files", table, len(files_to_scan), len(all_files)
    )
    return LookupResult(
        table_df.where(row_filter).drop(*ADDRESS), len(files_to_scan), len(all_files)
    )


def _read_rows_and_file_paths(
    spark: SparkSession, table: str
) -> tuple[DataFrame, set[str]]:
    """Return the table's rows with a file name column, and the paths of all its data files."""
    if snapshots := Snapshots.of(spark, table):
        df = snapshots.begin("").read(table, addresses=True)
        deletion_vectors_df = spark.table(snapshots.storage(table).vectors_table)
        return df, set(df.inputFiles()) - set(deletion_vectors_df.inputFiles())
    df = spark.table(table)
    return df.withColumn(FILE, col("_metadata.file_name")), set(df.inputFiles())

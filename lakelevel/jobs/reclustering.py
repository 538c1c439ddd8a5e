"""Incrementally recluster a growing table without rewriting all of its clustered files.

The table consists of a few runs, each sorted independently along the space-filling curve. Any job may append
or delete rows. Reclustering uses size-tiered compaction: it merges all appended rows, and any runs that are not
much larger, into one new run. Run sizes grow geometrically, so the run count and rewrites per row are logarithmic.
Data and file statistics are updated in one commit, which neither blocks nor waits for concurrent loads.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakelevel.functions.names import Keys, resolve_keys
from lakelevel.jobs.clustering import (
    MIN_FILES,
    ROWS_PER_FILE,
    along_curve,
    file_stats_aggregates,
)
from lakelevel.reports.fingerprints import fingerprint_table
from lakelevel.scratch import scratch_scope
from lakelevel.sources.catalog import sql_in_predicate
from lakelevel.sources.deletion_vectors import ADDRESS, FILE, WRITE
from lakelevel.sources.snapshots import Snapshots

# A run is not merged while its row count exceeds this multiple of the new run's.
GROWTH = 4


class ReclusterResult(NamedTuple):
    """The number of rows rewritten and the resulting number of sorted runs."""

    rows_written: int
    n_runs: int


@scratch_scope()
def recluster(
    spark: SparkSession,
    table: str,
    stats_table: str,
    cluster_by: Keys,
    rows_per_file: int = ROWS_PER_FILE,
    min_files: int = MIN_FILES,
) -> ReclusterResult:
    """Cluster the rows not yet covered by ``stats_table``, for use by ``clustering.lookup_by_ranges``.

    The first call rewrites the whole table; a call with no new data is a no-op. For small tables, the target file
    size is the row count divided by ``min_files``. The new files are read back and published only if their
    fingerprint matches the data they replace. A regular table is converted with :meth:`Snapshots.around`.
    Clustering replaces partitioning, so the table must be unpartitioned.
    """
    if rows_per_file < 1 or min_files < 1:
        raise ValueError("a table needs at least one file, and a file at least one row")
    snapshots, cluster_by = _open_clustered_table(spark, table, stats_table, cluster_by)
    commit = snapshots.begin(f"recluster {table}", rearranges=True)
    table_df = commit.read(table, addresses=True)
    write_ids = commit.writes(table)
    stats_df = commit.read(stats_table).where(sql_in_predicate("run", write_ids))
    run_sizes = dict(stats_df.groupBy("run").sum("n_rows").collect())
    new_writes = write_ids - run_sizes.keys()
    if not new_writes:
        return ReclusterResult(0, len(run_sizes))

    n_appended = table_df.where(sql_in_predicate(WRITE, new_writes)).count()
    runs_to_merge = select_runs_to_merge(run_sizes, n_appended)
    input_df = table_df.where(sql_in_predicate(WRITE, new_writes | runs_to_merge)).drop(
        *ADDRESS
    )
    n_rows = input_df.count() if runs_to_merge else n_appended
    target_file_rows = min(
        rows_per_file, max((n_appended + sum(run_sizes.values())) / min_files, 1)
    )
    clustered_df = along_curve(
        input_df, cluster_by, n_rows, max(math.ceil(n_rows / target_file_rows), 1)
    )
    written_df = commit.rewrite(table, new_writes | runs_to_merge, clustered_df)
    if fingerprint_table(written_df.drop(*ADDRESS)) != fingerprint_table(input_df):
        raise RuntimeError(
            f"the reclustered rows differ from those shown; {table} is unchanged"
        )
    commit.replace(
        stats_table,
        stats_df.where(sql_in_predicate("run", run_sizes.keys() - runs_to_merge)).union(
            _compute_file_stats(written_df, cluster_by)
        ),
    )
    commit.publish()
    return ReclusterResult(n_rows, len(run_sizes) - len(runs_to_merge) + (n_rows > 0))


def select_runs_to_merge(run_sizes: Mapping[str, int], new_run_size: int) -> set[str]:
    """Select runs, smallest first, while each is at most ``GROWTH`` times the new run's accumulated size."""
    selected = set()
    for run in sorted(run_sizes, key=run_sizes.get):
        if run_sizes[run] > GROWTH * new_run_size:
            break
        selected.add(run)
        new_run_size += run_sizes[run]
    return selected


def _open_clustered_table(
    spark: SparkSession, table: str, stats_table: str, cluster_by: Keys
) -> tuple[Snapshots, list[str]]:
    """Return the :class:`Snapshots` that manages both tables, and the resolved clustering column names."""
    snapshots = Snapshots.around(spark, table)
    if snapshots.storage(table).partition_by:
        raise ValueError(
            f"{table} is partitioned; cluster a copy of it on that column too"
        )
    cluster_by = resolve_keys(spark.table(table), cluster_by)
    snapshots.ensure_table(
        stats_table,
        _compute_file_stats(
            snapshots.begin("").read(table, addresses=True), cluster_by
        ).schema,
    )
    stats_columns = spark.table(stats_table).schema["least"].dataType.names
    if stats_columns != cluster_by:
        raise ValueError(
            f"{stats_table} describes {', '.join(stats_columns)}; other columns need a new table of statistics"
        )
    return snapshots, cluster_by


def _compute_file_stats(df: DataFrame, cluster_by: list[str]) -> DataFrame:
    return df.groupBy(col(WRITE).alias("run"), col(FILE).alias("file_name")).agg(
        *file_stats_aggregates(cluster_by)
    )

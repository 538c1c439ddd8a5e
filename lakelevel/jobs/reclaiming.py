"""Reclaim storage from deleted rows at a cost proportional to the number of deletes.

Compaction rewrites every partition that has any deleted rows. This job rewrites a segment (the output of
one write to one partition) only once its ratio of deleted rows reaches a threshold. That bounds write
amplification, so the job can run after every load. The remaining deletion vectors are merged to keep the
read-time join against them small.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col

from lakelevel.functions.names import columns
from lakelevel.reports.fingerprints import fingerprint_table
from lakelevel.sources.deletion_vectors import (
    FILE,
    PART,
    VECTORS,
    WRITE,
    PartitionSegment,
)
from lakelevel.sources.snapshots import Commit, Snapshots

# Limits write amplification to three copied rows per purged row.
MIN_DELETED_RATIO = 0.25


class ReclaimResult(NamedTuple):
    """Counts of deleted rows purged from the table's files and live rows copied in the process."""

    rows_freed: int = 0
    rows_copied: int = 0


def get_deletion_stats(spark: SparkSession, table: str) -> DataFrame:
    """Return ``rows_stored`` and ``rows_withdrawn`` for each write and partition with deleted rows.

    Reads only the deletion vectors and the affected files' footers. Later commits do not affect the result.
    """
    snapshots = Snapshots.of(spark, table)
    if snapshots is None:
        raise ValueError(f"{table} has no snapshots, so no row of it can be withdrawn")
    return _compute_deletion_stats(snapshots, snapshots.begin(""), table).drop(PART)


def purge_deleted_rows(
    spark: SparkSession, table: str, min_deleted_ratio: float = MIN_DELETED_RATIO
) -> ReclaimResult:
    """Rewrite segments at or above ``min_deleted_ratio`` and merge each partition's deletion vectors.

    Makes a single commit, or none if there is nothing to do, and allows concurrent appends. The new files are
    read back and published only if their fingerprint matches the data they replace. The old files are retained
    for earlier snapshots until :meth:`Snapshots.expire`.
    """
    if not 0 <= min_deleted_ratio <= 1:
        raise ValueError(f"min_share must be from 0 to 1, got {min_deleted_ratio}")
    snapshots = Snapshots.of(spark, table)
    if snapshots is None:
        return ReclaimResult()
    commit = snapshots.begin(f"reclaim {table}", rearranges=True)
    needs_purge = col("rows_withdrawn") >= min_deleted_ratio * col("rows_stored")
    segments_to_purge = (
        _compute_deletion_stats(snapshots, commit, table).where(needs_purge).collect()
    )
    vector_counts = Counter(segment.part for segment in commit.pieces(table, VECTORS))
    partitions = {row[PART] for row in segments_to_purge} | {
        part for part, count in vector_counts.items() if count > 1
    }
    if not partitions:
        return ReclaimResult()

    if segments_to_purge:
        live_df, written_df = commit.fold(
            table,
            {PartitionSegment(row[WRITE], row[PART]) for row in segments_to_purge},
        )
        if fingerprint_table(written_df) != fingerprint_table(live_df):
            raise RuntimeError(
                f"the rewritten rows differ from those shown; {table} is unchanged"
            )
    data_df, vectors_df = (
        df.where(col(PART).isin(*partitions)) for df in commit.read_thinned(table)
    )
    commit.replace_vectors(
        table,
        partitions,
        vectors_df.join(data_df.select(WRITE, PART, FILE).distinct(), [PART, FILE]),
    )
    commit.publish()
    n_purged = sum(row.rows_withdrawn for row in segments_to_purge)
    return ReclaimResult(
        n_purged, sum(row.rows_stored for row in segments_to_purge) - n_purged
    )


def _compute_deletion_stats(
    snapshots: Snapshots, commit: Commit, table: str
) -> DataFrame:
    data_df, vectors_df = commit.read_thinned(table)
    segment_keys = [WRITE, PART, *columns(snapshots.storage(table).partition_by)]
    stored_counts_df = data_df.groupBy(*segment_keys, FILE).agg(
        F.count("*").alias("rows_stored")
    )
    deleted_counts_df = vectors_df.groupBy(PART, FILE).agg(
        F.sum(bit_count("bits")).alias("rows_withdrawn")
    )
    sums = [F.sum(name).alias(name) for name in ("rows_stored", "rows_withdrawn")]
    return (
        stored_counts_df.join(deleted_counts_df, [PART, FILE], "left")
        .groupBy(*segment_keys)
        .agg(*sums)
    )

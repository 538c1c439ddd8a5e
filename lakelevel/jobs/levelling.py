"""Keep a table an exact replica of its source using row-level deletes and inserts.

Tables are multisets, so a change is a distinct row and the difference in its count. Deletes are recorded
in deletion vectors and inserts are appended, in one commit. Write volume therefore scales with the change
rather than the table size; :func:`compact_table` later applies the vectors to the data files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from lakelevel.functions.equality import digest
from lakelevel.functions.names import Keys, columns, other_columns, resolve_column_name
from lakelevel.functions.numbers import total
from lakelevel.functions.times import DateTimeLike, timestamp_ntz_literal
from lakelevel.operators import skew
from lakelevel.operators.compare import align_tables
from lakelevel.operators.ordering import OrderedGroups
from lakelevel.operators.skew import (
    bloom_filter_by_keys,
    aggregate_preserving_keys,
    lookup_join,
    filter_possible_matches,
    repeat_rows,
)
from lakelevel.plans.reads import Source, open_source, read_whole
from lakelevel.reports.fingerprints import fingerprint_table, observe_fingerprint
from lakelevel.scratch import materialize, materialize_counted, scratch_scope
from lakelevel.sources.catalog import check_append
from lakelevel.sources.deletion_vectors import ADDRESS
from lakelevel.sources.publish import filter_partitions
from lakelevel.sources.snapshots import Commit, Snapshots

COPY_CHANGE = "copy_change"


class ChangeCounts(NamedTuple):
    """The number of rows deleted and inserted by a run."""

    withdrawn: int = 0
    added: int = 0


def net_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ between the inputs, with ``copy_change`` (later minus earlier).

    Columns are matched by position and named as in ``later``; extra trailing columns in ``earlier`` are ignored.
    """
    positive_df, negative_df = (
        df.withColumn(COPY_CHANGE, lit(sign))
        for df, sign in zip(align_tables(later, earlier), (1, -1))
    )
    net_df = aggregate_preserving_keys(
        positive_df.union(negative_df),
        later.columns,
        F.sum(COPY_CHANGE).alias(COPY_CHANGE),
    )
    return net_df.where(col(COPY_CHANGE) != 0).hint("rebalance")


@scratch_scope()
def level_lake(
    spark: SparkSession,
    source: Source,
    lake: str,
    load_time: DateTimeLike,
    split_column: Keys | None = None,
    load_column: str = "loaded_at",
    derived: Mapping[str, Column] | None = None,
    find_changes: Callable[[DataFrame, DataFrame], DataFrame] = net_changes,
) -> ChangeCounts:
    """Sync ``lake`` to match the source exactly, including duplicates, without rewriting existing files.

    Excess duplicates are deleted most recently loaded first. Inserted rows get ``load_time``, and ``derived``
    supplies any columns after it, such as a partition date. Each run is atomic and commits nothing if there
    are no changes. A table without snapshots is adopted by :meth:`Snapshots.around`.
    ``split_column`` partitions a database read. By default both sides are shuffled once; for small
    differences, ``find_changes=summaries.net_changes_from_summaries`` shuffles only the differing data.
    """
    source_df = open_source(spark, source)
    stamp = {load_column: timestamp_ntz_literal(load_time), **(derived or {})}
    commit = Snapshots.around(spark, lake).begin(f"level {lake} at {load_time}")
    check_append(source_df.withColumns(stamp), lake)
    lake_df = commit.read(lake)
    if split_column is not None:
        source_df = read_whole(spark, source, split_column, lake_df)
    observation = Observation()
    changes_df, n_changes = materialize_counted(
        find_changes(lake_df, source_df).observe(
            observation, *_change_count_aggregates()
        )
    )
    if not n_changes:
        return ChangeCounts()
    change_counts = apply_net_changes(
        commit,
        lake,
        changes_df,
        stamp,
        [resolve_column_name(lake_df, load_column)],
        ChangeCounts(**observation.get),
    )
    commit.publish()
    return change_counts


@scratch_scope()
def apply_net_changes(
    commit: Commit,
    table: str,
    changes_df: DataFrame,
    stamp: Mapping[str, Column] | None = None,
    delete_order: Sequence[str] = (),
    change_counts: ChangeCounts | None = None,
) -> ChangeCounts:
    """Apply materialized :func:`net_changes` to a commit; raise ``ValueError`` if rows to delete are missing.

    ``stamp`` supplies the trailing columns of inserted rows. Duplicates are deleted in descending order of the
    ``delete_order`` columns. Pass precomputed ``change_counts`` to avoid aggregating the changes again.
    """
    count_delta = col(COPY_CHANGE)
    expected_counts = (
        ChangeCounts(*changes_df.agg(*_change_count_aggregates()).first())
        if change_counts is None
        else change_counts
    )
    if expected_counts.withdrawn:
        deletes_df = _find_rows_to_delete(
            commit.read(table, addresses=True),
            changes_df.where(count_delta < 0),
            delete_order,
        )
        if n_missing := expected_counts.withdrawn - commit.withdraw(table, deletes_df):
            raise ValueError(
                f"{table} lacks {n_missing} of the copies that are to be removed"
            )
    if expected_counts.added:
        inserts_df = repeat_rows(changes_df.where(count_delta > 0), COPY_CHANGE).hint(
            "rebalance"
        )
        commit.append(table, inserts_df.withColumns(dict(stamp or {})))
    return expected_counts


def compact_table(spark: SparkSession, table: str) -> int:
    """Rewrite partitions that contain deleted rows so their deletion vectors are no longer needed.

    The new files are read back and published only if their fingerprint matches that of the original rows,
    which is computed during the rewrite. Concurrent appends are allowed. Returns the number of partitions
    rewritten; an unpartitioned table counts as one partition.
    """
    snapshots = Snapshots.around(spark, table)
    commit = snapshots.begin(f"compact {table}", rearranges=True)
    partitions_with_deletes = commit.partitions(table, thinned_only=True)
    df = commit.read(table)
    if not partitions_with_deletes:
        return 0
    for name in snapshots.storage(table).partition_by:
        df = filter_partitions(df, name, partitions_with_deletes)
    observation = Observation()
    written_fingerprint = fingerprint_table(
        commit.replace(
            table,
            observe_fingerprint(df, observation),
            partitions_with_deletes,
            sample_from=df,
        )
    )
    # Spark may observe a retried stage twice or skip an empty one, so fall back to rereading the original rows.
    is_verified = any(written_fingerprint) and written_fingerprint == tuple(
        observation.get.values()
    )
    if not is_verified and written_fingerprint != fingerprint_table(df):
        raise RuntimeError(
            f"the compacted rows differ from those shown; {table} is unchanged"
        )
    commit.publish()
    return len(partitions_with_deletes)


def _change_count_aggregates() -> list[Column]:
    count_delta = col(COPY_CHANGE)
    return [
        total(-count_delta, count_delta < 0).alias("withdrawn"),
        total(count_delta, count_delta > 0).alias("added"),
    ]


def _find_rows_to_delete(
    target_df: DataFrame, deletes_df: DataFrame, delete_order: Sequence[str]
) -> DataFrame:
    """Return the addresses of ``-copy_change`` occurrences of each row. The table is scanned but not shuffled."""
    data_columns = target_df.columns[: len(other_columns(deletes_df, [COPY_CHANGE]))]
    with_id_df = deletes_df.toDF(*data_columns, COPY_CHANGE).withColumn(
        "__loss", monotonically_increasing_id()
    )
    deletes_df, n_deletes = materialize_counted(with_id_df)
    candidates_df = filter_possible_matches(target_df, deletes_df, data_columns)
    if n_deletes > skew.MAX_BROADCAST_HASHES:
        candidates_df = bloom_filter_by_keys(candidates_df, deletes_df, data_columns)
    candidates_df = materialize(candidates_df)
    sort_columns = [*delete_order, *ADDRESS]
    matched_df = lookup_join(
        candidates_df, deletes_df, data_columns, "inner", null_safe=True
    )
    matched_df = matched_df.select("__loss", COPY_CHANGE, *columns(sort_columns))
    # Rows matching one delete are identical, so hot keys can be detected from the candidates without running the join.
    row_hashes_df = candidates_df.select(
        digest(candidates_df, data_columns).alias("__loss")
    )
    ranked = OrderedGroups.of(
        matched_df, ["__loss"], sort_columns, row_hashes_df
    ).with_following(__greater=(F.sum, lit(1)))
    return ranked.rows.where(coalesce("__greater", lit(0)) < -col(COPY_CHANGE))

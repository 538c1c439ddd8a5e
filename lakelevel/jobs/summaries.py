"""Reconcile two tables that are expensive to join, transferring data in proportion to their difference.

Each table is scanned independently three times: to estimate the difference, to build an invertible Bloom lookup
table (IBLT) of that size, and to fetch the rows decoded from the IBLTs. Only those rows are compared by value.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit

from lakelevel.jobs.levelling import net_changes
from lakelevel.operators import invertible, skew
from lakelevel.operators.compare import (
    align_tables,
    anti_join_full_row,
    count_copies,
    union_all,
    with_types_of,
)
from lakelevel.operators.invertible import ID, PART
from lakelevel.operators.skew import bloom_filter_by_keys, lookup_join
from lakelevel.scratch import (
    create_local_dataframe,
    materialize,
    materialize_counted,
    scratch_scope,
)
from lakelevel.sources.catalog import check_table_absent, check_append, ensure_table
from lakelevel.sources.tables import append_delta, sink_append, sink_create

_log = logging.getLogger(__name__)


class TransferStats(NamedTuple):
    """Data transfer metrics for both tables. ``summary_bytes`` is the uncompressed size of the sketch values."""

    expected_differences: int
    summary_bytes: int
    rows_fetched: int
    n_parts: int
    parts_compared_in_full: int


def fetch_differing_rows(
    source: DataFrame, lake: DataFrame, expected_differences: int | None = None
) -> tuple[DataFrame, DataFrame, TransferStats]:
    """Fetch from each table all occurrences of the rows whose counts differ, possibly with false positives.

    Columns are matched by position, and the tables must not change during the call. ``expected_differences``
    skips the estimation scan. If it is too low, partitions that cannot be decoded are fetched in full, so no
    difference is missed unless two 64-bit hashes collide.
    """
    aligned_dfs, summary_bytes = align_tables(source, lake), 0

    def materialize_sketch(
        sketch_df: DataFrame, row_bytes: int | None = None
    ) -> DataFrame:
        nonlocal summary_bytes
        materialized_df, n_rows = materialize_counted(sketch_df)
        summary_bytes += n_rows * (row_bytes or 8 * len(sketch_df.columns))
        return materialized_df

    if expected_differences is None:
        strata = [
            materialize_sketch(invertible.build_strata_estimator(df))
            for df in aligned_dfs
        ]
        expected_differences = invertible.estimate_differences(*strata)
    n_parts = max(1, math.ceil(expected_differences / invertible.DIFFERENCES_PER_PART))
    iblts = [
        materialize_sketch(invertible.build_iblt(df, n_parts), invertible.PART_BYTES)
        for df in aligned_dfs
    ]
    observation = Observation()
    metrics = count(ID).alias("ids"), count_if(col(ID).isNull()).alias("stuck")
    decoded_df = materialize(
        invertible.decode_iblt_difference(*iblts).observe(observation, *metrics)
    )
    n_ids, n_undecoded = observation.get["ids"], observation.get["stuck"]

    def fetch_rows(df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        matched_dfs = [
            lookup_join(
                candidate_df, decoded_df, [PART, ID], "left_semi", n_lookup=n_ids
            )
        ]
        if n_undecoded:
            undecoded_parts_df = decoded_df.where(col(ID).isNull()).select(PART)
            matched_dfs.append(
                lookup_join(
                    df, undecoded_parts_df, [PART], "left_semi", n_lookup=n_undecoded
                )
            )
        return union_all(matched_dfs).drop(PART, ID)

    hashed_dfs = candidate_dfs = [
        df.withColumns(invertible.row_id_columns(df, n_parts)) for df in aligned_dfs
    ]
    if n_ids > skew.MAX_BROADCAST_ROWS:
        candidate_dfs, _ = _materialize_together(
            [bloom_filter_by_keys(df, decoded_df, [ID]) for df in hashed_dfs]
        )
    (source_diff_df, lake_diff_df), n_fetched = _materialize_together(
        list(map(fetch_rows, hashed_dfs, candidate_dfs))
    )
    return (
        source_diff_df,
        lake_diff_df,
        TransferStats(
            expected_differences, summary_bytes, n_fetched, n_parts, n_undecoded
        ),
    )


def net_changes_from_summaries(
    earlier: DataFrame, later: DataFrame, expected_differences: int | None = None
) -> DataFrame:
    """Compute :func:`levelling.net_changes` on only the rows returned by :func:`fetch_differing_rows`.

    Each table is scanned up to three times. No rows are shuffled if the differing IDs can be broadcast;
    otherwise only rows that pass a Bloom filter of the IDs are. When using this as ``find_changes`` in
    :func:`levelling.level_lake`, set ``split_column`` for a database source so it is read once and materialized.
    """
    later_diff_df, earlier_diff_df, transfer_stats = fetch_differing_rows(
        later, earlier, expected_differences
    )
    _log.info("changes found from summaries: %s", transfer_stats)
    return net_changes(earlier_diff_df, later_diff_df)


@scratch_scope()
def reconcile_from_summaries(
    source: DataFrame,
    lake: DataFrame,
    diff_table: str,
    staging: str,
    report: str,
    expected_differences: int | None = None,
) -> TransferStats:
    """Create ``diff_table``, stage rows entirely absent from the lake, and append transfer stats to ``report``.

    ``diff_table`` contains each distinct row whose count differs between the tables, with its ``source_copies``
    and ``lake_copies``. The staged rows are exactly those a full-table sync would stage.
    """
    spark = source.sparkSession
    check_table_absent(spark, diff_table)
    check_append(source, staging)
    source_diff_df, lake_diff_df, transfer_stats = fetch_differing_rows(
        source, lake, expected_differences
    )
    counts_df = count_copies(source_copies=source_diff_df, lake_copies=lake_diff_df)
    sink_create(counts_df.where("source_copies != lake_copies"), diff_table)
    missing_df = anti_join_full_row(
        source_diff_df, lake_diff_df, counted=spark.table(diff_table)
    )
    append_delta(with_types_of(missing_df, source), staging)

    stats_df = create_local_dataframe(
        spark,
        [transfer_stats],
        ", ".join(f"{name} long" for name in TransferStats._fields),
    )
    ensure_table(spark, report, stats_df.schema)
    sink_append(stats_df, report)
    return transfer_stats


def _materialize_together(dfs: Sequence[DataFrame]) -> tuple[list[DataFrame], int]:
    """Materialize DataFrames with the same columns and return them with their total row count.

    Runs as a single query, so a table joined to all of them is read and broadcast or shuffled only once.
    """
    tagged_dfs = [df.withColumn("__side", lit(index)) for index, df in enumerate(dfs)]
    materialized_df, n_rows = materialize_counted(union_all(tagged_dfs))
    return [
        materialized_df.where(col("__side") == index).drop("__side")
        for index in range(len(dfs))
    ], n_rows

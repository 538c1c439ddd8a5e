"""Update multiple lake tables in one run and publish them atomically as a single snapshot.

Each completed table is checkpointed in the pending commit, so the next run can resume an interrupted
one without rewriting that table. Readers see none of the changes until the commit is published.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from lakelevel.functions.equality import resolve_comparison_types
from lakelevel.functions.names import Keys
from lakelevel.functions.times import DateTimeLike, to_day
from lakelevel.operators.compare import anti_join_full_row
from lakelevel.operators.windows import day_of, is_on_days
from lakelevel.plans.reads import Source, check_split, open_source, read_whole
from lakelevel.plans.sizing import MAX_SPLITS
from lakelevel.scratch import create_local_dataframe, materialize_counted, scratch_scope
from lakelevel.sources.catalog import check_append, ensure_table
from lakelevel.sources.publish import partition_column
from lakelevel.sources.snapshots import Commit, Snapshots
from lakelevel.sources.tables import sink_append

REPORT_SCHEMA = "table_name string, job string, source_rows long, rows_appended long"


@dataclass(frozen=True)
class TablePair:
    """A source, its target lake table (which may not exist yet), and the column used to split database reads."""

    name: str
    source: Source
    lake: str
    split_column: Keys


@dataclass(frozen=True)
class DatedPair:
    """A source and its target lake table, partitioned by day on the source's ``date_column``."""

    source: Source
    lake: str
    date_column: str


@scratch_scope()
def sync_table_set(
    spark: SparkSession,
    pairs: Sequence[TablePair],
    snapshot_log: str,
    report_table: str,
    audit_columns: Mapping[str, Column] | None = None,
    max_writes: int | None = None,
) -> bool:
    """Append missing source rows to each lake table, creating tables as needed, and publish one snapshot.

    ``snapshot_log`` identifies the :class:`Snapshots` log; existing tables it does not manage yet are added to it.
    All pairs are validated before any write. ``audit_columns`` populates the trailing columns of the tables that
    have them. The snapshot is published only once every source row has a matching lake row, after which one row
    per table is appended to ``report_table``. Returns False if the run stops early at ``max_writes``.
    """
    audit_columns_per_table = [
        _validate_audit_columns(spark, pair, dict(audit_columns or {}))
        for pair in pairs
    ]
    snapshots = Snapshots(spark, snapshot_log)
    for pair in pairs:
        snapshots.ensure_table(pair.lake, open_source(spark, pair.source).schema)

    commit = snapshots.resume("sync table set")
    synced = []
    n_written = 0
    for pair, table_audit_columns in zip(pairs, audit_columns_per_table):
        if n_written == max_writes:
            return False
        is_new = commit.introduces(pair.lake)
        source_df = read_whole(
            spark,
            pair.source,
            pair.split_column,
            None if is_new else commit.read(pair.lake),
        )
        n_written += _append_missing_and_verify(
            commit, source_df, pair.lake, table_audit_columns
        )
        synced.append(
            (
                pair.name,
                "initial" if is_new else "full",
                source_df,
                commit.read_added(pair.lake),
            )
        )

    # Defer the counts until here, since a run that stops early writes no report.
    report_rows = [
        (name, job, source_df.count(), added_df.count())
        for name, job, source_df, added_df in synced
    ]
    if any(commit.changes(pair.lake) for pair in pairs):
        commit.publish()
    ensure_table(spark, report_table, REPORT_SCHEMA)
    sink_append(create_local_dataframe(spark, report_rows, REPORT_SCHEMA), report_table)
    return True


@scratch_scope()
def reload_days(
    snapshots: Snapshots,
    pairs: Sequence[DatedPair],
    first_day: DateTimeLike,
    last_day: DateTimeLike,
    run_id: str,
    audit_columns: Mapping[str, Column] | None = None,
    max_writes: int | None = None,
) -> int | None:
    """Overwrite an inclusive date range in each lake table from its source and return the snapshot number.

    Other partitions and rows with a null date are not written. ``audit_columns`` populates the columns between
    the source columns and the partition column. A run that stops at ``max_writes`` returns None and allocates
    no snapshot number. Like any interrupted run, it is resumed by the next run with the same ``run_id``.
    """
    spark = snapshots.spark
    start_date = to_day(first_day)
    end_date = to_day(last_day)
    if end_date < start_date:
        raise ValueError(
            f"the days from {start_date} to {end_date} are in the wrong order"
        )
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]

    def add_lake_columns(df: DataFrame, pair: DatedPair) -> DataFrame:
        return df.withColumns(
            {**(audit_columns or {}), "__day": day_of(df, pair.date_column)}
        )

    for pair in pairs:
        partition_column(spark, pair.lake)
        check_append(add_lake_columns(open_source(spark, pair.source), pair), pair.lake)
    commit = snapshots.resume(f"reload {start_date} to {end_date}, run {run_id}")
    for n_written, pair in enumerate(
        [pair for pair in pairs if not commit.changes(pair.lake)]
    ):
        if n_written == max_writes:
            return None
        date_col = pair.date_column
        source_df = read_whole(
            spark,
            pair.source,
            date_col,
            narrow=lambda df: df.where(is_on_days(df, date_col, days)),
        )
        commit.replace(pair.lake, add_lake_columns(source_df, pair), days)
        commit.save()
    return commit.publish()


def _validate_audit_columns(
    spark: SparkSession, pair: TablePair, audit_columns: dict[str, Column]
) -> dict[str, Column]:
    source_df = open_source(spark, pair.source)
    check_split(source_df, pair.split_column, MAX_SPLITS)
    lake_df = (
        spark.table(pair.lake) if spark.catalog.tableExists(pair.lake) else source_df
    )
    resolve_comparison_types(source_df.schema, lake_df.schema)
    if len(lake_df.columns) == len(source_df.columns):
        audit_columns = {}
    if lake_df is not source_df:
        check_append(source_df.withColumns(audit_columns), pair.lake)
    return audit_columns


def _append_missing_and_verify(
    commit: Commit, df: DataFrame, lake: str, audit_columns: dict[str, Column]
) -> bool:
    """Append missing rows, verify the write and checkpoint the commit. Return False if no rows were missing.

    Every source row must be present in the table's data files: either the existing files, which an append
    does not modify, or the new files, which are read back for verification.
    """
    if commit.introduces(lake) and not commit.changes(lake):
        unmatched_df = df
        commit.append(lake, df.withColumns(audit_columns))
    else:
        unmatched_df, n_unmatched = materialize_counted(
            anti_join_full_row(df, commit.read(lake))
        )
        if not n_unmatched:
            return False
        commit.append(lake, unmatched_df.hint("rebalance").withColumns(audit_columns))
    if not anti_join_full_row(unmatched_df, commit.read_added(lake)).isEmpty():
        raise RuntimeError(f"{lake} still lacks source rows; nothing was published")
    commit.save()
    return True

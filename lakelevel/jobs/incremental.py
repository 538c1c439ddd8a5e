"""Incremental sync jobs based on high-water marks, daily fingerprints or bounded batches."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    resolve_column_name,
    resolve_keys,
    select_as,
    get_column_type,
)
from lakelevel.functions.times import collect_values, literal
from lakelevel.operators.compare import (
    align_tables,
    anti_join_full_row,
    anti_join_keys_null_safe,
)
from lakelevel.operators.skew import lookup_join, filter_possible_matches
from lakelevel.operators.windows import day_of, is_on_days
from lakelevel.plans.reads import (
    Source,
    open_source,
    read_after,
    read_distinct,
    read_whole,
)
from lakelevel.reports.fingerprints import fingerprint_days
from lakelevel.scratch import (
    create_local_dataframe,
    materialize,
    materialize_counted,
    scratch_scope,
)
from lakelevel.sources.catalog import (
    check_append,
    ensure_table,
    set_table_property,
    get_table_property,
)
from lakelevel.sources.publish import replace_table
from lakelevel.sources.tables import (
    Table,
    append_delta,
    scan_lake,
    sink_append,
    sink_create,
)

_ROUND_UNDER_WAY = "lakelevel.round_under_way"
_LOG_SCHEMA = "round_no int, n_days int, first_day date, last_day date, rows_appended long, rows_left long"


@scratch_scope()
def sync_from_high_water_mark(
    spark: SparkSession,
    source: Source,
    lake: Table,
    staging: str,
    watermark_table: str,
    groups: Keys,
    change_column: str,
) -> int:
    """Stage rows changed after their group's high-water mark, then advance the watermarks.

    The first run creates ``watermark_table`` from the lake's latest change per group; later runs
    do not read the lake. Groups without a watermark are staged in full, but rows with a null change
    time are never staged. Watermarks are append-only (the maximum applies) and written after the rows
    are staged, giving at-least-once delivery if the job fails between the two writes.

    Only rows above the minimum watermark are read, plus older rows for groups without a watermark.
    """
    source_df = open_source(spark, source)
    groups, resolved_change_column = resolve_keys(
        source_df, groups
    ), resolve_column_name(source_df, change_column)
    check_append(source_df, staging)

    def compute_watermarks(df: DataFrame, name: str) -> DataFrame:
        grouped = select_as(df, [*groups, name]).groupBy(*columns(groups))
        return grouped.agg(F.max(column(name)).alias("mark"))

    if not spark.catalog.tableExists(watermark_table):
        sink_create(
            compute_watermarks(scan_lake(spark, lake), resolved_change_column),
            watermark_table,
        )
    watermarks_df = compute_watermarks(
        spark.table(watermark_table), "mark"
    ).withColumnRenamed("mark", "__mark")
    candidates_df = _read_incremental_candidates(
        spark,
        source,
        watermarks_df.where(col("__mark").isNotNull()),
        groups,
        resolved_change_column,
    )
    is_new = col("__mark").isNull() | (column(resolved_change_column) > col("__mark"))
    new_df, n_new = materialize_counted(
        lookup_join(candidates_df, watermarks_df, groups, "left", null_safe=True)
        .where(is_new)
        .drop("__mark")
    )
    if n_new:
        sink_append(new_df, staging)
        sink_append(compute_watermarks(new_df, resolved_change_column), watermark_table)
    return n_new


@scratch_scope()
def sync_changed_days(
    spark: SparkSession,
    source: Source,
    lake: Table,
    staging: str,
    fingerprint_table: str,
    date_column: str,
    stamp: Mapping[str, Column] | None = None,
) -> int:
    """Run the full-table sync only for days whose source data has changed since the last run.

    ``fingerprint_table`` stores one fingerprint per source day; days no longer in the source are dropped.
    Unchanged days cost a source scan, but no shuffle or lake read. The first run skips only days that
    already match the lake, which have nothing to stage. Fingerprints are replaced after the append, so a
    failure between the two writes loses no data. ``stamp`` supplies the staging table's trailing columns.
    """
    trailing_columns = dict(stamp or {})
    check_append(open_source(spark, source).withColumns(trailing_columns), staging)
    source_df = read_whole(spark, source, date_column)
    lake_df = scan_lake(spark, lake)
    aligned_source_df, aligned_lake_df = align_tables(source_df, lake_df)
    is_first_run = not spark.catalog.tableExists(fingerprint_table)
    baseline_df = (
        fingerprint_days(aligned_lake_df, date_column)
        if is_first_run
        else spark.table(fingerprint_table)
    )
    fingerprints_df = materialize(fingerprint_days(aligned_source_df, date_column))
    changed_days = [
        row.op_day for row in fingerprints_df.subtract(baseline_df).collect()
    ]
    filtered_dfs = [
        df.where(is_on_days(df, date_column, changed_days))
        for df in (source_df, aligned_lake_df)
    ]
    n_staged = (
        append_delta(
            anti_join_full_row(*filtered_dfs).withColumns(trailing_columns), staging
        )
        if changed_days
        else 0
    )
    ensure_table(spark, fingerprint_table, fingerprints_df.schema)
    replace_table(fingerprints_df, fingerprint_table)
    return n_staged


@scratch_scope()
def catch_up_in_batches(
    spark: SparkSession,
    source: Source,
    target: str,
    log_table: str,
    date_column: str,
    days_per_round: int = 14,
) -> None:
    """Backfill unmatched rows into ``target`` in batches of days, oldest first and nulls last.

    Each batch is one commit and one row in ``log_table``. The tables are compared once to find the
    backlog, not per batch, and again after it is processed, until no unmatched rows remain. A restart
    recomputes the backlog, so it resumes from the target's current contents. Each batch is recorded as
    pending before its append, so a restart can recover a log row that was missed because of a failure.
    """
    if days_per_round < 1:
        raise ValueError(f"a round must cover at least one day, got {days_per_round}")
    source_df = open_source(spark, source)
    check_append(source_df, target)
    ensure_table(spark, log_table, _LOG_SCHEMA)
    n_target_rows = spark.table(target).count()
    batch_no = _recover_batch_log(spark, log_table, n_target_rows)
    day = col("__day")

    previous_backlog_size = None
    while True:
        unmatched_df = anti_join_full_row(
            read_whole(spark, source, date_column), spark.table(target)
        )
        with_day_df = unmatched_df.hint("rebalance").withColumn(
            "__day", day_of(source_df, date_column)
        )
        backlog_df, n_remaining = materialize_counted(
            with_day_df.sortWithinPartitions(day)
        )
        if n_remaining == 0:
            return
        if previous_backlog_size is not None and n_remaining >= previous_backlog_size:
            raise RuntimeError(
                f"{target} is not catching up: {n_remaining} rows are still unmatched"
            )
        previous_backlog_size = n_remaining

        counts_by_day = dict(backlog_df.groupBy(day).count().collect())
        days = sorted(
            counts_by_day, key=lambda value: (value is None, value or date.min)
        )
        for offset in range(0, len(days), days_per_round):
            batch_days = days[offset : offset + days_per_round]
            n_rows = sum(counts_by_day[value] for value in batch_days)
            batch_no = batch_no + 1
            n_remaining = n_remaining - n_rows
            n_target_rows = n_target_rows + n_rows
            date_range = [value for value in batch_days if value is not None] or [None]
            log_entry = (
                batch_no,
                len(batch_days),
                date_range[0],
                date_range[-1],
                n_rows,
                n_remaining,
            )
            set_table_property(
                spark,
                log_table,
                _ROUND_UNDER_WAY,
                json.dumps([n_target_rows, *log_entry], default=str),
            )
            sink_append(
                backlog_df.where(is_on_days(backlog_df, "__day", batch_days)).drop(day),
                target,
            )
            sink_append(
                create_local_dataframe(spark, [log_entry], _LOG_SCHEMA), log_table
            )


def _read_incremental_candidates(
    spark: SparkSession,
    source: Source,
    watermarks_df: DataFrame,
    groups: list[str],
    change_column: str,
) -> DataFrame:
    """Read rows changed after the minimum watermark, plus older rows that may belong to groups without one."""
    data_type = get_column_type(open_source(spark, source), change_column)
    [(min_watermark,)] = collect_values(
        watermarks_df.agg(F.min("__mark").cast(data_type))
    )
    if min_watermark is None:
        return read_whole(
            spark,
            source,
            change_column,
            narrow=lambda df: df.where(column(change_column).isNotNull()),
        )
    recent_df = read_after(spark, source, change_column, min_watermark)
    new_groups_df, n_new_groups = materialize_counted(
        anti_join_keys_null_safe(
            read_distinct(spark, source, groups), watermarks_df, groups
        )
    )
    if not n_new_groups:
        return recent_df
    is_older = column(change_column) <= literal(min_watermark, data_type)
    older_df = read_whole(
        spark,
        source,
        change_column,
        narrow=lambda df: filter_possible_matches(
            df.where(is_older), new_groups_df, groups
        ),
    )
    return recent_df.unionByName(older_df)


def _recover_batch_log(spark: SparkSession, log_table: str, n_target_rows: int) -> int:
    """Log the pending batch if it was appended but never logged, and return the last batch number."""
    last_batch_no = spark.table(log_table).agg(F.max("round_no")).collect()[0][0] or 0
    pending_batch = get_table_property(spark, log_table, _ROUND_UNDER_WAY)
    if pending_batch is None:
        return last_batch_no
    n_expected_rows, batch_no, n_days, *date_range, n_rows, n_remaining = json.loads(
        pending_batch
    )
    if batch_no <= last_batch_no or n_target_rows < n_expected_rows:
        return last_batch_no
    date_range = [value and date.fromisoformat(value) for value in date_range]
    sink_append(
        create_local_dataframe(
            spark, [(batch_no, n_days, *date_range, n_rows, n_remaining)], _LOG_SCHEMA
        ),
        log_table,
    )
    return batch_no

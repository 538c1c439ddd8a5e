"""A checkpointed day-sliced sync that can resume after an interruption at any point."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from lakelevel.functions.names import Keys, resolve_column_name, resolve_keys
from lakelevel.functions.times import DateTimeLike
from lakelevel.jobs.sync import lake_keys_for
from lakelevel.operators.compare import anti_join_keys_null_safe
from lakelevel.operators.windows import DaySlices, day_of
from lakelevel.plans.reads import Source, open_source, read_slices
from lakelevel.scratch import create_local_dataframe, scratch_scope
from lakelevel.sources.catalog import ensure_table
from lakelevel.sources.publish import replace_partitions
from lakelevel.sources.tables import Table, sink_append

_LEDGER_SCHEMA = "slice_id int, slice_start date, slice_end date"


@scratch_scope()
def sync_day_sliced_resumable(
    spark: SparkSession,
    source: Source,
    lake: Table,
    staging: str,
    ledger_table: str,
    keys: Keys,
    date_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
    days_per_slice: int,
    *,
    slices_per_commit: int = 32,
    max_slices: int | None = None,
) -> list[int]:
    """Stage the slices not yet checkpointed in ``ledger_table`` and return their IDs.

    Stages the same rows as the day-sliced sync. Staging is partitioned by a trailing ``slice_id``
    column. Each slice overwrites its partition and is then checkpointed, even if it is empty, so a
    failure between the two steps only causes the same partition to be overwritten again. Both tables
    are created on the first attempt and must not be shared with other runs. ``max_slices`` limits
    the slices per attempt, for example to fit a maintenance window.
    """
    if slices_per_commit < 1:
        raise ValueError(
            f"at least one slice per commit is required, got {slices_per_commit}"
        )
    slices = DaySlices.between(start, end, days_per_slice)
    source_df = open_source(spark, source)
    lake_keys_for(source_df, lake, keys, date_column, start, end)
    key_includes_date = resolve_column_name(source_df, date_column) in resolve_keys(
        source_df, keys
    )
    ensure_table(
        spark, staging, source_df.withColumn("slice_id", lit(0)).schema, "slice_id"
    )
    ensure_table(spark, ledger_table, _LEDGER_SCHEMA)

    pending_ids = _get_pending_slices(spark, ledger_table, slices)[:max_slices]
    for offset in range(0, len(pending_ids), slices_per_commit):
        batch = pending_ids[offset : offset + slices_per_commit]
        entries = [_build_ledger_entry(slices, slice_id) for slice_id in batch]
        # A join key that includes the date can only match within this batch's date range.
        lake_start, lake_end = (
            (entries[0][1], entries[-1][2]) if key_includes_date else (start, end)
        )
        lake_keys_df = lake_keys_for(
            source_df, lake, keys, date_column, lake_start, lake_end
        )
        batch_df = read_slices(spark, source, date_column, slices, batch)
        sliced_df = batch_df.withColumn(
            "slice_id", slices.slice_of(day_of(batch_df, date_column))
        )
        missing_df = anti_join_keys_null_safe(sliced_df, lake_keys_df, keys)
        replace_partitions(
            missing_df, staging, also_replace=batch, sample_from=sliced_df
        )
        sink_append(
            create_local_dataframe(spark, entries, _LEDGER_SCHEMA).coalesce(1),
            ledger_table,
        )
    return pending_ids


def _build_ledger_entry(slices: DaySlices, slice_id: int) -> tuple:
    window = slices.window_of(slice_id)
    return slice_id, window.start.date(), window.end.date()


def _get_pending_slices(
    spark: SparkSession, ledger_table: str, slices: DaySlices
) -> list[int]:
    completed = {tuple(row) for row in spark.table(ledger_table).collect()}
    planned = [_build_ledger_entry(slices, slice_id) for slice_id in range(len(slices))]
    if not completed <= set(planned):
        raise ValueError(
            f"{ledger_table} records a run with other dates or another slice length"
        )
    return [entry[0] for entry in planned if entry not in completed]

"""Streaming ingestion jobs: stage rows, deduplicate them, and upsert the latest version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    other_columns,
    resolve_column_name,
    resolve_keys,
    select_as,
)
from lakelevel.operators.compare import anti_join_keys_null_safe, distinct_new_rows
from lakelevel.operators.skew import filter_possible_matches
from lakelevel.scratch import materialize, scratch_scope
from lakelevel.sources.dumps import BAD_SHAPE, BAD_VALUE, HEADER, OK, DumpFormat
from lakelevel.sources.tables import Table, scan_lake
from lakelevel.streaming.memory import SeenRowStore
from lakelevel.streaming.sinks import AppendSink, SummarySink, UpsertSink

_STATUSES_BY_COUNTER = {
    "header_lines": [HEADER],
    "good_lines": [OK],
    "bad_lines": [BAD_SHAPE, BAD_VALUE],
}


def stage_missing(
    source_df: DataFrame, lake: Table, staging_table: str, keys: Keys
) -> DataStreamWriter:
    """Append incoming rows whose keys are missing from the lake to ``staging_table``, matching null-safely.

    A plain stream-static join would shuffle all lake keys for every batch. This reads only the days in
    the batch and prefilters them to candidate keys. ``staging_table`` must be a table dedicated to this
    stream, as created by :class:`AppendSink`; any other table is rejected before the stream starts.
    """
    keys = resolve_keys(source_df, keys)
    sink = AppendSink(source_df.sparkSession, staging_table, source_df.schema)

    @scratch_scope()
    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake_keys_df = select_as(scan_lake(batch_df.sparkSession, lake), keys)
        candidates_df = filter_possible_matches(lake_keys_df, batch_df, keys)
        sink.write(anti_join_keys_null_safe(batch_df, candidates_df, keys), batch_id)

    return source_df.writeStream.foreachBatch(stage_batch)


def deduplicate_stream(
    staged_df: DataFrame, output: str, parts_per_day: int = 1
) -> DataStreamWriter:
    """Append each distinct row to ``output`` once, no matter how far apart its duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task and keep every row in the state store
    indefinitely. This deduplicates map-side and compares each batch only with the matching partitions of
    a :class:`SeenRowStore`, a table next to the output. Increase ``parts_per_day`` for high daily volumes.
    """
    sink = AppendSink(staged_df.sparkSession, output, staged_df.schema)
    seen_store = SeenRowStore(
        f"{output}_seen", staged_df.sparkSession.table(output), parts_per_day
    )

    @scratch_scope()
    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows_df = materialize(
            distinct_new_rows(batch_df, seen_store.before(batch_df, batch_id))
        )
        sink.write(new_rows_df, batch_id)
        seen_store.add(new_rows_df, batch_id)

    return staged_df.writeStream.foreachBatch(deduplicate_batch)


def upsert_latest(
    source_df: DataFrame, table: str, keys: Keys, load_column: str
) -> DataStreamWriter:
    """Upsert the row with the latest load time for each key into ``table``, regardless of arrival order.

    Each row also includes ``first_loaded_at`` and ``n_rows``, the number of input rows for its key.
    """
    keys = resolve_keys(source_df, keys)
    load_time = column(resolve_column_name(source_df, load_column))
    latest_df = (
        source_df.groupBy(*columns(keys))
        .agg(
            max_by(
                struct(*columns(other_columns(source_df, keys))), struct(load_time)
            ).alias("__row"),
            F.min(load_time).alias("first_loaded_at"),
            count("*").alias("n_rows"),
        )
        .select("*", "__row.*")
        .select(*columns(source_df.columns), "first_loaded_at", "n_rows")
    )
    sink = UpsertSink(source_df.sparkSession, table, latest_df.schema, keys)
    return latest_df.writeStream.outputMode("update").foreachBatch(sink.write)


def ingest_dumps(
    lines_df: DataFrame,
    dump_format: DumpFormat,
    target_table: str,
    quarantine_table: str,
    counts_table: str,
) -> DataStreamWriter:
    """Append an export's valid lines to ``target_table`` and its invalid lines to ``quarantine_table``.

    ``counts_table`` tracks ``header_lines``, ``good_lines`` and ``bad_lines`` per file, and is consistent
    with both tables after every batch. A file may span multiple batches.
    """
    spark = lines_df.sparkSession
    parsed_df = dump_format.parse(lines_df)

    def count_lines(batch_df: DataFrame) -> DataFrame:
        counts = [
            count_if(col("status").isin(statuses)).alias(name)
            for name, statuses in _STATUSES_BY_COUNTER.items()
        ]
        return batch_df.groupBy("file_name").agg(*counts)

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("file_name").agg(
            *[F.sum(name).alias(name) for name in _STATUSES_BY_COUNTER]
        )

    target_sink = AppendSink(
        spark, target_table, dump_format.good_rows(parsed_df).schema
    )
    quarantine_sink = AppendSink(
        spark, quarantine_table, dump_format.bad_lines(parsed_df).schema
    )
    counts_sink = SummarySink(
        spark, counts_table, count_lines(parsed_df).schema, merge_counts
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            target_sink.write(dump_format.good_rows(batch_df), batch_id)
            quarantine_sink.write(dump_format.bad_lines(batch_df), batch_id)
            counts_sink.write(count_lines(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    return parsed_df.writeStream.foreachBatch(ingest_batch)

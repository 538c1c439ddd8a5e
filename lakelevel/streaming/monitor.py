"""Streaming jobs that monitor a lake for late arrivals, daily backlog and coverage gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from lakelevel.functions.equality import all_not_null
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    resolve_column_name,
    resolve_keys,
)
from lakelevel.functions.numbers import floor_div
from lakelevel.functions.times import to_micros
from lakelevel.operators.compare import align_tables, prefilter_rows, union_all
from lakelevel.operators.windows import day_of
from lakelevel.reports.reconcile import (
    count_row_copies,
    source_rows,
    unmatched_row_count,
)
from lakelevel.sources.tables import Table, scan_lake
from lakelevel.streaming.sinks import SummarySink, UpsertSink


def flag_late_arrivals(
    source_df: DataFrame,
    lake_df: DataFrame,
    table: str,
    keys: Keys,
    change_column: str,
    load_column: str,
    max_delay: timedelta = timedelta(days=1),
) -> DataStreamWriter:
    """Maintain a table of source changes that were not loaded into the lake by their ``deadline``.

    A change is identified by its key and change time. Both streams feed one aggregation, which, unlike a
    stream-stream join, needs no watermark and combines duplicates before the shuffle. A change is flagged
    as soon as it is seen, and cleared whenever a matching lake row with an on-time load arrives.
    """
    change_keys = [
        *resolve_keys(source_df, keys),
        resolve_column_name(source_df, change_column),
    ]
    change_time = column(resolve_column_name(lake_df, change_column))
    load_time = column(resolve_column_name(lake_df, load_column))
    on_time_df = lake_df.where(
        load_time.between(change_time, change_time + lit(max_delay))
    )
    aligned_dfs = align_tables(
        source_df.select(*columns(change_keys), lit(False).alias("__arrived")),
        on_time_df.select(
            *columns(resolve_keys(lake_df, change_keys)), lit(True).alias("__arrived")
        ),
    )
    status_df = (
        union_all(aligned_dfs)
        .where(all_not_null(change_keys))
        .groupBy(*columns(change_keys))
        .agg(
            bool_or("__arrived").alias("__arrived"),
            bool_or(~col("__arrived")).alias("__seen"),
        )
        .where("__seen")
        .drop("__seen")
        .withColumn("deadline", column(change_keys[-1]) + lit(max_delay))
    )
    sink = UpsertSink(
        source_df.sparkSession, table, status_df.drop("__arrived").schema, change_keys
    )
    return status_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: sink.write(
            batch_df, batch_id, keep=~col("__arrived")
        )
    )


def count_daily_backlog(
    source_df: DataFrame,
    lake: Table,
    table: str,
    group_keys: Keys,
    date_column: str,
    change_column: str,
) -> DataStreamWriter:
    """Maintain a table of counts, per group and ``op_day``, of source rows and those missing from the lake.

    The metric columns are ``source_rows``, ``unmatched_rows`` and ``last_modified_at``.
    """
    spark, group_keys = source_df.sparkSession, resolve_keys(source_df, group_keys)

    def summarize(row_counts_df: DataFrame) -> DataFrame:
        return (
            row_counts_df.where(col("source_copies") > 0)
            .groupBy(
                *columns(group_keys), day_of(source_df, date_column).alias("op_day")
            )
            .agg(
                source_rows(),
                unmatched_row_count().alias("unmatched_rows"),
                F.max(column(resolve_column_name(source_df, change_column))).alias(
                    "last_modified_at"
                ),
            )
        )

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*columns(group_keys), "op_day").agg(
            *[F.sum(name).alias(name) for name in ("source_rows", "unmatched_rows")],
            F.max("last_modified_at").alias("last_modified_at"),
        )

    schema = summarize(count_row_copies(source_df, scan_lake(spark, lake))).schema
    sink = SummarySink(spark, table, schema, merge_counts)

    def update_backlog(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = prefilter_rows(scan_lake(batch_df.sparkSession, lake), batch_df)
        sink.write(summarize(count_row_copies(batch_df, candidates_df)), batch_id)

    return source_df.writeStream.foreachBatch(update_backlog)


def track_coverage_spans(
    lake_df: DataFrame,
    table: str,
    group_keys: Keys,
    time_column: str,
    max_gap: timedelta,
) -> DataStreamWriter:
    """Maintain a table of time spans per group that contain no gap longer than ``max_gap``.

    A span has ``span_start``, ``span_end`` and ``n_rows``; a late row can extend a span or merge two.
    Rows are pre-aggregated into time buckets of width ``max_gap``, within which a span cannot break. The
    size of each group's sort is therefore bounded by the time range covered rather than the row count.
    """
    group_keys, event_time_col = resolve_keys(lake_df, group_keys), resolve_column_name(
        lake_df, time_column
    )
    gap_micros = max_gap // timedelta(microseconds=1)
    if gap_micros < 1:
        raise ValueError(f"the gap must be positive, got {max_gap}")

    def aggregate_time_buckets(df: DataFrame) -> DataFrame:
        time_bucket = floor_div(to_micros(column(event_time_col)), gap_micros).alias(
            "__cell"
        )
        return (
            df.where(all_not_null([*group_keys, event_time_col]))
            .groupBy(*columns(group_keys), time_bucket)
            .agg(
                F.min(column(event_time_col)).alias("span_start"),
                F.max(column(event_time_col)).alias("span_end"),
                count("*").alias("n_rows"),
            )
            .drop("__cell")
        )

    def merge_spans(spans_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*columns(group_keys)).orderBy("span_start")
        previous_max_end = F.max("span_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_new_span = (
            to_micros(col("span_start")) - to_micros(previous_max_end) > gap_micros
        )
        return (
            spans_df.withColumn("__breaks", starts_new_span)
            .withColumn("__span", count_if("__breaks").over(window))
            .groupBy(*columns(group_keys), "__span")
            .agg(
                F.min("span_start").alias("span_start"),
                F.max("span_end").alias("span_end"),
                F.sum("n_rows").alias("n_rows"),
            )
            .drop("__span")
        )

    sink = SummarySink(
        lake_df.sparkSession, table, aggregate_time_buckets(lake_df).schema, merge_spans
    )
    return lake_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: sink.write(
            aggregate_time_buckets(batch_df), batch_id
        )
    )

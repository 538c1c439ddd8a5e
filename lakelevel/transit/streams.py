"""Streaming jobs on the transit tables, each replayed in four micro-batches with a restart midway."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakelevel.sources.dumps import DumpFormat
from lakelevel.sources.workspace import Workspace
from lakelevel.streaming import ingest, monitor
from lakelevel.streaming.running import replay_as_streams
from lakelevel.streaming.sinks import read_output
from lakelevel.transit.fragments import (
    KEY_IN_LAKE,
    LATEST_TRIPS,
    PARSED_DUMP,
    ROW_IN_LAKE,
)
from lakelevel.transit.tables import DUMP_FIELDS, STOP_KEY, load, load_stops_and_lake


def _replay_and_read_output(
    tables: Sequence[DataFrame], job: Callable[..., DataStreamWriter]
) -> DataFrame:
    """Replay ``tables`` through ``job(*streams, output_table)`` and read the output table."""
    workspace = Workspace(tables[0].sparkSession)
    output_table = workspace.table("output")
    replay_as_streams(
        tables, lambda *streams: job(*streams, output_table), workspace.path("replay")
    )
    return read_output(workspace.spark, output_table)


def stream_stage_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the incoming stop events whose keys are missing from the lake and return the staged rows."""
    stops, lake = load_stops_and_lake(spark, data_dir)
    return _replay_and_read_output(
        [stops],
        lambda stream, table: ingest.stage_missing(stream, lake, table, STOP_KEY),
    )


STREAM_STAGE_MISSING_SQL = f"SELECT * FROM veh_stop s WHERE NOT {KEY_IN_LAKE}"


def stream_dedup_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged stop events, emitting the first occurrence of each."""
    return _replay_and_read_output(
        [load(spark, data_dir, "veh_stop_stg")], ingest.deduplicate_stream
    )


STREAM_DEDUP_STAGING_SQL = "SELECT DISTINCT * FROM veh_stop_stg"


def stream_upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order loads and return the latest version of each trip."""
    return _replay_and_read_output(
        [load(spark, data_dir, "veh_trip_raw")],
        lambda stream, table: ingest.upsert_latest(
            stream, table, "trip_id", "loaded_at"
        ),
    )


STREAM_UPSERT_TRIPS_SQL = f"""
    SELECT * FROM ({LATEST_TRIPS})
    JOIN (SELECT trip_id, min(loaded_at) AS first_loaded_at, count(*) AS n_rows
          FROM veh_trip_raw GROUP BY 1) USING (trip_id)"""


def stream_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dump files, quarantining malformed lines, and return the line counts per file."""
    dump_format = DumpFormat(StructType.fromDDL(DUMP_FIELDS))
    return _replay_and_read_output(
        [load(spark, data_dir, "veh_stop_dump")],
        lambda lines, counts_table: ingest.ingest_dumps(
            lines,
            dump_format,
            f"{counts_table}_stops",
            f"{counts_table}_quarantine",
            counts_table,
        ),
    )


STREAM_DUMP_FILES_SQL = f"""
    SELECT file_name, count(*) FILTER (status = 'header') AS header_lines,
           count(*) FILTER (status = 'ok') AS good_lines,
           count(*) FILTER (status IN ('bad_shape', 'bad_value')) AS bad_lines
    FROM ({PARSED_DUMP}) GROUP BY 1"""


def stream_arrival_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop event changes that did not reach the lake within a day."""
    return _replay_and_read_output(
        load_stops_and_lake(spark, data_dir),
        lambda stops, lake, table: monitor.flag_late_arrivals(
            stops, lake, table, STOP_KEY, "modified_at", "loaded_at", timedelta(days=1)
        ),
    )


STREAM_ARRIVAL_CHECK_SQL = """
    SELECT DISTINCT event_no, opd_date, modified_at, modified_at + INTERVAL 24 HOUR AS deadline
    FROM veh_stop ANTI JOIN (
        SELECT * FROM veh_stop_raw WHERE loaded_at BETWEEN modified_at AND modified_at + INTERVAL 24 HOUR)
        USING (event_no, opd_date, modified_at)
    WHERE event_no IS NOT NULL AND opd_date IS NOT NULL AND modified_at IS NOT NULL"""


def stream_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts, per line and day, of all stop events and of those missing from the lake."""
    stops, lake = load_stops_and_lake(spark, data_dir)
    return _replay_and_read_output(
        [stops],
        lambda stream, table: monitor.count_daily_backlog(
            stream, lake, table, "line_id", "opd_date", "modified_at"
        ),
    )


STREAM_DAILY_BACKLOG_SQL = f"""
    SELECT line_id, opd_date::DATE AS op_day, count(*) AS source_rows,
           count(*) FILTER (NOT matched) AS unmatched_rows, max(modified_at) AS last_modified_at
    FROM (SELECT *, {ROW_IN_LAKE} AS matched FROM veh_stop s) GROUP BY 1, 2"""


def stream_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time spans, per line, that the lake covers with no gap longer than 12 hours."""
    return _replay_and_read_output(
        [load(spark, data_dir, "veh_stop_raw")],
        lambda lake, table: monitor.track_coverage_spans(
            lake, table, "line_id", "arr_time", timedelta(hours=12)
        ),
    )


STREAM_COVERAGE_SPANS_SQL = """
    SELECT line_id, min(arr_time) AS span_start, max(arr_time) AS span_end, count(*) AS n_rows
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY line_id ORDER BY arr_time) AS span
          FROM (SELECT line_id, arr_time, arr_time > INTERVAL 12 HOUR
                       + lag(arr_time) OVER (PARTITION BY line_id ORDER BY arr_time) AS breaks
                FROM veh_stop_raw WHERE line_id IS NOT NULL AND arr_time IS NOT NULL))
    GROUP BY line_id, span"""

"""Individual sync steps for the transit tables: read, filter, compare and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lakelevel.jobs import quarantine, sync
from lakelevel.operators import compare, sampling, windows
from lakelevel.sources import dumps, tables
from lakelevel.sources.workspace import Workspace
from lakelevel.transit.fragments import (
    IN_CLOSED_WINDOW,
    KEY_IN_LAKE,
    LAKE_TRIP_COLUMN_NAMES,
    LOADED_AT_EXPR,
    PARSED_DUMP,
    TRIP_COLUMN_NAMES,
    UNMATCHED_STOPS,
)
from lakelevel.transit.tables import (
    DUMP_FIELDS,
    STOP_KEY,
    WINDOW_END,
    WINDOW_START,
    load,
    build_load_time_column,
    load_stops_and_lake,
    load_trips_and_lake,
)


def _register_lake_view(spark: SparkSession, data_dir: str) -> str:
    return Workspace(spark).view_of(load(spark, data_dir, "veh_stop_raw"), "lake")


def scan_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full stop event lake table by its catalog name."""
    return tables.scan_lake(spark, _register_lake_view(spark, data_dir))


SCAN_LAKE_SQL = "SELECT * FROM veh_stop_raw"


def scan_lake_window_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's business keys within the window, including duplicates."""
    lake_view = _register_lake_view(spark, data_dir)
    return tables.scan_lake_window_keys(
        spark, lake_view, STOP_KEY, "OPD_DATE", WINDOW_START, WINDOW_END
    )


SCAN_LAKE_WINDOW_KEYS_SQL = (
    f"SELECT event_no, opd_date FROM veh_stop_raw WHERE {IN_CLOSED_WINDOW}"
)


def filter_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop events whose operating day falls within the window, including both bounds."""
    stops = load(spark, data_dir, "veh_stop")
    return windows.filter_window(stops, "opd_date", WINDOW_START, WINDOW_END)


FILTER_WINDOW_SQL = f"SELECT * FROM veh_stop WHERE {IN_CLOSED_WINDOW}"

_ARRIVED_FROM = "2018-11-05 06:30:00"
_ARRIVED_TO = "2019-01-12 18:00:00"


def extract_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the arrivals between two timestamps, partitioned by day, and read them back."""
    stops = load(spark, data_dir, "veh_stop")
    output_dir = Workspace(spark).path("extract")
    return sync.extract_window(
        spark, stops, output_dir, "arr_time", _ARRIVED_FROM, _ARRIVED_TO, "arr_day"
    )


EXTRACT_WINDOW_SQL = f"""
    SELECT *, arr_time::DATE AS arr_day FROM veh_stop
    WHERE arr_time BETWEEN '{_ARRIVED_FROM}' AND '{_ARRIVED_TO}'"""


def preview_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five trips in the window by trip number, for inspection before a sync."""
    trips = load(spark, data_dir, "veh_trip")
    extract = windows.filter_window(trips, "opd_date", WINDOW_START, WINDOW_END)
    return sampling.preview(extract, order_by="trip_no")


PREVIEW_EXTRACT_SQL = (
    f"SELECT * FROM veh_trip WHERE {IN_CLOSED_WINDOW} ORDER BY trip_no LIMIT 5"
)


def preview_lake_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's first five business keys in the window, in ascending order with nulls first."""
    return sampling.preview(scan_lake_window_keys(spark, data_dir), order_by=STOP_KEY)


PREVIEW_LAKE_KEYS_SQL = (
    f"{SCAN_LAKE_WINDOW_KEYS_SQL} ORDER BY event_no NULLS FIRST, opd_date LIMIT 5"
)


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the lake's trip columns to match the source and drop the load timestamp."""
    trips, lake = load_trips_and_lake(spark, data_dir)
    return compare.align_columns(lake, trips.columns)


ALIGN_COLUMNS_SQL = f"""
    SELECT {", ".join(f"{old} AS {new}" for old, new in zip(LAKE_TRIP_COLUMN_NAMES, TRIP_COLUMN_NAMES))}
    FROM veh_trip_raw"""


def anti_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop events whose business key is missing from the lake; null keys never match."""
    return compare.anti_join_keys(*load_stops_and_lake(spark, data_dir), STOP_KEY)


ANTI_JOIN_KEYS_SQL = (
    "SELECT * FROM veh_stop ANTI JOIN veh_stop_raw USING (event_no, opd_date)"
)


def anti_join_keys_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop events whose business key is missing from the lake, using null-safe equality."""
    return compare.anti_join_keys_null_safe(
        *load_stops_and_lake(spark, data_dir), STOP_KEY
    )


ANTI_JOIN_KEYS_NULL_SAFE_SQL = f"SELECT * FROM veh_stop s WHERE NOT {KEY_IN_LAKE}"


def anti_join_full_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop events with no full-row match in the lake."""
    return compare.anti_join_full_row(*load_stops_and_lake(spark, data_dir))


ANTI_JOIN_FULL_ROW_SQL = UNMATCHED_STOPS


def missing_line_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti-join stop events against the lake on line and day, a skewed join key with many duplicates."""
    return compare.anti_join_keys(
        *load_stops_and_lake(spark, data_dir), ["line_id", "opd_date"]
    )


MISSING_LINE_DAYS_SQL = (
    "SELECT * FROM veh_stop ANTI JOIN veh_stop_raw USING (line_id, opd_date)"
)


def create_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trips to a new table and read it back."""
    table = Workspace(spark).table("trips")
    tables.sink_create(load(spark, data_dir, "veh_trip"), table)
    return spark.table(table)


CREATE_TRIP_TABLE_SQL = "SELECT * FROM veh_trip"


def stage_whole_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all stop events in the window to staging, without change detection, and return the table."""
    staging_table = Workspace(spark).copy_of(
        load(spark, data_dir, "veh_stop_stg"), "staging"
    )
    tables.sink_append(filter_window(spark, data_dir), staging_table)
    return spark.table(staging_table)


STAGE_WHOLE_WINDOW_SQL = f"SELECT * FROM veh_stop_stg UNION ALL {FILTER_WINDOW_SQL}"


def append_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a full load of trips to the lake, matching columns by position, and return the table."""
    trips, lake = load_trips_and_lake(spark, data_dir)
    target_table = Workspace(spark).copy_of(lake, "lake")
    tables.sink_append(trips.withColumns(build_load_time_column()), target_table)
    return spark.table(target_table)


APPEND_BY_POSITION_SQL = (
    f"SELECT * FROM veh_trip_raw UNION ALL SELECT *, {LOADED_AT_EXPR} FROM veh_trip"
)


def load_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into typed and quarantine tables and return every non-header row with its parse status."""
    dump_format = dumps.DumpFormat(StructType.fromDDL(DUMP_FIELDS))
    workspace = Workspace(spark)
    typed_table = workspace.table("stops")
    quarantine_table = workspace.table("quarantine")
    quarantine.load_dump(
        load(spark, data_dir, "veh_stop_dump"),
        dump_format,
        typed_table,
        quarantine_table,
    )
    output_dfs = [
        spark.table(quarantine_table),
        spark.table(typed_table).withColumn("status", lit(dumps.OK)),
    ]
    return compare.union_all(output_dfs).drop("raw_line")


LOAD_DUMP_FILES_SQL = f"SELECT * FROM ({PARSED_DUMP}) WHERE status <> 'header'"

"""Schemas, loaders and shared job settings for the transit tables.

``veh_stop`` (vehicle stop events), ``veh_trip`` and ``veh_diag`` (diagnostic messages) represent
source database tables. Each ``_raw`` table is an append-only lake copy with a trailing
``loaded_at`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from lakelevel.functions.times import timestamp_ntz_literal

_STOP_SCHEMA = (
    "event_no bigint, opd_date timestamp_ntz, trip_no bigint, vehicle_id bigint, line_id bigint, "
    "stop_code string, arr_time timestamp_ntz, dwell_s int, odometer_km decimal(9,3), "
    "door_open boolean, remark string, modified_at timestamp_ntz"
)
_DIAG_SCHEMA = (
    "vehicle_id bigint, logged_at timestamp_ntz, fault_code string, readings array<double>, "
    "unit struct<model:string,firmware:string,slot:int>, frame binary"
)
_LOADED_AT_FIELD = ", loaded_at timestamp_ntz"

SCHEMAS = {
    "veh_stop": _STOP_SCHEMA,
    "veh_stop_raw": _STOP_SCHEMA + _LOADED_AT_FIELD,
    "veh_stop_stg": _STOP_SCHEMA,
    "veh_stop_next": _STOP_SCHEMA,
    "veh_stop_dump": "file_name string, line_no bigint, raw_line string",
    "veh_trip": (
        "trip_no bigint, opd_date date, line_id bigint, vehicle_id bigint, direction smallint, "
        "headsign string, start_time timestamp_ntz, distance_km double, energy_kwh float, "
        "fare_total decimal(10,2), cancelled boolean"
    ),
    "veh_trip_raw": (
        "trip_id bigint, op_day date, route_id bigint, veh_id bigint, dir_code int, "
        "dest_text string, dep_time timestamp_ntz, dist double, energy float, "
        "fare decimal(12,2), is_cancelled boolean" + _LOADED_AT_FIELD
    ),
    "veh_diag": _DIAG_SCHEMA,
    "veh_diag_raw": _DIAG_SCHEMA + _LOADED_AT_FIELD,
    "transit_line": "line_id bigint, line_name string, vehicle_kind string, carrier string",
    "stop_point": "stop_code string, stop_name string, fare_zone int",
    "sync_request": (
        "request_no bigint, job string, start_date date, end_date date, key_cols string, "
        "days_per_task int"
    ),
}

# Schema of each line in a text export of veh_stop.
DUMP_FIELDS = (
    "event_no bigint, opd_date timestamp_ntz, vehicle_id bigint, stop_code string, "
    "arr_time timestamp_ntz, dwell_s int"
)

STOP_KEY = ("event_no", "opd_date")
WINDOW_START = "2018-10-01"
WINDOW_END = "2019-01-13"
DAYS_PER_SLICE = 2
CUTOFF = "2019-01-13 00:30:00"
LOAD_TIME = "2019-03-01 06:00:00"
NEXT_LOAD_TIME = "2019-03-04 06:00:00"


def column_names(table: str) -> list[str]:
    """Return the table's column names in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_stops_and_lake(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the stop events and their lake copy."""
    return load(spark, data_dir, "veh_stop"), load(spark, data_dir, "veh_stop_raw")


def load_trips_and_lake(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the trips and their lake copy, which has renamed columns and two wider types."""
    return load(spark, data_dir, "veh_trip"), load(spark, data_dir, "veh_trip_raw")


def build_load_time_column(load_time: str = LOAD_TIME) -> dict[str, Column]:
    """Build the trailing ``loaded_at`` audit column for rows appended to a lake table."""
    return {"loaded_at": timestamp_ntz_literal(load_time)}

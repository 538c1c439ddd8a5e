"""Key integrity checks for the transit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelevel.reports import keys
from lakelevel.transit.fragments import (
    END,
    IN_CLOSED_WINDOW,
    KEY_IN_SOURCE,
    START,
    STOP_COLUMNS,
)
from lakelevel.transit.tables import (
    STOP_KEY,
    WINDOW_END,
    WINDOW_START,
    load,
    load_stops_and_lake,
    load_trips_and_lake,
)

_CANDIDATES = (
    "event_no",
    "event_no,opd_date",
    "trip_no,stop_code",
    "vehicle_id,stop_code,arr_time",
)


def business_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates and conflicts for four candidate keys in the source and the lake."""
    stops, lake = load_stops_and_lake(spark, data_dir)
    return keys.audit_tables(
        {"veh_stop": stops, "veh_stop_raw": lake.drop("loaded_at")}, _CANDIDATES
    )


BUSINESS_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_cols,
               coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS null_rows,
               count(*) FILTER (complete) AS distinct_keys,
               count(*) FILTER (complete AND n > 1) AS repeated_keys,
               count(*) FILTER (complete AND versions > 1) AS conflicting_keys,
               coalesce(max(n) FILTER (complete), 0) AS max_rows
        FROM (SELECT {key.replace(",", " IS NOT NULL AND ")} IS NOT NULL AS complete, count(*) AS n,
                     count(DISTINCT ({STOP_COLUMNS})) AS versions
              FROM {table} GROUP BY {key})"""
    for table in ("veh_stop", "veh_stop_raw")
    for key in _CANDIDATES
)


def deleted_at_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop events in the lake whose business key no longer exists in the source."""
    return keys.find_deleted_at_source(
        *load_stops_and_lake(spark, data_dir), STOP_KEY, "event_no"
    )


DELETED_AT_SOURCE_SQL = f"""
    SELECT *, EXISTS (SELECT 1 FROM veh_stop s WHERE s.event_no = l.event_no) AS number_still_used
    FROM veh_stop_raw l WHERE NOT {KEY_IN_SOURCE}"""


def window_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false positives: event numbers in the source window that exist in the lake only outside it."""
    return keys.find_window_false_positives(
        *load_stops_and_lake(spark, data_dir),
        "event_no",
        "opd_date",
        WINDOW_START,
        WINDOW_END,
    )


WINDOW_FALSE_ALARMS_SQL = f"""
    SELECT * FROM (SELECT event_no, count(*) AS source_rows FROM veh_stop
                   WHERE {IN_CLOSED_WINDOW} GROUP BY 1)
    JOIN (SELECT event_no, count(*) FILTER (opd_date < {START}) AS lake_before,
                 count(*) FILTER (opd_date > {END}) AS lake_after,
                 count(*) FILTER (opd_date IS NULL) AS lake_undated
          FROM veh_stop_raw GROUP BY 1 HAVING count(*) FILTER ({IN_CLOSED_WINDOW}) = 0)
    USING (event_no)"""


def missing_event_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group event numbers missing from the lake into ranges to backfill."""
    missing_ranges = keys.find_missing_ranges(
        *load_stops_and_lake(spark, data_dir), "event_no"
    )
    return missing_ranges.toDF("first_event_no", "last_event_no", "n_events", "n_rows")


MISSING_EVENT_RUNS_SQL = """
    SELECT min(event_no) AS first_event_no, max(event_no) AS last_event_no, count(*) AS n_events,
           sum(n)::BIGINT AS n_rows
    FROM (SELECT *, sum(present::INT) OVER (ORDER BY event_no) AS run
          FROM (SELECT *, EXISTS (SELECT 1 FROM veh_stop_raw l WHERE l.event_no = s.event_no) AS present
                FROM (SELECT event_no, count(*) AS n FROM veh_stop
                      WHERE event_no IS NOT NULL GROUP BY 1) s))
    WHERE NOT present GROUP BY run"""


def lake_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips referenced by the lake's stop events but missing from its trip table."""
    trips, lake_trips = load_trips_and_lake(spark, data_dir)
    events = load(spark, data_dir, "veh_stop_raw")
    return keys.find_orphan_keys(
        events,
        "trip_no",
        "loaded_at",
        lake_trips.select("trip_id"),
        trips.select("trip_no"),
    )


LAKE_ORPHANS_SQL = """
    SELECT trip_no, count(*) AS n_rows, min(loaded_at) AS first_loaded_at,
           trip_no IN (SELECT trip_no FROM veh_trip) AS in_source
    FROM veh_stop_raw
    WHERE trip_no IS NOT NULL AND trip_no NOT IN (SELECT trip_id FROM veh_trip_raw) GROUP BY 1"""


def link_renumbered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group event numbers that refer to the same vehicle arrival at a stop."""
    natural_key = ["vehicle_id", "stop_code", "arr_time"]
    return keys.link_renumbered(
        *load_stops_and_lake(spark, data_dir), "event_no", natural_key
    )


LINK_RENUMBERED_EVENTS_SQL = """
    WITH RECURSIVE pooled AS (
        SELECT event_no, vehicle_id, stop_code, arr_time FROM veh_stop
        UNION SELECT event_no, vehicle_id, stop_code, arr_time FROM veh_stop_raw),
    links AS (
        SELECT DISTINCT a.event_no AS a, b.event_no AS b
        FROM pooled a JOIN pooled b USING (vehicle_id, stop_code, arr_time)
        WHERE a.event_no <> b.event_no),
    reached AS (
        SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
    SELECT a AS event_no, min(b) AS group_no, count(*) AS group_size,
           EXISTS (SELECT 1 FROM veh_stop WHERE event_no = a) AS in_source
    FROM reached GROUP BY a"""

"""Sync jobs for the transit tables. Each runs in a workspace and returns its output as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, octet_length

from lakelevel.jobs import incremental, quarantine, requests, resume, sync
from lakelevel.jobs.quarantine import ForeignKey
from lakelevel.sources.workspace import Workspace
from lakelevel.transit.fragments import (
    DAYS_FROM_START,
    IN_CLOSED_WINDOW,
    IN_OPEN_WINDOW,
    ROW_IN_LAKE,
    KEY_JOIN_CONDITION,
    TRIP_JOIN_CONDITION,
    STOP_COLUMNS,
    STOP_COLUMN_NAMES,
    UNMATCHED_STOPS,
    build_null_safe_equality_sql,
)
from lakelevel.transit.tables import (
    DAYS_PER_SLICE,
    STOP_KEY,
    WINDOW_END,
    WINDOW_START,
    column_names,
    load,
    load_stops_and_lake,
    load_trips_and_lake,
)

_WINDOW = STOP_KEY, "opd_date", WINDOW_START, WINDOW_END


def _create_populated_staging(spark: SparkSession, data_dir: str) -> str:
    """Create a staging table populated with rows from previous runs and return its name."""
    return Workspace(spark).copy_of(load(spark, data_dir, "veh_stop_stg"), "staging")


def sync_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync stop events in an inclusive date window by business key and return the staging table."""
    staging_table = _create_populated_staging(spark, data_dir)
    sync.sync_window(
        spark, *load_stops_and_lake(spark, data_dir), staging_table, *_WINDOW
    )
    return spark.table(staging_table)


SYNC_WINDOW_SQL = f"""
    SELECT * FROM veh_stop_stg UNION ALL
    SELECT * FROM veh_stop s WHERE {IN_CLOSED_WINDOW} AND NOT EXISTS (
        SELECT 1 FROM veh_stop_raw l WHERE l.event_no = s.event_no AND l.opd_date = s.opd_date)"""


def sync_day_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a half-open window in date slices with null-safe key matching and return the staging table."""
    staging_table = _create_populated_staging(spark, data_dir)
    sync.sync_day_sliced(
        spark,
        *load_stops_and_lake(spark, data_dir),
        staging_table,
        *_WINDOW,
        DAYS_PER_SLICE,
    )
    return spark.table(staging_table)


MISSING_IN_SLICES_SQL = f"""
    SELECT * FROM veh_stop s
    WHERE {IN_OPEN_WINDOW} AND NOT EXISTS (SELECT 1 FROM veh_stop_raw l WHERE {KEY_JOIN_CONDITION})"""
SYNC_DAY_SLICED_SQL = f"SELECT * FROM veh_stop_stg UNION ALL {MISSING_IN_SLICES_SQL}"


def sync_full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage new or changed stop events using a full-row comparison and return the staging table."""
    staging_table = _create_populated_staging(spark, data_dir)
    sync.sync_full_table(
        spark, *load_stops_and_lake(spark, data_dir), staging_table, "event_no"
    )
    return spark.table(staging_table)


SYNC_FULL_TABLE_SQL = f"SELECT * FROM veh_stop_stg UNION ALL {UNMATCHED_STOPS}"


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stop events into a new lake table and return it."""
    target_table = Workspace(spark).table("lake")
    sync.initial_load(
        spark,
        load(spark, data_dir, "veh_stop"),
        target_table,
        "event_no",
        max_splits=10,
    )
    return spark.table(target_table)


INITIAL_LOAD_SQL = "SELECT * FROM veh_stop"

_CHANGED_FROM = "2018-12-03 06:30:00"
_CHANGED_TO = "2019-01-10 18:00:00"


def sync_window_on_change_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window sync on ``modified_at`` with timestamp bounds, using ``event_no`` as the key."""
    stops_df, lake_df = load_stops_and_lake(spark, data_dir)
    staging_table = Workspace(spark).empty(stops_df.schema, "staging")
    sync.sync_window(
        spark,
        stops_df,
        lake_df,
        staging_table,
        "event_no",
        "modified_at",
        _CHANGED_FROM,
        _CHANGED_TO,
    )
    return spark.table(staging_table)


SYNC_WINDOW_ON_CHANGE_TIME_SQL = f"""
    SELECT * FROM veh_stop s
    WHERE s.modified_at BETWEEN '{_CHANGED_FROM}' AND '{_CHANGED_TO}' AND NOT EXISTS (
        SELECT 1 FROM veh_stop_raw l
        WHERE l.event_no = s.event_no AND l.modified_at BETWEEN '{_CHANGED_FROM}' AND '{_CHANGED_TO}')"""


def sync_full_table_renamed_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full-table sync of trips against a lake table with renamed columns and wider types."""
    trips_df, lake_df = load_trips_and_lake(spark, data_dir)
    staging_table = Workspace(spark).empty(trips_df.schema, "staging")
    sync.sync_full_table(spark, trips_df, lake_df, staging_table, "headsign")
    return spark.table(staging_table)


SYNC_FULL_TABLE_RENAMED_LAKE_SQL = f"""
    SELECT * FROM veh_trip s WHERE NOT EXISTS (SELECT 1 FROM veh_trip_raw l WHERE {TRIP_JOIN_CONDITION})"""


def sync_full_table_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full-table sync of keyless diagnostic messages with array, struct and binary columns.

    Full rows are staged, but the result reduces these columns to the array size, the struct's
    ``slot`` field and the byte length.
    """
    messages_df = load(spark, data_dir, "veh_diag")
    lake_df = load(spark, data_dir, "veh_diag_raw")
    staging_table = Workspace(spark).empty(messages_df.schema, "staging")
    sync.sync_full_table(spark, messages_df, lake_df, staging_table, "logged_at")
    return spark.table(staging_table).select(
        "vehicle_id",
        "logged_at",
        "fault_code",
        array_size("readings").alias("n_readings"),
        col("unit.slot").alias("unit_slot"),
        octet_length("frame").alias("frame_bytes"),
    )


SYNC_FULL_TABLE_KEYLESS_SQL = f"""
    SELECT vehicle_id, logged_at, fault_code, len(readings)::INT AS n_readings,
           unit.slot AS unit_slot, octet_length(frame)::INT AS frame_bytes
    FROM veh_diag s WHERE NOT EXISTS (
        SELECT 1 FROM veh_diag_raw l WHERE {build_null_safe_equality_sql(column_names("veh_diag"), "s", "l")})"""


def sync_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync directly into the lake table twice and return it. The second run appends no rows."""
    stops_df, lake_df = load_stops_and_lake(spark, data_dir)
    target_table = Workspace(spark).copy_of(
        lake_df.select(*stops_df.columns, lit(0).alias("run_no")), "lake"
    )
    for run_no in (1, 2):
        sync.sync_full_table(
            spark,
            stops_df,
            target_table,
            target_table,
            "event_no",
            stamp={"run_no": lit(run_no)},
        )
    return spark.table(target_table)


SYNC_INTO_LAKE_SQL = f"""
    SELECT {STOP_COLUMNS}, 0 AS run_no FROM veh_stop_raw
    UNION ALL SELECT *, 1 FROM ({UNMATCHED_STOPS})"""


def resume_day_sliced_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the day-sliced sync for 26 of the 52 slices, then resume it to completion."""
    workspace = Workspace(spark)
    tables = workspace.table("staging"), workspace.table("finished_slices")
    for max_slices in (26, None):
        resume.sync_day_sliced_resumable(
            spark,
            *load_stops_and_lake(spark, data_dir),
            *tables,
            *_WINDOW,
            DAYS_PER_SLICE,
            max_slices=max_slices,
        )
    return spark.table(workspace.table("staging"))


RESUME_DAY_SLICED_SYNC_SQL = f"""
    SELECT *, ({DAYS_FROM_START} // {DAYS_PER_SLICE})::INT AS slice_id
    FROM ({MISSING_IN_SLICES_SQL})"""


def run_sync_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync requests for stop events and return the status and rows written for each."""
    workspace = Workspace(spark)
    requests.run_sync_requests(
        spark,
        load(spark, data_dir, "sync_request"),
        *load_stops_and_lake(spark, data_dir),
        date_column="opd_date",
        split_column="event_no",
        output_prefix=workspace.table("request_"),
        report=workspace.table("report"),
    )
    return spark.table(workspace.table("report")).select(
        "request_no", "status", "rows_written"
    )


_REQUESTED_KEY = ", ".join(
    f"'{name}': CASE WHEN list_contains(keys, '{name}') THEN {name} END"
    for name in STOP_COLUMN_NAMES
)
_REQUESTED_KEY_HAS_NULL = " OR ".join(
    f"(list_contains(keys, '{name}') AND {name} IS NULL)" for name in STOP_COLUMN_NAMES
)
RUN_SYNC_REQUESTS_SQL = f"""
    WITH typed AS (
        SELECT request_no, lower(job) AS job, start_date, end_date, days_per_task,
               [lower(trim(name, ' ')) FOR name IN string_split(key_cols, ',')] AS keys
        FROM sync_request),
    checked AS (
        SELECT *, coalesce(job IN ('full', 'initial') OR (
            start_date <= end_date AND list_has_all({STOP_COLUMN_NAMES}, keys)
            AND (job = 'window' OR job = 'sliced' AND days_per_task >= 1)), false) AS valid
        FROM typed),
    windowed AS (SELECT * FROM checked WHERE valid AND job IN ('window', 'sliced')),
    lake_keys AS (
        SELECT request_no, {{{_REQUESTED_KEY}}} AS key
        FROM windowed JOIN veh_stop_raw ON opd_date BETWEEN start_date AND end_date),
    source_keys AS (
        SELECT request_no, {{{_REQUESTED_KEY}}} AS key,
               job = 'window' AND ({_REQUESTED_KEY_HAS_NULL}) AS never_matches
        FROM windowed JOIN veh_stop ON opd_date BETWEEN start_date AND end_date
        WHERE job = 'window' OR opd_date < end_date),
    missing AS (
        SELECT request_no, count(*) AS n FROM source_keys s
        WHERE never_matches OR NOT EXISTS (
            SELECT 1 FROM lake_keys l WHERE {build_null_safe_equality_sql(["request_no", "key"], "s", "l")})
        GROUP BY 1)
    SELECT request_no, CASE WHEN valid THEN 'done' ELSE 'rejected' END AS status,
           CASE WHEN NOT valid THEN NULL
                WHEN job = 'initial' THEN (SELECT count(*) FROM veh_stop)
                WHEN job = 'full' THEN (SELECT count(*) FROM ({UNMATCHED_STOPS}))
                ELSE coalesce(n, 0) END AS rows_written
    FROM checked LEFT JOIN missing USING (request_no)"""


def sync_from_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync twice from each transit line's high-water mark. The second run uses the stored marks."""
    stops_df, lake_df = load_stops_and_lake(spark, data_dir)
    workspace = Workspace(spark)
    staging_table = workspace.empty(stops_df.schema, "staging")
    watermark_table = workspace.table("marks")
    for _ in range(2):
        incremental.sync_from_high_water_mark(
            spark,
            stops_df,
            lake_df,
            staging_table,
            watermark_table,
            "line_id",
            "modified_at",
        )
    return spark.table(staging_table)


SYNC_FROM_HIGH_WATER_MARK_SQL = """
    SELECT s.* FROM veh_stop s
    LEFT JOIN (SELECT line_id, max(modified_at) AS mark FROM veh_stop_raw GROUP BY 1) l
        ON l.line_id IS NOT DISTINCT FROM s.line_id
    WHERE s.modified_at IS NOT NULL AND (mark IS NULL OR s.modified_at > mark)"""


def sync_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync twice, comparing rows only for days with a new fingerprint, and return the staging table."""
    stops_df, lake_df = load_stops_and_lake(spark, data_dir)
    workspace = Workspace(spark)
    staging_table = workspace.empty(stops_df.schema, "staging")
    fingerprint_table = workspace.table("fingerprints")
    for _ in range(2):
        incremental.sync_changed_days(
            spark, stops_df, lake_df, staging_table, fingerprint_table, "opd_date"
        )
    return spark.table(staging_table)


SYNC_CHANGED_DAYS_SQL = UNMATCHED_STOPS


def sync_changed_days_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync changed days from two successive snapshots and return the staged rows tagged with ``run_no``."""
    (stops_df, lake_df), workspace = load_stops_and_lake(spark, data_dir), Workspace(
        spark
    )
    staging_table = workspace.empty(
        stops_df.withColumn("run_no", lit(0)).schema, "staging"
    )
    fingerprint_table = workspace.table("fingerprints")
    for run_no, source_df in enumerate(
        [stops_df, load(spark, data_dir, "veh_stop_next")], start=1
    ):
        incremental.sync_changed_days(
            spark,
            source_df,
            lake_df,
            staging_table,
            fingerprint_table,
            "opd_date",
            {"run_no": lit(run_no)},
        )
    return spark.table(staging_table)


SYNC_CHANGED_DAYS_RERUN_SQL = f"""
    SELECT *, 1 AS run_no FROM ({UNMATCHED_STOPS})
    UNION ALL
    SELECT *, 2 FROM veh_stop_next s
    SEMI JOIN (SELECT opd_date::DATE AS day
               FROM ((FROM veh_stop EXCEPT ALL FROM veh_stop_next)
                     UNION ALL (FROM veh_stop_next EXCEPT ALL FROM veh_stop)))
        ON day IS NOT DISTINCT FROM s.opd_date::DATE
    WHERE NOT {ROW_IN_LAKE}"""


def catch_up_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake table in batches of 14 days and return the batch log."""
    stops_df, lake_df = load_stops_and_lake(spark, data_dir)
    workspace = Workspace(spark)
    target_table = workspace.copy_of(lake_df.select(*stops_df.columns), "lake")
    log_table = workspace.table("log")
    incremental.catch_up_in_batches(
        spark, stops_df, target_table, log_table, "opd_date", days_per_round=14
    )
    return spark.table(log_table)


CATCH_UP_IN_ROUNDS_SQL = f"""
    WITH days AS (
        SELECT opd_date::DATE AS day, count(*) AS n,
               (row_number() OVER (ORDER BY opd_date::DATE NULLS LAST) - 1) // 14 + 1 AS round_no
        FROM ({UNMATCHED_STOPS}) GROUP BY opd_date::DATE)
    SELECT round_no::INT AS round_no, count(*)::INT AS n_days, min(day) AS first_day,
           max(day) AS last_day, sum(n)::BIGINT AS rows_appended,
           (sum(sum(n)) OVER () - sum(sum(n)) OVER (ORDER BY round_no))::BIGINT AS rows_left
    FROM days GROUP BY round_no"""


def sync_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync new and changed stop events and return staged and quarantined rows with their ``verdict``."""
    stops_df, lake_df = load_stops_and_lake(spark, data_dir)
    workspace = Workspace(spark)
    staging_table = workspace.empty(stops_df.schema, "staging")
    quarantine_table = workspace.table("quarantine")
    foreign_keys = [
        ForeignKey("trip_no", load(spark, data_dir, "veh_trip"), "unknown_trip"),
        ForeignKey("line_id", load(spark, data_dir, "transit_line"), "unknown_line"),
        ForeignKey("stop_code", load(spark, data_dir, "stop_point"), "unknown_stop"),
    ]
    quarantine.sync_with_quarantine(
        stops_df, lake_df, staging_table, quarantine_table, STOP_KEY, foreign_keys
    )
    staged_df = spark.table(staging_table).withColumn("verdict", lit(quarantine.OK))
    return staged_df.unionByName(spark.table(quarantine_table))


SYNC_WITH_QUARANTINE_SQL = f"""
    SELECT *, CASE
        WHEN event_no IS NULL OR opd_date IS NULL THEN 'null_key'
        WHEN (SELECT count(*) FROM (SELECT DISTINCT * FROM veh_stop) l WHERE {KEY_JOIN_CONDITION}) > 1
            THEN 'conflicting_key'
        WHEN trip_no IS NOT NULL AND trip_no NOT IN (SELECT trip_no FROM veh_trip)
            THEN 'unknown_trip'
        WHEN line_id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM transit_line)
            THEN 'unknown_line'
        WHEN stop_code IS NOT NULL AND stop_code NOT IN (SELECT stop_code FROM stop_point)
            THEN 'unknown_stop'
        ELSE 'ok' END AS verdict
    FROM veh_stop s WHERE NOT {ROW_IN_LAKE}"""

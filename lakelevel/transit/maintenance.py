"""Maintenance jobs for the transit lake. Each runs on a copy of the data in its own workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakelevel.jobs import feed, merge, retention, rewrite, table_set
from lakelevel.operators.compare import union_all
from lakelevel.operators.versions import get_state_as_of, build_version_history
from lakelevel.operators.windows import day_of
from lakelevel.scratch import create_local_dataframe
from lakelevel.sources.publish import replace_table
from lakelevel.sources.workspace import Workspace
from lakelevel.transit.fragments import (
    LAKE_TRIP_COLUMNS,
    LAKE_TRIP_COLUMN_NAMES,
    LATEST_TRIPS,
    LOADED_AT_EXPR,
    ROW_OCCURRENCE_COUNTS,
    ROW_IN_LAKE,
    STOP_JOIN_CONDITION,
    TRIP_JOIN_CONDITION,
    STOP_COLUMNS,
    STOP_COLUMN_NAMES,
    TRIP_COLUMN_NAMES,
    build_null_safe_equality_sql,
)
from lakelevel.transit.tables import (
    CUTOFF,
    STOP_KEY,
    column_names,
    load,
    build_load_time_column,
    load_stops_and_lake,
    load_trips_and_lake,
)


def promote_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the distinct staged stop events missing from the lake and return the updated lake."""
    workspace = Workspace(spark)
    lake_table = workspace.copy_of(load(spark, data_dir, "veh_stop_raw"), "lake")
    staging_table = workspace.copy_of(load(spark, data_dir, "veh_stop_stg"), "staging")
    merge.promote_staging(spark, staging_table, lake_table, build_load_time_column())
    return spark.table(lake_table)


PROMOTE_STAGING_SQL = f"""
    SELECT * FROM veh_stop_raw
    UNION ALL SELECT DISTINCT *, {LOADED_AT_EXPR} FROM veh_stop_stg s WHERE NOT {ROW_IN_LAKE}"""


def upsert_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a current-state table of stop events from the lake, upsert the staged rows and return it."""
    table = Workspace(spark).table("current_stops")
    lake = load(spark, data_dir, "veh_stop_raw").drop("loaded_at")
    merge.create_current_state(lake, table, STOP_KEY, "modified_at")
    merge.upsert_staging(
        load(spark, data_dir, "veh_stop_stg"), table, STOP_KEY, "modified_at"
    )
    return merge.read_current_state(spark, table)


_PRECEDENCE = ", ".join(
    f"{name} DESC NULLS LAST" for name in ["modified_at", "origin", *STOP_COLUMN_NAMES]
)
UPSERT_STAGING_SQL = f"""
    WITH pooled AS (
        SELECT {STOP_COLUMNS}, 'lake' AS origin FROM veh_stop_raw
        UNION ALL SELECT *, 'staging' FROM veh_stop_stg)
    SELECT * FROM pooled WHERE event_no IS NOT NULL AND opd_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_no, opd_date ORDER BY {_PRECEDENCE}) = 1
    UNION ALL
    SELECT {STOP_COLUMNS}, max(origin) FROM pooled WHERE event_no IS NULL OR opd_date IS NULL
    GROUP BY ALL"""


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake's stop events, recording each row's occurrence count and first and last load times."""
    table = Workspace(spark).table("compacted")
    rewrite.compact_lake(
        load(spark, data_dir, "veh_stop_raw"), table, "opd_date", "loaded_at"
    )
    return spark.table(table).drop("op_day")


COMPACT_LAKE_SQL = f"""
    SELECT {STOP_COLUMNS}, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
           count(*) AS n_copies
    FROM veh_stop_raw GROUP BY ALL"""


def mirror_with_soft_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source into the lake's latest trips using inserts, updates and soft deletes."""
    trips, lake = load_trips_and_lake(spark, data_dir)
    table = Workspace(spark).table("mirror")
    merge.create_mirror(lake, table, "trip_id", "loaded_at")
    merge.mirror_source(trips, table, "trip_id")
    return spark.table(table)


_MIRRORED = ", ".join(
    f"CASE WHEN action IN ('insert', 'update') THEN {source_col} ELSE {lake_col} END AS {lake_col}"
    for source_col, lake_col in zip(TRIP_COLUMN_NAMES, LAKE_TRIP_COLUMN_NAMES)
)
MIRROR_WITH_SOFT_DELETES_SQL = f"""
    SELECT {_MIRRORED}, action AS last_action, action = 'delete' AS is_deleted
    FROM (SELECT *, CASE WHEN trip_id IS NULL THEN 'insert' WHEN trip_no IS NULL THEN 'delete'
                         WHEN {TRIP_JOIN_CONDITION} THEN 'keep' ELSE 'update' END AS action
          FROM veh_trip s FULL JOIN ({LATEST_TRIPS}) l ON trip_id = trip_no)"""


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table of trip versions and their validity periods."""
    history = build_version_history(
        load(spark, data_dir, "veh_trip_raw"), "trip_id", "loaded_at"
    )
    return spark.table(Workspace(spark).copy_of(history, "trip_history"))


_DIFFERS_FROM_PREVIOUS = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in LAKE_TRIP_COLUMN_NAMES
)
TRIP_HISTORY_SQL = f"""
    WITH loads AS (
        SELECT * FROM veh_trip_raw
        QUALIFY row_number() OVER (PARTITION BY trip_id, loaded_at) = 1),
    marked AS (
        SELECT *, {_DIFFERS_FROM_PREVIOUS} AS starts FROM loads
        WINDOW w AS (PARTITION BY trip_id ORDER BY loaded_at)),
    numbered AS (
        SELECT *, sum(starts::INT) OVER (PARTITION BY trip_id ORDER BY loaded_at) AS version
        FROM marked),
    counted AS (SELECT *, count(*) OVER (PARTITION BY trip_id, version) AS n_loads FROM numbered)
    SELECT {LAKE_TRIP_COLUMNS}, version::INT AS version_no, loaded_at AS valid_from,
           lead(loaded_at) OVER (PARTITION BY trip_id ORDER BY loaded_at) AS valid_to, n_loads
    FROM counted WHERE starts"""


def repair_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite mismatched daily partitions with the source's stop events and return the repaired lake."""
    stops, lake = load_stops_and_lake(spark, data_dir)
    lake_with_day = lake.withColumn("op_day", day_of(lake, "opd_date"))
    table = Workspace(spark).copy_of(lake_with_day, "lake", partition_by=["op_day"])
    rewrite.repair_days(stops, table, "opd_date", build_load_time_column())
    return spark.table(table).drop("op_day")


REPAIR_DAYS_SQL = f"""
    WITH differing AS (
        SELECT DISTINCT opd_date::DATE AS day FROM ({ROW_OCCURRENCE_COUNTS}) WHERE source_copies <> lake_copies)
    SELECT * FROM veh_stop_raw ANTI JOIN differing ON day IS NOT DISTINCT FROM opd_date::DATE
    UNION ALL
    SELECT *, {LOADED_AT_EXPR} FROM veh_stop SEMI JOIN differing ON day IS NOT DISTINCT FROM opd_date::DATE"""


def lake_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of the lake's stop events as of the 13 January load."""
    return get_state_as_of(
        load(spark, data_dir, "veh_stop_raw"),
        STOP_KEY,
        "modified_at",
        "loaded_at",
        CUTOFF,
    )


_AS_OF_PRECEDENCE = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ["modified_at", "loaded_at", *STOP_COLUMN_NAMES]
)
LAKE_AS_OF_SQL = f"""
    WITH counted AS (SELECT * FROM veh_stop_raw WHERE loaded_at <= TIMESTAMP '{CUTOFF}')
    SELECT * FROM counted WHERE event_no IS NOT NULL AND opd_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_no, opd_date ORDER BY {_AS_OF_PRECEDENCE}) = 1
    UNION ALL
    SELECT {STOP_COLUMNS}, max(loaded_at) FROM counted WHERE event_no IS NULL OR opd_date IS NULL GROUP BY ALL"""


def expire_lake_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive versions superseded as of 13 January and return all rows, with their location in ``kept_in``."""
    (stops, lake), workspace = load_stops_and_lake(spark, data_dir), Workspace(spark)
    lake_table = workspace.empty(lake.schema, "lake")
    archive_table = workspace.table("archive")
    replace_table(lake, lake_table)
    retention.expire_lake_history(
        spark, stops, lake_table, archive_table, STOP_KEY, "modified_at", CUTOFF
    )
    return union_all(
        [
            spark.table(workspace.table(name)).withColumn("kept_in", lit(name))
            for name in ("lake", "archive")
        ]
    )


EXPIRE_LAKE_HISTORY_SQL = f"""
    SELECT *, CASE WHEN loaded_at <= TIMESTAMP '{CUTOFF}'
                    AND EXISTS (SELECT 1 FROM veh_stop_raw n
                                WHERE n.event_no = l.event_no AND n.opd_date = l.opd_date
                                  AND n.loaded_at <= TIMESTAMP '{CUTOFF}'
                                  AND n.modified_at > coalesce(l.modified_at, TIMESTAMP '-infinity'))
                    AND NOT EXISTS (SELECT 1 FROM veh_stop s WHERE {STOP_JOIN_CONDITION})
                   THEN 'archive' ELSE 'lake' END AS kept_in
    FROM veh_stop_raw l"""


def replicate_by_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a three-day stop event change feed after applying it to a replica twice to verify idempotency."""
    old_snapshot, new_snapshot = (
        load(spark, data_dir, name) for name in ("veh_stop", "veh_stop_next")
    )
    workspace = Workspace(spark)
    feed_table = workspace.table("feed")
    replica_table = workspace.with_snapshots(old_snapshot, "replica")
    feed.publish_changes(old_snapshot, new_snapshot, feed_table, STOP_KEY)
    for _ in range(2):
        feed.apply_changes(spark, feed_table, replica_table)
    feed.verify_replica_in_sync(spark.table(replica_table), new_snapshot)
    return feed.read_feed(spark, feed_table)


REPLICATE_BY_CHANGE_FEED_SQL = f"""
    SELECT * EXCLUDE (updated),
           CASE WHEN updated AND copy_change < 0 THEN 'update_before' WHEN updated THEN 'update_after'
                WHEN copy_change < 0 THEN 'delete' ELSE 'insert' END AS change_type
    FROM (SELECT *, event_no IS NOT NULL AND opd_date IS NOT NULL
                    AND min(copy_change) OVER w < 0 AND max(copy_change) OVER w > 0 AS updated
          FROM (SELECT {STOP_COLUMNS}, sum(sign)::BIGINT AS copy_change
                FROM (SELECT *, -1 AS sign FROM veh_stop UNION ALL SELECT *, 1 FROM veh_stop_next)
                GROUP BY ALL HAVING copy_change <> 0)
          WINDOW w AS (PARTITION BY event_no, opd_date))"""


_WITH_LAKE = ("veh_stop", "veh_trip", "veh_diag")
_WITHOUT_LAKE = ("transit_line", "stop_point")


def sync_table_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync five tables as a unit and report the row counts visible to readers before, while paused and after."""
    workspace = Workspace(spark)
    for name in _WITH_LAKE:
        workspace.copy_of(load(spark, data_dir, f"{name}_raw"), name)
    pairs = [
        table_set.TablePair(
            name,
            load(spark, data_dir, name),
            workspace.table(name),
            column_names(name)[0],
        )
        for name in _WITH_LAKE + _WITHOUT_LAKE
    ]
    log_table = workspace.table("snapshots")
    report_table = workspace.table("report")

    def count_visible_rows() -> list[int]:
        return [
            (
                spark.table(pair.lake).count()
                if spark.catalog.tableExists(pair.lake)
                else 0
            )
            for pair in pairs
        ]

    counts_before = count_visible_rows()
    finished = table_set.sync_table_set(
        spark, pairs, log_table, report_table, build_load_time_column(), max_writes=2
    )
    counts_at_pause = count_visible_rows()
    if not finished:
        table_set.sync_table_set(
            spark, pairs, log_table, report_table, build_load_time_column()
        )
    counts = list(
        zip(
            [pair.name for pair in pairs],
            counts_before,
            counts_at_pause,
            count_visible_rows(),
        )
    )
    return spark.table(report_table).join(
        create_local_dataframe(
            spark,
            counts,
            "table_name string, rows_before long, rows_at_stop long, rows_after long",
        ),
        "table_name",
    )


_SAME_ROW = {
    "veh_stop": STOP_JOIN_CONDITION,
    "veh_trip": TRIP_JOIN_CONDITION,
    "veh_diag": build_null_safe_equality_sql(
        ["vehicle_id", "logged_at", "fault_code", "readings", "unit", "frame"], "s", "l"
    ),
}
_TABLE_COUNTS = (
    [f"""SELECT '{name}' AS table_name, 'full' AS job, count(*) AS source_rows,
               count(*) FILTER (NOT EXISTS (SELECT 1 FROM {name}_raw l WHERE {_SAME_ROW[name]})) AS rows_appended,
               (SELECT count(*) FROM {name}_raw) AS rows_before
        FROM {name} s""" for name in _WITH_LAKE]
    + [
        f"SELECT '{name}', 'initial', count(*), count(*), 0 FROM {name}"
        for name in _WITHOUT_LAKE
    ]
)
SYNC_TABLE_SET_SQL = f"""
    SELECT *, rows_before AS rows_at_stop, rows_before + rows_appended AS rows_after
    FROM ({" UNION ALL ".join(_TABLE_COUNTS)})"""

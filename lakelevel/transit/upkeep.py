"""Transit lake maintenance: indexing, sync, change capture, rollback, clustering and erasure, each on its own copy."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from lakelevel.functions.times import to_datetime
from lakelevel.jobs import (
    clustering,
    erasure,
    following,
    key_index,
    levelling,
    locator,
    reclaiming,
    reclustering,
    reverting,
    summaries,
    table_set,
)
from lakelevel.operators.compare import anti_join_keys_null_safe, union_all
from lakelevel.operators.skew import lookup_join
from lakelevel.operators.windows import day_of
from lakelevel.scratch import create_local_dataframe, materialize
from lakelevel.sources.publish import replace_table
from lakelevel.sources.snapshots import Snapshots
from lakelevel.sources.tables import append_delta
from lakelevel.sources.workspace import Workspace
from lakelevel.transit.fragments import (
    LOADED_AT_EXPR,
    STOP_JOIN_CONDITION,
    STOP_COLUMNS,
)
from lakelevel.transit.tables import (
    LOAD_TIME,
    NEXT_LOAD_TIME,
    STOP_KEY,
    load,
    build_load_time_column,
)

# The two versions of the stop events source, mapped to their load times.
_RUNS = {"veh_stop": LOAD_TIME, "veh_stop_next": NEXT_LOAD_TIME}


def maintain_key_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's key index after two syncs that use only the index to find missing rows."""
    workspace = Workspace(spark)
    lake = workspace.copy_of(load(spark, data_dir, "veh_stop_raw"), "lake")
    index = workspace.table("key_index")
    for source, load_time in _RUNS.items():
        key_index.sync_with_key_index(
            spark, load(spark, data_dir, source), lake, index, STOP_KEY, load_time
        )
    return key_index.read_key_index(spark, index)


MAINTAIN_KEY_INDEX_SQL = """
    SELECT event_no, opd_date, run_no, count(*) AS lake_rows
    FROM (SELECT event_no, opd_date, 0 AS run_no FROM veh_stop_raw
          UNION ALL SELECT event_no, opd_date, 1 FROM veh_stop
          UNION ALL SELECT event_no, opd_date, 2 FROM veh_stop_next)
    GROUP BY event_no, opd_date, run_no
    QUALIFY run_no = min(run_no) OVER (PARTITION BY event_no, opd_date)"""


def sync_after_other_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locator's row counts per key after a full sync followed by a locator-only sync.

    The full sync bypasses the index. Keys it deleted count as missing again, and keys it inserted do not.
    """
    workspace = Workspace(spark)
    lake = workspace.with_snapshots(load(spark, data_dir, "veh_stop_raw"), "lake")
    key_locator = locator.KeyLocator(
        spark, lake, workspace.table("key_locator"), STOP_KEY
    )
    key_locator.refresh()
    levelling.level_lake(spark, load(spark, data_dir, "veh_stop"), lake, LOAD_TIME)
    key_locator.sync(
        load(spark, data_dir, "veh_stop_next"), build_load_time_column(NEXT_LOAD_TIME)
    )
    return key_locator.counts()


SYNC_AFTER_OTHER_COMMITS_SQL = """
    SELECT event_no, opd_date, count(*) AS lake_rows
    FROM (SELECT event_no, opd_date, 1 AS run_no FROM veh_stop
          UNION ALL SELECT event_no, opd_date, 2 FROM veh_stop_next)
    GROUP BY event_no, opd_date, run_no
    QUALIFY run_no = min(run_no) OVER (PARTITION BY event_no, opd_date)"""


def reload_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all stop events of the staged trips from the source and return the lake.

    The lake is partitioned by day, so trip numbers cannot prune partitions; a locator finds the matching files.
    """
    workspace = Workspace(spark)
    lake = workspace.with_snapshots(
        _with_op_day(load(spark, data_dir, "veh_stop_raw")), "lake", "op_day"
    )
    staged_trips = (
        load(spark, data_dir, "veh_stop_stg").select("trip_no").dropna().distinct()
    )
    stops = lookup_join(
        load(spark, data_dir, "veh_stop"), staged_trips, ["trip_no"], "left_semi"
    )
    trip_locator = locator.KeyLocator(
        spark, lake, workspace.table("trip_locator"), "trip_no"
    )
    trip_locator.replace(
        staged_trips, _with_op_day(stops.withColumns(build_load_time_column()))
    )
    return Snapshots.of(spark, lake).read(lake).drop("op_day")


RELOAD_STAGED_TRIPS_SQL = f"""
    SELECT * FROM veh_stop_raw ANTI JOIN veh_stop_stg USING (trip_no)
    UNION ALL SELECT *, {LOADED_AT_EXPR} FROM veh_stop SEMI JOIN veh_stop_stg USING (trip_no)"""


def reclaim_withdrawn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of the synced lake's live rows, and of its soft-deleted rows before and after a purge."""
    lake = Workspace(spark).with_snapshots(
        _with_op_day(load(spark, data_dir, "veh_stop_raw")), "lake", "op_day"
    )
    stops = load(spark, data_dir, "veh_stop")
    levelling.level_lake(
        spark, stops, lake, LOAD_TIME, derived={"op_day": day_of(stops, "opd_date")}
    )
    before = reclaiming.get_deletion_stats(spark, lake).selectExpr(
        "op_day", "rows_withdrawn AS withdrawn_before"
    )
    reclaiming.purge_deleted_rows(spark, lake)
    after = reclaiming.get_deletion_stats(spark, lake).selectExpr(
        "op_day", "rows_withdrawn AS withdrawn_after"
    )
    counts = union_all(
        [
            Snapshots.of(spark, lake).read(lake).selectExpr("op_day", "1L AS n_rows"),
            before,
            after,
        ]
    )
    return counts.groupBy("op_day").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:]]
    )


RECLAIM_WITHDRAWN_ROWS_SQL = f"""
    WITH copies AS (
        SELECT {STOP_COLUMNS}, count(*) FILTER (held) AS in_lake, count(*) FILTER (NOT held) AS in_source
        FROM (SELECT {STOP_COLUMNS}, true AS held FROM veh_stop_raw UNION ALL SELECT *, false FROM veh_stop)
        GROUP BY ALL),
    days AS (
        SELECT opd_date::DATE AS op_day, sum(in_source)::BIGINT AS n_rows, sum(in_lake) AS n_stored,
               sum(greatest(in_lake - in_source, 0))::BIGINT AS withdrawn
        FROM copies GROUP BY ALL)
    SELECT op_day, n_rows, withdrawn AS withdrawn_before,
           if(withdrawn >= {reclaiming.MIN_DELETED_RATIO} * n_stored, 0, withdrawn) AS withdrawn_after
    FROM days"""


def _with_op_day(stops: DataFrame) -> DataFrame:
    return stops.withColumn("op_day", day_of(stops, "opd_date"))


def level_lake_without_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the lake twice using deletion vectors, compact it, and return the pre-compaction snapshot."""
    lake = Workspace(spark).with_snapshots(
        load(spark, data_dir, "veh_stop_raw"), "lake"
    )
    for source, load_time in _RUNS.items():
        levelling.level_lake(spark, load(spark, data_dir, source), lake, load_time)
    uncompacted = Snapshots.of(spark, lake).read(lake)
    levelling.compact_table(spark, lake)
    return uncompacted


def _build_synced_lake_sql(lake: str, source: str) -> str:
    """Build SQL for the synced lake: a source row's n-th duplicate keeps its n-th earliest load time in the lake."""
    return f"""
        SELECT s.* EXCLUDE (copy_no), coalesce(l.loaded_at, TIMESTAMP '{_RUNS[source]}') AS loaded_at
        FROM (SELECT *, row_number() OVER (PARTITION BY {STOP_COLUMNS}) AS copy_no FROM {source}) s
        LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY {STOP_COLUMNS} ORDER BY loaded_at) AS copy_no
                   FROM {lake}) l ON {STOP_JOIN_CONDITION} AND s.copy_no = l.copy_no"""


LEVEL_LAKE_WITHOUT_REWRITE_SQL = _build_synced_lake_sql(
    f"({_build_synced_lake_sql('veh_stop_raw', 'veh_stop')})", "veh_stop_next"
)


def level_lake_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake after two syncs that detect changes from summaries to avoid shuffling either side."""
    lake = Workspace(spark).with_snapshots(
        load(spark, data_dir, "veh_stop_raw"), "lake"
    )
    for source, load_time in _RUNS.items():
        source_df = load(spark, data_dir, source)
        levelling.level_lake(
            spark,
            source_df,
            lake,
            load_time,
            find_changes=summaries.net_changes_from_summaries,
        )
    return spark.table(lake)


LEVEL_LAKE_FROM_SUMMARIES_SQL = LEVEL_LAKE_WITHOUT_REWRITE_SQL


def changes_between_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net change in each row's count per ``step``, using only the lake's snapshots.

    Steps 1 and 2 sync the lake with the two source versions, and step 3 rolls both back.
    """
    lake = Workspace(spark).with_snapshots(
        load(spark, data_dir, "veh_stop_raw"), "lake"
    )
    snapshots = Snapshots.of(spark, lake)
    versions = [snapshots.begin("before levelling").publish()]
    for source, load_time in _RUNS.items():
        levelling.level_lake(spark, load(spark, data_dir, source), lake, load_time)
        versions.append(snapshots.current)
    versions.append(snapshots.roll_back(versions[0]))
    step_changes = [
        following.changes_between(spark, lake, start, end)
        for start, end in pairwise(versions)
    ]
    return union_all(
        [
            changes.withColumn("step", lit(step))
            for step, changes in enumerate(step_changes, start=1)
        ]
    )


CHANGES_BETWEEN_SNAPSHOTS_SQL = f"""
    WITH first_run AS ({_build_synced_lake_sql("veh_stop_raw", "veh_stop")}),
    second_run AS ({_build_synced_lake_sql("first_run", "veh_stop_next")})
    SELECT * EXCLUDE (step, sign), sum(sign)::BIGINT AS copy_change, step
    FROM (SELECT *, unnest([3, 1]) AS step, unnest([1, -1]) AS sign FROM veh_stop_raw
          UNION ALL SELECT *, unnest([1, 2]), unnest([1, -1]) FROM first_run
          UNION ALL SELECT *, unnest([2, 3]), unnest([1, -1]) FROM second_run)
    GROUP BY ALL HAVING sum(sign) <> 0"""

_DAILY_TOTALS = following.Rollup(
    groups={"op_day": "date(opd_date)", "line_id": "line_id"},
    sums={"dwell_s": "dwell_s", "doors_opened": "int(door_open)"},
)


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop event counts, dwell time and door openings per day and line, refreshed after each of two syncs.

    The full lake is aggregated once. Later refreshes aggregate only the rows each sync deleted or inserted.
    """
    workspace = Workspace(spark)
    lake = workspace.with_snapshots(load(spark, data_dir, "veh_stop_raw"), "lake")
    totals = workspace.table("totals")
    following.refresh_rollup(spark, lake, totals, _DAILY_TOTALS)
    for source, load_time in _RUNS.items():
        levelling.level_lake(spark, load(spark, data_dir, source), lake, load_time)
        following.refresh_rollup(spark, lake, totals, _DAILY_TOTALS)
    return spark.table(totals)


REFRESH_DAILY_TOTALS_SQL = """
    SELECT opd_date::DATE AS op_day, line_id, count(*) AS n_rows, coalesce(sum(dwell_s), 0)::BIGINT AS dwell_s,
           count(*) FILTER (door_open) AS doors_opened
    FROM veh_stop_next GROUP BY ALL"""

_SOURCE_OF = {"veh_stop_raw": "veh_stop", "veh_trip_raw": "veh_trip"}
_RELOADED_DAYS = ("2018-10-01", "2019-01-12")
_RELOAD_TIME = "2019-03-02 06:00:00"


def roll_back_bad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts for four snapshots of two lakes: initial copy, bad load, rollback and partial reload.

    ``n_rows`` is read from each snapshot at the end. ``rows_seen`` is what a regular table read returned while the
    snapshot was current; for the third, that is after the interrupted reload wrote one of its two tables.
    """
    workspace = Workspace(spark)
    snapshots = Snapshots(spark, workspace.table("snapshots"))
    lakes = {name: workspace.table(name) for name in _SOURCE_OF}
    sources = {
        name: load(spark, data_dir, source) for name, source in _SOURCE_OF.items()
    }

    def with_day(df: DataFrame) -> DataFrame:
        return df.withColumn("day", day_of(df, df.columns[1]))

    def agg_by_day(
        snapshot_no: int, name: str, df: DataFrame, **metrics: object
    ) -> DataFrame:
        keys = (
            lit(snapshot_no).alias("snapshot_no"),
            lit(name).alias("table_name"),
            col("day").alias("op_day"),
        )
        return df.groupBy(*keys).agg(
            *[metric.alias(alias) for alias, metric in metrics.items()]
        )

    def count_visible_rows() -> DataFrame:
        counts = [
            agg_by_day(
                snapshots.current, n, spark.table(lakes[n]), rows_seen=count("*")
            )
            for n in lakes
        ]
        return materialize(union_all(counts))

    initial_load = snapshots.begin("copy the lakes")
    for name, lake in lakes.items():
        df = with_day(load(spark, data_dir, name))
        snapshots.create_table(lake, df.schema, partition_by="day")
        initial_load.append(lake, df)
    last_good_snapshot = initial_load.publish()
    visible_counts = [count_visible_rows()]

    bad_load = snapshots.begin("append the whole sources")
    for name, lake in lakes.items():
        bad_load.append(
            lake, with_day(sources[name].withColumns(build_load_time_column()))
        )
    bad_load.publish()
    visible_counts.append(count_visible_rows())

    snapshots.roll_back(last_good_snapshot)
    pairs = [
        table_set.DatedPair(sources[name], lake, "opd_date")
        for name, lake in lakes.items()
    ]
    for max_writes in (1, None):
        table_set.reload_days(
            snapshots,
            pairs,
            *_RELOADED_DAYS,
            _RELOAD_TIME,
            build_load_time_column(_RELOAD_TIME),
            max_writes,
        )
        visible_counts.append(count_visible_rows())

    snapshot_counts = [
        agg_by_day(
            version,
            name,
            snapshots.read(lake, version),
            n_rows=count("*"),
            last_loaded_at=F.max("loaded_at"),
        )
        for version in range(1, snapshots.current + 1)
        for name, lake in lakes.items()
    ]
    metrics = [
        F.max(name).alias(name) for name in ("n_rows", "last_loaded_at", "rows_seen")
    ]
    return (
        union_all([*snapshot_counts, *visible_counts])
        .groupBy("snapshot_no", "table_name", "op_day")
        .agg(*metrics)
    )


def _build_rollback_snapshots_sql(lake: str, date_column: str) -> str:
    lake_rows_sql = (
        f"'{lake}' AS table_name, {date_column}::DATE AS op_day, loaded_at FROM {lake}"
    )
    reload_filter = "op_day BETWEEN DATE '{}' AND DATE '{}'".format(*_RELOADED_DAYS)
    return f"""
        SELECT unnest([1, 2, 3]) AS snapshot_no, {lake_rows_sql}
        UNION ALL SELECT 2, '{lake}', opd_date::DATE, {LOADED_AT_EXPR} FROM {_SOURCE_OF[lake]}
        UNION ALL SELECT 4, {lake_rows_sql} WHERE ({reload_filter}) IS NOT TRUE
        UNION ALL SELECT 4, '{lake}', opd_date::DATE AS op_day, TIMESTAMP '{_RELOAD_TIME}'
                  FROM {_SOURCE_OF[lake]} WHERE {reload_filter}"""


ROLL_BACK_BAD_LOAD_SQL = f"""
    SELECT snapshot_no, table_name, op_day, count(*) AS n_rows, max(loaded_at) AS last_loaded_at,
           count(*) AS rows_seen
    FROM ({_build_rollback_snapshots_sql("veh_stop_raw", "opd_date")} UNION ALL {_build_rollback_snapshots_sql("veh_trip_raw", "op_day")})
    GROUP BY ALL"""


def revert_bad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake after appending all of staging by mistake, loading the latest days and reverting the bad load.

    A rollback would lose the good load too.
    """
    lake = Workspace(spark).with_snapshots(
        load(spark, data_dir, "veh_stop_raw"), "lake"
    )
    snapshots = Snapshots.of(spark, lake)
    bad_load = snapshots.begin("append staging unchecked")
    bad_load.append(
        lake,
        load(spark, data_dir, "veh_stop_stg").withColumns(build_load_time_column()),
    )
    bad_snapshot = bad_load.publish()
    latest_stops = load(spark, data_dir, "veh_stop_next").where(
        f"opd_date >= TIMESTAMP_NTZ '{_NEWEST_DAYS_FROM}'"
    )
    append_delta(latest_stops.withColumns(build_load_time_column(NEXT_LOAD_TIME)), lake)
    return snapshots.read(lake, reverting.revert_commit(snapshots, bad_snapshot))


_NEWEST_DAYS_FROM = "2019-02-26 00:00:00"

REVERT_BAD_LOAD_SQL = f"""
    SELECT * FROM veh_stop_raw
    UNION ALL SELECT *, TIMESTAMP '{NEXT_LOAD_TIME}' FROM veh_stop_next
              WHERE opd_date >= TIMESTAMP '{_NEWEST_DAYS_FROM}'"""

_CHANGED_BETWEEN = ("2018-12-03 06:30:00", "2018-12-10 06:30:00")
_LINE = 1007
_CLUSTERED_ON = ("modified_at", "line_id")


def cluster_lake_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the lake by modification time and line, then run three lookups: all rows, one week and one line.

    The number of files each lookup opened is written to the workspace's ``report`` table.
    """
    workspace = Workspace(spark)
    lake = workspace.table("lake")
    stats_table = workspace.table("file_statistics")
    clustering.cluster_table(
        load(spark, data_dir, "veh_stop_raw"), lake, stats_table, _CLUSTERED_ON
    )
    result = _run_lookups(workspace, lake, stats_table)
    return result.select(*result.columns[:-2], "lookup", "file_no")


def recluster_appended_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``cluster_lake_for_lookups`` lookups after two syncs append missing keys to the clustered lake.

    The lake is reclustered after each append, without rewriting files that are already clustered.
    """
    workspace = Workspace(spark)
    lake = workspace.with_snapshots(load(spark, data_dir, "veh_stop_raw"), "lake")
    stats_table = workspace.table("file_statistics")
    reclustering.recluster(spark, lake, stats_table, _CLUSTERED_ON)
    for source, load_time in _RUNS.items():
        missing = anti_join_keys_null_safe(
            load(spark, data_dir, source), spark.table(lake), STOP_KEY
        )
        append_delta(missing.withColumns(build_load_time_column(load_time)), lake)
        reclustering.recluster(spark, lake, stats_table, _CLUSTERED_ON)
    return _run_lookups(workspace, lake, stats_table)


def _run_lookups(workspace: Workspace, lake: str, stats_table: str) -> DataFrame:
    spark = workspace.spark
    week = tuple(map(to_datetime, _CHANGED_BETWEEN))
    ranges = {
        "all": {},
        "window": {"modified_at": week},
        "line": {"line_id": (_LINE, _LINE)},
    }
    lookups = {
        name: clustering.lookup_by_ranges(spark, lake, stats_table, **bounds)
        for name, bounds in ranges.items()
    }
    file_counts = [
        (name, result.files_opened, result.n_files) for name, result in lookups.items()
    ]
    workspace.copy_of(
        create_local_dataframe(
            spark, file_counts, "lookup string, files_opened int, n_files int"
        ),
        "report",
    )
    return union_all(
        [
            result.rows.withColumn("lookup", lit(name))
            for name, result in lookups.items()
        ]
    )


def _build_lookups_sql(lake: str) -> str:
    start, end = _CHANGED_BETWEEN
    return f"""
        SELECT *, 'all' AS lookup FROM {lake}
        UNION ALL SELECT *, 'window' FROM {lake} WHERE modified_at BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
        UNION ALL SELECT *, 'line' FROM {lake} WHERE line_id = {_LINE}"""


def _build_append_missing_keys_sql(lake: str, source: str) -> str:
    return f"""
        SELECT * FROM {lake}
        UNION ALL SELECT s.*, TIMESTAMP '{_RUNS[source]}' FROM {source} s ANTI JOIN {lake} l
                  ON s.event_no IS NOT DISTINCT FROM l.event_no AND s.opd_date IS NOT DISTINCT FROM l.opd_date"""


ROWS_OF_LOOKUPS_SQL = _build_lookups_sql("veh_stop_raw")

RECLUSTER_APPENDED_FILES_SQL = f"""
    WITH first_run AS ({_build_append_missing_keys_sql("veh_stop_raw", "veh_stop")}),
    second_run AS ({_build_append_missing_keys_sql("first_run", "veh_stop_next")})
    {_build_lookups_sql("second_run")}"""

_CARRIER = "Tarvoshe Rapid"


def erase_carrier_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase one carrier's lines and trips, run a sync, and return the audit report per table and line."""
    workspace = Workspace(spark)

    def create_target(name: str, **column_mapping: str) -> erasure.ErasureTarget:
        df = load(spark, data_dir, name)
        replace_table(df, workspace.empty(df.schema, name))
        return erasure.ErasureTarget(workspace.table(name), column_mapping)

    lake = create_target("veh_stop_raw")
    staging = create_target("veh_stop_stg")
    trips = create_target("veh_trip_raw", line_id="route_id", trip_no="trip_id")
    suppression_table = workspace.table("barred")
    report = workspace.table("report")
    lines = (
        load(spark, data_dir, "transit_line")
        .where(col("carrier") == _CARRIER)
        .select("line_id")
    )
    trip_versions = spark.table(trips.table).selectExpr(
        "trip_id AS trip_no", "route_id AS line_id"
    )
    erasure.add_to_suppression_list(
        suppression_table,
        [
            lines,
            lookup_join(trip_versions, lines, ["line_id"], "left_semi").select(
                "trip_no"
            ),
        ],
    )
    stops = load(spark, data_dir, "veh_stop")
    erasure.erase_and_sync(
        spark,
        suppression_table,
        stops,
        lake,
        staging,
        [trips],
        "event_no",
        report,
        "line_id",
    )
    return spark.table(report)


ERASE_CARRIER_DATA_SQL = f"""
    WITH lines AS (SELECT line_id FROM transit_line WHERE carrier = '{_CARRIER}'),
    trips AS (SELECT trip_id FROM veh_trip_raw WHERE route_id IN (FROM lines)),
    pooled AS (
        SELECT 'veh_trip_raw' AS table_name, route_id AS line_id, trip_id AS trip_no, true AS held FROM veh_trip_raw
        UNION ALL SELECT 'veh_stop_raw', line_id, trip_no, true FROM veh_stop_raw
        UNION ALL SELECT 'veh_stop_stg', line_id, trip_no, true FROM veh_stop_stg
        UNION ALL SELECT 'veh_stop_stg', line_id, trip_no, false FROM veh_stop s
                  WHERE NOT EXISTS (SELECT 1 FROM veh_stop_raw l WHERE {STOP_JOIN_CONDITION}))
    SELECT table_name, line_id, count(*) FILTER (held) AS rows_before, count(*) FILTER (barred) AS rows_erased,
           count(*) FILTER (NOT held) AS rows_appended, count(*) FILTER (NOT barred) AS rows_after
    FROM (SELECT *, (line_id IN (FROM lines) OR trip_no IN (FROM trips)) IS TRUE AS barred FROM pooled)
    WHERE held OR NOT barred GROUP BY ALL"""

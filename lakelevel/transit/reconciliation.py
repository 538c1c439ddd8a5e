"""Row-level and cell-level reconciliation of the transit lake against its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelevel.reports import cells, fingerprints, reconcile, timing
from lakelevel.sources.workspace import Workspace
from lakelevel.transit.fragments import (
    KEY_IN_LAKE,
    KEY_IN_SOURCE,
    LAKE_TRIP_COLUMN_NAMES,
    LATEST_TRIPS,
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
    STOP_KEY,
    load,
    load_stops_and_lake,
    load_trips_and_lake,
)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stop event business key as new, changed, unchanged or deleted."""
    return reconcile.classify_changes(*load_stops_and_lake(spark, data_dir), STOP_KEY)


CLASSIFY_CHANGES_SQL = f"""
    SELECT event_no, opd_date,
           CASE WHEN bool_and(in_source) THEN 'new' WHEN NOT bool_or(in_source) THEN 'deleted'
                WHEN bool_and(matched) THEN 'unchanged' ELSE 'changed' END AS change_type,
           count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS lake_rows
    FROM (SELECT event_no, opd_date, true AS in_source, {ROW_IN_LAKE} AS matched FROM veh_stop s
          UNION ALL SELECT event_no, opd_date, false, true FROM veh_stop_raw)
    GROUP BY 1, 2"""


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, stale and extra rows per operating day and save the report as a table."""
    report = reconcile.reconcile_daily(
        *load_stops_and_lake(spark, data_dir), STOP_KEY, "opd_date"
    )
    return spark.table(Workspace(spark).copy_of(report, "daily_reconciliation"))


DAILY_RECONCILIATION_SQL = f"""
    SELECT opd_date::DATE AS op_day, count(*) FILTER (in_source) AS source_rows,
           count(*) FILTER (NOT in_source) AS lake_rows,
           count(*) FILTER (in_source AND NOT has_key) AS missing_rows,
           count(*) FILTER (has_key AND NOT has_row) AS stale_rows,
           count(*) FILTER (NOT in_source AND NOT has_key) AS extra_rows
    FROM (SELECT opd_date, true AS in_source, {KEY_IN_LAKE} AS has_key, {ROW_IN_LAKE} AS has_row
          FROM veh_stop s
          UNION ALL SELECT opd_date, false, {KEY_IN_SOURCE}, true FROM veh_stop_raw l)
    GROUP BY 1"""


def carrier_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of stop events present in the lake per line, per carrier and overall."""
    lines = load(spark, data_dir, "transit_line")
    return reconcile.compute_coverage_by_owner(
        *load_stops_and_lake(spark, data_dir),
        lines,
        "line_id",
        "carrier",
        member_grain="line",
    )


CARRIER_RECONCILIATION_SQL = f"""
    SELECT ['line', 'carrier', NULL, 'total'][grouping(carrier, line_id) + 1] AS grain, carrier,
           line_id, count(*) AS source_rows, count(*) FILTER (NOT matched) AS unmatched_rows,
           count(*) FILTER (matched) / count(*) AS coverage
    FROM (SELECT line_id, {ROW_IN_LAKE} AS matched FROM veh_stop s)
    LEFT JOIN transit_line USING (line_id)
    GROUP BY ROLLUP (carrier, line_id) HAVING count(*) > 0"""


def copy_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop events present in both the source and the lake with different occurrence counts."""
    return reconcile.find_copy_count_mismatches(*load_stops_and_lake(spark, data_dir))


COPY_COUNT_MISMATCH_SQL = f"""
    SELECT * FROM ({ROW_OCCURRENCE_COUNTS})
    WHERE source_copies > 0 AND lake_copies > 0 AND source_copies <> lake_copies"""


def compare_match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stop events that each of the three sync match rules would stage."""
    return reconcile.compare_match_rules(
        *load_stops_and_lake(spark, data_dir), STOP_KEY
    )


_MATCH_RULES = {
    "key": f"{KEY_IN_LAKE} AND event_no IS NOT NULL AND opd_date IS NOT NULL",
    "key_null_safe": KEY_IN_LAKE,
    "full_row": ROW_IN_LAKE,
}
COMPARE_MATCH_RULES_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS match_rule, count(*) AS unmatched_rows,
               count(DISTINCT ({STOP_COLUMNS})) AS distinct_rows,
               count(*) FILTER (event_no IS NULL OR opd_date IS NULL) AS null_key_rows
        FROM veh_stop s WHERE NOT ({condition})"""
    for rule, condition in _MATCH_RULES.items()
)


def staging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify rows left in staging by previous runs as loaded, pending or obsolete."""
    staging = load(spark, data_dir, "veh_stop_stg")
    return reconcile.audit_staging(staging, *load_stops_and_lake(spark, data_dir))


STAGING_AUDIT_SQL = f"""
    SELECT *, CASE WHEN {ROW_IN_LAKE} THEN 'loaded'
                   WHEN EXISTS (SELECT 1 FROM veh_stop l WHERE {STOP_JOIN_CONDITION}) THEN 'pending'
                   ELSE 'obsolete' END AS status
    FROM (SELECT *, count(*) AS n_copies FROM veh_stop_stg GROUP BY ALL) s"""


def changed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell-level differences between each source trip and its latest version in the lake."""
    return cells.find_changed_cells(
        *load_trips_and_lake(spark, data_dir), "trip_no", "loaded_at"
    )


# Omit the source and lake values because databases format numbers and timestamps differently.
CHANGED_CELL_KINDS_SQL = " UNION ALL ".join(
    f"""SELECT trip_no, '{source_col}' AS column_name,
               CASE WHEN l.{lake_col} IS NULL THEN 'filled' WHEN s.{source_col} IS NULL THEN 'cleared'
                    ELSE 'altered' END AS change_kind
        FROM veh_trip s JOIN ({LATEST_TRIPS}) l ON trip_id = trip_no
        WHERE s.{source_col} IS DISTINCT FROM l.{lake_col}"""
    for source_col, lake_col in zip(TRIP_COLUMN_NAMES[1:], LAKE_TRIP_COLUMN_NAMES[1:])
)


def cosmetic_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify trip changes as real or cosmetic (only headsign formatting or distance precision differs)."""
    return cells.classify_cosmetic_differences(
        *load_trips_and_lake(spark, data_dir),
        "trip_no",
        text_columns="headsign",
        float_columns="distance_km",
    )


_STRICT_PAIRS = [
    p
    for p in zip(TRIP_COLUMN_NAMES, LAKE_TRIP_COLUMN_NAMES)
    if p[0] not in ("headsign", "distance_km")
]
COSMETIC_DIFFERENCES_SQL = f"""
    SELECT trip_no, CASE WHEN bool_or(
        {build_null_safe_equality_sql([a for a, _ in _STRICT_PAIRS], "s", "l", [b for _, b in _STRICT_PAIRS])}
        AND coalesce(lower(trim(headsign, ' ')), '') = coalesce(lower(trim(dest_text, ' ')), '')
        AND (distance_km IS NOT DISTINCT FROM dist OR isfinite(distance_km) AND isfinite(dist)
             AND abs(distance_km - dist) <= 1e-6 * greatest(abs(distance_km), abs(dist)))
        ) THEN 'cosmetic' ELSE 'real' END AS verdict
    FROM veh_trip s JOIN veh_trip_raw l ON trip_id = trip_no
    GROUP BY trip_no HAVING NOT bool_or({TRIP_JOIN_CONDITION})"""


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stop events whose source value was never loaded into the lake, per month and column."""
    return cells.compute_column_drift(
        *load_stops_and_lake(spark, data_dir), STOP_KEY, "opd_date"
    )


COLUMN_DRIFT_SQL = " UNION ALL ".join(
    f"""SELECT date_trunc('month', opd_date)::DATE AS op_month, '{name}' AS column_name,
               count(DISTINCT (event_no, opd_date)) AS keys_compared,
               count(DISTINCT (event_no, opd_date)) FILTER (NOT received) AS keys_drifted
        FROM (SELECT event_no, opd_date, EXISTS (
                  SELECT 1 FROM veh_stop_raw l WHERE {build_null_safe_equality_sql([*STOP_KEY, name], "s", "l")}) AS received
              FROM veh_stop s SEMI JOIN veh_stop_raw USING (event_no, opd_date))
        GROUP BY 1""" for name in STOP_COLUMN_NAMES if name not in STOP_KEY
)


def day_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and lake fingerprints per operating day and save them as a table for later runs."""
    daily_fingerprints = fingerprints.compare_daily_fingerprints(
        *load_stops_and_lake(spark, data_dir), "opd_date"
    )
    return spark.table(Workspace(spark).copy_of(daily_fingerprints, "day_fingerprints"))


# Expected result of the fingerprint comparison, computed by comparing the rows directly.
DAYS_IN_STEP_SQL = f"""
    SELECT opd_date::DATE AS op_day, sum(source_copies)::BIGINT AS source_rows,
           sum(lake_copies)::BIGINT AS lake_rows, bool_and(source_copies = lake_copies) AS in_step
    FROM ({ROW_OCCURRENCE_COUNTS}) GROUP BY 1"""


def drill_down_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow all differences down to event number blocks of at most 200 rows each."""
    return fingerprints.drill_down_differences(
        *load_stops_and_lake(spark, data_dir), "event_no", 200
    )


DRILL_DOWN_DIFFERENCES_SQL = f"""
    WITH RECURSIVE scales AS (
        SELECT 0 AS j, 1::HUGEINT AS width UNION ALL SELECT j + 1, width * 10 FROM scales WHERE j < 18),
    blocks AS (
        SELECT j, (event_no - (event_no % width + width) % width) // width AS no,
               sum(source_copies) AS s, sum(lake_copies) AS l,
               bool_or(source_copies <> lake_copies) AS differs
        FROM ({ROW_OCCURRENCE_COUNTS}), scales WHERE event_no IS NOT NULL GROUP BY 1, 2),
    visited AS (
        SELECT * FROM blocks WHERE j = 18 AND differs
        UNION ALL
        SELECT c.* FROM visited p JOIN blocks c ON c.j = p.j - 1 AND c.no - p.no * 10 BETWEEN 0 AND 9
        WHERE p.s + p.l > 200 AND c.differs)
    SELECT j AS block_scale, no::BIGINT AS block_no, s::BIGINT AS source_rows, l::BIGINT AS lake_rows
    FROM visited WHERE s + l <= 200 OR j = 0"""


def load_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in seconds between source modification and lake load for each line."""
    lake = load(spark, data_dir, "veh_stop_raw")
    return timing.profile_load_lag(lake, "line_id", "modified_at", "loaded_at")


LOAD_LAG_PROFILE_SQL = """
    SELECT line_id, len(lags) AS n_rows, lags[(50 * len(lags) + 99) // 100] AS p50_s,
           lags[(95 * len(lags) + 99) // 100] AS p95_s, lags[(99 * len(lags) + 99) // 100] AS p99_s,
           lags[-1] AS max_s, len([lag FOR lag IN lags IF lag > 86400]) AS over_one_day
    FROM (SELECT line_id, list_sort(list((us - (us % 1000000 + 1000000) % 1000000) // 1000000)) AS lags
          FROM (SELECT line_id, epoch_us(loaded_at) - epoch_us(modified_at) AS us FROM veh_stop_raw)
          WHERE us IS NOT NULL GROUP BY 1)"""

_LOOKBACKS = [0, 1, 2, 7, 14, 30]


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving stop events a daily sync would capture with lookback windows of up to 30 days."""
    return timing.compute_lookback_coverage(
        *load_stops_and_lake(spark, data_dir), "opd_date", "modified_at", _LOOKBACKS
    )


LOOKBACK_COVERAGE_SQL = f"""
    SELECT lookback_days, count(*) FILTER (late <= lookback_days) AS rows_reached,
           count(*) FILTER (late > lookback_days) AS rows_beyond,
           count(*) FILTER (late > lookback_days AND NOT matched) AS unmatched_beyond
    FROM (SELECT unnest({_LOOKBACKS}) AS lookback_days)
    LEFT JOIN (SELECT modified_at::DATE - opd_date::DATE AS late, {ROW_IN_LAKE} AS matched
               FROM veh_stop s) ON true
    GROUP BY 1"""

"""Split planning and diagnostics for parallel reads of the transit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelevel.operators import ranges, sampling, sketches, windows
from lakelevel.plans import boundaries, days, diagnostics, refine, sizing
from lakelevel.transit.fragments import (
    DAYS_FROM_START,
    IN_OPEN_WINDOW,
    KEY_IN_LAKE,
    build_ranked_boundaries_sql,
)
from lakelevel.transit.tables import (
    DAYS_PER_SLICE,
    STOP_KEY,
    WINDOW_END,
    WINDOW_START,
    load,
    load_stops_and_lake,
)

_WINDOW = "opd_date", WINDOW_START, WINDOW_END


def assign_day_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stop event in the half-open window to the day slice that would read it."""
    return windows.assign_day_slices(
        load(spark, data_dir, "veh_stop"), *_WINDOW, DAYS_PER_SLICE
    )


ASSIGN_DAY_SLICES_SQL = f"""
    SELECT *, ({DAYS_FROM_START} // {DAYS_PER_SLICE})::INT AS slice_id
    FROM veh_stop WHERE {IN_OPEN_WINDOW}"""


def assign_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stop event to a dwell time range, using unsorted boundaries with duplicates."""
    stops = load(spark, data_dir, "veh_stop")
    return ranges.assign_key_ranges(stops, "dwell_s", [60, 0, 15, 15, 900, 30, 10, 20])


ASSIGN_NUMERIC_RANGES_SQL = """
    SELECT *, CASE WHEN dwell_s IS NULL THEN 8
                   ELSE len([b FOR b IN [0, 10, 15, 20, 30, 60, 900] IF b <= dwell_s])::INT
              END AS range_id
    FROM veh_stop"""


def assign_text_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to a headsign range, using boundaries with a quote and non-ASCII letters."""
    trips = load(spark, data_dir, "veh_trip").select("trip_no", "headsign")
    split_points = ["O'Varr", "D", "a", "D", "Kelm", "É", "Ｄ"]
    return ranges.assign_key_ranges(trips, "headsign", split_points)


ASSIGN_TEXT_RANGES_SQL = """
    SELECT trip_no, headsign, CASE WHEN headsign IS NULL THEN 7 ELSE
        len([b FOR b IN ['D', 'Kelm', 'O''Varr', 'a', chr(201), chr(65316)] IF b <= headsign])::INT
        END AS range_id
    FROM veh_trip"""


def assign_text_ranges_case_blind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to its headsign range under a case-insensitive database collation."""
    trips = load(spark, data_dir, "veh_trip").select("trip_no", "headsign")
    split_points = ["Dorn", "O'Varr", "Tarv", "d'Alv", "not", "v"]
    return ranges.assign_case_insensitive_ranges(trips, "headsign", split_points)


ASSIGN_TEXT_RANGES_CASE_BLIND_SQL = """
    SELECT trip_no, headsign,
           CASE WHEN folded IS NULL THEN 7 WHEN folded < 'dorn' THEN 0 WHEN folded < 'o''varr' THEN 1
                WHEN folded < 'tarv' THEN 2 WHEN folded < 'd''alv' THEN 3 WHEN folded < 'not' THEN 4
                WHEN folded < 'v' THEN 5 ELSE 6 END AS range_id
    FROM (SELECT *, translate(headsign, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                    AS folded FROM veh_trip)"""


def assign_lake_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stop event to one of eight equi-depth arrival time ranges computed from the lake."""
    stops, lake = load_stops_and_lake(spark, data_dir)
    return ranges.assign_key_ranges(
        stops, "arr_time", boundaries.collect_boundary_values(lake, "arr_time", 8)
    )


ASSIGN_LAKE_TIME_RANGES_SQL = f"""
    WITH cuts AS ({build_ranked_boundaries_sql("veh_stop_raw", "arr_time", 8)})
    SELECT *, CASE WHEN arr_time IS NULL THEN (SELECT count(*) + sign(count(*)) FROM cuts)
                   ELSE (SELECT count(*) FROM cuts WHERE cuts.arr_time <= s.arr_time) END::INT AS range_id
    FROM veh_stop s"""


def sample_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's event numbers: all of them below a million rows, otherwise a 5% sample."""
    return sampling.sample_adaptive(load(spark, data_dir, "veh_stop_raw"), "event_no")


def sample_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headsigns of a deterministic 5% sample of trips, independent of file layout."""
    trips = load(spark, data_dir, "veh_trip")
    return sampling.sample_by_key(trips, "trip_no").select("trip_no", "headsign")


SAMPLE_REPEATABLE_SQL = """
    SELECT trip_no, headsign FROM veh_trip WHERE left(md5(trip_no::VARCHAR), 8) < '0ccccccd'"""

_SIZED_TABLES = "veh_stop", "veh_stop_raw", "veh_trip", "veh_diag", "stop_point"


def size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and recommended number of parallel reads for each large table."""
    return sizing.profile_table_sizes(
        {name: load(spark, data_dir, name) for name in _SIZED_TABLES}
    )


SIZE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows,
               CASE WHEN count(*) <= 50000 THEN 1
                    ELSE least(50, greatest(2, ceil(count(*) / 200000))) END::INT AS n_splits
        FROM {name}""" for name in _SIZED_TABLES
)


def equi_depth_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact event number boundaries that split the lake into 50 ranges."""
    return boundaries.compute_equi_depth_boundaries(
        load(spark, data_dir, "veh_stop_raw"), "event_no", 50
    )


EQUI_DEPTH_BOUNDARIES_SQL = f"""
    SELECT (row_number() OVER (ORDER BY event_no))::INT AS boundary_no, event_no AS boundary
    FROM ({build_ranked_boundaries_sql("veh_stop_raw", "event_no", 50)})"""


def text_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact stop code boundaries that split the stop events into ten ranges."""
    return boundaries.compute_equi_depth_boundaries(
        load(spark, data_dir, "veh_stop"), "stop_code", 10
    )


TEXT_BOUNDARIES_SQL = f"""
    SELECT (row_number() OVER (ORDER BY stop_code))::INT AS boundary_no, stop_code AS boundary
    FROM ({build_ranked_boundaries_sql("veh_stop", "stop_code", 10)})"""


def composite_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute boundaries on line and event number, spreading the busy trunk line over several ranges."""
    stops = load(spark, data_dir, "veh_stop")
    return boundaries.compute_composite_boundaries(stops, ["line_id", "event_no"], 50)


COMPOSITE_BOUNDARIES_SQL = f"""
    SELECT (row_number() OVER (ORDER BY rows_below))::INT AS boundary_no, *
    FROM ({build_ranked_boundaries_sql("veh_stop", "line_id, event_no", 50)})"""


def sampled_split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the lake to build the split plan that a full-table sync of the stop events would use."""
    return boundaries.build_split_plan(
        load(spark, data_dir, "veh_stop_raw"), "event_no"
    )


def approx_time_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival time boundaries for 50 roughly equal ranges of stop events, without a sort."""
    return boundaries.compute_approx_boundaries(
        load(spark, data_dir, "veh_stop"), "arr_time", 50
    )


def refine_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect arrival time ranges until each has at most 1/50 of the rows or a single value."""
    return refine.refine_ranges(load(spark, data_dir, "veh_stop"), "arr_time", 50)


REFINE_RANGES_SQL = """
    WITH RECURSIVE times AS (SELECT epoch_us(arr_time) AS t FROM veh_stop WHERE arr_time IS NOT NULL),
    cap AS (SELECT (count(*) + 49) // 50 AS most FROM times),
    parts AS (
        SELECT min(t) AS low, max(t) AS high, count(*) AS n_rows, 0 AS depth FROM times
        UNION ALL
        SELECT min(t), max(t), count(*), depth + 1
        FROM parts JOIN times ON t BETWEEN low AND high
        WHERE n_rows > (SELECT most FROM cap) AND low < high
        GROUP BY low, depth, t <= low + (high - low) // 2)
    SELECT make_timestamp(low) AS first_time, make_timestamp(high) AS last_time, n_rows, depth
    FROM parts WHERE n_rows > 0 AND (n_rows <= (SELECT most FROM cap) OR low = high)"""


def plan_source_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source and lake rows in each of ten event number ranges computed from the lake."""
    return diagnostics.count_rows_per_range(
        *load_stops_and_lake(spark, data_dir), "event_no", 10
    )


PLAN_SOURCE_RANGES_SQL = f"""
    WITH cuts AS (
        SELECT coalesce(list(event_no ORDER BY event_no), []) AS b, count(*) AS k
        FROM ({build_ranked_boundaries_sql("veh_stop_raw", "event_no", 10)})),
    labelled AS (
        SELECT in_lake, CASE WHEN event_no IS NULL THEN k + sign(k)
                             ELSE len([x FOR x IN b IF x <= event_no]) END AS id
        FROM cuts, (SELECT event_no, true AS in_lake FROM veh_stop_raw
                    UNION ALL SELECT event_no, false FROM veh_stop))
    SELECT r::INT AS range_id, b[r] AS lower_bound, b[r + 1] AS upper_bound,
           (SELECT count(*) FROM labelled WHERE id = r AND in_lake) AS lake_rows,
           (SELECT count(*) FROM labelled WHERE id = r AND NOT in_lake) AS source_rows
    FROM (SELECT b, unnest(range(k + sign(k) + 1)) AS r FROM cuts)"""


def compare_split_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the load per range for 20 equal-width and 20 equal-count ranges of line IDs."""
    return diagnostics.compare_split_strategies(
        load(spark, data_dir, "veh_stop"), "line_id", 20
    )


COMPARE_SPLIT_STRATEGIES_SQL = f"""
    WITH cuts AS ({build_ranked_boundaries_sql("veh_stop", "line_id", 20)}),
    lines AS (
        SELECT line_id AS v, min(line_id) OVER ()::HUGEINT AS low, max(line_id) OVER () AS high,
               count(*) OVER () AS n
        FROM veh_stop WHERE line_id IS NOT NULL)
    SELECT strategy, id::INT AS range_id, min(v) AS min_value, max(v) AS max_value,
           count(*) AS n_rows, count(*) * 20 / n AS load_factor
    FROM (SELECT 'equal_width' AS strategy, (v - low) * 20 // (high - low + 1) AS id, v, n FROM lines
          UNION ALL
          SELECT 'equal_count', (SELECT count(*) FROM cuts WHERE line_id <= v), v, n FROM lines)
    GROUP BY strategy, id, n"""

_CANDIDATES = (
    "event_no",
    "opd_date",
    "trip_no",
    "vehicle_id",
    "line_id",
    "stop_code",
    "arr_time",
)


def profile_split_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how evenly each candidate split column could partition the stop events."""
    return diagnostics.profile_split_columns(
        load(spark, data_dir, "veh_stop"), _CANDIDATES
    )


PROFILE_SPLIT_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_rows,
               count(v) AS distinct_values,
               coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_value_rows,
               coalesce(sum(n) // max(n), 0)::BIGINT AS max_even_splits
        FROM (SELECT {name} AS v, count(*) AS n FROM veh_stop GROUP BY 1)"""
    for name in _CANDIDATES
)


def approx_hot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event numbers, trips, lines and stops that account for at least 0.5% of the rows."""
    stops = load(spark, data_dir, "veh_stop")
    return sketches.find_hot_values(
        stops, ["event_no", "trip_no", "line_id", "stop_code"], 0.005
    )


def day_slice_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the day-sliced sync would read and stage per slice, for 2-day and 7-day slices."""
    return days.compute_day_slice_backlog(
        *load_stops_and_lake(spark, data_dir), STOP_KEY, *_WINDOW, [2, 7]
    )


DAY_SLICE_BACKLOG_SQL = f"""
    WITH slices AS (
        SELECT days AS days_per_task, id::INT AS slice_id,
               DATE '{WINDOW_START}' + (id * days)::INT AS slice_start,
               least(slice_start + days, DATE '{WINDOW_END}') AS slice_end
        FROM (VALUES (2), (7)) lengths(days), range(104) ids(id) WHERE id * days < 104),
    stops AS (SELECT opd_date, NOT {KEY_IN_LAKE} AS missing FROM veh_stop s)
    SELECT slices.*, count(opd_date) AS source_rows, count(*) FILTER (missing) AS missing_rows
    FROM slices LEFT JOIN stops ON opd_date >= slice_start AND opd_date < slice_end
    GROUP BY ALL"""


def pack_days_into_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the window's days into slices of at most about a tenth of its rows each."""
    return days.pack_days_into_slices(load(spark, data_dir, "veh_stop"), *_WINDOW, 10)


PACK_DAYS_INTO_SLICES_SQL = f"""
    WITH RECURSIVE days AS (
        SELECT i, DATE '{WINDOW_START}' + i::INT AS day, count(opd_date) AS n,
               (sum(count(opd_date)) OVER () + 9) // 10 AS capacity
        FROM range(104) offsets(i) LEFT JOIN veh_stop ON {DAYS_FROM_START} = i GROUP BY i),
    packed AS (
        SELECT i, day, n, 0 AS slice_id, n AS held FROM days WHERE i = 0
        UNION ALL
        SELECT d.i, d.day, d.n, slice_id + (held + d.n > capacity)::INT,
               CASE WHEN held + d.n > capacity THEN d.n ELSE held + d.n END
        FROM packed p JOIN days d ON d.i = p.i + 1)
    SELECT slice_id, min(day) AS first_day, max(day) AS last_day, sum(n)::BIGINT AS n_rows
    FROM packed GROUP BY 1"""

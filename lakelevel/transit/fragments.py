"""DuckDB SQL fragments shared by the transit queries.

The source table is aliased as ``s`` and the lake table as ``l``.
"""

from __future__ import annotations

from collections.abc import Sequence

from lakelevel.transit.tables import (
    LOAD_TIME,
    STOP_KEY,
    WINDOW_END,
    WINDOW_START,
    column_names,
)

STOP_COLUMN_NAMES = column_names("veh_stop")
TRIP_COLUMN_NAMES = column_names("veh_trip")
LAKE_TRIP_COLUMN_NAMES = column_names("veh_trip_raw")[:-1]


def build_null_safe_equality_sql(
    columns: Sequence[str],
    left: str,
    right: str,
    right_columns: Sequence[str] | None = None,
) -> str:
    """Build a null-safe equality predicate on ``columns`` between two table aliases."""
    pairs = zip(columns, right_columns or columns)
    return " AND ".join(
        f"{left}.{left_col} IS NOT DISTINCT FROM {right}.{right_col}"
        for left_col, right_col in pairs
    )


def build_ranked_boundaries_sql(table: str, columns: str, n_splits: int) -> str:
    """Build a query for distinct ``columns`` boundaries at equal row intervals, with the row count below each."""
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in columns.split(", ")
    )
    return f"""
        SELECT DISTINCT {columns}, rows_below FROM (
            SELECT {columns}, row_number() OVER (ORDER BY {columns}) AS position,
                   rank() OVER (ORDER BY {columns}) - 1 AS rows_below, count(*) OVER () AS n,
                   greatest(1, count(*) OVER () // {n_splits}) AS step
            FROM {table} WHERE {not_null_filter})
        WHERE position % step = 0 AND position < {n_splits} * step AND position <= n - step"""


STOP_COLUMNS = ", ".join(STOP_COLUMN_NAMES)
LAKE_TRIP_COLUMNS = ", ".join(LAKE_TRIP_COLUMN_NAMES)
LOADED_AT_EXPR = f"TIMESTAMP '{LOAD_TIME}' AS loaded_at"

KEY_JOIN_CONDITION = build_null_safe_equality_sql(STOP_KEY, "s", "l")
STOP_JOIN_CONDITION = build_null_safe_equality_sql(STOP_COLUMN_NAMES, "s", "l")
TRIP_JOIN_CONDITION = build_null_safe_equality_sql(
    TRIP_COLUMN_NAMES, "s", "l", LAKE_TRIP_COLUMN_NAMES
)

KEY_IN_LAKE = f"EXISTS (SELECT 1 FROM veh_stop_raw l WHERE {KEY_JOIN_CONDITION})"
KEY_IN_SOURCE = f"EXISTS (SELECT 1 FROM veh_stop s WHERE {KEY_JOIN_CONDITION})"
ROW_IN_LAKE = f"EXISTS (SELECT 1 FROM veh_stop_raw l WHERE {STOP_JOIN_CONDITION})"
UNMATCHED_STOPS = f"SELECT * FROM veh_stop s WHERE NOT {ROW_IN_LAKE}"

START = f"TIMESTAMP '{WINDOW_START}'"
END = f"TIMESTAMP '{WINDOW_END}'"
IN_CLOSED_WINDOW = f"opd_date BETWEEN {START} AND {END}"
IN_OPEN_WINDOW = f"opd_date >= {START} AND opd_date < {END}"
DAYS_FROM_START = f"date_diff('day', DATE '{WINDOW_START}', opd_date::DATE)"

ROW_OCCURRENCE_COUNTS = f"""
    SELECT {STOP_COLUMNS}, count(*) FILTER (in_source) AS source_copies,
           count(*) FILTER (NOT in_source) AS lake_copies
    FROM (SELECT {STOP_COLUMNS}, true AS in_source FROM veh_stop
          UNION ALL SELECT {STOP_COLUMNS}, false FROM veh_stop_raw)
    GROUP BY ALL"""

LATEST_TRIPS = """
    SELECT * FROM veh_trip_raw
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1"""

_DUMP_TYPES = {
    "event_no": "BIGINT",
    "opd_date": "TIMESTAMP",
    "vehicle_id": "BIGINT",
    "stop_code": "VARCHAR",
    "arr_time": "TIMESTAMP",
    "dwell_s": "INTEGER",
}


def _build_dump_cast_sql(position: int, sql_type: str) -> str:
    field = f"f[{position}]"
    if sql_type == "VARCHAR":
        return f"nullif({field}, '')"
    if sql_type == "TIMESTAMP":
        timestamp_pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        is_valid = (
            f"regexp_full_match({field}, '{timestamp_pattern}') AND {field} >= '0001'"
        )
    else:
        is_valid = f"regexp_full_match({field}, '-?[0-9]+')"
    return f"CASE WHEN {is_valid} THEN try_cast({field} AS {sql_type}) END"


_DUMP_CAST_EXPRS = {
    name: _build_dump_cast_sql(i, t)
    for i, (name, t) in enumerate(_DUMP_TYPES.items(), start=1)
}
_DUMP_VALID = " AND ".join(
    f"(f[{i}] = '' OR {cast_expr} IS NOT NULL)"
    for i, cast_expr in enumerate(_DUMP_CAST_EXPRS.values(), start=1)
)
PARSED_DUMP = f"""
    SELECT file_name, line_no, status,
           {", ".join(f"CASE WHEN status = 'ok' THEN {expr} END AS {name}" for name, expr in _DUMP_CAST_EXPRS.items())}
    FROM (SELECT *, CASE WHEN line_no = 1 AND starts_with(raw_line, 'EVENT_NO|') THEN 'header'
                         WHEN len(f) <> 6 THEN 'bad_shape'
                         WHEN {_DUMP_VALID} THEN 'ok' ELSE 'bad_value' END AS status
          FROM (SELECT *, string_split(raw_line, '|') AS f FROM veh_stop_dump))"""

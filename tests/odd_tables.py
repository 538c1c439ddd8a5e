"""Small transit tables of edge-case values. All rows are synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakelevel.transit.tables import SCHEMAS
from tests.support import parse_timestamp

_NUMBERS = [
    None,
    -(2**63),
    -1001,
    -11,
    -10,
    -1,
    0,
    9,
    10,
    2**53 + 1,
    2**63 - 1,
    *range(1000, 1150),
]
_DAYS = [None] + [
    parse_timestamp(text)
    for text in (
        "0001-01-01",
        "1969-12-31 23:59:59.999999",
        "2018-09-30 23:59:59.999999",
        "2018-10-01",
        "2018-10-03",
        "2018-11-04 01:30",
        "2018-11-22",
        "2019-01-12 23:59:59.999999",
        "2019-01-13",
        "2019-01-13 00:00:00.000001",
        "2019-02-10",
        "9999-12-30",
    )
]
_TIMES = [None] + [
    parse_timestamp(text)
    for text in (
        "1582-10-10",
        "2018-03-11 02:30",
        "2018-11-03 13:00",
        "2018-11-04 01:00",
        "2018-11-04 13:00:00.000001",
        "2018-11-05 06:30",
        "2018-12-03 06:30",
        "2019-01-10 18:00",
        "2019-01-10 18:00:00.001",
        "2019-01-12 18:00",
        "2019-01-12 18:00:00.000001",
        "2999-01-01 00:00:00.000001",
    )
]
_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "D",
    "d",
    "D ",
    "O'Varr",
    "a\\b",
    "é",
    "é",
    "Ｄ",
    "🚋",
    "v\n",
]
_FLOATS = [None, math.nan, 0.0, -0.0, 1.5, 1.5000001, 2.5, math.inf, -math.inf]
_LAGS = [timedelta(seconds=s) for s in (-0.5, 0, 1.5, 86_400, 86_400.000001, 86_401)]

# A mix of valid and deliberately malformed export lines.
_LINES = [
    "EVENT_NO|OPD_DATE|VEHICLE_ID|STOP_CODE|ARR_TIME|DWELL_S",
    "1|2018-10-01 00:00:00|2|A|2018-03-11 02:30:00|3",
    "|||||",
    '-0|0001-01-01 00:00:00|0000000000000000000000007| "q" |9999-12-31 23:59:59|-2147483648',
    "-9223372036854775808|1582-10-10 00:00:00|9223372036854775807|🚋|2020-02-29 00:00:00|2147483647",
    "",
    "||||",
    "||||||",
    "9223372036854775808|||||",
    "|||||2147483648",
    *[
        f"{number}|||||"
        for number in ("+1", " 1", "1 ", "1.0", "1e3", "-", "--1", "١", "0x1", "1\n")
    ],
    *[
        f"|{time}||||"
        for time in (
            "0000-01-01 00:00:00",
            "2019-02-29 00:00:00",
            "1900-02-29 00:00:00",
            "2019-13-01 00:00:00",
            "2019-01-01 24:00:00",
            "2019-01-01 23:59:60",
            "2019-01-01T00:00:00",
            "2019-1-1 0:0:0",
            "2019-01-01",
            "2019-01-01 00:00:00.5",
        )
    ],
]

_FROM, _TO = date(2018, 10, 1), date(2019, 1, 13)
_REQUESTS = [
    (-1, "WINDOW", _TO, _TO, " Event_No,event_no , REMARK", -5),
    (
        2,
        "sliced",
        date(1, 1, 1),
        date(9999, 12, 31),
        "line_id,stop_code,door_open",
        2**31 - 1,
    ),
    (3, "sliced", _FROM, _FROM, "event_no", 1),
    (4, "Full", _TO, _FROM, "nonsense", 0),
    (5, "initial", None, None, None, None),
    (6, " full", None, None, None, None),
    (7, "window", _FROM, _TO, "event_no,", None),
    (8, "window", _FROM, _TO, "loaded_at", None),
    (9, "window", None, _TO, "event_no", None),
    (10, "sliced", _FROM, _TO, None, 1),
    (11, "sliced", _FROM, _TO, "event_no", -1),
    (12, None, _FROM, _TO, "event_no", 1),
]


def write_empty_tables(output_dir: Path) -> str:
    """Write every table with no rows and return the output directory."""
    return _write_tables(output_dir, dict.fromkeys(SCHEMAS, []))


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write edge-case tables, enforcing only the real tables' constraints; return the output directory."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_stop() -> tuple:
        ids = (
            pick([None, 1, 2, 3, 77]),
            pick([None, 1, 2]),
            pick([None, -(2**63), 1, 1, 2, 3, 2**63 - 1]),
        )
        measures = pick([None, -(2**31), 0, 15, 900]), pick(
            [None, Decimal("0.001"), Decimal("-999999.999")]
        )
        return (
            *(pick(_NUMBERS), pick(_DAYS), *ids, pick(_TEXTS), pick(_TIMES), *measures),
            *(pick([None, True, False]), pick(_TEXTS), pick(_TIMES)),
        )

    def make_trip(trip_id: int) -> tuple:
        day = pick([None, date(1, 1, 1), _FROM, _TO, _TO + timedelta(1)])
        return (
            *(
                trip_id,
                day,
                pick([None, 1]),
                pick([None, 2]),
                pick([None, 0, 1]),
                pick(_TEXTS),
            ),
            *(
                pick(_TIMES),
                pick(_FLOATS),
                pick(_FLOATS),
                pick([None, Decimal("-1.50")]),
                pick([None, True]),
            ),
        )

    def make_message() -> tuple:
        readings = pick(
            [None, [], [None], [None, 0.0], [0.0, None], [-0.0, None], [math.nan]]
        )
        unit = pick([None, (None, None, None), ("m", None, 1), (None, "m", 1)])
        return (
            pick([None, 1]),
            _TIMES[1],
            pick([None, ""]),
            readings,
            unit,
            pick([None, b"", b"\0"]),
        )

    def simulate_drift(
        rows: list[tuple], make_row, column_indices: list[int]
    ) -> list[tuple]:
        """Copy each row 0-3 times, then replace one value with a generated one in a third of the copies."""
        copies = [list(row) for row in rows for _ in range(pick([0, 1, 1, 1, 2, 3]))]
        for copy in rng.sample(copies, len(copies) // 3):
            index = pick(column_indices)
            copy[index] = make_row()[index]
        return [tuple(copy) for copy in copies]

    def make_load_time(modified_at: datetime | None) -> datetime:
        return (modified_at or _TIMES[5]) + pick(_LAGS)

    events = [make_stop() for _ in range(400)]
    synced_row = (5000, parse_timestamp("2018-12-24"), *events[0][2:])
    hot_key_row = (1000, parse_timestamp("2018-10-03"), *events[1][2:])
    stops = [
        *simulate_drift(events, make_stop, list(range(12))),
        synced_row,
        synced_row,
        *[hot_key_row] * 230,
    ]
    lake_stops = [
        *simulate_drift(events, make_stop, list(range(12))),
        synced_row,
        synced_row,
        *[hot_key_row] * 3,
    ]
    trips = [
        make_trip(trip_id)
        for trip_id in (-(2**63), -7, 1, 2, *range(100, 220), 2**63 - 1)
    ]
    loaded_trips = simulate_drift(
        [*trips[2:], make_trip(3), make_trip(-3)],
        lambda: make_trip(0),
        [4, 5, 5, 5, 7, 7, 7, 8],
    )
    hours = rng.sample(range(10_000), len(loaded_trips))
    lake_trips = [
        (*row, _TIMES[5] + timedelta(hours=hour))
        for row, hour in zip(loaded_trips, hours)
    ]
    messages = [make_message() for _ in range(150)]
    return _write_tables(
        output_dir,
        {
            "veh_stop": stops,
            "veh_stop_raw": [(*row, make_load_time(row[-1])) for row in lake_stops],
            "veh_stop_stg": simulate_drift(events[:150], make_stop, list(range(12))),
            "veh_stop_dump": [
                (name, line_no, line)
                for name, first_line_no in (("a.txt", 1), ("", 2))
                for line_no, line in enumerate(_LINES, start=first_line_no)
            ],
            "veh_trip": trips,
            "veh_trip_raw": [*lake_trips, *lake_trips[::7]],
            "veh_diag": messages,
            "veh_diag_raw": [(*make_message(), _TIMES[5]) for _ in range(150)],
            "transit_line": [
                (1, "One", "bus", "North"),
                (2, None, None, None),
                (2**63 - 1, "", "", "north"),
            ],
            "stop_point": [(code, code, None) for code in _TEXTS[1:9]],
            "sync_request": _REQUESTS,
            "veh_stop_next": [
                *stops[100:-7],
                *simulate_drift(events[:120], make_stop, list(range(12))),
            ],
        },
    )


def _write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)

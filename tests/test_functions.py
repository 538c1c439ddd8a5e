"""Test column resolution, type coercion, row digests, timestamps and integer arithmetic."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from lakelevel.functions.equality import digest
from lakelevel.functions.names import resolve_column_name, resolve_keys
from lakelevel.functions.numbers import ceil_div, floor_div
from lakelevel.functions.times import from_micros, to_datetime, to_day, to_micros
from lakelevel.functions.types import (
    common_type,
    can_safely_cast,
    is_preserved_by_grouping,
)
from tests.support import parse_timestamp, collect_rows


@pytest.fixture(scope="module")
def typed(spark):
    return DataType.fromDDL


def test_column_resolution_ignores_case_whitespace_and_duplicates(frame):
    df = frame([], "Event_No long, `a.b c` string")
    assert resolve_column_name(df, "EVENT_NO") == "Event_No"
    assert resolve_keys(df, " event_no , A.B C,Event_No") == ["Event_No", "a.b c"]


@pytest.mark.parametrize("keys", [None, "", [], "k,", "nope"])
def test_rejects_missing_or_unknown_keys(frame, keys):
    with pytest.raises(ValueError):
        resolve_keys(frame([], "k int"), keys)


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ("smallint", "int", "int"),
        ("bigint", "decimal(38,10)", "decimal(38,10)"),
        ("decimal(10,2)", "decimal(9,3)", "decimal(11,3)"),
        ("float", "double", "double"),
        ("int", "float", "double"),
        ("smallint", "float", "float"),
        ("date", "timestamp_ntz", "timestamp_ntz"),
        ("timestamp_ntz", "timestamp", "timestamp_ntz"),
        ("varchar(5)", "string", "string"),
        ("array<struct<a:int>>", "array<struct<b:bigint>>", "array<struct<a:bigint>>"),
        ("map<string,float>", "map<string,double>", "map<string,double>"),
        ("bigint", "double", None),
        ("decimal(10,2)", "double", None),
        ("decimal(38,0)", "decimal(38,10)", None),
        ("string", "int", None),
        ("struct<a:int>", "struct<a:int,b:int>", None),
        ("variant", "variant", None),
    ],
)
def test_common_type_is_lossless(typed, first, second, expected):
    actual = common_type(typed(first), typed(second))
    assert (None if actual is None else actual.simpleString()) == expected


@pytest.mark.parametrize(
    ("value", "target", "expected"),
    [
        ("smallint", "int", True),
        ("decimal(10,2)", "decimal(12,2)", True),
        ("timestamp_ntz", "timestamp", True),
        ("variant", "variant", True),
        ("bigint", "int", False),
        ("double", "float", False),
        ("timestamp_ntz", "date", False),
        ("string", "int", False),
    ],
)
def test_safe_cast_requires_same_or_wider_type(typed, value, target, expected):
    assert can_safely_cast(typed(value), typed(target)) is expected


def test_floats_and_maps_at_any_depth_are_not_preserved_by_grouping(typed):
    assert is_preserved_by_grouping(typed("struct<a:array<string>,b:decimal(9,3)>"))
    assert not is_preserved_by_grouping(typed("array<struct<a:float>>"))
    assert not is_preserved_by_grouping(typed("map<int,int>"))


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        ("a int, b int", [(1, None), (None, 1), (None, None), (1, 2), (2, 1)]),
        ("a string, b string", [("", None), (None, ""), ("ab", "c"), ("a", "bc")]),
        ("a array<int>", [(None,), ([],), ([None],), ([None, 1],), ([1, None],)]),
        ("a array<array<int>>", [([[1], [2]],), ([[1, 2]],), ([[], [1, 2]],)]),
        (
            "a struct<x:int,y:int>",
            [(None,), ((None, None),), ((1, None),), ((None, 1),)],
        ),
        ("a map<string,int>", [(None,), ([],), ([("k", None)],), ([("k", 1)],)]),
    ],
)
def test_digest_distinguishes_null_positions_and_value_boundaries(frame, schema, rows):
    df = frame(rows, schema)
    assert len(set(collect_rows(df.select(digest(df))))) == len(rows)


def test_digests_match_for_equal_values(frame):
    rows = [
        (0.0, math.nan, [("a", 1), ("b", 2)]),
        (-0.0, -math.nan, [("b", 2), ("a", 1)]),
    ]
    df = frame(rows, "zero double, nan double, entries map<string,int>")
    assert len(set(collect_rows(df.select(digest(df))))) == 1


def test_integer_division_is_exact_for_boundary_values(frame):
    values = [-(2**63), -11, -10, -1, 0, 1, 10, 11, 2**53 + 1, 2**63 - 1]
    df = frame([(value,) for value in values], "v long")
    result_df = df.select("v", floor_div(col("v"), 10), ceil_div(col("v"), 10))
    assert collect_rows(result_df) == [
        (value, value // 10, -(-value // 10)) for value in values
    ]


def test_microsecond_conversion_ignores_time_zone_and_round_trips(frame):
    dst_gap = parse_timestamp("2018-03-11 02:30")
    dst_overlap = parse_timestamp("2018-11-04 01:30")
    timestamps = [
        datetime.min,
        parse_timestamp("1969-12-31 23:59:59.999999"),
        dst_gap,
        dst_overlap,
        datetime.max,
    ]
    micros = to_micros(col("t"))
    result_df = frame([(ts,) for ts in timestamps], "t timestamp_ntz").select(
        micros, from_micros(micros)
    )
    assert collect_rows(result_df) == [
        ((t - parse_timestamp("1970-01-01")) // datetime.resolution, t)
        for t in timestamps
    ]


def test_bounds_parse_as_naive_datetimes():
    assert (
        to_datetime(date(2019, 1, 13))
        == to_datetime("2019-01-13")
        == parse_timestamp("2019-01-13 00:00")
    )
    for invalid_bound in (None, "13/01/2019", datetime(2019, 1, 13, tzinfo=UTC)):
        with pytest.raises(ValueError):
            to_datetime(invalid_bound)
    with pytest.raises(ValueError, match="whole day"):
        to_day("2019-01-13 06:00")

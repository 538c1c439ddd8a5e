"""Tests for time windows, day slices, key ranges and sampling."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakelevel.operators.ranges import assign_case_insensitive_ranges, assign_key_ranges
from lakelevel.operators.sampling import preview, sample_adaptive, sample_by_key
from lakelevel.operators.windows import DaySlices, assign_day_slices, filter_window
from lakelevel.streaming.running import override_session_conf
from tests.support import (
    parse_timestamp,
    to_multiset,
    few_examples,
    get_final_plan,
    collect_rows,
)

BOUNDARY_TIMESTAMPS = [
    "2018-09-30 23:59:59.999999",
    "2018-10-01",
    "2018-10-06",
    "2018-10-06 00:00:00.000001",
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
@pytest.mark.parametrize("column_type", ["timestamp_ntz", "timestamp", "string"])
def test_window_bounds_are_inclusive_in_any_timezone(spark, frame, zone, column_type):
    with override_session_conf(spark, {"spark.sql.session.timeZone": zone}):
        df = frame([*enumerate(BOUNDARY_TIMESTAMPS), (9, None)], "n int, T string")
        filtered_df = filter_window(
            df.withColumn("T", col("T").cast(column_type)),
            "t",
            BOUNDARY_TIMESTAMPS[1],
            BOUNDARY_TIMESTAMPS[2],
        )
        assert to_multiset(filtered_df.select("n")) == to_multiset([(1,), (2,)])


def test_dates_are_compared_as_midnight_timestamps(frame):
    dates_df = frame([(date(2018, 10, n),) for n in range(1, 5)], "d date")
    filtered_df = filter_window(dates_df, "d", "2018-10-01 06:00", "2018-10-03 06:00")
    assert to_multiset(filtered_df) == to_multiset(
        [(date(2018, 10, 2),), (date(2018, 10, 3),)]
    )


def test_window_filter_is_pushed_down_to_file_scan(spark, frame, workspace):
    table = workspace.copy_of(
        frame(
            [(parse_timestamp(BOUNDARY_TIMESTAMPS[1]), 1, 2)],
            "t timestamp_ntz, k int, v int",
        ),
        "t",
    )
    plan = get_final_plan(
        filter_window(
            spark.table(table), "t", BOUNDARY_TIMESTAMPS[1], BOUNDARY_TIMESTAMPS[2]
        ).select("k")
    )
    assert (
        "GreaterThanOrEqual(t,2018-10-01T00:00), LessThanOrEqual(t,2018-10-06T00:00)"
        in plan
    )
    assert "ReadSchema: struct<t:timestamp_ntz,k:int>" in plan


@pytest.mark.parametrize(
    ("name", "start"), [("t", "2018-10-02"), ("n", "2018-10-01"), ("x", "2018-10-01")]
)
def test_rejects_reversed_bounds_and_invalid_columns(frame, name, start):
    with pytest.raises(ValueError):
        filter_window(frame([], "n int, t date"), name, start, "2018-10-01")


@given(st.integers(0, 400), st.integers(1, 500))
def test_slices_cover_window_without_gaps_or_overlaps(window_days, days_per_slice):
    start = date(2018, 10, 1)
    slices = DaySlices.between(start, start + timedelta(window_days), days_per_slice)
    windows = [slices.window_of(index) for index in range(len(slices))]
    boundaries = [slices.window.start, *[window.end for window in windows]]
    assert [window.start for window in windows] == boundaries[:-1]
    assert boundaries[-1] == slices.window.end
    assert all(
        window.end - window.start == timedelta(days_per_slice)
        for window in windows[:-1]
    )
    assert all(window.start < window.end for window in windows)


def test_last_slice_is_truncated_and_end_is_exclusive(frame):
    timestamps = [
        parse_timestamp("2018-10-01") + timedelta(hours=hours)
        for hours in (-1, 0, 47, 48, 96, 119, 120)
    ]
    df = frame([(ts,) for ts in [*timestamps, None]], "t timestamp_ntz")
    result_df = assign_day_slices(df, "t", "2018-10-01", "2018-10-06", 2)
    assert to_multiset(result_df) == to_multiset(zip(timestamps[1:-1], [0, 0, 1, 2, 2]))
    assert assign_day_slices(df, "t", "2018-10-01", "2018-10-01", 2).isEmpty()


@pytest.mark.parametrize(
    ("end", "days"), [("2018-10-06", 0), ("2018-10-06", None), ("2018-09-30", 1)]
)
def test_rejects_invalid_slice_arguments(end, days):
    with pytest.raises(ValueError):
        DaySlices.between("2018-10-01", end, days)


@few_examples
@given(st.lists(st.integers(-5, 5), min_size=1))
def test_range_assignment_matches_bisect_right(frame, boundaries):
    split_points = sorted(set(boundaries))
    values = range(-6, 7)
    result_df = assign_key_ranges(
        frame([(v,) for v in [*values, None]], "V int"), "v", boundaries
    )
    assert to_multiset(result_df) == to_multiset(
        [
            *[(v, bisect_right(split_points, v)) for v in values],
            (None, len(split_points) + 1),
        ]
    )


def test_empty_boundaries_produce_single_range(frame):
    assert to_multiset(
        assign_key_ranges(frame([(1,), (None,)], "v int"), "v", [])
    ) == to_multiset([(1, 0), (None, 0)])


def test_nan_boundary_sorts_last(frame):
    result_df = assign_key_ranges(
        frame([(-0.0,), (math.inf,), (math.nan,)], "v double"), "v", [math.nan, 0.0]
    )
    assert to_multiset(result_df) == to_multiset(
        [(-0.0, 1), (math.inf, 1), (math.nan, 2)]
    )


def test_strings_are_ordered_by_code_point(frame):
    strings = ["", "O'Brien", "a", "Ｄ", "🚋"]
    result_df = assign_key_ranges(
        frame([(s,) for s in strings], "v string"), "v", strings[:0:-1]
    )
    assert to_multiset(result_df) == to_multiset(zip(strings, range(5)))


def test_case_insensitive_ranges_use_first_greater_boundary(frame):
    df = frame([(s,) for s in ("a", "A", "c", "N", "z", "É", None)], "v string")
    range_by_value = dict(
        collect_rows(assign_case_insensitive_ranges(df, "v", ["B", "Z", "m"]))
    )
    assert range_by_value == {"a": 0, "A": 0, "c": 1, "N": 1, "z": 3, "É": 3, None: 4}


@pytest.mark.parametrize(
    ("name", "boundaries"), [("flag", []), ("nope", []), ("n", ["1"])]
)
def test_rejects_invalid_split_columns_and_boundaries(frame, name, boundaries):
    with pytest.raises(ValueError):
        assign_key_ranges(frame([], "n int, flag boolean"), name, boundaries)


def test_adaptive_sample_keeps_all_rows_below_threshold(frame):
    rows = [(1, "x"), (1, "y"), (None, "z")]
    sample_df = sample_adaptive(frame(rows, "k int, v string"), "K", threshold=4)
    assert to_multiset(sample_df) == to_multiset([(1,), (1,), (None,)])


def test_large_table_is_sampled_uniformly_without_replacement(spark):
    n = 1_000_000
    sampled_ids = [
        value for (value,) in collect_rows(sample_adaptive(spark.range(n), "id"))
    ]
    assert len(sampled_ids) == len(set(sampled_ids))
    assert abs(len(sampled_ids) - 0.05 * n) < 5 * math.sqrt(0.0475 * n)
    decile_counts = Counter(value * 10 // n for value in sampled_ids)
    assert all(
        abs(decile_counts[decile] / len(sampled_ids) - 0.1) < 0.01
        for decile in range(10)
    )


def test_sample_by_key_is_independent_of_partitioning(spark):
    df = spark.range(-2000, 2000)
    sample = to_multiset(sample_by_key(df, "id"))
    assert 140 < sum(sample.values()) < 260
    assert sample == to_multiset(
        sample_adaptive(df.repartition(5), "id", threshold=1, hash_key="id")
    )


def test_preview_limits_rows_and_supports_ordering(spark):
    df = spark.range(100).repartition(4)
    assert preview(df).count() == 5
    assert collect_rows(preview(df, 2, order_by="ID")) == [(0,), (1,)]

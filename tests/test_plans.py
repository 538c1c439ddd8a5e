"""Tests for read sizing and split boundary computation."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from lakelevel.operators.ranges import assign_key_ranges
from lakelevel.plans.boundaries import (
    compute_approx_boundaries,
    collect_boundary_values,
    compute_composite_boundaries,
    compute_equi_depth_boundaries,
    plan_boundaries,
    build_split_plan,
)
from lakelevel.plans.days import pack_days_into_slices
from lakelevel.plans.sizing import Sizing
from lakelevel.transit import splits
from lakelevel.transit.tables import load
from tests.support import to_multiset, few_examples, get_final_plan, collect_rows

SMALL_SIZING = Sizing(small_table=10, rows_per_split=10_000, sample_threshold=50_000)


def is_near_rank(
    sorted_values: list, value: object, rank: float, tolerance: float
) -> bool:
    """Return whether ``value`` occurs in ``sorted_values`` within ``tolerance`` positions of ``rank``."""
    left = bisect_left(sorted_values, value)
    right = bisect_right(sorted_values, value)
    return left < right and left <= rank + tolerance and right >= rank - tolerance


@pytest.mark.parametrize(
    ("max_splits", "expected"),
    [(50, [1, 1, 1, 2, 2, 2, 3, 50]), (2, [1, 1, 1, 2, 2, 2, 2, 2]), (1, [1] * 8)],
)
def test_split_counts(frame, max_splits, expected):
    row_counts = [0, 49_999, 50_000, 50_001, 200_000, 200_001, 400_001, 2**62]
    result_df = frame([(n,) for n in row_counts], "n long").select(
        Sizing().splits(col("n"), max_splits)
    )
    assert [n for (n,) in collect_rows(result_df)] == expected


def test_boundaries_split_100_values_into_four_ranges(spark):
    df = spark.range(1, 101)
    boundaries = collect_boundary_values(df, "id", 4)
    assert boundaries == [25, 50, 75]
    range_counts_df = (
        assign_key_ranges(df, "id", boundaries).groupBy("range_id").count()
    )
    assert to_multiset(range_counts_df) == to_multiset(enumerate([24, 25, 25, 26]))


@pytest.mark.parametrize(
    ("values", "n_splits", "expected"),
    [
        ([7] * 100, 4, [7]),
        ([None] * 9, 4, []),
        ([], 4, []),
        ([1], 4, []),
        ([1, 2, 3], 1, []),
        ([2, 1], 50, [1]),
    ],
)
def test_boundaries_of_degenerate_columns(frame, values, n_splits, expected):
    assert (
        collect_boundary_values(frame([(v,) for v in values], "v int"), "v", n_splits)
        == expected
    )


@few_examples
@given(
    st.lists(st.none() | st.text("aB'é🚋 ", max_size=2), min_size=5, max_size=80),
    st.integers(2, 12),
)
def test_boundaries_match_full_sort(frame, values, n_splits):
    sorted_values = sorted(value for value in values if value is not None)
    step = max(1, len(sorted_values) // n_splits)
    ranks = [
        i * step for i in range(1, n_splits) if i * step <= len(sorted_values) - step
    ]
    expected = sorted({sorted_values[rank - 1] for rank in ranks})
    assert (
        collect_boundary_values(
            frame([(v,) for v in values], "v string"), "v", n_splits
        )
        == expected
    )


@pytest.mark.parametrize("outlier", [0, -(2**63), 2**63 - 1])
def test_integer_boundaries_are_exact_with_or_without_outliers(frame, outlier):
    values = [outlier, *[7] * 3_000, *range(-40_000, 40_000, 13)]
    sorted_values = sorted(values)
    step = len(values) // 20
    expected = sorted({sorted_values[i * step - 1] for i in range(1, 20)})
    result_df = compute_composite_boundaries(
        frame([(v,) for v in values], "v long"), "v", 20
    )
    assert to_multiset(result_df) == to_multiset(
        (n, v, bisect_left(sorted_values, v)) for n, v in enumerate(expected, start=1)
    )
    assert bool(result_df.inputFiles()) is (outlier != 0)


def test_zoned_timestamps_are_ranked_as_instants_across_dst_overlap(spark):
    timestamps_df = spark.range(7_200).select(
        timestamp_seconds(col("id") + 1_541_307_600).alias("t")
    )
    result_df = compute_equi_depth_boundaries(timestamps_df, "t", 4).select(
        unix_seconds("boundary") - 1_541_307_600
    )
    assert to_multiset(result_df) == to_multiset([(1_799,), (3_599,), (5_399,)])


@pytest.mark.parametrize("column_type", ["long", "string"])
def test_ranking_windows_are_partitioned_by_block(spark, column_type):
    df = spark.range(10_000).select(col("id").cast(column_type))
    plan = get_final_plan(compute_equi_depth_boundaries(df, "id", 4))
    window_nodes = [line for line in plan.splitlines() if "Window [" in line]
    assert window_nodes and all(
        "windowspecdefinition(__block" in line for line in window_nodes
    )


def test_large_table_is_planned_from_sample(spark):
    squares_df = spark.range(100_000).select((col("id") * col("id")).alias("v"))
    boundaries = plan_boundaries(squares_df, "v", max_splits=50, sizing=SMALL_SIZING)
    assert len(boundaries) == 9
    assert all(
        abs(value**0.5 - 10_000 * n) < 2_500
        for n, value in enumerate(boundaries, start=1)
    )


def test_split_plan_keeps_duplicate_bounds_for_hot_key(spark):
    skewed_df = spark.range(40_000).select(greatest("id", lit(25_000)).alias("v"))
    assert to_multiset(
        build_split_plan(skewed_df, "v", sizing=SMALL_SIZING)
    ) == to_multiset(
        (split_no, bound, 4, 40_000)
        for split_no, bound in enumerate([None, 25_000, 25_000, 29_999])
    )


@pytest.mark.parametrize(("filled_row", "bound"), [(-1, None), (12_345, 12_345)])
def test_split_plan_handles_all_null_or_sparse_column(spark, filled_row, bound):
    sparse_df = spark.range(60_000).select(
        when(col("id") == filled_row, col("id")).alias("v")
    )
    plan_df = build_split_plan(sparse_df, "v", max_splits=3, sizing=SMALL_SIZING)
    assert to_multiset(plan_df.select("split_no", "lower_bound")) == to_multiset(
        [(0, None), (1, bound), (2, bound)]
    )


@pytest.mark.parametrize(("data", "n_splits"), [("large", 2), ("odd", 1), ("empty", 1)])
def test_transit_plan_splits_large_lake_at_median(spark, data_dirs, data, n_splits):
    event_numbers = [
        n
        for (n,) in collect_rows(
            load(spark, data_dirs[data], "veh_stop_raw").select("event_no")
        )
    ]
    sorted_numbers = sorted(number for number in event_numbers if number is not None)
    first_split, *other_splits = sorted(
        collect_rows(splits.sampled_split_plan(spark, data_dirs[data]))
    )
    assert first_split == (0, None, n_splits, len(event_numbers))
    assert len(other_splits) == n_splits - 1
    assert all(
        is_near_rank(sorted_numbers, row[1], len(sorted_numbers) / 2, 1)
        for row in other_splits
    )


@pytest.mark.parametrize("data", ["large", "odd", "empty"])
def test_approximate_boundaries_are_within_rank_tolerance(spark, data_dirs, data):
    arrival_times = collect_rows(
        load(spark, data_dirs[data], "veh_stop").select("arr_time").dropna()
    )
    sorted_times = sorted(time for (time,) in arrival_times)
    boundaries = sorted(
        collect_rows(splits.approx_time_boundaries(spark, data_dirs[data]))
    )
    assert [boundary_no for boundary_no, _ in boundaries] == (
        list(range(1, 50)) if sorted_times else []
    )
    assert [time for _, time in boundaries] == sorted(time for _, time in boundaries)
    for boundary_no, time in boundaries:
        assert is_near_rank(
            sorted_times,
            time,
            boundary_no * len(sorted_times) / 50,
            0.002 * len(sorted_times) + 1,
        )


def test_approximate_boundaries_preserve_64_bit_precision(spark):
    large_ids_df = spark.range(2**62 + 1, 2**62 + 101, numPartitions=4)
    assert collect_rows(compute_approx_boundaries(large_ids_df, "id", 2)) == [
        (1, 2**62 + 50)
    ]


def test_day_exceeding_capacity_gets_its_own_slice(frame):
    days = [date(2018, 10, n) for n in range(1, 6)]
    rows = [(day,) for day, n in zip(days, [1, 9, 0, 1, 1]) for _ in range(n)]
    slices_df = pack_days_into_slices(
        frame(rows, "d date"), "d", "2018-10-01", "2018-10-06", 4
    )
    assert sorted(collect_rows(slices_df)) == [
        (0, days[0], days[0], 1),
        (1, days[1], days[1], 9),
        (2, days[2], days[4], 2),
    ]

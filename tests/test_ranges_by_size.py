"""Tests for splitting ranges by byte size: range balance and accuracy of the reported standard errors."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col

from lakelevel.operators.priority_sample import PrioritySample
from lakelevel.operators.ranges import assign_key_ranges
from lakelevel.plans.by_size import compute_boundaries_by_size, estimate_range_sizes
from lakelevel.transit import estimates
from lakelevel.transit.tables import load
from tests.support import to_multiset, collect_rows


def test_size_based_ranges_balance_skewed_rows_and_report_accurate_errors(spark):
    df = spark.range(100_000).selectExpr(
        "id", "if(id >= 95000, 2000 + id % 999, 50) AS size"
    )
    sample = PrioritySample.of(df, col("size"), 4_000, has_copies=False)

    def compute_exact_sizes(boundaries):
        return dict(
            collect_rows(
                assign_key_ranges(df, "id", boundaries).groupBy("range_id").sum("size")
            )
        )

    by_size = compute_exact_sizes(compute_boundaries_by_size(sample, "ID", 8))
    by_count = compute_exact_sizes(range(12_500, 100_000, 12_500))
    mean_size = sum(by_size.values()) / 8
    assert (
        len(by_size) == 8
        and max(by_size.values()) < 1.15 * mean_size
        and max(by_count.values()) > 5 * mean_size
    )

    fine_boundaries = [*range(2_500, 95_000, 2_500), *range(95_000, 100_000, 100)]
    exact_sizes = compute_exact_sizes(fine_boundaries)
    z_scores = [
        (size - exact_sizes[range_id]) / std_error
        for range_id, size, std_error in collect_rows(
            estimate_range_sizes(sample, "id", fine_boundaries)
        )
    ]
    assert (
        len(z_scores) == len(exact_sizes)
        and 0.75 < math.hypot(*z_scores) / math.sqrt(len(z_scores)) < 1.3
    )


def test_fully_sampled_table_has_exact_boundaries_and_sizes(frame):
    df = frame(
        [(None, 900), ("a", 10), ("b", 30), ("b", 30), ("c", None), ("d", 30)],
        "value string, size int",
    )
    sample = PrioritySample.of(df, col("size"), 10)
    assert [compute_boundaries_by_size(sample, "value", n) for n in (1, 2, 20)] == [
        [],
        ["b"],
        ["b", "d"],
    ]
    expected_sizes = [(0, 10.0, 0.0), (1, 60.0, 0.0), (2, 30.0, 0.0), (3, 900.0, 0.0)]
    assert to_multiset(
        estimate_range_sizes(sample, "value", ["b", "d"])
    ) == to_multiset(expected_sizes)


@pytest.mark.parametrize("data", ["large", "odd", "empty"])
def test_range_plan_covers_all_diagnostic_messages(spark, data_dirs, data):
    plan = estimates.plan_ranges_by_size(spark, data_dirs[data]).collect()
    assert (
        sum(row.n_rows for row in plan)
        == load(spark, data_dirs[data], "veh_diag").count()
    )
    assert all(abs(row.est_bytes - row.n_bytes) <= 4 * row.std_error for row in plan)
    if data == "large":
        assert (
            max(row.n_bytes for row in plan)
            < 1.2 * sum(row.n_bytes for row in plan) / 8
        )

"""Tests for reports with implementation-specific output and edge cases the transit tables do not cover."""

from __future__ import annotations

import math

import pytest

from lakelevel.reports import cells, fingerprints, keys, reconcile
from lakelevel.transit import reconciliation
from tests.support import (
    parse_timestamp,
    to_multiset,
    get_final_plan,
    collect_rows,
    run_sql,
)

MONDAY = parse_timestamp("2018-10-01")
TUESDAY = parse_timestamp("2018-10-02")
DATASETS = ["given", "odd", "empty"]


@pytest.mark.parametrize("data", DATASETS)
def test_changed_cells_match_reference_sql(spark, data_dirs, data):
    result_df = reconciliation.changed_cells(spark, data_dirs[data]).drop(
        "lake_value", "source_value"
    )
    assert to_multiset(result_df) == to_multiset(
        run_sql(data_dirs[data], reconciliation.CHANGED_CELL_KINDS_SQL)[1]
    )


def test_changed_cells_include_lake_and_source_values(frame):
    source_df = frame(
        [(1, "", None, math.nan, -0.0)], "k int, a string, b int, c double, d double"
    )
    lake_rows = [(1, None, 7, 1.5, 0.0, 2), (1, "", None, math.nan, 9.0, 1)]
    lake_df = frame(
        lake_rows, "id long, w string, x long, y double, z double, loaded int"
    )
    assert to_multiset(
        cells.find_changed_cells(source_df, lake_df, "k", "loaded")
    ) == to_multiset(
        [
            (1, "a", "filled", None, ""),
            (1, "b", "cleared", "7", None),
            (1, "c", "altered", "1.5", "NaN"),
        ]
    )


@pytest.mark.parametrize("data", DATASETS)
def test_daily_fingerprints_match_iff_rows_are_identical(spark, data_dirs, data):
    result_df = reconciliation.day_fingerprints(spark, data_dirs[data])
    expected = run_sql(data_dirs[data], reconciliation.DAYS_IN_STEP_SQL)[1]
    assert to_multiset(result_df.drop("source_print", "lake_print")) == to_multiset(
        expected
    )
    for row in result_df.collect():
        assert (row.source_print is None) == (row.source_rows == 0)
        assert (row.lake_print is None) == (row.lake_rows == 0)


def test_fingerprint_depends_on_content_but_not_row_order(frame):
    base_rows = [(1, None, "a"), (2, 3, "")]
    variants = [
        base_rows,
        base_rows + [base_rows[0]] * 2,
        base_rows + [base_rows[1]] * 2,
    ]
    variants += [
        [(None, 1, "a"), base_rows[1]],
        [base_rows[0], (3, 2, "")],
        [base_rows[0], (2, 3, None)],
    ]
    variants += [[(1, None, ""), (2, 3, "a")]]

    def compute_fingerprint(rows):
        df = frame(
            [(MONDAY, *row) for row in rows], "t timestamp_ntz, a int, b int, c string"
        )
        return fingerprints.fingerprint_days(df, "t").first().fingerprint

    assert len({compute_fingerprint(rows) for rows in variants}) == len(variants)
    assert compute_fingerprint(base_rows) == compute_fingerprint(base_rows[::-1])


@pytest.mark.parametrize(
    ("max_rows", "expected"),
    [
        (0, [(0, -1, 1, 0), (0, 15, 1, 1)]),
        (1, [(18, -1, 1, 0), (0, 15, 1, 1)]),
        (3, [(18, -1, 1, 0), (1, 1, 1, 1)]),
        (2000, [(18, -1, 1, 0), (18, 0, 2, 2)]),
    ],
)
def test_drill_down_stops_at_blocks_within_max_rows(frame, max_rows, expected):
    source_df = frame(
        [(-1, "new"), (15, "changed"), (25, "same"), (None, "ignored")],
        "n int, v string",
    )
    lake_df = frame([(15, "old"), (25, "same")], "n long, v string")
    assert to_multiset(
        fingerprints.drill_down_differences(source_df, lake_df, "n", max_rows)
    ) == to_multiset(expected)


def test_key_with_changed_date_is_stale_not_missing(frame):
    source_df, lake_df = (
        frame([(1, day)], "k int, t timestamp_ntz") for day in (MONDAY, TUESDAY)
    )
    assert to_multiset(
        reconcile.reconcile_daily(source_df, lake_df, "k", "t")
    ) == to_multiset([(MONDAY.date(), 1, 0, 0, 1, 0), (TUESDAY.date(), 0, 1, 0, 0, 0)])


def test_source_key_gaps_do_not_split_missing_ranges(frame):
    source_df = frame([(n,) for n in (-5, 1, 1, 7, 8, 9, None)], "n int")
    lake_df = frame([(n,) for n in (0, 3, 8, None)], "N long")
    assert sorted(collect_rows(keys.find_missing_ranges(source_df, lake_df, "n"))) == [
        (-5, 7, 3, 4),
        (9, 9, 1, 1),
    ]


def test_copy_count_report_uses_one_shuffle_and_no_joins(spark, data_dirs):
    plan = get_final_plan(reconciliation.copy_count_mismatch(spark, data_dirs["given"]))
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert "loaded_at" not in plan

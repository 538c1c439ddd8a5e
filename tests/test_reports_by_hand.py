"""Tests for reports against hand-computed results, with each input row covering one rule."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from lakelevel.functions import equality
from lakelevel.jobs.quarantine import with_validation_verdicts
from lakelevel.operators import compare
from lakelevel.operators.ranges import assign_key_ranges
from lakelevel.plans import days, diagnostics, refine
from lakelevel.plans.boundaries import collect_boundary_values
from lakelevel.reports import cells, keys, reconcile, timing
from lakelevel.streaming.running import override_session_conf
from tests.support import parse_timestamp, to_multiset

MAY = parse_timestamp("2019-05-10")
JUNE = parse_timestamp("2019-06-10")
DAY = timedelta(days=1)
ROW_SCHEMA = "k int, v string"

SOURCE = [
    (1, "same"),
    (1, "same"),
    (2, "new"),
    (3, "a"),
    (3, "b"),
    (4, ""),
    (4, ""),
    (None, "held"),
    (None, "other"),
]
LAKE = [
    (1, "same"),
    (2, "old"),
    (2, "new"),
    (3, "a"),
    (5, "gone"),
    (5, "gone"),
    (None, "held"),
]


@pytest.fixture
def sides(frame):
    return frame(SOURCE, ROW_SCHEMA), frame(LAKE, ROW_SCHEMA)


@pytest.fixture
def colliding_digests(monkeypatch):
    """Force all row hashes to collide, exposing results that rely on hash equality alone."""
    monkeypatch.setattr(F, "xxhash64", lambda *cols: lit(0).cast("long"))
    for module in (equality, compare):
        monkeypatch.setattr(module, "digest", lambda *args: lit(0).cast("long"))


def test_keys_are_classified_by_change_type(sides):
    assert to_multiset(reconcile.classify_changes(*sides, "k")) == to_multiset(
        [
            (1, "unchanged", 2, 1),
            (2, "unchanged", 1, 2),
            (3, "changed", 2, 1),
            (4, "new", 2, 0),
            (5, "deleted", 0, 2),
            (None, "changed", 2, 1),
        ]
    )


def test_coverage_rolls_up_from_members_to_owners_and_total(frame, sides):
    owners_df = frame(
        [(1, "x"), (3, "x"), (4, None), (9, "unused")], "k int, owner string"
    )
    member_rows = [
        ("x", 1, 2, 0),
        ("x", 3, 2, 1),
        (None, 2, 1, 0),
        (None, 4, 2, 2),
        (None, None, 2, 1),
    ]
    expected = [("line", *row) for row in member_rows] + [
        ("owner", "x", None, 4, 1),
        ("owner", None, None, 5, 3),
        ("total", None, None, 9, 4),
    ]
    result_df = reconcile.compute_coverage_by_owner(
        *sides, owners_df, "k", "owner", "line"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, (row[3] - row[4]) / row[3]) for row in expected
    )


def test_copy_count_mismatches_include_only_rows_in_both_tables(sides):
    assert to_multiset(reconcile.find_copy_count_mismatches(*sides)) == to_multiset(
        [(1, "same", 2, 1)]
    )


def test_match_rules_differ_on_nulls_and_changed_values(sides):
    assert to_multiset(reconcile.compare_match_rules(*sides, "k")) == to_multiset(
        [("key", 4, 3, 2), ("key_null_safe", 2, 1, 0), ("full_row", 4, 3, 1)]
    )


def test_staging_audit_prioritizes_lake_match_over_source_match(frame, sides):
    staging_df = frame(
        [(1, "same"), (5, "gone"), (4, ""), (4, ""), (4, None), (None, "other")],
        ROW_SCHEMA,
    )
    assert to_multiset(reconcile.audit_staging(staging_df, *sides)) == to_multiset(
        [
            (1, "same", 1, "loaded"),
            (5, "gone", 1, "loaded"),
            (4, "", 2, "pending"),
            (4, None, 1, "obsolete"),
            (None, "other", 1, "pending"),
        ]
    )


def test_distinguishes_cosmetic_from_real_changes(frame):
    schema = "k int, v string, x double"
    source_rows = [
        (1, "A", 1.0),
        (2, "a", 1.0),
        (3, None, 1.0),
        (4, "a", 1.0),
        (5, "a", math.inf),
        (6, "a", 1.0),
        (7, "a", 1.0),
    ]
    lake_rows = [
        (1, " a ", 1.0),
        (2, "a", 1.0000001),
        (3, "", 1.0),
        (4, "a", 1.01),
        (5, "a", 1e308),
        (6, "b", 1.0),
        (6, "a", 1.0),
    ]
    result_df = cells.classify_cosmetic_differences(
        frame(source_rows, schema), frame(lake_rows, schema), "k", "v", "x"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, "cosmetic"), (2, "cosmetic"), (3, "cosmetic"), (4, "real"), (5, "real")]
    )


def test_drift_counts_values_absent_from_all_lake_rows_for_key(
    frame, colliding_digests
):
    schema = "k int, t timestamp_ntz, a string, b int"
    source_rows = [
        (1, MAY, "x", 2),
        (2, MAY, "", None),
        (2, MAY, "z", 1),
        (3, JUNE, "x", 1),
        (4, JUNE, "x", 1),
        (None, MAY, "x", 1),
    ]
    lake_rows = [
        (1, MAY, "x", 1),
        (1, MAY, "y", 2),
        (2, MAY, None, 1),
        (3, JUNE, "x ", 1),
        (None, MAY, "y", 2),
    ]
    may, june = date(2019, 5, 1), date(2019, 6, 1)
    assert to_multiset(
        cells.compute_column_drift(
            frame(source_rows, schema), frame(lake_rows, schema), "k,t", "t"
        )
    ) == to_multiset(
        [(may, "a", 2, 1), (may, "b", 2, 1), (june, "a", 1, 1), (june, "b", 1, 0)]
    )


def test_duplicate_key_conflicts_only_if_rows_differ(frame, colliding_digests):
    df = frame([*SOURCE, (4, ""), (6, None), (6, "")], ROW_SCHEMA)
    assert to_multiset(keys.audit_keys(df, ["k", "k,v"])) == to_multiset(
        [("k", 2, 5, 4, 2, 3), ("k,v", 3, 6, 2, 0, 3)]
    )
    verdicts = {
        row.k: row.verdict
        for row in with_validation_verdicts(df, df, "k", []).collect()
    }
    assert verdicts == {
        1: "ok",
        2: "ok",
        3: "conflicting_key",
        4: "ok",
        6: "conflicting_key",
        None: "null_key",
    }


def test_load_lags_are_floored_and_use_nearest_rank_percentiles(frame):
    lags = [(1, seconds) for seconds in (-0.5, 10, 20, 86_400, 86_401)] + [
        (None, 3),
        (2, None),
    ]
    rows = [
        (k, MAY, None if lag is None else MAY + timedelta(seconds=lag))
        for k, lag in lags
    ]
    result_df = timing.profile_load_lag(
        frame(rows, "k int, t timestamp_ntz, loaded timestamp_ntz"),
        "k",
        "t",
        "loaded",
        (20, 21, 50),
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 5, -1, 10, 20, 86_401, 1), (None, 1, 3, 3, 3, 3, 0)]
    )


def test_lookback_covers_whole_calendar_days(frame):
    schema = "t timestamp_ntz, changed timestamp_ntz"
    one_microsecond = timedelta(microseconds=1)
    late_row = (MAY, MAY + 3 * DAY)
    source_rows = [
        (MAY, MAY + DAY - one_microsecond),
        (MAY + DAY - one_microsecond, MAY + DAY),
        late_row,
        late_row,
        (MAY, None),
        (MAY, MAY - DAY),
    ]
    result_df = timing.compute_lookback_coverage(
        frame(source_rows, schema), frame([late_row], schema), "t", "changed", [0, 1, 3]
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 2, 3, 1), (1, 3, 2, 0), (3, 5, 0, 0)]
    )


def test_deleted_rows_include_duplicates_and_flag_reused_ids(frame):
    schema = "k int, t timestamp_ntz"
    source_rows = [(1, JUNE), (None, MAY), (3, None)]
    lake_rows = [(1, MAY), (2, MAY), (2, MAY), (None, MAY), (None, JUNE), (3, None)]
    assert to_multiset(
        keys.find_deleted_at_source(
            frame(source_rows, schema), frame(lake_rows, schema), "k,t", "k"
        )
    ) == to_multiset(
        [(1, MAY, True), (2, MAY, False), (2, MAY, False), (None, JUNE, False)]
    )


def test_false_positive_has_lake_rows_only_outside_window(frame):
    schema = "k int, t timestamp_ntz"
    source_rows = [
        (1, MAY),
        (1, JUNE),
        (2, MAY),
        (3, MAY),
        (4, JUNE + DAY),
        (None, MAY),
    ]
    lake_rows = [
        (1, MAY - DAY),
        (1, JUNE + DAY),
        (1, JUNE + DAY),
        (1, None),
        (2, MAY - DAY),
        (2, JUNE),
        (4, None),
        (None, None),
    ]
    assert to_multiset(
        keys.find_window_false_positives(
            frame(source_rows, schema), frame(lake_rows, schema), "k", "t", MAY, JUNE
        )
    ) == to_multiset([(1, 2, 1, 2, 1)])


def test_orphan_keys_have_no_parent_in_lake(frame):
    children_df = frame(
        [(1, JUNE), (2, JUNE), (2, MAY), (3, None), (None, MAY)],
        "parent int, loaded timestamp_ntz",
    )
    result_df = keys.find_orphan_keys(
        children_df,
        "parent",
        "loaded",
        frame([(1,)], "id int"),
        frame([(1,), (2,), (2,), (9,)], "no int"),
    )
    assert to_multiset(result_df) == to_multiset(
        [(2, 2, MAY, True), (3, 1, None, False)]
    )


def test_renumbered_keys_are_linked_transitively_but_not_through_nulls(frame):
    source_rows = [(9, "a"), (4, "c"), (5, None)]
    lake_rows = [(7, "a"), (7, "b"), (8, "b"), (4, "c"), (6, None), (None, "c")]
    assert to_multiset(
        keys.link_renumbered(
            frame(source_rows, ROW_SCHEMA), frame(lake_rows, ROW_SCHEMA), "k", "v"
        )
    ) == to_multiset([(7, 7, 3, False), (8, 7, 3, False), (9, 7, 3, True)])


def test_range_bisection_stops_at_target_size_or_single_value(frame):
    times = [MAY] * 3 + [MAY + 2 * DAY, MAY + 7 * DAY, MAY + 8 * DAY, None]
    assert to_multiset(
        refine.refine_ranges(frame([(t,) for t in times], "t timestamp_ntz"), "t", 3)
    ) == to_multiset(
        [
            (MAY, MAY, 3, 2),
            (MAY + 2 * DAY, MAY + 2 * DAY, 1, 2),
            (MAY + 7 * DAY, MAY + 8 * DAY, 2, 1),
        ]
    )


def test_keys_above_lake_max_are_assigned_to_highest_range(frame):
    source_df, lake_df = (
        frame([(k,) for k in values], "k int")
        for values in ([1, 4, 7, 8, 9, None], [1, 2, 3, 4, 5, 6])
    )
    assert to_multiset(
        diagnostics.count_rows_per_range(source_df, lake_df, "k", 3)
    ) == to_multiset(
        [(0, None, 2, 1, 1), (1, 2, 4, 2, 0), (2, 4, None, 3, 4), (3, None, None, 0, 1)]
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamp_boundaries_are_independent_of_session_time_zone(spark, zone):
    # Timestamps are ten seconds apart and span the repeated hour when DST ends in New York.
    timestamps_df = spark.range(1000).select(
        timestamp_seconds(1_541_306_000 + 10 * col("id")).alias("t")
    )
    with override_session_conf(spark, {"spark.sql.session.timeZone": zone}):
        range_counts = (
            diagnostics.count_rows_per_range(timestamps_df, timestamps_df, "t", 4)
            .sort("range_id")
            .collect()
        )
        assigned_counts_df = (
            assign_key_ranges(
                timestamps_df, "t", collect_boundary_values(timestamps_df, "t", 4)
            )
            .groupBy("range_id")
            .count()
        )
        assert [row.lake_rows for row in range_counts] == [249, 250, 250, 251, 0]
        assert to_multiset(assigned_counts_df) == to_multiset(
            enumerate([249, 250, 250, 251])
        )


def test_equal_width_splits_are_unbalanced_on_skewed_values(frame):
    df = frame([(k,) for k in (1, 2, 3, 4, 5, 100, None)], "k int")
    assert to_multiset(diagnostics.compare_split_strategies(df, "k", 2)) == to_multiset(
        [("equal_width", 0, 1, 5, 5, 10 / 6), ("equal_width", 1, 100, 100, 1, 2 / 6)]
        + [("equal_count", 0, 1, 2, 2, 4 / 6), ("equal_count", 1, 3, 100, 4, 8 / 6)]
    )


def test_split_count_is_limited_by_nulls_or_most_frequent_value(frame):
    df = frame(
        [(1, None), (1, None), (2, None), (3, None), (4, ""), (5, "a"), (None, "a")],
        ROW_SCHEMA,
    )
    assert to_multiset(diagnostics.profile_split_columns(df, "k,v")) == to_multiset(
        [("k", 1, 5, 2, 3), ("v", 4, 2, 2, 1)]
    )


def test_backlog_includes_empty_slices(frame):
    schema = "k int, t timestamp_ntz"
    source_rows = [
        (1, MAY),
        (2, MAY + DAY),
        (2, MAY + DAY),
        (None, MAY + 4 * DAY),
        (3, MAY + 5 * DAY),
        (4, None),
    ]
    lake_rows = [(1, MAY + 5 * DAY), (None, MAY), (2, MAY - DAY)]
    result_df = days.compute_day_slice_backlog(
        frame(source_rows, schema),
        frame(lake_rows, schema),
        "k",
        "t",
        MAY,
        MAY + 5 * DAY,
        [2],
    )
    assert to_multiset(
        result_df.select("slice_id", "source_rows", "missing_rows")
    ) == to_multiset([(0, 3, 2), (1, 0, 0), (2, 1, 0)])

"""Test ranks, running aggregates, version histories and connected components against reference results."""

from __future__ import annotations

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakelevel.operators import components, skew
from lakelevel.operators.components import connected_components
from lakelevel.operators.ordering import OrderedGroups, RunningTotal
from lakelevel.operators.versions import get_latest_versions, build_version_history
from lakelevel.reports.timing import profile_load_lag
from lakelevel.transit.maintenance import TRIP_HISTORY_SQL
from lakelevel.transit.reconciliation import LOAD_LAG_PROFILE_SQL
from lakelevel.transit.tables import load
from tests.support import to_multiset, collect_rows, run_sql


@pytest.fixture
def every_key_is_hot(monkeypatch):
    """Lower the hot-key thresholds so small tables exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(skew, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(components, "HOT_KEY_ROWS", 0)


def test_running_totals_accumulate_across_blocks(frame):
    weights = [0, 0, *random.Random(1).choices([0, 1, 5], k=200)]
    prefix_sums = [0, *accumulate(weights)]
    running_total = RunningTotal.of(
        frame(list(enumerate(weights)), "v int, w long"), ["v"], "w"
    )
    assert running_total.total == sum(weights)
    assert to_multiset(running_total.rows("before")) == to_multiset(
        (v, w, prefix_sums[v]) for v, w in enumerate(weights)
    )

    expanded_values = [v for v, w in enumerate(weights) for _ in range(w)]
    result_df = running_total.at_ranks(range(1, running_total.total + 1))
    assert to_multiset(result_df) == to_multiset(
        (rank, v, prefix_sums[v]) for rank, v in enumerate(expanded_values, start=1)
    )


@pytest.mark.parametrize("in_blocks", [False, True])
def test_aggregates_over_preceding_and_following_rows(request, frame, in_blocks):
    if in_blocks:
        request.getfixturevalue("every_key_is_hot")
    rng = random.Random(2)
    rows = [
        (rng.choice([None, None, 1, 1, 1, 2, i]), i, rng.choice([None, -1, 3, 8]))
        for i in range(300)
    ]
    df = frame(rows, "g int, t int, v int")
    ordered = OrderedGroups.of(df, ["g"], ["t"], sample_from=df)
    assert ordered.in_blocks is in_blocks
    actual = ordered.with_preceding(total=(F.sum, col("v"))).with_following(
        least=(F.min, col("v"))
    )

    def compute_expected_row(group, time, value):
        preceding = [v for g, t, v in rows if g == group and t < time and v is not None]
        following = [v for g, t, v in rows if g == group and t > time and v is not None]
        return (
            group,
            time,
            value,
            sum(preceding) if preceding else None,
            min(following, default=None),
        )

    assert to_multiset(actual.rows) == to_multiset(
        compute_expected_row(*row) for row in rows
    )


def test_blockwise_version_history_matches_reference_sql(
    spark, data_dirs, every_key_is_hot
):
    history_df = build_version_history(
        load(spark, data_dirs["odd"], "veh_trip_raw"), "trip_id", "loaded_at"
    )
    assert to_multiset(history_df) == to_multiset(
        run_sql(data_dirs["odd"], TRIP_HISTORY_SQL)[1]
    )


def test_blockwise_percentiles_match_reference_sql(spark, data_dirs, every_key_is_hot):
    lake_df = load(spark, data_dirs["odd"], "veh_stop_raw")
    profile_df = profile_load_lag(lake_df, "line_id", "modified_at", "loaded_at")
    assert to_multiset(profile_df) == to_multiset(
        run_sql(data_dirs["odd"], LOAD_LAG_PROFILE_SQL)[1]
    )


def test_versions_of_one_key_span_blocks(frame, every_key_is_hot):
    values = [1.0] * 70 + [math.nan] * 3 + [None, -0.0, 0.0] + [1.0] * 24
    loads_df = frame(
        [(9, value, time) for time, value in enumerate(values)] * 2,
        "k int, v double, t int",
    )
    assert to_multiset(build_version_history(loads_df, "k", "t")) == to_multiset(
        [
            (9, 1.0, 1, 0, 70, 70),
            (9, math.nan, 2, 70, 73, 3),
            (9, None, 3, 73, 74, 1),
            (9, -0.0, 4, 74, 76, 2),
            (9, 1.0, 5, 76, None, 24),
        ]
    )


def test_latest_version_returns_full_row_including_nulls(frame):
    loads_df = frame(
        [("old", 1, 1), (None, 1, 2), ("undated", 2, None)], "v string, k int, t int"
    )
    assert to_multiset(get_latest_versions(loads_df, "k", "t")) == to_multiset(
        [(None, 1, 2), ("undated", 2, None)]
    )


def collect_groups(components_df) -> set[frozenset]:
    rows = collect_rows(components_df)
    assert len(rows) == len(dict(rows))
    return {
        frozenset(node for node, node_component in rows if node_component == component)
        for _, component in rows
    }


def test_long_chain_forms_single_component(frame):
    edges = [(n, n + 1) for n in range(500)] + [(-5, -6), (-6, -5), (-9, -9)]
    actual = collect_groups(connected_components(frame(edges, "x long, y long")))
    assert actual == {frozenset(range(501)), frozenset([-5, -6])}


def test_connected_components_with_high_degree_node(frame, every_key_is_hot):
    edges = [(0, n) for n in range(1, 60)] + [(59, 70), (80, 81)]
    actual = collect_groups(connected_components(frame(edges, "x long, y long")))
    assert actual == {frozenset([*range(60), 70]), frozenset([80, 81])}

"""Test tolerance-based key matching against a brute-force greedy reference implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from lakelevel.jobs.tolerant import sync_within_tolerance
from lakelevel.operators import band_join, pairing
from lakelevel.operators.band_join import BandJoin
from lakelevel.operators.pairing import pair_keys
from lakelevel.transit import matching
from lakelevel.transit.tables import load_stops_and_lake
from tests.support import to_multiset, get_final_plan, collect_rows

KEY_SCHEMA = "unit int, x long, y int"


def compute_reference_pairs(source_keys, lake_keys, tolerances):
    """Greedily match the closest keys one-to-one: exactly on the first field, within tolerance on the other two."""
    lake_keys_by_unit = defaultdict(set)
    candidates = []
    for key in lake_keys:
        if None not in key:
            lake_keys_by_unit[key[0]].add(key)
    for source_key in {key for key in source_keys if None not in key}:
        for lake_key in lake_keys_by_unit[source_key[0]]:
            distances = [abs(a - b) for a, b in zip(source_key[1:], lake_key[1:])]
            if all(
                distance <= tolerance
                for distance, tolerance in zip(distances, tolerances)
            ):
                candidates.append((distances, source_key, lake_key))
    matches, matched_lake_keys = {}, set()
    for _, source_key, lake_key in sorted(candidates):
        if source_key not in matches and lake_key not in matched_lake_keys:
            matches[source_key] = (
                *lake_key[1:],
                "exact" if source_key == lake_key else "near",
            )
            matched_lake_keys.add(lake_key)
    return [
        (*key, n, *matches.get(key, (None, None, "missing")))
        for key, n in Counter(source_keys).items()
    ]


def test_pairing_handles_competing_matches_ties_nulls_and_boundary_values(frame):
    rng = random.Random(1)

    def generate_keys():
        values = [None, -(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1, *range(-60, 60)]
        return [
            (rng.choice([None, 1, 2, 2]), rng.choice(values), rng.randint(-2, 2))
            for _ in range(600)
        ]

    source_keys = generate_keys()
    lake_keys = generate_keys()
    paired_df = pair_keys(
        frame(source_keys, KEY_SCHEMA),
        frame(lake_keys, "UNIT long, x long, y long"),
        "unit",
        {"x": 3, "y": 1},
    )
    assert to_multiset(paired_df) == to_multiset(
        compute_reference_pairs(source_keys, lake_keys, (3, 1))
    )


def test_long_chain_of_ties_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_materialize = pairing.materialize_counted
    monkeypatch.setattr(
        pairing,
        "materialize_counted",
        lambda df: calls.append(1) or original_materialize(df),
    )
    source_df, lake_df = (
        spark.range(5_000).selectExpr(f"60 * id + {offset} AS x") for offset in (0, 30)
    )
    paired_df = pair_keys(source_df, lake_df, [], {"x": 60})
    assert (
        to_multiset(paired_df.groupBy(col("lake_x") - col("x")).count())
        == to_multiset([(30, 5_000)])
        and len(calls) <= 10
    )


def test_pairing_dense_keys_avoids_quadratic_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_pairs = BandJoin.pairs
    monkeypatch.setattr(
        BandJoin,
        "pairs",
        lambda join: comparison_counts.append(join.n_comparisons)
        or original_pairs(join),
    )
    source_df = spark.range(20_001).selectExpr("10 * id AS x")
    lake_df = spark.range(20_001).selectExpr("if(id = 0, 900000, 10 * id + 2) AS x")
    paired_df = pair_keys(source_df, lake_df, [], {"x": 1_000_000})
    assert to_multiset(
        paired_df.groupBy(col("lake_x") - col("x")).count()
    ) == to_multiset([(2, 20_000), (900_000, 1)])
    assert sum(comparison_counts) < 10 * 20_000


def test_band_join_tiles_skewed_cell_and_uses_equi_join(spark, monkeypatch):
    monkeypatch.setattr(band_join, "TILE_ROWS", 50)
    left_df, right_df = (
        spark.range(500).selectExpr(f"if(id < 400, id, id * {step}) AS x")
        for step in (1000, 1001)
    )
    pairs_df = BandJoin(left_df, right_df, [], {"x": 450}).pairs()
    expected = [
        (a, b)
        for (a,), (b,) in product(collect_rows(left_df), collect_rows(right_df))
        if abs(a - b) <= 450
    ]
    assert to_multiset(pairs_df.select("left.x", "right.x")) == to_multiset(expected)
    partition_counts_df = (
        pairs_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < len(expected) / 3
    assert "NestedLoop" not in get_final_plan(
        pairs_df
    ) and "Cartesian" not in get_final_plan(pairs_df)


def test_sync_stages_only_unmatched_rows_and_validates_arguments_before_writing(
    spark, frame, workspace
):
    unmatched_rows = [
        (1, 11, 0, "lost the tie"),
        (1, 11, 0, "lost the tie"),
        (None, 1, 0, "null"),
    ]
    source_df = frame(
        [(1, 9, 0, "near"), (1, 20, 1, "exact"), *unmatched_rows],
        f"{KEY_SCHEMA}, v string",
    )
    lake_df = frame([(1, 10, 0), (1, 20, 1), (None, 1, 0)], KEY_SCHEMA)
    staging_table = workspace.empty(source_df.schema, "staging")
    pairs_table = workspace.table("pairs")
    invalid_args = [
        ("unit", {"x": -1}),
        ("unit", {"z": 1}),
        ("v", {"x": 1}),
        ("x", {"x": 1}),
        ("unit", {"x": timedelta(1)}),
    ]
    for exact_keys, tolerances in invalid_args:
        with pytest.raises(ValueError):
            sync_within_tolerance(
                spark,
                source_df,
                lake_df,
                staging_table,
                pairs_table,
                exact_keys,
                tolerances,
            )
    assert not spark.catalog.tableExists(pairs_table)
    assert (
        sync_within_tolerance(
            spark,
            source_df,
            lake_df,
            staging_table,
            pairs_table,
            "unit",
            {"x": 1, "y": 0},
        )
        == 3
    )
    assert to_multiset(spark.table(staging_table)) == to_multiset(unmatched_rows)


@pytest.mark.parametrize("data", ["given", "odd", "empty"])
def test_transit_arrival_pairs_match_reference(spark, data_dirs, data):
    key_columns = ["vehicle_id", *matching.DRIFT]
    source_keys, lake_keys = (
        collect_rows(df.select(key_columns))
        for df in load_stops_and_lake(spark, data_dirs[data])
    )
    paired_df = matching.pair_keys_within_tolerance(spark, data_dirs[data])
    result_df = paired_df.select(
        *key_columns, "source_rows", "lake_arr_time", "lake_opd_date", "status"
    )
    assert to_multiset(result_df) == to_multiset(
        compute_reference_pairs(source_keys, lake_keys, matching.DRIFT.values())
    )

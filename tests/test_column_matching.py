"""Test value-based column matching against a brute-force search of all assignments."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction
from itertools import permutations

import pytest

from lakelevel import anti_join_full_row
from lakelevel.functions.assignment import find_stable_assignments
from lakelevel.operators.column_matching import (
    MARGIN,
    AmbiguousColumnsError,
    align_by_values,
    compute_column_overlaps,
    match_columns,
)
from lakelevel.transit.tables import load_trips_and_lake
from tests.support import to_multiset


def find_reference_unambiguous_pairs(weights):
    choices = [*range(len(weights[0])), *[None] * len(weights)]
    scores = {
        assignment: sum(
            row[column]
            for row, column in zip(weights, assignment)
            if column is not None
        )
        for assignment in set(permutations(choices, len(weights)))
    }
    best_score = max(scores.values())
    candidates = map(
        set,
        zip(
            *(
                assignment
                for assignment, score in scores.items()
                if score >= best_score - MARGIN
            )
        ),
    )
    return {
        row: columns.pop()
        for row, columns in enumerate(candidates)
        if len(columns) == 1 and None not in columns
    }


def test_stable_pairs_are_shared_by_all_near_optimal_assignments():
    rng = random.Random(0)
    for _ in range(400):
        n_rows, n_columns, max_numerator = (
            rng.randint(1, 4),
            rng.randint(0, 4),
            rng.choice([3, 8, 40]),
        )
        weights = [
            [Fraction(rng.randint(0, max_numerator), 40) for _ in range(n_columns)]
            for _ in range(n_rows)
        ]
        assert find_stable_assignments(
            weights, MARGIN
        ) == find_reference_unambiguous_pairs(weights)


def test_overlap_requires_exact_values_and_compatible_types(frame):
    source = frame(
        [
            (1, 0.0, Decimal("1.50"), "a", {"k": 1}),
            (2, math.nan, Decimal(-7), "b", None),
            (2, 0.1, None, None, {}),
        ],
        "i smallint, f float, d decimal(38,30), `s.t` string, m map<string,int>",
    )
    lake = frame(
        [
            (2, -0.0, Decimal("1.5"), "a ", {}),
            (None, math.nan, Decimal(10**30), "b", {}),
            (3, 0.1, Decimal(7), "", {}),
        ],
        "i long, f double, d decimal(38,1), s string, m map<string,int>",
    )
    diagonal = [
        Fraction(1, 3),
        Fraction(2, 4),
        Fraction(1, 4),
        Fraction(1, 4),
        Fraction(1, 2),
    ]
    assert compute_column_overlaps(source, lake) == [
        [overlap * (i == j) for j in range(5)] for i, overlap in enumerate(diagonal)
    ]
    assert match_columns(source.select("i"), lake.select("f")) == [("i", None, None)]
    assert {match.lake_column for match in match_columns(source, lake.limit(0))} == {
        None
    }


def test_matching_maximizes_total_overlap(spark):
    source = spark.range(100).selectExpr("id AS a", "id % 60 AS b")
    lake = spark.range(100).selectExpr("id % 90 AS x", "30 + id % 70 AS y")
    assert match_columns(source, lake) == [("a", "y", 0.7), ("b", "x", 60 / 90)]


def test_aligns_reordered_columns_and_rejects_duplicate_columns(spark, data_dirs):
    trips, lake = load_trips_and_lake(spark, data_dirs["given"])
    reordered = lake.select(sorted(lake.columns)).toDF(*"abcdefghijkl")
    aligned = align_by_values(trips, reordered)
    assert aligned.columns == trips.columns and to_multiset(aligned) == to_multiset(
        lake.drop("loaded_at")
    )
    assert to_multiset(anti_join_full_row(trips, aligned)) == to_multiset(
        anti_join_full_row(trips, lake)
    )
    with pytest.raises(AmbiguousColumnsError, match="of vehicle_id$"):
        align_by_values(trips, reordered.withColumn("twin", reordered["l"]))

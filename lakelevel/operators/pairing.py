"""One-to-one matching of keys between two tables, allowing some columns to differ within a tolerance.

Matching is greedy: candidate pairs are processed closest first and accepted if both keys are unmatched.
Exact matches rank first and never conflict, so one aggregation resolves them; only the rest need a band join.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    monotonically_increasing_id,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import IntegralType, TimestampType

from lakelevel.functions.equality import all_not_null
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    resolve_column_name,
    resolve_keys,
    select_as,
    get_column_type,
)
from lakelevel.functions.times import to_micros
from lakelevel.functions.types import TIME_TYPES
from lakelevel.operators.band_join import BandJoin
from lakelevel.operators.compare import count_copies, union_all
from lakelevel.operators.ordering import BLOCK, into_blocks
from lakelevel.scratch import materialize, materialize_counted
from lakelevel.workers import ship_library

Tolerances = Mapping[str, int | timedelta]

# Above this many comparisons per key, the closest keys are matched first, within a search radius that grows
# by this factor each round. The matching order is unchanged, so both constants affect only performance.
COMPARISONS_PER_KEY = 32
_REACH_FACTOR = 16

_ID = "__id"


def pair_keys(
    source: DataFrame, lake: DataFrame, exact_cols: Keys, tolerances: Tolerances
) -> DataFrame:
    """Match each distinct source key to at most one lake key.

    Two keys are candidates if they are equal on ``exact_cols`` and within ``tolerances`` on the other
    columns: a duration for a date or timestamp, a number for an integer. Keys containing nulls never match.
    Candidates are ordered by their differences, then by source values, then by lake values, each in
    the order of ``tolerances``.

    The result has each source key, its ``source_rows`` count, the matched key's tolerance columns as
    ``lake_...``, and a ``status`` of ``exact``, ``near`` or ``missing``.
    """
    exact_cols = resolve_keys(source, exact_cols) if exact_cols else []
    distances = check_tolerances(source, tolerances)
    if set(exact_cols) & set(distances):
        raise ValueError("a column cannot be both exact and tolerant")
    key_cols = [*exact_cols, *distances]
    key_counts = count_copies(
        source_rows=select_as(source, key_cols), __lake_rows=select_as(lake, key_cols)
    )
    keys = materialize(key_counts.withColumn(_ID, monotonically_increasing_id()))
    in_source = col("source_rows") > 0
    in_lake = (col("__lake_rows") > 0) & all_not_null(key_cols)

    match_cols = [
        _ID,
        *columns(exact_cols),
        *[_as_number(keys, name).alias(name) for name in distances],
    ]
    lake_only = keys.where(in_lake & ~in_source)
    source_only = keys.where(in_source & ~in_lake & all_not_null(key_cols))
    near_pairs = _find_candidate_pairs(
        source_only.select(match_cols),
        lake_only.select(match_cols),
        exact_cols,
        distances,
    )

    key_values = struct(*columns(distances))
    matches = near_pairs.join(
        lake_only.select(col(_ID).alias("right"), key_values.alias("__partner")),
        "right",
    )
    joined = keys.where(in_source).join(
        matches.select(col("left").alias(_ID), "__partner"), _ID, "left"
    )
    lake_values = when(in_lake, key_values).otherwise(col("__partner"))
    return joined.select(
        *columns(key_cols),
        "source_rows",
        *[lake_values[name].alias(f"lake_{name}") for name in distances],
        when(in_lake, "exact")
        .when(lake_values.isNotNull(), "near")
        .otherwise("missing")
        .alias("status"),
    )


def check_tolerances(df: DataFrame, tolerances: Tolerances) -> dict[str, int]:
    """Return each column's maximum distance (microseconds for time types), or raise ``ValueError`` if invalid."""
    if not tolerances:
        raise ValueError("at least one tolerant column is required")
    distances = {}
    for raw_name, tolerance in tolerances.items():
        name = resolve_column_name(df, raw_name)
        is_time = isinstance(get_column_type(df, name), TIME_TYPES) and isinstance(
            tolerance, timedelta
        )
        if not (
            is_time
            or (
                isinstance(get_column_type(df, name), IntegralType)
                and isinstance(tolerance, int)
            )
        ):
            raise ValueError(
                f"{name} must be a time with a duration as tolerance, or an integer with a number"
            )
        distances[name] = (
            tolerance // timedelta(microseconds=1) if is_time else tolerance
        )
        if not 0 <= distances[name] < 2**60:
            raise ValueError(
                f"the tolerance of {name} is negative or too large: {tolerance}"
            )
    return distances


def greedy_matching(edges: DataFrame) -> DataFrame:
    """Return the ``left`` and ``right`` ids of the edges accepted by greedy matching in ``rank`` order.

    Edges are range-partitioned into blocks by their left endpoint's ``place``, and each task processes its
    blocks in order, so a chain of conflicting edges takes one round per block rather than one per edge.
    Edges that depend on a better-ranked edge in another block are deferred. The best remaining edge is
    never deferred, so every round makes progress.
    """
    ship_library(edges.sparkSession)
    rank_window = (
        Window.partitionBy("right")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_local = (F.min(BLOCK).over(rank_window) == F.max(BLOCK).over(rank_window)).alias(
        "is_local"
    )
    pending_edges = into_blocks(edges, ["place", "left"]).drop("place")
    accepted = []
    while True:
        ordered = (
            pending_edges.select("*", is_local)
            .repartition(BLOCK)
            .sortWithinPartitions(BLOCK, "rank")
        )
        projected = ordered.select(BLOCK, "left", "right", "is_local")
        accepted.append(
            materialize(
                projected.mapInArrow(_match_within_blocks, "left long, right long")
            )
        )
        for side in ("left", "right"):
            pending_edges = pending_edges.join(
                accepted[-1].select(side), side, "left_anti"
            )
        pending_edges, n_pending = materialize_counted(pending_edges)
        if not n_pending:
            return union_all(accepted)


def _find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    exact_cols: Sequence[str],
    distances: dict[str, int],
) -> DataFrame:
    """Return the ids of the pairs matched within tolerance. No two input keys may be equal."""
    leading_col, tolerance = next(iter(distances.items()))
    unmatched, matches, radius = {"left": left, "right": right}, [], 0
    while True:
        (left, n_left), (right, n_right) = map(materialize_counted, unmatched.values())
        band_join = BandJoin(left, right, exact_cols, distances)
        radius = max(radius * _REACH_FACTOR, 1)
        is_last_round = (
            radius >= tolerance
            or band_join.n_comparisons <= COMPARISONS_PER_KEY * (n_left + n_right)
        )
        if not is_last_round:
            band_join = BandJoin(
                left, right, exact_cols, distances | {leading_col: radius}
            )
        if is_last_round or band_join.n_comparisons:
            matches.append(
                greedy_matching(
                    _rank_pairs(band_join.pairs(), exact_cols, list(distances))
                )
            )
            unmatched = {
                side: keys.join(
                    matches[-1].select(col(side).alias(_ID)), _ID, "left_anti"
                )
                for side, keys in zip(unmatched, (left, right))
            }
        if is_last_round:
            return union_all(matches)


def _rank_pairs(
    pairs: DataFrame, exact_cols: Sequence[str], tolerance_cols: Sequence[str]
) -> DataFrame:
    left_values, right_values = (
        [col(side)[name] for name in tolerance_cols] for side in ("left", "right")
    )
    return pairs.select(
        struct(*[col("left")[name] for name in [*exact_cols, *tolerance_cols]]).alias(
            "place"
        ),
        array(
            *[F.abs(a - b) for a, b in zip(left_values, right_values)],
            *left_values,
            *right_values,
        ).alias("rank"),
        *[col(side)[_ID].alias(side) for side in ("left", "right")],
    )


def _match_within_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_block = None
    matched = set()
    deferred = set()
    for batch in batches:
        accepted_indices = []
        for i, (block, left, right, is_local) in enumerate(
            zip(*batch.to_pydict().values())
        ):
            if block != current_block:
                current_block = block
                matched = set()
                deferred = set()
            endpoints = ("left", left), ("right", right)
            if not matched.isdisjoint(endpoints):
                continue
            if is_local and deferred.isdisjoint(endpoints):
                matched.update(endpoints)
                accepted_indices.append(i)
            else:
                deferred.update(endpoints)
        yield batch.select(["left", "right"]).take(
            pa.array(accepted_indices, pa.int64())
        )


def _as_number(df: DataFrame, name: str) -> Column:
    data_type = get_column_type(df, name)
    if isinstance(data_type, TimestampType):
        return unix_micros(column(name))
    return (
        to_micros(column(name))
        if isinstance(data_type, TIME_TYPES)
        else column(name).cast("long")
    )

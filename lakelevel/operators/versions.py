"""Deduplication, point-in-time state and version history for repeated loads into an append-only table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from lakelevel.functions.equality import to_comparable, all_not_null
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    other_columns,
    resolve_column_name,
    resolve_keys,
)
from lakelevel.functions.times import DateTimeLike, literal
from lakelevel.operators.ordering import OrderedGroups
from lakelevel.operators.windows import TimeWindow, resolve_time_column


def get_latest_versions(df: DataFrame, keys: Keys, load_column: str) -> DataFrame:
    """Return the full row with the latest load time for each key. Tied rows must be identical.

    This uses an aggregation rather than a window function, so a hot key with many loads is
    partially aggregated within each task before the shuffle.
    """
    keys = resolve_keys(df, keys)
    load_column = resolve_column_name(df, load_column)
    value_columns = other_columns(df, keys)
    latest = max_by(struct(*columns(value_columns)), struct(column(load_column)))
    return (
        df.groupBy(*columns(keys))
        .agg(latest.alias("__latest"))
        .select(*columns(keys), "__latest.*")
        .select(*columns(df.columns))
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Keys,
    change_column: str,
    tiebreak_column: str,
    tag: str | None = None,
) -> DataFrame:
    """Keep the greatest row per key, ordered by change time, then ``tiebreak_column``, then the other values.

    Nulls sort lowest. Rows with a null in their key are not merged; each distinct one is kept once,
    with its greatest ``tiebreak_column``. An optional ``tag`` column is not part of a row's identity and
    only breaks ties between identical rows. If it is given, each output row also gets ``greatest_tag``,
    the maximum tag in its group.
    """
    keys = resolve_keys(df, keys)
    change_time = resolve_column_name(df, change_column)
    tiebreaker = resolve_column_name(df, tiebreak_column)
    tag_columns, added_columns = ([tag], ["greatest_tag"]) if tag else ([], [])
    value_columns = other_columns(df, [*keys, change_time, tiebreaker, *tag_columns])
    null_key_row = when(
        ~all_not_null(keys), struct(*columns([change_time, *value_columns]))
    )
    latest = F.max(
        struct(*columns([change_time, tiebreaker, *value_columns, *tag_columns]))
    ).alias("__winner")
    return (
        df.groupBy(*columns(keys), null_key_row.alias("__unkeyed"))
        .agg(latest, *[F.max(column(tag)).alias(name) for name in added_columns])
        .select(*columns([*keys, *added_columns]), "__winner.*")
        .select(*columns([*df.columns, *added_columns]))
    )


def get_state_as_of(
    lake: DataFrame,
    keys: Keys,
    change_column: str,
    load_column: str,
    as_of: DateTimeLike,
) -> DataFrame:
    """Return the table's state at ``as_of`` by applying :func:`deduplicate_by_key` to the rows loaded by then.

    A late-arriving version never supersedes one with a later change time. An append-only lake
    records no deletions, so every key loaded by then is included.
    """
    return deduplicate_by_key(
        lake.where(is_loaded_by(lake, load_column, as_of)),
        keys,
        change_column,
        load_column,
    )


def is_loaded_by(lake: DataFrame, load_column: str, as_of: DateTimeLike) -> Column:
    """Return a predicate for rows loaded at or before ``as_of``, in a form that allows scan pruning."""
    load_time, data_type = resolve_time_column(lake, load_column)
    return load_time <= literal(
        TimeWindow.between(as_of, as_of).bounds(data_type)[1], data_type
    )


def build_version_history(df: DataFrame, keys: Keys, load_column: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive loads with the same values for a key.

    A version has the values of its first load, a 1-based ``version_no``, ``valid_from``, ``valid_to``
    (null for the current version) and ``n_loads``. Reverting to earlier values starts a new version. Rows
    with the same key and load time must be identical, and count as one load.
    """
    keys = resolve_keys(df, keys)
    load_column = resolve_column_name(df, load_column)
    load_time, one = column(load_column), lit(1)
    value_schema = df.select(*columns(other_columns(df, [*keys, load_column]))).schema
    state = to_comparable(struct(*columns(value_schema.names)), value_schema)

    distinct_loads = df.dropDuplicates([*keys, load_column])
    version_starts = (
        OrderedGroups.of(distinct_loads, keys, [load_column], sample_from=df)
        .with_preceding(__previous=(F.max, struct(load_time, state.alias("state"))))
        .with_following(__later_loads=(F.sum, one))
        .where(~col("__previous.state").eqNullSafe(state))
    )
    remaining_loads = coalesce("__later_loads", lit(0)) + 1
    versions = version_starts.with_following(
        __next_start=(F.min, load_time), __loads_from_next=(F.max, remaining_loads)
    ).with_preceding(__earlier_versions=(F.sum, one))
    return versions.rows.select(
        *columns(other_columns(df, [load_column])),
        (coalesce("__earlier_versions", lit(0)) + 1).cast("int").alias("version_no"),
        load_time.alias("valid_from"),
        col("__next_start").alias("valid_to"),
        (remaining_loads - coalesce("__loads_from_next", lit(0))).alias("n_loads"),
    )

"""Load staged or source rows into the lake by appending, upserting or mirroring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from lakelevel.functions.equality import differs
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    other_columns,
    resolve_column_name,
    resolve_keys,
    get_column_type,
)
from lakelevel.functions.times import truncate_to_month
from lakelevel.functions.types import TIME_TYPES
from lakelevel.operators.compare import (
    align_columns,
    distinct_new_rows,
    union_all,
    with_types_of,
)
from lakelevel.operators.skew import filter_possible_matches
from lakelevel.operators.versions import get_latest_versions, deduplicate_by_key
from lakelevel.operators.windows import day_of
from lakelevel.scratch import materialize_counted, scratch_scope
from lakelevel.sources.catalog import conform_to_table, check_append
from lakelevel.sources.deletion_vectors import ADDRESS
from lakelevel.sources.publish import clear_table
from lakelevel.sources.snapshots import Snapshots
from lakelevel.sources.tables import append_delta, sink_append

GRAINS = ("day", "month", "hash")
HASH_PARTS = 256

_MIRROR_COLUMNS = ["last_action", "is_deleted"]


def promote_staging(
    spark: SparkSession,
    staging: str,
    lake: str,
    stamp: Mapping[str, Column] | None = None,
) -> int:
    """Append distinct staged rows missing from the lake, truncate staging and return the appended row count.

    ``stamp`` supplies the lake's trailing columns, such as the load time. Retrying after a failure
    between the two steps appends no duplicates. No sync may write to staging concurrently.
    """
    new_df = distinct_new_rows(spark.table(staging), spark.table(lake))
    n_appended = append_delta(new_df.withColumns(dict(stamp or {})), lake)
    clear_table(spark, staging)
    return n_appended


def create_current_state(
    lake: DataFrame, table: str, keys: Keys, change_column: str, grain: str = "month"
) -> int:
    """Create a snapshot-managed table with the latest row for each key in ``lake`` and an ``origin`` column.

    ``grain`` selects the partitioning: the ``day`` or ``month`` of the first date key, or a ``hash``
    of all keys. Hash partitioning is always used when there is no date key.
    """
    if grain not in GRAINS:
        raise ValueError(f"the grain must be one of {', '.join(GRAINS)}")
    keys = resolve_keys(lake, keys)
    partition_column = f"key_{grain if _temporal_keys(lake, keys) else 'hash'}"
    df = lake.withColumns(
        {
            "origin": lit("lake"),
            partition_column: _partition_expr(lake, keys, partition_column),
        }
    )
    snapshots = Snapshots.own(lake.sparkSession, table)
    snapshots.create_table(table, df.schema, partition_column)
    commit = snapshots.begin("current state of the lake")
    n_rows = commit.append(
        table, deduplicate_by_key(df, keys, change_column, "origin"), sample_from=df
    )
    commit.publish()
    return n_rows


def read_current_state(spark: SparkSession, table: str) -> DataFrame:
    """Read a current-state table without its partition column."""
    df = Snapshots.around(spark, table).read(table)
    return df.drop(df.columns[-1])


@scratch_scope()
def upsert_staging(
    staging: DataFrame, table: str, keys: Keys, change_column: str
) -> int:
    """Upsert staged rows into a current-state table, keeping the latest per key, and return the upserted row count.

    Ties are broken in favor of staging, then by greater column values, so the result does not
    depend on row order. Rows with a null in their key are deduplicated but not merged.

    Only partitions with staged rows are scanned, and only rows matching a staged key are shuffled.
    A single commit writes only the upserted rows and deletion vectors for the rows they replace.
    """
    commit = Snapshots.around(staging.sparkSession, table).begin("merge staging")
    target_df = commit.read(table, addresses=True)
    *data_columns, partition_column = other_columns(target_df, ADDRESS)
    keys = resolve_keys(target_df, keys)
    # "staging" sorts after "lake", so staged rows take precedence on ties.
    staged_df = conform_to_table(
        staging.withColumn("origin", lit("staging")),
        table,
        target_df.select(*columns(data_columns)),
    )
    staged_df = staged_df.withColumn(
        partition_column, _partition_expr(staged_df, keys, partition_column)
    )

    candidates_df = filter_possible_matches(
        target_df, staged_df, [*keys, partition_column]
    )
    combined_df = union_all(
        [
            candidates_df.select(
                *columns([*data_columns, partition_column]),
                struct(*ADDRESS).alias("__at"),
            ),
            staged_df,
        ]
    )
    # Each key has at most one stored row, which is superseded if a staged row (no address) is selected.
    deduplicated_df = deduplicate_by_key(
        combined_df, keys, change_column, "origin", tag="__at"
    )
    upserts_df, n_upserts = materialize_counted(
        deduplicated_df.where(col("__at").isNull()).drop("__at")
    )
    if n_upserts:
        commit.withdraw(
            table, upserts_df.where("greatest_tag IS NOT NULL").select("greatest_tag.*")
        )
        commit.append(table, upserts_df.drop("greatest_tag"))
        commit.publish()
    return n_upserts


def create_mirror(
    history_df: DataFrame, table: str, keys: Keys, load_column: str
) -> int:
    """Create a table for :func:`mirror_source` from the latest load of each key."""
    latest_df = get_latest_versions(history_df, keys, load_column).drop(
        column(resolve_column_name(history_df, load_column))
    )
    mirror_df = latest_df.withColumns(
        {"last_action": lit("keep"), "is_deleted": lit(False)}
    )
    Snapshots.own(history_df.sparkSession, table).create_table(table, mirror_df.schema)
    return sink_append(mirror_df, table)


@scratch_scope()
def mirror_source(source: DataFrame, table: str, keys: Keys) -> int:
    """Sync a mirror table with a source that has one row per key, matching columns by position.

    ``keys`` uses the mirror's column names. Rows missing from the source are soft-deleted with ``is_deleted``,
    and ``last_action`` records what this merge did: insert, update, delete or keep.

    Only rows whose values or action changed are written, in one commit with the deletion vectors
    for their previous versions. Returns the number of rows written.
    """
    check_append(
        source.withColumns({"__action": lit(""), "__deleted": lit(False)}), table
    )
    commit = Snapshots.around(source.sparkSession, table).begin("mirror the source")
    mirror_df = commit.read(table, addresses=True)
    data_columns = other_columns(mirror_df, [*_MIRROR_COLUMNS, *ADDRESS])
    keys = resolve_keys(mirror_df, keys)
    mirror_data_df = mirror_df.select(*columns(data_columns))
    incoming_df = with_types_of(align_columns(source, data_columns), mirror_data_df)

    key = struct(*columns(keys)).alias("key")
    row = struct(*columns(data_columns))
    existing_df = mirror_df.select(
        key, row.alias("old"), *_MIRROR_COLUMNS, struct(*ADDRESS).alias("address")
    )
    joined_df = incoming_df.select(key, row.alias("new")).join(
        existing_df, "key", "full"
    )
    new, old = col("new"), col("old")
    action = (
        when(new.isNull(), "delete")
        .when(old.isNull() | col("is_deleted"), "insert")
        .when(differs(new, old, mirror_data_df.schema), "update")
        .otherwise("keep")
    )
    is_upsert = col("action").isin("insert", "update")
    modified_df = joined_df.withColumn("action", action).where(
        is_upsert | (col("action") != col("last_action"))
    )
    changes_df, n_changes = materialize_counted(
        modified_df.select(
            when(is_upsert, new).otherwise(old).alias("row"), "action", "address"
        ).hint("rebalance")
    )
    if n_changes:
        commit.withdraw(
            table, changes_df.where("address IS NOT NULL").select("address.*")
        )
        commit.append(
            table,
            changes_df.selectExpr(
                "row.*", "action AS last_action", "action = 'delete' AS is_deleted"
            ),
        )
        commit.publish()
    return n_changes


def _partition_expr(rows: DataFrame, keys: list[str], name: str) -> Column:
    """Build the partition expression. It depends only on the key, so a key never changes partition."""
    if name == "key_hash":
        return pmod(xxhash64(*columns(keys)), lit(HASH_PARTS))
    day = day_of(rows, _temporal_keys(rows, keys)[0])
    return day if name == "key_day" else truncate_to_month(day)


def _temporal_keys(rows: DataFrame, keys: list[str]) -> list[str]:
    return [
        name for name in keys if isinstance(get_column_type(rows, name), TIME_TYPES)
    ]

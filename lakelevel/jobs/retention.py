"""Move old, superseded row versions from an append-only lake to an archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lakelevel.functions.equality import all_not_null
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    resolve_column_name,
    resolve_keys,
)
from lakelevel.functions.times import DateTimeLike
from lakelevel.operators.compare import anti_join_full_row, anti_join_keys_null_safe
from lakelevel.operators.skew import (
    lookup_join,
    filter_possible_matches,
    split_by_keys_of,
)
from lakelevel.operators.versions import is_loaded_by
from lakelevel.plans.reads import Source, open_source, read_whole
from lakelevel.scratch import materialize, materialize_counted, scratch_scope
from lakelevel.sources import publish
from lakelevel.sources.catalog import check_append, ensure_table
from lakelevel.sources.tables import append_delta

_log = logging.getLogger(__name__)


def find_superseded_rows(
    lake: DataFrame,
    keys: Keys,
    change_column: str,
    load_column: str,
    cutoff: DateTimeLike,
) -> DataFrame:
    """Return the rows loaded by ``cutoff`` that a newer version of the same key had superseded by then.

    Null change times sort first. Ties do not supersede each other, and rows with a null in their key are ignored.
    """
    keys = resolve_keys(lake, keys)
    change_time = column(resolve_column_name(lake, change_column))
    eligible_df = lake.where(
        is_loaded_by(lake, load_column, cutoff) & all_not_null(keys)
    )
    version_range_df = eligible_df.groupBy(*columns(keys)).agg(
        F.max(change_time).alias("__newest"),
        F.min(struct(change_time)).alias("__oldest"),
    )
    multi_version_df = version_range_df.where(
        col("__oldest")
        < struct(col("__newest").alias(resolve_column_name(lake, change_column)))
    )
    joined_df = lookup_join(
        eligible_df, multi_version_df.drop("__oldest"), keys, "inner"
    )
    return joined_df.where(~change_time.eqNullSafe(col("__newest"))).drop("__newest")


@scratch_scope()
def expire_lake_history(
    spark: SparkSession,
    source: Source,
    lake: str,
    archive: str,
    keys: Keys,
    change_column: str,
    cutoff: DateTimeLike,
    load_column: str = "loaded_at",
) -> int:
    """Move the rows from :func:`find_superseded_rows` to ``archive`` and return the number removed from the lake.

    Rows still in the source are retained, because the next sync would reload them. The archive is written
    first, idempotently, and the lake is then swapped, so it stays readable and a retry neither loses nor
    duplicates rows. For a partitioned lake, only the affected partitions are rewritten.
    :func:`publish.expire_versions` deletes the replaced files that this run wrote; the total size of the
    other replaced files is logged. Snapshots retain their files until they are expired.
    """
    lake_df = spark.table(lake)
    source_df = open_source(spark, source)
    keys, data_columns = (
        resolve_keys(lake_df, keys),
        lake_df.columns[: len(source_df.columns)],
    )
    ensure_table(spark, archive, lake_df.schema)
    check_append(lake_df, archive)

    superseded_df = materialize(
        find_superseded_rows(lake_df, keys, change_column, load_column, cutoff)
    )
    current_df = read_whole(
        spark,
        source,
        source_df.columns[data_columns.index(keys[0])],
        narrow=lambda df: filter_possible_matches(
            df.toDF(*data_columns), superseded_df, keys
        ),
    )
    expired_df, n_expired = materialize_counted(
        anti_join_keys_null_safe(superseded_df, current_df, data_columns)
    )
    if not n_expired:
        return 0
    append_delta(
        anti_join_full_row(
            expired_df, filter_possible_matches(spark.table(archive), expired_df, keys)
        ),
        archive,
    )

    def remove_expired_rows(df: DataFrame) -> DataFrame:
        affected_df, unaffected_df = split_by_keys_of(df, expired_df, keys)
        return unaffected_df.unionByName(anti_join_full_row(affected_df, expired_df))

    if publish.is_partitioned(spark, lake):
        partition_key = publish.partition_column(spark, lake)
        affected_partitions = [
            row[0]
            for row in expired_df.select(column(partition_key)).distinct().collect()
        ]
        partitions_df = publish.filter_matching_partitions(
            lake_df, expired_df, partition_key
        )
        publish.replace_partitions(
            remove_expired_rows(partitions_df),
            lake,
            affected_partitions,
            sample_from=partitions_df,
        )
    else:
        publish.replace_table(remove_expired_rows(lake_df), lake)
    publish.expire_versions(spark, lake)
    _log_superseded_bytes(spark, lake)
    return n_expired


def _log_superseded_bytes(spark: SparkSession, lake: str) -> None:
    try:
        n_bytes = (
            publish.list_superseded_files(spark, lake).agg(F.sum("length")).first()[0]
        )
    except ValueError as exc:
        _log.warning("%s", exc)
    else:
        if n_bytes:
            _log.warning(
                "%d bytes that %s no longer uses are left for whoever enforces retention",
                n_bytes,
                lake,
            )

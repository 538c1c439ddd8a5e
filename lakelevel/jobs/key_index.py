"""A persistent index of a lake's business keys, so that syncs neither scan nor shuffle the lake.

The index has one row per key and is bucketed and sorted by the key's hash. Spark can then use a
bucketed join that shuffles only the source's distinct keys. The hash is needed because a null-safe join
on the keys themselves is planned on rewritten expressions, which cannot use the bucketing. The hash
only co-locates candidates; matches are decided by the key values.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from lakelevel.functions.equality import to_comparable, digest
from lakelevel.functions.names import (
    Keys,
    columns,
    other_columns,
    resolve_column_name,
    resolve_keys,
    select_as,
)
from lakelevel.functions.times import DateTimeLike, to_datetime, timestamp_ntz_literal
from lakelevel.operators.skew import lookup_join, get_shuffle_partitions
from lakelevel.operators.windows import filter_window
from lakelevel.plans.reads import Source, open_source, read_whole
from lakelevel.scratch import materialize, materialize_counted, scratch_scope
from lakelevel.sources.catalog import (
    conform_to_table,
    check_append,
    set_table_property,
    get_table_property,
)
from lakelevel.sources.publish import expire_versions, replace_table
from lakelevel.sources.tables import BucketSpec, append_delta, sink_append, sink_create

KEYS_PER_BUCKET = 10_000_000

_OWN_COLUMNS = ["run_no", "lake_rows", "key_hash"]
_LAST_RUN = "lakelevel.last_run"


class _RunState(NamedTuple):
    number: int = 0
    load_time: str | None = None
    finished: bool = True


def create_key_index(
    lake: DataFrame, index: str, keys: Keys, n_buckets: int | None = None
) -> int:
    """Index the keys of ``lake`` as run 0 and return the key count. Null is treated as a regular key value.

    Defaults to one bucket per shuffle partition, or one per ``KEYS_PER_BUCKET`` rows if that gives more.
    """
    n_buckets = n_buckets or max(
        get_shuffle_partitions(lake.sparkSession), lake.count() // KEYS_PER_BUCKET
    )
    entries = _entries(lake.select(*columns(resolve_keys(lake, keys))), run_no=0)
    return sink_create(entries, index, buckets=BucketSpec(n_buckets, ["key_hash"]))


def read_key_index(spark: SparkSession, index: str) -> DataFrame:
    """Return each key with the ``run_no`` that indexed it and its ``lake_rows`` count."""
    return spark.table(index).drop("key_hash")


def find_unindexed_keys(df: DataFrame, index: str, run_no: int = 0) -> DataFrame:
    """Return index entries for the keys in ``df`` that are not yet indexed."""
    index_df = df.sparkSession.table(index)
    keys = index_df.select(*columns(other_columns(index_df, _OWN_COLUMNS)))
    entries = _entries(
        conform_to_table(select_as(df, keys.columns), index, keys), run_no
    )
    return bucketed_join(
        entries, index_df.hint("merge"), keys.columns, "key_hash", "left_anti"
    )


def bucketed_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hash_column: str, how: str
) -> DataFrame:
    """Perform a null-safe semi or anti join on ``keys`` without shuffling a side bucketed by their hash."""
    key = to_comparable(struct(*columns(keys)), right.select(*columns(keys)).schema)
    right_keys = right.select(col(hash_column).alias("__hash"), key.alias("__key"))
    # Compare the values with a range predicate so that Spark does not use them as a join key.
    join_condition = (col(hash_column) == col("__hash")) & key.between(
        col("__key"), col("__key")
    )
    return left.join(right_keys, join_condition, how)


def anti_join_index(source: DataFrame, index: str) -> DataFrame:
    """Return the same rows as ``anti_join_keys_null_safe`` against the lake, using only its index."""
    return _filter_by_keys(source, materialize(find_unindexed_keys(source, index)))


@scratch_scope()
def sync_with_key_index(
    spark: SparkSession,
    source: Source,
    lake: str,
    index: str,
    keys: Keys,
    load_time: DateTimeLike,
    load_column: str = "loaded_at",
    derived: Mapping[str, Column] | None = None,
) -> int:
    """Append source rows with unindexed keys to the lake, index their keys, and return the appended row count.

    The index is created first if it does not exist. ``derived`` defines the lake columns that follow the
    load time. Each load time is one numbered run. A run is recorded before it appends; if it is interrupted,
    the next run first indexes any lake rows with that load time. No other writer may add keys to the lake;
    use a ``locator.KeyLocator`` for a lake that other jobs also modify.
    """
    source_template = open_source(spark, source)
    added_columns = {load_column: timestamp_ntz_literal(load_time), **(derived or {})}
    check_append(source_template.withColumns(added_columns), lake)
    keys, load_column = resolve_keys(source_template, keys), resolve_column_name(
        spark.table(lake), load_column
    )
    if not spark.catalog.tableExists(index):
        create_key_index(spark.table(lake), index, keys)
    indexed_columns = other_columns(spark.table(index), _OWN_COLUMNS)
    if {name.lower() for name in indexed_columns} != {name.lower() for name in keys}:
        raise ValueError(f"{index} is an index of {', '.join(indexed_columns)}")

    last_run = _RunState(
        *json.loads(get_table_property(spark, index, _LAST_RUN) or "[]")
    )
    if not last_run.finished:
        appended_df = filter_window(
            spark.table(lake), load_column, last_run.load_time, last_run.load_time
        )
        sink_append(
            materialize(find_unindexed_keys(appended_df, index, last_run.number)), index
        )
    load_time_iso = to_datetime(load_time).isoformat()
    run = _RunState(
        last_run.number + (load_time_iso != last_run.load_time),
        load_time_iso,
        finished=False,
    )
    set_table_property(spark, index, _LAST_RUN, json.dumps(run))

    source_df = read_whole(spark, source, keys[0])
    n_appended = 0
    new_keys, n_keys = materialize_counted(
        find_unindexed_keys(source_df, index, run.number)
    )
    if n_keys:
        n_appended = append_delta(
            _filter_by_keys(source_df, new_keys).withColumns(added_columns), lake
        )
        sink_append(new_keys, index)
    set_table_property(spark, index, _LAST_RUN, json.dumps(run._replace(finished=True)))
    return n_appended


def compact_key_index(spark: SparkSession, index: str) -> None:
    """Atomically compact the files added by each run into one file per bucket."""
    replace_table(spark.table(index), index)
    expire_versions(spark, index, keep=1)


def _entries(keys: DataFrame, run_no: int) -> DataFrame:
    key_counts = keys.groupBy(*columns(keys.columns)).agg(
        lit(run_no).alias("run_no"), count("*").alias("lake_rows")
    )
    return key_counts.withColumn("key_hash", digest(keys))


def _filter_by_keys(df: DataFrame, entries: DataFrame) -> DataFrame:
    keys = [
        resolve_column_name(df, name) for name in other_columns(entries, _OWN_COLUMNS)
    ]
    return lookup_join(df, select_as(entries, keys), keys, "left_semi", null_safe=True)

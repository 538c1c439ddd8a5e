"""An incrementally maintained key-to-file index that tracks every commit to a lake.

It finds missing keys without reading the lake and looks up rows by opening only the files that contain them,
regardless of partitioning or clustering. Any job may load, delete, compact or roll back.

Each entry holds a key, a file and a signed row count. A refresh writes entries for inserted and deleted rows as
one layer; summing the layers gives the lake's state. Layers are bucketed by key hash, so they are aggregated and
joined without a shuffle. A new layer is merged with any that are not much larger, keeping the layer count
logarithmic. A single table property lists the active layers, which makes each refresh atomic.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakelevel.functions.equality import digest
from lakelevel.functions.names import Keys, columns, resolve_keys, select_as
from lakelevel.jobs.key_index import KEYS_PER_BUCKET, bucketed_join
from lakelevel.jobs.levelling import ChangeCounts
from lakelevel.jobs.reclustering import select_runs_to_merge
from lakelevel.operators.skew import distinct_rows, lookup_join, get_shuffle_partitions
from lakelevel.plans.reads import Source, open_source, read_whole
from lakelevel.scratch import (
    materialize,
    materialize_counted,
    scratch_scope,
    unique_name,
)
from lakelevel.sources.catalog import (
    conform_to_table,
    check_append,
    sql_in_predicate,
    set_table_property,
    sql_string_literal,
    get_table_property,
)
from lakelevel.sources.deletion_vectors import ADDRESS, FILE, PART
from lakelevel.sources.snapshots import Commit, Snapshots
from lakelevel.sources.tables import sink_append

_HASH = "__key_hash"
_ROWS = "__rows"
_LAYER = "lakelevel_layer"
_STATE = "lakelevel.locator"

_log = logging.getLogger(__name__)


class _IndexState(NamedTuple):
    """The indexed table and keys, the last indexed snapshot, and the active layers with their entry counts."""

    lake: str
    keys: list[str]
    snapshot_no: int
    layers: dict[str, int]


class KeyLocator:
    """An index on the ``keys`` of ``lake``, stored in ``index_table``, which is created if missing.

    Keys need not be unique, and null is a valid key value. Every lookup refreshes the index first, so results
    are never stale. A lake without snapshots is adopted by :meth:`Snapshots.around`. Defaults to one bucket
    per shuffle partition or per ``KEYS_PER_BUCKET`` rows, whichever gives more.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: str,
        index_table: str,
        keys: Keys,
        n_buckets: int | None = None,
    ):
        self.keys = resolve_keys(spark.table(lake), keys)
        self._spark = spark
        self._snapshots = Snapshots.around(spark, lake)
        self.lake = self._snapshots.storage(lake).table
        self.index = index_table
        self._key_shape = spark.table(lake).select(*columns(self.keys))
        self._own_layers: set[str] = set()
        if not spark.catalog.tableExists(index_table):
            self._create(
                n_buckets
                or max(
                    get_shuffle_partitions(spark),
                    self._key_shape.count() // KEYS_PER_BUCKET,
                )
            )
        state = self._state()
        if (state.lake, state.keys) != (self.lake, self.keys):
            raise ValueError(
                f"{index_table} locates {', '.join(state.keys)} of {state.lake}"
            )

    def refresh(self) -> int:
        """Update the index to the lake's current snapshot and return the number of entries written.

        Only the key columns of changed files are read. The whole lake is scanned on the first refresh or if
        the last indexed snapshot has expired.
        """
        return self._follow(self._snapshots.current)[1]

    def counts(self, name: str = "lake_rows") -> DataFrame:
        """Return the row count for each key in the lake."""
        state, _ = self._follow(self._snapshots.current)
        return (
            self._add_up(self._entries(state.layers))
            .drop(_HASH)
            .withColumnRenamed(_ROWS, name)
        )

    def missing_rows(self, source: DataFrame) -> DataFrame:
        """Return the result of ``anti_join_keys_null_safe`` against the lake, using only the index."""
        return self._missing(source, self._snapshots.current)

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return lake rows that match a key in ``keys_df``. Later commits do not affect the result."""
        return self._located(keys_df, self._snapshots.begin("")).drop(*ADDRESS)

    @scratch_scope()
    def sync(self, source: Source, stamp: Mapping[str, Column] | None = None) -> int:
        """Append source rows whose keys are missing from the lake and return the row count.

        ``stamp`` supplies the lake's trailing columns. The append is one commit, which is rejected if another job
        changed the lake's rows concurrently, so neither retries nor concurrent syncs can load a key twice.
        """
        stamp = dict(stamp or {})
        check_append(open_source(self._spark, source).withColumns(stamp), self.lake)
        source_df = read_whole(self._spark, source, self.keys[0])
        commit = self._snapshots.begin(f"sync missing keys into {self.lake}")
        n_rows = commit.append(
            self.lake,
            self._missing(source_df, commit.base).hint("rebalance").withColumns(stamp),
        )
        if n_rows:
            commit.publish()
        return n_rows

    @scratch_scope()
    def replace(
        self, keys_df: DataFrame, rows: DataFrame | None = None
    ) -> ChangeCounts:
        """Delete all rows matching a key in ``keys_df`` and append ``rows`` by column position, in one commit.

        Only files containing those keys are read, and none are rewritten.
        """
        if rows is not None:
            check_append(rows, self.lake)
        commit = self._snapshots.begin(f"replace keys of {self.lake}")
        deletes_df, n_deleted = materialize_counted(
            self._located(keys_df, commit).select(*ADDRESS)
        )
        if n_deleted:
            commit.withdraw(self.lake, deletes_df)
        n_inserted = (
            0 if rows is None else commit.append(self.lake, rows.hint("rebalance"))
        )
        if n_deleted or n_inserted:
            commit.publish()
        return ChangeCounts(n_deleted, n_inserted)

    def expire(self) -> int:
        """Drop inactive layers written by this instance and return the number dropped."""
        inactive_layers = self._own_layers - self._state().layers.keys()
        for layer in inactive_layers:
            self._spark.sql(
                f"ALTER TABLE {self.index} DROP IF EXISTS PARTITION ({_LAYER} = {sql_string_literal(layer)})"
            )
        self._own_layers -= inactive_layers
        return len(inactive_layers)

    def _follow(self, until: int) -> tuple[_IndexState, int]:
        state = self._state()
        if state.snapshot_no == until:
            return state, 0
        since, layers = (
            (state.snapshot_no, state.layers)
            if self._snapshots.keeps(state.snapshot_no)
            else (0, {})
        )
        deleted_df, inserted_df = self._snapshots.difference(
            self.lake, since, until, addresses=True
        )
        changes_df = self._add_up(
            self._signed(deleted_df, -1).union(self._signed(inserted_df, 1)), PART, FILE
        )
        new_layer, merged_layers = unique_name("l"), set()
        with scratch_scope():
            if layers:
                changes_df, n_changes = materialize_counted(changes_df)
                merged_layers = select_runs_to_merge(layers, n_changes)
            if merged_layers:
                changes_df = self._add_up(
                    changes_df.union(self._entries(merged_layers)), PART, FILE
                )
            n_entries = sink_append(
                changes_df.withColumn(_LAYER, lit(new_layer)), self.index
            )
        active_layers = {
            name: size for name, size in layers.items() if name not in merged_layers
        }
        if n_entries:
            active_layers[new_layer] = n_entries
            self._own_layers.add(new_layer)
        state = state._replace(snapshot_no=until, layers=active_layers)
        set_table_property(self._spark, self.index, _STATE, json.dumps(state))
        return state, n_entries

    def _missing(self, source: DataFrame, snapshot_no: int) -> DataFrame:
        state, _ = self._follow(snapshot_no)
        indexed_keys_df = self._add_up(self._entries(state.layers)).hint("merge")
        missing_keys_df = materialize(
            bucketed_join(
                self._asked(source), indexed_keys_df, self.keys, _HASH, "left_anti"
            ).drop(_HASH)
        )
        keys = resolve_keys(source, self.keys)
        return lookup_join(
            source, missing_keys_df.toDF(*keys), keys, "left_semi", null_safe=True
        )

    def _located(self, keys_df: DataFrame, commit: Commit) -> DataFrame:
        """Look up rows by key. File names are collected to the driver, which lists them all anyway to plan a scan."""
        state, _ = self._follow(commit.base)
        lookup_df, n_keys = materialize_counted(self._asked(keys_df))
        entries_df = bucketed_join(
            self._entries(state.layers), lookup_df, self.keys, _HASH, "left_semi"
        )
        files = (
            self._add_up(entries_df, PART, FILE).select(PART, FILE).distinct().collect()
        )
        _log.info("%d keys lie in %d files of %s", n_keys, len(files), self.lake)
        candidates_df = commit.read(self.lake, addresses=True).where(
            sql_in_predicate(FILE, {name for _, name in files})
        )
        candidates_df = candidates_df.where(
            col(PART).isin(*{part for part, _ in files})
        )
        return lookup_join(
            candidates_df,
            lookup_df.drop(_HASH),
            self.keys,
            "left_semi",
            null_safe=True,
            n_lookup=n_keys,
        )

    def _asked(self, rows: DataFrame) -> DataFrame:
        """Return the distinct keys of ``rows``, cast to the lake's types so their hashes match the index."""
        keys_df = conform_to_table(
            select_as(rows, self.keys), self.index, self._key_shape
        )
        return distinct_rows(keys_df).withColumn(_HASH, digest(keys_df))

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        entry_columns = (
            digest(df, self.keys).alias(_HASH),
            PART,
            FILE,
            lit(sign).cast("long").alias(_ROWS),
        )
        return df.select(*columns(self.keys), *entry_columns)

    def _add_up(self, entries_df: DataFrame, *location_columns: str) -> DataFrame:
        counts_df = entries_df.groupBy(
            *columns(self.keys), _HASH, *location_columns
        ).agg(F.sum(_ROWS).alias(_ROWS))
        return counts_df.where(col(_ROWS) != 0)

    def _entries(self, layers: Collection[str]) -> DataFrame:
        return (
            self._spark.table(self.index)
            .where(sql_in_predicate(_LAYER, layers))
            .drop(_LAYER)
        )

    def _state(self) -> _IndexState:
        if state_json := get_table_property(self._spark, self.index, _STATE):
            return _IndexState(*json.loads(state_json))
        raise ValueError(f"{self.index} is not the table of a key locator")

    def _create(self, n_buckets: int) -> None:
        self._spark.sql(
            f"""
            CREATE TABLE {self.index} ({self._key_shape.schema.toNullable().toDDL()},
                {_HASH} long, {PART} long, {FILE} string, {_ROWS} long, {_LAYER} string)
            USING parquet PARTITIONED BY ({_LAYER}) CLUSTERED BY ({_HASH}) SORTED BY ({_HASH}) INTO {n_buckets} BUCKETS
            TBLPROPERTIES ('{_STATE}' = {sql_string_literal(json.dumps(_IndexState(self.lake, self.keys, 0, {})))})"""
        )

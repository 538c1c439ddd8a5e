"""Idempotent micro-batch sinks for appends, summaries and upserts.

After a failure, Spark retries the last batch with the same batch ID, so these sinks provide
exactly-once output.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lakelevel.functions.names import columns
from lakelevel.operators.versions import get_latest_versions
from lakelevel.scratch import materialize, scratch_scope
from lakelevel.sources.catalog import (
    ensure_table,
    set_table_property,
    get_table_property,
)
from lakelevel.sources.publish import (
    expire_partitions,
    expire_versions,
    has_partition,
    is_partitioned,
    partition_column,
    replace_partition,
    replace_table,
)

BATCH_NO = "batch_no"
IS_REMOVED = "is_removed"

BATCHES_PER_COMPACTION = 50
SUMMARIES_TO_RETAIN = 10

_KEYS_PROPERTY = "lakelevel.keys"
_LAST_COMPACTION_PROPERTY = "lakelevel.last_compaction"


def read_output(spark: SparkSession, table: str) -> DataFrame:
    """Read a stream's current output from ``table``, excluding the sink's metadata columns."""
    spark.catalog.refreshTable(table)
    keys_json = get_table_property(spark, table, _KEYS_PROPERTY)
    if keys_json is None:
        return spark.table(table).drop(BATCH_NO)
    latest_df = get_latest_versions(
        _read_since_compaction(spark, table), json.loads(keys_json), BATCH_NO
    )
    return latest_df.where(~col(IS_REMOVED)).drop(BATCH_NO, IS_REMOVED)


class AppendSink:
    """An append-only sink that writes each batch to its own partition."""

    def __init__(self, spark: SparkSession, table: str, schema: StructType):
        """Create ``table`` if needed, and reject an existing table that is not partitioned by batch ID."""
        self._table = table
        ensure_table(
            spark, table, _add_long_field(schema, BATCH_NO), partition_by=BATCH_NO
        )
        if (
            not is_partitioned(spark, table)
            or partition_column(spark, table) != BATCH_NO
        ):
            raise ValueError(
                f"a stream cannot append to {table} exactly once, as it is not partitioned by "
                f"{BATCH_NO}; name a new table, which will be created"
            )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df``; a retried batch replaces the output of its previous attempt."""
        if has_partition(df.sparkSession, self._table, BATCH_NO, batch_id + 1):
            _validate_batch_order(self._table, batch_id + 1, batch_id)
        replace_partition(df, self._table, batch_id)


class SummarySink:
    """A sink for a small aggregate table that is rewritten in full along with the latest batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ):
        """``combine`` aggregates the union of the stored rows and a batch's rows into the new totals."""
        self._table, self._combine = table, combine
        ensure_table(spark, table, _add_long_field(schema, BATCH_NO))

    def write(self, summary_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's summary into the table, unless that batch has already been applied."""
        stored_df = summary_df.sparkSession.table(self._table)
        last_batch_id = next(
            (row[0] for row in stored_df.select(BATCH_NO).take(1)), None
        )
        _validate_batch_order(self._table, last_batch_id, batch_id)
        if last_batch_id != batch_id:
            combined_df = self._combine(
                stored_df.drop(BATCH_NO).unionByName(summary_df)
            )
            replace_table(combined_df.withColumn(BATCH_NO, lit(batch_id)), self._table)
            expire_versions(
                summary_df.sparkSession, self._table, keep=SUMMARIES_TO_RETAIN
            )


class UpsertSink:
    """A merge-on-read sink for keyed tables of any size; each batch appends only its changed keys.

    :func:`read_output` resolves the latest row per key. Every ``BATCHES_PER_COMPACTION`` batches, the full
    state is compacted into that batch's partition, and readers skip earlier partitions. Those are
    deleted at the next compaction if the running application wrote them.
    """

    def __init__(
        self, spark: SparkSession, table: str, schema: StructType, keys: Sequence[str]
    ):
        self._spark = spark
        self._table = table
        self._keys = list(keys)
        self._names = schema.names
        self._log = AppendSink(
            spark, table, StructType([*schema.fields]).add(IS_REMOVED, "boolean")
        )
        set_table_property(spark, table, _KEYS_PROPERTY, json.dumps(self._keys))

    @scratch_scope()
    def write(
        self, updates_df: DataFrame, batch_id: int, keep: Column | None = None
    ) -> None:
        """Upsert the full new row for each key; keys that fail the ``keep`` predicate are deleted instead."""
        changes_df = updates_df.select(
            *columns(self._names),
            (lit(False) if keep is None else ~keep).alias(IS_REMOVED),
        )
        last_compaction_batch = _get_last_compaction_batch(self._spark, self._table)
        _validate_batch_order(self._table, last_compaction_batch, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION:
            self._log.write(changes_df, batch_id)
            return
        # Adaptive query execution is disabled in a stateful stream's session, so use the caller's session.
        changes_df = materialize(changes_df, self._spark).withColumn(
            BATCH_NO, lit(batch_id).cast("long")
        )
        self._spark.catalog.refreshTable(self._table)
        latest_df = get_latest_versions(
            _read_since_compaction(self._spark, self._table).unionByName(changes_df),
            self._keys,
            BATCH_NO,
        )
        # Keep this batch's tombstones: they must mask older rows until readers skip those partitions.
        self._log.write(
            latest_df.where(~col(IS_REMOVED) | (col(BATCH_NO) == batch_id)).drop(
                BATCH_NO
            ),
            batch_id,
        )
        set_table_property(
            self._spark, self._table, _LAST_COMPACTION_PROPERTY, str(batch_id)
        )
        if last_compaction_batch < batch_id:
            expire_partitions(self._spark, self._table, below=last_compaction_batch)


def _get_last_compaction_batch(spark: SparkSession, table: str) -> int:
    return int(get_table_property(spark, table, _LAST_COMPACTION_PROPERTY) or 0)


def _read_since_compaction(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).where(
        col(BATCH_NO) >= _get_last_compaction_batch(spark, table)
    )


def _validate_batch_order(table: str, last_batch_id: int | None, batch_id: int) -> None:
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"{table} holds batch {last_batch_id} but the stream is at batch {batch_id}; "
            "was its checkpoint replaced?"
        )


def _add_long_field(schema: StructType, name: str) -> StructType:
    return StructType([*schema.fields]).add(name, "long")

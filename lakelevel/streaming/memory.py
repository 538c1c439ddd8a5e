"""Streaming deduplication state, stored in a partitioned table so each batch reads only a small part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit, pmod, unix_date

from lakelevel.functions.equality import digest
from lakelevel.functions.names import other_columns
from lakelevel.functions.types import TIME_TYPES
from lakelevel.operators.windows import day_of
from lakelevel.sources.publish import (
    expire_versions,
    filter_partitions,
    filter_matching_partitions,
    replace_partitions,
)
from lakelevel.sources.tables import append_by_partition, sink_create
from lakelevel.streaming.sinks import BATCH_NO

FILES_PER_COMPACTION = 16
_SMALL_FILE_BYTES = 8_000_000

# Rows without a date are hashed across this many days' worth of partitions.
_UNDATED_DAYS = 32

_PARTITION_COLUMN = "seen_part"


class SeenRowStore:
    """Seen rows, partitioned by the day of their first time column and a row hash to colocate duplicates.

    Each batch reads and appends to only the partitions its rows map to. A partition is compacted once it has
    ``FILES_PER_COMPACTION`` small files, so the number of files read does not grow with the number of batches.
    """

    def __init__(self, name: str, initial_df: DataFrame, parts_per_day: int = 1):
        """Use the table ``name`` suffixed with ``parts_per_day``, so changing that value creates a new table.

        If the table does not exist, it is seeded from ``initial_df``, whose last column is the batch ID.
        """
        if parts_per_day < 1:
            raise ValueError(f"a day needs at least one part, got {parts_per_day}")
        self._table = f"{name}{parts_per_day}"
        self._parts_per_day = parts_per_day
        self._names = other_columns(initial_df, [BATCH_NO])
        self._dated = [
            field.name
            for field in initial_df.schema
            if isinstance(field.dataType, TIME_TYPES)
        ][:1]
        if not initial_df.sparkSession.catalog.tableExists(self._table):
            sink_create(self._placed(initial_df), self._table, [_PARTITION_COLUMN])

    def before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from earlier batches that may match ``batch_df``; a retry does not see its own rows."""
        return self._around(batch_df).where(col(BATCH_NO) < batch_id)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Record materialized rows as seen. Adding the same rows again is safe."""
        append_by_partition(
            self._placed(df.withColumn(BATCH_NO, lit(batch_id))),
            self._table,
            [_PARTITION_COLUMN],
        )
        if batch_id + 1 >= FILES_PER_COMPACTION:
            self._compact(self._around(df))

    def _compact(self, stored_df: DataFrame) -> None:
        small_files_df = stored_df.where(col("_metadata.file_size") < _SMALL_FILE_BYTES)
        file_counts = (
            small_files_df.groupBy(_PARTITION_COLUMN)
            .agg(count_distinct("_metadata.file_name"))
            .collect()
        )
        if partitions_to_compact := [
            partition
            for partition, count in file_counts
            if count >= FILES_PER_COMPACTION
        ]:
            replace_partitions(
                filter_partitions(stored_df, _PARTITION_COLUMN, partitions_to_compact),
                self._table,
            )
            expire_versions(stored_df.sparkSession, self._table)

    def _around(self, df: DataFrame) -> DataFrame:
        return filter_matching_partitions(
            df.sparkSession.table(self._table), self._placed(df), _PARTITION_COLUMN
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        def hash_bucket(n_days: int) -> Column:
            return pmod(digest(df, self._names), lit(n_days * self._parts_per_day))

        epoch_days = [unix_date(day_of(df, name)).cast("long") for name in self._dated]
        dated_partition_ids = [
            day * self._parts_per_day + hash_bucket(1) for day in epoch_days
        ]
        return df.withColumn(
            _PARTITION_COLUMN,
            coalesce(*dated_partition_ids, -1 - hash_bucket(_UNDATED_DAYS)),
        )

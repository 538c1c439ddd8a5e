"""Run streaming jobs on file sources and replay stored tables as streams."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, rand
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakelevel.operators.skew import get_shuffle_partitions
from lakelevel.scratch import count_files

_RUN, _PART = "replay_run", "replay_part"

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read Parquet files under ``folder`` recursively as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    n_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store, unless the session configures another provider.

    Spark's default provider keeps state on the executor heap, which unbounded state eventually exhausts.
    ``n_partitions`` is the number of state stores. It is fixed for the lifetime of the checkpoint and
    defaults to the number of shuffle partitions. A query copies its configuration at startup, so the
    session configuration is restored afterwards.
    """
    with _QUERY_START_LOCK:
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_CONFIG.items()
        }
        settings["spark.sql.shuffle.partitions"] = (
            n_partitions or get_shuffle_partitions(spark)
        )
        with override_session_conf(spark, settings):
            return writer.option("checkpointLocation", checkpoint).start()


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    n_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since ``checkpoint`` in micro-batches, then stop."""
    start(
        spark, writer.trigger(availableNow=True), checkpoint, n_partitions
    ).awaitTermination()


def replay_as_streams(
    tables: Sequence[DataFrame],
    build_job: Callable[..., DataStreamWriter],
    folder: str,
    runs: int = 2,
    batches_per_run: int = 2,
    seed: int = 0,
) -> None:
    """Replay stored tables through a streaming job in random order, restarting between runs.

    Each table is split once into files under ``folder``, which must be new, and each run sees one more
    split. The job is rebuilt for each run and recovers earlier progress only from its checkpoint. It
    uses about one state store per file in a batch, and at least one per core.
    """
    spark = tables[0].sparkSession
    split_id = floor(rand(seed) * runs * batches_per_run)
    input_dirs = [f"{folder}/inbox{index}" for index in range(len(tables))]
    for table, input_dir in zip(tables, input_dirs):
        split_df = table.withColumn(_PART, split_id).withColumn(
            _RUN, floor(col(_PART) / batches_per_run)
        )
        split_df.write.partitionBy(_RUN, _PART).parquet(input_dir)
    for run in range(runs):
        streams, total_files_per_batch = [], 0
        for table, input_dir in zip(tables, input_dirs):
            n_files = count_files(spark, f"{input_dir}/{_RUN}={run}/*/*.parquet")
            files_per_batch = max(1, -(-n_files // batches_per_run))
            input_glob = f"{input_dir}/{_RUN}={{{','.join(map(str, range(run + 1)))}}}"
            streams.append(
                read_parquet_stream(spark, input_glob, table.schema, files_per_batch)
            )
            total_files_per_batch += files_per_batch
        n_partitions = min(
            get_shuffle_partitions(spark),
            max(total_files_per_batch, spark.sparkContext.defaultParallelism),
        )
        run_available_now(
            spark, build_job(*streams), f"{folder}/checkpoint", n_partitions
        )


@contextmanager
def override_session_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

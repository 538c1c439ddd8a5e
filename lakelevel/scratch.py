"""Scratch storage for intermediate data in the shared ``spark.checkpoint.dir`` directory.

Data written there survives executor loss. A job deletes its intermediate data when it finishes,
except for data backing a DataFrame returned to the caller. Each application writes under its own
directory, which can be deleted as a whole after the application ends.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_scoped_folders: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "made", default=None
)


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused scratch directory path accessible to all executors."""
    app_id = spark.conf.get("spark.app.id")
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/lakelevel/{app_id}/{unique_name(prefix)}"


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using the ``reader`` session if given.

    This truncates the lineage, freezes nondeterministic results, and gives the planner accurate
    size statistics, so it only broadcasts data that is actually small.
    """
    spark = reader or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.mode("errorifexists").parquet(path)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Call :func:`materialize` and also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` created within this scope.

    Also works as a decorator. DataFrames backed by those directories must not be used afterwards.
    """
    tracked_folders: list[tuple[SparkSession, str]] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for spark, path in tracked_folders:
            remove_scratch_folder(spark, path)


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return ``df`` in a new session that deletes shuffle files as soon as each query finishes.

    Spark otherwise keeps them until a later garbage collection. DataFrames derived from the result share
    the new session; the caller's session is unchanged.
    """
    spark = df.sparkSession
    view_name = unique_name("frame")
    cleanup_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cleanup_session.conf.getAll.items():
        cleanup_session.conf.set(key, value)
    cleanup_session.conf.set(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
    # Disable artifact isolation, or each session would keep its own Python workers.
    cleanup_session.conf.set("spark.sql.artifact.isolation.enabled", "false")
    df.createGlobalTempView(view_name)
    try:
        return cleanup_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty directory on the file system that ``path`` resolves to."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the files matching a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only pass one that this run created with a :func:`unique_name`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few control rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _resolve_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakelevel-"))
    return sc.getCheckpointDir()

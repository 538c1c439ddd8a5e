"""Replace table contents without overwriting existing files.

New rows are written to a new version folder next to the table, and the catalog location is updated
afterwards. A failed job leaves the table unchanged, in-flight readers keep their files, and a job
can read the table it is replacing. Old versions remain until :func:`expire_versions` deletes those
written by this run; :func:`list_superseded_files` lists the rest for external retention cleanup.

For snapshot tables, each replacement is a single commit across all partitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    regexp_extract,
    substring_index,
)

from lakelevel.functions.names import column, quote_identifier, get_column_type
from lakelevel.operators.skew import clustered
from lakelevel.scratch import (
    create_local_dataframe,
    make_folder,
    remove_scratch_folder,
    unique_name,
)
from lakelevel.sources import catalog
from lakelevel.sources.catalog import NULL_PARTITION, sql_string_literal
from lakelevel.sources.deletion_vectors import WRITE
from lakelevel.sources.snapshots import Snapshots
from lakelevel.sources.tables import BucketSpec

_VERSIONS = ".versions/"

# Per table: the latest folder this run published for each partition, and its folders that were superseded.
_published_folders: dict[str, dict[str | None, str]] = defaultdict(dict)
_replaced_folders: dict[str, list[str]] = defaultdict(list)


@dataclass(frozen=True)
class _TableLayout:
    table: str
    location: str
    file_format: str
    partition_columns: dict[str, str]
    snapshots: Snapshots | None

    def partition_column(self) -> str:
        if list(self.partition_columns.values()) not in (["date"], ["int"], ["bigint"]):
            raise ValueError(
                f"{self.table} must be partitioned by one date or integer column"
            )
        return next(iter(self.partition_columns))

    @property
    def root(self) -> str:
        """The table's original location; version folders are stored next to it."""
        return self.location.rstrip("/").partition(_VERSIONS)[0]

    def new_version(self) -> str:
        return self.root + _VERSIONS + unique_name("v")

    def record(self, folders: Mapping[str | None, str]) -> None:
        published = _published_folders[self.root]
        _replaced_folders[self.root] += [
            published[value] for value in folders if value in published
        ]
        published.update(folders)


def replace_table(df: DataFrame, table: str) -> None:
    """Atomically replace the contents of an unpartitioned table with ``df``, preserving bucketing."""
    spark = df.sparkSession
    layout = _get_table_layout(spark, table)
    conformed_df = _cast_to_table_schema(df, table)
    if layout.partition_columns:
        raise ValueError(
            f"table {table} is partitioned; replace its partitions instead"
        )
    if layout.snapshots:
        commit = layout.snapshots.begin(f"replace {table}")
        commit.replace(table, conformed_df)
        commit.publish()
        return
    folder = layout.new_version()
    if buckets := BucketSpec.of(spark, table):
        # Spark only supports bucketed writes to tables. Dropping an external table keeps its files.
        temp_table = unique_name(catalog.get_qualified_name(spark, table))
        buckets.writer(buckets.gather(conformed_df)).saveAsTable(
            temp_table, layout.file_format, path=folder
        )
        spark.sql(f"DROP TABLE {temp_table}")
    else:
        conformed_df.write.format(layout.file_format).save(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string_literal(folder)}")
    layout.record({None: folder})


def clear_table(spark: SparkSession, table: str) -> None:
    """Remove all rows from a table."""
    empty_df = spark.table(table).limit(0)
    if _get_table_layout(spark, table).partition_columns:
        replace_partitions(
            empty_df, table, also_replace=get_partition_values(spark, table)
        )
    else:
        replace_table(empty_df, table)


def replace_partitions(
    df: DataFrame,
    table: str,
    also_replace: Iterable[object] = (),
    verify: Callable[[DataFrame], None] | None = None,
    sample_from: DataFrame | None = None,
) -> None:
    """Replace the partitions present in ``df``, each atomically, leaving the others unchanged.

    The table must have one date or integer partition column. Partitions in ``also_replace`` are emptied
    if ``df`` has no rows for them. ``verify`` receives the written rows and can raise to prevent them
    from being published. If ``df`` is expensive to compute, pass a cheaper DataFrame as ``sample_from``
    to detect skewed partitions. The operation is idempotent.
    """
    spark = df.sparkSession
    layout = _get_table_layout(spark, table)
    conformed_df = _cast_to_table_schema(df, table)
    partition_col = layout.partition_column()
    folder = layout.new_version()
    if layout.snapshots:
        commit = layout.snapshots.begin(f"replace partitions of {table}")
        written_df = commit.replace(table, conformed_df, also_replace, sample_from)
        if verify is not None:
            verify(written_df)
        commit.publish()
        return

    observation = Observation()
    value = coalesce(column(partition_col).cast("string"), lit(NULL_PARTITION))
    observed_df = clustered(conformed_df, [partition_col], sample_from).observe(
        observation, collect_set(value).alias("values")
    )
    observed_df.write.format(layout.file_format).partitionBy(partition_col).save(folder)
    if verify is not None:
        verify(
            spark.read.format(layout.file_format)
            .schema(conformed_df.schema)
            .load(folder)
        )

    written_partitions = set(observation.get["values"])
    existing_partitions = set(
        map(_format_partition_value, get_partition_values(spark, table))
    )
    empty_partitions = (
        existing_partitions.intersection(map(_format_partition_value, also_replace))
        - written_partitions
    )
    locations = {
        value: f"{folder}/{partition_col}={value}"
        for value in written_partitions | empty_partitions
    }
    for value in empty_partitions:
        make_folder(spark, locations[value])
    _point_partitions(spark, table, partition_col, locations, existing_partitions)
    layout.record(locations)


def replace_partition(df: DataFrame, table: str, value: int) -> None:
    """Replace the contents of one partition with ``df``, which omits the partition column."""
    spark = df.sparkSession
    layout = _get_table_layout(spark, table)
    partition_col = layout.partition_column()
    folder = layout.new_version()
    conformed_df = _cast_to_table_schema(
        df.withColumn(partition_col, lit(value)), table
    ).drop(partition_col)
    conformed_df.write.format(layout.file_format).save(folder)
    existing_partitions = (
        [str(value)] if has_partition(spark, table, partition_col, value) else []
    )
    _point_partitions(
        spark, table, partition_col, {str(value): folder}, existing_partitions
    )
    layout.record({str(value): folder})


def expire_versions(spark: SparkSession, table: str, keep: int = 0) -> int:
    """Delete the version folders of ``table`` that this run wrote and later replaced; return the count.

    The ``keep`` most recently replaced are retained for in-flight readers. Nothing else is ever deleted.
    """
    replaced = _replaced_folders[_get_table_layout(spark, table).root]
    n_expired = max(len(replaced) - keep, 0)
    for _ in range(n_expired):
        remove_scratch_folder(spark, replaced.pop(0))
    return n_expired


def expire_partitions(spark: SparkSession, table: str, below: int) -> None:
    """Drop integer partitions less than ``below`` that this run wrote, and delete their files."""
    layout = _get_table_layout(spark, table)
    partition_col = quote_identifier(layout.partition_column())
    published = _published_folders[layout.root]
    expired = [value for value in published if int(value) < below]
    if expired:
        spark.sql(
            f"ALTER TABLE {table} DROP "
            + ", ".join(f"PARTITION ({partition_col} = {value})" for value in expired)
        )
    for value in expired:
        remove_scratch_folder(spark, published.pop(value))


def list_superseded_files(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of data files ``table`` no longer references.

    The result includes files from replacements still in progress, so only expire old files.
    Files still referenced by a snapshot are excluded.
    """
    spark.catalog.refreshTable(table)
    layout = _get_table_layout(spark, table)
    path_glob = layout.root + "{," + _VERSIONS.rstrip("/") + "}"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(path_glob).drop("content")
    if layout.snapshots:
        live_folders_df = create_local_dataframe(
            spark,
            [(folder,) for folder in layout.snapshots.folders_in_use(table)],
            "live string",
        )
        folder = regexp_extract("path", f"/({WRITE}=.*)/", 1)
        return files_df.join(live_folders_df, folder == col("live"), "left_anti")
    live_files = spark.table(table).inputFiles()
    if not set(live_files) <= set(files_df.inputFiles()):
        raise ValueError(
            f"cannot tell which files {table} uses: some lie outside its folders"
        )
    live_files_df = create_local_dataframe(
        spark, [(path,) for path in live_files], "live string"
    )
    # Spark includes the write ID in every file name, so the name and parent folder identify a file.
    same_file = substring_index("path", "/", -2) == substring_index("live", "/", -2)
    return files_df.join(live_files_df, same_file, "left_anti")


def is_partitioned(spark: SparkSession, table: str) -> bool:
    """Return whether ``table`` has partition columns."""
    return bool(_get_table_layout(spark, table).partition_columns)


def partition_column(spark: SparkSession, table: str) -> str:
    """Return the name of the single date or integer partition column of ``table``."""
    return _get_table_layout(spark, table).partition_column()


def get_partition_values(spark: SparkSession, table: str) -> list[str | None]:
    """Return the partition values of ``table`` as strings."""
    snapshots = Snapshots.of(spark, table)
    return (
        snapshots.begin("").partitions(table)
        if snapshots
        else catalog.list_partitions(spark, table)
    )


def filter_partitions(
    rows: DataFrame, name: str, values: Collection[object]
) -> DataFrame:
    """Filter to rows whose partition column ``name`` is in ``values``, which may include None or strings."""
    data_type = get_column_type(rows, name).simpleString()
    literals = [
        f"CAST({sql_string_literal(str(value))} AS {data_type})"
        for value in values
        if value is not None
    ]
    in_values = expr(
        f"{quote_identifier(name)} IN ({', '.join(literals)})" if literals else "false"
    )
    return rows.where(
        in_values | column(name).isNull() if None in values else in_values
    )


def filter_matching_partitions(
    rows: DataFrame, other: DataFrame, name: str
) -> DataFrame:
    """Filter to rows whose value for the partition column ``name`` also appears in ``other``."""
    return filter_partitions(
        rows,
        name,
        [
            row[0]
            for row in other.select(column(name).cast("string")).distinct().collect()
        ],
    )


def has_partition(spark: SparkSession, table: str, name: str, value: int) -> bool:
    """Return whether ``table`` has the given partition, without listing all partitions."""
    return bool(
        spark.sql(
            f"SHOW PARTITIONS {table} PARTITION ({quote_identifier(name)} = {int(value)})"
        ).collect()
    )


def _point_partitions(
    spark: SparkSession,
    table: str,
    name: str,
    locations: Mapping[str, str],
    existing_partitions: Collection,
) -> None:
    add_clauses = []
    for value, location in sorted(locations.items()):
        partition_spec = (
            f"PARTITION ({quote_identifier(name)} = {sql_string_literal(value)})"
        )
        if value in existing_partitions:
            spark.sql(
                f"ALTER TABLE {table} {partition_spec} SET LOCATION {sql_string_literal(location)}"
            )
        else:
            add_clauses.append(
                f"{partition_spec} LOCATION {sql_string_literal(location)}"
            )
    if add_clauses:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")


def _format_partition_value(value: object) -> str:
    return NULL_PARTITION if value is None else str(value)


def _cast_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform ``df`` to the table's column names and types, which its data files must match."""
    return catalog.conform_to_table(df, table, df.sparkSession.table(table))


def _get_table_layout(spark: SparkSession, table: str) -> _TableLayout:
    snapshots = Snapshots.of(spark, table)
    metadata = catalog.describe(
        spark, snapshots.storage(table).rows_table if snapshots else table
    )
    column_types = {
        field["name"]: field["type"]["name"] for field in metadata["columns"]
    }
    partition_columns = {
        name: column_types[name]
        for name in metadata.get("partition_columns", [])
        if name != WRITE
    }
    file_format = catalog.file_format(metadata)
    if file_format is None or (partition_columns and metadata.get("num_buckets")):
        raise ValueError(
            f"table {table} must be a Parquet or ORC table, and not both partitioned and bucketed"
        )
    return _TableLayout(
        table, metadata["location"], file_format, partition_columns, snapshots
    )

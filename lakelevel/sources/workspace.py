"""An isolated scratch database that trial runs can write to without affecting production tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakelevel.scratch import new_scratch_path, unique_name
from lakelevel.sources.catalog import ensure_table, sql_string_literal
from lakelevel.sources.snapshots import Snapshots
from lakelevel.sources.tables import sink_append, sink_create


class Workspace:
    """A new database and scratch folder, both under the session's shared checkpoint directory."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.database = unique_name("lakelevel")
        self._folder = new_scratch_path(spark, "workspace")
        spark.sql(
            f"CREATE DATABASE {self.database} LOCATION {sql_string_literal(self.path('tables'))}"
        )

    def path(self, name: str) -> str:
        """Return the path of a workspace folder, which need not exist yet."""
        return f"{self._folder}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a workspace table, which need not exist yet."""
        return f"{self.database}.{name}"

    def copy_of(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Create a table from ``df`` and return its qualified name."""
        sink_create(df, self.table(name), partition_by)
        return self.table(name)

    def with_snapshots(
        self, df: DataFrame, name: str, partition_by: str | None = None
    ) -> str:
        """Like :meth:`copy_of`, but write ``df`` as the first snapshot of a table in its own snapshot set."""
        Snapshots.own(self.spark, self.table(name)).create_table(
            self.table(name), df.schema, partition_by
        )
        sink_append(df, self.table(name))
        return self.table(name)

    def view_of(self, df: DataFrame, name: str) -> str:
        """Register ``df`` as a temporary view without copying data, and return the view name."""
        view = f"{self.database}_{name}"
        df.createTempView(view)
        return view

    def empty(self, schema: StructType, name: str) -> str:
        """Create an empty table and return its qualified name."""
        ensure_table(self.spark, self.table(name), schema)
        return self.table(name)

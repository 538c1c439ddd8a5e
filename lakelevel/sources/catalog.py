"""Catalog metadata helpers and pre-write validation."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakelevel.functions.names import Keys, quote_identifier
from lakelevel.functions.types import can_safely_cast
from lakelevel.operators.compare import warn_if_reordered, with_types_of

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in_predicate(expression: str, values: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate over string values, avoiding the per-value JVM call made by ``isin``."""
    return (
        f"{expression} IN ({', '.join(map(sql_string_literal, values))})"
        if values
        else "false"
    )


def get_qualified_name(spark: SparkSession, table: str) -> str:
    """Normalize the name of a session catalog table to ``database.table``."""
    *namespace, name = table.replace("`", "").lower().split(".")
    return f"{namespace[-1] if namespace else spark.catalog.currentDatabase()}.{name}"


def describe(spark: SparkSession, table: str, partition_spec: str = "") -> dict:
    """Return the catalog metadata for a table or one of its partitions."""
    return json.loads(
        spark.sql(
            f"DESCRIBE TABLE EXTENDED {table} {partition_spec} AS JSON"
        ).collect()[0][0]
    )


def file_format(metadata: dict) -> str | None:
    """Return ``parquet`` or ``orc`` based on :func:`describe` metadata, or None for other formats."""
    stored_as = f"{metadata.get('provider')} {metadata.get('serde_library')}".lower()
    return next((name for name in ("parquet", "orc") if name in stored_as), None)


def list_partitions(spark: SparkSession, table: str) -> list[str | None]:
    """List the partition values, as strings, of a table with a single partition column."""
    values = [
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    ]
    return [None if value == NULL_PARTITION else value for value in values]


def get_table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """Return a table property, or None if it is not set."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(key)


def set_table_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    """Set a table property in a single catalog operation."""
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ({sql_string_literal(key)} = {sql_string_literal(value)})"
    )


def ensure_table(
    spark: SparkSession, table: str, schema: StructType | str, partition_by: Keys = ()
) -> None:
    """Create ``table`` as an empty Parquet table if it does not exist."""
    schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    partition_keys = [partition_by] if isinstance(partition_by, str) else partition_by
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_keys))})"
        if partition_keys
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet {partition_clause}"
    )


def check_table_absent(spark: SparkSession, table: str) -> None:
    """Raise ``ValueError`` if ``table`` exists."""
    if spark.catalog.tableExists(table):
        raise ValueError(f"table {table} already exists")


def check_append(df: DataFrame, table: str) -> None:
    """Raise ``ValueError`` unless ``table`` exists and can store the columns of ``df`` by position."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
    _check_schema_compatible(df, table, spark.table(table).schema)


def conform_to_table(df: DataFrame, table: str, target_df: DataFrame) -> DataFrame:
    """Cast and rename the columns of ``df`` by position to match ``target_df``, a DataFrame of ``table``."""
    _check_schema_compatible(df, table, target_df.schema)
    return with_types_of(df, target_df).toDF(*target_df.columns)


def _check_schema_compatible(
    df: DataFrame, table: str, target_schema: StructType
) -> None:
    if len(target_schema) != len(df.schema):
        raise ValueError(
            f"table {table} has {len(target_schema)} columns, the rows have {len(df.schema)}"
        )
    type_mismatches = [
        f"{source_field.name} ({source_field.dataType.simpleString()}) into "
        f"{target_field.name} ({target_field.dataType.simpleString()})"
        for source_field, target_field in zip(df.schema, target_schema)
        if not can_safely_cast(source_field.dataType, target_field.dataType)
    ]
    if type_mismatches:
        raise ValueError(f"table {table} cannot store: " + "; ".join(type_mismatches))
    warn_if_reordered(df.columns, target_schema.names)

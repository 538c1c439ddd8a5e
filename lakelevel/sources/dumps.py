"""Read and parse delimited text exports of a source table: one row per line, with unquoted fields."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lakelevel.functions.equality import all_of
from lakelevel.functions.names import columns
from lakelevel.functions.parsing import parse_strictly
from lakelevel.scratch import materialize

LINE_SCHEMA = "file_name string, line_no bigint, raw_line string"
QUARANTINE_COLUMNS = ["file_name", "line_no", "raw_line", "status"]

HEADER = "header"
OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class DumpFormat:
    """Schema and delimiter of an export. A header line starts with the first column name in upper case."""

    schema: StructType
    separator: str = "|"

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add ``status`` and the typed columns, which are null unless the status is ``ok``.

        The status is ``header`` for a header line, ``bad_shape`` for a wrong field count, ``bad_value``
        for an invalid field, and ``ok`` otherwise. An empty field is a valid null. Malformed lines
        never fail the job.
        """
        raw_line = col("raw_line")
        raw_fields = col("__fields")
        parsed_values = col("__values")
        typed_columns = [
            parse_strictly(get(raw_fields, position), field.dataType).alias(field.name)
            for position, field in enumerate(self.schema)
        ]
        all_fields_valid = all_of(
            (get(raw_fields, position) == "") | parsed_values[name].isNotNull()
            for position, name in enumerate(self.schema.names)
        )
        header_prefix = self.schema.names[0].upper() + self.separator
        status = (
            when((col("line_no") == 1) & raw_line.startswith(header_prefix), HEADER)
            .when(~array_size(raw_fields).eqNullSafe(len(self.schema)), BAD_SHAPE)
            .when(all_fields_valid, OK)
            .otherwise(BAD_VALUE)
        )
        return (
            lines_df.withColumn("__fields", split(raw_line, re.escape(self.separator)))
            .withColumn("__values", struct(*typed_columns))
            .withColumn("status", status)
            .select(
                *QUARANTINE_COLUMNS,
                *[
                    when(col("status") == OK, parsed_values[name]).alias(name)
                    for name in self.schema.names
                ],
            )
        )

    def good_rows(self, parsed_df: DataFrame) -> DataFrame:
        """Return the valid, typed rows with their source file name and line number."""
        valid_df = parsed_df.where(col("status") == OK)
        return valid_df.select("file_name", "line_no", *columns(self.schema.names))

    def bad_lines(self, parsed_df: DataFrame) -> DataFrame:
        """Return the malformed lines to quarantine, with their raw text and status."""
        return parsed_df.where(col("status").isin(BAD_SHAPE, BAD_VALUE)).select(
            *QUARANTINE_COLUMNS
        )


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path``, numbering lines from 1 within each file.

    Large files are read in splits whose starting line numbers are unknown. The first pass
    therefore counts the lines in each split, and the second applies the offsets.
    """
    lines_df = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("piece"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("raw_line"),
        )
    )
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        lines_df.groupBy("file_name", "piece")
        .agg(count("*").alias("n_lines"), F.min("position").alias("first_position"))
        .select(
            "file_name",
            "piece",
            (
                coalesce(F.sum("n_lines").over(preceding_splits), lit(0))
                - col("first_position")
            ).alias("shift"),
        )
    )
    return lines_df.join(materialize(offsets_df), ["file_name", "piece"]).select(
        "file_name", (col("position") + col("shift") + 1).alias("line_no"), "raw_line"
    )

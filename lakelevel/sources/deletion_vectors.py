"""Storage for a snapshot table: two append-only Parquet tables holding its rows and deletion vectors.

Each write creates its own immutable partition. A row is addressed by its file and row index.
A deletion vector is a bitmap with one bit per row. Only its non-zero 64-bit words are stored, so its
size scales with the number of deleted rows. Readers filter those rows out with an anti join.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
)
from pyspark.sql.types import DateType, IntegerType, LongType, StructType

from lakelevel.functions.names import columns, quote_identifier
from lakelevel.operators.skew import clustered
from lakelevel.scratch import unique_name
from lakelevel.sources.catalog import (
    NULL_PARTITION,
    conform_to_table,
    ensure_table,
    sql_in_predicate,
    sql_string_literal,
)

# A Hive metastore cannot filter on a partition column whose name begins with an underscore.
WRITE, PART, FILE, ROW = ADDRESS = "lakelevel_write", "__part", "__file", "__row"

# Segment kinds: data with no deleted rows, data with some deleted rows, or deletion vectors.
WHOLE, THINNED, VECTORS = PIECE_KINDS = "whole", "thinned", "vectors"

_VECTOR_SCHEMA = f"{PART} long, {FILE} string, word_no long, bits long, {WRITE} string"
_IS_DELETED_SQL = f"""v.{PART} = r.{PART} AND v.{FILE} = r.{FILE} AND v.word_no = shiftright(r.{ROW}, 6)
    AND getbit(v.bits, int(r.{ROW} & 63)) = 1"""
_NO_PART = -(2**63)
_EPOCH = date(1970, 1, 1)


class PartitionSegment(NamedTuple):
    """The data one write added to one partition. The partition ID is an integer (epoch days for dates)."""

    write: str
    part: int


class DeletionVectorStorage:
    """Row and deletion vector storage for ``table``. A snapshot determines which segments are active."""

    def __init__(self, spark: SparkSession, table: str):
        self.table = table
        self.rows_table = f"{table}__rows"
        self.vectors_table = f"{table}__vectors"
        rows_df = spark.table(self.rows_table)
        self._shape = rows_df.drop(WRITE)
        self.partition_by = rows_df.columns[rows_df.columns.index(WRITE) + 1 :]
        self._by_date = bool(self.partition_by) and isinstance(
            rows_df.schema[-1].dataType, DateType
        )

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        table: str,
        schema: StructType,
        partition_by: list[str],
    ) -> DeletionVectorStorage:
        """Create both backing tables if they do not exist."""
        if [schema[name].dataType for name in partition_by] not in (
            [],
            [DateType()],
            [IntegerType()],
            [LongType()],
        ):
            raise ValueError(
                f"{table} may be partitioned by one date or integer column"
            )
        storage_schema = StructType([*schema]).add(WRITE, "string")
        ensure_table(spark, f"{table}__rows", storage_schema, [WRITE, *partition_by])
        ensure_table(spark, f"{table}__vectors", _VECTOR_SCHEMA, WRITE)
        return cls(spark, table)

    def write_rows(
        self, df: DataFrame, sample_from: DataFrame | None = None
    ) -> tuple[set[PartitionSegment], int]:
        """Append rows, matching columns by position, and return the new segments and the row count."""
        write_id = unique_name("w")
        observation = Observation()
        clustered_df = clustered(
            conform_to_table(df, self.table, self._shape),
            self.partition_by,
            sample_from,
        )
        data_columns = [
            name for name in clustered_df.columns if name not in self.partition_by
        ]
        rows_df = clustered_df.select(
            *columns(data_columns),
            lit(write_id).alias(WRITE),
            *columns(self.partition_by),
        )
        metrics = collect_set(expr(self._part)).alias("parts"), count("*").alias("rows")
        rows_df.observe(observation, *metrics).write.insertInto(self.rows_table)
        return {
            PartitionSegment(write_id, part_id) for part_id in observation.get["parts"]
        }, observation.get["rows"]

    def write_vectors(
        self, addresses_df: DataFrame
    ) -> tuple[set[PartitionSegment], set[PartitionSegment], int]:
        """Write deletion vectors for the given row addresses.

        Return the new vector segments, the affected data segments and the deleted row count.
        """
        bitmask_exprs = (
            f"shiftright({ROW}, 6) AS word_no",
            f"shiftleft(1L, int({ROW} & 63)) AS bits",
        )
        return self.write_words(
            addresses_df.selectExpr(WRITE, PART, FILE, *bitmask_exprs)
        )

    def write_words(
        self, bitmasks_df: DataFrame
    ) -> tuple[set[PartitionSegment], set[PartitionSegment], int]:
        """Like :meth:`write_vectors`, but take ``bits`` masks and OR them together per file and ``word_no``."""
        write_id = unique_name("w")
        observation = Observation()
        words_df = bitmasks_df.groupBy(WRITE, PART, FILE, "word_no").agg(
            bit_or("bits").alias("bits")
        )
        metrics = collect_set(concat_ws(" ", WRITE, PART)).alias("pieces"), F.sum(
            bit_count("bits")
        ).alias("rows")
        observed_df = words_df.observe(observation, *metrics).select(
            PART, FILE, "word_no", "bits", lit(write_id)
        )
        observed_df.write.insertInto(self.vectors_table)
        affected = {
            PartitionSegment(name, int(part_id))
            for name, part_id in map(str.split, observation.get["pieces"])
        }
        return (
            {PartitionSegment(write_id, segment.part) for segment in affected},
            affected,
            observation.get["rows"] or 0,
        )

    def query(
        self, segment_filter: Callable[[str], str], include_addresses: bool = False
    ) -> str:
        """Build the SQL query for live rows. ``segment_filter`` returns the predicate for a segment kind.

        Only segments with deleted rows are joined. Spark broadcasts the vectors as long as they are small.
        """
        select_list = ", ".join(
            f"r.{quote_identifier(name)}"
            for name in (*self._shape.columns, *ADDRESS * include_addresses)
        )
        rows_subquery = f"""(SELECT *, {self._part} AS {PART}, _metadata.file_name AS {FILE}, _metadata.row_index AS {ROW}
            FROM {self.rows_table})"""
        return f"""
            SELECT {select_list} FROM {rows_subquery} r WHERE {segment_filter(WHOLE)}
            UNION ALL
            SELECT {select_list} FROM (SELECT * FROM {rows_subquery} WHERE {segment_filter(THINNED)}) r
            LEFT ANTI JOIN (SELECT * FROM {self.vectors_table} WHERE {segment_filter(VECTORS)}) v ON {_IS_DELETED_SQL}"""

    def marked(self, addressed_df: DataFrame, vector_predicate: str) -> DataFrame:
        """Return the rows deleted by vectors matching ``vector_predicate``, reading only the files they reference."""
        vectors_df = addressed_df.sparkSession.table(self.vectors_table).where(
            vector_predicate
        )
        file_names = [name for (name,) in vectors_df.select(FILE).distinct().collect()]
        candidates_df = addressed_df.where(sql_in_predicate(FILE, file_names))
        return candidates_df.alias("r").join(
            vectors_df.alias("v"), expr(_IS_DELETED_SQL), "left_semi"
        )

    def part_of(self, value: object) -> int:
        """Return the partition ID for a partition value, which may be given as a string."""
        if value is None:
            return _NO_PART
        return (
            (date.fromisoformat(str(value)) - _EPOCH).days
            if self._by_date
            else int(value)
        )

    def value_of(self, part_id: int) -> str | None:
        """Return the partition value as a string; the inverse of :meth:`part_of`."""
        if part_id == _NO_PART:
            return None
        return str(_EPOCH + timedelta(part_id) if self._by_date else part_id)

    def partition_of(self, segment: PartitionSegment) -> str:
        """Build the ``PARTITION`` clause that identifies a data segment in the catalog."""
        value = sql_string_literal(self.value_of(segment.part) or NULL_PARTITION)
        subpartition_spec = "".join(
            f", {quote_identifier(name)} = {value}" for name in self.partition_by
        )
        return f"PARTITION ({WRITE} = {sql_string_literal(segment.write)}{subpartition_spec})"

    def folder_of(self, segment: PartitionSegment) -> str:
        """Return a data segment's directory, relative to the table location."""
        subdirectory = "".join(
            f"/{name}={self.value_of(segment.part) or NULL_PARTITION}"
            for name in self.partition_by
        )
        return f"{WRITE}={segment.write}{subdirectory}"

    @property
    def _part(self) -> str:
        id_exprs = [
            f"{'unix_date' if self._by_date else 'bigint'}({quote_identifier(name)})"
            for name in self.partition_by
        ]
        return f"coalesce({', '.join([*id_exprs, f'{_NO_PART}L'])})"

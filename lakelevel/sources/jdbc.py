"""Read a database table over JDBC: in full, by time window, by day slices or by key ranges.

Predicates are pushed down to the database, with one task and one connection each. The predicates
of a read are disjoint and exhaustive, so each row is read exactly once provided the table does
not change during the read.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lakelevel.functions.names import Keys, resolve_column_name, resolve_keys
from lakelevel.functions.times import DateTimeLike
from lakelevel.functions.types import TEXT_TYPES, TIME_TYPES, can_safely_cast
from lakelevel.operators.ranges import sort_boundaries, get_split_field
from lakelevel.operators.windows import DaySlices, TimeWindow
from lakelevel.sources.dialects import Dialect, get_dialect

FETCH_SIZE = 1_000
PROBE_ROWS = 1_000_000
WINDOW_SPLITS = 8

_log = logging.getLogger(__name__)

_NO_ROWS = "1 = 0"
_ALL_ROWS = "1 = 1"


@dataclass(frozen=True)
class JdbcSource:
    """A database table, or a parenthesized subquery with an alias, and its connection settings.

    ``options`` are passed to Spark's JDBC reader, for example ``driver``, ``customSchema`` or
    ``sessionInitStatement``. ``max_connections`` limits the number of concurrent read tasks. Fields
    that may contain secrets are excluded from ``repr``.
    """

    url: str = field(repr=False)
    table: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    fetch_size: int = FETCH_SIZE
    max_connections: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        get_dialect(self.url)

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the URL."""
        return get_dialect(self.url)

    @property
    def properties(self) -> dict[str, str]:
        """JDBC reader options. Timestamps are read as stored in the database, without a time zone."""
        settings = {
            "user": self.user,
            "password": self.password,
            "fetchsize": self.fetch_size,
            "preferTimestampNTZ": "true",
            **self.options,
        }
        return {key: str(value) for key, value in settings.items() if value is not None}

    def with_query(self, sql: str) -> JdbcSource:
        """Return a source for another query against the same database."""
        options = {k: v for k, v in self.options.items() if k.lower() != "customschema"}
        return replace(self, table=f"({sql}) q", options=options)

    def where(self, predicate: str) -> JdbcSource:
        """Return this source filtered by a SQL predicate."""
        return replace(self, table=f"(SELECT * FROM {self.table} WHERE {predicate}) w")


def scan_jdbc(spark: SparkSession, source: JdbcSource) -> DataFrame:
    """Read the full table over a single connection, using the schema reported by the database."""
    return spark.read.jdbc(source.url, source.table, properties=source.properties)


def count_jdbc(
    spark: SparkSession, source: JdbcSource, predicate: str = _ALL_ROWS
) -> int:
    """Count the rows matching a SQL predicate, pushing the count down to the database."""
    query = f"SELECT COUNT(*) AS n_rows FROM {source.table} WHERE {predicate}"
    return int(scan_jdbc(spark, source.with_query(query)).collect()[0][0])


def with_compatible_types(source: JdbcSource, target_df: DataFrame) -> JdbcSource:
    """Return ``source`` configured to use ``target_df``'s types for columns that cannot be safely cast.

    An Oracle ``NUMBER`` is read as ``decimal(38,10)`` regardless of its values, while the lake column
    is often ``bigint`` or ``double``. The database then converts values on read and may round them.
    """
    field_pairs = zip(
        scan_jdbc(target_df.sparkSession, source).schema, target_df.schema
    )
    type_overrides = [
        StructField(source_field.name, target_field.dataType)
        for source_field, target_field in field_pairs
        if not can_safely_cast(source_field.dataType, target_field.dataType)
    ]
    if not type_overrides:
        return source
    return replace(
        source,
        options={**source.options, "customSchema": StructType(type_overrides).toDDL()},
    )


def scan_jdbc_where(
    spark: SparkSession, source: JdbcSource, predicates: Sequence[str]
) -> DataFrame:
    """Read the rows matching each SQL predicate, with one partition per predicate in the given order."""
    _log.info("reading %s in %d parts", source.table, len(predicates))
    _log.debug("conditions: %s", predicates)
    df = spark.read.jdbc(
        source.url,
        source.table,
        predicates=list(predicates) or [_NO_ROWS],
        properties=source.properties,
    )
    return df if source.max_connections is None else df.coalesce(source.max_connections)


def scan_jdbc_windows(
    spark: SparkSession,
    source: JdbcSource,
    time_column: str,
    windows: Iterable[TimeWindow],
) -> DataFrame:
    """Read rows whose ``time_column`` falls in any of the disjoint ``windows``, one partition per window."""
    time_field = get_time_field(scan_jdbc(spark, source), time_column)
    return scan_jdbc_where(
        spark,
        source,
        [window_condition(source.dialect, time_field, window) for window in windows],
    )


def scan_jdbc_window(
    spark: SparkSession,
    source: JdbcSource,
    time_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
    num_splits: int = WINDOW_SPLITS,
) -> DataFrame:
    """Read rows with ``start <= time_column <= end`` in up to ``num_splits`` partitions of equal duration.

    With one split, the read is a single statement and therefore a consistent snapshot.
    """
    if num_splits < 1:
        raise ValueError(f"at least one split is required, got {num_splits}")
    window = TimeWindow.between(start, end)
    stride = (window.end - window.start) / num_splits
    split_points = {
        (window.start + stride * index).replace(microsecond=0)
        for index in range(1, num_splits)
    }
    boundaries = [
        window.start,
        *sorted(point for point in split_points if window.start < point < window.end),
    ]
    subwindows = [
        TimeWindow(lower, upper, closed=False)
        for lower, upper in zip(boundaries, boundaries[1:])
    ]
    return scan_jdbc_windows(
        spark,
        source,
        time_column,
        [*subwindows, TimeWindow(boundaries[-1], window.end)],
    )


def scan_jdbc_day_slices(
    spark: SparkSession,
    source: JdbcSource,
    time_column: str,
    start: DateTimeLike,
    end: DateTimeLike,
    slice_days: int,
) -> DataFrame:
    """Read rows with ``start <= time_column < end``, one partition per slice of ``slice_days`` days."""
    slices = DaySlices.between(start, end, slice_days)
    return scan_jdbc_windows(
        spark, source, time_column, map(slices.window_of, range(len(slices)))
    )


def scan_jdbc_ranges(
    spark: SparkSession, source: JdbcSource, split_column: str, boundaries: Iterable
) -> DataFrame:
    """Read the full table, range-partitioned on a numeric, string or time column, plus a partition for nulls."""
    split_field = get_split_field(scan_jdbc(spark, source), split_column)
    return scan_jdbc_where(
        spark, source, range_conditions(source.dialect, split_field, boundaries)
    )


def scan_jdbc_composite_ranges(
    spark: SparkSession,
    source: JdbcSource,
    split_columns: Keys,
    boundaries: Iterable[tuple],
) -> DataFrame:
    """Read the full table, range-partitioned on several columns to split skewed values of the first.

    Rows with a null in any split column are read in one final partition.
    """
    source_df = scan_jdbc(spark, source)
    split_fields = [
        get_split_field(source_df, name)
        for name in resolve_keys(source_df, split_columns)
    ]
    return scan_jdbc_where(
        spark, source, composite_conditions(source.dialect, split_fields, boundaries)
    )


def scan_jdbc_key_probe(
    spark: SparkSession, source: JdbcSource, key_column: str, limit: int = PROBE_ROWS
) -> DataFrame:
    """Read ``key_column`` from up to ``limit`` arbitrary rows.

    The limit is written into the SQL because Spark would not push it down.
    """
    quoted_name = source.dialect.name(
        resolve_column_name(scan_jdbc(spark, source), key_column)
    )
    query = source.dialect.first_rows(quoted_name, source.table, limit)
    return scan_jdbc(spark, source.with_query(query))


def get_time_field(df: DataFrame, time_column: str) -> StructField:
    """Return the schema field for ``time_column``, raising ``ValueError`` unless it is a date or timestamp."""
    time_field = df.schema[resolve_column_name(df, time_column)]
    if not isinstance(time_field.dataType, TIME_TYPES):
        raise ValueError(
            f"column {time_field.name} is {time_field.dataType.simpleString()}, not a date or timestamp"
        )
    return time_field


def window_condition(
    dialect: Dialect, time_field: StructField, window: TimeWindow
) -> str:
    """Build a SQL predicate matching rows whose ``time_field`` falls in ``window``."""
    quoted_name = dialect.name(time_field.name)
    lower, upper = map(dialect.literal, window.bounds(time_field.dataType))
    return f"{quoted_name} >= {lower} AND {quoted_name} {'<=' if window.closed else '<'} {upper}"


def range_conditions(
    dialect: Dialect, split_field: StructField, boundaries: Iterable
) -> list[str]:
    """Build a SQL predicate for each range of ``split_field`` defined by ``boundaries``, with nulls last."""
    sorted_boundaries = sort_boundaries(boundaries, split_field.dataType)
    return composite_conditions(
        dialect, [split_field], [(value,) for value in sorted_boundaries]
    )


def composite_conditions(
    dialect: Dialect, split_fields: Sequence[StructField], boundaries: Iterable[tuple]
) -> list[str]:
    """Build a SQL predicate for each range between boundaries on one or more columns, with nulls last.

    Boundaries are sorted on the Spark side but evaluated by the database, whose collation may order
    strings differently. Ranges on string columns therefore use every earlier boundary as a lower
    bound, not just the previous one, which keeps them disjoint under any collation.
    """
    quoted_names = [dialect.name(split_field.name) for split_field in split_fields]
    portable_bounds = sorted(
        {tuple(bound) for bound in boundaries if all(map(_is_portable, bound))}
    )
    sql_bounds = [
        list(zip(quoted_names, map(dialect.literal, bound), strict=True))
        for bound in portable_bounds
    ]
    if not sql_bounds:
        return [_ALL_ROWS]
    has_text = any(
        isinstance(split_field.dataType, TEXT_TYPES) for split_field in split_fields
    )
    predicates = []
    for index in range(len(sql_bounds) + 1):
        lower_bounds = sql_bounds[:index] if has_text else sql_bounds[:index][-1:]
        terms = [_tuple_comparison_sql(bound, ">=") for bound in lower_bounds]
        terms += [
            _tuple_comparison_sql(bound, "<") for bound in sql_bounds[index : index + 1]
        ]
        terms += [f"{name} IS NOT NULL" for name in quoted_names[1:]]
        predicates.append(" AND ".join(terms))
    return [*predicates, " OR ".join(f"{name} IS NULL" for name in quoted_names)]


def _tuple_comparison_sql(bound: Sequence[tuple[str, str]], operator: str) -> str:
    """Expand ``(a, b) < (x, y)`` or ``>=`` into scalar comparisons, with an index-friendly bound on ``a``."""
    (name, value), *rest = bound
    if not rest:
        return f"{name} {operator} {value}"
    strict_op = operator[0]
    return f"{name} {strict_op}= {value} AND ({name} {strict_op} {value} OR {_tuple_comparison_sql(rest, operator)})"


def _is_portable(boundary: object) -> bool:
    """Return whether every supported database can compare against ``boundary`` as a literal.

    Oracle treats empty strings as null, PostgreSQL rejects NUL characters, and SQL has no literal
    for NaN or infinity. Dropping a boundary is safe, as it only merges adjacent ranges.
    """
    if isinstance(boundary, str):
        return boundary != "" and "\0" not in boundary
    return (
        math.isfinite(boundary) if isinstance(boundary, float) else boundary is not None
    )

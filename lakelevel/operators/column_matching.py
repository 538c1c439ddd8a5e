"""Match source columns to lake columns using only their values.

The overlap of two columns is the Jaccard similarity of their distinct values. All overlaps are computed
exactly, with one shuffle of each table's distinct values. Only the overlap matrix is collected to the
driver, which finds the one-to-one assignment that maximizes the total overlap.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType

from lakelevel.functions.assignment import find_stable_assignments
from lakelevel.functions.equality import to_comparable
from lakelevel.functions.names import column
from lakelevel.functions.types import FLOAT_TYPES, common_type

MARGIN = Fraction(1, 20)


class ColumnMatch(NamedTuple):
    """A source column with its matched lake column and overlap, both None if there is no clear match."""

    source_column: str
    lake_column: str | None = None
    overlap: float | None = None


class AmbiguousColumnsError(ValueError):
    """Raised when the source columns in ``refused`` have no clear match; ``matches`` holds all results."""

    def __init__(self, matches: list[ColumnMatch]):
        self.matches = matches
        self.refused = [
            match.source_column for match in matches if match.lake_column is None
        ]
        super().__init__(f"no lake column is clearly that of {', '.join(self.refused)}")


def align_by_values(
    source: DataFrame, lake: DataFrame, margin: Fraction = MARGIN
) -> DataFrame:
    """Rename and reorder lake columns to match the source by value, for positional comparison."""
    return align_by_matches(match_columns(source, lake, margin), lake)


def align_by_matches(matches: list[ColumnMatch], lake: DataFrame) -> DataFrame:
    """Select the matched lake columns under their source names, or raise :class:`AmbiguousColumnsError`."""
    if any(match.lake_column is None for match in matches):
        raise AmbiguousColumnsError(matches)
    return lake.select(
        *[column(match.lake_column).alias(match.source_column) for match in matches]
    )


def match_columns(
    source: DataFrame, lake: DataFrame, margin: Fraction = MARGIN
) -> list[ColumnMatch]:
    """Match each source column on which all assignments within ``margin`` of the optimum agree.

    Column names, positions and duplicate rows are ignored. Empty or all-null columns are never matched.
    """
    overlaps = compute_column_overlaps(source, lake)
    matches = [ColumnMatch(name) for name in source.columns]
    lake_families = _group_columns_by_type(lake)
    for family, rows in _group_columns_by_type(source).items():
        cols = lake_families[family]
        for row, col in find_stable_assignments(
            [[overlaps[i][j] for j in cols] for i in rows], margin
        ).items():
            i, j = rows[row], cols[col]
            matches[i] = ColumnMatch(
                source.columns[i], lake.columns[j], float(overlaps[i][j])
            )
    return matches


def compute_column_overlaps(source: DataFrame, lake: DataFrame) -> list[list[Fraction]]:
    """Compute the Jaccard similarity of distinct non-null values for each source and lake column pair.

    The overlap is 0 unless the columns are both integer, both floating-point, both decimal, or the same type.
    Numbers compare by exact value, NaN equals NaN, and 0.0 equals -0.0.
    """
    n_source = len(source.columns)
    lake_families = _group_columns_by_type(lake)
    shared = [
        family for family in _group_columns_by_type(source) if family in lake_families
    ]
    counts = defaultdict(int)
    if shared:
        values = _unpivot_distinct_values(source, shared, 0).union(
            _unpivot_distinct_values(lake, shared, n_source)
        )
        column_sets = values.groupBy(*values.columns[1:]).agg(
            sort_array(collect_set("holder")).alias("holders")
        )
        pairs = (
            column_sets.groupBy("holders").count().withColumn("i", explode("holders"))
        )
        pairs = pairs.withColumn("j", explode("holders")).where(
            f"i = j OR (i < {n_source} AND j >= {n_source})"
        )
        counts.update(
            ((i, j), n)
            for i, j, n in pairs.groupBy("i", "j").agg(F.sum("count")).collect()
        )
    return [
        [
            Fraction(counts[i, j], max(counts[i, i] + counts[j, j] - counts[i, j], 1))
            for j in range(n_source, n_source + len(lake.columns))
        ]
        for i in range(n_source)
    ]


def _group_columns_by_type(df: DataFrame) -> dict[str, list[int]]:
    """Group column positions by type family. Columns in the same family are comparable."""
    numeric_types = {
        "integer": IntegralType,
        "floating": FLOAT_TYPES,
        "decimal": DecimalType,
    }
    families = defaultdict(list)
    for position, data_type in enumerate(field.dataType for field in df.schema):
        if common_type(data_type, data_type) is not None:
            family_names = (
                name
                for name, type_class in numeric_types.items()
                if isinstance(data_type, type_class)
            )
            families[next(family_names, data_type.simpleString())].append(position)
    return families


def _unpivot_distinct_values(
    df: DataFrame, shared_families: list[str], column_offset: int
) -> DataFrame:
    """Unpivot to distinct rows with the column index in ``holder`` and one value column per type family."""
    families = _group_columns_by_type(df)
    positional_df = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    normalized = [
        _exact(F.col(field.name), field.dataType) for field in positional_df.schema
    ]
    nulls = {
        family: when(lit(False), normalized[families[family][0]])
        for family in shared_families
    }
    structs = [
        struct(
            when(normalized[position].isNotNull(), column_offset + position).alias(
                "holder"
            ),
            *[
                value.alias(f"slot{n}")
                for n, value in enumerate(
                    (nulls | {family: normalized[position]}).values()
                )
            ],
        )
        for family in shared_families
        for position in families[family]
    ]
    return (
        positional_df.select(inline(array(*structs)))
        .where(F.col("holder").isNotNull())
        .distinct()
    )


def _exact(value: Column, data_type: DataType) -> Column:
    """Cast ``value`` to its family's canonical type. Decimals are split, as no decimal type holds all others."""
    if isinstance(data_type, IntegralType):
        return value.cast("long")
    if isinstance(data_type, FLOAT_TYPES):
        return value.cast("double")
    if isinstance(data_type, DecimalType):
        fraction = value % 1
        parts = (value - fraction).cast("decimal(38,0)").alias("whole"), fraction.cast(
            "decimal(38,38)"
        ).alias("rest")
        return when(value.isNotNull(), struct(*parts))
    return to_comparable(value, data_type)

"""Source-to-lake reconciliation by key, by day or by any other grouping.

Every report counts the copies of each distinct row once and then only aggregates, so each table is
shuffled once and no skewed key or heavily duplicated row can overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from lakelevel.functions.equality import all_not_null
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    resolve_column_name,
    resolve_keys,
)
from lakelevel.functions.numbers import total
from lakelevel.operators.compare import count_copies, prefilter_rows, with_types_of
from lakelevel.operators.windows import day_of


def count_row_copies(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Return each distinct row from either table with its ``source_copies`` and ``lake_copies`` counts."""
    return count_copies(source_copies=source, lake_copies=lake)


def source_rows() -> Column:
    """Return an aggregate over :func:`count_row_copies` that counts source rows."""
    return total("source_copies").alias("source_rows")


def unmatched_row_count(condition: Column | None = None) -> Column:
    """Return an aggregate over :func:`count_row_copies` that counts the rows a full-table sync would stage."""
    is_unmatched = col("lake_copies") == 0
    return total(
        "source_copies", is_unmatched if condition is None else is_unmatched & condition
    )


def count_rows_per_key(copies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate :func:`count_row_copies` by key. ``*_rows`` include duplicates; ``*_versions`` do not."""
    return copies_df.groupBy(*columns(keys)).agg(
        source_rows(),
        total("lake_copies").alias("lake_rows"),
        unmatched_row_count().alias("unmatched_rows"),
        count_if(col("source_copies") > 0).alias("source_versions"),
        count_if(col("lake_copies") == 0).alias("unmatched_versions"),
    )


def classify_changes(source: DataFrame, lake: DataFrame, keys: Keys) -> DataFrame:
    """Classify each key in either table as ``new``, ``deleted``, ``unchanged`` or ``changed``.

    A key is unchanged if the lake contains all of its source rows, even if it also has older versions.
    """
    keys = resolve_keys(source, keys)
    change_type = (
        when(col("lake_rows") == 0, "new")
        .when(col("source_rows") == 0, "deleted")
        .when(col("unmatched_rows") == 0, "unchanged")
        .otherwise("changed")
    )
    return count_rows_per_key(count_row_copies(source, lake), keys).select(
        *columns(keys), change_type.alias("change_type"), "source_rows", "lake_rows"
    )


def reconcile_daily(
    source: DataFrame, lake: DataFrame, keys: Keys, date_column: str
) -> DataFrame:
    """Count source, lake, missing, stale and extra rows per ``op_day``.

    A source row is missing if its key is not in the lake, and stale if the lake has the key but no
    identical row. A lake row is extra if its key is not in the source.
    """
    keys = resolve_keys(source, keys)
    day = day_of(source, date_column)
    key_counts_df = count_rows_per_key(
        count_row_copies(source, lake).withColumn("op_day", day), [*keys, "op_day"]
    )
    source_count = col("source_rows")
    lake_count = col("lake_rows")
    if resolve_column_name(source, date_column) not in keys:
        key_window = Window.partitionBy(*columns(keys))
        source_count = F.sum(source_count).over(key_window)
        lake_count = F.sum(lake_count).over(key_window)
    return (
        key_counts_df.withColumns(
            {"in_source": source_count > 0, "in_lake": lake_count > 0}
        )
        .groupBy("op_day")
        .agg(
            total("source_rows").alias("source_rows"),
            total("lake_rows").alias("lake_rows"),
            total("source_rows", ~col("in_lake")).alias("missing_rows"),
            total("unmatched_rows", col("in_lake")).alias("stale_rows"),
            total("lake_rows", ~col("in_source")).alias("extra_rows"),
        )
    )


def compute_coverage_by_owner(
    source: DataFrame,
    lake: DataFrame,
    owners: DataFrame,
    member_column: str,
    owner_column: str,
    member_grain: str,
) -> DataFrame:
    """Compute the fraction of source rows present in the lake per member, per owner and in total.

    ``owners`` is a lookup table with one row per ``member_column`` value, for example mapping each
    line to its carrier. It is joined only after aggregation. ``grain`` is ``member_grain``, the owner
    column's name, or ``total``.
    """
    member_column = resolve_column_name(source, member_column)
    owner_column = resolve_column_name(owners, owner_column)
    member_counts_df = (
        count_row_copies(source, lake)
        .where(col("source_copies") > 0)
        .groupBy(column(member_column))
        .agg(source_rows(), unmatched_row_count().alias("unmatched_rows"))
    )
    joined_df = member_counts_df.join(
        owners.select(
            column(resolve_column_name(owners, member_column)).alias(member_column),
            column(owner_column),
        ),
        member_column,
        "left",
    )
    grain = (
        when(grouping(column(member_column)) == 0, member_grain)
        .when(grouping(column(owner_column)) == 0, owner_column)
        .otherwise("total")
    )
    source_count = col("source_rows")
    unmatched_count = col("unmatched_rows")
    return (
        joined_df.rollup(column(owner_column), column(member_column))
        .agg(
            grain.alias("grain"),
            total(source_count).alias("rows"),
            total(unmatched_count).alias("unmatched"),
        )
        .withColumnsRenamed({"rows": "source_rows", "unmatched": "unmatched_rows"})
        .where(source_count > 0)
        .select(
            "grain",
            *columns([owner_column, member_column]),
            source_count,
            unmatched_count,
        )
        .withColumn("coverage", (source_count - unmatched_count) / source_count)
    )


def find_copy_count_mismatches(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Find rows present in both tables with different duplicate counts, which no sync can detect."""
    source_copies = col("source_copies")
    lake_copies = col("lake_copies")
    mismatched_df = count_row_copies(source, lake).where(
        (source_copies > 0) & (lake_copies > 0) & (source_copies != lake_copies)
    )
    return with_types_of(mismatched_df, source)


def compare_match_rules(source: DataFrame, lake: DataFrame, keys: Keys) -> DataFrame:
    """Count the rows that each match rule (``key``, ``key_null_safe``, ``full_row``) would stage."""
    keys = resolve_keys(source, keys)
    key_counts_df = count_rows_per_key(count_row_copies(source, lake), keys)
    has_null_key = ~all_not_null(keys)
    missing_from_lake = col("lake_rows") == 0

    def build_rule_metrics(
        rule: str, rows_column: str, versions_column: str, condition: Column
    ) -> Column:
        return struct(
            lit(rule).alias("match_rule"),
            total(rows_column, condition).alias("unmatched_rows"),
            total(versions_column, condition).alias("distinct_rows"),
            total(rows_column, condition & has_null_key).alias("null_key_rows"),
        )

    rule_metrics = array(
        build_rule_metrics(
            "key", "source_rows", "source_versions", missing_from_lake | has_null_key
        ),
        build_rule_metrics(
            "key_null_safe", "source_rows", "source_versions", missing_from_lake
        ),
        build_rule_metrics(
            "full_row", "unmatched_rows", "unmatched_versions", lit(True)
        ),
    )
    return key_counts_df.agg(rule_metrics.alias("outcomes")).select(inline("outcomes"))


def audit_staging(staging: DataFrame, source: DataFrame, lake: DataFrame) -> DataFrame:
    """Return each distinct staged row with its ``n_copies`` and ``status``.

    The status is ``loaded`` if the row is in the lake, ``pending`` if it is only in the source, and
    ``obsolete`` if it is in neither.
    """
    copies_df = count_copies(
        n_copies=staging,
        __in_source=prefilter_rows(source, staging),
        __in_lake=prefilter_rows(lake, staging),
    )
    status = (
        when(col("__in_lake") > 0, "loaded")
        .when(col("__in_source") > 0, "pending")
        .otherwise("obsolete")
    )
    staged_df = copies_df.where(col("n_copies") > 0).withColumn("status", status)
    return with_types_of(staged_df.drop("__in_source", "__in_lake"), staging)

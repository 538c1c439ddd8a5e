"""Erase all data about given subjects from a lake and prevent later syncs from re-ingesting it.

The subjects are first recorded in an append-only suppression list, because once rows are erased the
data no longer shows which records belonged to whom. The list has one column per subject type and one
non-null value per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from lakelevel.functions.equality import any_of
from lakelevel.functions.names import Keys, column, columns, resolve_column_name
from lakelevel.functions.numbers import total
from lakelevel.operators.compare import anti_join_full_row, distinct_new_rows, union_all
from lakelevel.operators.skew import lookup_join
from lakelevel.plans.reads import Source, open_source, read_whole
from lakelevel.scratch import materialize, scratch_scope
from lakelevel.sources import publish
from lakelevel.sources.catalog import check_append, ensure_table
from lakelevel.sources.tables import append_delta

_BARRED = "__barred"
_COUNTS = ["rows_before", "rows_erased", "rows_appended", "rows_after"]


@dataclass(frozen=True)
class ErasureTarget:
    """A table to erase from; ``renamed`` maps suppression list columns to its columns where the names differ."""

    table: str
    renamed: Mapping[str, str] = field(default_factory=dict)


def add_to_suppression_list(
    suppression_table: str, subjects: Sequence[DataFrame]
) -> int:
    """Add the values of single-column DataFrames to the suppression list and return how many were new.

    The table is created with these columns if it does not exist. Nulls are ignored.
    """
    spark = subjects[0].sparkSession
    subjects_df = union_all([df.dropna() for df in subjects])
    ensure_table(spark, suppression_table, subjects_df.schema)
    existing_df = spark.table(suppression_table)
    return append_delta(
        distinct_new_rows(union_all([existing_df.limit(0), subjects_df]), existing_df),
        suppression_table,
    )


def drop_suppressed_rows(
    rows: DataFrame,
    suppression_table: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Drop the rows that reference any subject on the suppression list."""
    return (
        _flag_suppressed_rows(rows, suppression_table, column_mapping or {})
        .where(~col(_BARRED))
        .drop(_BARRED)
    )


def erase(spark: SparkSession, target: ErasureTarget, suppression_table: str) -> int:
    """Rewrite a table without its suppressed rows and return the number of rows erased.

    Only affected partitions are rewritten, so a rerun does just the remaining work. Replaced files are
    deleted if this run wrote them; ``publish.list_superseded_files`` lists the rest for authorized cleanup.
    Earlier snapshots of the table still contain the rows until ``Snapshots.expire`` removes them.
    """
    table = target.table
    flagged_df = _flag_suppressed_rows(
        spark.table(table), suppression_table, target.renamed
    )
    partition_columns = (
        [publish.partition_column(spark, table)]
        if publish.is_partitioned(spark, table)
        else []
    )
    suppressed_counts = (
        flagged_df.where(_BARRED)
        .groupBy(*columns(partition_columns))
        .agg(count("*"))
        .collect()
    )
    n_erased = sum(row[-1] for row in suppressed_counts)
    retained_df = flagged_df.where(~col(_BARRED)).drop(_BARRED)
    if n_erased and partition_columns:
        affected = [row[0] for row in suppressed_counts]
        publish.replace_partitions(
            publish.filter_partitions(retained_df, partition_columns[0], affected),
            table,
            affected,
        )
    elif n_erased:
        publish.replace_table(retained_df, table)
    publish.expire_versions(spark, table)
    return n_erased


@scratch_scope()
def erase_and_sync(
    spark: SparkSession,
    suppression_table: str,
    source: Source,
    lake: ErasureTarget,
    staging: ErasureTarget,
    other_targets: Sequence[ErasureTarget],
    split_column: Keys,
    report: str,
    report_by: str,
) -> None:
    """Run :func:`erase` on all targets, stage unsuppressed source rows missing from the lake, and report the counts.

    This run's ``rows_before``, ``rows_erased``, ``rows_appended`` and ``rows_after`` are appended to ``report``,
    grouped by ``table_name`` and the suppression list column ``report_by``. ``rows_after`` is read back from
    the written tables.
    """
    check_append(open_source(spark, source), staging.table)
    targets = [*other_targets, lake, staging]

    def count_by_subject(
        rows: DataFrame, target: ErasureTarget, **conditions: str
    ) -> DataFrame:
        table_name = lit(target.table.rpartition(".")[2]).alias("table_name")
        subject = column(
            resolve_column_name(rows, target.renamed.get(report_by, report_by))
        ).alias(report_by)
        return rows.groupBy(table_name, subject).agg(
            *[count_if(expr(c)).alias(n) for n, c in conditions.items()]
        )

    counts_before = [
        count_by_subject(
            _flag_suppressed_rows(spark.table(t.table), suppression_table, t.renamed),
            t,
            rows_before="true",
            rows_erased=_BARRED,
        )
        for t in targets
    ]
    count_dfs = [materialize(union_all(counts_before))]
    for target in targets:
        erase(spark, target, suppression_table)

    lake_df = spark.table(lake.table)
    allowed_df = read_whole(
        spark,
        source,
        split_column,
        lake_df,
        narrow=lambda rows: drop_suppressed_rows(rows, suppression_table),
    )
    unmatched_df = materialize(anti_join_full_row(allowed_df, lake_df))
    append_delta(unmatched_df, staging.table)

    count_dfs.append(
        count_by_subject(
            unmatched_df, ErasureTarget(staging.table), rows_appended="true"
        )
    )
    count_dfs += [
        count_by_subject(spark.table(target.table), target, rows_after="true")
        for target in targets
    ]
    report_df = (
        union_all(count_dfs)
        .groupBy("table_name", column(report_by))
        .agg(*[total(n).alias(n) for n in _COUNTS])
    )
    ensure_table(spark, report, report_df.schema)
    append_delta(report_df, report)


def _flag_suppressed_rows(
    rows: DataFrame, suppression_table: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Flag the rows that reference any subject on the suppression list.

    Each subject type is counted separately, so a small lookup (a few lines) is broadcast even when
    another (many trips) is too large.
    """
    suppression_df = rows.sparkSession.table(suppression_table)
    flagged_df = rows
    flags = []
    for subject_column, n_values in zip(
        suppression_df.columns,
        suppression_df.agg(*map(count, columns(suppression_df.columns))).first(),
    ):
        join_key = resolve_column_name(
            rows, column_mapping.get(subject_column, subject_column)
        )
        flags.append(f"{_BARRED}{len(flags)}")
        lookup_df = suppression_df.where(column(subject_column).isNotNull()).select(
            column(subject_column).alias(join_key), lit(1).alias(flags[-1])
        )
        flagged_df = lookup_join(
            flagged_df,
            lookup_df,
            [join_key],
            "left",
            sample_from=rows,
            n_lookup=n_values,
        )
    return flagged_df.withColumn(
        _BARRED, any_of(col(flag).isNotNull() for flag in flags)
    ).drop(*flags)

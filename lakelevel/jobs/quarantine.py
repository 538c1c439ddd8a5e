"""Load jobs that validate rows and quarantine the invalid ones with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from lakelevel.functions.equality import to_comparable, all_not_null
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    resolve_column_name,
    resolve_keys,
)
from lakelevel.jobs.levelling import COPY_CHANGE, net_changes
from lakelevel.operators.compare import anti_join_full_row
from lakelevel.operators.skew import flag_matches, filter_possible_matches, repeat_rows
from lakelevel.scratch import materialize, scratch_scope
from lakelevel.sources.catalog import check_table_absent, check_append, ensure_table
from lakelevel.sources.dumps import DumpFormat
from lakelevel.sources.tables import append_delta, sink_append, sink_create

OK = "ok"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key check: rows whose non-null ``name`` value is missing from ``parent`` get ``verdict``."""

    name: str
    parent: DataFrame
    verdict: str
    parent_column: str | None = None


def with_validation_verdicts(
    rows: DataFrame, source: DataFrame, keys: Keys, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Add a ``verdict`` column with the first failed check to ``rows``, a subset of ``source``.

    The order is ``null_key``, ``conflicting_key`` (the source has different rows with the same key), then
    each foreign key's verdict. Rows that pass every check get ``ok``. ``rows`` is read several times.
    """
    keys = resolve_keys(rows, keys)
    row_struct = to_comparable(struct(*columns(source.columns)), source.schema)
    conflicts_df = (
        filter_possible_matches(source.where(all_not_null(keys)), rows, keys)
        .groupBy(*columns(keys))
        .agg((F.min(row_struct) != F.max(row_struct)).alias("__differ"))
        .where("__differ")
    )
    flagged_df = flag_matches(rows, conflicts_df, keys, "__conflict")
    verdict = when(~all_not_null(keys), "null_key").when(
        col("__conflict"), "conflicting_key"
    )
    for i, fk in enumerate(foreign_keys):
        fk_column = resolve_column_name(rows, fk.name)
        match_flag = f"__known{i}"
        parent_key = column(
            resolve_column_name(fk.parent, fk.parent_column or fk_column)
        ).alias(fk_column)
        flagged_df = flag_matches(
            flagged_df,
            fk.parent.select(parent_key),
            [fk_column],
            match_flag,
            sample_from=rows,
        )
        verdict = verdict.when(
            column(fk_column).isNotNull() & ~col(match_flag), fk.verdict
        )
    return flagged_df.select(
        *columns(rows.columns), verdict.otherwise(OK).alias("verdict")
    )


@scratch_scope()
def sync_with_quarantine(
    source: DataFrame,
    lake: DataFrame,
    staging: str,
    quarantine: str,
    keys: Keys,
    foreign_keys: Sequence[ForeignKey] = (),
) -> tuple[int, int]:
    """Stage the valid new and changed rows, quarantine the invalid ones, and return both counts.

    Verdicts are materialized before either table is written, so each row lands in exactly one. The
    quarantine table is created on first use, is written first, and receives only the copies it is
    missing, so a retry after a failure between the two writes creates no duplicates.
    """
    check_append(source, staging)
    changed_df = materialize(anti_join_full_row(source, lake).hint("rebalance"))
    validated_df = materialize(
        with_validation_verdicts(changed_df, source, keys, foreign_keys)
    )
    is_valid = col("verdict") == OK
    n_quarantined = _append_to_quarantine(validated_df.where(~is_valid), quarantine)
    return (
        sink_append(validated_df.where(is_valid).drop("verdict"), staging),
        n_quarantined,
    )


@scratch_scope()
def load_dump(
    lines: DataFrame, dump_format: DumpFormat, target: str, quarantine: str
) -> tuple[int, int]:
    """Create ``target`` from a dump's valid lines, quarantine the malformed ones, and return both counts."""
    check_table_absent(lines.sparkSession, target)
    parsed_df = materialize(dump_format.parse(lines))
    n_quarantined = _append_to_quarantine(dump_format.bad_lines(parsed_df), quarantine)
    return sink_create(dump_format.good_rows(parsed_df), target), n_quarantined


def _append_to_quarantine(rows: DataFrame, quarantine: str) -> int:
    """Append ``rows`` idempotently, writing only the copies of each row beyond those already quarantined."""
    spark = rows.sparkSession
    ensure_table(spark, quarantine, rows.schema)
    missing_df = net_changes(spark.table(quarantine), rows).where(col(COPY_CHANGE) > 0)
    return append_delta(repeat_rows(missing_df, COPY_CHANGE), quarantine)

"""Change data capture between table snapshots, and incrementally maintained rollups.

A snapshot's manifest already identifies added and removed files, and its deletion vectors identify deleted rows.
No full comparison is needed, so the cost scales with the size of the change, whichever job committed it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType

from lakelevel.functions.equality import any_of
from lakelevel.functions.names import column, columns, get_column_type
from lakelevel.jobs.levelling import net_changes
from lakelevel.operators.skew import lookup_join, filter_possible_matches
from lakelevel.scratch import materialize_counted, scratch_scope
from lakelevel.sources.deletion_vectors import ADDRESS
from lakelevel.sources.snapshots import Commit, Snapshots

N_ROWS = "n_rows"


@dataclass(frozen=True)
class Rollup:
    """A grouped aggregation of ``n_rows`` and sums. ``groups`` and ``sums`` map column names to SQL expressions.

    Null is a valid group key and counts as zero in sums. Expressions must be deterministic. Only integers and
    decimals can be summed, because floats would accumulate rounding errors when deleted rows are subtracted.
    """

    groups: Mapping[str, str]
    sums: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        names = [name.lower() for name in (*self.groups, *self.figures)]
        if not self.groups or len(set(names)) < len(names):
            raise ValueError(
                f"a rollup needs a group, and column names that differ from each other and {N_ROWS}"
            )

    @property
    def figures(self) -> list[str]:
        """The names of the measure columns."""
        return [N_ROWS, *self.sums]

    def terms(self, df: DataFrame, sign: int = 1) -> DataFrame:
        """Return each row's contribution to its group's measures, negated if ``sign`` is negative."""
        expressions = {**self.groups, N_ROWS: "1", **self.sums}
        projected_df = df.select(
            *[expr(expression).alias(name) for name, expression in expressions.items()]
        )
        measures = {
            name: zeroifnull(column(name)).cast(_sum_type(projected_df, name))
            for name in self.figures
        }
        return projected_df.withColumns(
            {name: value if sign > 0 else -value for name, value in measures.items()}
        )

    def add_up(self, contributions_df: DataFrame) -> DataFrame:
        """Sum row contributions or partial aggregates by group, dropping groups whose measures are all zero."""
        sums = [F.sum(column(name)).alias(name) for name in self.figures]
        aggregated_df = contributions_df.groupBy(*columns(self.groups)).agg(*sums)
        return aggregated_df.where(any_of(column(name) != 0 for name in self.figures))


def changes_between(
    spark: SparkSession, table: str, since: int, until: int | None = None
) -> DataFrame:
    """Return distinct rows whose counts differ between snapshots, with ``copy_change`` (``until`` minus ``since``).

    ``until`` defaults to the current snapshot and may precede ``since``. Snapshot 0 is the empty table.
    Rows that were only rewritten, for example by compaction, are read but cancel out.
    """
    snapshots = _get_snapshots(spark, table)
    return net_changes(
        *snapshots.difference(
            table, since, snapshots.current if until is None else until
        )
    )


@scratch_scope()
def refresh_rollup(
    spark: SparkSession, table: str, rollup_table: str, rollup: Rollup
) -> int:
    """Refresh ``rollup_table`` to the current snapshot of ``table`` and return the number of groups written.

    Only rows inserted or deleted since the last refresh are aggregated, and only their groups are replaced. The
    snapshot is checkpointed in the same commit, so a retry never double-counts. A full refresh happens on the
    first run, after an expression changes, or if the checkpointed snapshot has expired.
    """
    source_snapshots = _get_snapshots(spark, table)
    rollup_snapshots = Snapshots.own(spark, rollup_table)
    rollup_snapshots.ensure_table(rollup_table, rollup.terms(spark.table(table)).schema)
    commit = rollup_snapshots.begin(f"follow {table}")
    definition = json.dumps(
        [source_snapshots.storage(table).table, dict(rollup.groups), dict(rollup.sums)]
    )
    since = commit.position(rollup_table, definition)
    until = source_snapshots.current
    if since == until:
        return 0
    if source_snapshots.keeps(since):
        deleted_df, inserted_df = source_snapshots.difference(table, since, until)
        n_groups = _apply_rollup_changes(
            commit,
            rollup_table,
            rollup,
            rollup.terms(deleted_df, -1).union(rollup.terms(inserted_df)),
        )
    else:
        n_groups = commit.replace(
            rollup_table,
            rollup.add_up(rollup.terms(source_snapshots.read(table, until))),
        ).count()
    commit.advance(rollup_table, definition, until)
    commit.publish()
    return n_groups


def _apply_rollup_changes(
    commit: Commit, rollup_table: str, rollup: Rollup, contributions_df: DataFrame
) -> int:
    changes_df, n_changes = materialize_counted(rollup.add_up(contributions_df))
    if not n_changes:
        return 0
    keys = list(rollup.groups)
    candidates_df = filter_possible_matches(
        commit.read(rollup_table, addresses=True), changes_df, keys
    )
    matched_df = lookup_join(
        candidates_df,
        changes_df.select(*columns(keys)),
        keys,
        "left_semi",
        null_safe=True,
        n_lookup=n_changes,
    )
    stale_df, n_stale = materialize_counted(matched_df)
    if n_stale:
        commit.withdraw(rollup_table, stale_df)
    return commit.append(
        rollup_table, rollup.add_up(changes_df.union(stale_df.drop(*ADDRESS)))
    )


def _get_snapshots(spark: SparkSession, table: str) -> Snapshots:
    if snapshots := Snapshots.of(spark, table):
        return snapshots
    raise ValueError(f"{table} has no snapshots to follow; let a set adopt it first")


def _sum_type(df: DataFrame, name: str) -> DataType:
    """Return a type for the column that summing will not widen further."""
    data_type = get_column_type(df, name)
    if isinstance(data_type, IntegralType):
        return LongType()
    if isinstance(data_type, DecimalType):
        return DecimalType(38, data_type.scale)
    raise ValueError(
        f"{name} ({data_type.simpleString()}) cannot be summed exactly; cast it to an integer or a decimal"
    )

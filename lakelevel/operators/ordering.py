"""Ranks and running aggregates that avoid sorting a whole table or a large group in a single task.

Rows are range-partitioned into blocks of similar size. Each block is sorted independently, and the
contribution of the other blocks is computed from one summary row per block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from lakelevel.functions.equality import all_of, any_of
from lakelevel.functions.names import column, columns
from lakelevel.functions.numbers import total
from lakelevel.operators.skew import find_hot_key_hashes
from lakelevel.scratch import create_local_dataframe, materialize

BLOCK = "__block"

Aggregate = tuple[Callable[[Column], Column], Column]

# How to combine the partial aggregate of a row's own block with that of the other blocks.
_COMBINE = {F.sum: lambda a, b: coalesce(a + b, a, b), F.min: least, F.max: greatest}


def into_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add a block id. Lower blocks hold only lower values.

    Rows with equal values share a block, so aggregate them first. Range boundaries are sampled, so
    the result is materialized to ensure that every later pass sees the same blocks.
    """
    partitioned = df.repartitionByRange(*columns(order_cols))
    return materialize(partitioned.withColumn(BLOCK, spark_partition_id()))


class RunningTotal:
    """The running total of the count column ``weight`` over a whole table, ordered by ``order_cols``."""

    def __init__(
        self,
        blocks: DataFrame,
        block_weights: Mapping[int, int],
        order_cols: Sequence[str],
        weight: str,
    ):
        """``blocks`` has block ids as from :func:`into_blocks`; ``block_weights`` maps each to its total weight."""
        self._rows = blocks
        self._order = list(order_cols)
        self._weight = weight
        self._blocks = sorted(block_weights)
        self._offsets = [0, *accumulate(block_weights[block] for block in self._blocks)]

    @classmethod
    def of(cls, df: DataFrame, order_cols: Sequence[str], weight: str) -> RunningTotal:
        """Build the running total for a table that is unique on ``order_cols``."""
        blocks = into_blocks(df, order_cols)
        return cls(
            blocks,
            dict(blocks.groupBy(BLOCK).agg(total(column(weight))).collect()),
            order_cols,
            weight,
        )

    @property
    def total(self) -> int:
        """The sum of all weights."""
        return self._offsets[-1]

    def rows(self, name: str) -> DataFrame:
        """Return every row, with the total weight of the preceding rows in the column ``name``."""
        offsets = self._frame(list(zip(self._blocks, self._offsets)), "__offset long")
        return (
            self._rows.withColumn(name, self._weight_before_in_block())
            .join(broadcast(offsets), BLOCK)
            .withColumn(name, column(name) + F.col("__offset"))
            .drop(BLOCK, "__offset")
        )

    def at_ranks(self, ranks: Sequence[int]) -> DataFrame:
        """Return the row at each given rank (1 to ``total``), sorting only the blocks that contain one.

        The result has ``rank_no`` (the 1-based position in ``ranks``), the ordering columns and
        ``rows_below``, the total weight of the preceding rows.
        """
        block_indices = [bisect_left(self._offsets, rank) - 1 for rank in ranks]
        target_rows = [
            (self._blocks[block_index], self._offsets[block_index], rank, rank_no)
            for rank_no, (block_index, rank) in enumerate(
                zip(block_indices, ranks), start=1
            )
        ]
        targets = self._frame(target_rows, "__offset long, __rank long, rank_no int")
        rows_below = F.col("__offset") + F.col("__before")
        return (
            self._rows.where(F.col(BLOCK).isin([block for block, *_ in target_rows]))
            .withColumn("__before", self._weight_before_in_block())
            .join(broadcast(targets), BLOCK)
            .where(
                F.col("__rank").between(
                    rows_below + 1, rows_below + column(self._weight)
                )
            )
            .select("rank_no", *columns(self._order), rows_below.alias("rows_below"))
        )

    def _weight_before_in_block(self) -> Column:
        window = _preceding_rows_window([BLOCK], columns(self._order))
        return coalesce(F.sum(column(self._weight)).over(window), lit(0))

    def _frame(self, block_rows: list[tuple], schema: str) -> DataFrame:
        return create_local_dataframe(
            self._rows.sparkSession, block_rows, f"{BLOCK} long, {schema}"
        )


@dataclass(frozen=True)
class OrderedGroups:
    """Running aggregates over grouped rows, ordered by columns that are unique within each group.

    Uses plain window functions when all groups are small. If there is a hot group, the rows are
    range-partitioned into blocks, and a group may then span several blocks.
    """

    _rows: DataFrame
    group: list[str]
    order: list[str]
    in_blocks: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        sample_from: DataFrame,
    ) -> OrderedGroups:
        """Group and order ``rows``. ``sample_from`` is a cheaper DataFrame used to detect hot groups."""
        if find_hot_key_hashes(sample_from, columns(group_cols)):
            return cls.spread(rows, group_cols, order_cols)
        return cls(rows, list(group_cols), list(order_cols), in_blocks=False)

    @classmethod
    def spread(
        cls, rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Partition ``rows`` into blocks without a skew check, for groups known to be few and large."""
        return cls(
            into_blocks(rows, [*group_cols, *order_cols]),
            list(group_cols),
            list(order_cols),
            in_blocks=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including the aggregate columns added so far."""
        return self._rows.drop(BLOCK)

    def with_preceding(self, **aggregates: Aggregate) -> OrderedGroups:
        """Add ``name=(F.sum | F.min | F.max, value)`` over the group's preceding rows (null if none)."""
        return self._scan(aggregates, asc)

    def with_following(self, **aggregates: Aggregate) -> OrderedGroups:
        """Add ``name=(F.sum | F.min | F.max, value)`` over the group's following rows (null if none)."""
        return self._scan(aggregates, desc)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows, preserving their grouping and order."""
        filtered = self._rows.where(condition)
        return replace(
            self, _rows=materialize(filtered) if self.in_blocks else filtered
        )

    def _scan(
        self, aggregates: dict[str, Aggregate], direction: Callable
    ) -> OrderedGroups:
        partition_cols = [*self.group, BLOCK] if self.in_blocks else self.group
        window = _preceding_rows_window(
            partition_cols, [direction(col) for col in columns(self.order)]
        )
        rows = self._rows.withColumns(
            {
                name: agg_func(value).over(window)
                for name, (agg_func, value) in aggregates.items()
            }
        )
        if not self.in_blocks:
            return replace(self, _rows=rows)
        join_condition = all_of(
            column(name).eqNullSafe(F.col("__place")[name]) for name in partition_cols
        )
        combined = {
            name: _COMBINE[agg_func](column(name), F.col("__carry")[name])
            for name, (agg_func, _) in aggregates.items()
        }
        joined = rows.join(
            broadcast(self._carries(aggregates, direction)), join_condition, "left"
        )
        return replace(
            self, _rows=joined.withColumns(combined).drop("__place", "__carry")
        )

    def _carries(
        self, aggregates: dict[str, Aggregate], direction: Callable
    ) -> DataFrame:
        """Return the aggregates carried over from prior blocks. At most one group per block has any."""
        key_cols = [*columns(self.group), F.col(BLOCK)]
        block_aggregates = self._rows.groupBy(*key_cols).agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            ]
        )
        window = _preceding_rows_window(self.group, [direction(BLOCK)])
        carry_cols = [
            agg_func(column(name)).over(window).alias(name)
            for name, (agg_func, _) in aggregates.items()
        ]
        return block_aggregates.select(
            struct(*key_cols).alias("__place"), struct(*carry_cols).alias("__carry")
        ).where(any_of(F.col("__carry")[name].isNotNull() for name in aggregates))


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[Column]
) -> WindowSpec:
    window = Window.partitionBy(*columns(partition_cols)).orderBy(*order_cols)
    return window.rowsBetween(Window.unboundedPreceding, -1)

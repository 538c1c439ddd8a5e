"""Band join: match rows whose values are within given distances, using an equi-join on grid cells.

Each cell is just over twice the distance wide, so in each column a row's matches are in its own cell or
the nearest adjacent one. Skewed cells are split into tiles that are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    xxhash64,
)

from lakelevel.functions.numbers import ceil_div, floor_div
from lakelevel.operators.skew import lookup_join, get_shuffle_partitions
from lakelevel.scratch import materialize

# Target number of rows from each side of the join in one tile.
TILE_ROWS = 1_000

_SIDES = ("left", "right")


class BandJoin:
    """Join distinct rows that match on ``exact_keys`` and are within ``distances`` on those integer columns.

    Join columns must be non-null. Rows are counted per cell eagerly, so callers can check
    ``n_comparisons`` before calling :meth:`pairs`.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        exact_keys: Sequence[str],
        distances: Mapping[str, int],
    ):
        self._exact = exact_keys
        self._distances = distances
        self._cells = {
            "left": self._in_cells(left, "left"),
            "right": self._in_cells(right, "right"),
        }
        left_df, right_df = (
            self._cells[side].select("cell", lit(side).alias("side")) for side in _SIDES
        )
        counts = [count_if(col("side") == side).alias(f"n_{side}") for side in _SIDES]
        self._loads = materialize(
            left_df.union(right_df)
            .groupBy("cell")
            .agg(*counts)
            .where("n_left > 0 AND n_right > 0")
        )
        self._is_crowded = greatest("n_left", "n_right") > TILE_ROWS
        metrics = coalesce(F.sum(expr("double(n_left) * n_right")), lit(0)), count_if(
            self._is_crowded
        )
        self.n_comparisons, self._n_crowded = self._loads.agg(*metrics).first()

    def pairs(self) -> DataFrame:
        """Return each matching pair once, as the struct columns ``left`` and ``right``."""
        left, right = (
            map(self._in_tiles, _SIDES) if self._n_crowded else self._cells.values()
        )
        joined = left.join(
            right.hint("merge"), [name for name in left.columns if name != "left"]
        )
        for name, distance in self._distances.items():
            joined = joined.where(
                F.abs(col("left")[name] - col("right")[name]) <= distance
            )
        return joined.select(*_SIDES)

    def _in_cells(self, df: DataFrame, side: str) -> DataFrame:
        rows = df.select(struct("*").alias(side))
        row = col(side)
        axes = [f"axis{i}" for i in range(len(self._distances))]
        for axis, (name, distance) in zip(axes, self._distances.items()):
            width = 2 * distance + 1
            cell = floor_div(row[name], width)
            adjacent = cell + signum(pmod(row[name], lit(width)) - distance).cast(
                "long"
            )
            rows = rows.withColumn(
                axis,
                (
                    explode(array_distinct(array(cell, adjacent)))
                    if side == "left"
                    else cell
                ),
            )
        exact_keys = [
            row[name].alias(f"exact{i}") for i, name in enumerate(self._exact)
        ]
        return rows.select(side, struct(*exact_keys, *axes).alias("cell"))

    def _in_tiles(self, side: str) -> DataFrame:
        """Salt skewed cells: hash each row to one salt on its side and replicate it across the other side's salts."""
        salt_counts = [
            ceil_div(col(f"n_{salt_side}"), TILE_ROWS).alias(f"{salt_side}_strip")
            for salt_side in _SIDES
        ]
        skewed_cells = self._loads.where(self._is_crowded).select("cell", *salt_counts)
        rows = lookup_join(
            self._cells[side], skewed_cells, ["cell"], "left", n_lookup=self._n_crowded
        )
        for salt_side in _SIDES:
            count = coalesce(f"{salt_side}_strip", lit(1))
            salt = (
                pmod(xxhash64(side), count)
                if salt_side == side
                else explode(sequence(lit(0), count - 1))
            )
            rows = rows.withColumn(f"{salt_side}_strip", salt)
        # Fix the partition count: tiles are small before the join, so AQE would coalesce them into one task.
        return rows.repartition(
            get_shuffle_partitions(rows.sparkSession),
            "cell",
            "left_strip",
            "right_strip",
        )

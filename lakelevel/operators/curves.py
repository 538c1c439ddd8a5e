"""Cluster rows on multiple columns using a space-filling curve.

Each column is first mapped to a quantile bucket, which supports any orderable type and is robust to
skew and outliers. The bucket grid is then traversed along a Hilbert curve, which unlike Z-order
always moves between adjacent cells (Skilling, "Programming the Hilbert curve", 2004).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    transform,
    when,
)

from lakelevel.functions.names import column, columns
from lakelevel.scratch import materialize

# Each column has at most 65,536 bucket boundaries, with 32 rows sampled per boundary.
MAX_BITS = 16
_SAMPLES_PER_BOUNDARY = 32


def with_curve_position(
    df: DataFrame, names: Sequence[str], bits: int, n_rows: int, output_column: str
) -> DataFrame:
    """Add each row's Hilbert index over ``2 ** bits`` quantile buckets per column. Nulls rank lowest.

    Bucket boundaries are sampled from the ``n_rows`` rows. They affect only clustering quality.
    """
    bits = min(bits, MAX_BITS, 62 // len(names))
    fraction = min(_SAMPLES_PER_BOUNDARY * 2**bits / max(n_rows, 1), 1.0)
    axes = [f"__axis{i}" for i in range(len(names))]
    sampled = df.select(*columns(names)).sample(fraction, seed=0)
    sorted_df = sampled.agg(
        *[sort_array(collect_list(column(name))) for name in names]
    ).toDF(*axes)
    bounds_df = materialize(
        sorted_df.select(
            *[_select_evenly_spaced(col(axis), 2**bits).alias(axis) for axis in axes]
        )
    )

    ranked = df.withColumns(dict.fromkeys(axes, lit(0)))
    bounds = {axis: bounds_df.select(axis).scalar() for axis in axes}
    for step in (1 << bit for bit in reversed(range(bits))):
        in_upper = {
            axis: column(name) >= get(bounds[axis], col(axis) + step)
            for axis, name in zip(axes, names)
        }
        ranked = ranked.withColumns(
            {axis: col(axis) + when(in_upper[axis], step).otherwise(0) for axis in axes}
        )
    return with_hilbert_index(ranked, axes, bits, output_column).drop(*axes)


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, output_column: str
) -> DataFrame:
    """Add the Hilbert index of the ``bits``-bit integer columns ``axes``, overwriting them in the process."""
    first_axis = col(axes[0])
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            # If the bit is set, invert the first axis's lower bits; otherwise swap the two axes' lower bits.
            is_set = getbit(axis, lit(bit)) == 1
            swap_mask = when(is_set, 0).otherwise(
                first_axis.bitwiseXOR(col(axis)).bitwiseAND(low_mask)
            )
            new_first_axis = first_axis.bitwiseXOR(
                when(is_set, low_mask).otherwise(swap_mask)
            )
            df = df.withColumns(
                {axis: col(axis).bitwiseXOR(swap_mask), axes[0]: new_first_axis}
            )

    interleaved_bits = [
        shiftleft(getbit(axis, lit(bit)).cast("long"), bit * len(axes) + offset)
        for bit in range(bits)
        for offset, axis in enumerate(reversed(axes))
    ]
    df = df.withColumn(
        output_column, reduce(lambda acc, x: acc.bitwiseOR(x), interleaved_bits)
    )
    # The interleaved bits are the Gray-coded index; decode it to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            output_column,
            column(output_column).bitwiseXOR(shiftright(column(output_column), shift)),
        )
    return df


def _select_evenly_spaced(values: Column, count: int) -> Column:
    indices = sequence(lit(0), lit(count - 1))
    return transform(
        indices, lambda i: get(values, (i / count * size(values)).cast("int"))
    )

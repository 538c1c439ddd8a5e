"""Locate differences between source and lake by comparing fingerprints instead of rows.

A fingerprint consists of sums of row digests. Each task pre-aggregates its own rows, so only a few
numbers per day or block are shuffled. Different multisets of rows collide with a probability of
about 2^-128.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, inline, lit, md5, struct
from pyspark.sql.types import IntegralType

from lakelevel.functions.equality import any_of, fingerprint_digests, fingerprint_terms
from lakelevel.functions.names import column, resolve_column_name, get_column_type
from lakelevel.functions.numbers import floor_div, total
from lakelevel.operators.compare import align_tables, union_all
from lakelevel.operators.windows import day_of
from lakelevel.scratch import materialize

_MAX_SCALE = 18
_REPORT_COLUMNS = ["block_scale", "block_no", "source_rows", "lake_rows"]
_DELTA_COLUMNS = [f"gap{i}" for i in range(8)]
_SUM_COLUMNS = ["source_rows", "lake_rows", *_DELTA_COLUMNS]


def fingerprint_table(df: DataFrame) -> tuple[int | None, ...]:
    """Return an order-independent checksum of the rows, including duplicates.

    Fingerprints are only comparable between tables with the same column types.
    """
    agg_exprs = [count("*"), *[F.sum(term) for term in fingerprint_terms()]]
    return tuple(df.withColumns(fingerprint_digests(df)).agg(*agg_exprs).first())


def observe_fingerprint(df: DataFrame, observation: Observation) -> DataFrame:
    """Return the same rows, recording their :func:`fingerprint_table` in ``observation`` on the first action."""
    agg_exprs = [
        F.sum(term).alias(f"sum{i}") for i, term in enumerate(fingerprint_terms())
    ]
    digests = fingerprint_digests(df)
    return (
        df.withColumns(digests)
        .observe(observation, count("*").alias("rows"), *agg_exprs)
        .drop(*digests)
    )


def fingerprint_days(df: DataFrame, date_column: str) -> DataFrame:
    """Compute ``n_rows`` and a 32-character hex ``fingerprint`` per ``op_day`` for a single table."""
    agg_exprs = [count("*"), *[F.sum(term) for term in fingerprint_terms()]]
    digest_df = df.withColumns(fingerprint_digests(df))
    return digest_df.groupBy(day_of(df, date_column).alias("op_day")).agg(
        count("*").alias("n_rows"),
        md5(concat_ws(":", *[expr.cast("string") for expr in agg_exprs])).alias(
            "fingerprint"
        ),
    )


def compare_daily_fingerprints(
    source: DataFrame, lake: DataFrame, date_column: str
) -> DataFrame:
    """Compare source and lake row counts and fingerprints per ``op_day``; ``in_step`` flags a match."""
    fingerprint_dfs = [
        fingerprint_days(df, date_column).toDF(
            "op_day", f"{side}_rows", f"{side}_print"
        )
        for df, side in zip(align_tables(source, lake), ("source", "lake"))
    ]
    return (
        union_all(fingerprint_dfs)
        .groupBy("op_day")
        .agg(
            *[total(name).alias(name) for name in ("source_rows", "lake_rows")],
            *[F.max(name).alias(name) for name in ("source_print", "lake_print")],
        )
        .withColumn("in_step", col("source_print").eqNullSafe(col("lake_print")))
    )


def drill_down_differences(
    source: DataFrame, lake: DataFrame, id_column: str, max_rows: int = 200
) -> DataFrame:
    """Narrow the differences down to power-of-ten blocks of an integer column.

    At ``block_scale`` j, rows are grouped by ``block_no``, which is ``id_column`` floor-divided by
    10^j. A mismatched block is reported if it has at most ``max_rows`` rows across both tables, or is
    at scale 0; otherwise its ten sub-blocks are examined.

    The first pass aggregates the widest blocks that can only exceed ``max_rows`` through duplicate
    IDs, and all coarser blocks are rolled up from those. The second pass drills into only the blocks
    that are both mismatched and oversized.
    """
    if not isinstance(get_column_type(source, id_column), IntegralType):
        raise ValueError(f"column {id_column!r} is not an integer")
    initial_scale = min(max(1, len(str(max_rows // 2)) - 1), _MAX_SCALE)
    signed_df = _build_signed_rows(source, lake, resolve_column_name(source, id_column))
    coarse_block = floor_div(col("block_no"), 10**initial_scale)
    coarse_df = materialize(_sum_by_block(signed_df, coarse_block.alias("block_no")))
    oversized_df = coarse_df.where(_block_differs() & (_n_rows() > max_rows))
    drill_down_df = materialize(oversized_df.select(col("block_no").alias("opened")))
    fine_df = _sum_by_block(signed_df, col("block_no")).join(
        drill_down_df, coarse_block == col("opened"), "left_semi"
    )

    blocks_df = union_all(
        [
            _blocks(coarse_df, range(initial_scale, _MAX_SCALE + 1)),
            _blocks(fine_df, range(initial_scale)),
        ]
    ).select(*_REPORT_COLUMNS, _block_differs().alias("differs"))
    scale = col("block_scale")
    parent_window = Window.partitionBy(scale, floor_div(col("block_no"), 10))
    return (
        blocks_df.withColumn("parent_rows", F.sum(_n_rows()).over(parent_window))
        .where((scale == _MAX_SCALE) | (col("parent_rows") > max_rows))
        .where(col("differs") & ((_n_rows() <= max_rows) | (scale == 0)))
        .select(*_REPORT_COLUMNS)
    )


def _build_signed_rows(source: DataFrame, lake: DataFrame, id_column: str) -> DataFrame:
    """Map each row to a scale-0 block, negating lake fingerprint terms so matching rows sum to zero."""
    signed_dfs = [
        df.where(column(id_column).isNotNull())
        .withColumns(fingerprint_digests(df))
        .select(
            column(id_column).cast("long"),
            lit(int(in_source)),
            lit(int(not in_source)),
            *[term if in_source else -term for term in fingerprint_terms()],
        )
        .toDF("block_no", *_SUM_COLUMNS)
        for df, in_source in zip(align_tables(source, lake), (True, False))
    ]
    return union_all(signed_dfs)


def _blocks(base_blocks_df: DataFrame, scales: range) -> DataFrame:
    """Roll up blocks at the first scale to every scale in ``scales``."""
    parent_blocks = [
        struct(
            lit(scale).alias("block_scale"),
            floor_div(col("block_no"), 10 ** (scale - scales.start)).alias("block_no"),
        )
        for scale in scales
    ]
    exploded_df = base_blocks_df.select(inline(array(*parent_blocks)), *_SUM_COLUMNS)
    return _sum_by_block(exploded_df, col("block_scale"), col("block_no"))


def _sum_by_block(df: DataFrame, *block_columns: Column) -> DataFrame:
    return df.groupBy(*block_columns).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def _n_rows() -> Column:
    return col("source_rows") + col("lake_rows")


def _block_differs() -> Column:
    counts_differ = col("source_rows") != col("lake_rows")
    return counts_differ | any_of(col(name) != 0 for name in _DELTA_COLUMNS)

"""Low-cost, sample-based estimates of what a full-table sync would stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if, lit, rand, try_divide, when

from lakelevel.functions.equality import digest
from lakelevel.functions.numbers import total
from lakelevel.functions.times import truncate_to_month
from lakelevel.operators.compare import align_tables, union_all
from lakelevel.operators.sampling import SAMPLE_FRACTION
from lakelevel.operators.windows import day_of


def estimate_drift(
    source: DataFrame,
    lake: DataFrame,
    date_column: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 42,
) -> DataFrame:
    """Return the exact ``source_rows`` and the unmatched fraction of a random sample per ``op_month``.

    Each table is scanned once, and rows are compared by 8-byte digest. Unsampled source rows have a
    null digest, so partial aggregation reduces them to one count per month before the shuffle.
    """
    source, lake = align_tables(source, lake)
    month = truncate_to_month(day_of(source, date_column)).alias("op_month")
    sampled_digest = when(rand(seed) < fraction, digest(source))
    digest_dfs = [
        source.select(
            month, sampled_digest.alias("digest"), lit(True).alias("in_source")
        ),
        lake.select(month, digest(lake).alias("digest"), lit(False).alias("in_source")),
    ]
    is_sampled = col("digest").isNotNull()
    return (
        union_all(digest_dfs)
        .groupBy("op_month", "digest")
        .agg(
            count_if("in_source").alias("rows"),
            bool_and("in_source").alias("unmatched"),
        )
        .where(col("rows") > 0)
        .groupBy("op_month")
        .agg(
            total("rows").alias("source_rows"),
            total("rows", is_sampled).alias("sampled_rows"),
            try_divide(
                total("rows", is_sampled & col("unmatched")), total("rows", is_sampled)
            ).alias("unmatched_share"),
        )
    )

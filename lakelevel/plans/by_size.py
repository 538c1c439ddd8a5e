"""Ranges of roughly equal byte size, for tables whose row sizes vary widely.

Splitting by row count skews data transfer toward the reads with the largest rows. These boundaries come from
a single priority sample, which always includes very large rows and can be reused for any column or split count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr

from lakelevel.functions.names import column
from lakelevel.functions.times import collect_values
from lakelevel.operators.ordering import RunningTotal
from lakelevel.operators.priority_sample import PrioritySample
from lakelevel.operators.ranges import assign_key_ranges, get_split_field
from lakelevel.plans.sizing import check_splits
from lakelevel.scratch import scratch_scope


@scratch_scope()
def compute_boundaries_by_size(
    sample: PrioritySample, split_column: str, n_splits: int
) -> list:
    """Compute up to ``n_splits - 1`` ascending, size-balanced boundaries for ``scan_jdbc_ranges``.

    Nulls have their own range and are excluded. A value larger than one split yields only one boundary.
    """
    check_splits(n_splits)
    by_value = (
        _select_sampled_rows(sample, split_column)
        .where("value IS NOT NULL")
        .groupBy("value")
    )
    running_bytes = RunningTotal.of(
        by_value.agg(ceil(F.sum("estimate")).alias("bytes")), ["value"], "bytes"
    )
    ranks = (
        [split * running_bytes.total // n_splits + 1 for split in range(1, n_splits)]
        if running_bytes.total
        else []
    )
    boundaries_df = (
        running_bytes.at_ranks(ranks)
        .where("rows_below > 0")
        .select("rows_below", "value")
        .distinct()
    )
    return [value for _, value in sorted(collect_values(boundaries_df))]


def estimate_range_sizes(
    sample: PrioritySample, split_column: str, boundaries: Sequence
) -> DataFrame:
    """Return ``est_bytes`` and its ``std_error`` for each ``range_id`` with at least one sampled row.

    Per-row estimates are uncorrelated, so their variances are summed. Rows sampled with probability 1
    have zero variance, so the estimate is exact if the whole table fits in the sample.
    """
    return (
        assign_key_ranges(
            _select_sampled_rows(sample, split_column), "value", boundaries
        )
        .groupBy("range_id")
        .agg(
            F.sum("estimate").alias("est_bytes"),
            expr("sqrt(sum(estimate * (estimate - size))) AS std_error"),
        )
    )


def _select_sampled_rows(sample: PrioritySample, split_column: str) -> DataFrame:
    df = sample.rows("__size", "__estimate")
    return df.select(
        column(get_split_field(df, split_column).name), "__size", "__estimate"
    ).toDF("value", "size", "estimate")

"""Single-pass, fixed-size priority sampling weighted by row size (Duffield, Lund and Thorup, 2007).

A row's priority is its size divided by a uniform random number, and the highest-priority rows are sampled.
The next highest priority is the threshold, and a sampled row's estimate is the larger of its size and that
threshold. Subset sums are unbiased, with an error for k rows of at most the total divided by sqrt(k - 1).

The random numbers are hashes of the row values, so the sample does not depend on partitioning. Duplicates
must not share a number, or either all or none of them would be sampled. They are therefore grouped, and a
group of n duplicates gets the minimum of n independent numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lakelevel.functions.equality import digest
from lakelevel.functions.names import columns
from lakelevel.operators.compare import union_all
from lakelevel.operators.skew import aggregate_preserving_keys, get_shuffle_partitions
from lakelevel.scratch import materialize


@dataclass(frozen=True)
class PrioritySample:
    """The ``size + 1`` highest-priority rows of a table, which are sufficient for merging samples."""

    candidates: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        row_size: Column,
        size: int,
        seed: int = 0,
        has_copies: bool = True,
    ) -> PrioritySample:
        """Sample ``df`` in one pass, without counting it. A null or negative ``row_size`` counts as zero.

        Grouping duplicates costs one shuffle. For a table with a unique key, ``has_copies=False`` gives
        the same sample without that shuffle, as each task emits only its highest-priority rows.
        """
        if size < 1:
            raise ValueError(f"a sample needs at least one row, got {size}")
        if has_copies:
            row_counts = aggregate_preserving_keys(
                df, df.columns, count("*").alias("__copies")
            )
        else:
            row_counts = df.withColumn("__copies", lit(1).cast("long"))
        distinct_rows = row_counts.select(
            struct(*columns(df.columns)).alias("row"),
            greatest(row_size.cast("long"), lit(0)).alias("weight"),
            digest(df, seed=seed).alias("hash"),
            col("__copies").alias("copies"),
        )
        # A duplicate can only be among the top rows if the first copy of that row is.
        top_rows = _top_by_priority(
            distinct_rows.withColumn(
                "priority", _priority(_exponential_spacing(lit(1)))
            ),
            size + 1,
        )
        numbered = materialize(
            top_rows.withColumn("row_no", monotonically_increasing_id())
        )
        copy_no = explode(sequence(lit(1), least("copies", lit(size + 1)).cast("int")))
        exploded = numbered.repartition(
            get_shuffle_partitions(df.sparkSession), "row_no"
        ).withColumn("copy_no", copy_no)
        spacing_sum = F.sum(_exponential_spacing(col("copy_no"))).over(
            Window.partitionBy("row_no").orderBy("copy_no")
        )
        candidates = exploded.select(
            "row", "weight", "hash", _priority(spacing_sum).alias("priority")
        )
        return cls(materialize(_top_by_priority(candidates, size + 1)), size)

    def merge(self, *others: PrioritySample) -> PrioritySample:
        """Merge samples into a sample of their combined inputs, using the smallest sample size.

        With a shared seed this is identical to sampling the union, provided no row appears in more
        than one input. Use different seeds for inputs that may share rows.
        """
        size = min(sample.size for sample in (self, *others))
        candidates = union_all([sample.candidates for sample in (self, *others)])
        return PrioritySample(materialize(_top_by_priority(candidates, size + 1)), size)

    def rows(
        self, size_column: str = "row_bytes", estimate_column: str = "est_bytes"
    ) -> DataFrame:
        """Return the sampled rows (all rows of a smaller table), each with its size and the size it represents."""
        n_candidates, min_priority = self.candidates.agg(
            count("*"), F.min("priority")
        ).first()
        estimate = greatest(
            col("weight").cast("double"),
            lit(min_priority if n_candidates > self.size else 0.0),
        )
        return _top_by_priority(self.candidates, self.size).select(
            "row.*", col("weight").alias(size_column), estimate.alias(estimate_column)
        )


def _exponential_spacing(copy_no: Column) -> Column:
    """Return the spacing below the ``copy_no``-th smallest of ``copies`` exponential variates.

    Spacings between exponential order statistics are independent.
    """
    uniform = (shiftrightunsigned(xxhash64("hash", copy_no), 12) + 0.5) / 2**52
    return -log(uniform) / (col("copies") - copy_no + 1)


def _priority(exponential: Column) -> Column:
    return col("weight") / -expm1(-exponential)


def _top_by_priority(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy(desc("priority"), "hash").limit(n)

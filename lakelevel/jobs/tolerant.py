"""Tolerance-based sync for lake tables with timestamp drift or rows stored under an adjacent date."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lakelevel.functions.names import Keys, columns
from lakelevel.operators.pairing import Tolerances, check_tolerances, pair_keys
from lakelevel.operators.skew import lookup_join
from lakelevel.plans.reads import Source, open_source, read_whole
from lakelevel.scratch import materialize, scratch_scope
from lakelevel.sources.catalog import check_append, ensure_table
from lakelevel.sources.publish import replace_table
from lakelevel.sources.tables import Table, append_delta, scan_lake


@scratch_scope()
def sync_within_tolerance(
    spark: SparkSession,
    source: Source,
    lake: Table,
    staging: str,
    pairs: str,
    exact_keys: Keys,
    tolerances: Tolerances,
) -> int:
    """Stage source rows whose key has no match in the lake, including duplicates, and return the row count.

    The ``pairs`` table is overwritten with this run's :func:`pair_keys` output. Unknown columns and
    negative tolerances are rejected before any write.
    """
    schema_df = open_source(spark, source)
    check_append(schema_df, staging)
    source_df = read_whole(
        spark, source, next(iter(check_tolerances(schema_df, tolerances)))
    )
    pairs_df = pair_keys(source_df, scan_lake(spark, lake), exact_keys, tolerances)
    ensure_table(spark, pairs, pairs_df.schema)
    replace_table(pairs_df, pairs)
    join_keys = pairs_df.columns[: pairs_df.columns.index("source_rows")]
    missing_keys_df = materialize(
        spark.table(pairs).where("status = 'missing'").select(*columns(join_keys))
    )
    return append_delta(
        lookup_join(source_df, missing_keys_df, join_keys, "left_semi", null_safe=True),
        staging,
    )

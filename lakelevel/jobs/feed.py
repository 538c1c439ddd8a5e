"""Change data feeds: publish the diff between two versions of a table and apply it to a replica.

Tables are multisets, so each change is a distinct row and the net change in its occurrence count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lakelevel.functions.equality import all_not_null
from lakelevel.functions.names import Keys, columns, resolve_keys
from lakelevel.jobs.levelling import COPY_CHANGE, apply_net_changes, net_changes
from lakelevel.operators.compare import align_columns, count_copies
from lakelevel.operators.skew import flag_matches
from lakelevel.scratch import materialize, scratch_scope, unique_name
from lakelevel.sources.catalog import check_table_absent, check_append
from lakelevel.sources.snapshots import Snapshots
from lakelevel.sources.tables import sink_create

FEED_ID = "feed_id"


@scratch_scope()
def publish_changes(
    before_df: DataFrame, after_df: DataFrame, feed_table: str, keys: Keys
) -> int:
    """Create ``feed_table`` with one row per change and return the number of changes.

    ``copy_change`` is the row's count in ``after_df`` minus its count in ``before_df``. A key with no nulls
    that has both removed and added rows is an update: ``change_type`` is ``update_before`` or ``update_after``.
    Any other change is a ``delete`` or an ``insert``. The last column is a unique ``feed_id``, which
    identifies the feed even if it is renamed or copied.
    """
    check_table_absent(before_df.sparkSession, feed_table)
    keys = resolve_keys(before_df, keys)
    count_delta = col(COPY_CHANGE)
    changes_df = materialize(
        net_changes(before_df, align_columns(after_df, before_df.columns))
    )
    is_update = ((F.min(count_delta) < 0) & (F.max(count_delta) > 0)).alias("__both")
    updated_keys_df = (
        changes_df.where(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(is_update)
        .where("__both")
    )
    change_type = (
        when(
            col("__updated"),
            when(count_delta < 0, "update_before").otherwise("update_after"),
        )
        .when(count_delta < 0, "delete")
        .otherwise("insert")
    )
    feed_df = flag_matches(changes_df, updated_keys_df, keys, "__updated").withColumn(
        "change_type", change_type
    )
    return sink_create(
        feed_df.drop("__updated").withColumn(FEED_ID, lit(unique_name("feed"))),
        feed_table,
    )


def read_feed(spark: SparkSession, feed_table: str) -> DataFrame:
    """Read a change feed without its ``feed_id`` column."""
    return spark.table(feed_table).drop(FEED_ID)


def apply_changes(spark: SparkSession, feed_table: str, replica_table: str) -> bool:
    """Apply a change feed to ``replica_table``. Return False if the feed is empty or was already applied.

    Deletes are written as deletion vectors and committed atomically with the inserts and the feed id.
    A feed that deletes rows missing from the replica is rejected, leaving the replica unchanged. A
    regular table is placed under snapshot management by :meth:`Snapshots.around`.
    """
    changes_df = read_feed(spark, feed_table).drop("change_type")
    commit = Snapshots.around(spark, replica_table).begin(f"apply {feed_table}")
    check_append(changes_df.drop(COPY_CHANGE), replica_table)
    feed_id, max_feed_id = (
        spark.table(feed_table).agg(F.min(FEED_ID), F.max(FEED_ID)).first()
    )
    if feed_id != max_feed_id:
        raise ValueError(
            f"{feed_table} holds several feeds; apply them one by one, in order"
        )
    if feed_id is None or not commit.sign_for(replica_table, feed_id):
        return False
    apply_net_changes(commit, replica_table, changes_df)
    commit.publish()
    return True


def verify_replica_in_sync(replica_df: DataFrame, source_df: DataFrame) -> None:
    """Raise ``RuntimeError`` unless both DataFrames contain the same rows with the same duplicate counts."""
    if (
        n_differing := count_copies(__ours=replica_df, __theirs=source_df)
        .where("__ours != __theirs")
        .count()
    ):
        raise RuntimeError(
            f"the replica differs from its source in {n_differing} distinct rows"
        )

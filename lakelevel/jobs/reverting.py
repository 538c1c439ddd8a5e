"""Revert a single commit. Unlike a rollback, this preserves all later commits."""

from __future__ import annotations

from lakelevel.jobs.levelling import apply_net_changes, net_changes
from lakelevel.scratch import materialize, scratch_scope
from lakelevel.sources.snapshots import Snapshots


@scratch_scope()
def revert_commit(snapshots: Snapshots, snapshot_no: int) -> int:
    """Undo a commit's inserts and deletes and return the resulting snapshot number.

    All affected tables are updated atomically. This is usually a metadata-only change to the segment list. If a
    later commit deleted from or compacted the same partitions, the inserted rows are matched by value and deleted,
    and the deleted rows are appended again. If any inserted rows no longer exist, a later commit depends on them,
    so ``ValueError`` is raised and nothing changes. This is a no-op for a commit already reverted or rolled back.
    """
    commit, conflicting_tables = snapshots.begin_revert(snapshot_no)
    if commit is None:
        return snapshots.current
    for table in sorted(conflicting_tables):
        inverse_changes_df = net_changes(
            *snapshots.difference(table, snapshot_no, snapshot_no - 1)
        )
        apply_net_changes(commit, table, materialize(inverse_changes_df))
    return commit.publish()

"""Keep data lake tables in sync with their relational source tables."""

from lakelevel.jobs.levelling import level_lake
from lakelevel.jobs.sync import (
    initial_load,
    sync_day_sliced,
    sync_full_table,
    sync_window,
)
from lakelevel.operators.compare import (
    anti_join_full_row,
    anti_join_keys,
    anti_join_keys_null_safe,
)
from lakelevel.plans.sizing import Sizing
from lakelevel.sources.jdbc import JdbcSource

__all__ = [
    "JdbcSource",
    "Sizing",
    "anti_join_full_row",
    "anti_join_keys",
    "anti_join_keys_null_safe",
    "initial_load",
    "level_lake",
    "sync_day_sliced",
    "sync_full_table",
    "sync_window",
]

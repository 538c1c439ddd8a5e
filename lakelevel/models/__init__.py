"""Models trained on a table's history to plan and validate future syncs."""

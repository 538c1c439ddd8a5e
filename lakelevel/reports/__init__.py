"""Read-only reports on the differences between a lake table and its source."""

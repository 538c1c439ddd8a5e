"""Read planning: choosing a table's split count and boundaries, and reading the splits in parallel."""

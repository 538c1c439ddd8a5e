"""Column-level helpers for names, types, equality, dates and times, and strict parsing."""

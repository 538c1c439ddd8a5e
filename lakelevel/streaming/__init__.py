"""Structured Streaming versions of the sync jobs and data quality checks.

Each job returns a ``DataStreamWriter``. Callers can set a trigger before passing it to
``running.start`` or ``running.run_available_now``. No job uses a watermark, so late rows are never
dropped. A job's tables are tied to its checkpoint: use new tables when starting a new checkpoint.
"""
